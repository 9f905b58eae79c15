"""Metric trees over points with whole-number coordinates, and k-means steps that use them.

A tree is built from the middle out: about sqrt(n) anchors, each the point farthest from its own anchor
so far, take over the points nearest to them. Their balls are joined pairwise into larger ones, up to the
root, and the points of each anchor are split in the same way, down to small leaves. Every ball caches
the count and the sum of its points, so a ball whose points all have the same nearest codebook entry is
assigned without looking at them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

LEAF_POINTS = 64
# Relative room for rounding in the distances from a ball's centre, which is no whole number.
_SLACK = 1e-9


def _length(differences: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def anchors(points: np.ndarray) -> np.ndarray:
    """The anchor that owns each point; every anchor owns at least one, and equal points share theirs."""
    chosen, owner, distance = [0], np.zeros(len(points), np.int64), _length(points - points[0])
    while len(chosen) < math.isqrt(len(points) - 1) + 1:
        new = int(distance.argmax())
        if distance[new] == 0:
            break
        # A point nearer to its anchor than half the way to the new one stays.
        gap = _length(points[chosen] - points[new])
        near = np.flatnonzero(distance > gap[owner] / 2)
        to_new = _length(points[near] - points[new])
        moves = to_new < distance[near]
        owner[near[moves]], distance[near[moves]] = len(chosen), to_new[moves]
        chosen.append(new)
    return owner


def _grown(points: np.ndarray, members: np.ndarray):
    """A tree of nested pairs; its leaves are arrays of point numbers."""
    if len(members) <= LEAF_POINTS:
        return members
    owner = anchors(points[members])
    if not owner.any():
        return members
    own = [members[owner == number] for number in range(owner.max() + 1)]
    return _joined([_grown(points, group) for group in own], [points[group] for group in own])


def _joined(trees: list, groups: list[np.ndarray]):
    """Joins balls two by two, always the pair that fits the smallest ball."""
    count = np.array([len(group) for group in groups], float)
    centre = np.array([group.mean(axis=0) for group in groups])
    radius = np.array([_length(group - c).max() for group, c in zip(groups, centre)])
    size = np.full((len(trees),) * 2, np.inf)

    def measure(i: int) -> None:
        gap = _length(centre - centre[i])
        size[i] = size[:, i] = np.maximum((gap + radius + radius[i]) / 2, np.maximum(radius, radius[i]))
        size[i, i] = np.inf

    for i in range(len(trees)):
        measure(i)
    for _ in range(len(trees) - 1):
        i, j = divmod(int(size.argmin()), len(trees))
        trees[i], trees[j] = (trees[i], trees[j]), None
        middle = (centre[i] * count[i] + centre[j] * count[j]) / (count[i] + count[j])
        radius[i] = max(radius[k] + math.dist(middle, centre[k]) for k in (i, j))
        centre[i], count[i], radius[j] = middle, count[i] + count[j], np.inf
        measure(i)
        size[j] = size[:, j] = np.inf
    return next(tree for tree in trees if tree is not None)


@dataclass
class MetricTree:
    """Points in the order of the leaves, and the balls in depth-first order.

    A ball's first child comes right behind it. `balls` has a row for each: the first of its points, the
    end, its second child (-1 for a leaf) and its radius, then the sum of its points.
    """

    order: np.ndarray
    points: np.ndarray
    balls: np.ndarray

    @classmethod
    def plant(cls, points: np.ndarray) -> MetricTree:
        points = points.astype(np.float64)
        order, balls, end = [], [], 0
        waiting = [(_grown(points, np.arange(len(points))), None)]
        while waiting:
            tree, parent = waiting.pop()
            if parent is not None:
                balls[parent][2] = len(balls)
            balls.append([end, end, -1])
            if isinstance(tree, tuple):
                waiting += [(tree[1], len(balls) - 1), (tree[0], None)]
            else:
                order.append(tree)
                end += len(tree)
                balls[-1][1] = end
        order = np.concatenate(order)
        points = points[order]
        table = np.zeros((len(balls), 4 + points.shape[1]))
        for number in range(len(balls) - 1, -1, -1):
            first, end, second = balls[number]
            if second >= 0:
                end = balls[number][1] = balls[second][1]
            own = points[first:end]
            total = own.sum(axis=0)
            table[number] = [first, end, second, _length(own - total / len(own)).max(), *total]
        return cls(order, points, table)

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest entry of each point (in leaf order, ties to the lower one), and per entry the
        count and the sum of its points.

        A ball inherits the entries that its parent could not rule out. An entry is ruled out when all
        of the ball lies on the other side of the plane between it and the entry nearest to the centre.
        """
        gaps = _length((entries[:, None] - entries[None]).reshape(-1, entries.shape[1])).reshape(len(entries), -1)
        norms = np.einsum("ij,ij->i", entries, entries)
        label, counts, sums = np.zeros(len(self.points), np.int64), np.zeros(len(entries)), np.zeros(entries.shape)
        single = np.zeros(len(self.points), bool)
        waiting = [(0, np.arange(len(entries)))]
        while waiting:
            ball, left = waiting.pop()
            (first, end, second), radius, total = self.balls[ball, :3].astype(int), self.balls[ball, 3], self.balls[ball, 4:]
            offset = entries[left] - total / (end - first)
            far = np.einsum("ij,ij->i", offset, offset)
            best = far.argmin()
            left = left[far - far[best] <= 2 * radius * gaps[left[best], left] + _SLACK * (far + 1)]
            if len(left) == 1:
                label[first:end] = left[0]
                counts[left[0]] += end - first
                sums[left[0]] += total
            elif second < 0:
                own = self.points[first:end]
                label[first:end] = left[(norms[left] - 2 * (own @ entries[left].T)).argmin(axis=1)]
                single[first:end] = True
            else:
                waiting += [(second, left), (ball + 1, left)]
        own = label[single]
        counts += np.bincount(own, minlength=len(entries))
        sums += np.stack([np.bincount(own, column, len(entries)) for column in self.points[single].T], axis=1)
        return label, counts.astype(np.int64), sums.astype(np.int64)
