"""Exact duplicates: texts that are equal once white space is deleted, found with Patricia tries.

Each input partition inserts its texts into a compressed radix trie, whose terminal nodes hold the
best owner seen so far and the number of copies. So however often a text repeats, a partition passes
it on once. The distinct texts are then partitioned by length and content hash and inserted again,
full bytes against full bytes, which settles one owner for every text of the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.text_bytes import SPACE, corpus_table, texts

# Distinct text a trie may hold before it passes its largest subtree on.
TRIE_BYTES = 48 << 20

_DIGESTS = "id bigint, n_points bigint, digest binary"
_OWNERS = "n_bytes bigint, digest binary, body binary, owner_points bigint, owner_id bigint, copies bigint"


class _Node:
    """An edge text[start:end] and what hangs below it; `owner` is set where an inserted text ends."""

    __slots__ = ("text", "start", "end", "children", "owner", "copies")

    def __init__(self, text: bytes, start: int, end: int):
        self.text, self.start, self.end = text, start, end
        self.children: dict[int, _Node] = {}
        self.owner: tuple | None = None
        self.copies = 0


class PatriciaTrie:
    """Byte strings with their best owner: the smallest (-code points, no id, id) and the copies seen."""

    def __init__(self):
        self.root = _Node(b"", 0, 0)
        self.held = 0

    def insert(self, text: bytes, owner: tuple, copies: int = 1) -> None:
        node = self.root
        while len(text) > node.end:
            child = node.children.get(text[node.end])
            if child is None:
                child = node.children[text[node.end]] = _Node(text, node.end, len(text))
                self.held += len(text)
            else:
                same = _same_until(child.text, text, child.start, min(child.end, len(text)))
                if same < child.end:
                    upper = _Node(child.text, child.start, same)
                    node.children[text[node.end]] = upper
                    child.start = same
                    upper.children[child.text[same]] = child
                    child = upper
            node = child
        node.owner = owner if node.owner is None else min(node.owner, owner)
        node.copies += copies

    def pop_largest(self) -> Iterator[tuple[bytes, tuple, int]]:
        """Removes the largest subtree below the root and returns its texts."""
        found = {key: list(_terminals(child)) for key, child in self.root.children.items()}
        key = max(found, key=lambda k: sum(len(text) for text, _, _ in found[k]))
        del self.root.children[key]
        self.held = sum(len(text) for k, rows in found.items() if k != key for text, _, _ in rows)
        return iter(found[key])

    def __iter__(self) -> Iterator[tuple[bytes, tuple, int]]:
        return _terminals(self.root)


def _same_until(a: bytes, b: bytes, start: int, end: int) -> int:
    """The first position from start where a and b differ, or end."""
    while start < end:
        middle = (start + end + 1) // 2
        if a[start:middle] == b[start:middle]:
            start = middle
        else:
            end = middle - 1
    return start


def _terminals(top: _Node) -> Iterator[tuple[bytes, tuple, int]]:
    waiting = [top]
    while waiting:
        node = waiting.pop()
        if node.owner is not None:
            yield node.text[:node.end], node.owner, node.copies
        waiting.extend(node.children.values())


def _bare(text: bytes) -> bytes:
    return text.translate(None, SPACE)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(_bare(text)).digest() for text in texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("n_points"), pa.array(digests, pa.binary())],
            ["id", "n_points", "digest"])


def _owner_batches(rows: Iterator[tuple[bytes, tuple, int]]) -> Iterator[pa.RecordBatch]:
    """Trie terminals as batches of a few MB."""
    kept, size = [], 0
    for row in rows:
        kept.append(row)
        size += len(row[0])
        if size > 4 << 20:
            yield _owner_batch(kept)
            kept, size = [], 0
    if kept:
        yield _owner_batch(kept)


def _owner_batch(rows: list[tuple[bytes, tuple, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array([len(text) for text, _, _ in rows], pa.int64()),
        pa.array([hashlib.sha256(text).digest() for text, _, _ in rows], pa.binary()),
        pa.array([text for text, _, _ in rows], pa.binary()),
        pa.array([-owner[0] for _, owner, _ in rows], pa.int64()),
        pa.array([None if owner[1] else owner[2] for _, owner, _ in rows], pa.int64()),
        pa.array([copies for _, _, copies in rows], pa.int64()),
    ], ["n_bytes", "digest", "body", "owner_points", "owner_id", "copies"])


def _local_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of a partition; a full trie passes subtrees on early."""
    trie = PatriciaTrie()
    for batch in batches:
        rows = zip(texts(batch.column("text")), batch.column("n_points").to_pylist(), batch.column("id").to_pylist())
        for text, points, key in rows:
            trie.insert(_bare(text), (-points, key is None, key or 0))
            if trie.held > TRIE_BYTES:
                yield from _owner_batches(trie.pop_largest())
    yield from _owner_batches(iter(trie))


def _merged_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text from rows sorted by length and digest: a trie holds one such key at a time."""
    def settled():
        trie, current = PatriciaTrie(), None
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in batch.schema.names]
            for n_bytes, digest, body, points, key, copies in zip(*columns):
                if current != (n_bytes, digest):
                    yield from trie
                    trie, current = PatriciaTrie(), (n_bytes, digest)
                trie.insert(body, (-points, key is None, key or 0), copies)
        yield from trie

    for batch in _owner_batches(settled()):
        yield batch.drop_columns(["body"])


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document the one that stays of all with the same text.

    Texts are equal when identical after deleting ASCII white space; null counts as empty, and all
    empty texts are equal. The row with the most code points in its original text stays, then the
    smallest id, ids before null. Returns a row per input row: the id, `keep_id`, `group_size`,
    `kept` and `text_sha256` (of the text without white space). Rows that repeat both an id and a
    text are one document: they share their decision and each counts in `group_size`. Other columns
    of `docs` are ignored.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"),
                       F.coalesce(F.length(text_column), F.lit(0)).cast("bigint").alias("n_points"),
                       F.col(text_column).alias("text"))
    owners = (rows.mapInArrow(_local_owners, _OWNERS)
              .repartition("n_bytes", "digest").sortWithinPartitions("n_bytes", "digest")
              .mapInArrow(_merged_owners, _OWNERS.replace("body binary, ", "")))
    kept = F.col("id").eqNullSafe(F.col("owner_id")) & (F.col("n_points") == F.col("owner_points"))
    return (rows.mapInArrow(_digests, _DIGESTS).join(owners, "digest")
            .select(F.col("id").alias(id_column), F.col("owner_id").alias("keep_id"),
                    F.col("copies").alias("group_size"), kept.alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """The exact duplicates among all documents of a corpus folder."""
    return exact_duplicates(corpus_table(spark, root, "documents"))
