"""Near duplicates: an exact Jaccard join on word shingles with rare-first prefix filtering.

Two sets that are similar enough share a shingle among the rarest few of each. So documents meet only
in the groups of their rarest shingles. Length and positional filters thin the pairs out there, and a
suffix filter and the exact overlap decide each remaining pair once. Equal sets are one from the start.
Large groups of near copies are joined through their most typical member first; after that, only pairs
that would join two different components are still looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.shingles import mix, shingle_sets
from marketlake.llm.text_bytes import corpus_table, row_blocks, stored, utf8

WORDS = 5
# Similarity as a fraction: two sets link when 4 * |intersection| >= 3 * |union|.
SHARE, OF = 3, 4
# Shingles one task counts at a time, and text a task holds as shingles.
RANGE_SHINGLES = 2_000_000
CHUNK_BYTES = 6 << 20
# Texts of a chunk that must share a shingle for the chunk to list it. A full chunk has about a million
# shingles. A shingle is frequent when it is listed for more than one in so many of all occurrences, and
# for more than so much of what a task counts.
LISTED = 10
FREQUENT_SHARE = 100_000
FREQUENT_PART = 200

_KEY_BYTES = 6
_PROFILE = 8


def _set_id(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, ends = utf8(batch.column("text"))
        for first, last in row_blocks(ends, CHUNK_BYTES):
            sets = shingle_sets(data, ends[first:last + 1], WORDS)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(first, last - first), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_id(s) for s in sets], pa.binary()),
                pa.array([_common(sets)] + [None] * (len(sets) - 1), pa.binary())], ["doc_id", "n_shingles", "set", "common"])


_COUNTS = np.dtype([("shingle", "u8"), ("times", "i8")])


def _common(sets: list[np.ndarray]) -> bytes:
    """The shingles that several texts of a chunk share, with their counts."""
    shingle, times = np.unique(np.concatenate(sets), return_counts=True)
    return _counts(shingle[times >= LISTED], times[times >= LISTED]).tobytes()


def _counts(shingle: np.ndarray, times: np.ndarray) -> np.ndarray:
    counts = np.empty(len(shingle), _COUNTS)
    counts["shingle"], counts["times"] = shingle, times
    return counts


def _summed(lists: list[bytes]) -> np.ndarray:
    counts = np.frombuffer(b"".join(lists), _COUNTS)
    shingle, number = np.unique(counts["shingle"], return_inverse=True)
    return _counts(shingle, np.bincount(number, counts["times"], len(shingle)).astype(np.int64))


def _listed(ranges: int):
    """Adds up the lists of many chunks, and deals the sums to hash ranges."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _summed(batch.column("common").to_pylist())
            target = ((counts["shingle"] >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            numbers, starts = np.unique(target, return_index=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(numbers.astype(np.int64)),
                pa.array([own.tobytes() for own in np.split(counts, starts[1:])] if len(numbers) else [], pa.binary())],
                ["range", "common"])
    return deal


def _often(least: float):
    def pick(table: pa.Table) -> pa.Table:
        counts = _summed(table.column("common").to_pylist())
        return pa.table({"shingle": counts["shingle"][counts["times"] >= least].view(np.int64)})
    return pick


def _frequent(info: DataFrame, total: int, ranges: int) -> np.ndarray:
    """The hashes of all frequent shingles among `total` occurrences; never more than FREQUENT_SHARE."""
    least = max(total / FREQUENT_SHARE, RANGE_SHINGLES / FREQUENT_PART)
    rows = (info.filter("common is not null").select("common").mapInArrow(_listed(ranges), "range bigint, common binary")
            .groupBy("range").applyInArrow(_often(least), "shingle bigint").collect())
    return np.sort(np.array([row.shingle for row in rows], np.int64).view(np.uint64))


def _by_range(ranges: int, frequent: np.ndarray):
    """Deals the shingles of every set to hash ranges: per range the sets, their counts and keys, packed.

    Frequent shingles go to further ranges, by the set that has them, so none gathers in one task.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = utf8(batch.column("text"))
            for first, last in row_blocks(ends, CHUNK_BYTES):
                sets = {_set_id(s): s for s in shingle_sets(data, ends[first:last + 1], WORDS) if len(s)}
                if sets:
                    yield _dealt(sets, ranges, frequent)
    return deal


def _dealt(sets: dict[bytes, np.ndarray], ranges: int, frequent: np.ndarray) -> pa.RecordBatch:
    hashes = np.concatenate(list(sets.values()))
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets.values()])
    target = ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    names = np.frombuffer(b"".join(sets), "V16")
    if len(frequent):
        often = np.flatnonzero(frequent[np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)] == hashes)
        target[often] = ranges + _group_of(names, ranges)[owner[often]]
    order = np.argsort(target.astype(np.uint32), kind="stable")
    cuts = np.searchsorted(target[order], np.arange(2 * ranges + 1, dtype=np.uint64))
    rows = []
    for number, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
        if a < b:
            own, counts = np.unique(owner[order[a:b]], return_counts=True)
            keys = np.ascontiguousarray(hashes[order[a:b]]).view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
            rows.append((number, names[own].tobytes(), counts.astype(np.int32).tobytes(), keys.tobytes()))
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
        zip(*rows), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))], ["range", "sets", "counts", "keys"])


def _group_of(names: np.ndarray, groups: int) -> np.ndarray:
    """The group each set belongs to, by its id."""
    return np.frombuffer(names.tobytes(), "<u4")[::4] % groups


def _unpacked(table: pa.Table, *columns: tuple[str, str]) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in columns]


def _shared(ranges: int):
    """Finds the shingles of a range that several sets have, and deals them to groups of sets, packed.

    A shingle becomes a number in rare-first order: the leading bits hold the magnitude of the number
    of sets with it, the others its hash. Frequent shingles come last and need no counting.
    """
    def share(table: pa.Table) -> pa.Table:
        names, counts, packed = _unpacked(table, ("sets", "S16"), ("counts", "i4"), ("keys", "u1"))
        packed = packed.reshape(-1, _KEY_BYTES)
        # A set that several chunks have dealt counts once.
        alone = np.zeros(len(names), bool)
        alone[np.unique(names, return_index=True)[1]] = True
        packed = packed[np.repeat(alone, counts)]
        names, counts = names[alone], counts[alone]
        keys = np.zeros((len(packed), 8), np.uint8)
        keys[:, :_KEY_BYTES] = packed
        keys = keys.view(np.uint64).ravel()
        order = np.argsort(keys)
        starts = np.flatnonzero(np.r_[True, keys[order[1:]] != keys[order[:-1]]])
        times = np.diff(np.r_[starts, len(keys)])
        having = np.empty(len(keys), np.int64)
        having[order] = np.repeat(times, times)
        number = np.uint64(min(table.column("range")[0].as_py(), ranges))
        if number == ranges:
            having[:] = 1 << 31
        token = (mix(keys ^ mix(np.full(1, number))) >> np.uint64(6)).astype(np.int64)
        token |= np.minimum(np.log2(having).astype(np.int64), 31) << 58
        owner = np.repeat(np.arange(len(names)), counts)[having > 1]
        token = token[having > 1]
        group = _group_of(names, ranges)
        order = np.argsort(group[owner], kind="stable")
        owner, token = owner[order], token[order]
        cuts = np.searchsorted(group[owner], np.arange(ranges + 1))
        rows = []
        for number, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
            if a < b:
                own, times = np.unique(owner[a:b], return_counts=True)
                rows.append((number, names[own].tobytes(), times.astype(np.int32).tobytes(), token[a:b].tobytes()))
        return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(
            (pa.int64(), pa.binary(), pa.binary(), pa.binary()))], ["sets_of", "sets", "counts", "tokens"])
    return share


def _assembled(table: pa.Table) -> pa.Table:
    """The shared shingles of each set of a group, rare ones first."""
    names, counts, tokens = _unpacked(table, ("sets", "S16"), ("counts", "i4"), ("tokens", "i8"))
    sets, number = np.unique(names, return_inverse=True)
    owner = np.repeat(number, counts)
    order = np.lexsort((tokens, owner))
    ends = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(sets)))]
    raw = sets.tobytes()
    return pa.table([pa.array([raw[i:i + 16] for i in range(0, len(raw), 16)], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens[order]))], ["set", "tokens"])


def _required(n: Column, m: Column) -> Column:
    """The overlap two sets of sizes n and m need: the least o with OF * o >= SHARE * (n + m - o)."""
    return F.ceil((n + m) * F.lit(SHARE) / F.lit(SHARE + OF))


def _may_link(n: Column, i: Column, m: Column, j: Column) -> Column:
    """Length filter, and positional filter: what can still follow the shingle at positions i and j."""
    return ((F.least(n, m) * OF >= F.greatest(n, m) * SHARE)
            & (F.least(n - i, m - j) >= _required(n, m)))


def _profile(tokens: str) -> Column:
    """How many shingles fall into each of a few hash classes; two sets share at most the lesser number of each."""
    def members(part: int) -> Column:
        return F.size(F.filter(tokens, lambda t: t.bitwiseAND(_PROFILE - 1) == part))
    return F.array(*map(members, range(_PROFILE)))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The (a, b) pairs whose sets are similar enough; the suffix filter spares most others the overlap."""
    sides = [sets.select(F.col("first").alias(name), F.col("n").alias(f"n_{name}"), F.col("tokens").alias(f"tokens_{name}"),
                         F.col("profile").alias(f"profile_{name}")) for name in "ab"]
    common = F.aggregate(F.zip_with("profile_a", "profile_b", lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
    required = _required(F.col("n_a"), F.col("n_b"))
    overlap = F.when(common >= required, F.size(F.array_intersect("tokens_a", "tokens_b"))).otherwise(0)
    return pairs.join(sides[0], "a").join(sides[1], "b").filter(overlap >= required).select("a", "b")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document the size of its shingle set and its group of near duplicates.

    The set holds the distinct runs of five words (anything but ASCII white space, A-Z in lower
    case); of fewer words, the whole sequence. Documents link when their sets' Jaccard similarity is
    at least 0.75. Returns a row per input row: the id, `n_shingles` and `component_id`, the smallest
    id that links lead to. A text without words, or null, has an empty set and links with nothing.
    Rows that repeat an id are in the same group; rows without an id connect nothing, and their
    component is that of equal sets, if any. Other columns of `docs` are ignored.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    info = stored(rows.mapInArrow(_sets, "doc_id bigint, n_shingles bigint, set binary, common binary"), "shingle-sets")
    classes = info.filter("n_shingles > 0").groupBy("set").agg(
        F.min("doc_id").alias("first"), F.first("n_shingles").alias("n"))
    total = info.agg(F.sum("n_shingles")).first()[0] or 0
    ranges = max(1, -(-total // RANGE_SHINGLES))
    shared = (rows.mapInArrow(_by_range(ranges, _frequent(info, total, ranges)), "range bigint, sets binary, counts binary, keys binary")
              .groupBy("range").applyInArrow(_shared(ranges), "sets_of bigint, sets binary, counts binary, tokens binary")
              .groupBy("sets_of").applyInArrow(_assembled, "set binary, tokens array<bigint>"))
    # Shingles no other set has come first in rare-first order, so only their number matters.
    alone = F.col("n") - F.size("tokens")
    prefix = F.floor(F.col("n") / OF) + 1 - alone
    sets = stored(shared.join(classes, "set").withColumn("alone", alone).withColumn("prefix", prefix.cast("int"))
                  .filter("prefix > 0 and first is not null")
                  .select("first", "n", "alone", "prefix", "tokens", _profile("tokens").alias("profile")), "shared-shingles")
    prefixes = (sets.select("first", "n", "alone", F.posexplode(F.slice("tokens", F.lit(1), F.col("prefix"))).alias("at", "token"))
                .select("token", "first", "n", "alone", (F.col("alone") + F.col("at")).alias("at")))

    # The member with the fewest shingles of its own stands for a group at first.
    typical = F.min(F.struct("alone", "first", "n", "at")).alias("typical")
    groups = prefixes.groupBy("token").agg(typical, F.count("*").alias("members")).filter("members > 1")
    near = (prefixes.join(groups, "token").filter(F.col("first") != F.col("typical.first"))
            .filter(_may_link(F.col("n"), F.col("at"), F.col("typical.n"), F.col("typical.at"))))
    tried = stored(near.select(F.least("first", "typical.first").alias("a"), F.greatest("first", "typical.first").alias("b"))
                   .distinct(), "pairs")
    links = stored(_verified(tried, sets), "links")
    found = connected_components(links)

    # Every other pair that meets in a group and lies in two components.
    placed = (prefixes.join(found.withColumnRenamed("node", "first"), "first", "left")
              .withColumn("component", F.coalesce("component", "first")))
    mixed = (placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low <> high").select("token"))
    placed = placed.join(mixed, "token").select("token", "first", "n", "at", "component")
    x, y = placed.alias("x"), placed.alias("y")
    apart = (F.col("x.token") == F.col("y.token")) & (F.col("x.first") < F.col("y.first")) & (
        F.col("x.component") != F.col("y.component"))
    rest = (x.join(y, apart & _may_link(F.col("x.n"), F.col("x.at"), F.col("y.n"), F.col("y.at")))
            .select(F.col("x.first").alias("a"), F.col("y.first").alias("b")).distinct())
    more = _verified(rest.join(tried, ["a", "b"], "left_anti"), sets)
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    classes = (classes.join(groups.withColumnRenamed("node", "first"), "first", "left")
               .select("set", F.coalesce("component", "first").alias("component_id")))
    return (info.join(classes, "set", "left")
            .select(F.col("doc_id").alias(id_column), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """The groups of near duplicates among all documents of a corpus folder."""
    return near_duplicates(corpus_table(spark, root, "documents"))
