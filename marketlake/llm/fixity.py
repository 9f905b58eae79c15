"""Fixity audit of web archives: Merkle trees over offset ranges show where two replicas differ.

Every WARC record is hashed once. A tree covers each archive file by offset: its lowest nodes hash the
records of a fixed range of bytes in order, higher nodes hash runs of lower ones. Two replicas compare
their roots, and only below nodes that differ are children compared, down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.text_bytes import stored

# Pages per archive file, the bytes of a lowest node's range and the children of a node, as powers of two.
ARCHIVE_BITS, RANGE_BITS, FANOUT_BITS = 12, 20, 10
# Levels above the lowest; the last is the archive's root.
LEVELS = 2


def warc_records(pages: DataFrame) -> DataFrame:
    """Pages as WARC response records: (archive, offset, record), offsets running through each archive.

    Pages are filed by page_id; null ids share an archive, null URLs and pages are empty.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    record = F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))
    before = (Window.partitionBy("archive").orderBy("page_id", F.xxhash64("url", "html"))
              .rowsBetween(Window.unboundedPreceding, -1))
    return (pages.select(F.shiftright("page_id", ARCHIVE_BITS).alias("archive"), "page_id", "url", "html", record.alias("record"))
            .withColumn("offset", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)))
            .select("archive", "offset", "record"))


def record_hashes(records: DataFrame) -> DataFrame:
    """The leaves: (archive, offset, length, digest), each record hashed once and written."""
    return stored(records.select(F.coalesce(F.col("archive").cast("string"), F.lit("")).alias("archive"),
                                 F.col("offset").cast("bigint").alias("offset"),
                                 F.octet_length("record").cast("bigint").alias("length"),
                                 F.sha2("record", 256).alias("digest")), "fixity")


def _nodes(children: DataFrame, position: Column) -> DataFrame:
    """One tree level up: (archive, node, digest), each node hashing its children in order."""
    ordered = F.sort_array(F.collect_list(F.struct("at", "digest")))
    text = F.array_join(F.transform(ordered, lambda c: F.concat_ws(":", c["at"].cast("string"), c.digest)), "\n")
    return children.withColumn("node", position).groupBy("archive", "node").agg(F.sha2(text, 256).alias("digest"))


def merkle_levels(leaves: DataFrame) -> list[DataFrame]:
    """The tree's levels above the records, lowest first; the last holds one root per archive."""
    levels = [_nodes(leaves.withColumn("at", F.col("offset")), F.shiftright("offset", RANGE_BITS))]
    for level in range(LEVELS):
        up = F.lit(0).cast("bigint") if level == LEVELS - 1 else F.shiftright("node", FANOUT_BITS)
        levels.append(_nodes(levels[-1].withColumn("at", F.col("node")), up))
    return levels


def _differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """(archive, node) of the nodes that only one side has, or with different hashes."""
    return (ours.withColumnRenamed("digest", "a").join(theirs.withColumnRenamed("digest", "b"), ["archive", "node"], "full")
            .filter(~F.col("a").eqNullSafe(F.col("b"))).select("archive", "node"))


def audit(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Where two replicas of WARC archives differ: (archive, offset, status, our_length, their_length).

    Replicas are rows of (archive, offset, record). Status is `changed`, or `missing` for a record that
    ours lacks and `extra` for one that theirs lacks. Repeated rows count: a record that one side holds
    twice at an offset is reported as extra or missing. Equal replicas give no rows; a null archive
    is named ''; a null record has no digest and equals another null one.
    """
    sides = [record_hashes(ours), record_hashes(theirs)]
    trees = [merkle_levels(side) for side in sides]
    suspects = _differing(trees[0][-1], trees[1][-1])
    for level in range(LEVELS - 1, -1, -1):
        parent = F.lit(0).cast("bigint") if level == LEVELS - 1 else F.shiftright("node", FANOUT_BITS)
        below = [tree[level].withColumn("parent", parent)
                 .join(suspects.withColumnRenamed("node", "parent"), ["archive", "parent"], "left_semi").drop("parent")
                 for tree in trees]
        suspects = _differing(*below)
    copy = F.row_number().over(Window.partitionBy("archive", "offset").orderBy("digest"))
    a, b = (side.withColumn("node", F.shiftright("offset", RANGE_BITS)).join(suspects, ["archive", "node"], "left_semi")
            .withColumn("copy", copy).select("archive", "offset", "copy", F.struct("length", "digest").alias(name))
            for side, name in zip(sides, "ab"))
    status = F.when(F.col("a").isNull(), "missing").when(F.col("b").isNull(), "extra").otherwise("changed")
    return (a.join(b, ["archive", "offset", "copy"], "full").filter(~F.col("a").eqNullSafe(F.col("b")))
            .select("archive", "offset", status.alias("status"), F.col("a.length").alias("our_length"),
                    F.col("b.length").alias("their_length")))
