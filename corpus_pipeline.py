"""The corpus pipeline: from raw documents to a mixed training corpus, one written stage after another.

Every stage decides about rows, not ids: rows that repeat an id, or have none, stay or go on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import decontamination, exact_dedup, language_id, mixing, ngram_join
from marketlake.llm.text_bytes import corpus_table, stored


def _rows(docs: DataFrame) -> DataFrame:
    """Stored documents with a key for every row, `stored_row`: ids may be missing or repeat."""
    return docs.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("stored_row"))


def _only(docs: DataFrame, kept: DataFrame, key: str = "stored_row") -> DataFrame:
    """The rows of `docs` whose key is in column `key` of `kept`."""
    return _rows(docs).join(kept.select(F.col(key).alias("stored_row")), "stored_row", "left_semi").drop("stored_row")


def _first_of_each(docs: DataFrame, groups: DataFrame, group: str, *order: Column) -> DataFrame:
    """One row of `docs` for each value of `group` in (stored_row, `group`): by `order`, then the smallest id."""
    place = F.struct(*order, F.col("doc_id").isNull(), "doc_id", "stored_row")
    rows = _rows(docs).select("stored_row", place.alias("place"), F.col("stored_row").alias("own"))
    first = groups.select("stored_row", group).join(rows, "stored_row").groupBy(group).agg(F.min_by("own", "place").alias("first"))
    return _only(docs, first, "first")


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in a known language, by their text, declared language and source; none without a text."""
    evidence = _rows(docs).select(F.col("stored_row").alias("id"), "text", F.col("lang").alias("declared"),
                                  F.lit("").alias("suffix"), F.col("source").alias("host"))
    found = language_id.identify(evidence, language_id.fit_text_model(docs))
    return _only(docs, found.filter(F.col("language") != language_id.UNDETERMINED), "id")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of all that are equal but for white space, repeated rows included."""
    found = exact_dedup.exact_duplicates(_rows(docs), id_column="stored_row")
    return _first_of_each(docs, found, "keep_id", -F.coalesce(F.length("text"), F.lit(0)))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, and every text without words."""
    found = ngram_join.near_duplicates(_rows(docs), id_column="stored_row")
    return _first_of_each(docs, found, "component_id")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that quote no passage of the benchmark."""
    hits = decontamination.benchmark_hits(_rows(docs), corpus_table(spark, sf_dir, "benchmark"), id_column="stored_row")
    return _only(docs, hits.filter(F.size("hits") == 0))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the remaining texts into blocks and mixes the sources to their target weights."""
    return mixing.mixed_texts(docs)


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", without_copies),
    ("n-gram Jaccard join", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a corpus folder; each stage is written and read again."""
    docs = corpus_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"stage{number}")
    return docs
