"""Language identification that fuses what text, markup, address and host say about a page.

A model of hashed byte sequences gives the likelihood of a text in each language. To its logarithm come
the evidence of the declared language, weighed by how reliably each declaration names the language
across the corpus, and the prior of the host. Priors are smoothed hierarchically: a host with few pages
leans on its address suffix, a suffix on the whole corpus. All of these are grouped sums over all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.text_bytes import corpus_table, row_blocks, stored, utf8
from marketlake.llm.url_filters import host_of

LANGUAGES = ("de", "en", "es", "fr")
# The last class stands for text in none of the languages: every byte sequence is equally likely.
UNDETERMINED = "und"
# Labelled documents the text model is fitted on at most.
TRAINING_ROWS = 20_000
# Neighbouring sequences depend on each other, so a text counts as at most so many independent ones.
EVIDENCE = 40
# How much less likely than chance (in nats a sequence) a text must be in every language to be in none.
MARGIN = 1.5
# Pages by which a host leans on its suffix, and a suffix on the corpus.
SMOOTHING = 10.0

_BUCKETS = 1 << 14
_BLOCK = 1 << 20
_CLASSES = len(LANGUAGES) + 1


def _grams(data: np.ndarray) -> np.ndarray:
    """Hash bucket of the four bytes from each position on, ASCII letters in lower case."""
    b = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    four = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16) | b[3:] << np.uint32(24)
    return (four * np.uint32(2654435761)) >> np.uint32(32 - 14)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(language, bucket, count) over a partition of labelled texts."""
    totals = np.zeros((len(LANGUAGES), _BUCKETS), np.int64)
    for batch in batches:
        data, ends = utf8(batch.column("text"))
        for row, language in enumerate(batch.column("language").to_pylist()):
            for start in range(int(ends[row]), int(ends[row + 1]) - 3, _BLOCK):
                own = _grams(data[start:min(start + _BLOCK + 3, ends[row + 1])])
                totals[LANGUAGES.index(language)] += np.bincount(own, minlength=_BUCKETS)
    language, bucket = np.nonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(language, pa.int64()), pa.array(bucket, pa.int64()),
                                      pa.array(totals[language, bucket])], ["language", "bucket", "n"])


def fit_text_model(labelled: DataFrame, text: str = "text", language: str = "lang", rows: int = TRAINING_ROWS) -> np.ndarray:
    """Log probabilities of the byte sequences per class, from about `rows` labelled texts picked by hash."""
    labelled = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).filter(
        F.col("language").isin(*LANGUAGES) & F.col("text").isNotNull())
    share = rows / max(rows, labelled.count())
    picked = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    counts = (picked.mapInArrow(_counts, "language bigint, bucket bigint, n bigint")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n")).collect())
    table = np.full((_CLASSES, _BUCKETS), 0.5)
    for r in counts:
        table[r.language, r.bucket] += r.n
    table[-1] = 1.0
    model = np.log(table / table.sum(axis=1, keepdims=True))
    model[-1] -= MARGIN
    return model.astype(np.float32)


def _scorer(model: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = utf8(batch.column("text"))
            sums, sizes = np.zeros((len(ends) - 1, _CLASSES)), np.maximum(np.diff(ends) - 3, 0)
            for first, last in row_blocks(ends, _BLOCK):
                for start in range(int(ends[first]), int(ends[last]) - 3, _BLOCK):
                    end = min(start + _BLOCK, int(ends[last]) - 3)
                    grams = _grams(data[start:end + 3])
                    cuts = np.clip(np.stack([ends[first:last], ends[first + 1:last + 1] - 3], 1) - start, 0, end - start)
                    for c in range(_CLASSES):
                        running = np.r_[0.0, np.cumsum(model[c][grams], dtype=np.float64)]
                        sums[first:last, c] += np.where(cuts[:, 1] > cuts[:, 0], running[cuts[:, 1]] - running[cuts[:, 0]], 0)
            scores = sums / np.maximum(sizes, 1)[:, None] * np.minimum(sizes, EVIDENCE)[:, None]
            lists = pa.ListArray.from_arrays(np.arange(0, scores.size + 1, _CLASSES, dtype=np.int32), scores.ravel())
            kept = [batch.column(name) for name in ("id", "declared", "suffix", "host")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sizes > 0), lists],
                                             ["id", "declared", "suffix", "host", "has_text", "scores"])
    return score


def _shares(scores: Column) -> Column:
    """Log scores as probabilities."""
    top = F.array_max(scores)
    raised = F.transform(scores, lambda s: F.exp(s - top))
    return F.transform(raised, lambda p: p / F.aggregate(raised, F.lit(0.0), lambda total, x: total + x))


def _sums(column: str) -> Column:
    return F.array(*[F.sum(F.col(column)[c]) for c in range(_CLASSES)])


def _smoothed(counts: str, parent: str) -> Column:
    """Shares of the classes in `counts`, with SMOOTHING further rows that follow `parent`."""
    total = F.aggregate(counts, F.lit(SMOOTHING), lambda t, x: t + x)
    return F.zip_with(counts, parent, lambda n, p: (n + F.lit(SMOOTHING) * p) / total)


def identify(pages: DataFrame, model: np.ndarray) -> DataFrame:
    """(id, language, probability, text_language) for rows of (id, text, declared, suffix, host).

    `language` has the highest probability of all evidence together, `text_language` by the text
    alone; ties go to the first class. A text under four bytes, or null, is `und`, whatever is
    declared. Null declarations, suffixes and hosts are values of their own. Other columns are ignored.
    """
    known = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("declared", "suffix", "host")]
    kind = pages.schema["id"].dataType.simpleString()
    scored = stored(pages.select("id", "text", *known).mapInArrow(
        _scorer(model), f"id {kind}, declared string, suffix string, host string, has_text boolean, scores array<double>"), "languages")
    by_text = scored.filter("has_text").withColumn("share", _shares(F.col("scores")))
    hosts = by_text.groupBy("suffix", "host").agg(_sums("share").alias("host_n"))
    suffixes = hosts.groupBy("suffix").agg(_sums("host_n").alias("suffix_n"))
    corpus = suffixes.agg(_sums("suffix_n").alias("corpus_n")).first()
    total = np.array(corpus.corpus_n, float) if corpus.corpus_n[0] is not None else np.zeros(_CLASSES)
    overall = F.array(*map(F.lit, ((total + 1) / (total.sum() + _CLASSES)).tolist()))
    priors = (hosts.join(suffixes.withColumn("suffix_p", _smoothed("suffix_n", overall)), "suffix")
              .select("suffix", "host", _smoothed("host_n", "suffix_p").alias("prior")))
    # How likely each declaration is on a page of each language.
    declared = by_text.groupBy("declared").agg(_sums("share").alias("n"))
    reliable = declared.select("declared", F.zip_with("n", F.array(*map(F.lit, total.tolist())), lambda n, t: (n + 0.1) / (t + 1.0)).alias("fit"))
    fused = F.zip_with(F.zip_with("scores", "prior", lambda s, p: s + F.log(p)), "fit", lambda s, f: s + F.log(f))
    names = F.array(*map(F.lit, (*LANGUAGES, UNDETERMINED)))
    best = lambda shares: F.get(names, F.array_position(shares, F.array_max(shares)).cast("int") - 1)
    rows = (scored.join(priors, ["suffix", "host"], "left").join(reliable, "declared", "left")
            .withColumn("shares", _shares(fused)))
    return rows.select(
        "id", F.when(F.col("has_text"), best(F.col("shares"))).otherwise(UNDETERMINED).alias("language"),
        F.when(F.col("has_text"), F.array_max("shares")).alias("probability"),
        F.when(F.col("has_text"), best(F.col("scores"))).otherwise(UNDETERMINED).alias("text_language"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """(id, text, declared, suffix, host) of raw web pages: visible text, `<html lang>` and the address."""
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    declared = F.lower(F.regexp_extract("html", r"""(?is)<html\b[^>]*\blang\s*=\s*["']?([A-Za-z]+)""", 1))
    host = host_of(F.col("url"))
    return pages.select(F.col("page_id").alias("id"), text.alias("text"), declared.alias("declared"),
                        F.regexp_extract(host, r"[^.]*$", 0).alias("suffix"), host.alias("host"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every page of a corpus folder, with a text model fitted on its documents."""
    model = fit_text_model(corpus_table(spark, root, "documents"))
    return identify(page_evidence(corpus_table(spark, root, "pages")), model).withColumnRenamed("id", "page_id")
