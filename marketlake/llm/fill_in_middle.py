"""Fill-in-the-middle: documents cut into prefix, middle and suffix and put in an order that trains infilling.

One match of the whole text against a repeated line keeps every repetition, so the ends of its captures
give both the number of lines and the places where the text can be cut. The cuts and the order are
drawn from a hash of the document's id, so they are the same in every run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.text_bytes import corpus_table

PREFIX, SUFFIX, MIDDLE = SENTINELS = ("<P>", "<S>", "<M>")
PLAIN, PSM, SPM = "plain", "psm", "spm"
# Characters of output gathered before they leave the Python worker.
BATCH_CHARS = 8 << 20

_LINES = regex.compile(r"([^\n]*\n|[^\n]+)*")
_SENTINEL = "|".join(SENTINELS)
_COLUMNS = ["id", "n", "form", "prefix_chars", "middle_chars", "output"]


def line_ends(text: str) -> list[int]:
    """Where each line of `text` ends, its newline included; the last line may lack one."""
    return _LINES.fullmatch(text).ends(1)


def _rearranged(key: str, text: str, seed: int, rate: int, spm_rate: int) -> tuple:
    """(lines, form, prefix and middle characters, output) of one text."""
    ends = line_ends(text)
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    first, second, whether, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or whether % 100 >= rate or any(s in text for s in SENTINELS):
        return len(ends), PLAIN, None, None, text
    start, stop = sorted(([0] + ends)[h % (len(ends) + 1)] for h in (first, second))
    prefix, middle, suffix = text[:start], text[start:stop], text[stop:]
    if order % 100 < spm_rate:
        return len(ends), SPM, start, stop - start, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return len(ends), PSM, start, stop - start, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def _transform(seed: int, rate: int, spm_rate: int):
    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size, rows = 0, 0, []
            keys, texts = batch.column("key"), batch.column("text")
            for row in range(batch.num_rows):
                rows.append(_rearranged(keys[row].as_py(), texts[row].as_py(), seed, rate, spm_rate))
                size += len(rows[-1][-1])
                if size > BATCH_CHARS or row == batch.num_rows - 1:
                    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                        pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()))]
                    yield pa.RecordBatch.from_arrays([batch.column("id")[start:row + 1], *columns], _COLUMNS)
                    start, size, rows = row + 1, 0, []
    return transform


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 7,
                   rate: int = 100, spm_rate: int = 50) -> DataFrame:
    """Each document rearranged for infilling: `n` (lines), `form`, `prefix_chars`, `middle_chars`, `output`.

    Of 100 documents about `rate` are rearranged, and of these about `spm_rate` have the suffix first
    (form `spm`), the others the prefix (`psm`). The middle is a run of whole lines, possibly none.
    Null and empty texts, and texts that hold a sentinel, stay as they are (form `plain`, no character
    counts). The draw depends on the id written as text, a null id counting as an empty one; rows that
    repeat an id are cut by the same numbers. Texts are taken whole; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("key"),
                       F.coalesce(text_column, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        _transform(seed, rate, spm_rate),
        f"id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string",
    ).withColumnRenamed("id", id_column)


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    pieces = F.split(output, _SENTINEL)
    return (F.when(form == PSM, F.concat(pieces[1], pieces[3], pieces[2]))
            .when(form == SPM, F.concat(pieces[2], pieces[3], pieces[1])).otherwise(output))


def infilling_report(spark: SparkSession, root: str) -> DataFrame:
    """How every document of a corpus folder is rearranged, with digests of the output and the restored text."""
    cut = fill_in_middle(corpus_table(spark, root, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
