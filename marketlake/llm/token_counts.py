"""Token counts of whole texts under a public tokenizer, huge documents included.

A huge document is encoded in overlapping chunks. Two neighbours are spliced inside their overlap at a
boundary where both start a token and which is proven stable: a single space between two other
characters, which no token of a supported tokenizer spans. Where the overlap holds no such boundary it
is widened, and in the end the chunk itself; a stretch without one is encoded in one piece.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.text_bytes import corpus_table

# Characters encoded at once, and characters that neighbouring chunks share at first.
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
# Characters given to the tokenizer library per call.
CALL_CHARS = 1 << 20

_STABLE = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")


class Tokenizer:
    """`counts(texts)` and `starts(text)`: how many tokens, and at which character each begins."""

    counts: Callable[[list[str]], list[int]]
    starts: Callable[[str], list[int]]
    splits_at_spaces: bool


class PieceTokenizer(Tokenizer):
    """A sentencepiece model."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        # A space can only begin a token if no piece has one behind another character.
        self.splits_at_spaces = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def counts(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]

    def starts(self, text: str) -> list[int]:
        begins = [piece.begin for piece in self.model.encode(text, return_type="proto").pieces]
        # The library counts in UTF-8 bytes; characters are all bytes but continuation bytes.
        before = np.r_[0, np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)]
        return before[begins].tolist() if begins else []


class JsonTokenizer(Tokenizer):
    """A tokenizer file of the tokenizers library; its word patterns break before a single space."""

    splits_at_spaces = True

    def __init__(self, model: bytes):
        import tokenizers

        self.model = tokenizers.Tokenizer.from_buffer(model)
        self.model.no_truncation()
        self.model.no_padding()

    def counts(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.model.encode_batch(texts, add_special_tokens=False)]

    def starts(self, text: str) -> list[int]:
        return [start for start, _ in self.model.encode(text, add_special_tokens=False).offsets]


def open_tokenizer(name: str, model: bytes) -> Tokenizer:
    return JsonTokenizer(model) if name.endswith(".json") else PieceTokenizer(model)


def count_long(text: str, tokenizer: Tokenizer, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of `text`, encoded in overlapping chunks with the same result as in one piece."""
    if not tokenizer.splits_at_spaces:
        return tokenizer.counts([text])[0]
    total, begin, end = 0, 0, chunk
    # `begin` is where the left chunk starts, `cut` the boundary up to which tokens are counted.
    cut, left = 0, None
    while end < len(text):
        boundary = _boundary(text, cut + 1, end)
        if boundary is None:  # the rest can only be encoded in one piece
            left = None
            break
        if boundary >= end - 1:
            end, left = boundary + overlap, None
            continue
        if left is None:
            left = [begin + s for s in tokenizer.starts(text[begin:end])]
        shared = max(cut + 1, min(boundary - 1, end - overlap))
        right = [shared + s for s in tokenizer.starts(text[shared:end + chunk])]
        splice = _splice(text, shared, end, left, right)
        if splice is not None:
            total += sum(cut <= s < splice for s in left)
            cut, begin, left, end = splice, shared, right, end + chunk
            overlap = min(overlap, OVERLAP_CHARS)
        elif shared > cut + 1:
            overlap *= 4
        else:
            end, left = begin + 2 * (end - begin), None
    left = left if left is not None else [begin + s for s in tokenizer.starts(text[begin:])]
    return total + sum(s >= cut for s in left)


def _boundary(text: str, start: int, end: int) -> int | None:
    """The last stable boundary inside text[start:end], else the first one behind, if there is any."""
    found = [m.start() for m in _STABLE.finditer(text, start + 1, end - 1)]
    if found:
        return found[-1]
    match = _STABLE.search(text, max(start + 1, end - 1))
    return match and match.start()


def _splice(text: str, start: int, end: int, left: list[int], right: list[int]) -> int | None:
    """The last stable boundary in text[start:end] at which both encodings start a token.

    Some tokenizers leave the space out of the token, which then starts behind it.
    """
    common = set(left) & set(right)
    found = [m.start() if m.start() in common else m.end() for m in _STABLE.finditer(text, start + 1, end - 1)
             if m.start() in common or m.end() in common]
    return found[-1] if found else None


def _counter(name: str, model, chunk: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = open_tokenizer(name, model.value)
        for batch in batches:
            rows = [text or "" for text in batch.column("text").to_pylist()]
            counts = [0] * len(rows)
            short, size = [], 0
            for row, text in enumerate(rows):
                if len(text) > chunk:
                    counts[row] = count_long(text, tokenizer, chunk)
                    continue
                short.append(row)
                size += len(text)
                if size > CALL_CHARS:
                    _fill(counts, rows, short, tokenizer)
                    short, size = [], 0
            _fill(counts, rows, short, tokenizer)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])
    return count


def _fill(counts: list[int], rows: list[str], numbers: list[int], tokenizer: Tokenizer) -> None:
    for row, n in zip(numbers, tokenizer.counts([rows[row] for row in numbers]) if numbers else []):
        counts[row] = n


def token_counts(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
                 limit: int = 4096, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """For each document its tokens under `tokenizer_file` (.json: tokenizers, .model: sentencepiece).

    Counts are those the library gives for the whole text without begin, end or other added tokens.
    Returns a row per input row: the id, `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than
    `limit` tokens). Null text is empty and has no tokens. The file is read where the job is started
    and sent to the executors. Other columns of `docs` are ignored.
    """
    with open(tokenizer_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_column).alias("id"),
                       F.coalesce(F.octet_length(text_column), F.lit(0)).cast("bigint").alias("n_bytes"),
                       F.col(text_column).alias("text"))
    result = f"id {rows.schema['id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint"
    return (rows.mapInArrow(_counter(tokenizer_file, model, chunk_chars), result)
            .withColumnRenamed("id", id_column).withColumn("over_limit", F.col("n_tokens") > limit))


def token_report(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document of a corpus folder under the 32k piece model in $TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(corpus_table(spark, root, "documents"), model)
