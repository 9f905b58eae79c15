"""Benchmark decontamination: which documents quote test questions and answers.

The benchmark is cut into windows of ten words, all windows go into one Aho-Corasick automaton, and
every document passes through it once. Hits are mapped back to character offsets in the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.text_bytes import corpus_table, texts

WINDOW_WORDS = 10
# Benchmark text one automaton may hold; a larger benchmark is scanned for in several passes.
AUTOMATON_BYTES = 2 << 20

# ASCII letters in lower case, digits and all bytes of non-ASCII characters stay; the rest separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))
_RESULT = ("id bigint, n_words bigint, hits array<int>, item_ids array<string>, "
           "spans array<struct<start:int,end:int>>")


def _windows(text: bytes, size: int) -> set[str]:
    """The item's windows as ' w1 w2 ... ', a byte per character."""
    words = text.translate(_WORD_BYTES).split()
    return {f" {b' '.join(words[i:i + size]).decode('latin-1')} "
            for i in range(max(1, len(words) - size + 1) if words else 0)}


def _automaton(items: list[tuple[str | None, bytes]], size: int) -> ahocorasick.Automaton | None:
    """An automaton over the windows; each pattern carries its number of words and its items' ids."""
    owners = defaultdict(set)
    for key, text in items:
        for window in _windows(text, size):
            owners[window].add(key)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for window, keys in owners.items():
        automaton.add_word(window, (window.count(" ") - 1, tuple(k for k in keys if k is not None)))
    automaton.make_automaton()
    return automaton


def _hit_words(line: str, automaton: ahocorasick.Automaton) -> tuple[list[int], set[str]]:
    """Numbers of the words inside any window occurring in ' w1 w2 ... ', and the items found."""
    found = [(end, words, keys) for end, (words, keys) in automaton.iter(line)]
    if not found:
        return [], set()
    blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    stop = np.searchsorted(blanks, [end for end, _, _ in found])
    change = np.zeros(len(blanks) + 1, np.int64)
    np.add.at(change, stop, -1)
    np.add.at(change, stop - [words for _, words, _ in found], 1)
    return np.flatnonzero(np.cumsum(change) > 0).tolist(), {key for _, _, keys in found for key in keys}


def _spans(text: bytes, hits: list[int]) -> list[dict]:
    """Character ranges of the original text covered by runs of hit words."""
    if not hits:
        return []
    words = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_WORD_BYTES))]
    numbers = np.array(hits)
    breaks = np.flatnonzero(np.diff(numbers) > 1)
    first, last = numbers[np.r_[0, breaks + 1]], numbers[np.r_[breaks, len(numbers) - 1]]
    # Characters before a byte: all bytes but the continuation bytes of UTF-8.
    before = np.r_[0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)]
    return [{"start": int(before[words[a][0]]), "end": int(before[words[b][1]])}
            for a, b in zip(first.tolist(), last.tolist())]


def _scanner(groups: list[list[tuple]], size: int):
    """Scans each batch of texts for one group of items after the other and unites the hits."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, automaton = None, None
        for batch in batches:
            rows = list(texts(batch.column("text")))
            lines = [text.translate(_WORD_BYTES).split() for text in rows]
            n_words = [len(words) for words in lines]
            lines = [f" {b' '.join(words).decode('latin-1')} " if words else "" for words in lines]
            hits, keys = [set() for _ in rows], [set() for _ in rows]
            for number, items in enumerate(groups):
                if number != held:
                    held, automaton = number, _automaton(items, size)
                for row, line in enumerate(lines if automaton else []):
                    words, found = _hit_words(line, automaton)
                    hits[row].update(words)
                    keys[row].update(found)
            hits = [sorted(words) for words in hits]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                pa.array([sorted(found) for found in keys], pa.list_(pa.string())),
                pa.array([_spans(text, words) for text, words in zip(rows, hits)],
                         pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ], ["id", "n_words", "hits", "item_ids", "spans"])
    return scan


def _item_groups(benchmark: DataFrame, item_column: str, text_column: str) -> list[list[tuple]]:
    """The benchmark's distinct items in groups small enough for an automaton each."""
    items = benchmark.select(F.col(item_column).cast("string").alias("key"),
                             F.coalesce(F.col(text_column), F.lit("")).alias("text")).distinct()
    groups, size = [[]], 0
    for row in items.orderBy("key", "text").toLocalIterator():
        text = row.text.encode()
        if groups[-1] and size + len(text) > AUTOMATON_BYTES:
            groups.append([])
            size = 0
        groups[-1].append((row.key, text))
        size += len(text)
    return groups


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text",
                   window_words: int = WINDOW_WORDS) -> DataFrame:
    """For each document the words that lie in a passage of the benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared without ASCII case. A
    window is `window_words` consecutive words of an item; an item with fewer words is one window, an
    item without words none. A document word inside any occurrence of a window is hit. Returns a row
    per input row: the id, `n_words`, `hits` (numbers of the hit words), `item_ids` (items with a
    window in the text, sorted as strings) and `spans` (character ranges of the hits in the original
    text). Null text has no words; an item without an id hits words but is not listed; repeated items
    count once. Other columns of `docs` are ignored.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    groups = _item_groups(benchmark, item_column, item_text_column)
    return rows.mapInArrow(_scanner(groups, window_words), _RESULT).withColumnRenamed("id", id_column)


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document of a corpus folder is benchmark text, and of which items."""
    found = benchmark_hits(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("bigint").alias("n_hit"),
                        F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"), "spans")
