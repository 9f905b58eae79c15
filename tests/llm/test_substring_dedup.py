import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marketlake.llm import substring_dedup
from marketlake.llm.substring_dedup import repeated_passages
from marketlake.llm.suffix_arrays import common_prefixes, suffix_array


def shared(a, b):
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_suffix_arrays_and_common_prefixes_match_sorting():
    rng = random.Random(4)
    texts = [bytes(rng.choice(b"ab\x00") for _ in range(rng.randrange(1, 90))) for _ in range(150)]
    texts += [b"", b"a", b"a" * 70, b"abcabcabc" * 12, b"\xff\x00" * 30, bytes(range(256)) * 2]
    for text in texts:
        data = np.frombuffer(text, np.uint8)
        order = suffix_array(data)
        expected = sorted(range(len(text)), key=lambda i: text[i:])
        assert order.tolist() == expected
        assert common_prefixes(data, order).tolist() == [
            shared(text[expected[k - 1]:], text[expected[k]:]) if k else 0 for k in range(len(text))]


def brute_force(rows, length):
    data = [(key, (text or "").encode()) for key, text in rows]
    times = Counter(text[i:i + length] for _, text in data for i in range(len(text) - length + 1))
    found = []
    for key, text in data:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if times[text[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = [i for i in range(len(text)) if gone[i] and (i == 0 or not gone[i - 1])]
        rest = bytes(b for b, g in zip(text, gone) if not g)
        found.append((str(key), len(text), sum(gone), len(spans), hashlib.sha256(rest).hexdigest()))
    return sorted(found)


def invented(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(rng.randrange(8, 60)) for _ in range(8)]
    rows = [prose(rng.randrange(40)) + rng.choice(["", " "]) + rng.choice(passages)[rng.randrange(9):] + prose(rng.randrange(30))
            for _ in range(120)]
    rows += ["z" * 150, "xyz" * 40, None, "", "short", passages[0], passages[0], rows[3], rows[4][:-1], "q" * 99, "q" * 100]
    return [*enumerate(rows), (None, rows[5]), (3, passages[1])]


def test_spans_match_brute_force(spark, monkeypatch):
    for seed, length, shard in ((1, 100, 1 << 20), (2, 40, 900)):
        monkeypatch.setattr(substring_dedup, "SHARD_BYTES", shard)
        monkeypatch.setattr(substring_dedup, "BLOCK_STRINGS", 90)
        monkeypatch.setattr(substring_dedup, "MERGED_SHARDS", 1)
        rows = invented(seed)
        docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as key", "'x' as spans").repartition(4)
        found = [(str(r.doc_id), r.n_bytes, sum(s.end - s.first for s in r.spans), len(r.spans), r.kept_sha256)
                 for r in repeated_passages(docs, length=length).collect()]
        assert sorted(found) == brute_force(rows, length)


def test_no_rows(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_texts_with_the_same_short_key_stay_apart(spark, monkeypatch):
    texts = ["a" * 30, "b" * 30, "b" * 30, "cd" * 9, "once only"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    whole = sorted(map(str, repeated_passages(docs, length=20).collect()))
    monkeypatch.setattr(substring_dedup, "_key", lambda text: F.ascii(text).cast("bigint") % 2)
    assert sorted(map(str, repeated_passages(docs, length=20).collect())) == whole
