import random
import re

import numpy as np

from marketlake.llm import ngram_join, shingles
from marketlake.llm.ngram_join import near_duplicates


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {key: shingle_set(text) for key, text in rows}
    lead = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(lead[a], lead[b]), min(lead[a], lead[b])
                lead = {k: new if v == old else v for k, v in lead.items()}
    return sorted((key, len(sets[key]), lead[key]) for key in sets)


def invented(seed, bases=12, copies=12):
    """Families of texts with a few words changed each, some around the threshold, and texts sharing a passage."""
    rng = random.Random(seed)
    passage = [f"p{i}" for i in range(40)]
    rows = []
    for base in range(bases):
        words = [f"w{base}x{i}" for i in range(rng.choice([6, 30, 80, 150]))] + passage * (base % 3 == 0)
        for _ in range(copies):
            own = list(words)
            for _ in range(rng.randrange(6)):
                own[rng.randrange(len(own))] = f"n{rng.random()}"
            rows.append(" ".join(own))
    rows += ["one two", "ONE  two\n", "one", "", None, " \t", "one two three", "a b c d e f", "a b c d e f g", "a b c d e"]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_groups_match_brute_force(spark, monkeypatch):
    # The smaller range makes the shared passage's shingles frequent ones.
    for seed, size in ((1, 5000), (2, 3000)):
        monkeypatch.setattr(ngram_join, "RANGE_SHINGLES", size)
        rows = invented(seed)
        docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as token", "2 as first").repartition(3)
        assert sorted(map(tuple, near_duplicates(docs).collect())) == brute_force(rows)


def test_frequent_shingles_are_found(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "RANGE_SHINGLES", 2000)
    rows = [(i, f"in every one of these texts {i} and {i * i} more") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    info = docs.mapInArrow(ngram_join._sets, "doc_id bigint, n_shingles bigint, set binary, common binary")
    assert len(ngram_join._frequent(info, 400 * 6, 3)) == 2
    assert sorted(map(tuple, near_duplicates(docs).collect())) == brute_force(rows)


def test_odd_ids_and_no_rows(spark):
    text = "the same eight words stand here once more"
    rows = [(3, text), (None, text), (3, text), (3, "something else entirely"), (None, "alone without any id")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == [
        ("3", 1, "3"), ("3", 4, "3"), ("3", 4, "3"), ("None", 1, "None"), ("None", 4, "3")]
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_long_texts_hash_like_short_ones(monkeypatch):
    text = np.frombuffer(("Some words é \n" * 500 + "x" * 3000 + " end").encode(), np.uint8)
    whole = shingles.shingle_sets(text, np.array([0, len(text)]))
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 100)
    assert np.array_equal(whole[0], shingles.shingle_sets(text, np.array([0, len(text)]))[0])
