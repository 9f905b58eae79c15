import random
import re

from marketlake.llm import decontamination
from marketlake.llm.decontamination import benchmark_hits

SCHEMA = "doc_id bigint, text string, n_words int"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, size):
    found = []
    for key, text, _ in docs:
        own, hits, ids = words(text), set(), set()
        for item, question in items:
            asked = words(question)
            for start in range(max(1, len(asked) - size + 1) if asked else 0):
                window = asked[start:start + size]
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hits.update(range(at, at + len(window)))
                        ids |= {str(item)} if item is not None else set()
        found.append((key, len(own), sorted(hits), sorted(ids)))
    return sorted(found)


def invented(seed):
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice(["A", "b", "É", "7"]) + rng.choice([" ", "-", ", ", ""]) for _ in range(n))
    docs = [(i, text(rng.randrange(60)), 0) for i in range(80)] + [(90, None, 1), (91, "", 1), (92, "a" * 90_000, 1)]
    items = [(i, text(rng.randrange(12))) for i in range(20)] + [(None, "b é 7 a"), (3, None), (3, "-"), (4, "7 a b"), (4, "7 a b")]
    return docs, items


def rows(spark, docs, items, size):
    found = benchmark_hits(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id bigint, text string"),
                           window_words=size)
    return found.collect()


def test_hits_match_brute_force(spark):
    docs, items = invented(5)
    found = rows(spark, docs, items, 4)
    assert sorted((r.doc_id, r.n_words, r.hits, r.item_ids) for r in found) == brute_force(docs, items, 4)


def test_large_benchmarks_take_several_automatons(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 40)
    docs, items = invented(6)
    found = rows(spark, docs, items, 4)
    assert sorted((r.doc_id, r.n_words, r.hits, r.item_ids) for r in found) == brute_force(docs, items, 4)


def test_spans_point_into_the_original_text(spark):
    text = "Étude: -- The QUICK, brown fox! jumps; end"
    [found] = rows(spark, [(1, text, 0)], [(9, "the quick brown fox jumps")], 4)
    assert [text[s.start:s.end] for s in found.spans] == ["The QUICK, brown fox! jumps"]


def test_empty_tables(spark):
    assert rows(spark, [], [(1, "a")], 4) == []
    assert [r.hits for r in rows(spark, [(1, "a", 0)], [], 4)] == [[]]
