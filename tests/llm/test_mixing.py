import re
from collections import Counter

from pyspark.sql import functions as F

from marketlake.llm.mixing import mix_plan, mixed_texts, permuted, sized_documents, source_targets


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    target, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        level = left / sum(weight[n] for n in open_)
        full = {n for n in open_ if weight[n] * level > most * sizes[n]}
        target |= {n: most * sizes[n] for n in full} or {n: weight[n] * level for n in open_}
        left -= sum(most * sizes[n] for n in full)
        open_ = open_ - full if full else set()
    return target


def invented():
    words = lambda n, start: " ".join(f"w{start + i}" for i in range(n))
    docs = [(i, words(40 + i * 7 % 300, i * 1000), f"s{i % 4}", "x") for i in range(400)]
    docs += [(1000 + i, words(30, 900_000 + i * 50), "tiny", "x") for i in range(20)]
    return docs + [(2000, None, None, "x"), (2001, "\t \n", "blank", "x"), (2002, words(60_000, 2_000_000), None, "x")]


def test_targets_stop_at_the_cap_and_reshare_the_excess(spark):
    for sizes in ({"a": 10, "b": 500, "c": 90, None: 7, "": 1}, {"a": 5}, {"a": 0, "b": 3, "c": 0}, {"z": 1, "y": 1, "x": 1000}):
        rows = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
        found = {r.source: r.target for r in source_targets(rows).collect()}
        wanted = expected_targets(sizes)
        assert found.keys() == wanted.keys()
        assert all(abs(found[n] - wanted[n]) < 1e-6 for n in wanted), (found, wanted)


def test_permutation_covers_every_index(spark):
    for size in (1, 2, 97, 1000):
        x = spark.range(size).select("id", permuted(F.col("id"), F.lit(size), seed=4).alias("x")).collect()
        assert sorted(r.x for r in x) == list(range(size))
    assert sum(r.id == r.x for r in x) < 50


def test_mix_meets_targets_and_repeats_no_document_too_often(spark):
    docs = spark.createDataFrame(invented(), "doc_id bigint, text string, source string, slot string")
    mixed = mixed_texts(docs).collect()
    again = mixed_texts(docs.repartition(7)).collect()
    key = lambda r: r.slot
    assert sorted(mixed, key=key) == sorted(again, key=key)
    assert sorted(r.slot for r in mixed) == list(range(len(mixed)))
    size = {row[0]: len(re.findall(r"\S+", row[1] or "")) for row in invented()}
    owner = {word: row[0] for row in invented() for word in (row[1] or "").split()}
    taken = Counter(owner[word] for r in mixed for word in r.text.split(" "))
    assert all(n <= 3 * size[key] for key, n in taken.items())
    assert max(Counter(word for r in mixed for word in r.text.split(" ")).values()) <= 3
    by_source, sizes = Counter(), Counter()
    for row in invented():
        by_source[row[2]] += taken[row[0]]
        sizes[row[2]] += size[row[0]]
    for source, target in expected_targets(sizes).items():
        assert abs(by_source[source] - target) <= 128, (source, by_source[source], target)
    assert all(r.n_words == len(r.text.split(" ")) and (r.n_words == 128 or r.n_words < 128) for r in mixed)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert mixed_texts(docs).collect() == []
    sized = sized_documents(docs)
    assert mix_plan(sized, source_targets(sized)).collect() == []
