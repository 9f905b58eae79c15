import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.llm.fill_in_middle import fill_in_middle, line_ends, restored

SCHEMA = "doc_id bigint, text string, output string"
# Made-up texts with every kind of line end, half sentinels and whole ones.
TEXTS = st.lists(st.sampled_from(["\n", "\r", "a b", "é", "日本", "<", "<P", "P>", "S>", "<M>", "\\", " ", " "]), max_size=9).map("".join)


def expected(key, text, rate=100, spm=50):
    """The same rule, spelled out: count lines one by one and slice."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h1, h2, h3, h4 = (int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= rate:
        return len(lines), "plain", None, None, text
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h4 % 100 < spm:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@settings(max_examples=6, deadline=None)
@given(st.lists(TEXTS, min_size=30, max_size=60))
def test_every_text_is_cut_by_the_rule_and_restored(spark, texts):
    docs = spark.createDataFrame([(key, text, "x") for key, text in enumerate(texts)], SCHEMA)
    for rate in (100, 40):
        found = fill_in_middle(docs, rate=rate).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
        assert len(found) == len(texts)
        for r in found:
            assert tuple(r)[1:-1] == expected(r.doc_id, texts[r.doc_id], rate) and r.back == texts[r.doc_id]


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "a\nb"), (None, "a\nb"), (3, "line\n" * 300_000), (3, "x" * 2_000_000)]
    found = fill_in_middle(spark.createDataFrame([(*row, None) for row in rows], SCHEMA)).collect()
    wanted = [(key, *expected("" if key is None else key, text or "")) for key, text in rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, wanted))
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []


def test_line_ends():
    assert line_ends("") == [] and line_ends("\n\na") == [1, 2, 3] and line_ends("a\n") == [2]
