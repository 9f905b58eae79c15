import os

from pyspark.sql import functions as F

from marketlake.llm.language_id import fit_text_model, identify, page_evidence

SCHEMA = "id bigint, text string, declared string, suffix string, host string, scores int"


def test_held_out_documents_are_identified(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).filter("length(text) > 100")
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    model = fit_text_model(docs.filter(half == 0))
    held_out = docs.filter(half == 1).select(F.col("doc_id").alias("id"), "text", F.lit(None).cast("string").alias("declared"),
                                             F.lit("").alias("suffix"), F.lit("").alias("host"))
    found = identify(held_out, model).join(docs, F.col("id") == F.col("doc_id"))
    right, total = found.agg(F.avg((F.col("language") == F.col("lang")).cast("int")), F.count("*")).first()
    assert total > 300 and right > 0.98


def test_declarations_and_hosts_decide_where_the_text_does_not(spark):
    # Invented words, the same few per language.
    words = {"de": "der und nicht ist ", "en": "the and with this ", "es": "los una para con ", "fr": "les une pour avec "}
    labelled = spark.createDataFrame([(text * 20, name) for name, text in words.items() for _ in range(5)], "text string, lang string")
    model = fit_text_model(labelled)
    rows = [(i, words[name] * 9, name, "net", f"{name}.net", 0) for i, name in enumerate(list(words) * 20)]
    rows += [(100, "0000", "fr", "net", "fr.net", 0), (101, "0000", None, "net", "es.net", 0), (102, None, "de", None, None, 0),
             (103, words["en"] * 50, "de", "net", "de.net", 0), (104, "abc", "en", "net", "en.net", 0), (104, words["es"], None, None, None, 0)]
    found = [(r.id, r.language) for r in identify(spark.createDataFrame(rows, SCHEMA), model).filter("id >= 100").collect()]
    assert sorted(found) == [(100, "fr"), (101, "es"), (102, "und"), (103, "en"), (104, "es"), (104, "und")]
    assert identify(spark.createDataFrame([], SCHEMA), model).collect() == []


def test_page_evidence(spark):
    html = '<!DOCTYPE html><HTML class=a lang="en-GB"><script>var x = "</p>";</script><p>Some <b>text</b></p>'
    pages = spark.createDataFrame([(1, "https://www.Example.org/a", html), (2, None, None)], "page_id bigint, url string, html string")
    first, second = page_evidence(pages).orderBy("id").collect()
    assert (first.text.split(), first.declared, first.suffix, first.host) == (["Some", "text"], "en", "org", "www.example.org")
    assert (second.text, second.declared, second.suffix, second.host) == (None, None, "", "")
