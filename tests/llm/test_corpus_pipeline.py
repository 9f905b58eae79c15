import random

import corpus_pipeline
from marketlake.llm.mixing import stored


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    rng = random.Random(8)
    # Invented words per language, and a made-up benchmark passage.
    words = {"en": ["the", "and", "with", "this", "from"], "fr": ["les", "une", "pour", "avec", "dans"]}
    prose = lambda lang, n=60: " ".join(rng.choice(words[lang]) + str(rng.randrange(90)) for _ in range(n))
    clean = [(i, prose(lang), lang, f"s{i % 3}") for i, lang in enumerate(["en", "fr"] * 30)]
    question = prose("en", 14)
    extra = [(100, clean[0][1].replace(" ", "\n"), "en", "s0"), (101, clean[1][1] + " more", "fr", "s0"),
             (102, f"{prose('en')} {question} {prose('en')}", "en", "s1"), (103, None, "en", None)]
    docs = [(*row, len(row[1] or "")) for row in clean + extra]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, question)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns, ids = left.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stored(stage(spark, left, str(tmp_path)), "test")
        assert left.columns == columns
        ids.append({r.doc_id for r in left.collect()})
    kept = set(range(60))
    assert ids == [kept | {100, 101, 102}, kept | {101, 102}, kept | {102}, kept]
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {doc for r in mixed for doc in r.doc_ids} <= kept and sum(r.n_words for r in mixed) > 0


def test_rows_that_share_an_id_are_judged_on_their_own(spark, tmp_path):
    prose = lambda *words: " ".join(words * 12)
    first, second = prose("the", "cat", "and", "this", "dog"), prose("from", "with", "that", "have", "been")
    rows = [(5, first), (5, first), (7, first + " "), (7, second), (None, second), (None, prose("they", "were", "not", "there"))]
    docs = stored(spark.createDataFrame([(*row, "en", "s", 0) for row in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint"), "test")
    for stage in (corpus_pipeline.without_copies, corpus_pipeline.without_near_copies):
        left = [r.text.strip() for r in stage(spark, docs, str(tmp_path)).collect()]
        assert sorted(left) == sorted({text.strip() for _, text in rows})
    assert corpus_pipeline.known_languages(spark, docs, str(tmp_path)).count() == 6
