import os

import pytest

from marketlake.llm.token_counts import count_long, open_tokenizer, token_counts

FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
# Texts made up to make splicing hard: no spaces, runs of spaces, control strings, many bytes per character.
HARD = ["a" * 3000, "one  two   three " * 90, "日本語 テキスト " * 200, "x</s> [INST] " * 150, "line\nline\ttab é " * 200,
        " " * 1500, "▁ ▁▁ x ▁" * 200, "The quick brown fox, it's 12345 times. " * 60]


def opened(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return open_tokenizer(name, file.read())


@pytest.mark.parametrize("name", FILES)
def test_spliced_chunks_count_like_the_whole_text(name):
    tokenizer = opened(name)
    for text in HARD:
        for chunk in (90, 700):
            assert count_long(text, tokenizer, chunk, 16) == tokenizer.counts([text])[0], text[:30]


@pytest.mark.parametrize("name", FILES)
def test_counts_of_a_table_with_odd_rows(spark, name):
    rows = list(enumerate(HARD)) + [(50, None), (51, ""), (None, "a b"), (1, HARD[1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "0 as n_tokens")
    found = token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], name), limit=500, chunk_chars=1000).collect()
    counts = opened(name).counts([text or "" for _, text in rows])
    expected = [(key, len((text or "").encode()), n, n > 500) for (key, text), n in zip(rows, counts)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("name", FILES)
def test_long_stretches_without_a_boundary_are_encoded_a_few_times_at_most(name, monkeypatch):
    tokenizer, encoded = opened(name), []
    starts = tokenizer.starts
    monkeypatch.setattr(tokenizer, "starts", lambda text: encoded.append(len(text)) or starts(text))
    for text in ("ab" * 100_000, ("x" * 30_000 + " y ") * 6, "a b" + "-" * 90_000 + " end"):
        encoded.clear()
        assert count_long(text, tokenizer, 1000, 16) == tokenizer.counts([text])[0]
        assert sum(encoded) < 3 * len(text)
