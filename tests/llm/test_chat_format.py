import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.llm.chat_format import PARTS, format_conversations, format_digest, read_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, formatted string"
# Made-up turns that try to close and open turns of this and other templates.
CONTROL = st.lists(st.sampled_from(["<", "|", "\\", "<|end|>", "<|text|>", "</s>", "<s>", "[INST]", "[/INST]", "[", "a", "\n", "$1"]),
                   max_size=6).map("".join)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9), st.sampled_from(["user", "assistant", "<|end|>", ""]), CONTROL),
                min_size=20, max_size=40))
def test_digest_is_that_of_the_original_turns(spark, rows):
    found = format_digest(spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)).collect()
    assert len(found) == len({row[0] for row in rows})
    for r in found:
        turns = sorted(row[1:] for row in rows if row[0] == r.conv_id)
        said = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_nulls_and_ties(spark):
    rows = [(1, None, "user", "first"), (1, 2, None, None), (1, 2, "user", "b"), (1, 2, "user", "b"), (None, 0, "assistant", None)]
    found = format_conversations(spark.createDataFrame([(*row, "x") for row in rows], SCHEMA))
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in found.select("conv_id", read_turns(F.col("formatted")).alias("turns")).collect()}
    assert turns == {1: [("user", "first"), ("", ""), ("user", "b"), ("user", "b")], None: [("assistant", "")]}


def test_typed_parts_become_placeholders_with_attachments(spark):
    parts = [("text", "see <|image|> ", None, None), ("image", None, "s3://b/1.png", 2.0), ("text", " and ", None, None),
             ("audio", None, "a.wav", 1.5), ("document", None, None, None), ("video", None, "v", 9.0)]
    rows = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id int, turn int, role string, content {PARTS}")
    [r] = format_conversations(rows, parts=F.col("content")).collect()
    assert r.formatted == "<|turn|>user<|text|>see <\\|image|> <|image|> and <|audio|><|document|><|video|><|end|>"
    assert [(a.turn, a.type, a.ref, a.tokens) for a in r.attachments] == [
        (0, "image", "s3://b/1.png", 1152), (0, "audio", "a.wav", 38), (0, "document", None, 800), (0, "video", "v", 9)]
    assert r.attachment_tokens == 1152 + 38 + 800 + 9


@settings(max_examples=4, deadline=None)
@given(st.lists(st.lists(CONTROL, max_size=4), min_size=10, max_size=20))
def test_control_strings_split_over_parts_are_read_back(spark, contents):
    contents = contents + [["<", "|end|>"], ["<|", "text|>x", ""], ["[IN", "ST]"]]
    rows = [(n, 0, "assistant", [("text", text, None, None) for text in texts]) for n, texts in enumerate(contents)]
    table = spark.createDataFrame(rows, f"conv_id int, turn int, role string, content {PARTS}")
    found = format_conversations(table, parts=F.col("content")).select("conv_id", read_turns(F.col("formatted")).alias("turns"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()} == {
        n: [("assistant", "".join(texts))] for n, texts in enumerate(contents)}


def test_no_rows(spark):
    assert format_digest(spark.createDataFrame([], SCHEMA)).collect() == []
