"""Chat formatting: conversations as one training text each, with a loss mask and attachments.

A turn's content is a list of typed parts. A visitor flattens them: text is escaped, and images, audio
and documents become placeholders in reading order, each recorded with its reference and the number of
tokens it expands to. Control strings inside texts are escaped reversibly, so no text can open or close
a turn, and the turns can be read back from the formatted text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of this template and of other common ones: <|...|>, <s>, </s>, [INST], [/INST].
_OPEN, _REST = r"([<\[])", r"(\||/?s>|/?INST\])"
# Tokens an attachment expands to per unit: image tiles, seconds of audio, document pages.
TOKENS_PER_UNIT = {"image": 576.0, "audio": 25.0, "document": 800.0}

PARTS = "array<struct<type:string,text:string,ref:string,units:double>>"


def escape(text: Column) -> Column:
    """Puts a backslash behind the first character of every control string, escaped ones included."""
    return F.regexp_replace(text, _OPEN + r"(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Takes one backslash out of every escaped control string: the inverse of `escape`."""
    return F.regexp_replace(text, _OPEN + r"\\(\\*)" + _REST, r"$1$2$3")


def text_parts(text: Column) -> Column:
    """Plain text as a list of one typed part."""
    none = F.lit(None).cast("string")
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), none.alias("ref"),
                            F.lit(None).cast("double").alias("units")))


def _flatten(parts: Column) -> Column:
    """The visitor: the parts of a turn as one text with placeholders.

    Neighbouring text parts are joined before they are escaped, as they could form a control string.
    """
    string = lambda text: text.cast("string")

    def visit(seen: Column, part: Column) -> Column:
        is_text = F.coalesce(part.type, F.lit("text")) == "text"
        closed = F.concat(seen.done, escape(seen.open), F.lit("<|"), escape(part.type), F.lit("|>"))
        return F.struct(F.when(is_text, seen.done).otherwise(closed).alias("done"),
                        F.when(is_text, F.concat(seen.open, F.coalesce(part.text, F.lit("")))).otherwise("").alias("open"))

    nothing = F.struct(string(F.lit("")).alias("done"), string(F.lit("")).alias("open"))
    return F.aggregate(parts, nothing, visit, lambda seen: F.concat(seen.done, escape(seen.open)))


def _attachments(turns: Column, rates: dict[str, float]) -> Column:
    """References and expanded token counts of all placeholders, in the order they stand in the text."""
    per_unit = F.create_map(*[F.lit(x) for pair in rates.items() for x in pair])
    return F.flatten(F.transform(turns, lambda t, number: F.transform(
        F.filter(t.parts, lambda p: F.coalesce(p.type, F.lit("text")) != "text"),
        lambda p: F.struct(number.alias("turn"), p.type.alias("type"), p.ref.alias("ref"),
                           F.ceil(F.coalesce(p.units, F.lit(1.0)) * F.coalesce(F.try_element_at(per_unit, p.type), F.lit(1.0)))
                           .alias("tokens")))))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         parts: Column | None = None, rates: dict[str, float] | None = None) -> DataFrame:
    """One row per conversation: `formatted`, `segments` (text, loss), `attachments`, `attachment_tokens`.

    `parts` is the typed content of a row (see PARTS), by default its column `text`. Rows are ordered
    by turn, null first; ties by role and content. The segments make up the formatted text; those
    with `loss` hold what assistants wrote. Null roles and texts count as empty, an attachment
    without units as one unit, of an unknown type as one token. Rows without a conversation are one
    conversation; repeated rows are turns of their own. Other columns are ignored.
    """
    content = (text_parts(F.col("text")) if parts is None else parts).cast(PARTS)
    rows = turns.select(F.col(conversation).alias("conversation"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(content, F.array().cast(PARTS)).alias("parts")).alias("row"))
    whole = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("row")).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(TURN), escape(t.role), F.lit(TEXT)), F.lit(False)),
        segment(_flatten(t.parts), t.role == "assistant"),
        segment(F.lit(END), F.lit(False)))))
    attachments = _attachments(F.col("turns"), rates or TOKENS_PER_UNIT)
    return (whole.select(F.col("conversation").alias(conversation), segments.alias("segments"),
                         attachments.alias("attachments"))
            .select(conversation, F.array_join("segments.text", "").alias("formatted"), "segments", "attachments",
                    F.aggregate("attachments", F.lit(0).cast("bigint"), lambda sum_, a: sum_ + a.tokens)
                    .alias("attachment_tokens")))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text, as an array of (role, text) with control strings unescaped."""
    chunks = F.filter(F.split(formatted, r"<\|end\|>"), lambda chunk: chunk != "")
    bodies = F.transform(chunks, lambda chunk: F.split(F.substr(chunk, F.lit(len(TURN) + 1)), r"<\|text\|>"))
    return F.transform(bodies, lambda b: F.struct(unescape(b[0]).alias("role"), unescape(b[1]).alias("text")))


def format_digest(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads turns and loss texts back from the result, as counts and digests."""
    read = (format_conversations(turns)
            .select("conv_id", F.length("formatted").cast("bigint").alias("formatted_chars"),
                    read_turns(F.col("formatted")).alias("turns"),
                    F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text)), "")
                    .alias("loss")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars")
