"""Conversations as training text, with a loss mask, from Spark expressions only.

Each run of turns of one role becomes one block:

    <|im_start|>role<|im_sep|>text<|im_next|>text<|im_end|>

Control strings of this and other common templates that occur inside a text are broken up by a
backslash after their first character, and a backslash is doubled, so that every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
#: A backslash, or the first character of <|, <s>, </s>, <<SYS>>, <</SYS>>, [INST] or [/INST].
SPECIAL = r"\\|<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"
ESCAPED = r"([\\<\[])\\"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, SPECIAL, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1")


def parts(text: Column, mark: str) -> Column:
    return F.split(text, mark.replace("|", r"\|"))


def segment(text: Column, learned: Column | bool = False) -> Column:
    return F.struct(text.alias("text"), (F.lit(learned) if isinstance(learned, bool) else learned).alias("learned"))


def block_segments(block: Column) -> Column:
    """Template marks and texts of a block, each with whether the model learns it."""
    learned = block["role"] == LEARNED_ROLE
    head = F.array(segment(F.concat(F.lit(START), escape(block["role"]), F.lit(SEP))))
    body = F.flatten(F.transform(block["texts"], lambda t, i: F.array(
        segment(F.when(i > 0, NEXT).otherwise("")), segment(escape(t), learned))))
    return F.concat(head, body, F.array(segment(F.lit(END))))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, segments (array of text and learned) and formatted, the segments' texts
    joined. Turns stand in the order of turn, then role, then text, with null turns first; repeated
    rows are kept, null roles and texts count as empty, and rows without conv_id form one
    conversation. No turns give no rows.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    heads = F.filter(F.sequence(F.lit(0), F.size("turns") - 1),
                     lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]))
    blocks = F.transform("heads", lambda at, k: F.struct(
        F.get("turns", at)["role"].alias("role"),
        F.transform(F.slice("turns", at + 1, F.coalesce(F.get("heads", k + 1), F.size("turns")) - at),
                    lambda t: t["text"]).alias("texts")))
    merged = sorted_turns.withColumn("heads", heads).select("conv_id", blocks.alias("blocks"))
    out = merged.select("conv_id", F.flatten(F.transform("blocks", block_segments)).alias("segments"))
    return out.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    blocks = F.filter(parts(formatted, START), lambda b, i: i > 0)

    def turns_of(block: Column) -> Column:
        role = unescape(F.substring_index(block, SEP, 1))
        texts = F.get(parts(F.substring_index(block, END, 1), SEP), F.lit(1))
        return F.transform(parts(texts, NEXT), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


def learned_texts(segments: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"]))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what can be read back from formatted conversations."""
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            F.array_join(learned_texts(F.col("segments")), "").alias("learned"))
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                       F.char_length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("bigint").alias("formatted_chars"))
