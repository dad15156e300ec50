r"""Format conversations for training, with a mask of the text to learn from.

A run of turns by one role opens with ``<|turn:ROLE|>`` and a line feed, has
``<|more|>`` between its turns and closes with ``<|end|>``. Inside texts and
roles a backslash stands before each backslash and within each ``<|`` and ``|>``,
so no text can act as a mark and everything can be read back. All of it is
done by Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Keep marks out of a text."""
    for plain, escaped in (("\\", "\\\\"), ("<|", "<\\|"), ("|>", "|\\>")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Return (conv_id, formatted, segments), a row for each conversation.

    ``segments`` are (text, learn): the formatted text in pieces, of which those with
    ``learn`` are the loss mask, one for each turn of the assistant. Turns are sorted by number, then
    role and text; equal rows are turns of their own. A null text or role counts as
    empty, a null turn comes first, and turns with a null conv_id make one conversation.
    A conversation becomes one string, so it has to fit into one.
    """
    parts = F.struct(turns[turn].alias("turn"), F.coalesce(turns[role].cast("string"), F.lit("")).alias("role"),
                     F.coalesce(turns[text].cast("string"), F.lit("")).alias("text"))
    talks = (turns.select(turns[conv_id].alias("conv_id"), parts.alias("turn")).groupBy("conv_id")
             .agg(F.sort_array(F.collect_list("turn")).alias("turns")))

    def pieces(x: Column, i: Column) -> Column:
        goes_on = (i > 0) & (F.get(F.col("turns"), i - 1)["role"] == x["role"])
        opened = F.concat(F.when(i > 0, F.lit("<|end|>")).otherwise(F.lit("")), F.lit("<|turn:"), escape(x["role"]), F.lit("|>\n"))
        return F.array(
            F.struct(F.when(goes_on, F.lit("<|more|>")).otherwise(opened).alias("text"), F.lit(False).alias("learn")),
            F.struct(escape(x["text"]).alias("text"), (x["role"] == LEARNED_ROLE).alias("learn")))

    last = F.array(F.struct(F.lit("<|end|>").alias("text"), F.lit(False).alias("learn")))
    made = talks.select("conv_id", F.concat(F.flatten(F.transform("turns", pieces)), last).alias("segments"))
    return made.select(F.col("conv_id").alias(conv_id), F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """Return the turns (role, text) of a formatted conversation."""
    def run(block: Column) -> Column:
        head = F.substring_index(block, "|>\n", 1)
        role = unescape(F.substring(head, len("<|turn:") + 1, 1 << 30))
        body = F.substring(block, F.char_length(head) + 4, F.char_length(block))
        return F.transform(F.split(body, r"<\|more\|>", -1), lambda x: F.struct(role.alias("role"), unescape(x).alias("text")))

    blocks = F.split(formatted, r"<\|end\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), run))


def learned_text(segments: Column) -> Column:
    """Return all text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda x: x["learn"]), lambda x: unescape(x["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return digests of what can be read back from the output."""
    made = format_conversations(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                              learned_text(F.col("segments")).alias("learned"))
    listed = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return made.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
                       F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
