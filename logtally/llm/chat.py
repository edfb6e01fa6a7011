"""Conversations as training text, with a loss mask and ordered attachments.

A turn's content is a list of typed parts.  Texts are copied with control strings
escaped; an image, a piece of audio or a document leaves one placeholder, and its
reference is recorded in the order of the placeholders, with the number of tokens
that will stand in for it.  All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.tables import hex_sha256

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: Tokens per unit of a part's size: a 28 by 28 pixel tile, a second, a page.
TOKENS_PER_UNIT = {"image": 1, "audio": 25, "document": 600}
TRAINED_ROLES = ("assistant",)

#: Beginnings of the control strings of this template and of common tokenizers.
#: Between the two groups a text may have backslashes; escaping adds one.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])(\\*)\\(\||/?s>|/?INST\])"

PART = "struct<kind: string, text: string, ref: string, size: double>"


def escaped(text: Column) -> Column:
    """The text with no control string left in it."""
    return F.regexp_replace(text, _CONTROL, r"$1$2\\$3")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def text_part(text: Column) -> Column:
    """Content with one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("size")))


def _written(content: Column) -> Column:
    """The parts' texts and placeholders in order.

    Texts next to each other are escaped together, so no control string can arise where
    they meet.
    """
    def marked(part: Column) -> Column:
        out = F.coalesce(part["text"], F.lit(""))
        for kind, placeholder in PLACEHOLDERS.items():
            out = F.when(part["kind"] == kind, F.lit(placeholder)).otherwise(out)
        return F.struct(F.coalesce(part["kind"].isin(*PLACEHOLDERS), F.lit(False)).alias("attached"),
                        out.alias("text"))

    none = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    return F.aggregate(F.transform(content, marked), none, lambda had, part: F.when(
        part["attached"], F.struct(
            F.concat(had["done"], escaped(had["open"]), part["text"]).alias("done"),
            F.lit("").alias("open"))).otherwise(
        F.struct(had["done"].alias("done"), F.concat(had["open"], part["text"]).alias("open"))),
        lambda had: F.concat(had["done"], escaped(had["open"])))


def _tokens(part: Column) -> Column:
    each = F.lit(0)
    for kind, tokens in TOKENS_PER_UNIT.items():
        each = F.when(part["kind"] == kind, F.lit(tokens)).otherwise(each)
    return F.greatest(F.ceil(F.coalesce(part["size"], F.lit(0.0)) * each), F.lit(1)).cast("long")


def formatted(turns: DataFrame) -> DataFrame:
    """One training text for each conversation.

    ``turns`` has ``conv_id, turn, role, content``, the last an array of parts with
    ``kind`` (text, image, audio or document), ``text``, ``ref`` and ``size`` (tiles,
    seconds or pages).  Returns ``conv_id, segments, formatted, attachments``.  The
    segments' texts join up to ``formatted``; ``loss`` marks those that are trained on,
    the texts of the assistant.  An attachment has ``kind, ref, tokens``; its order is
    that of the placeholders, and an unknown kind counts as text.

    Turns are ordered by ``turn``, a missing one first, then by role and content; a
    repeated row is a repeated turn.  Missing roles, texts and contents are empty, and
    rows without ``conv_id`` form one conversation.  Other columns are ignored.
    """
    content = F.coalesce(F.col("content"), F.array()).cast(f"array<{PART}>")
    grouped = turns.select("conv_id", F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), content.alias("content"))
        .alias("said")).groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    segments = F.flatten(F.transform("said", lambda t: F.array(
        F.struct(F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)).alias("text"),
                 F.lit(False).alias("loss")),
        F.struct(_written(t["content"]).alias("text"),
                 t["role"].isin(*TRAINED_ROLES).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))
    parts = F.filter(F.flatten(F.transform("said", lambda t: t["content"])),
                     lambda p: p["kind"].isin(*PLACEHOLDERS))
    return grouped.select("conv_id", segments.alias("segments"), F.transform(
        parts, lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"),
                                  _tokens(p).alias("tokens"))).alias("attachments")).select(
        "conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "")
        .alias("formatted"), "attachments")


def turns_of(formatted_text: Column) -> Column:
    """The turns of a training text, as an array of ``role, text``."""
    turns = F.slice(F.split(formatted_text, r"<\|turn\|>", -1), 2, 1 << 30)
    return F.transform(turns, lambda t: F.struct(
        unescaped(F.substring_index(t, TEXT, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain conversations (``conv_id, turn, role, text``) and describe the result.

    Everything but ``conv_id`` is read back from the training text and its loss mask.
    """
    out = formatted(turns.select("conv_id", "turn", "role",
                                 text_part(F.col("text").cast("string")).alias("content")))
    read = out.select("conv_id", "formatted", turns_of(F.col("formatted")).alias("turns"),
                      F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                               lambda s: unescaped(s["text"])), "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        hex_sha256(said).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        hex_sha256(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
