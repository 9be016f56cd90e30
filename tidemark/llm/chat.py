"""Format conversations of typed content parts as training text, and read them back.

A turn holds parts: text, images, audio and documents. A visitor flattens them in order; each
attachment becomes a placeholder in the text, its reference is recorded, and it counts as the
tokens that it will expand to. Control strings inside texts are escaped, so no text can end
its turn or start another one, and parsing restores every turn exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"

#: A turn's content parts. ``units`` is what an attachment's token count depends on:
#: tiles of an image, seconds of audio, pages of a document.
PARTS_TYPE = "array<struct<kind:string,text:string,ref:string,units:int>>"

#: Tokens that one unit of an attachment expands to; unknown kinds keep one token per part.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}

# What opens a control string of this template or of common chat models' templates, with the
# backslashes that an earlier escape put behind its first character.
_CONTROL = r"([<\[])(\\*)(?=\||/?s>|/?INST\])"


def escape_text(text: Column) -> Column:
    """Put one more backslash behind the first character of every control string."""
    return F.regexp_replace(text, _CONTROL, r"$1$2\\")


def unescape_text(text: Column) -> Column:
    """Undo :func:`escape_text`."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\(?=\||/?s>|/?INST\])", "$1$2")


def text_parts(text: Column) -> Column:
    """A turn of one text part."""
    nothing = F.lit(None)
    return F.array(
        F.struct(F.lit("text").alias("kind"), text.alias("text"), nothing.alias("ref"), nothing.alias("units"))
    ).cast(PARTS_TYPE)


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def visit_parts(parts: Column) -> Column:
    """The turn's text: text parts escaped, attachments as placeholders such as ``<|image|>``."""

    def visit(part: Column) -> Column:
        kind = F.regexp_replace(part["kind"], "[^A-Za-z0-9_-]", "_")
        return F.when(_is_text(part), escape_text(F.coalesce(part["text"], F.lit("")))).otherwise(
            F.concat(F.lit("<|"), kind, F.lit("|>"))
        )

    return F.array_join(F.transform(F.coalesce(parts, F.array().cast(PARTS_TYPE)), visit), "")


def attachments(parts: Column) -> Column:
    """Array of (kind, ref, tokens), one for each placeholder in its order."""

    def expand(part: Column) -> Column:
        rate = F.lit(1)
        for kind, tokens in TOKENS_PER_UNIT.items():
            rate = F.when(part["kind"] == kind, tokens).otherwise(rate)
        tokens = F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(1)) * rate
        return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), tokens.cast("long").alias("tokens"))

    whole = F.coalesce(parts, F.array().cast(PARTS_TYPE))
    return F.transform(F.filter(whole, lambda part: ~_is_text(part)), expand)


def format_conversations(turns: DataFrame, *, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, parts).

    ``segments`` is the training text cut into (text, loss): loss is true for exactly the
    contents of the learned role's turns. ``attachments`` lists all placeholders' references
    and ``attachment_tokens`` sums their expanded tokens. Turns are ordered by number, then
    role and text, so ties and repeated rows have one result and each stays. A NULL role or
    text counts as empty, a NULL turn comes first, and NULL conv_ids form one conversation.

    A conversation's text is one value, so its turns meet in one task.
    """
    visited = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            visit_parts(F.col("parts")).alias("text"),
            attachments(F.col("parts")).alias("attachments"),
        ).alias("visited"),
    )
    whole = visited.groupBy("conv_id").agg(F.sort_array(F.collect_list("visited")).alias("turns"))

    def segments(turn: Column) -> Column:
        def piece(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        head = F.concat(F.lit(TURN), escape_text(turn["role"]), F.lit(BODY))
        return F.array(
            piece(head, F.lit(False)),
            piece(turn["text"], turn["role"] == learned_role),
            piece(F.lit(END), F.lit(False)),
        )

    listed = F.flatten(F.transform("turns", lambda turn: turn["attachments"]))
    return whole.select(
        "conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), listed.alias("attachments")
    ).withColumn(
        "attachment_tokens",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda total, part: total + part["tokens"]),
    )


def formatted_text(segments: Column) -> Column:
    """The whole training text."""
    return F.array_join(F.transform(segments, lambda piece: piece["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text that the loss covers, as it was before escaping."""
    learned = F.filter(segments, lambda piece: piece["loss"])
    return F.array_join(F.transform(learned, lambda piece: unescape_text(piece["text"])), "")


def parse_turns(formatted: Column) -> Column:
    """Array of (role, text) read back from a formatted text."""

    def turn(piece: Column) -> Column:
        halves = F.split(piece, r"<\|body\|>", 2)
        text = F.regexp_replace(halves[1], r"<\|end\|>\z", "")
        return F.struct(unescape_text(halves[0]).alias("role"), unescape_text(text).alias("text"))

    pieces = F.split(formatted, r"<\|turn\|>", -1)
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def read_back(conversations: DataFrame) -> DataFrame:
    """Digest what formatted conversations hold, parsed from the output itself.

    ``turns_sha256`` covers role, line break, text and line break of every turn in order;
    ``loss_sha256`` and ``loss_chars`` cover the text under the loss.
    """
    turns = F.array_join(
        F.transform("parsed", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), ""
    )
    return (
        conversations.select(
            "conv_id", loss_text(F.col("segments")).alias("loss"), formatted_text(F.col("segments")).alias("formatted")
        )
        .withColumn("parsed", parse_turns(F.col("formatted")))
        .select(
            "conv_id",
            F.size("parsed").cast("long").alias("n_turns"),
            F.sha2(F.encode(turns, "UTF-8"), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2(F.encode("loss", "UTF-8"), 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
