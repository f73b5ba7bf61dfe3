"""Chat turns with typed content parts, formatted as training text.

A visitor walks the parts of a message in order: text is written out, and an
image, audio clip or document becomes a placeholder. The attachments behind the
placeholders are listed in the same order, with the tokens each expands to.

Control strings start with ``<|``. Inside texts a backslash goes before every
backslash and between ``<`` and ``|``, so no text can forge a control string
and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
# Tokens for each unit of an attachment: image tiles, seconds of audio, pages.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 600}
PARTS = "array<struct<kind:string,text:string,ref:string,units:int>>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")),
                     F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_part(text: Column) -> Column:
    """The content of a message that is only text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(0).alias("units"))).cast(PARTS)


def _visit(part: Column) -> Column:
    """A part as it stands in the formatted text; an unknown kind counts as text."""
    return F.when(part["kind"].isin(*UNIT_TOKENS), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))) \
        .otherwise(escape(part["text"]))


def _tokens(part: Column) -> Column:
    cost = F.lit(0)
    for kind, tokens in UNIT_TOKENS.items():
        cost = F.when(part["kind"] == kind, tokens).otherwise(cost)
    return (F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(1)) * cost).cast("long")


def format_conversations(messages: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", parts: str = "parts") -> DataFrame:
    """One row per conversation: its training text, loss mask and attachments.

    ``parts`` is an array of (kind, text, ref, units). Returns ``conv_id``,
    ``formatted``, ``loss`` (start and length in code points of every text that
    an assistant wrote, control strings excluded) and ``attachments`` (turn,
    kind, ref, tokens) in the order of their placeholders. Null parts, texts
    and roles are empty; repeated rows are repeated turns; equal turn numbers
    are ordered by role and content.
    """
    content = F.coalesce(F.col(parts), F.array()).cast(PARTS)
    speaker = F.coalesce(F.col(role), F.lit(""))
    rows = messages.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), speaker.alias("role"),
        F.concat(F.lit(TURN), escape(speaker), F.lit(BODY)).alias("head"),
        F.array_join(F.transform(content, _visit), "").alias("body"),
        F.transform(F.filter(content, lambda p: p["kind"].isin(*UNIT_TOKENS)), lambda p: F.struct(
            p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p).alias("tokens"))).alias("files"))
    so_far = (Window.partitionBy("conv_id").orderBy("turn", "role", "body", "files")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    length = F.char_length("head") + F.char_length("body") + len(END)
    placed = rows.withColumn("start", F.sum(length).over(so_far) - len(END) - F.char_length("body"))
    talks = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "start", "turn", "role", "head", "body", "files"))).alias("pieces"))
    return talks.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
        .alias("formatted"),
        F.transform(F.filter("pieces", lambda p: p["role"] == "assistant"), lambda p: F.struct(
            p["start"].cast("int").alias("start"), F.char_length(p["body"]).alias("length"))).alias("loss"),
        F.flatten(F.transform("pieces", lambda p: F.transform(p["files"], lambda f: F.struct(
            p["turn"].alias("turn"), f["kind"].alias("kind"), f["ref"].alias("ref"),
            f["tokens"].alias("tokens"))))).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, texts as they were."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(t, BODY, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, BODY, -1), END, 1)).alias("text")))


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["length"]))), "")
