"""Chat training text from conversation event logs, in SQL functions alone.

A log holds what happened to messages: ``message`` opens one, ``delta`` adds streamed text to it,
``edit`` replaces its text and ``regenerate`` empties it for the deltas that follow.  The final text
of a message is its last opening, edit or regeneration with the deltas after it.

The template is ``<|start|>role<|text|>text<|end|>`` and a newline per turn.  Inside roles and texts a
backslash is doubled and ``<|`` becomes ``<\\|``, so no text can hold a control string, and dropping the
backslash before each escaped character gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def turns_as_events(conversations: DataFrame) -> DataFrame:
    """Finished conversations (``conv_id``, ``turn``, ``role``, ``text``) as a log: each row opens its own
    message, also where turns repeat."""
    repeat = F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("role", "text"))
    return conversations.select(
        "conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"),
        F.struct("turn", repeat.alias("repeat")).alias("message_id"), "role", "text",
    )


def final_messages(events: DataFrame) -> DataFrame:
    """Fold a log into one row per message: ``conv_id``, ``place`` (first ``seq``), ``message_id``, ``role``, ``text``.
    Null texts are empty; a message keeps the first role it was given, or an empty one."""
    reset = F.max(F.when(F.col("kind") != "delta", F.col("seq")))
    part = F.struct("seq", F.coalesce("text", F.lit("")).alias("text"), (F.col("kind") == "regenerate").alias("cleared"))
    folded = events.groupBy("conv_id", "message_id").agg(
        F.min("seq").alias("place"), reset.alias("reset"), F.min_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        F.sort_array(F.collect_list(part)).alias("parts"),
    )
    last = F.filter("parts", lambda p: (F.col("reset").isNull() | (p["seq"] >= F.col("reset")) | p["seq"].isNull()) & ~p["cleared"])
    return folded.select(
        "conv_id", "place", "message_id", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(last, lambda p: p["text"]), "").alias("text"),
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, and ``loss_spans``, the UTF-8 byte ranges
    (``start``, ``stop``) of the assistant's texts, on which a model is trained."""
    head, body = F.concat(F.lit(START), escape(F.col("role")), F.lit(TEXT)), escape(F.col("text"))
    turns = messages.select("conv_id", "place", "message_id", "role", F.concat(head, body, F.lit(END)).alias("turn"), F.octet_length(head).alias("head"))
    upto = Window.partitionBy("conv_id").orderBy("place", "message_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stop = F.sum(F.octet_length("turn").cast("long")).over(upto)
    placed = turns.withColumn("stop", stop).withColumn("start", F.col("stop") - F.octet_length("turn"))
    ordered = F.sort_array(F.collect_list(F.struct("start", "turn", "role", (F.col("start") + F.col("head")).alias("from"), (F.col("stop") - len(END)).alias("to"))))
    learned = F.filter("turns", lambda t: t["role"] == LEARNED_ROLE)
    return placed.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id",
        F.array_join("turns.turn", "").alias("formatted"),
        F.transform(learned, lambda t: F.struct(t["from"].alias("start"), t["to"].alias("stop"))).alias("loss_spans"),
    )


def parse(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""
    turns = F.slice(F.split(formatted, r"<\|end\|>\n"), 1, F.size(F.split(formatted, r"<\|end\|>\n")) - 1)
    return F.transform(turns, lambda t: _turn(F.split(t, r"<\|text\|>")))


def _turn(parts: Column) -> Column:
    role = F.replace(parts[0], F.lit(START), F.lit(""))
    return F.struct(unescape(role).alias("role"), unescape(parts[1]).alias("text"))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    raw = formatted.cast("binary")
    cut = F.transform(loss_spans, lambda s: F.substring(raw, (s["start"] + 1).cast("int"), (s["stop"] - s["start"]).cast("int")).cast("string"))
    return unescape(F.array_join(cut, ""))
