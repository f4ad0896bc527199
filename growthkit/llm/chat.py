"""Formatting conversations for training, with a mask of the text to learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Break up control strings: a backslash more between ``<`` and ``|``. The result has no ``<|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One training text for each conversation in ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``, the code points (start,
    end exclusive) of the texts whose role is in ``learn``. Turns are sorted by
    ``turn``, then role and text. Adjacent turns of one role become one message
    whose texts a separator keeps apart, so that the turns can be read back.
    Null roles and texts count as empty, repeated rows as turns of their own, and
    rows without ``conv_id`` as one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    role = lambda at: F.get(F.col("turns"), at)["role"]
    pieces = F.transform("turns", lambda t, i: F.struct(
        F.when((i > 0) & (role(i - 1) == t["role"]), F.lit(NEXT))
        .otherwise(F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n"))).alias("before"),
        escape(t["text"]).alias("body"),
        F.when(F.coalesce(role(i + 1) == t["role"], F.lit(False)), F.lit("")).otherwise(F.lit(END + "\n")).alias("after"),
        t["role"].isin(*learn).alias("learnt")))
    messages = sorted_turns.select("conv_id", pieces.alias("pieces"))
    formatted = F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["body"], p["after"])), "")
    span = lambda start, p: F.struct(start.alias("start"), (start + F.length(p["body"])).alias("end"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    mask = F.aggregate("pieces", none, lambda seen, p: F.struct(
        (seen["at"] + F.length(p["before"]) + F.length(p["body"]) + F.length(p["after"])).alias("at"),
        F.when(p["learnt"], F.concat(seen["spans"], F.array(span(seen["at"] + F.length(p["before"]), p))))
        .otherwise(seen["spans"]).alias("spans")), lambda seen: seen["spans"])
    return messages.select("conv_id", formatted.alias("formatted"), mask.alias("loss_spans"))


def read_back(formatted: DataFrame) -> DataFrame:
    """``turns`` (role and text) and ``loss_text`` as the formatted conversations hold them."""
    parts = F.split("formatted", START.replace("|", r"\|"), -1)
    messages = F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0)))

    def turns_of(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        body = F.substring_index(F.substr(message, F.length(role) + 2), END, 1)
        return F.transform(F.split(body, NEXT.replace("|", r"\|"), -1),
                           lambda text: F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text")))

    learnt = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["end"] - s["start"])))
    return formatted.select("conv_id", "formatted", F.flatten(F.transform(messages, turns_of)).alias("turns"),
                            F.array_join(learnt, "").alias("loss_text"))
