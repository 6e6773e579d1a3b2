"""Preference pairs for training: one shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<|turn|>", "\n", "<|end|>\n"


def turns(conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` with its ``turns`` (role, text) in order; repeated rows count once."""
    rows = conversations.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    plain = F.transform(ordered, lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    return rows.groupBy("conv_id").agg(plain.alias("turns"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(turn.role, F.lit("")), F.lit(ROLE_END))


def _body(turn: Column) -> Column:
    """A turn's text; a marker of the template inside it is broken up by a space."""
    return F.replace(F.coalesce(turn.text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t), F.lit(TURN_END))), "")


def _trained(turns: Column) -> Column:
    """Character spans [start, end) of the assistant's words and end marks in the rendered turns."""
    span = "array<struct<start:int,end:int>>"
    none = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))

    def follow(state: Column, turn: Column) -> Column:
        start = state.at + F.length(_head(turn))
        end = start + F.length(_body(turn)) + len(TURN_END)
        here = F.array(F.struct(start.alias("start"), end.alias("end"))).cast(span)
        return F.struct(
            end.alias("at"),
            F.when(turn.role == "assistant", F.concat(state.spans, here)).otherwise(state.spans).alias("spans"),
        )

    return F.aggregate(turns, none, follow, lambda s: s.spans)


def preference_pairs(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Render pairs of conversations, given as arrays of (role, text).

    The longest run of leading turns that both share becomes ``prompt``, rendered
    once. What follows on either side becomes ``chosen_text`` and
    ``rejected_text``; ``chosen_spans`` and ``rejected_spans`` name the characters
    that count in the loss: the assistant's turns. ``n_prompt_turns`` is the length
    of the shared run. Other columns stay, and the two arrays are dropped.

    A null conversation counts as one without turns. Equal conversations give
    empty completions. Null roles and texts are rendered as empty and equal each other.
    """
    empty = lambda name: F.coalesce(F.col(name), F.array().cast(pairs.schema[name].dataType))
    made = ("prompt", "n_prompt_turns", "chosen_text", "chosen_spans", "rejected_text", "rejected_spans")
    kept = [F.col(f"`{c}`") for c in pairs.columns if c not in (chosen, rejected, *made)]
    both = pairs.select(*kept, empty(chosen).alias("_c"), empty(rejected).alias("_r"))
    shorter = F.least(F.size("_c"), F.size("_r"))
    alike = F.zip_with(F.slice("_c", F.lit(1), shorter), F.slice("_r", F.lit(1), shorter), lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(alike, F.lit(False)).cast("int")
    both = both.withColumn("n_prompt_turns", F.when(differs > 0, differs - 1).otherwise(shorter))
    rest = lambda name: F.slice(name, F.col("n_prompt_turns") + 1, F.size(name))
    return both.select(
        *kept,
        _render(F.slice("_c", F.lit(1), F.col("n_prompt_turns"))).alias("prompt"),
        "n_prompt_turns",
        _render(rest("_c")).alias("chosen_text"),
        _trained(rest("_c")).alias("chosen_spans"),
        _render(rest("_r")).alias("rejected_text"),
        _trained(rest("_r")).alias("rejected_spans"),
    )
