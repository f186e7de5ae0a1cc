"""Format preference pairs for training: one prompt and two masked completions.

A chosen and a rejected conversation usually begin with the same turns. The longest common
beginning is rendered once, as the prompt; what follows on either side is its completion. Loss is
wanted only on what the assistant says in the completions, so each comes with the character
spans that count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How a turn is written.
TURN = "<|{role}|>\n{text}<|end|>\n"

TRAINED_ROLE = "assistant"


def _turns(side: str) -> Column:
    """The turns of one side in order. Repeated rows count once."""
    return F.array_sort(F.collect_set(F.when(F.col("side") == side, F.struct("turn", "role", "text"))))


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _tail() -> Column:
    return F.lit(TURN.split("{text}")[1])


def render(turns: Column) -> Column:
    """The text of an array of turns."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], _tail())), "")


def trained_spans(turns: Column) -> Column:
    """Where in the rendered text the loss counts: the texts of the assistant's turns with their
    end marks, as structs of ``start`` and ``end`` characters."""
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_head(turn))
        end = start + F.length(turn["text"]) + F.length(_tail())
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(
            turn["role"] == TRAINED_ROLE, F.array_append(state["spans"], span))
            .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add,
                       lambda state: state["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair of conversations.

    Takes one row per turn: ``pair_id``, ``side`` (chosen or rejected), ``turn``, ``role`` and
    ``text``. Null roles and texts count as empty; turns without a number come first; equal
    numbers are ordered by role and text; repeated rows count once; other sides and columns are
    ignored. Returns ``pair_id``, ``prompt``, ``prompt_turns``, and for both sides the completion
    (``chosen``, ``rejected``) and its trained spans (``chosen_spans``, ``rejected_spans``).
    ``usable`` tells whether both completions have something to train on and differ; a pair
    with a missing side, or whose one side only continues the other, is returned as not usable.
    """
    filled = turns.select("pair_id", "side", "turn", F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"))
    pairs = filled.where(F.col("side").isin("chosen", "rejected")).groupBy("pair_id").agg(
        _turns("chosen").alias("a"), _turns("rejected").alias("b"))
    shorter = F.least(F.size("a"), F.size("b"))
    same = F.zip_with(F.slice("a", 1, shorter), F.slice("b", 1, shorter), lambda x, y: (
        x["role"] == y["role"]) & (x["text"] == y["text"]))
    differs = F.array_position(same, False)
    pairs = pairs.withColumn("prompt_turns", F.when(differs > 0, differs.cast("int") - 1)
                             .otherwise(shorter))
    rest = {name: F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side), F.lit(1)))
            for name, side in (("chosen", "a"), ("rejected", "b"))}
    formed = pairs.select(
        "pair_id", render(F.slice("a", 1, F.col("prompt_turns"))).alias("prompt"), "prompt_turns",
        *[render(x).alias(name) for name, x in rest.items()],
        *[trained_spans(x).alias(f"{name}_spans") for name, x in rest.items()])
    return formed.withColumn("usable", (F.size("chosen_spans") > 0) & (F.size("rejected_spans") > 0)
                             & (F.col("chosen") != F.col("rejected")))
