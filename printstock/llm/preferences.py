"""Formats pairs of conversations for preference training.

The turns that the chosen and the rejected conversation share from the start are
the prompt, rendered once; what follows are the two completions, each in segments
that are marked as trained on or masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written: a head with its role, the text, and an end.
HEAD, END = "<|%s|>\n", "<|end|>\n"
#: Turn numbers that one row spans, so that a conversation of any length is never gathered in one place.
SPAN = 256


def _turns(conversations: DataFrame, side: str) -> DataFrame:
    turn = F.struct(F.coalesce(F.col("role").cast("string"), F.lit("user")).alias("role"),
                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), turn.alias(side))


def _prompt(turns: Column) -> Column:
    """The shared turns as one text."""
    written = F.transform(F.filter(turns, lambda t: t.shared), lambda t: F.concat(F.format_string(HEAD, t.chosen.role), t.chosen.text, F.lit(END)))
    return F.array_join(written, "")


def _completion(turns: Column, side: str) -> Column:
    """The turns of one side after the prompt; only what the assistant says is trained on, not the heads."""
    own = F.filter(turns, lambda t: ~t.shared & t[side].isNotNull())
    return F.flatten(F.transform(own, lambda t: F.array(
        F.struct(F.format_string(HEAD, t[side].role).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(t[side].text, F.lit(END)).alias("text"), (t[side].role == "assistant").alias("trained")))))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Prompt and both completions of each pair that ``chosen`` and ``rejected`` (conv_id, turn, role, text) form.

    (conv_id, part, prompt, chosen, rejected): ``prompt`` is a text, a completion an
    array of (text, trained), whose texts joined are what the model reads.  A pair is
    one row, part 0, unless its turn numbers span more than ``SPAN``; then its rows, in
    the order of ``part``, continue each other.  If one conversation only continues the
    other, the shorter one's completion is an empty array.  Conversations that are
    equal, or on one side only, are no pairs and give no rows.

    A null role counts as the user, a null text as empty; a null turn comes before all
    others.  Of several rows for a turn the first in the order of role and text counts.
    """
    said = _turns(chosen, "chosen").unionByName(_turns(rejected, "rejected"), allowMissingColumns=True)
    both = said.groupBy("conv_id", "turn").agg(F.min("chosen").alias("chosen"), F.min("rejected").alias("rejected"))
    both = both.withColumn("at", F.struct(F.col("turn").isNotNull().alias("given"), "turn"))
    pairs = both.groupBy("conv_id").agg(
        F.min(F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("at"))).alias("split"),
        F.coalesce(F.floor(F.min("turn") / SPAN), F.lit(0)).alias("first"),
        F.count("chosen").alias("n_chosen"), F.count("rejected").alias("n_rejected"))
    pairs = pairs.where("split is not null and n_chosen > 0 and n_rejected > 0")
    part = F.coalesce(F.floor(F.col("turn") / SPAN) - F.col("first"), F.lit(0)).alias("part")
    turns = both.join(pairs, "conv_id").select("conv_id", part, F.struct("at", (F.col("at") < F.col("split")).alias("shared"), "chosen", "rejected").alias("turn"))
    rows = turns.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return rows.select("conv_id", "part", _prompt(F.col("turns")).alias("prompt"),
                       *(_completion(F.col("turns"), side).alias(side) for side in ("chosen", "rejected")))
