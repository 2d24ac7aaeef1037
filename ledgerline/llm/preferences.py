"""Formatting pairs of a preferred and a rejected conversation for preference training.

The turns that both conversations begin with are rendered once, as the prompt.  What follows
makes two completions, given as segments that say which text is learned: only assistant turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|{}|>\n", "<|end|>\n"
LEARNED_ROLE = "assistant"


def _header(turn: Column) -> Column:
    start, end = TURN_START.split("{}")
    return F.concat(F.lit(start), F.coalesce(turn["role"], F.lit("")), F.lit(end))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def _segments(turns: Column) -> Column:
    """Two segments for each turn: its header, never learned, and its text with the end mark."""
    segment = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    return F.flatten(F.transform(turns, lambda t: F.array(segment(_header(t), F.lit(False)), segment(_body(t), F.coalesce(t["role"] == LEARNED_ROLE, F.lit(False))))))


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per ``pair_id``: ``prompt``, ``chosen`` and ``rejected``, and the number of ``prompt_turns``.

    ``turns`` has ``pair_id``, ``chosen`` (whether the turn belongs to the preferred
    conversation), ``turn``, ``role`` and ``text``; other columns are not used.  The completions
    are arrays of segments (``text``, ``learned``); joined, they continue the prompt.  Equal
    conversations are all prompt; a conversation without turns is an empty completion.  Null
    roles and texts are empty, turns of one number are put in order of role and text, and a null
    ``chosen`` counts as rejected.  One pair of conversations has to fit into a row.
    """
    turn = F.struct(F.col("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    preferred = F.coalesce(F.col("chosen"), F.lit(False))
    side = lambda own: F.transform(F.array_sort(F.collect_list(F.when(own, turn))), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    pairs = turns.groupBy("pair_id").agg(side(preferred).alias("chosen"), side(~preferred).alias("rejected"))
    alike = F.transform(F.arrays_zip("chosen", "rejected"), lambda t: t["chosen"].eqNullSafe(t["rejected"]))
    differs = F.array_position(alike, False)
    pairs = pairs.withColumn("prompt_turns", F.when(differs == 0, F.size("chosen")).otherwise(differs - 1).cast("int"))
    after = lambda name: F.slice(F.col(name), F.col("prompt_turns") + 1, F.greatest(F.size(name) - F.col("prompt_turns"), F.lit(0)))
    prompt = F.array_join(F.transform(F.slice("chosen", 1, F.col("prompt_turns")), lambda t: F.concat(_header(t), _body(t))), "")
    return pairs.select("pair_id", "prompt_turns", prompt.alias("prompt"), _segments(after("chosen")).alias("chosen"), _segments(after("rejected")).alias("rejected"))
