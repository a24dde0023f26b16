"""Preference pairs rendered for training.

Chosen and rejected conversations mostly begin with the same turns.  These are
rendered once, as the prompt; what follows on each side becomes a completion in
segments, of which only the assistant's words count for training.

Turns are set apart by markers such as ``<|user|>`` and ``<|end|>``.  A turn that
holds ``<|`` itself gets ``<||`` in its place, so no text can pass for a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


def segments(turns: Column, trained: str) -> Column:
    """Rendered turns as ``(text, trained)``; markers that end a trained turn are trained too."""
    def one(turn: Column) -> Column:
        plain = lambda value: F.replace(F.coalesce(value, F.lit("")), F.lit("<|"), F.lit("<||"))
        role, text = plain(turn["role"]), plain(turn["text"])
        return F.array(
            F.struct(F.concat(F.lit("<|"), role, F.lit("|>\n")).alias("text"), F.lit(False).alias("trained")),
            F.struct(F.concat(text, F.lit("<|end|>\n")).alias("text"), (role == trained).alias("trained")),
        )

    return F.flatten(F.transform(turns, one))


def format_preferences(pairs: DataFrame, trained: str = "assistant") -> DataFrame:
    """Render ``pairs`` of ``pair_id``, ``chosen`` and ``rejected`` (arrays of role and text).

    Returns pair_id, prompt, chosen and rejected (arrays of text and trained),
    shared_turns, and usable: whether both sides have something to train on.
    The prompt is the longest run of turns with which both sides begin.  Null
    conversations count as empty, null roles and texts as empty strings.
    """
    empty = F.array().cast(TURNS)
    sides = pairs.select("pair_id", F.coalesce("chosen", empty).cast(TURNS).alias("c"), F.coalesce("rejected", empty).cast(TURNS).alias("r"))
    differs = F.array_position(F.zip_with("c", "r", lambda a, b: a.eqNullSafe(b)), False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("c")).cast("int")
    rest = lambda side: segments(F.slice(side, F.col("shared_turns") + 1, F.size(side)), trained)
    out = sides.withColumn("shared_turns", shared).select(
        "pair_id",
        F.array_join(F.transform(segments(F.slice("c", F.lit(1), F.col("shared_turns")), trained), lambda s: s["text"]), "").alias("prompt"),
        rest("c").alias("chosen"), rest("r").alias("rejected"), "shared_turns",
    )
    trains = lambda side: F.exists(side, lambda s: s["trained"])
    return out.withColumn("usable", trains("chosen") & trains("rejected"))
