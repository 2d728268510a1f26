"""Preference pairs for training: one shared prompt and two completions with loss masks.

A chosen and a rejected conversation usually begin alike. Their longest common prefix of turns is rendered once, as the
prompt. The turns after it are rendered for each side. Masks say which characters of a completion train the
model: those of assistant turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = conversations.where("pair_id is not null and turn is not null").groupBy("pair_id").agg(F.array_sort(F.collect_set(turn)).alias(name))
    return rows.withColumn(name, F.transform(name, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(TURN_START), t["role"], F.lit("\n"), t["text"], F.lit(TURN_END))), "")


def _trained_spans(turns: Column) -> Column:
    """Start and end character of each assistant turn's text and end mark within the rendered turns."""
    head = F.length(F.lit(TURN_START)) + 1
    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))

    def step(state: Column, t: Column) -> Column:
        start = state["at"] + head + F.length(t["role"])
        end = start + F.length(t["text"]) + len(TURN_END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(t["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, empty, step, lambda state: state["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Formats pairs of conversations, both tables with one row per turn (pair_id, turn, role, text).

    Returns pair_id, n_shared turns, prompt, and for either side its completion and the spans of it that are trained on. Pairs
    without a counterpart are left out, as are pairs that are equal. If one side is the beginning of the other, the last
    shared assistant turn is not part of the prompt, so that neither completion is empty. Repeated turns count once; a
    NULL text is empty and a NULL role is the user's.
    """
    pairs = _turns(chosen, "c").join(_turns(rejected, "r"), "pair_id").where(F.col("c") != F.col("r"))
    differs = F.expr("filter(sequence(0, least(size(c), size(r)) - 1), i -> c[i] <> r[i])[0]")
    pairs = pairs.withColumn("n_shared", F.coalesce(differs, F.least(F.size("c"), F.size("r")) - 1))
    prompt, rest = F.slice("c", F.lit(1), F.col("n_shared")), {n: F.slice(n, F.col("n_shared") + 1, F.size(n)) for n in ("c", "r")}
    return pairs.select(
        "pair_id",
        "n_shared",
        _rendered(prompt).alias("prompt"),
        _rendered(rest["c"]).alias("chosen"),
        _trained_spans(rest["c"]).alias("chosen_spans"),
        _rendered(rest["r"]).alias("rejected"),
        _trained_spans(rest["r"]).alias("rejected_spans"),
    )
