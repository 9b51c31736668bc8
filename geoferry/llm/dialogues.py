"""Render each dialogue once from every participant's point of view, in built-in expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoferry.sources.tables import load_table

# Longer dialogues are rendered in parts of so many turns, each after so many turns that came before.
PART, CONTEXT = 256, 32


def _header(speaker: Column, perspective: Column) -> Column:
    return (F.when(speaker == perspective, F.lit("<|assistant|>\n")).when(speaker == "system", F.lit("<|system|>\n"))
            .otherwise(F.concat(F.lit("<|user name="), speaker, F.lit("|>\n"))))


def rotate(turns: DataFrame, part: int = PART, context: int = CONTEXT) -> DataFrame:
    """``conv_id, perspective, part, text, mask``: one rendering for each participant of a dialogue.

    ``turns`` has ``conv_id, turn, role, text``; the role names the speaker. The
    speaker in ``perspective`` is the assistant, ``system`` stays the system,
    and all others are users with their names. ``mask`` lists ``start, end`` (code points, end
    exclusive) of what the assistant says, with the closing mark: the part to
    train on. Dialogues are cut every ``part`` turns, by turn number, so no task holds
    an endless one. A later part begins with the dialogue's first system message and the last ``context`` turn numbers
    before it, which its mask leaves out. Marks that a text itself holds lose their first character, so no text can
    end its turn or begin another. Repeated rows count once; of two texts for one turn both are
    kept, by name and text. A missing role reads ``unknown``, a missing text is empty, a missing turn comes
    first. Turns without ``conv_id`` belong to no dialogue and are left out, and a dialogue
    of the system alone has no participant. Other columns are ignored.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"<(?=\|(end|assistant|system|user name=[^|]*)\|>)", "")
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / part), F.lit(0)).cast("int").alias("part"),
        F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), text.alias("text"), F.lit(True).alias("new")).alias("said"))
    known = rows.select("conv_id", "part").distinct()
    told = F.col("said").withField("new", F.lit(False))
    recent = rows.where(F.pmod(F.col("said.turn"), F.lit(part)) >= part - context).select("conv_id", (F.col("part") + 1).alias("part"), told.alias("said"))
    opening = rows.where("said.role = 'system'").groupBy("conv_id").agg(F.min(F.struct("part", "said")).alias("_first"))
    opening = known.join(opening, "conv_id").where("part > _first.part").select(
        "conv_id", "part", F.col("_first.said").withField("new", F.lit(False)).alias("said"))
    earlier = recent.join(known, ["conv_id", "part"], "left_semi").unionByName(opening)
    parts = rows.unionByName(earlier).groupBy("conv_id", "part").agg(F.array_sort(F.collect_set("said")).alias("said"))
    speakers = (rows.select("conv_id", F.col("said.role").alias("perspective")).where("perspective <> 'system'").distinct())
    seen = parts.join(speakers, "conv_id")
    pieces = F.transform("said", lambda s: F.struct(
        _header(s["role"], F.col("perspective")).alias("header"), F.concat(s["text"], F.lit("<|end|>")).alias("body"),
        ((s["role"] == F.col("perspective")) & s["new"]).alias("own")))
    rendered = seen.select("conv_id", "perspective", "part", pieces.alias("pieces"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begins = state["at"] + F.char_length(piece["header"])
        ends = begins + F.char_length(piece["body"])
        span = F.struct(begins.alias("start"), ends.alias("end"))
        return F.struct((ends + 1).alias("at"), F.when(piece["own"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["header"], p["body"])), "\n")
    return rendered.select("conv_id", "perspective", "part", text.alias("text"),
                           F.aggregate("pieces", start, step, lambda state: state["spans"]).alias("mask"))


def conversation_perspectives(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation from the view of each of its speakers."""
    return rotate(load_table(spark, tables, "conversations"))
