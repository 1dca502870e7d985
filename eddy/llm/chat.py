"""Collapse logged snapshots of growing conversations, then render what is left.

A log that stores a conversation after every answer holds it many times, each
time a little longer.  Rolling hashes of the first turns, the first two and so on
tell which conversations begin a longer one; only conversations that begin no
other are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.tables import staged, table

#: Turns are ordered and rendered in stretches of so many turn numbers, so that no task holds more of a conversation.
STRETCH = 4096
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _prefixes(turns: DataFrame) -> DataFrame:
    """The turns with ``part``, ``place`` within it and ``prefix``: length and two hashes of the conversation so far."""
    order = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (
        turns.select("conv_id", "turn", "role", "text", F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(1 << 60)).alias("part"))
        .withColumn("place", F.row_number().over(order))
        .withColumn("one", F.xxhash64("part", "place", F.coalesce("role", F.lit("")), F.lit("\0"), F.coalesce("text", F.lit(""))))
        .withColumn("two", F.xxhash64(F.lit(7), "one", F.length("text"), F.crc32("text")))
    )
    rows = staged(
        rows.select("conv_id", "part", "place", "role", "text", "one", "two", F.bit_xor("one").over(so_far).alias("one_now"), F.bit_xor("two").over(so_far).alias("two_now")),
        "turns",
    )
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(F.count("*").alias("n"), F.bit_xor("one").alias("a"), F.bit_xor("two").alias("b"))
    before = [F.coalesce(f(c).over(earlier), F.lit(0)).alias(f"{c}_before") for f, c in ((F.sum, "n"), (F.bit_xor, "a"), (F.bit_xor, "b"))]
    parts = parts.select(F.col("conv_id").alias("conv"), F.col("part").alias("of"), *before)
    prefix = F.struct(
        (F.col("place") + F.col("n_before")).alias("n"), F.col("one_now").bitwiseXOR(F.col("a_before")).alias("a"), F.col("two_now").bitwiseXOR(F.col("b_before")).alias("b")
    )
    met = rows.join(parts, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("part") == F.col("of")))
    return met.select("conv_id", "part", "place", "role", "text", prefix.alias("prefix"))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """The turns of every conversation that begins no longer one.

    ``conversations`` has ``conv_id, turn, role, text``.  Of equal conversations
    the one with the smallest id stays.  A null role or text equals an empty one; turns
    without a number come last; repeated turns count as turns; rows without an id
    are one conversation.
    """
    turns = _prefixes(conversations)
    whole = turns.groupBy("conv_id").agg(F.max("prefix").alias("prefix"))
    kinds = whole.groupBy("prefix").agg(F.min("conv_id").alias("kept"), F.count("*").alias("copies"))
    ends = whole.select(F.col("conv_id").alias("conv"), F.col("prefix.n").alias("last"))
    # A turn that is not the last of its conversation ends a snapshot of it.
    inner = turns.select("conv_id", "prefix").join(ends, F.col("conv_id").eqNullSafe(F.col("conv"))).where("prefix.n < last").select("prefix").distinct()
    kept = kinds.join(inner, "prefix", "left_anti").select(F.col("kept").alias("conv"), "copies")
    return turns.join(kept, F.col("conv_id").eqNullSafe(F.col("conv"))).drop("conv")


def render(turns: DataFrame) -> DataFrame:
    """One text for each conversation, with marks around every turn.

    Marks within a text are broken by a space, so that no text can end its turn.
    A conversation beyond 4096 turn numbers has several rows, by ``part``.
    """
    plain = lambda c: F.replace(F.coalesce(c, F.lit("")), F.lit("<|"), F.lit("< |"))
    said = F.concat(F.lit(OPEN), plain(F.col("role")), F.lit("\n"), plain(F.col("text")), F.lit(CLOSE + "\n"))
    held = F.array_sort(F.collect_list(F.struct("place", said.alias("said"))))
    return turns.groupBy("conv_id", "part").agg(F.count("*").alias("n_turns"), F.first("copies").alias("copies"), F.array_join(held["said"], "").alias("text"))


def rendered_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """All maximal conversations, rendered for training."""
    return render(maximal_conversations(table(spark, base_dir, "conversations")))
