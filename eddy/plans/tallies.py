"""Jobs over the tally socket (``key value`` lines) and the student socket (``name age``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import ordering, windows
from eddy.operators.lines import parse_key_values
from eddy.sources.tables import read_table

ARRIVAL = ["received_at", "line_id"]
SESSION_GAP_SECONDS = 10


def parse_tally_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tally line with its key, 32-bit count and validity."""
    lines = read_table(spark, base_dir, "tally_lines")
    return parse_key_values(lines, "tally_key", "tally_value", keep=("line_id", "received_at"))


def valid_tallies(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_tally_lines(spark, base_dir).where("valid").drop("valid")


def _sliced(spark: SparkSession, base_dir: str, rows_per_slice: int) -> DataFrame:
    raw = read_table(spark, base_dir, "tally_lines")
    slices = ordering.plan_slices(raw.select("received_at"), "received_at", rows_per_slice)
    return ordering.with_slice(valid_tallies(spark, base_dir), "received_at", slices)


def rolling_key_sum(spark: SparkSession, base_dir: str,
                    rows_per_slice: int = ordering.DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """For every valid line, the running 64-bit sum of its key's values so far."""
    sliced = _sliced(spark, base_dir, rows_per_slice)
    summed = ordering.running_sum(sliced, "tally_value", ARRIVAL, ["tally_key"], out_sum="running_sum")
    return summed.select("line_id", "tally_key", "tally_value", "running_sum")


def _window_sum(spark: SparkSession, base_dir: str, slide: str | None) -> DataFrame:
    out = windows.window_sum(valid_tallies(spark, base_dir), ["tally_key"], "tally_value", "received_at",
                             "10 seconds", slide)
    return out.select("tally_key", "window_start", "window_end", "total", F.col("n_rows").alias("n_lines"))


def tally_tumbling_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum and count per key in 10 s processing-time windows."""
    return _window_sum(spark, base_dir, None)


def tally_sliding_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum and count per key in 10 s processing-time windows every 5 s."""
    return _window_sum(spark, base_dir, "5 seconds")


def tally_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final sum, line count and last arrival per key."""
    return valid_tallies(spark, base_dir).groupBy("tally_key").agg(
        F.sum(F.col("tally_value").cast("bigint")).alias("total"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max("received_at").alias("last_received_at"),
    )


def tally_key_sessions(spark: SparkSession, base_dir: str,
                       rows_per_slice: int = ordering.DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Per key, 10 s-gap processing-time sessions with their sum and count."""
    sliced = _sliced(spark, base_dir, rows_per_slice)
    tagged = windows.sessions(sliced, "received_at", SESSION_GAP_SECONDS, ARRIVAL, ["tally_key"])
    return tagged.groupBy("tally_key", "session_start").agg(
        (F.max("received_at") + F.expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS")).alias("session_end"),
        F.sum(F.col("tally_value").cast("bigint")).alias("total"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def parse_student_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every student line with its name, integer age and validity."""
    lines = read_table(spark, base_dir, "student_lines")
    return parse_key_values(lines, "name", "age", keep=("line_id", "received_at"))


def student_count_window(spark: SparkSession, base_dir: str, size: int = 10, min_age_exclusive: int = 10,
                         rows_per_slice: int = ordering.DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """For every ten valid student rows overall, the sum of ages above 10 (complete windows only).

    The overall row number comes from the two-level plan: per-slice counts
    are prefix-summed over the small slice table, so no single task orders
    the whole input.
    """
    raw = read_table(spark, base_dir, "student_lines")
    slices = ordering.plan_slices(raw.select("received_at"), "received_at", rows_per_slice)
    valid = parse_student_lines(spark, base_dir).where("valid")
    tagged = windows.count_windows(ordering.with_slice(valid, "received_at", slices), size, ARRIVAL, keys=())
    return (
        tagged.groupBy("window_index")
        .agg(
            F.sum(F.when(F.col("age") > min_age_exclusive, F.col("age").cast("bigint")).otherwise(F.lit(0))).alias("age_sum"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") == size)
        .drop("_n")
    )
