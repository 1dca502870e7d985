"""Jobs over the word socket: comma tokens, running and windowed counts, sessions.

Lines arrive in order ``(received_at, line_id)``; tokens of a line follow it
in ``position`` order.  Tokens compare as exact text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import ordering, windows
from eddy.operators.lines import tokens
from eddy.sinks.tables import delivered
from eddy.sources.tables import read_table

LINE_ARRIVAL = ["received_at", "line_id"]
TOKEN_ARRIVAL = ["received_at", "line_id", "position"]
SESSION_GAP_SECONDS = 10


def word_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "word_lines")


def word_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token of every line with its position, exactly as received."""
    return tokens(word_lines(spark, base_dir), keep=("line_id", "received_at")).select(
        "line_id", "position", "received_at", "token"
    )


def rolling_word_count(spark: SparkSession, base_dir: str,
                       rows_per_slice: int = ordering.DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """For every token occurrence, how often that exact token has occurred so far."""
    lines = word_lines(spark, base_dir)
    slices = ordering.plan_slices(lines.select("received_at"), "received_at", rows_per_slice)
    toks = ordering.with_slice(tokens(lines, keep=("line_id", "received_at")), "received_at", slices)
    counted = ordering.running_sum(toks, None, TOKEN_ARRIVAL, ["token"], out_sum=None, out_count="running_count")
    return counted.select("line_id", "position", "token", "running_count")


def word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences and distinct lines of every distinct token."""
    toks = tokens(word_lines(spark, base_dir), keep=("line_id",))
    return toks.groupBy("token").agg(
        F.count(F.lit(1)).alias("occurrences"), F.countDistinct("line_id").alias("lines")
    )


def word_windowed_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each token per 10 s processing-time window."""
    toks = windows.time_windows(tokens(word_lines(spark, base_dir), keep=("received_at",)), "received_at", "10 seconds")
    return toks.groupBy("token", "window_start", "window_end").agg(F.count(F.lit(1)).alias("occurrences"))


def line_sessions_global(spark: SparkSession, base_dir: str,
                         rows_per_slice: int = ordering.DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """All lines, unkeyed, in 10 s-gap processing-time sessions: first line and count.

    The session boundaries come from the two-level ordered plan, so the
    table is never ordered inside a single task.
    """
    lines = word_lines(spark, base_dir)
    slices = ordering.plan_slices(lines.select("received_at"), "received_at", rows_per_slice)
    sliced = ordering.with_slice(lines, "received_at", slices)
    tagged = windows.sessions(sliced, "received_at", SESSION_GAP_SECONDS, LINE_ARRIVAL, keys=())
    return tagged.groupBy("session_start").agg(
        (F.max("received_at") + F.expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS")).alias("session_end"),
        windows.first_arrived("line", LINE_ARRIVAL).alias("first_line"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def publish_lines_once(spark: SparkSession, base_dir: str,
                       publish: Callable[[DataFrame], object] | None = None) -> DataFrame:
    """Publish every line as a keyed message and return what a reader that keeps the first per key sees.

    The key is the line id, so a retried or replayed publish repeats keys
    that readers drop; see :mod:`eddy.sinks.topic`.  ``publish`` takes the messages, for
    example ``lambda m: topic.publish(m, servers, name)``; without it they are
    left as a table in the shared folder.
    """
    from eddy.sinks.topic import keyed_messages, read_once

    messages = keyed_messages(word_lines(spark, base_dir), key_col="line_id", value_col="line")
    return read_once(delivered(messages, "line-messages", publish))
