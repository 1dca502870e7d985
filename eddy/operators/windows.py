"""Time, session and count windows with incremental (partial) aggregation.

Time windows are half-open and aligned to the epoch; an empty window emits
nothing.  Grouping by ``(key, window)`` lets Spark aggregate each partition
before the shuffle, so only one partial row per key and window crosses the
network however hot the key is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.operators import ordering


def min_with_nan(col: str) -> Column:
    """Smallest value, or NaN when any value is NaN (Spark's ``min`` skips NaN)."""
    return F.when(F.max(F.isnan(F.col(col)).cast("int")) == 1, F.lit(float("nan"))).otherwise(F.min(col))


def last_arrived(value_col: str, order: Sequence[str]) -> Column:
    """``value_col`` of the row that is last in ``order``."""
    return F.max_by(F.col(value_col), F.struct(*[F.col(o) for o in order]))


def first_arrived(value_col: str, order: Sequence[str]) -> Column:
    """``value_col`` of the row that is first in ``order``."""
    return F.min_by(F.col(value_col), F.struct(*[F.col(o) for o in order]))


_UNIT_MICROS = {
    "millisecond": 1_000, "milliseconds": 1_000,
    "second": 1_000_000, "seconds": 1_000_000,
    "minute": 60_000_000, "minutes": 60_000_000,
    "hour": 3_600_000_000, "hours": 3_600_000_000,
    "day": 86_400_000_000, "days": 86_400_000_000,
}


def duration_micros(text: str) -> int:
    """Microseconds of a duration written ``'<number> <unit>'``, e.g. ``'15 seconds'``."""
    number, unit = text.split()
    return int(number) * _UNIT_MICROS[unit.lower()]


def time_windows(df: DataFrame, time_col: str, size: str, slide: str | None = None) -> DataFrame:
    """Add ``window_start`` / ``window_end`` for every epoch-aligned window holding the row.

    Windows are ``[start, start + size)`` with ``start`` a multiple of the
    slide.  Sliding windows repeat the row once per window it belongs to
    (``size / slide`` times).  Plain integer arithmetic on microseconds.
    """
    size_us = duration_micros(size)
    slide_us = duration_micros(slide) if slide else size_us
    if size_us % slide_us:
        raise ValueError("the window size must be a multiple of the slide")
    pos = F.unix_micros(F.col(time_col))
    last_start = pos - F.pmod(pos, F.lit(slide_us))
    if slide_us == size_us:
        start = last_start
    else:
        first_start = last_start - F.lit(size_us - slide_us)
        start = F.explode(F.sequence(first_start, last_start, F.lit(slide_us)))
    return (
        df.withColumn("_ws", start)
        .withColumn("window_start", F.timestamp_micros("_ws"))
        .withColumn("window_end", F.timestamp_micros(F.col("_ws") + F.lit(size_us)))
        .drop("_ws")
    )


def _pane_windows(panes: DataFrame, keys: Sequence[str], size_us: int, slide_us: int) -> DataFrame:
    """Expand per-pane partials (``_pane`` = pane start in microseconds) into every
    window of ``size_us`` sliding by ``slide_us`` that contains the pane.

    The copies go straight to the task of their window.  Panes of one window lie
    in different tasks, so combining copies before that shuffle would hold all
    of a task's copies in memory and merge next to none.
    """
    n = size_us // slide_us
    first = F.col("_pane") - F.lit(size_us - slide_us)
    starts = F.explode(F.sequence(first, F.col("_pane"), F.lit(slide_us)))
    return (
        panes.withColumn("_ws", starts)
        .withColumn("window_start", F.timestamp_micros("_ws"))
        .withColumn("window_end", F.timestamp_micros(F.col("_ws") + F.lit(size_us)))
        .drop("_ws", "_pane")
        .repartition(*keys, "window_start")
    ) if n > 1 else panes


def _pane_start(time_col: str, slide_us: int) -> Column:
    pos = F.unix_micros(F.col(time_col))
    return pos - F.pmod(pos, F.lit(slide_us))


def window_min_last(df: DataFrame, keys: Sequence[str], value_col: str, time_col: str,
                    order: Sequence[str], size: str, slide: str | None = None) -> DataFrame:
    """Per key and time window: lowest value (NaN if any), time of the last-arrived row, row count.

    Sliding windows are computed from panes: rows are first reduced per key
    and slide-sized pane, and only those partials are copied into the
    ``size / slide`` windows that contain each pane.
    """
    size_us = duration_micros(size)
    slide_us = duration_micros(slide) if slide else size_us
    if size_us % slide_us:
        raise ValueError("the window size must be a multiple of the slide")
    last_key = F.struct(*[F.col(o) for o in order], F.col(time_col).alias("_t"))
    panes = df.groupBy(*keys, _pane_start(time_col, slide_us).alias("_pane")).agg(
        F.max(F.isnan(value_col).cast("int")).alias("_nan"),
        F.min(value_col).alias("_min"),
        F.max(last_key).alias("_last"),
        F.count(F.lit(1)).alias("_n"),
    )
    if slide_us == size_us:
        windowed = (
            panes.withColumn("window_start", F.timestamp_micros("_pane"))
            .withColumn("window_end", F.timestamp_micros(F.col("_pane") + F.lit(size_us)))
            .drop("_pane")
        )
        merged = windowed
    else:
        merged = _pane_windows(panes, keys, size_us, slide_us).groupBy(*keys, "window_start", "window_end").agg(
            F.max("_nan").alias("_nan"), F.min("_min").alias("_min"), F.max("_last").alias("_last"),
            F.sum("_n").alias("_n"),
        )
    return merged.select(
        *keys, "window_start", "window_end",
        F.when(F.col("_nan") == 1, F.lit(float("nan"))).otherwise(F.col("_min")).alias("min_" + value_col),
        F.col("_last._t").alias("last_" + time_col),
        F.col("_n").cast("bigint").alias("n_rows"),
    )


def window_sum(df: DataFrame, keys: Sequence[str], value_col: str, time_col: str,
               size: str, slide: str | None = None) -> DataFrame:
    """Per key and time window: 64-bit sum of ``value_col`` and row count (pane-based when sliding)."""
    size_us = duration_micros(size)
    slide_us = duration_micros(slide) if slide else size_us
    if size_us % slide_us:
        raise ValueError("the window size must be a multiple of the slide")
    panes = df.groupBy(*keys, _pane_start(time_col, slide_us).alias("_pane")).agg(
        F.sum(F.col(value_col).cast("bigint")).alias("_sum"), F.count(F.lit(1)).alias("_n"),
    )
    if slide_us == size_us:
        merged = (
            panes.withColumn("window_start", F.timestamp_micros("_pane"))
            .withColumn("window_end", F.timestamp_micros(F.col("_pane") + F.lit(size_us)))
            .drop("_pane")
        )
    else:
        merged = _pane_windows(panes, keys, size_us, slide_us).groupBy(*keys, "window_start", "window_end").agg(
            F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"),
        )
    return merged.select(*keys, "window_start", "window_end", F.col("_sum").cast("bigint").alias("total"),
                         F.col("_n").cast("bigint").alias("n_rows"))


def count_windows(df: DataFrame, size: int, order: Sequence[str], keys: Sequence[str] = (),
                  slice_col: str = ordering.SLICE, out: str = "window_index") -> DataFrame:
    """Number rows per key in ``order`` and add ``index div size`` as the window.

    Uses the two-level row index, so no key (and, unkeyed, no table) is
    ordered inside one task.  Callers keep only windows with ``size`` rows.
    """
    indexed = ordering.row_index(df, order, keys, slice_col, out="_idx")
    return indexed.withColumn(out, F.floor(F.col("_idx") / F.lit(size)).cast("bigint")).drop("_idx")


def sessions(df: DataFrame, time_col: str, gap_seconds: int, order: Sequence[str], keys: Sequence[str] = (),
             slice_col: str = ordering.SLICE, out: str = "session_start") -> DataFrame:
    """Tag rows with the start of their gap session (rows exactly one gap apart merge)."""
    return ordering.session_starts(df, time_col, gap_seconds * 1_000_000, order, keys, slice_col, out)
