"""Order-dependent aggregates without sending a key, or all rows, to one task.

Rolling sums, the previous row, the row index, the last *n* values and a
global watermark all depend on rows that came *earlier* in some order.  The
textbook plan, ``Window.partitionBy(key).orderBy(order)``, moves every row of
a key into one task; with no key it moves the whole table into one task.
Neither survives a key that holds a third of all rows.

Every function here uses a two-level plan instead:

1. Rows are tagged with a *slice*: the order's leading time column divided
   into ranges that hold at most about ``rows_per_slice`` rows
   (:func:`plan_slices`).
2. The exact computation runs per ``(key, slice)`` with a window function,
   so a hot key is spread over as many tasks as it has slices.
3. A summary with one row per ``(key, slice)`` carries what each slice
   contributes (a count, a sum, a maximum, its last row); a window over the
   summary, per key and ordered by slice, gives what all *earlier* slices
   contribute.  The summary is the only thing ordered per key, and its size
   is bounded by the number of slices, not by the number of rows.
4. The summary is joined back on ``(key, slice)`` and combined with the
   in-slice result.

The row branch is shuffled on ``(key, slice)`` only where it is not already
partitioned that way; the summary branch aggregates before its shuffle, so
only one partial row per task and ``(key, slice)`` crosses the network.  Both branches read the input, so an
expensive input that feeds several ordered passes should be written once
with :func:`materialize`.  The order columns must be unique within a key so
that results are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE = "_slice"

# Largest number of rows per slice.  At a few hundred bytes a row this keeps
# one (key, slice) window partition within a few hundred MB of memory.
DEFAULT_ROWS_PER_SLICE = 2_000_000

# Smaller tables are cut into about this many slices per core, so that even
# unkeyed ordered passes use the whole cluster; slices never go below
# MIN_ROWS_PER_SLICE rows, which bounds the size of the per-slice summary.
SLICES_PER_CORE = 4
MIN_ROWS_PER_SLICE = 10_000

# A key with more rows is worked on slice by slice where Python takes its rows in order.
BUSY_ROWS = 100_000


def _position(col: str, data_type: T.DataType) -> Column:
    """A bigint that grows with the column: microseconds for timestamps."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(col).cast("timestamp"))
    return F.col(col).cast("bigint")


# Shares of the rows at which the time span is cut into stretches.  The outer
# ones keep rows with a wrong clock, which can lie years away, to themselves.
_TAILS = [1e-5, 1e-4, 1e-3, 1e-2]
_SHARES = [*_TAILS, *[k / 64 for k in range(1, 64)], *[1 - x for x in reversed(_TAILS)]]


@dataclass(frozen=True)
class Slices:
    """A rising map from positions to slices: stretches of equal slices, each with a width of its own."""

    starts: tuple[int, ...]
    widths: tuple[int, ...]
    firsts: tuple[int, ...]

    @classmethod
    def over(cls, stretches: Sequence[tuple[int, int, int]]) -> Slices:
        """Slices of stretches that follow each other, each given by its start, its end and the width of its slices."""
        counts = [math.ceil((high - low) / width) for low, high, width in stretches]
        return cls(tuple(s[0] for s in stretches), tuple(s[2] for s in stretches), (0, *accumulate(counts[:-1])))

    def of(self, position: Column) -> Column:
        def among(low: int, high: int) -> Column:
            if high - low == 1:
                inside = F.floor((position - F.lit(self.starts[low])) / F.lit(self.widths[low])).cast("bigint")
                return F.lit(self.firsts[low]).cast("bigint") + F.greatest(inside, F.lit(0).cast("bigint"))
            middle = (low + high) // 2
            return F.when(position < self.starts[middle], among(low, middle)).otherwise(among(middle, high))

        return F.when(position.isNotNull(), among(0, len(self.starts)))


def plan_slices(df: DataFrame, time_col: str, rows_per_slice: int = DEFAULT_ROWS_PER_SLICE,
                spread: bool = True) -> Slices:
    """Cut the span of ``time_col`` into slices of at most about ``rows_per_slice`` rows.

    The cuts follow the rows, not the clock: quantiles of the column divide the
    span into stretches, and each is divided evenly by the rows it holds.  Then
    the rows of every slice are counted, and slices with more than twice the
    target are cut again until none is left, except where one instant alone has
    more.  A burst gets narrow slices, and one reading from the far future does
    not push all others into one slice.  Slices are smaller when there would be
    fewer than a few per core (unless ``spread`` is off: operators that call
    Python once per ``(key, slice)`` and stream replays, whose slices are
    micro-batches, want few large slices).  Pass the raw table here so that the
    scan reads only that column.
    """
    pos = _position(time_col, df.schema[time_col].dataType)
    shares = F.array(*[F.lit(x) for x in _SHARES])
    row = df.agg(F.count(pos).alias("n"), F.min(pos).alias("lo"), F.max(pos).alias("hi"),
                 F.percentile_approx(pos, shares, 100_000).alias("cuts")).first()
    if not row or not row["n"]:
        return Slices((0,), (1,), (0,))
    n = int(row["n"])
    target = rows_per_slice
    if spread:
        cores = df.sparkSession.sparkContext.defaultParallelism
        target = min(rows_per_slice, max(MIN_ROWS_PER_SLICE, math.ceil(n / (SLICES_PER_CORE * cores))))
    stretches: list[tuple[int, int, int]] = []
    bounds = [(0.0, int(row["lo"])), *zip(_SHARES, map(int, row["cuts"])), (1.0, int(row["hi"]) + 1)]
    (low_share, low), most = bounds[0], 0.0
    for share, high in bounds[1:]:
        # Stretches join until they fill a slice.
        rows, span = (share - low_share) * n, high - low
        if span <= 0 or (share < 1 and rows < target):
            continue
        stretches.append((low, high, max(1, math.ceil(span / max(1, math.ceil(rows / target))))))
        low_share, low, most = share, high, max(most, rows)
    # No slice holds more than its stretch, so short stretches need no count.
    while most > 2 * target:
        slices = Slices.over(stretches)
        # Only slices that hold too many rows, and more than one instant, come to the driver.
        counted = df.groupBy(slices.of(pos).alias("slice")).agg(F.count(pos).alias("rows"), F.min(pos).alias("lo"), F.max(pos).alias("hi"))
        full = counted.where((F.col("rows") > 2 * target) & (F.col("lo") < F.col("hi"))).orderBy("slice").collect()
        if not full:
            return slices
        stretches = _cut_again(stretches, slices.firsts, full, target)
    return Slices.over(stretches)


def _cut_again(stretches: list[tuple[int, int, int]], firsts: tuple[int, ...], full: list, target: int) -> list[tuple[int, int, int]]:
    """Replace every full slice by a stretch of narrower ones, two for each target's worth of its rows."""
    out, ahead = [], list(reversed(full))
    for (low, high, width), first, end in zip(stretches, firsts, [*firsts[1:], math.inf]):
        at = low
        while ahead and ahead[-1]["slice"] < end:
            found = ahead.pop()
            start = low + (found["slice"] - first) * width
            if start > at:
                out.append((at, start, width))
            at = min(start + width, high)
            out.append((start, at, max(1, (found["hi"] - found["lo"] + 1) * target // (2 * found["rows"]))))
        if at < high:
            out.append((at, high, width))
    return out


def with_slice(df: DataFrame, time_col: str, slices: Slices | int, out: str = SLICE) -> DataFrame:
    """Tag rows with their slice; a number cuts the span into slices of that width."""
    pos = _position(time_col, df.schema[time_col].dataType)
    of = slices.of(pos) if isinstance(slices, Slices) else F.floor(pos / F.lit(slices)).cast("bigint")
    return df.withColumn(out, of)


def _in_slice(keys: Sequence[str], slice_col: str, order: Sequence[str]) -> Window:
    return Window.partitionBy(*keys, slice_col).orderBy(*order)


def _over_slices(keys: Sequence[str], slice_col: str) -> Window:
    return Window.partitionBy(*keys).orderBy(slice_col)


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """Join on equal columns of the same names, where null equals null; keeps the left ones."""
    renamed = right.withColumnsRenamed({c: f"_right_{c}" for c in on})
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_right_{c}")) for c in on])
    return left.join(renamed, same, how).drop(*[f"_right_{c}" for c in on])


def _attach(rows: DataFrame, prior: DataFrame, keys: Sequence[str], slice_col: str) -> DataFrame:
    return null_safe_join(rows, prior, [*keys, slice_col], "left")


def joined_slices(df: DataFrame, keys: Sequence[str], slice_col: str = SLICE, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """Join the slices of every key of at most ``busy_rows`` rows into one.

    Work done once per ``(key, slice)`` then grows with the rows, not with the
    keys times the slices.  Adds ``_busy``: true for the other keys, whose slices stay.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    # At most one busy key for every busy_rows rows of the table.
    busy = F.broadcast(counts.where(F.col("_rows") > busy_rows).select(*keys, F.lit(True).alias("_busy")))
    marked = null_safe_join(df, busy, keys, "left").withColumn("_busy", F.coalesce("_busy", F.lit(False)))
    return marked.withColumn(slice_col, F.when(F.col("_busy"), F.col(slice_col)).otherwise(F.lit(0)))


def running_max(df: DataFrame, value_col: str, order: Sequence[str], keys: Sequence[str] = (),
                slice_col: str = SLICE, out: str = "running_max", inclusive: bool = True) -> DataFrame:
    """Largest ``value_col`` over the key's rows up to this one in ``order``.

    With ``inclusive=False`` only strictly earlier rows count (null for the
    first row).  With no ``keys`` the maximum runs over the whole table.
    """
    base = df
    frame_end = 0 if inclusive else -1
    w_in = _in_slice(keys, slice_col, order).rowsBetween(Window.unboundedPreceding, frame_end)
    rows = base.withColumn("_in_max", F.max(value_col).over(w_in))
    summary = base.groupBy(*keys, slice_col).agg(F.max(value_col).alias("_slice_max"))
    w_prior = _over_slices(keys, slice_col).rowsBetween(Window.unboundedPreceding, -1)
    prior = summary.select(*keys, slice_col, F.max("_slice_max").over(w_prior).alias("_prior_max"))
    return (
        _attach(rows, prior, keys, slice_col)
        .withColumn(out, F.greatest("_in_max", "_prior_max"))
        .drop("_in_max", "_prior_max")
    )


def running_sum(df: DataFrame, value_col: str | None, order: Sequence[str], keys: Sequence[str] = (),
                slice_col: str = SLICE, out_sum: str | None = "running_sum",
                out_count: str | None = None) -> DataFrame:
    """Running sum (as bigint) and/or count of the key's rows up to and including this one."""
    base = df
    w_in = _in_slice(keys, slice_col, order).rowsBetween(Window.unboundedPreceding, 0)
    w_prior = _over_slices(keys, slice_col).rowsBetween(Window.unboundedPreceding, -1)
    rows = base
    slice_aggs: list[Column] = []
    prior_cols: list[Column] = []
    finals: dict[str, Column] = {}
    if out_sum:
        value = F.col(value_col).cast("bigint")
        rows = rows.withColumn("_in_sum", F.sum(value).over(w_in))
        slice_aggs.append(F.sum(value).alias("_slice_sum"))
        prior_cols.append(F.sum("_slice_sum").over(w_prior).alias("_prior_sum"))
        finals[out_sum] = F.coalesce(F.col("_prior_sum"), F.lit(0)) + F.col("_in_sum")
    if out_count:
        rows = rows.withColumn("_in_count", F.count(F.lit(1)).over(w_in))
        slice_aggs.append(F.count(F.lit(1)).alias("_slice_count"))
        prior_cols.append(F.sum("_slice_count").over(w_prior).alias("_prior_count"))
        finals[out_count] = (F.coalesce(F.col("_prior_count"), F.lit(0)) + F.col("_in_count")).cast("bigint")
    summary = base.groupBy(*keys, slice_col).agg(*slice_aggs)
    prior = summary.select(*keys, slice_col, *prior_cols)
    out = _attach(rows, prior, keys, slice_col)
    for name, col in finals.items():
        out = out.withColumn(name, col)
    return out.drop("_in_sum", "_in_count", "_prior_sum", "_prior_count")


def row_index(df: DataFrame, order: Sequence[str], keys: Sequence[str] = (),
              slice_col: str = SLICE, out: str = "row_index") -> DataFrame:
    """0-based position of each row within its key in ``order``."""
    counted = running_sum(df, None, order, keys, slice_col, out_sum=None, out_count="_rank")
    return counted.withColumn(out, F.col("_rank") - 1).drop("_rank")


def previous_values(df: DataFrame, cols: Sequence[str], order: Sequence[str], keys: Sequence[str] = (),
                    slice_col: str = SLICE, prefix: str = "previous_") -> DataFrame:
    """Values of ``cols`` on the key's row just before this one in ``order``."""
    base = df
    w_in = _in_slice(keys, slice_col, order)
    rows = base.withColumn("_first_in_slice", F.row_number().over(w_in) == 1)
    for c in cols:
        rows = rows.withColumn(f"_lag_{c}", F.lag(c, 1).over(w_in))
    order_key = F.struct(*[F.col(o) for o in order])
    summary = base.groupBy(*keys, slice_col).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), order_key).alias("_slice_last")
    )
    prior = summary.select(
        *keys, slice_col, F.lag("_slice_last", 1).over(_over_slices(keys, slice_col)).alias("_prior_last")
    )
    out = _attach(rows, prior, keys, slice_col)
    for c in cols:
        out = out.withColumn(
            f"{prefix}{c}",
            F.when(F.col("_first_in_slice"), F.col(f"_prior_last.{c}")).otherwise(F.col(f"_lag_{c}")),
        )
    return out.drop("_first_in_slice", "_prior_last", *[f"_lag_{c}" for c in cols])


def recent_values(df: DataFrame, value_col: str, n: int, order: Sequence[str], keys: Sequence[str] = (),
                  slice_col: str = SLICE, out: str = "recent") -> DataFrame:
    """The key's last ``n`` values of ``value_col`` up to and including this row, oldest first."""
    base = df
    w_in = _in_slice(keys, slice_col, order)
    rows = base.withColumn("_in_recent", F.collect_list(value_col).over(w_in.rowsBetween(-(n - 1), 0)))
    if n == 1:
        return rows.withColumnRenamed("_in_recent", out)
    # Each slice's last n-1 values, in order, form the summary: the in-slice
    # list of the slice's last row already holds them.
    order_key = F.struct(*[F.col(o) for o in order])
    tails = rows.groupBy(*keys, slice_col).agg(F.max_by("_in_recent", order_key).alias("_last_list")).select(
        *keys, slice_col,
        F.slice("_last_list", F.greatest(F.size("_last_list") - F.lit(n - 2), F.lit(1)), n - 1).alias("_tail"),
    )
    # Up to n-1 earlier non-empty slices cover the n-1 values needed.
    w_prior = _over_slices(keys, slice_col).rowsBetween(-(n - 1), -1)
    prior = tails.select(*keys, slice_col, F.flatten(F.collect_list("_tail").over(w_prior)).alias("_prior_tail"))
    joined = F.concat(F.coalesce(F.col("_prior_tail"), F.array().cast(T.ArrayType(df.schema[value_col].dataType))),
                      F.col("_in_recent"))
    return (
        _attach(rows, prior, keys, slice_col)
        .withColumn("_all", joined)
        .withColumn(out, F.slice("_all", F.greatest(F.size("_all") - F.lit(n - 1), F.lit(1)), n))
        .drop("_all", "_in_recent", "_prior_tail")
    )


def session_starts(df: DataFrame, time_col: str, gap_micros: int, order: Sequence[str], keys: Sequence[str] = (),
                   slice_col: str = SLICE, out: str = "session_start") -> DataFrame:
    """Start time of each row's session: a new session begins where ``time_col``
    exceeds the key's previous row by more than ``gap_micros``.

    ``order`` must begin with ``time_col``, which makes the session start the
    running maximum of the start times seen so far.
    """
    with_prev = previous_values(df, [time_col], order, keys, slice_col, prefix="_prev_")
    gap = F.unix_micros(F.col(time_col)) - F.unix_micros(F.col(f"_prev_{time_col}"))
    starts = with_prev.withColumn(
        "_start", F.when(F.col(f"_prev_{time_col}").isNull() | (gap > F.lit(gap_micros)), F.col(time_col))
    ).drop(f"_prev_{time_col}")
    return running_max(starts, "_start", order, keys, slice_col, out=out, inclusive=True).drop("_start")


def materialize(df: DataFrame, name: str = "staged") -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Used where several ordered passes read the same parsed input: each pass
    then scans the compact written table (only the columns it needs)
    instead of re-reading and re-parsing the raw input, and the lineage is
    cut, so a lost executor does not force the parse to run again.
    """
    from eddy.session import new_work_path

    path = new_work_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
