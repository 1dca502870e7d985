"""Per-key temperature alerts over readings in arrival order.

* :func:`jump_alerts` - a reading differs from the key's *previous* reading
  by more than the threshold.  A ``lag`` over the two-level ordered plan.
* :func:`deadband_alerts` - a reading differs from the key's *last alerted*
  reading (baseline, initially 0.0) by more than the threshold; only an
  alert moves the baseline.  This is a true recurrence, so ``lag`` cannot
  express it.

Comparisons with NaN are false, so NaN never alerts and never moves a
baseline; a difference of exactly the threshold stays silent.

The deadband recurrence is computed without sending a key to one task.
Rows are cut into ``(key, slice)`` chunks (see :mod:`eddy.operators.ordering`):

1. *Summarize* each chunk in parallel.  The chunk's effect on an incoming
   baseline ``b`` depends only on the first reading with ``|t - b| >
   threshold``, which is always a running-maximum or running-minimum record
   of the chunk.  For each such record the chunk stores the baseline it
   leaves behind when the chain of alerts starts there.
2. *Resolve* entry baselines per key by walking the small summary in slice
   order.  Its size is slices x records, not rows.
3. *Emit* alerts per chunk in parallel from its resolved entry baseline.

Only keys with many rows are cut; any other key is one chunk that starts from
the initial baseline.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.operators import ordering
from eddy.session import ship_package


def jump_alerts(df: DataFrame, keys: Sequence[str], value_col: str, order: Sequence[str],
                threshold: float = 10.0, slice_col: str = ordering.SLICE,
                out_previous: str = "previous_value") -> DataFrame:
    """Rows whose value differs from the key's previous row by more than ``threshold``."""
    with_prev = ordering.previous_values(df, [value_col], order, keys, slice_col, prefix="_prev_")
    diff = F.abs(F.col(value_col) - F.col(f"_prev_{value_col}"))
    return (
        with_prev.where(diff.isNotNull() & ~F.isnan(diff) & (diff > F.lit(threshold)))
        .withColumnRenamed(f"_prev_{value_col}", out_previous)
    )


def _next_alert(t: np.ndarray, start: int, base: float, threshold: float) -> int:
    """First index j >= start with |t[j] - base| > threshold (NaN never qualifies), else -1."""
    n = len(t)
    step = 256
    while start < n:
        end = min(n, start + step)
        with np.errstate(invalid="ignore"):
            hit = np.flatnonzero(np.abs(t[start:end] - base) > threshold)
        if hit.size:
            return start + int(hit[0])
        start = end
        step *= 2
    return -1


def _entry_records(t: np.ndarray) -> np.ndarray:
    """Indices that can be the first alert for some incoming baseline:
    strict running-maximum and running-minimum records (NaN skipped)."""
    finite_or_inf = ~np.isnan(t)
    if not finite_or_inf.any():
        return np.array([], dtype=np.int64)
    hi = np.where(finite_or_inf, t, -np.inf)
    lo = np.where(finite_or_inf, t, np.inf)
    prev_max = np.concatenate([[-np.inf], np.maximum.accumulate(hi)[:-1]])
    prev_min = np.concatenate([[np.inf], np.minimum.accumulate(lo)[:-1]])
    first = np.zeros(len(t), dtype=bool)
    first[np.flatnonzero(finite_or_inf)[0]] = True
    is_record = finite_or_inf & (first | (t > prev_max) | (t < prev_min))
    return np.flatnonzero(is_record)


def _sorted_values(pdf: pd.DataFrame, order: Sequence[str], value_col: str) -> tuple[pd.DataFrame, np.ndarray]:
    pdf = pdf.sort_values(list(order), kind="stable").reset_index(drop=True)
    return pdf, pdf[value_col].to_numpy(dtype=np.float64)


def _summarize_chunk(keys, order, value_col, threshold):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, t = _sorted_values(pdf, order, value_col)
        exit_from: dict[int, float] = {}
        records = _entry_records(t)
        for i in records:
            chain = []
            cur = int(i)
            while True:
                if cur in exit_from:
                    result = exit_from[cur]
                    break
                chain.append(cur)
                j = _next_alert(t, cur + 1, t[cur], threshold)
                if j < 0:
                    result = float(t[cur])
                    break
                cur = j
            for c in chain:
                exit_from[c] = result
        # A leading marker row (position -1, NaN never alerts) makes every
        # chunk visible to the resolve step, even one with no records.
        out = pd.DataFrame({
            "_rec_pos": np.concatenate([[-1], records.astype(np.int64)]),
            "_rec_value": np.concatenate([[np.nan], t[records]]),
            "_rec_exit": np.concatenate([[np.nan], [exit_from[int(i)] for i in records]]).astype(np.float64),
        })
        for k in [*keys, ordering.SLICE]:
            out[k] = pdf[k].iloc[0]
        return out
    return run


def _resolve_entries(keys, threshold, initial):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([ordering.SLICE, "_rec_pos"], kind="stable")
        baseline = initial
        slices, entries = [], []
        for slice_id, chunk in pdf.groupby(ordering.SLICE, sort=True):
            slices.append(slice_id)
            entries.append(baseline)
            values = chunk["_rec_value"].to_numpy()
            with np.errstate(invalid="ignore"):
                hit = np.flatnonzero(np.abs(values - baseline) > threshold)
            if hit.size:
                baseline = float(chunk["_rec_exit"].to_numpy()[hit[0]])
        out = pd.DataFrame({ordering.SLICE: np.array(slices, dtype=np.int64),
                            "_entry": np.array(entries, dtype=np.float64)})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out
    return run


def _emit_alerts(value_col: str, threshold: float, out_cols: Sequence[str]):
    """Alerts of rows in order; ``_first`` marks the first row of a chunk, which starts from its ``_entry``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        baseline = 0.0
        for batch in batches:
            t = batch.column(value_col).to_numpy(zero_copy_only=False)
            entries = batch.column("_entry").to_numpy(zero_copy_only=False)
            first = batch.column("_first").to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(first)
            rows, baselines = [], []
            # The chunk of the batch before goes on up to the first start.
            for start, end in zip([0, *starts.tolist()], [*starts.tolist(), len(t)]):
                if start == end:
                    continue
                if first[start]:
                    baseline = float(entries[start])
                chunk, at = t[start:end], 0
                while (at := _next_alert(chunk, at, baseline, threshold)) >= 0:
                    rows.append(start + at)
                    baselines.append(baseline)
                    baseline = float(chunk[at])
                    at += 1
            found = batch.select(out_cols).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*found.columns, pa.array(baselines, pa.float64())], [*out_cols, "baseline"])
    return run


def deadband_alerts(df: DataFrame, keys: Sequence[str], value_col: str, order: Sequence[str],
                    threshold: float = 10.0, initial_baseline: float = 0.0,
                    slice_col: str = ordering.SLICE, busy_rows: int = ordering.BUSY_ROWS) -> DataFrame:
    """Rows that differ from the key's last alerted value by more than ``threshold``.

    Adds ``baseline``: the last alerted value before this alert (the initial
    baseline for the key's first alert).  ``df`` must carry ``slice_col``.
    Keys of at most ``busy_rows`` rows are one chunk, which needs no summary.
    """
    ship_package(df.sparkSession)
    if slice_col != ordering.SLICE:
        df = df.withColumnRenamed(slice_col, ordering.SLICE)
    keys = list(keys)
    work_cols = list(dict.fromkeys([*keys, ordering.SLICE, *order, value_col]))
    base = ordering.joined_slices(df, keys, busy_rows=busy_rows)
    summary_schema = T.StructType(
        [T.StructField("_rec_pos", T.LongType()), T.StructField("_rec_value", T.DoubleType()),
         T.StructField("_rec_exit", T.DoubleType())]
        + [df.schema[k] for k in keys] + [T.StructField(ordering.SLICE, T.LongType())]
    )
    summary = base.where("_busy").select(*work_cols).groupBy(*keys, ordering.SLICE).applyInPandas(
        _summarize_chunk(keys, order, value_col, threshold), summary_schema
    )
    entry_schema = T.StructType([T.StructField(ordering.SLICE, T.LongType()), T.StructField("_entry", T.DoubleType())]
                                + [df.schema[k] for k in keys])
    entries = summary.groupBy(*keys).applyInPandas(
        _resolve_entries(keys, threshold, initial_baseline), entry_schema
    )
    out_cols = [c for c in df.columns if c != ordering.SLICE]
    out_schema = T.StructType([df.schema[c] for c in out_cols] + [T.StructField("baseline", T.DoubleType())])
    in_order = Window.partitionBy(*keys, ordering.SLICE).orderBy(*order)
    # One entry for each slice of a busy key.
    return (
        ordering.null_safe_join(base, F.broadcast(entries), [*keys, ordering.SLICE], "left")
        .withColumns({"_entry": F.coalesce("_entry", F.lit(float(initial_baseline))), "_first": F.row_number().over(in_order) == 1})
        .select(*dict.fromkeys([*out_cols, value_col]), "_entry", "_first")
        .mapInArrow(_emit_alerts(value_col, threshold, out_cols), out_schema)
    )
