"""Run caller-supplied Python functions over rows, keys and windows.

Built-in operators use Column expressions; these are the extension points
for logic that has none.  All of them move data to Python in Arrow batches
(``mapInArrow`` / ``applyInArrow``), never row by row through the JVM, and
hand the caller plain Python rows.  Results are built with
``RecordBatch.from_pylist``, which keeps NaN distinct from null.

* :func:`map_rows`         one row in, one row out, optional per-task setup;
* :func:`flat_map_rows`    one row in, any number of rows out;
* :func:`keyed_fold`       ordered fold with an associative combiner, running per key;
* :func:`window_fold`      the same fold with one result per window;
* :func:`apply_per_window` a function over all rows of each window at once;
* :func:`run_state_machine` a per-key state machine over rows in order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eddy.operators import ordering
from eddy.session import ship_package


def _schema(schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, str):
        return T.StructType.fromDDL(schema)
    return schema


def _rows_to_batch(rows: list[dict], arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=arrow_schema)


def _pandas_to_table(pdf: pd.DataFrame, arrow_schema: pa.Schema) -> pa.Table:
    arrays = [pa.array(pdf[f.name].tolist(), type=f.type) for f in arrow_schema]
    return pa.Table.from_arrays(arrays, schema=arrow_schema)


def map_rows(df: DataFrame, fn: Callable[[dict, Any], dict], schema: T.StructType | str,
             setup: Callable[[], Any] | None = None) -> DataFrame:
    """``fn(row, context) -> row`` for every row; ``setup()`` runs once per task.

    Rows are dicts keyed by column name; the result dict must hold the
    output schema's fields.
    """
    ship_package(df.sparkSession)
    out = _schema(schema)
    arrow_out = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = setup() if setup else None
        for batch in batches:
            yield _rows_to_batch([fn(r, context) for r in batch.to_pylist()], arrow_out)

    return df.mapInArrow(run, out)


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Sequence[dict]], schema: T.StructType | str) -> DataFrame:
    """``fn(row) -> rows``: every input row yields any number of output rows."""
    ship_package(df.sparkSession)
    out = _schema(schema)
    arrow_out = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _rows_to_batch([o for r in batch.to_pylist() for o in fn(r)], arrow_out)

    return df.mapInArrow(run, out)


def _sorted_rows(table: pa.Table, order: Sequence[str]) -> list[dict]:
    if table.num_rows == 0:
        return []
    return table.sort_by([(c, "ascending") for c in order]).to_pylist()


def _fold(rows: list[dict], acc: tuple | None, value_cols: Sequence[str], combine: Callable[[tuple, tuple], tuple]) -> list[tuple]:
    """The accumulator after each row, starting from ``acc``."""
    running = []
    for r in rows:
        v = tuple(r[c] for c in value_cols)
        acc = v if acc is None else combine(acc, v)
        running.append(acc)
    return running


def _chunk_totals(base: DataFrame, group_cols: Sequence[str], order: Sequence[str], value_cols: Sequence[str],
                  combine: Callable[[tuple, tuple], tuple], out_cols: Sequence[T.StructField]) -> DataFrame:
    """One row per group: its columns and the fold of its rows in ``order``, named as in ``out_cols`` with ``_t_`` before."""
    names = [f"_t_{f.name}" for f in out_cols]
    schema = T.StructType([base.schema[k] for k in group_cols] + [T.StructField(n, f.dataType) for n, f in zip(names, out_cols)])
    arrow = to_arrow_schema(schema)

    def total(table: pa.Table) -> pa.Table:
        rows = _sorted_rows(table, order)
        row = {k: rows[0][k] for k in group_cols} | dict(zip(names, _fold(rows, None, value_cols, combine)[-1]))
        return pa.Table.from_pylist([row], schema=arrow)

    # Python gets only the columns that the fold reads.
    return base.select(*dict.fromkeys([*group_cols, *order, *value_cols])).groupBy(*group_cols).applyInArrow(total, schema)


def keyed_fold(df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str],
               combine: Callable[[tuple, tuple], tuple], out_cols: Sequence[T.StructField],
               slice_col: str = ordering.SLICE, busy_rows: int = ordering.BUSY_ROWS) -> DataFrame:
    """Running fold of ``value_cols`` per key in ``order``: one result per row.

    ``combine(acc, row)`` takes and returns tuples shaped like ``value_cols``
    and must be associative.  A key with more than ``busy_rows`` rows is folded
    per slice; each slice starts from the fold of all earlier ones of its key,
    which is computed from one total per slice.  ``df`` must carry ``slice_col``.
    Output: the input columns plus ``out_cols`` (the running accumulator).
    """
    ship_package(df.sparkSession)
    keys, acc_names = list(keys), [f.name for f in out_cols]
    group_cols = [*keys, slice_col]
    # The rows keep the slice that they came with.
    base = ordering.joined_slices(df.withColumn("_own_slice", F.col(slice_col)), keys, slice_col, busy_rows)
    totals = _chunk_totals(base.where("_busy"), group_cols, order, value_cols, combine, out_cols)

    prefix_schema = T.StructType([df.schema[k] for k in group_cols] + [T.StructField("_p_has", T.BooleanType())]
                                 + [T.StructField(f"_p_{n}", f.dataType) for n, f in zip(acc_names, out_cols)])
    arrow_prefix = to_arrow_schema(prefix_schema)

    def prefixes(table: pa.Table) -> pa.Table:
        acc = None
        out = []
        for rec in _sorted_rows(table, [slice_col]):
            row = {k: rec[k] for k in group_cols}
            row["_p_has"] = acc is not None
            row.update({f"_p_{n}": (acc[i] if acc is not None else None) for i, n in enumerate(acc_names)})
            out.append(row)
            total = tuple(rec[f"_t_{n}"] for n in acc_names)
            acc = total if acc is None else combine(acc, total)
        return pa.Table.from_pylist(out, schema=arrow_prefix)

    prior = totals.groupBy(*keys).applyInArrow(prefixes, prefix_schema)
    in_cols = list(df.columns)
    out_schema = T.StructType([df.schema[c] for c in in_cols] + list(out_cols))
    arrow_out = to_arrow_schema(out_schema)
    kept = ["_own_slice" if c == slice_col else c for c in in_cols]
    acc_types = [arrow_out.field(len(in_cols) + i).type for i in range(len(acc_names))]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = None
        for batch in batches:
            starts = batch.column("_start").to_pylist()
            running = []
            for start, value in zip(starts, zip(*[batch.column(c).to_pylist() for c in value_cols])):
                if start is not None:
                    acc = tuple(start[f"_p_{n}"] for n in acc_names) if start["_p_has"] else None
                acc = value if acc is None else combine(acc, value)
                running.append(acc)
            folded = [pa.array([r[i] for r in running], t) for i, t in enumerate(acc_types)]
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, *folded], names=arrow_out.names)

    in_order = Window.partitionBy(*group_cols).orderBy(*order)
    start = F.struct(F.coalesce("_p_has", F.lit(False)).alias("_p_has"), *[f"_p_{n}" for n in acc_names])
    # One row for each slice of a busy key.
    joined = ordering.null_safe_join(base, F.broadcast(prior), group_cols, "left")
    return joined.withColumn("_start", F.when(F.row_number().over(in_order) == 1, start)).mapInArrow(finish, out_schema)


def window_fold(df: DataFrame, window_keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str],
                combine: Callable[[tuple, tuple], tuple], out_cols: Sequence[T.StructField],
                slice_col: str = ordering.SLICE) -> DataFrame:
    """Fold of ``value_cols`` in ``order``: one result per window.

    ``window_keys`` name a window, such as a sensor and a window start; ``combine``
    is as in :func:`keyed_fold`.  A window is folded per slice first, so a busy
    one is spread over tasks.  Output: ``window_keys`` and ``out_cols``.
    """
    ship_package(df.sparkSession)
    window_keys = list(window_keys)
    totals = _chunk_totals(df, [*window_keys, slice_col], order, value_cols, combine, out_cols)
    schema = T.StructType([df.schema[k] for k in window_keys] + list(out_cols))
    arrow = to_arrow_schema(schema)

    def result(table: pa.Table) -> pa.Table:
        rows = _sorted_rows(table, [slice_col])
        acc = _fold(rows, None, [f"_t_{f.name}" for f in out_cols], combine)[-1]
        return pa.Table.from_pylist([{k: rows[0][k] for k in window_keys} | dict(zip(schema.names[len(window_keys):], acc))], schema=arrow)

    return totals.groupBy(*window_keys).applyInArrow(result, schema)


def apply_per_window(df: DataFrame, window_keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                     schema: T.StructType | str) -> DataFrame:
    """``fn(rows_of_one_window) -> rows`` once per window (pandas in, pandas out).

    Windows are identified by ``window_keys`` (for example a key plus
    ``window_start``, or a count-window index), assigned beforehand with
    :mod:`eddy.operators.windows`; a window's rows are bounded by its size.
    """
    ship_package(df.sparkSession)
    out = _schema(schema)
    arrow_out = to_arrow_schema(out)

    def run(table: pa.Table) -> pa.Table:
        return _pandas_to_table(fn(table.to_pandas()), arrow_out)

    return df.groupBy(*window_keys).applyInArrow(run, out)


def run_state_machine(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      step: Callable[[Any, dict], tuple[Any, list[dict]]], initial: Callable[[], Any],
                      schema: T.StructType | str) -> DataFrame:
    """Fold ``step(state, row) -> (state, outputs)`` over each key's rows in ``order``.

    Rows are hash-partitioned by key and sorted within partitions, then
    streamed through Python batch by batch, so a key's rows are never held
    in memory together.  An arbitrary state machine is sequential per key;
    for recurrences with a parallel form prefer the dedicated operators
    (:func:`eddy.operators.alerts.deadband_alerts`).  For streams, pass the
    same ``step`` to :func:`eddy.streaming.stateful.state_machine_stream`.
    """
    ship_package(df.sparkSession)
    out = _schema(schema)
    arrow_out = to_arrow_schema(out)
    keys = list(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = object()
        state = None
        for batch in batches:
            emitted_all: list[dict] = []
            for rec in batch.to_pylist():
                k = tuple(rec[c] for c in keys)
                if k != current_key:
                    current_key, state = k, initial()
                state, emitted = step(state, rec)
                emitted_all.extend(emitted)
            yield _rows_to_batch(emitted_all, arrow_out)

    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.mapInArrow(run, out)
