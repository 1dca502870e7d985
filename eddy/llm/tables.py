"""Shared steps of the operators: written intermediate tables, row keys, runs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.session import new_work_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once in the shared folder and read it back.

    Later passes scan the written columns instead of repeating the work, and
    a lost executor costs a re-read, not a recomputation.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use, in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def row_keyed(df: DataFrame) -> tuple[DataFrame, Column]:
    """``df`` and a struct that tells each of its rows from every other.

    The key is the place of the row in its file, so it stays the same when a
    task runs again, and repeated rows have keys of their own.  A frame that
    is not a plain file scan is written first.
    """
    for _ in range(2):
        try:
            meta = df.metadataColumn("_metadata")
            key = F.struct(F.xxhash64(meta["file_path"]).alias("file"), meta["row_index"].alias("row"))
            df.select(key).schema
            return df, key
        except Exception as error:
            if type(error).__name__ != "AnalysisException":
                raise
            df = staged(df, "rows")
    raise ValueError("the rows have no file positions")


def whole_runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that rows with equal keys stay together.

    Yields a table and the first row of each run in it, closed by the number
    of rows.  At most one run is held back between batches.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([*held, batch]).combine_chunks()
        changed = np.zeros(rows.num_rows - 1, bool)
        for key in keys:
            value = rows[key].to_numpy()
            changed |= value[1:] != value[:-1]
        starts = np.concatenate([[0], np.flatnonzero(changed) + 1])
        last = int(starts[-1])
        if last:
            yield rows.slice(0, last), starts
        held = rows.slice(last).to_batches()
    if held:
        rows = pa.Table.from_batches(held)
        yield rows, np.array([0, rows.num_rows])
