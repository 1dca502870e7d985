"""Read a relational table in parallel ranges of its numeric id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_in_id_ranges(spark: SparkSession, url: str, table: str, columns: Sequence[str], id_col: str,
                      properties: dict[str, str], num_partitions: int = 64) -> DataFrame:
    """Read ``columns`` of ``table`` as ``num_partitions`` parallel range queries on ``id_col``.

    The id bounds come from one ``min``/``max`` query; Spark then issues one
    ``WHERE id >= lo AND id < hi`` query per task, each on its own
    connection.  Only the named columns are selected.
    """
    bounds_sql = f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table}) b"
    bounds = spark.read.jdbc(url, bounds_sql, properties=properties).first()
    lo, hi = (bounds["lo"], bounds["hi"]) if bounds and bounds["lo"] is not None else (0, 0)
    projected = f"(SELECT {', '.join(columns)} FROM {table}) t"
    return spark.read.jdbc(
        url, projected, column=id_col, lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=num_partitions, properties=properties,
    )
