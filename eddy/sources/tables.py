"""Read the input tables, one Parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.session import use_utc


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``base_dir``.

    Only the columns a query later selects are read: Catalyst prunes the
    Parquet schema and pushes filters into the scan.
    """
    use_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


def inclusive_range(spark: SparkSession, first: int, last: int, num_partitions: int | None = None) -> DataFrame:
    """Integers ``first`` to ``last``, both ends included, as column ``value`` in parallel partitions."""
    out = spark.range(first, last + 1, 1, num_partitions) if num_partitions else spark.range(first, last + 1)
    return out.withColumnRenamed("id", "value")
