"""Lines of files landed in a folder, batch or streaming.

A landing folder holds text files uploaded by gateways.  In batch the
folder (or a table of its lines) is read once; as a stream every new file is
taken exactly once, in landing order, with the processing time at which it
was taken in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.operators.ordering import materialize


def strip_line_end(line: Column) -> Column:
    """The line without its last carriage return, if it ends in one."""
    return F.regexp_replace(line, r"\r\z", "")


def reading_text(line: Column) -> Column:
    """Line text ready to parse: no leading byte-order mark, no trailing CR."""
    return F.regexp_replace(strip_line_end(line), "^\ufeff", "")


def landed_lines(table: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``, line end removed.

    A file listed twice repeats all its rows exactly, so duplicate rows are
    dropped; only that key is shuffled.
    """
    return (
        table.select("file_name", "line_no", "landed_at", strip_line_end(F.col("line")).alias("line"))
        .dropDuplicates(["file_name", "line_no"])
    )


#: Where a line stands: its file, and the first byte of the file's split that it was read from.
_PLACE = ["file_path", "split_start"]


def _reader(reader, pattern: str):
    """Files of the folder and its sub-folders; lines end at line feeds alone."""
    return reader.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").option("lineSep", "\n")


def _located(lines: DataFrame) -> DataFrame:
    return lines.select(
        strip_line_end(F.col("value")).alias("line"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def _numbered(placed: DataFrame) -> DataFrame:
    splits = placed.groupBy(*_PLACE).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("file_path").orderBy("split_start")) - F.col("_n")
    return (
        placed.join(splits.select(*_PLACE, (earlier - F.col("_first") + 1).alias("_shift")), _PLACE)
        .withColumn("line_no", F.col("_at") + F.col("_shift")).drop("_at", "_shift", "split_start")
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, from 1 on within each file, to the lines of a micro-batch.

    A large file is read in splits by several tasks.  Each task counts its lines as
    it reads them, and the lines of a file's earlier splits are added from a table
    with one row for each split.  The batch is run twice and gives the same
    partitions each time; other tables may not, so :func:`read_landing_folder`
    writes its lines first.
    """
    return _numbered(lines.withColumn("_at", F.monotonically_increasing_id()))


def read_landing_folder(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Batch read of a landing folder: every line with its number, file name, path and landing time."""
    lines = _located(_reader(spark.read, pattern).text(folder))
    return _numbered(materialize(lines.withColumn("_at", F.monotonically_increasing_id()), "landed-lines"))


class TakenFiles:
    """The names of the files that a stream has taken in, however long ago.

    Each micro-batch writes its own names, and from time to time all earlier ones
    are written as one table in buckets.  A micro-batch reads the buckets of its own
    names and the few lists since then.
    """

    FOLD = 32
    BUCKETS = 256

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _earlier(self, batch_id: int, folded: int) -> DataFrame:
        schema = "file_name string, bucket int"
        lists = [f"{self.path}/batch={k}" for k in range(folded, batch_id)]
        found = self.spark.read.schema(schema).parquet(*lists) if lists else self.spark.createDataFrame([], schema)
        return found.union(self.spark.read.schema(schema).parquet(f"{self.path}/folded={folded}")) if folded else found

    def take(self, names: DataFrame, batch_id: int) -> DataFrame:
        """Those of ``names`` (distinct ``file_name``, other columns are kept) that no earlier micro-batch took.

        A micro-batch that runs again takes the same names again.
        """
        names = names.withColumn("bucket", F.pmod(F.xxhash64("file_name"), F.lit(self.BUCKETS)).cast("int"))
        folded = batch_id - batch_id % self.FOLD
        if batch_id and folded == batch_id:
            self._earlier(batch_id, batch_id - self.FOLD).write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/folded={batch_id}")
        if batch_id:
            buckets = [r.bucket for r in names.select("bucket").distinct().collect()]
            names = names.join(self._earlier(batch_id, folded).where(F.col("bucket").isin(buckets)), "file_name", "left_anti")
        target = f"{self.path}/batch={batch_id}"
        names.write.mode("overwrite").parquet(target)
        return self.spark.read.schema(names.schema).parquet(target).drop("bucket")


def stream_landing_folder(spark: SparkSession, folder: str, pattern: str = "*.csv",
                          max_files_per_trigger: int = 100) -> DataFrame:
    """Streaming read of a landing folder: each new file once, oldest first,
    stamped with ``ingest_time`` (the micro-batch's processing time).

    :func:`number_lines` numbers the lines of a micro-batch.
    """
    df = _located(
        _reader(spark.readStream, pattern).option("maxFilesPerTrigger", max_files_per_trigger).text(folder)
    )
    return df.withColumn("ingest_time", F.current_timestamp())
