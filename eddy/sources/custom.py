"""Plug a caller's own parallel source into Spark, for batch and streaming reads.

A caller subclasses :class:`SplitSource` and says three things:

* ``splits()`` - the list of splits (files, key ranges, shards) available
  now, in a stable order; new splits may be appended over time;
* ``open(split)`` / ``close()`` - per-split setup and teardown on the
  executor (a connection, a file handle);
* ``rows(split)`` - the rows of one open split, as tuples or, faster, as Arrow
  record batches.

:func:`register` turns it into a Spark data source.  A batch read has one
task per split.  A streaming read's offset is the number of splits consumed,
so a restarted query resumes after the last committed split; each
micro-batch reads the newly appended splits in parallel.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.types import LongType, StringType, StructType

from eddy.sources.files import file_system


class SplitSource:
    """Base class for caller-defined sources (see the module docstring)."""

    def __init__(self, options: dict[str, str]):
        self.options = options

    def schema(self) -> StructType:
        raise NotImplementedError

    def splits(self) -> Sequence[str]:
        raise NotImplementedError

    def open(self, split: str) -> None:
        return None

    def rows(self, split: str) -> Iterator[tuple] | Iterator[pa.RecordBatch]:
        raise NotImplementedError

    def close(self) -> None:
        return None


class _Split(InputPartition):
    def __init__(self, split: str):
        super().__init__(split)
        self.split = split


def _read_split(source: SplitSource, split: str) -> Iterator[tuple]:
    source.open(split)
    try:
        yield from source.rows(split)
    finally:
        source.close()


class _BatchReader(DataSourceReader):
    def __init__(self, source: SplitSource):
        self.source = source

    def partitions(self) -> Sequence[InputPartition]:
        return [_Split(s) for s in self.source.splits()]

    def read(self, partition: _Split | None) -> Iterator[tuple]:
        # Without splits Spark runs one task, for none.
        return _read_split(self.source, partition.split) if partition else iter(())


class _StreamReader(DataSourceStreamReader):
    def __init__(self, source: SplitSource):
        self.source = source

    def initialOffset(self) -> dict:
        return {"splits": 0}

    def latestOffset(self) -> dict:
        return {"splits": len(self.source.splits())}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        available = list(self.source.splits())
        return [_Split(s) for s in available[start["splits"]:end["splits"]]]

    def read(self, partition: _Split) -> Iterator[tuple]:
        return _read_split(self.source, partition.split)

    def commit(self, end: dict) -> None:
        return None


def register(spark: SparkSession, name: str, source_cls: type[SplitSource]) -> None:
    """Register ``source_cls`` as data source ``name`` for ``spark.read`` and ``spark.readStream``."""
    from eddy.session import ship_package

    ship_package(spark)

    class _Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> StructType:
            return source_cls(dict(self.options)).schema()

        def reader(self, schema: StructType) -> DataSourceReader:
            return _BatchReader(source_cls(dict(self.options)))

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return _StreamReader(source_cls(dict(self.options)))

    spark.dataSource.register(_Source)


class ZippedLines(SplitSource):
    """Lines of the text files in zip archives, which Spark does not read itself.

    ``path`` is a folder of archives, as a path or URI.  Each archive is a split, so
    archives that are added later are read by a running stream.  A row has the name
    of the ``archive``, the ``file_name`` in it, ``line_no`` from 1 on and ``line`` without
    its line end; bytes that are no UTF-8 become replacement characters.
    """

    ROWS = 10_000

    def schema(self) -> StructType:
        return StructType().add("archive", StringType()).add("file_name", StringType()).add("line_no", LongType()).add("line", StringType())

    def splits(self) -> Sequence[str]:
        system, path = file_system(self.options["path"])
        found = [f for f in system.get_file_info(fs.FileSelector(path, recursive=True)) if f.path.endswith(".zip")]
        return [f.path for f in sorted(found, key=lambda f: (f.mtime_ns or 0, f.path))]

    def open(self, split: str) -> None:
        system, _ = file_system(self.options["path"])
        self._archive = zipfile.ZipFile(system.open_input_file(split))

    def rows(self, split: str) -> Iterator[pa.RecordBatch]:
        archive = split.rsplit("/", 1)[-1]
        for member in self._archive.infolist():
            if member.is_dir():
                continue
            with io.TextIOWrapper(self._archive.open(member), "utf-8", "replace", newline="\n") as file:
                first = 1
                while lines := [line.removesuffix("\n").removesuffix("\r") for line in islice(file, self.ROWS)]:
                    columns = [[archive] * len(lines), [member.filename] * len(lines), range(first, first + len(lines)), lines]
                    kinds = [pa.string(), pa.string(), pa.int64(), pa.string()]
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds)], self.schema().names)
                    first += len(lines)

    def close(self) -> None:
        self._archive.close()
