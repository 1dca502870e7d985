"""Plug a caller's own sink into Spark: one connection per task, per-row writes.

The protocol is Spark's ``ForeachWriter``: ``open(partition_id, epoch_id)``
returns whether to write this partition, ``process(row)`` writes one row and
``close(error)`` releases the connection.  The same writer serves batch
frames (:func:`write_each_row`) and streams (:func:`write_each_row_stream`).
For idempotent sinks, key writes by ``(partition_id, epoch_id)``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eddy.session import ship_package
from eddy.sources.files import file_system


class RowWriter:
    """Base class for caller-defined sinks."""

    def open(self, partition_id: int, epoch_id: int) -> bool:
        return True

    def process(self, row) -> None:
        raise NotImplementedError

    def close(self, error: BaseException | None) -> None:
        return None


def write_each_row(df: DataFrame, writer_factory: Callable[[], RowWriter], epoch_id: int = 0) -> None:
    """Write every row of a batch frame with one writer per task."""
    from pyspark import TaskContext

    ship_package(df.sparkSession)

    def run(rows):
        writer = writer_factory()
        partition_id = TaskContext.get().partitionId()
        error = None
        try:
            if writer.open(partition_id, epoch_id):
                for row in rows:
                    writer.process(row)
        except BaseException as e:
            error = e
            raise
        finally:
            writer.close(error)

    df.foreachPartition(run)


def write_each_row_stream(stream: DataFrame, writer: RowWriter, checkpoint: str, **trigger) -> StreamingQuery:
    """Write every row of a stream with ``writer`` (copied to each task)."""
    ship_package(stream.sparkSession)
    return (
        stream.writeStream.foreach(writer).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


class JsonLinesWriter(RowWriter):
    """Example sink: one JSON-lines file per (epoch, partition) in a shared folder.

    ``folder`` is a path or URI that every executor can reach.  Each attempt
    writes a hidden file of its own and renames it when it is complete, so
    readers never see part of a file.  A partition whose file is there has been
    written by an earlier attempt and is skipped: rows of another run need
    another folder or epoch.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self._out = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._system, folder = file_system(self.folder)
        name = f"part-{epoch_id:06d}-{partition_id:05d}"
        self._final, self._attempt = f"{folder}/{name}.jsonl", f"{folder}/_{name}-{uuid.uuid4().hex}"
        if self._written():
            return False
        self._system.create_dir(folder, recursive=True)
        self._out = self._system.open_output_stream(self._attempt)
        return True

    def _written(self) -> bool:
        return self._system.get_file_info(self._final).type != fs.FileType.NotFound

    def process(self, row) -> None:
        self._out.write((json.dumps(row.asDict(), ensure_ascii=False, default=str) + "\n").encode())

    def close(self, error: BaseException | None) -> None:
        if self._out is None:
            return
        self._out.close()
        self._out = None
        if error is not None or self._written():
            self._system.delete_file(self._attempt)
        else:
            self._system.move(self._attempt, self._final)
