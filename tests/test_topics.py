"""Jobs on a message bus, with a stand-in for the connector that keeps topics as files."""

import base64
import datetime as dt
import json
import os
import sys
import time
import uuid

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, DataSourceStreamWriter, DataSourceWriter, InputPartition, WriterCommitMessage

from eddy.session import new_work_path
from eddy.sources.bus import starting_position
from eddy.streaming import topics

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def messages(options, topic):
    """The records of a topic, one file for each write; options come in lower case and name the folder in place of servers."""
    folder = os.path.join(options["kafka.bootstrap.servers"], topic)
    files = sorted(os.listdir(folder)) if os.path.isdir(folder) else []
    rows = [json.loads(line) for name in files for line in open(os.path.join(folder, name))]
    decode = lambda x: None if x is None else base64.b64decode(x)
    start = int(options.get("startingtimestamp", 0)) / 1000
    return [(decode(k), decode(v), topic, 0, n, dt.datetime.fromtimestamp(at, dt.timezone.utc)) for n, (k, v, at) in enumerate(rows) if at >= start]


class Reader(DataSourceReader):
    def __init__(self, options):
        self.options = options

    def read(self, partition):
        return iter(messages(self.options, self.options["subscribe"]))


class StreamReader(DataSourceStreamReader):
    def __init__(self, options):
        self.options = options

    def initialOffset(self):
        assert self.options["startingoffsets"] == "earliest"
        return {"n": 0}

    def latestOffset(self):
        return {"n": len(messages(self.options, self.options["subscribe"]))}

    def partitions(self, start, end):
        return [InputPartition((start["n"], end["n"]))]

    def read(self, partition):
        first, last = partition.value
        return iter(messages(self.options, self.options["subscribe"])[first:last])


class Writer(DataSourceWriter, DataSourceStreamWriter):
    def __init__(self, options):
        self.folder = os.path.join(options["kafka.bootstrap.servers"], options["topic"])

    def write(self, rows):
        os.makedirs(self.folder, exist_ok=True)
        encode = lambda x: None if x is None else base64.b64encode(x.encode() if isinstance(x, str) else x).decode()
        with open(os.path.join(self.folder, f"{time.time_ns()}-{uuid.uuid4().hex}"), "w") as file:
            for row in rows:
                row = row.asDict()
                file.write(json.dumps([encode(row.get("key")), encode(row["value"]), time.time()]) + "\n")
        return WriterCommitMessage()

    def commit(self, messages, batchId=None):
        return None


class FileBus(DataSource):
    @classmethod
    def name(cls):
        return "file_bus"

    def schema(self):
        return "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"

    def reader(self, schema):
        return Reader(dict(self.options))

    def streamReader(self, schema):
        return StreamReader(dict(self.options))

    def writer(self, schema, overwrite):
        return Writer(dict(self.options))

    def streamWriter(self, schema, overwrite):
        return Writer(dict(self.options))


@pytest.fixture
def servers(spark):
    spark.dataSource.register(FileBus)
    folder = new_work_path(spark, "bus").removeprefix("file:")
    os.makedirs(folder)
    return folder


def test_start_positions():
    assert starting_position() == {"startingOffsets": "earliest"}
    assert starting_position(earliest=False) == {"startingOffsets": "latest"}
    assert starting_position(timestamp_ms=5) == {"startingTimestamp": "5", "startingOffsetsByTimestampStrategy": "latest"}
    assert json.loads(starting_position(offsets={0: 7, 3: -2}, topic="t")["startingOffsets"]) == {"t": {"0": 7, "3": -2}}
