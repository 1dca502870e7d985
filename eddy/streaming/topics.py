"""Jobs that run on the message bus itself rather than on a recorded topic."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.plans.sensors import reformatted_lines
from eddy.sinks.topic import keyed_messages, publish
from eddy.sources.bus import read_topic_stream, starting_position
from eddy.streaming.jobs import bus_ingest


def ingest_topic(spark: SparkSession, servers: str, topic: str, out_dir: str, checkpoint: str, from_ms: int | None = None,
                 max_offsets_per_trigger: int | None = None, connector: str = "kafka", **trigger) -> StreamingQuery:
    """Land a sensor topic as ``readings`` and ``quarantine`` under ``out_dir``, from its start or from a time on."""
    start = starting_position(timestamp_ms=from_ms)
    return bus_ingest(read_topic_stream(spark, servers, topic, max_offsets_per_trigger, connector, **start), out_dir, checkpoint, **trigger)


def reformat_topic(spark: SparkSession, servers: str, source: str, target: str, checkpoint: str, from_ms: int | None = None,
                   max_offsets_per_trigger: int | None = None, connector: str = "kafka") -> StreamingQuery:
    """Publish every valid reading of one topic as ``SensorReading(...)`` to another.

    A message's key is the place of its record in the source, so readers can drop
    what a retry publishes again (:func:`eddy.sinks.topic.read_once`).
    """
    start = starting_position(timestamp_ms=from_ms)
    lines = reformatted_lines(read_topic_stream(spark, servers, source, max_offsets_per_trigger, connector, **start))
    lines = lines.withColumn("place", F.concat_ws("-", "msg_partition", "msg_offset"))
    return publish(keyed_messages(lines, "place", "out_value"), servers, target, checkpoint, connector)
