"""Read the sensor topic from a Kafka-compatible bus, batch or streaming.

Both readers return the same columns as the topic table the batch jobs
read: ``msg_partition``, ``msg_offset``, ``msg_time``, ``msg_key``,
``msg_value``, so every operator runs unchanged on either.  Progress of a
stream lives in its checkpoint (not in consumer-group offsets), which makes a
restart resume exactly after the last committed micro-batch.

The Kafka connector must be on the classpath (``spark-sql-kafka``).  Another bus
can be read through any ``connector`` that has the same options and columns.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_topic_table(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def starting_position(earliest: bool = True, timestamp_ms: int | None = None,
                      offsets: dict[int, int] | None = None, topic: str | None = None) -> dict[str, str]:
    """Reader options for where to start: earliest / latest, a time, or explicit offsets.

    A partition without a record at or after the time gives only what arrives
    later.  A stream that restarts goes on from its checkpoint instead.
    """
    if timestamp_ms is not None:
        return {"startingTimestamp": str(timestamp_ms), "startingOffsetsByTimestampStrategy": "latest"}
    if offsets is not None:
        return {"startingOffsets": json.dumps({topic: {str(p): o for p, o in offsets.items()}})}
    return {"startingOffsets": "earliest" if earliest else "latest"}


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, connector: str = "kafka", **options: str) -> DataFrame:
    """Batch read of a topic (from the earliest offsets unless told otherwise)."""
    reader = spark.read.format(connector).option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topic)
    for k, v in {"startingOffsets": "earliest", **options}.items():
        reader = reader.option(k, v)
    return _as_topic_table(reader.load())


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      max_offsets_per_trigger: int | None = None, connector: str = "kafka", **options: str) -> DataFrame:
    """Streaming read of a topic; ``maxOffsetsPerTrigger`` bounds each micro-batch."""
    reader = spark.readStream.format(connector).option("kafka.bootstrap.servers", bootstrap_servers)
    reader = reader.option("subscribe", topic)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in {"startingOffsets": "earliest", **options}.items():
        reader = reader.option(k, v)
    return _as_topic_table(reader.load())
