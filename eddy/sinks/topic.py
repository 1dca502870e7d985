"""Publish rows to a message topic with stable keys, and read them back once.

Spark's Kafka sink delivers at least once: a retried task or a replayed
micro-batch can publish a record twice.  Exactly-once *for readers* is
obtained by giving every record a stable key (its id in the source) and
letting readers keep the first message per key
(:func:`read_once`, or :func:`read_once_stream` on a stream).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_messages(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """``msg_key`` (decimal / text form of the id) and ``msg_value`` (text) per row."""
    return df.select(F.col(key_col).cast("string").alias("msg_key"), F.col(value_col).cast("string").alias("msg_value"))


def read_once(messages: DataFrame, key_col: str = "msg_key") -> DataFrame:
    """What a reader that keeps the first message of each key sees (batch form).

    Re-published copies of a key carry the same value, so any one copy is the
    first one's content.
    """
    return messages.dropDuplicates([key_col])


def read_once_stream(messages: DataFrame, key_col: str = "msg_key") -> DataFrame:
    """Streaming form of :func:`read_once`.

    The keys seen stay in the state store for good, so a message that comes
    again after days is still dropped and none is dropped for being late.
    The store grows with the number of keys; RocksDB keeps it on disk.
    """
    return messages.dropDuplicates([key_col])


def publish(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str | None = None, connector: str = "kafka", **options):
    """Write ``msg_key`` / ``msg_value`` rows to a Kafka topic; messages have no key where there is no such column.

    Batch frames are written once; streaming frames start a query that needs
    ``checkpoint``.  Needs the Kafka connector on the classpath.
    """
    cols = messages.columns
    out = messages.select(
        *([F.col("msg_key").alias("key")] if "msg_key" in cols else []),
        F.col("msg_value").alias("value"),
    )
    if out.isStreaming:
        writer = out.writeStream.format(connector).option("kafka.bootstrap.servers", bootstrap_servers)
        writer = writer.option("topic", topic).option("checkpointLocation", checkpoint)
        for k, v in options.items():
            writer = writer.option(k, v)
        return writer.start()
    writer = out.write.mode("append").format(connector).option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
    return None
