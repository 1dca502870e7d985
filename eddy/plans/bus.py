"""Shared inputs of the sensor-bus jobs: the topic table, its slices, its readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.operators import ordering
from eddy.operators.readings import BUS_ARRIVAL, valid_readings
from eddy.sources.tables import read_table

TOPIC_TABLE = "sensor_messages"


def topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TOPIC_TABLE)


def arrival_slices(raw: DataFrame, rows_per_slice: int = ordering.DEFAULT_ROWS_PER_SLICE,
                        spread: bool = True) -> ordering.Slices:
    """Slices over arrival time, from the raw topic's ``msg_time`` column alone."""
    return ordering.plan_slices(raw.select("msg_time"), "msg_time", rows_per_slice, spread)


def readings_in_arrival_slices(spark: SparkSession, base_dir: str,
                               rows_per_slice: int = ordering.DEFAULT_ROWS_PER_SLICE,
                               spread: bool = True) -> DataFrame:
    """Valid readings tagged with their arrival slice, ready for ordered operators."""
    raw = topic(spark, base_dir)
    slices = arrival_slices(raw, rows_per_slice, spread)
    return ordering.with_slice(valid_readings(raw), "msg_time", slices)


ARRIVAL = BUS_ARRIVAL
