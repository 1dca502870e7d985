"""Jobs built on the extension points: caller functions, sources and sinks.

Each job plugs a small domain function into one extension point of
:mod:`eddy.operators.udfs`, :mod:`eddy.sources.custom` or
:mod:`eddy.sinks.custom` and runs it over a whole input table.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.operators import ordering, udfs, windows
from eddy.plans.bus import ARRIVAL, readings_in_arrival_slices, topic
from eddy.operators.readings import valid_readings
from eddy.session import new_work_path
from eddy.sources.tables import read_table


# -- one row in, one row out, with per-task setup -----------------------------

def _conversion_setup() -> dict:
    # Built once per task: the unit conversion used for every row.
    return {"scale": 9.0 / 5.0, "offset": 32.0}


def _to_fahrenheit(row: dict, conv: dict) -> dict:
    sensor = row["sensor_id"]
    return {
        "msg_partition": row["msg_partition"],
        "msg_offset": row["msg_offset"],
        "sensor_id": sensor,
        "site": sensor.split("-", 1)[0],
        "fahrenheit": row["temperature"] * conv["scale"] + conv["offset"],
    }


FAHRENHEIT_SCHEMA = "msg_partition int, msg_offset bigint, sensor_id string, site string, fahrenheit double"


def user_row_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid reading converted to Fahrenheit, with its site, by a caller row function."""
    readings = valid_readings(topic(spark, base_dir)).select("msg_partition", "msg_offset", "sensor_id", "temperature")
    return udfs.map_rows(readings, _to_fahrenheit, FAHRENHEIT_SCHEMA, setup=_conversion_setup)


# -- one row in, any number out -------------------------------------------------

def comma_tokens(row: dict) -> list[dict]:
    """Tokens of one line: split at commas, drop trailing empty tokens, '' gives ['']."""
    line = row["line"]
    parts = line.split(",")
    if line != "":
        while parts and parts[-1] == "":
            parts.pop()
    return [{"line_id": row["line_id"], "position": i, "token": t} for i, t in enumerate(parts)]


def user_flat_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word line split into its comma tokens by a caller flat-map function."""
    lines = read_table(spark, base_dir, "word_lines").select("line_id", "line")
    return udfs.flat_map_rows(lines, comma_tokens, "line_id bigint, position int, token string")


# -- ordered fold per key -------------------------------------------------------

def min_then_latest(acc: tuple, row: tuple) -> tuple:
    """Combiner: lowest temperature so far (NaN wins) and the newest row's event time."""
    lo, hi = acc[0], row[0]
    low = math.nan if (math.isnan(lo) or math.isnan(hi)) else min(lo, hi)
    return (low, row[1])


def user_keyed_fold(spark: SparkSession, base_dir: str,
                    rows_per_slice: int = ordering.DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Per sensor, in arrival order, the running fold (lowest temperature, latest event time)."""
    readings = ordering.materialize(readings_in_arrival_slices(spark, base_dir, rows_per_slice, spread=False).select(
        "sensor_id", "msg_partition", "msg_offset", "msg_time", "temperature", "event_time", ordering.SLICE
    ), "sensor-readings")
    folded = udfs.keyed_fold(
        readings, ["sensor_id"], ARRIVAL, ["temperature", "event_time"], min_then_latest,
        [T.StructField("running_min_temperature", T.DoubleType()), T.StructField("last_event_time", T.TimestampType())],
    )
    return folded.select("sensor_id", "msg_partition", "msg_offset", "running_min_temperature", "last_event_time")


# -- a function over each window --------------------------------------------------

def sum_ages_above_ten(rows: pd.DataFrame) -> pd.DataFrame:
    """Window function: sum of ages above 10 of a full window of ten students."""
    if len(rows) < 10:
        return pd.DataFrame({"window_index": pd.Series([], dtype="int64"), "age_sum": pd.Series([], dtype="int64")})
    ages = rows["age"].astype("int64")
    return pd.DataFrame({"window_index": [int(rows["window_index"].iloc[0])], "age_sum": [int(ages[ages > 10].sum())]})


def user_window_function(spark: SparkSession, base_dir: str,
                         rows_per_slice: int = ordering.DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Count windows of ten valid students overall, each summed by a caller window function."""
    from eddy.plans.tallies import ARRIVAL as STUDENT_ARRIVAL
    from eddy.plans.tallies import parse_student_lines

    raw = read_table(spark, base_dir, "student_lines")
    slices = ordering.plan_slices(raw.select("received_at"), "received_at", rows_per_slice)
    valid = parse_student_lines(spark, base_dir).where("valid")
    tagged = windows.count_windows(ordering.with_slice(valid, "received_at", slices), 10, STUDENT_ARRIVAL)
    return udfs.apply_per_window(tagged.select("window_index", "age"), ["window_index"], sum_ages_above_ten,
                                 "window_index bigint, age_sum bigint")


# -- a per-key state machine --------------------------------------------------------

def deadband_step(baseline: float, row: dict) -> tuple[float, list[dict]]:
    """State machine step: alert and move the baseline when 10 degrees away from it."""
    t = row["temperature"]
    diff = abs(t - baseline)
    if not math.isnan(diff) and diff > 10.0:
        return t, [{"sensor_id": row["sensor_id"], "msg_partition": row["msg_partition"],
                    "msg_offset": row["msg_offset"], "baseline": baseline, "temperature": t}]
    return baseline, []


DEADBAND_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()), T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()), T.StructField("baseline", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
])


def user_state_machine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deadband alerts run as a caller-supplied per-sensor state machine."""
    readings = valid_readings(topic(spark, base_dir)).select(
        "sensor_id", "msg_partition", "msg_offset", "msg_time", "temperature"
    )
    return udfs.run_state_machine(readings, ["sensor_id"], ARRIVAL, deadband_step, lambda: 0.0, DEADBAND_SCHEMA)


# -- a caller-defined sink --------------------------------------------------------------

SINK_ROWS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("sensor_id", T.StringType()), T.StructField("event_seconds", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
])


def user_defined_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid gateway readings written through a caller-defined per-task sink; returns what it wrote."""
    from eddy.plans.gateway import gateway_readings, landing_file_lines
    from eddy.sinks.custom import JsonLinesWriter, write_each_row

    folder = new_work_path(spark, "row-sink")
    rows = gateway_readings(landing_file_lines(spark, base_dir)).select(
        "file_name", "line_no", "sensor_id", F.unix_seconds("event_time").alias("event_seconds"), "temperature"
    )
    write_each_row(rows, lambda: JsonLinesWriter(folder))
    return spark.read.schema(SINK_ROWS_SCHEMA).json(folder)
