"""Decode and validate sensor reading lines.

A reading line is ``id, epochSeconds, temperature``.  It parses when it is
valid UTF-8 and splits at commas into at least three fields, where the
second field (around which characters up to U+0020 are ignored) is an
optional sign and digits in [0, 10^10) and the third is a decimal number or
``NaN`` / ``Infinity`` / ``-Infinity``.  Further fields are ignored.

Every check is a Spark SQL expression; the reason for a rejection is the
first failing check, in the order null, encoding, fields, time, temperature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.text import (
    epoch_seconds_value,
    is_decimal_text,
    split_all,
    strip_controls,
)

# Arrival order of records on the sensor bus.
BUS_ARRIVAL = ["msg_time", "msg_partition", "msg_offset"]

REASON_NULL = "null"
REASON_ENCODING = "encoding"
REASON_FIELDS = "fields"
REASON_TIME = "time"
REASON_TEMPERATURE = "temperature"


def decode_utf8(value: Column) -> Column:
    """Binary value as text, null when null or not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _parse_stages(df: DataFrame, line: Column, trim_id: bool, keep: tuple[str, ...],
                  value: Column | None = None) -> DataFrame:
    """Parse in stages, one projection per step.

    Each step's outputs are referenced several times by the next one; as
    separate projections Spark evaluates the split and the regular
    expressions once per row instead of once per reference.
    """
    cols = [*keep]
    staged = df.select(*cols, line.alias("_line"),
                       (value.isNull() if value is not None else F.lit(False)).alias("_null"),
                       (~F.is_valid_utf8(value.cast("string")) if value is not None else F.lit(False)).alias("_bad"))
    staged = staged.select(*cols, "_line", "_null", "_bad", split_all(F.col("_line"), ",").alias("_f"))
    staged = staged.select(
        *cols, "_line", "_null", "_bad",
        F.size("_f").alias("_n"),
        F.get("_f", 0).alias("_id"),
        strip_controls(F.get("_f", 1)).alias("_t2"),
        strip_controls(F.get("_f", 2)).alias("_t3"),
    )
    staged = staged.select(
        *cols, "_line", "_null", "_bad", "_n", "_id", "_t3",
        epoch_seconds_value(F.col("_t2")).alias("_secs"),
        is_decimal_text(F.col("_t3")).alias("_temp_ok"),
    )
    reason = (
        F.when(F.col("_null"), F.lit(REASON_NULL))
        .when(F.col("_bad"), F.lit(REASON_ENCODING))
        .when(F.col("_line").isNull(), F.lit(None))
        .when(F.col("_n") < 3, F.lit(REASON_FIELDS))
        .when(F.col("_secs").isNull(), F.lit(REASON_TIME))
        .when(~F.col("_temp_ok"), F.lit(REASON_TEMPERATURE))
    )
    staged = staged.select(*cols, "_line", "_id", "_t3", "_secs", reason.alias("reason"))
    valid = F.col("_line").isNotNull() & F.col("reason").isNull()
    sensor_id = strip_controls(F.col("_id")) if trim_id else F.col("_id")
    return staged.select(
        *cols,
        F.when(valid, sensor_id).alias("sensor_id"),
        F.timestamp_seconds(F.when(valid, F.col("_secs"))).alias("event_time"),
        F.when(valid, F.col("_t3").try_cast("double")).alias("temperature"),
        valid.alias("valid"),
        "reason",
    )


def parse_records(df: DataFrame, value_col: str = "msg_value", trim_id: bool = True,
                  keep: tuple[str, ...] = ("msg_partition", "msg_offset", "msg_time")) -> DataFrame:
    """One row per record with ``sensor_id``, ``event_time``, ``temperature``, ``valid``.

    ``keep`` columns are copied.  Invalid records keep their row with null
    parsed columns, so the output always has one row per input row.
    """
    value = F.col(value_col)
    return _parse_stages(df, decode_utf8(value), trim_id, keep, value).drop("reason")


def parse_lines(df: DataFrame, line_col: str = "line", trim_id: bool = True,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """As :func:`parse_records` for rows that already hold text lines."""
    return _parse_stages(df, F.col(line_col), trim_id, keep).drop("reason")


def _only_valid(parsed: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    # Emit valid rows through a generator over a 0- or 1-element array.  A
    # plain filter would be pushed below the parse stages and re-evaluate
    # the whole parse inside its condition; a Generate is a barrier, so the
    # parse runs once per row.
    row = F.struct(*keep, "sensor_id", "event_time", "temperature")
    return parsed.select(F.inline(F.filter(F.array(row), lambda _: F.col("valid"))))


def checked_records(df: DataFrame, value_col: str = "msg_value", keep: tuple[str, ...] = ()) -> DataFrame:
    """As :func:`checked_lines` for records with binary values."""
    return _parse_stages(df, decode_utf8(F.col(value_col)), True, keep, F.col(value_col))


def checked_lines(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every text line with its typed reading, ``valid`` and the first failing check (null when valid)."""
    return _parse_stages(df, F.col(line_col), True, keep)


def line_reasons(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every text line with ``valid`` and the first failing check (null when valid)."""
    return _parse_stages(df, F.col(line_col), True, keep).select(*keep, "valid", "reason")


def valid_readings(df: DataFrame, value_col: str = "msg_value", trim_id: bool = True,
                   keep: tuple[str, ...] = ("msg_partition", "msg_offset", "msg_time")) -> DataFrame:
    """Only the records that parse, with their typed reading."""
    return _only_valid(parse_records(df, value_col, trim_id, keep), keep)


def valid_lines(df: DataFrame, line_col: str = "line", trim_id: bool = True,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Only the text lines that parse, with their typed reading."""
    return _only_valid(parse_lines(df, line_col, trim_id, keep), keep)


def quarantine(df: DataFrame, value_col: str = "msg_value",
               keep: tuple[str, ...] = ("msg_partition", "msg_offset", "msg_time")) -> DataFrame:
    """Rejected records with their raw bytes and the first failing check."""
    value = F.col(value_col)
    parsed = _parse_stages(df, decode_utf8(value), True, (*keep, value_col), value)
    # Through a generator for the same reason as in _only_valid.
    row = F.struct(*keep, F.col(value_col).alias("raw_value"), "reason")
    return parsed.select(F.inline(F.filter(F.array(row), lambda _: F.col("reason").isNotNull())))
