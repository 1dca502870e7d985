"""Batch jobs over the sensor bus: parsing, windows, lateness, per-sensor history.

Every function takes ``(spark, base_dir)``, reads ``sensor_messages`` under
``base_dir`` and returns a lazy DataFrame.  Arrival order on the bus is
``(msg_time, msg_partition, msg_offset)``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.functions.render import double_text, positional
from eddy.operators import lateness, ordering, windows
from eddy.operators.readings import decode_utf8, parse_records, quarantine, valid_readings
from eddy.plans.bus import ARRIVAL, readings_in_arrival_slices, topic
from eddy.sinks.keyvalue import write_hash
from eddy.sinks.tables import delivered

WINDOW_SECONDS = 15
DELAY_SECONDS = 5
LATENESS_SECONDS = 15


def parse_sensor_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bus record with its typed reading and a validity flag."""
    return parse_records(topic(spark, base_dir))


def sensor_parse_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected bus records with their raw bytes and the first failing check."""
    return quarantine(topic(spark, base_dir))


def sensor_parse_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the bus into a typed readings table and a quarantine table.

    Both tables are written under ``out_dir`` (a fresh folder in the shared
    folder when not given) as ``readings`` and ``quarantine``; every record
    lands in exactly one of them.  Returns the quarantine table as written.
    """
    from eddy.sinks.tables import write_split_readings

    paths = write_split_readings(spark, topic(spark, base_dir), out_dir)
    return spark.read.parquet(paths["quarantine"])


def sensor_quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected bus records per hour of arrival and reason, for monitoring the bus."""
    rejected = quarantine(topic(spark, base_dir))
    hour = F.date_trunc("hour", F.col("msg_time")).alias("hour")
    return rejected.groupBy(hour, "reason").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("msg_time").alias("first_msg_time"),
        F.max("msg_time").alias("last_msg_time"),
    )


def sensor_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid readings reordered as (sensor, temperature, event time) plus record identity."""
    return valid_readings(topic(spark, base_dir)).select(
        "sensor_id", "temperature", "event_time", "msg_partition", "msg_offset"
    )


def _reading_text(sensor_id: str = "sensor_id") -> F.Column:
    return positional(
        "SensorReading",
        [F.col(sensor_id), F.unix_seconds("event_time"), F.col("temperature")],
        [T.StringType(), T.LongType(), T.DoubleType()],
    )


def render_readings_positional(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid readings as ``SensorReading(id,seconds,temperature)`` export lines."""
    return valid_readings(topic(spark, base_dir)).select("msg_partition", "msg_offset", _reading_text().alias("line"))


def sensor_topic_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every topic record with its value decoded as UTF-8 text (null if not text)."""
    return topic(spark, base_dir).select(
        "msg_partition", "msg_offset", "msg_time", decode_utf8(F.col("msg_value")).alias("line")
    )


def topic_from_time(raw: DataFrame, start) -> DataFrame:
    """Records of each partition from its first offset whose ``msg_time`` >= ``start`` on.

    The per-partition starting offsets are a tiny aggregate (one row per
    partition) that is broadcast back to the scan.
    """
    starts = (
        raw.where(F.col("msg_time") >= F.lit(start).cast("timestamp"))
        .groupBy("msg_partition")
        .agg(F.min("msg_offset").alias("_start_offset"))
    )
    return (
        raw.join(F.broadcast(starts), "msg_partition")
        .where(F.col("msg_offset") >= F.col("_start_offset"))
        .select("msg_partition", "msg_offset", "msg_time", decode_utf8(F.col("msg_value")).alias("line"))
    )


SENSOR_TOPIC_START = "2024-05-06 11:00:00"


def sensor_topic_from_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic records read from 2024-05-06 11:00:00 UTC on, per partition."""
    return topic_from_time(topic(spark, base_dir), SENSOR_TOPIC_START)


def reformatted_lines(raw: DataFrame) -> DataFrame:
    """Topic records re-rendered as ``SensorReading(...)``, id untrimmed; invalid records dropped."""
    return valid_readings(raw, trim_id=False).select("msg_partition", "msg_offset", _reading_text().alias("out_value"))


def sensor_topic_reformat(spark: SparkSession, base_dir: str,
                          publish: Callable[[DataFrame], object] | None = None) -> DataFrame:
    """Publish topic values re-rendered as ``SensorReading(...)``, the id left untrimmed, and return them.

    ``publish`` takes the rows; without it they are left as a table in the shared folder.
    """
    return delivered(reformatted_lines(topic(spark, base_dir)), "reformatted-lines", publish)


def latest_temperature_hash(readings: DataFrame, hash_name: str = "sensor_temperature") -> DataFrame:
    """``(hash, field, value)`` entries: each sensor's last-arrived temperature as text.

    One partial row per sensor and partition crosses the shuffle, so a hot
    sensor costs nothing extra.
    """
    latest = readings.groupBy("sensor_id").agg(
        F.max_by("temperature", F.struct(*[F.col(c) for c in ARRIVAL])).alias("_t")
    )
    return latest.select(F.lit(hash_name).alias("hash"), F.col("sensor_id").alias("field"),
                         double_text(F.col("_t")).alias("value"))


def _set_hash(entries: DataFrame, client_factory: Callable[[], object] | None) -> DataFrame:
    return delivered(entries, "hash-entries", client_factory and (lambda rows: write_hash(rows, client_factory)))


def sensor_hash_latest(spark: SparkSession, base_dir: str,
                       client_factory: Callable[[], object] | None = None) -> DataFrame:
    """Set hash ``sensor_temperature``, sensor id -> latest temperature text, and return its fields.

    ``client_factory`` makes a key-value client (:mod:`eddy.sinks.keyvalue`); without
    it the fields are left as a table in the shared folder.
    """
    return _set_hash(latest_temperature_hash(valid_readings(topic(spark, base_dir))), client_factory)


def sensor_hash_by_temperature(spark: SparkSession, base_dir: str,
                               client_factory: Callable[[], object] | None = None) -> DataFrame:
    """Set hash ``sensor_temp``, temperature text -> sensor that last reported it, and return its fields."""
    readings = valid_readings(topic(spark, base_dir)).withColumn("_text", double_text(F.col("temperature")))
    entries = readings.groupBy("_text").agg(
        F.max_by("sensor_id", F.struct(*[F.col(c) for c in ARRIVAL])).alias("value")
    ).select(F.lit("sensor_temp").alias("hash"), F.col("_text").alias("field"), "value")
    return _set_hash(entries, client_factory)


def _window_min(readings: DataFrame, slide: str | None) -> DataFrame:
    out = windows.window_min_last(
        readings, ["sensor_id"], "temperature", "event_time", ARRIVAL, f"{WINDOW_SECONDS} seconds", slide
    )
    return out.select(
        "sensor_id", "window_start", "window_end",
        F.col("min_temperature"), F.col("last_event_time"), F.col("n_rows").alias("n_readings"),
    )


def sensor_tumbling_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and 15 s event-time window: lowest temperature, last-arrived event time, count."""
    return _window_min(valid_readings(topic(spark, base_dir)), None)


def sensor_sliding_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """As :func:`sensor_tumbling_min` in 15 s windows starting every 5 s."""
    return _window_min(valid_readings(topic(spark, base_dir)), "5 seconds")


def sensor_session_min(spark: SparkSession, base_dir: str, gap_seconds: int = 5,
                       rows_per_slice: int = ordering.DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Per sensor, event-time sessions with a 5 s gap: lowest temperature, last-arrived time.

    Sessions depend on a sensor's distinct event times only, so its readings are
    first reduced to one row for each.  Gaps and islands are found over slices
    of event time, so a sensor that never pauses is still split over many tasks.
    """
    times = ordering.materialize(valid_readings(topic(spark, base_dir)).groupBy("sensor_id", "event_time").agg(
        windows.min_with_nan("temperature").alias("temperature"),
        F.max(F.struct(*ARRIVAL)).alias("last_arrival"),
        F.count(F.lit(1)).alias("n"),
    ), "sensor-times")
    slices = ordering.plan_slices(times.select("event_time"), "event_time", rows_per_slice)
    sliced = ordering.with_slice(times, "event_time", slices)
    tagged = windows.sessions(sliced, "event_time", gap_seconds, ["event_time"], ["sensor_id"])
    return tagged.groupBy("sensor_id", "session_start").agg(
        (F.max("event_time") + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("session_end"),
        windows.min_with_nan("temperature").alias("min_temperature"),
        F.max_by("event_time", "last_arrival").alias("last_event_time"),
        F.sum("n").alias("n_readings"),
    )


def sensor_count_window_min(spark: SparkSession, base_dir: str, size: int = 10,
                            rows_per_slice: int = ordering.DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Per sensor, every ten readings in arrival order: lowest temperature, time of the tenth."""
    readings = readings_in_arrival_slices(spark, base_dir, rows_per_slice)
    tagged = windows.count_windows(readings, size, ARRIVAL, ["sensor_id"])
    return (
        tagged.groupBy("sensor_id", "window_index")
        .agg(
            windows.min_with_nan("temperature").alias("min_temperature"),
            windows.last_arrived("event_time", ARRIVAL).alias("last_event_time"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") == size)
        .drop("_n")
    )


def classified_readings(spark: SparkSession, base_dir: str,
                        rows_per_slice: int = ordering.DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Valid readings with window start, watermark and lateness status."""
    readings = ordering.materialize(readings_in_arrival_slices(spark, base_dir, rows_per_slice), "sensor-readings")
    return lateness.classify(readings, "event_time", ARRIVAL, WINDOW_SECONDS, DELAY_SECONDS, LATENESS_SECONDS)


def sensor_lateness_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid reading classified as on_time, late_accepted or too_late."""
    return classified_readings(spark, base_dir).select(
        "msg_partition", "msg_offset", "sensor_id", "event_time", "window_start", "watermark", "status"
    )


def sensor_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The late output: readings whose window had expired when they arrived."""
    return classified_readings(spark, base_dir).where(F.col("status") == lateness.TOO_LATE).select(
        "msg_partition", "msg_offset", "sensor_id", "temperature", "event_time"
    )


def sensor_event_window_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final per-sensor 15 s window results with 5 s delay and 15 s allowed lateness."""
    classified = classified_readings(spark, base_dir)
    return lateness.final_window_results(
        classified, ["sensor_id"], "temperature", "event_time", ARRIVAL, WINDOW_SECONDS
    ).select("sensor_id", "window_start", "window_end", "min_temperature", "last_event_time")


def sensor_late_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every emission of the 15 s window job: the on-time firing and each late update."""
    classified = ordering.materialize(classified_readings(spark, base_dir).where(F.col("status") != lateness.TOO_LATE).select(
        "sensor_id", "window_start", "status", "temperature", "event_time", *ARRIVAL
    ), "classified-readings")
    return lateness.window_emissions(classified, ["sensor_id"], "temperature", "event_time", ARRIVAL).select(
        "sensor_id", "window_start", "emit_no", "min_temperature", "last_event_time",
        F.col("n_rows").alias("n_readings"),
    )


def sensor_ascending_violations(spark: SparkSession, base_dir: str,
                                rows_per_slice: int = ordering.DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Readings older than some reading that arrived before them (all sensors together)."""
    readings = readings_in_arrival_slices(spark, base_dir, rows_per_slice)
    with_max = ordering.running_max(readings, "event_time", ARRIVAL, keys=(), out="max_earlier_event_time",
                                    inclusive=False)
    return with_max.where(F.col("event_time") < F.col("max_earlier_event_time")).select(
        "msg_partition", "msg_offset", "sensor_id", "event_time", "max_earlier_event_time"
    )


def sensor_previous_timestamp(spark: SparkSession, base_dir: str,
                              rows_per_slice: int = ordering.DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Each reading with the event time of its sensor's previous arrival."""
    readings = readings_in_arrival_slices(spark, base_dir, rows_per_slice)
    return ordering.previous_values(readings, ["event_time"], ARRIVAL, ["sensor_id"]).select(
        "msg_partition", "msg_offset", "sensor_id", "event_time", "previous_event_time"
    )


def sensor_recent_history(spark: SparkSession, base_dir: str, n: int = 10,
                          rows_per_slice: int = ordering.DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Each reading with its sensor's last ten temperatures, oldest first."""
    readings = readings_in_arrival_slices(spark, base_dir, rows_per_slice)
    return ordering.recent_values(readings, "temperature", n, ARRIVAL, ["sensor_id"], out="history").select(
        "msg_partition", "msg_offset", "sensor_id", "history"
    )


def site_latest_by_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site (id up to the first '-'), a map sensor -> latest temperature."""
    readings = valid_readings(topic(spark, base_dir))
    latest = readings.groupBy("sensor_id").agg(
        F.max_by("temperature", F.struct(*[F.col(c) for c in ARRIVAL])).alias("temperature")
    )
    return (
        latest.withColumn("site", F.split("sensor_id", "-", 2).getItem(0))
        .groupBy("site")
        .agg(F.map_from_entries(F.collect_list(F.struct("sensor_id", "temperature"))).alias("latest"))
        .withColumn("n_sensors", F.size("latest").cast("bigint"))
    )


def sensor_latest_by_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the reading with the latest event time (last arrival among ties)."""
    readings = valid_readings(topic(spark, base_dir))
    pick = F.max_by(
        F.struct("event_time", "temperature", "msg_time"),
        F.struct("event_time", *[F.col(c) for c in ARRIVAL]),
    )
    return readings.groupBy("sensor_id").agg(pick.alias("_r")).select(
        "sensor_id", "_r.event_time", "_r.temperature", "_r.msg_time"
    )


def sensor_silence_gaps(spark: SparkSession, base_dir: str, min_gap_seconds: int = 60,
                        rows_per_slice: int = ordering.DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Per sensor, neighbouring distinct event times more than 60 s apart."""
    distinct_times = ordering.materialize(
        valid_readings(topic(spark, base_dir)).select("sensor_id", "event_time").distinct(), "sensor-times")
    slices = ordering.plan_slices(distinct_times.select("event_time"), "event_time", rows_per_slice)
    sliced = ordering.with_slice(distinct_times, "event_time", slices)
    with_prev = ordering.previous_values(sliced, ["event_time"], ["event_time"], ["sensor_id"])
    gap = F.unix_seconds("event_time") - F.unix_seconds("previous_event_time")
    return with_prev.where(gap > min_gap_seconds).select(
        "sensor_id",
        F.col("previous_event_time").alias("gap_start"),
        F.col("event_time").alias("gap_end"),
        gap.cast("bigint").alias("gap_seconds"),
    )


def sensor_reading_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop re-delivered records: first arrival of each (key bytes, value bytes)."""
    raw = topic(spark, base_dir).where(F.col("msg_value").isNotNull())
    # A null key is a value of its own here, so group on (is-null flag, key).
    key_group = [F.col("msg_key").isNull().alias("_null_key"), F.coalesce("msg_key", F.lit(b"").cast("binary")).alias("_k"), "msg_value"]
    first = F.min_by(F.struct("msg_partition", "msg_offset", "msg_time", "msg_key"),
                     F.struct(*[F.col(c) for c in ARRIVAL]))
    return raw.groupBy(*key_group).agg(first.alias("_r"), F.count(F.lit(1)).alias("copies")).select(
        "_r.msg_partition", "_r.msg_offset", "_r.msg_time", "_r.msg_key", "msg_value", "copies"
    )


def sensor_minute_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and event-time minute, count / min / max / mean of finite temperatures
    after removing re-delivered records."""
    kept = sensor_reading_dedup(spark, base_dir)
    readings = valid_readings(kept, keep=())
    finite = readings.where(~F.isnan("temperature") & (F.abs("temperature") != float("inf")))
    minute = windows.time_windows(finite, "event_time", "60 seconds")
    return minute.groupBy("sensor_id", "window_start").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("mean_temperature"),
    )


ALERT_THRESHOLD = 10.0


def sensor_jump_alerts(spark: SparkSession, base_dir: str,
                       rows_per_slice: int = ordering.DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Readings more than 10 degrees away from the sensor's previous reading."""
    from eddy.operators.alerts import jump_alerts

    readings = readings_in_arrival_slices(spark, base_dir, rows_per_slice)
    return jump_alerts(readings, ["sensor_id"], "temperature", ARRIVAL, ALERT_THRESHOLD,
                       out_previous="previous_temperature").select(
        "sensor_id", "msg_partition", "msg_offset", "previous_temperature", "temperature"
    )


def sensor_deadband_alerts(spark: SparkSession, base_dir: str,
                           rows_per_slice: int = ordering.DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Readings more than 10 degrees away from the sensor's last alerted reading (baseline 0)."""
    from eddy.operators.alerts import deadband_alerts

    # Few large slices: the chunked recurrence calls Python once per (sensor, slice).
    readings = ordering.materialize(readings_in_arrival_slices(spark, base_dir, rows_per_slice, spread=False).select(
        "sensor_id", "msg_partition", "msg_offset", "msg_time", "temperature", ordering.SLICE
    ), "sensor-readings")
    return deadband_alerts(readings, ["sensor_id"], "temperature", ARRIVAL, ALERT_THRESHOLD).select(
        "sensor_id", "msg_partition", "msg_offset", "baseline", "temperature"
    )


def sensor_late_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and hour of arrival: readings, late-but-accepted and too-late counts and the
    too-late share, for tuning the window job's delay and allowed lateness."""
    classified = classified_readings(spark, base_dir)
    return (
        classified.groupBy("sensor_id", F.date_trunc("hour", F.col("msg_time")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count(F.when(F.col("status") == lateness.LATE_ACCEPTED, 1)).alias("n_late_accepted"),
            F.count(F.when(F.col("status") == lateness.TOO_LATE, 1)).alias("n_too_late"),
        )
        .withColumn("too_late_share", F.col("n_too_late") / F.col("n_readings"))
    )
