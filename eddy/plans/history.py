"""Jobs over what all sensors have sent: history, fleet status, incidents and corrected window results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import lateness, ordering, windows
from eddy.operators.alerts import jump_alerts
from eddy.operators.readings import BUS_ARRIVAL, checked_lines, checked_records
from eddy.plans.bus import readings_in_arrival_slices, topic
from eddy.plans.sensors import ALERT_THRESHOLD, classified_readings
from eddy.session import new_work_path
from eddy.sources.landing import landed_lines, reading_text
from eddy.sources.tables import read_table

INCIDENT_GAP_SECONDS = 10


def both_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of the bus and every line of the gateway files, parsed, with its arrival and its raw bytes."""
    place = ("feed", "source", "position", "arrival", "raw_value")
    bus = topic(spark, base_dir).select(
        F.lit("bus").alias("feed"), F.col("msg_partition").cast("string").alias("source"), F.col("msg_offset").alias("position"),
        F.col("msg_time").alias("arrival"), F.col("msg_value").alias("raw_value"),
    )
    lines = landed_lines(read_table(spark, base_dir, "sensor_files")).select(
        F.lit("gateway").alias("feed"), F.col("file_name").alias("source"), F.col("line_no").cast("long").alias("position"),
        F.col("landed_at").alias("arrival"), F.encode("line", "UTF-8").alias("raw_value"), reading_text(F.col("line")).alias("text"),
    )
    return checked_records(bus, "raw_value", place).unionByName(checked_lines(lines, "text", place))


def sensor_history_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load both feeds into one history: identical readings once, with their number and first arrival.

    ``history`` under ``out_dir`` is returned; everything that does not parse goes to
    ``quarantine`` with its reason.  Loading the same input again writes the same tables.
    """
    out_dir = out_dir or new_work_path(spark, "sensor-history")
    parsed = ordering.materialize(both_feeds(spark, base_dir), "both-feeds")
    history = parsed.where("valid").groupBy("sensor_id", "event_time", "temperature").agg(
        F.min("arrival").alias("first_arrival"), F.count(F.lit(1)).alias("copies")
    )
    history.write.mode("overwrite").parquet(f"{out_dir}/history")
    parsed.where("NOT valid").select("feed", "source", "position", "arrival", "raw_value", "reason").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.schema(history.schema).parquet(f"{out_dir}/history")


def sensor_fleet_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor of the temperature board or with a reading: active, silent (no reading) or unregistered (not on the board)."""
    sent = sensor_history_load(spark, base_dir).groupBy(F.col("sensor_id").alias("sensor")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time")
    )
    board = read_table(spark, base_dir, "temperature_board").select("sensor", F.lit(True).alias("registered"))
    status = F.when(F.col("n_readings").isNull(), "silent").when(F.col("registered"), "active").otherwise("unregistered")
    return board.join(sent, "sensor", "full_outer").select(
        "sensor", status.alias("status"), F.coalesce("n_readings", F.lit(0)).cast("long").alias("n_readings"), "first_event_time", "last_event_time"
    )


def sensor_incidents(spark: SparkSession, base_dir: str, rows_per_slice: int = ordering.DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Jump alerts of a production line that follow each other within 10 s, as one incident."""
    readings = readings_in_arrival_slices(spark, base_dir, rows_per_slice)
    alerts = jump_alerts(readings, ["sensor_id"], "temperature", BUS_ARRIVAL, ALERT_THRESHOLD, out_previous="previous")
    line = F.regexp_replace("sensor_id", r"(?s)-[^-]*\z", "")
    alerts = ordering.materialize(alerts.select(line.alias("line"), "sensor_id", *BUS_ARRIVAL, F.abs(F.col("temperature") - F.col("previous")).alias("jump")), "alerts")
    sliced = ordering.with_slice(alerts, "msg_time", ordering.plan_slices(alerts.select("msg_time"), "msg_time", rows_per_slice))
    tagged = windows.sessions(sliced, "msg_time", INCIDENT_GAP_SECONDS, BUS_ARRIVAL, ["line"], out="started_at")
    # One row for each sensor first, so that a long incident is not counted in one task.
    by_sensor = tagged.groupBy("line", "started_at", "sensor_id").agg(F.max("msg_time").alias("ended_at"), F.count(F.lit(1)).alias("n"), F.max("jump").alias("jump"))
    return by_sensor.groupBy("line", "started_at").agg(
        F.max("ended_at").alias("ended_at"), F.sum("n").alias("n_alerts"), F.count(F.lit(1)).alias("n_sensors"), F.max("jump").alias("max_jump")
    )


_RESULT = ["sensor_id", "window_start", "min_temperature", "last_event_time"]


def correct_in_place(spark: SparkSession, path: str, corrections: DataFrame) -> None:
    """Update wrong and insert missing window results in the table at ``path``, which is partitioned by ``hour``.

    Only hours with a correction are written again.
    """
    corrections = corrections.select(*_RESULT, _hour().alias("hour"))
    published = spark.read.parquet(path)
    touched = published.join(corrections.select("hour").distinct(), "hour", "left_semi")
    kept = touched.join(corrections.select("sensor_id", "window_start"), ["sensor_id", "window_start"], "left_anti")
    merged = ordering.materialize(kept.select(corrections.columns).union(corrections), "corrected-hours")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(path)


def _hour():
    return F.floor(F.unix_seconds("window_start") / 3600)


def sensor_window_corrections(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """The published 15 s window results that are wrong or missing because readings came too late, with the right ones.

    The published results are written to the table at ``table_dir``, and the
    corrections are applied to it.
    """
    table_dir = table_dir or new_work_path(spark, "window-results")
    accepted = F.col("status") != lateness.TOO_LATE
    arrival = F.struct(*BUS_ARRIVAL)
    rows = classified_readings(spark, base_dir).withColumns({"on_air": F.when(accepted, F.col("temperature")), "late": (~accepted).cast("long")})
    both = ordering.materialize(rows.groupBy("sensor_id", "window_start").agg(
        F.count("on_air").alias("n_published"),
        windows.min_with_nan("on_air").alias("published_min_temperature"),
        F.max_by("event_time", F.when(accepted, arrival)).alias("published_last_event_time"),
        windows.min_with_nan("temperature").alias("min_temperature"),
        F.max_by("event_time", arrival).alias("last_event_time"),
        F.sum("late").alias("n_late"),
    ), "window-results-compared")
    published = both.where("n_published > 0").select(
        "sensor_id", "window_start", F.col("published_min_temperature").alias("min_temperature"), F.col("published_last_event_time").alias("last_event_time"), _hour().alias("hour")
    )
    published.write.mode("overwrite").partitionBy("hour").parquet(table_dir)
    missing = F.col("n_published") == 0
    same = F.col("published_min_temperature").eqNullSafe(F.col("min_temperature")) & F.col("published_last_event_time").eqNullSafe(F.col("last_event_time"))
    corrections = both.where(missing | ~same).select(
        "sensor_id", "window_start", F.when(missing, "insert").otherwise("update").alias("action"),
        F.when(~missing, F.col("published_min_temperature")).alias("published_min_temperature"),
        F.when(~missing, F.col("published_last_event_time")).alias("published_last_event_time"), "min_temperature", "last_event_time", "n_late",
    )
    if published.head(1):
        correct_in_place(spark, table_dir, corrections)
    return corrections
