"""A live panel of the sensors that are sending now, with their latest temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.operators import ordering
from eddy.operators.readings import BUS_ARRIVAL, valid_readings
from eddy.streaming.carried import carried_over, newest_batch, write_batch

PANEL = "sensor_id string, live_since timestamp, last_seen timestamp, n_readings long, history array<double>"


def live_panel_stream(stream: DataFrame, out_dir: str, checkpoint: str, silence_seconds: int = 3600, history: int = 10,
                      rows_per_slice: int = ordering.DEFAULT_ROWS_PER_SLICE, **trigger) -> StreamingQuery:
    """Keep one row for each sensor that has sent within ``silence_seconds`` of the newest reading.

    Each micro-batch writes the panel anew under ``out_dir``.  A sensor that was silent
    for longer is forgotten, and starts anew when it sends again, so the panel is as
    large as the number of live sensors.
    """
    spark = stream.sparkSession
    silence = F.lit(silence_seconds * 1_000_000)

    def apart(later: str, earlier: str):
        return F.unix_micros(later) - F.unix_micros(earlier) > silence

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        readings = valid_readings(batch).select("sensor_id", "temperature", *BUS_ARRIVAL).persist()
        slices = ordering.plan_slices(readings.select("msg_time"), "msg_time", rows_per_slice)
        rows = ordering.previous_values(ordering.with_slice(readings, "msg_time", slices), ["msg_time"], BUS_ARRIVAL, ["sensor_id"])
        rows = rows.withColumn("anew", F.coalesce(apart("msg_time", "previous_msg_time"), F.lit(False)).cast("int")).drop("previous_msg_time").persist()
        numbered = ordering.running_sum(rows, "anew", BUS_ARRIVAL, ["sensor_id"], out_sum="stay").persist()
        recent = ordering.recent_values(numbered, "temperature", history, BUS_ARRIVAL, ["sensor_id"])
        latest = recent.groupBy("sensor_id").agg(F.max_by("recent", F.struct(*BUS_ARRIVAL)).alias("recent"))
        stays = numbered.groupBy("sensor_id", "stay").agg(F.min("msg_time").alias("since"), F.max("msg_time").alias("seen"), F.count(F.lit(1)).alias("n"))
        stay = stays.groupBy("sensor_id").agg(F.max(F.struct("stay", "since", "seen", "n")).alias("own")).select("sensor_id", "own.*")
        now = stay.join(latest, "sensor_id").withColumn("own", F.slice("recent", F.greatest(F.size("recent") - F.col("n") + 1, F.lit(1)).cast("int"), history))

        both = carried_over(spark, out_dir, "panel", batch_id, PANEL).join(now, "sensor_id", "full_outer")
        # The first stay of the micro-batch goes on from the panel unless the sensor was silent in between.
        goes_on = F.col("last_seen").isNotNull() & (F.coalesce("stay", F.lit(0)) == 0) & ~F.coalesce(apart("since", "last_seen"), F.lit(False))
        none = F.array().cast("array<double>")
        every = F.concat(F.when(goes_on, F.col("history")).otherwise(none), F.coalesce("own", none))
        panel = both.select(
            "sensor_id", F.when(goes_on, F.col("live_since")).otherwise(F.col("since")).alias("live_since"), F.coalesce("seen", "last_seen").alias("last_seen"),
            (F.when(goes_on, F.col("n_readings")).otherwise(0) + F.coalesce("n", F.lit(0))).alias("n_readings"),
            F.slice(every, F.greatest(F.size(every) - F.lit(history - 1), F.lit(1)), history).alias("history"),
        ).persist()
        newest = panel.agg(F.max("last_seen")).first()[0]
        live = F.unix_micros(F.lit(newest).cast("timestamp")) - F.unix_micros("last_seen") <= silence
        write_batch(panel.where(live), out_dir, "panel", batch_id)
        for cached in (panel, numbered, rows, readings):
            cached.unpersist()

    return (
        stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def live_panel(spark: SparkSession, out_dir: str) -> DataFrame:
    """The panel after the last micro-batch, with the site of each sensor (its id up to the first '-')."""
    newest = newest_batch(spark, out_dir, "panel")
    site = F.split("sensor_id", "-", 2).getItem(0).alias("site")
    return carried_over(spark, out_dir, "panel", newest + 1, PANEL).select("sensor_id", site, "live_since", "last_seen", "n_readings", "history")
