"""Jobs over the gateway landing folder: file lines, board upsert, search documents.

Gateways upload CSV files; a file listed twice repeats its rows exactly, so
``(file_name, line_no)`` identifies a line.  Arrival order of lines is
``(landed_at, file_name, line_no)``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.render import double_text
from eddy.operators.readings import parse_lines
from eddy.sinks.tables import delivered
from eddy.sources.landing import landed_lines, reading_text
from eddy.sources.tables import read_table

LINE_ARRIVAL = ["landed_at", "file_name", "line_no"]


def landing_file_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed file line once, without its line end."""
    return landed_lines(read_table(spark, base_dir, "sensor_files"))


def gateway_readings(lines: DataFrame) -> DataFrame:
    """Valid readings of landed lines (byte-order mark and CR removed first)."""
    return parse_lines(lines.withColumn("_text", reading_text(F.col("line"))), "_text",
                       keep=tuple(c for c in lines.columns if c != "line")).where("valid").drop("valid")


def latest_per_sensor(readings: DataFrame) -> DataFrame:
    """Temperature of each sensor's last-arriving reading, whatever its event time."""
    return readings.groupBy("sensor_id").agg(
        F.max_by("temperature", F.struct(*[F.col(c) for c in LINE_ARRIVAL])).alias("temp")
    ).withColumnRenamed("sensor_id", "sensor")


def temperature_board_upsert(spark: SparkSession, base_dir: str, board_dir: str | None = None) -> DataFrame:
    """The temperature board after applying all landed readings.

    Each sensor with readings takes its last-arriving temperature; new
    sensors are inserted; others keep their stored value.  The merged board
    is written as a new version of a board table (see
    :mod:`eddy.sinks.board`) and returned from there; the same files leave an
    existing board as it is, and new files are merged into it.
    """
    from eddy.sinks.board import BoardTable

    lines = landing_file_lines(spark, base_dir)
    latest = latest_per_sensor(gateway_readings(lines))
    board = BoardTable.create(spark, read_table(spark, base_dir, "temperature_board"), board_dir)
    content = lines.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("file_name", "line_no", "landed_at", "line"))).first()
    board.merge_new(latest, "-".join(str(x or 0) for x in content))
    return board.read()


def sensor_search_documents(spark: SparkSession, base_dir: str,
                            client_factory: Callable[[], object] | None = None) -> DataFrame:
    """Send one search document per valid gateway reading (id, temp and time as text) and return them.

    Without a client the documents are left as a table in the shared folder.
    """
    from eddy.sinks.search import documents, send

    readings = gateway_readings(landing_file_lines(spark, base_dir))
    found = documents(readings, index="sensor", fields={
        "id": F.col("sensor_id"),
        "temp": double_text(F.col("temperature")),
        "time": F.unix_seconds("event_time").cast("string"),
    })
    return delivered(found, "search-documents", client_factory and (lambda rows: send(rows, client_factory)))


def gateway_file_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: lines (each once), blank lines, valid readings and rejected lines by reason,
    and when it landed, to spot broken gateway uploads."""
    from eddy.operators.readings import line_reasons
    from eddy.sources.landing import reading_text

    lines = landing_file_lines(spark, base_dir).withColumn("_text", reading_text(F.col("line")))
    checked = line_reasons(lines, "_text", keep=("file_name", "landed_at", "_text"))
    return checked.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("_text") == "", 1)).alias("n_blank"),
        F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
        F.count(F.when(F.col("reason") == "fields", 1)).alias("n_bad_fields"),
        F.count(F.when(F.col("reason") == "time", 1)).alias("n_bad_time"),
        F.count(F.when(F.col("reason") == "temperature", 1)).alias("n_bad_temperature"),
    )


def gateway_landing_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file, how long after the end of its five-minute slot it landed.

    The slot stands in the file's name (``gw000-01_20240506T0805.csv``); files with
    another name, or an impossible time in it, have no slot and no delay.
    """
    files = read_table(spark, base_dir, "sensor_files").groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    part = lambda group: F.regexp_extract("file_name", r"(?s)^(.+)_([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})\.csv\z", group)
    number = lambda group: part(group).try_cast("int")
    start = F.try_make_timestamp(number(2), number(3), number(4), number(5), number(6), F.lit(0).cast("decimal(16,6)"))
    slots = files.withColumn("slot_start", start)
    end = F.col("slot_start") + F.expr("interval 5 minutes")
    return slots.select(
        "file_name", F.when(F.col("slot_start").isNotNull(), part(1)).alias("gateway"), "slot_start", end.alias("slot_end"), "landed_at",
        (F.unix_micros("landed_at") - F.unix_micros(end)).alias("delay_us"),
    )


def board_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, its stored temperature before and after the upsert of all landed readings, and what happened to its row."""
    latest = latest_per_sensor(gateway_readings(landing_file_lines(spark, base_dir))).select("sensor", "temp", F.lit(True).alias("read"))
    board = read_table(spark, base_dir, "temperature_board").select("sensor", F.col("temp").alias("old_temp"), F.lit(True).alias("stored"))
    change = F.when(F.col("stored").isNull(), "inserted").when(F.col("read"), "updated").otherwise("kept")
    return board.join(latest, "sensor", "full_outer").select(
        "sensor", "old_temp", F.when(F.col("read"), F.col("temp")).otherwise(F.col("old_temp")).alias("new_temp"), change.alias("change")
    )
