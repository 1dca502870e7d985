"""Streams survive a stop and restart; sinks write what they are given, once."""

import json
import os
import sys
import zipfile

import compare
from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql import functions as F
from eddy.plans import sensors
from eddy.session import new_work_path
from eddy.sinks.custom import JsonLinesWriter, write_each_row
from eddy.sinks.search import bulk_lines, send
from eddy.sinks.text import write_single_text
from eddy.sources.custom import ZippedLines, register
from eddy.sources.tables import read_table

# Helpers defined here run on executors, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_single_text_file_replaces_output(spark, small_dir):
    target = new_work_path(spark, "export") + "/orders.txt"
    lines = spark.createDataFrame([(f"({i},u,{i},0)",) for i in range(50)], "line string").repartition(5)
    write_single_text(lines, target)
    write_single_text(lines.limit(10), target)
    local = target.removeprefix("file:")
    assert os.path.isfile(local)
    with open(local, encoding="utf-8") as f:
        assert len(f.read().splitlines()) == 10


class _RecordingClient:
    """File-backed stand-in for a key-value or search client; one file per task."""

    def __init__(self, folder):
        os.makedirs(folder, exist_ok=True)
        self.out = open(os.path.join(folder, f"{os.getpid()}-{id(self)}.jsonl"), "a", encoding="utf-8")

    def hset(self, name, mapping):
        for k, v in mapping.items():
            self.out.write(json.dumps(["hset", name, k, v]) + "\n")

    def bulk(self, index, docs):
        for d in docs:
            self.out.write(json.dumps(["doc", index, d]) + "\n")

    def close(self):
        self.out.close()


def _recorded(folder):
    out = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as f:
            out.extend(json.loads(line) for line in f)
    return out


def test_search_sink_sends_every_document(spark, small_dir):
    from eddy.plans.gateway import sensor_search_documents

    docs = sensor_search_documents(spark, small_dir)
    folder = new_work_path(spark, "search").removeprefix("file:")
    send(docs, lambda: _RecordingClient(folder), batch_size=7)
    assert len(_recorded(folder)) == docs.count()
    assert bulk_lines(docs).count() == 2 * docs.count()


def test_row_sink_writes_every_row_once(spark, small_dir):
    folder = new_work_path(spark, "rows")
    rows = read_table(spark, small_dir, "order_events").select("order_id", "money")
    write_each_row(rows, lambda: JsonLinesWriter(folder))
    write_each_row(rows, lambda: JsonLinesWriter(folder))
    assert spark.read.json(folder).count() == rows.count()


def test_row_sink_leaves_nothing_of_a_failed_attempt(tmp_path):
    row = Row(n=1)
    failed, retried, late = (JsonLinesWriter(f"file:{tmp_path}") for _ in range(3))
    for writer in (failed, retried, late):
        assert writer.open(0, 0)
        writer.process(row)
    failed.close(ValueError("lost"))
    retried.close(None)
    late.close(None)
    assert [p.name for p in tmp_path.iterdir()] == ["part-000000-00000.jsonl"]
    assert not JsonLinesWriter(str(tmp_path)).open(0, 0)


def test_zipped_lines_in_batch_and_on_a_stream(spark):
    # Made-up archives; the second one lands while the stream is stopped.
    folder = new_work_path(spark, "archives").removeprefix("file:")
    os.makedirs(folder)

    def land(name, files):
        with zipfile.ZipFile(os.path.join(folder, name), "w", zipfile.ZIP_DEFLATED) as archive:
            for file_name, text in files.items():
                archive.writestr(file_name, text)
        return {(name, f, k + 1, line.removesuffix("\r")) for f, text in files.items() for k, line in enumerate(text.splitlines() if "\r" not in text else text.split("\n")[:-1])}

    register(spark, "zipped_lines", ZippedLines)
    work = new_work_path(spark, "archive-stream")

    def run():
        stream = spark.readStream.format("zipped_lines").option("path", folder).load()
        (stream.writeStream.format("parquet").option("path", f"{work}/out").option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
        return sorted(tuple(r) for r in spark.read.parquet(f"{work}/out").collect())

    want = land("a.zip", {"one.csv": "x\n\ny\n", "two.csv": "é\r\nz\r\n", "empty.csv": ""})
    assert run() == sorted(want)
    want |= land("b.zip", {"one.csv": "\n".join(str(k) for k in range(25_000))})
    assert run() == sorted(want)
    batch = spark.read.format("zipped_lines").option("path", folder).load()
    assert batch.rdd.getNumPartitions() == 2 and sorted(tuple(r) for r in batch.collect()) == sorted(want)


def test_double_text_is_shortest_round_trip_on_data(spark, small_dir):
    # The JVM's double-to-string must agree with the shortest round-trip digits.
    temps = sensors.parse_sensor_lines(spark, small_dir).where("valid").select(
        "temperature", sensors.double_text(F.col("temperature")).alias("text")).collect()
    for r in temps:
        t = r.temperature
        if t != t or t in (float("inf"), float("-inf")) or t == 0 or not (1e-3 <= abs(t) < 1e7):
            continue
        assert float(r.text) == t
        assert len(r.text.replace("-", "").replace(".", "").lstrip("0")) <= len(repr(t).replace("-", "").replace(".", "").lstrip("0")) + 1


def test_parse_split_covers_every_record_once(spark, odd_dir):
    out = new_work_path(spark, "split")
    sensors.sensor_parse_quarantine(spark, odd_dir, out_dir=out)
    readings = spark.read.parquet(f"{out}/readings").select("msg_partition", "msg_offset")
    rejected = spark.read.parquet(f"{out}/quarantine").select("msg_partition", "msg_offset")
    total = read_table(spark, odd_dir, "sensor_messages").count()
    assert readings.count() + rejected.count() == total
    assert readings.join(rejected, ["msg_partition", "msg_offset"]).count() == 0
    assert readings.unionByName(rejected).distinct().count() == total


def test_new_files_are_merged_into_an_existing_board(spark):
    from eddy.plans.gateway import temperature_board_upsert

    # Made-up gateway uploads and board.
    def base(*lines):
        folder = new_work_path(spark, "board-input")
        rows = [(f"gw{k}.csv", 1, line, at) for k, (line, at) in enumerate(lines)]
        spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at string").withColumn(
            "landed_at", F.col("landed_at").cast("timestamp")).write.parquet(f"{folder}/sensor_files.parquet")
        spark.createDataFrame([("old", 1.0)], "sensor string, temp double").write.parquet(f"{folder}/temperature_board.parquet")
        return folder

    board = new_work_path(spark, "board")
    one = ("a, 1715000000, 20.5", "2024-05-06 09:00:00")
    read = lambda folder: {r.sensor: r.temp for r in temperature_board_upsert(spark, folder, board).collect()}
    first = base(one)
    assert read(first) == read(first) == {"old": 1.0, "a": 20.5}
    assert read(base(one, ("b, 1715000000, 7.25", "2024-05-06 10:00:00"))) == {"old": 1.0, "a": 20.5, "b": 7.25}


def test_jobs_deliver_exactly_the_rows_they_return(spark, small_dir, tmp_path):
    sent = []
    rows = sensors.sensor_topic_reformat(spark, small_dir, lambda r: sent.append(r.collect()))
    assert sorted(sent[0]) == sorted(rows.collect()) and sent[0]
    folder = str(tmp_path)

    class FileHash:
        """A stand-in key-value client that appends what it is given to a file of its own."""

        def __init__(self):
            import uuid

            self.out = open(f"{folder}/{uuid.uuid4().hex}", "w", encoding="utf-8")

        def hset(self, name, mapping):
            self.out.writelines(f"{name}\t{k}\t{v}\n" for k, v in mapping.items())

        def close(self):
            self.out.close()

    fields = sensors.sensor_hash_latest(spark, small_dir, FileHash)
    lines = [x for p in tmp_path.iterdir() for x in p.read_text(encoding="utf-8").splitlines()]
    assert sorted(lines) == sorted("\t".join(r) for r in fields.collect()) and lines
