"""Sources: integer ranges, landing folders read in batch and as a stream."""

import os
import random

from pyspark.sql import functions as F

from eddy.session import new_work_path
from eddy.sources.landing import TakenFiles, read_landing_folder, stream_landing_folder
from eddy.sources.tables import inclusive_range, read_table


def test_inclusive_range(spark):
    df = inclusive_range(spark, 1, 10, num_partitions=3)
    assert df.rdd.getNumPartitions() == 3
    assert [r.value for r in df.orderBy("value").collect()] == list(range(1, 11))


def _write_landing_files(spark, small_dir, folder, names):
    lines = read_table(spark, small_dir, "sensor_files").dropDuplicates(["file_name", "line_no"])
    os.makedirs(folder, exist_ok=True)
    expected = {}
    for name in names:
        rows = lines.where(F.col("file_name") == name).orderBy("line_no").collect()
        text = "\n".join(r.line for r in rows) + "\n"
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
        expected[name] = [r.line.removesuffix("\r") for r in rows]
    return expected


def test_landing_folder_batch_and_stream(spark, small_dir):
    names = [r.file_name for r in read_table(spark, small_dir, "sensor_files")
             .select("file_name").distinct().orderBy("file_name").limit(4).collect()]
    folder = new_work_path(spark, "landing").removeprefix("file:")
    expected = _write_landing_files(spark, small_dir, folder, names)

    batch = read_landing_folder(spark, folder)
    got = {}
    for r in batch.collect():
        got.setdefault(r.file_name, []).append(r.line)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}

    work = new_work_path(spark, "landing-stream")
    q = (stream_landing_folder(spark, folder, max_files_per_trigger=1).writeStream.format("parquet")
         .option("path", f"{work}/out").option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    out = spark.read.parquet(f"{work}/out")
    assert out.count() == sum(len(v) for v in expected.values())
    per_file = out.groupBy("file_name").agg(F.countDistinct("ingest_time").alias("n")).collect()
    assert all(r.n == 1 for r in per_file)


def test_lines_of_a_file_in_many_splits_are_numbered(spark):
    from eddy.sources.landing import number_lines

    # Made-up lines of different lengths, some blank, some with a carriage return inside or at the end.
    rng = random.Random(3)
    folder = new_work_path(spark, "splits").removeprefix("file:")
    os.makedirs(folder)
    want = {}
    for name, n in (("large.csv", 4000), ("small.csv", 3), ("blank.csv", 1), ("empty.csv", 0)):
        lines = [rng.choice(["", "a\rb", "x" * rng.randrange(200), "é\r"]) for _ in range(n)]
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
        want |= {(name, k + 1): line.removesuffix("\r") for k, line in enumerate(lines)}
    settings = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = read_landing_folder(spark, folder)
        assert {(r.file_name, r.line_no): r.line for r in found.collect()} == want
        batches = []
        stream_landing_folder(spark, folder).writeStream.foreachBatch(
            lambda batch, _: batches.append((batch.rdd.getNumPartitions(), number_lines(batch).collect()))
        ).trigger(availableNow=True).start().awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    (n_tasks, rows), = batches
    assert n_tasks > 5 and len(rows) == len(want) and {(r.file_name, r.line_no): r.line for r in rows} == want


def test_files_are_known_after_many_micro_batches(spark, monkeypatch):
    monkeypatch.setattr(TakenFiles, "FOLD", 2)
    taken = TakenFiles(spark, new_work_path(spark, "taken"))
    names = lambda *x: spark.createDataFrame([(n,) for n in x], "file_name string")
    got = [sorted(r.file_name for r in taken.take(names(*x), k).collect()) for k, x in enumerate(["ab", "bc", "d", "ae", "", "abf"])]
    assert got == [["a", "b"], ["c"], ["d"], ["e"], [], ["f"]]
    assert [r.file_name for r in taken.take(names(*"abf"), 5).collect()] == ["f"]
