"""Operators on small inline inputs, including boundary rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from eddy.functions.text import split_dropping_trailing_empty, strip_controls
from eddy.operators import alerts, ordering, windows
from eddy.operators.lines import parse_key_values, tokens
from eddy.operators.readings import parse_lines, quarantine

EPOCH = dt.datetime(1970, 1, 1)


def ts(seconds):
    return EPOCH + dt.timedelta(seconds=seconds)


READING_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("sensor_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("temperature", T.DoubleType()),
])


def readings(spark, rows, rows_per_slice=2):
    df = spark.createDataFrame([(i + 1, k, ts(t), v) for i, (k, t, v) in enumerate(rows)], READING_SCHEMA)
    # Arrival time equals the sequence number here; tiny slices exercise the cross-slice path.
    df = df.withColumn("arrival", F.col("seq").cast("bigint"))
    return ordering.with_slice(df, "arrival", rows_per_slice)


def test_comma_split_rule(spark):
    lines = ["a,,b,,", ",a", ",,", "", "a,b,a", " x,X"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")
    got = {r.line_id: r.t for r in df.select("line_id", split_dropping_trailing_empty(F.col("line"), ",").alias("t")).collect()}
    assert got == {0: ["a", "", "b"], 1: ["", "a"], 2: [], 3: [""], 4: ["a", "b", "a"], 5: [" x", "X"]}


def test_tokens_positions(spark):
    df = spark.createDataFrame([(1, "a,b,a")], "line_id long, line string")
    assert [(r.position, r.token) for r in tokens(df, keep=("line_id",)).collect()] == [(0, "a"), (1, "b"), (2, "a")]


def test_strip_controls_keeps_wide_spaces(spark):
    df = spark.createDataFrame([(" \t a\r",), ("　b ",)], "s string")
    assert [r[0] for r in df.select(strip_controls(F.col("s"))).collect()] == ["a", "　b "]


def test_reading_lines_parse_and_reasons(spark):
    # Made-up reading lines covering each rejection reason.
    lines = [
        ("press-07, 1714982400, 21.407000000000004", True),
        ("  kiln ,\t1547718199 ,  NaN  ", True),
        ("s, 1547718199, -Infinity, extra", True),
        ("s, 1547718199", False),
        ("s, 2024-05-06T08:00:56Z, 1.0", False),
        ("s, -5, 1.0", False),
        ("s, 12345678901, 1.0", False),
        ("s, 1547718199, n/a", False),
        ("s, 1547718199, 34.4　", False),
        ("s, 1547718199, +Infinity", False),
        ("", False),
    ]
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(lines)], "i long, line string")
    got = {r.i: r.valid for r in parse_lines(df, keep=("i",)).collect()}
    assert got == {i: ok for i, (_, ok) in enumerate(lines)}
    parsed = {r.i: r for r in parse_lines(df, keep=("i",)).collect()}
    assert parsed[1].sensor_id == "kiln" and math.isnan(parsed[1].temperature)
    assert parsed[0].event_time == ts(1714982400)


def test_quarantine_reasons(spark):
    # Made-up record values, one per rejection reason (the second is deliberately invalid UTF-8).
    values = [None, b"\xff\xfe", b"a,1", b"a, x, 1", b"a, 1, y", b"a, 1, 2"]
    df = spark.createDataFrame([(0, i, dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)],
                               "msg_partition int, msg_offset long, msg_time timestamp, msg_value binary")
    got = {r.msg_offset: r.reason for r in quarantine(df).collect()}
    assert got == {0: "null", 1: "encoding", 2: "fields", 3: "time", 4: "temperature"}


def test_key_value_lines(spark):
    lines = ["a 1", "a  2", "a\t3", " 4", "a 2147483648", "a -2147483648", "a 5 extra", "a 6 ", "", "a 1.5"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")
    got = {r.line_id: (r.k, r.v) for r in parse_key_values(df, "k", "v", keep=("line_id",)).collect()}
    assert got == {0: ("a", 1), 1: (None, None), 2: (None, None), 3: ("", 4), 4: (None, None),
                   5: ("a", -2147483648), 6: ("a", 5), 7: ("a", 6), 8: (None, None), 9: (None, None)}


def test_rolling_sum_over_slices_with_null_key_and_large_values(spark):
    # Slices are a few rows long, so every key spans several; one key is null.
    rows = [(key, i, v) for i, (key, v) in enumerate([
        ("oven", -4.0), (None, 2_000_000_000.0), ("oven", 9.0), (None, 2_000_000_000.0), ("dryer", 0.0),
        ("oven", -7.0), (None, -5.0), ("dryer", -1.0), (None, 11.0), ("oven", 1.0),
    ])]
    out = ordering.running_sum(readings(spark, rows), "temperature", ["arrival"], ["sensor_id"], out_sum="s")
    want, total = [], {}
    for key, i, v in rows:
        total[key] = total.get(key, 0) + int(v)
        want.append((i + 1, total[key]))
    assert sorted((r.seq, r.s) for r in out.collect()) == want


def test_slices_follow_the_rows_not_the_clock(spark):
    # An even hour, a burst of as many rows within one second, and one clock far in the future.
    hour = spark.range(20_000).select((F.col("id") * 180_000).alias("t"))
    burst = spark.range(20_000).select((F.lit(3_600_000_000) + F.col("id") * 50).alias("t"))
    rows = hour.union(burst).union(spark.createDataFrame([(10**16,)], "t long"))
    slices = ordering.plan_slices(rows, "t", 1000, spread=False)
    cut = ordering.with_slice(rows, "t", slices)
    assert cut.groupBy(ordering.SLICE).count().agg(F.max("count")).first()[0] <= 2000
    pairs = sorted((r.t, r[ordering.SLICE]) for r in cut.collect())
    assert [x[1] for x in pairs] == sorted(x[1] for x in pairs)


def test_a_burst_within_a_quantile_is_cut_again(spark):
    # One row in a hundred falls into one second of a day, and half of these into a thousandth of it.
    day = spark.range(99_000).select((F.col("id") * 870_000).alias("t"))
    burst = spark.range(500).select((F.lit(40_000_000_000) + F.col("id") * 2_000).alias("t"))
    core = spark.range(500).select((F.lit(40_000_500_000) + F.col("id") * 2).alias("t"))
    moment = spark.range(300).select(F.lit(50_000_000_000).alias("t"))
    rows = day.union(burst).union(core).union(moment)
    slices = ordering.plan_slices(rows, "t", 50, spread=False)
    cut = ordering.with_slice(rows, "t", slices)
    sizes = cut.groupBy(ordering.SLICE).agg(F.count("*").alias("n"), F.countDistinct("t").alias("times")).collect()
    assert all(r.n <= 100 or r.times == 1 for r in sizes) and sum(r.n for r in sizes) == 100_300
    pairs = sorted((r.t, r[ordering.SLICE]) for r in cut.collect())
    assert [x[1] for x in pairs] == sorted(x[1] for x in pairs)


def test_line_ends_are_part_of_the_last_field(spark):
    from eddy.operators.lines import parse_key_values, tokens
    from eddy.operators.readings import parse_lines
    from eddy.sources.landing import strip_line_end

    # Made-up lines, each closed by one of the characters that end a line.
    for end in ["\r", "\n", "\u0085", "\u2028"]:
        df = spark.createDataFrame([(f"a 5{end}", f"a,,{end}", f"x, 1715000000, 2.5{end}", f"y{end}{end}")], "pair string, list string, reading string, landed string")
        assert parse_key_values(df, "k", "v", "pair").first().valid is False
        assert [r.token for r in tokens(df, "list").orderBy("position").collect()] == ["a", "", end]
        reading = parse_lines(df, "reading").first()
        assert (reading.valid, reading.temperature) == ((True, 2.5) if end in "\r\n" else (False, None))
        assert df.select(strip_line_end(F.col("landed"))).first()[0] == ("y\r" if end == "\r" else f"y{end}{end}")


def test_jump_versus_deadband(spark):
    rows = [("k", i, t) for i, t in enumerate([35.0, 41.0, 47.0, 37.0, 20.0])]
    df = readings(spark, rows)
    jumps = alerts.jump_alerts(df, ["sensor_id"], "temperature", ["arrival"], 10.0).collect()
    assert [(r.previous_value, r.temperature) for r in jumps] == [(37.0, 20.0)]
    dead = alerts.deadband_alerts(df.drop("event_time"), ["sensor_id"], "temperature", ["arrival"], 10.0)
    assert sorted((r.baseline, r.temperature) for r in dead.collect()) == [(0.0, 35.0), (35.0, 47.0), (47.0, 20.0)]


def test_deadband_nan_and_first_reading(spark):
    rows = [("k", 0, float("nan")), ("k", 1, 5.0), ("k", 2, 12.0), ("k", 3, float("nan")), ("k", 4, 30.0)]
    dead = alerts.deadband_alerts(readings(spark, rows).drop("event_time"), ["sensor_id"], "temperature",
                                  ["arrival"], 10.0)
    assert sorted((r.baseline, r.temperature) for r in dead.collect()) == [(0.0, 12.0), (12.0, 30.0)]


def test_count_window_drops_partial_tail(spark):
    ages = list(range(6, 16)) + [10] * 10 + [50] * 3
    df = readings(spark, [("all", i, float(a)) for i, a in enumerate(ages)], rows_per_slice=3)
    tagged = windows.count_windows(df, 10, ["arrival"], keys=())
    out = tagged.groupBy("window_index").agg(
        F.sum(F.when(F.col("temperature") > 10, F.col("temperature")).otherwise(0)).alias("s"),
        F.count(F.lit(1)).alias("n"),
    ).where("n = 10").orderBy("window_index").collect()
    assert [(r.window_index, r.s) for r in out] == [(0, 65.0), (1, 0.0)]


def test_sessions_exactly_one_gap_merge(spark):
    df = readings(spark, [("x", 0, 1.0), ("y", 10, 1.0), ("z", 21, 1.0)])
    df = df.withColumn("k", F.lit("all"))
    tagged = windows.sessions(df, "event_time", 10, ["event_time", "arrival"], ["k"])
    out = tagged.groupBy("session_start").agg(F.count(F.lit(1)).alias("n")).orderBy("session_start").collect()
    assert [(r.session_start, r.n) for r in out] == [(ts(0), 2), (ts(21), 1)]


def test_tumbling_and_sliding_sums(spark):
    df = spark.createDataFrame([("a", 1, ts(0)), ("a", 2, ts(4)), ("b", 5, ts(7)), ("a", 4, ts(10))],
                               "k string, v int, t timestamp")
    tum = windows.window_sum(df, ["k"], "v", "t", "10 seconds").collect()
    assert sorted((r.k, r.window_start, r.total) for r in tum) == [("a", ts(0), 3), ("a", ts(10), 4), ("b", ts(0), 5)]
    sld = windows.window_sum(df, ["k"], "v", "t", "10 seconds", "5 seconds").collect()
    assert sorted((r.k, int((r.window_start - EPOCH).total_seconds()), r.total) for r in sld) == [
        ("a", -5, 3), ("a", 0, 3), ("a", 5, 4), ("a", 10, 4), ("b", 0, 5), ("b", 5, 5)]


def test_min_with_nan_propagates(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", float("nan")), ("b", 2.0)], "k string, v double")
    got = {r.k: r.m for r in df.groupBy("k").agg(windows.min_with_nan("v").alias("m")).collect()}
    assert math.isnan(got["a"]) and got["b"] == 2.0


@pytest.mark.parametrize("rows_per_slice", [1, 3, 1000])
def test_ordered_results_do_not_depend_on_slicing(spark, rows_per_slice):
    # Interleaved keys with a hot key; results must be the same for any slice size.
    rows = [("hot" if i % 3 else f"k{i % 7}", i, float((i * 37) % 50)) for i in range(60)]
    df = readings(spark, rows, rows_per_slice)
    prev = ordering.previous_values(df, ["temperature"], ["arrival"], ["sensor_id"])
    got_prev = {r.seq: r.previous_temperature for r in prev.collect()}
    recent = ordering.recent_values(df, "temperature", 4, ["arrival"], ["sensor_id"], out="h")
    got_recent = {r.seq: r.h for r in recent.collect()}
    idx = ordering.row_index(df, ["arrival"], ["sensor_id"])
    got_idx = {r.seq: r.row_index for r in idx.collect()}
    mx = ordering.running_max(df, "temperature", ["arrival"], keys=(), out="m", inclusive=False)
    got_mx = {r.seq: r.m for r in mx.collect()}
    history: dict[str, list[float]] = {}
    global_max = None
    for i, (k, _, v) in enumerate(rows):
        seq = i + 1
        seen = history.setdefault(k, [])
        assert got_prev[seq] == (seen[-1] if seen else None)
        assert got_idx[seq] == len(seen)
        seen.append(v)
        assert got_recent[seq] == seen[-4:]
        assert got_mx[seq] == global_max
        global_max = v if global_max is None else max(global_max, v)
