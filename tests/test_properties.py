"""Chunked ordered operators equal their sequential definitions on random inputs."""

import math
import sys

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

from eddy.operators import alerts, ordering, udfs

# The combiner below runs on executors, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VALUES = st.one_of(
    st.integers(min_value=-30, max_value=60).map(float),
    st.sampled_from([float("nan"), float("inf"), float("-inf"), 10.0, 20.0, 30.0]),
)
ROWS = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), VALUES), min_size=1, max_size=60)
SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("seq", T.LongType()),
                       T.StructField("v", T.DoubleType())])


def _frame(spark, rows, rows_per_slice):
    df = spark.createDataFrame([(k, i, v) for i, (k, v) in enumerate(rows)], SCHEMA)
    return ordering.with_slice(df, "seq", rows_per_slice)


def _deadband_model(rows, threshold=10.0):
    baseline: dict[str, float] = {}
    out = []
    for i, (k, v) in enumerate(rows):
        b = baseline.get(k, 0.0)
        d = abs(v - b)
        if not math.isnan(d) and d > threshold:
            out.append((k, i, b, v))
            baseline[k] = v
    return out


def _key(row):
    return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in row)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, rows_per_slice=st.sampled_from([1, 2, 5, 1000]))
def test_deadband_equals_sequential_model(spark, rows, rows_per_slice):
    got = alerts.deadband_alerts(_frame(spark, rows, rows_per_slice), ["k"], "v", ["seq"], 10.0)
    got_rows = sorted(_key((r.k, r.seq, r.baseline, r.v)) for r in got.collect())
    assert got_rows == sorted(_key(r) for r in _deadband_model(rows))


def _min_nan(a, b):
    return math.nan if (math.isnan(a) or math.isnan(b)) else min(a, b)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, rows_per_slice=st.sampled_from([1, 3, 1000]))
def test_keyed_fold_equals_sequential_model(spark, rows, rows_per_slice):
    folded = udfs.keyed_fold(
        _frame(spark, rows, rows_per_slice), ["k"], ["seq"], ["v", "seq"],
        lambda acc, row: (_min_nan(acc[0], row[0]), acc[1] + row[1]),
        [T.StructField("low", T.DoubleType()), T.StructField("seq_sum", T.LongType())],
    )
    got = sorted(_key((r.seq, r.low, r.seq_sum)) for r in folded.collect())
    acc: dict[str, tuple] = {}
    want = []
    for i, (k, v) in enumerate(rows):
        prev = acc.get(k)
        acc[k] = (v, i) if prev is None else (_min_nan(prev[0], v), prev[1] + i)
        want.append(_key((i, *acc[k])))
    assert got == sorted(want)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, rows_per_slice=st.sampled_from([1, 3, 1000]))
def test_window_fold_equals_sequential_model(spark, rows, rows_per_slice):
    frame = _frame(spark, rows, rows_per_slice).withColumn("window", F.floor(F.col("seq") / 5))
    folded = udfs.window_fold(
        frame, ["k", "window"], ["seq"], ["seq", "seq"], lambda acc, row: (acc[0], row[1]),
        [T.StructField("first_seq", T.LongType()), T.StructField("last_seq", T.LongType())],
    )
    want: dict[tuple, tuple] = {}
    for i, (k, _) in enumerate(rows):
        want[k, i // 5] = (want.get((k, i // 5), (i,))[0], i)
    assert {(r.k, r.window): (r.first_seq, r.last_seq) for r in folded.collect()} == want


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, rows_per_slice=st.sampled_from([1, 4, 1000]))
def test_running_sum_and_sessions_match_model(spark, rows, rows_per_slice):
    df = _frame(spark, rows, rows_per_slice).withColumn("w", F.col("seq") % 7)
    summed = ordering.running_sum(df, "w", ["seq"], ["k"], out_sum="s", out_count="c")
    got = sorted((r.seq, r.s, r.c) for r in summed.collect())
    totals: dict[str, list[int]] = {}
    want = []
    for i, (k, _) in enumerate(rows):
        t = totals.setdefault(k, [0, 0])
        t[0] += i % 7
        t[1] += 1
        want.append((i, t[0], t[1]))
    assert got == sorted(want)


EVENTS = st.lists(st.tuples(st.sampled_from(["hot", "hot", "a"]), st.integers(min_value=0, max_value=120)),
                  min_size=1, max_size=50)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, rows_per_slice=st.sampled_from([1, 5]), busy_rows=st.sampled_from([0, 3]))
def test_deadband_of_keys_cut_into_slices(spark, rows, rows_per_slice, busy_rows):
    got = alerts.deadband_alerts(_frame(spark, rows, rows_per_slice), ["k"], "v", ["seq"], 10.0, busy_rows=busy_rows)
    assert sorted(_key((r.k, r.seq, r.baseline, r.v)) for r in got.collect()) == sorted(_key(r) for r in _deadband_model(rows))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, rows_per_slice=st.sampled_from([1, 5]), busy_rows=st.sampled_from([0, 3]))
def test_keyed_fold_of_keys_cut_into_slices(spark, rows, rows_per_slice, busy_rows):
    sliced = _frame(spark, rows, rows_per_slice)
    total = T.StructField("seq_sum", T.LongType())
    folded = udfs.keyed_fold(sliced, ["k"], ["seq"], ["seq"], lambda acc, row: (acc[0] + row[0],), [total], busy_rows=busy_rows)
    want = [(k, i, i // rows_per_slice, sum(j for j, (other, _) in enumerate(rows[: i + 1]) if other == k)) for i, (k, _) in enumerate(rows)]
    assert sorted((r.k, r.seq, r[ordering.SLICE], r.seq_sum) for r in folded.collect()) == sorted(want)


def test_only_busy_keys_are_cut_into_slices(spark):
    rows = spark.range(3000).selectExpr("id AS seq", "IF(id % 2 = 0, 'busy', concat('k', id % 50)) AS k")
    joined = ordering.joined_slices(ordering.with_slice(rows, "seq", 100), ["k"], busy_rows=100)
    chunks = {r.k: r.n for r in joined.groupBy("k").agg(F.countDistinct(ordering.SLICE).alias("n")).collect()}
    assert chunks.pop("busy") == 30 and set(chunks.values()) == {1}
