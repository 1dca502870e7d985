"""Physical plans: built-in jobs stay in the JVM, and no raw rows go through one partition."""

import re

import pytest

from eddy.plans import orders, sensors, tallies, words

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsIn|MapInPandas|MapInArrow|PythonMapInArrow")

ORDERED_JOBS = {
    "sensor_lateness_status": sensors.sensor_lateness_status,
    "sensor_count_window_min": sensors.sensor_count_window_min,
    "sensor_recent_history": sensors.sensor_recent_history,
    "sensor_jump_alerts": sensors.sensor_jump_alerts,
    "rolling_word_count": words.rolling_word_count,
    "line_sessions_global": words.line_sessions_global,
    "student_count_window": tallies.student_count_window,
    "order_user_running_spend": orders.order_user_running_spend,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(ORDERED_JOBS))
def test_ordered_jobs_stay_in_the_jvm_and_never_serialise_rows(spark, small_dir, name):
    plan = _plan(ORDERED_JOBS[name](spark, small_dir))
    assert not PYTHON_NODES.search(plan)
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only the per-slice summary (an aggregate) may be ordered in one partition.
            assert re.search(r"(Hash|Sort|ObjectHash)Aggregate\(key", lines[i + 1]), plan


def test_window_aggregates_combine_before_the_shuffle(spark, small_dir):
    plan = _plan(sensors.sensor_tumbling_min(spark, small_dir))
    assert not PYTHON_NODES.search(plan)
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(r"HashAggregate\(keys=\[sensor_id.*partial_", plan, re.S) or "partial_" in plan


@pytest.mark.parametrize("job", [sensors.sensor_sliding_min, tallies.tally_sliding_sum])
def test_copies_for_sliding_windows_are_not_gathered_before_the_shuffle(spark, small_dir, job):
    # The plan's first line is its last step.
    steps = _plan(job(spark, small_dir)).splitlines()
    copies = next(i for i, step in enumerate(steps) if "Generate explode(sequence(" in step)
    shuffle = max(i for i, step in enumerate(steps[:copies]) if "Exchange hashpartitioning" in step)
    assert not re.search("Aggregate|Sort ", "\n".join(steps[shuffle:copies]))
    assert sum("Exchange" in step for step in steps) == 2


def test_late_updates_need_no_join(spark, small_dir):
    # A join would hold on-time results and late readings of a task in memory beside their sorted copies.
    plan = _plan(sensors.sensor_late_updates(spark, small_dir))
    assert "Join" not in plan
    assert plan.count("Window ") == 1


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(sensors.sensor_topic_from_timestamp(spark, small_dir))
    assert "GreaterThanOrEqual(msg_time" in plan
    assert "ReadSchema: struct<msg_partition:int,msg_offset:bigint,msg_time:timestamp>" in plan
    plan = _plan(tallies.tally_totals(spark, small_dir))
    assert "ReadSchema: struct<received_at:timestamp,line:string>" in plan
