"""Tables that the history, correction and order jobs leave behind."""

import compare
from pyspark.sql import functions as F

from eddy.plans import history, orders, orders_sql, sensors_sql
from eddy.session import new_work_path
from eddy.sources.tables import read_table


def test_corrected_results_are_complete(spark, odd_dir):
    table = new_work_path(spark, "results")
    corrections = history.sensor_window_corrections(spark, odd_dir, table)
    assert corrections.count() > 0 and corrections.where("n_late = 0").count() == 0
    complete = sensors_sql.SENSOR_TUMBLING_MIN_SQL
    assert compare.diff(spark.read.parquet(table).drop("hour"), odd_dir, complete) == ""


def test_loading_again_changes_nothing(spark, odd_dir):
    out = new_work_path(spark, "history")
    read = lambda name: compare.Counter(compare._norm(tuple(r)) for r in spark.read.parquet(f"{out}/{name}").collect())
    history.sensor_history_load(spark, odd_dir, out)
    first = read("history"), read("quarantine")
    history.sensor_history_load(spark, odd_dir, out)
    assert (read("history"), read("quarantine")) == first
    n = read_table(spark, odd_dir, "sensor_messages").count() + read_table(spark, odd_dir, "sensor_files").select("file_name", "line_no").distinct().count()
    assert spark.read.parquet(f"{out}/history").agg(F.sum("copies")).first()[0] + sum(first[1].values()) == n


def test_every_order_is_in_one_table(spark, odd_dir):
    out = new_work_path(spark, "orders")
    known = orders.orders_with_accounts(spark, odd_dir, out).select("order_id")
    unknown = spark.read.parquet(f"{out}/unknown_accounts")
    assert unknown.count() > 0
    assert compare.diff(known.union(unknown.select("order_id")), odd_dir, orders_sql.ORDER_DEDUP_SQL) == ""
