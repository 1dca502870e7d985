"""Jobs over the at-least-once order feed and the account table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.functions.render import named, positional
from eddy.operators import ordering
from eddy.session import new_work_path
from eddy.sources.tables import read_table

ORDER_TIME = ["time_ms", "order_id"]


def order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_events")


def dedup_orders(orders: DataFrame) -> DataFrame:
    """One row per ``order_id`` plus ``copies``.

    Copies are identical by promise of the feed; should they differ, the row
    with the smallest (time_ms, money, user_id) is kept.  Partial
    aggregation collapses copies before the shuffle.
    """
    keep = F.min_by(F.struct("user_id", "money", "time_ms"), F.struct("time_ms", "money", "user_id"))
    return orders.groupBy("order_id").agg(keep.alias("_o"), F.count(F.lit(1)).alias("copies")).select(
        "order_id", "_o.user_id", "_o.money", "_o.time_ms", "copies"
    )


def order_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order feed reduced to one row per order."""
    return dedup_orders(order_events(spark, base_dir))


def order_user_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: orders, 64-bit money total, first and last order time (each order once)."""
    return dedup_orders(order_events(spark, base_dir)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(F.col("money").cast("bigint")).alias("total_money"),
        F.min("time_ms").alias("first_time_ms"),
        F.max("time_ms").alias("last_time_ms"),
    )


def order_user_running_spend(spark: SparkSession, base_dir: str,
                             rows_per_slice: int = ordering.DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """For every order, the user's running money total and order count in order time.

    The busiest buyer places a large share of all orders, so the running
    total uses the two-level plan sliced by order time.
    """
    raw = order_events(spark, base_dir)
    slices = ordering.plan_slices(raw.select("time_ms"), "time_ms", rows_per_slice)
    orders = ordering.with_slice(dedup_orders(raw), "time_ms", slices)
    summed = ordering.running_sum(orders, "money", ORDER_TIME, ["user_id"], out_sum="running_money",
                                  out_count="running_orders")
    return summed.select("order_id", "user_id", "time_ms", "running_money", "running_orders")


def order_revenue_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, revenue and distinct buyers per minute of order time (each order once)."""
    orders = dedup_orders(order_events(spark, base_dir))
    minute = F.timestamp_millis((F.floor(F.col("time_ms") / 60000) * 60000).cast("bigint"))
    return orders.groupBy(minute.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(F.col("money").cast("bigint")).alias("revenue"),
        F.countDistinct("user_id").alias("n_users"),
    )


def order_text(df: DataFrame) -> F.Column:
    return named("Order", [
        ("id", F.col("order_id"), T.StringType()),
        ("userId", F.col("user_id"), T.StringType()),
        ("money", F.col("money"), T.IntegerType()),
        ("time", F.col("time_ms"), T.LongType()),
    ])


def render_orders_named(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order row as ``Order{id='...', userId='...', money=..., time=...}``."""
    orders = order_events(spark, base_dir)
    return orders.select("order_id", order_text(orders).alias("text"))


def order_positional_lines(orders: DataFrame) -> DataFrame:
    return orders.select(positional(
        "", [F.col("order_id"), F.col("user_id"), F.col("money"), F.col("time_ms")],
        [T.StringType(), T.StringType(), T.IntegerType(), T.LongType()],
    ).alias("line"))


def export_orders_text(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Export every order row as ``(id,userId,money,time)`` into one text file.

    Rows are rendered and written in parallel, then the part files are
    joined into the single target file (see :func:`eddy.sinks.text.write_single_text`),
    replacing earlier output.  Returns the lines read back from that file.
    """
    from eddy.session import new_work_path
    from eddy.sinks.text import write_single_text

    target = out_path or new_work_path(spark, "orders-export") + "/orders.txt"
    write_single_text(order_positional_lines(order_events(spark, base_dir)), target)
    return spark.read.text(target).withColumnRenamed("value", "line")


def account_text() -> F.Column:
    return named("UserInfo", [
        ("id", F.col("id"), T.LongType()),
        ("username", F.col("username"), T.StringType()),
        ("password", F.col("password"), T.StringType()),
        ("name", F.col("name"), T.StringType()),
    ])


def read_user_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four account columns with their ``UserInfo{...}`` text.

    Reads the account table from its Parquet copy; against the operational
    database use :func:`eddy.sources.jdbc.read_in_id_ranges` for the same
    columns and apply :func:`account_text`.
    """
    accounts = read_table(spark, base_dir, "user_accounts").select("id", "username", "password", "name")
    return accounts.withColumn("text", account_text())


ORDER_SESSION_GAP_MINUTES = 30


def order_user_sessions(spark: SparkSession, base_dir: str,
                        rows_per_slice: int = ordering.DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Per buying user, sessions of orders with gaps of at most 30 minutes in order time
    (each order once): start, end (last order), order count and money."""
    from eddy.operators import windows

    raw = order_events(spark, base_dir)
    slices = ordering.plan_slices(raw.select("time_ms"), "time_ms", rows_per_slice)
    orders = dedup_orders(raw).withColumn("order_time", F.timestamp_millis("time_ms"))
    sliced = ordering.with_slice(orders, "time_ms", slices)
    tagged = windows.sessions(sliced, "order_time", ORDER_SESSION_GAP_MINUTES * 60, ["order_time", "order_id"],
                              ["user_id"])
    return tagged.groupBy("user_id", "session_start").agg(
        F.max("order_time").alias("session_last_order"),
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(F.col("money").cast("bigint")).alias("money"),
    )


def orders_with_accounts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The order fact table: every order once, with its buyer's account.

    A user id belongs to the account whose id is exactly that decimal text.
    Written under ``out_dir`` as ``orders``; orders of unknown accounts go to
    ``unknown_accounts`` beside it.
    """
    out_dir = out_dir or new_work_path(spark, "order-facts")
    accounts = read_table(spark, base_dir, "user_accounts").select(F.col("id").alias("account_id"), F.col("id").cast("string").alias("user_id"), "username", "name")
    matched = ordering.materialize(dedup_orders(order_events(spark, base_dir)).join(accounts, "user_id", "left"), "matched-orders")
    facts = matched.where("account_id IS NOT NULL").select("order_id", F.timestamp_millis("time_ms").alias("ordered_at"), "money", "account_id", "username", "name")
    facts.write.mode("overwrite").parquet(f"{out_dir}/orders")
    matched.where("account_id IS NULL").select("order_id", "user_id", "money", "time_ms").write.mode("overwrite").parquet(f"{out_dir}/unknown_accounts")
    return spark.read.schema(facts.schema).parquet(f"{out_dir}/orders")
