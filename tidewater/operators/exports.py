"""Warehouse exports and the daily business-health mart.

Exports decode leniently: any behaviour or order message that is a UTF-8 JSON object
with a parseable time counts; a missing ``order_total`` counts 0 and a missing
``quantity`` counts 1.  Each export row is stamped with its window's end, so a day's
last window belongs to the next day.

The daily fact aggregates each input to one row per day *before* joining, so the joins
never fan out.  "current_stock" is the name the mart has always used for units summed
over every order status; it is not a stock level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import MONEY
from tidewater.operators import decode as dc
from tidewater.operators.fraud import fraud_alerts
from tidewater.operators.windows import WINDOW_SECONDS, add_window


def lenient_events(messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Behaviour and order messages that parse, windowed, with defaults applied."""
    d = dc.decode_messages(messages, [dc.BEHAVIOR, dc.ORDERS], ("order_total", "quantity"))
    d = d.where(dc.parseable())
    d = d.select(
        "event_time",
        "arrival",
        (F.col("topic") == dc.BEHAVIOR).alias("is_behavior"),
        F.coalesce("order_total", F.lit(0).cast(MONEY)).alias("order_total"),
        F.coalesce("quantity", F.lit(1)).alias("quantity"),
    )
    return add_window(d, seconds=seconds)


def analytics_export(messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per window with a counted event: behaviour events, order events and revenue."""
    ev = lenient_events(messages, seconds)
    order = ~F.col("is_behavior")
    return ev.groupBy("window_end").agg(
        F.count_if(F.col("is_behavior")).alias("behavior_events"),
        F.count_if(order).alias("order_events"),
        F.coalesce(F.sum(F.when(order, F.col("order_total"))), F.lit(0)).cast(MONEY).alias("total_revenue"),
    ).withColumnRenamed("window_end", "timestamp")


def inventory_export(messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per window with an order: order events and units over all statuses."""
    ev = lenient_events(messages, seconds).where(~F.col("is_behavior"))
    return ev.groupBy("window_end").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
    ).withColumnRenamed("window_end", "timestamp")


def daily_summary(messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Daily fact: behaviours, gross revenue and units per day of the window stamp,
    joined to the day's alert losses (dated by payment event time, once per alert id).
    Days with only alerts do not appear."""
    ev = lenient_events(messages, seconds).withColumn("event_date", F.to_date("window_end"))
    order = ~F.col("is_behavior")
    days = ev.groupBy("event_date").agg(
        F.count_if(F.col("is_behavior")).alias("behaviors"),
        F.coalesce(F.sum(F.when(order, F.col("order_total"))), F.lit(0)).alias("gross_revenue"),
        F.coalesce(F.sum(F.when(order, F.col("quantity"))), F.lit(0)).alias("current_stock"),
    )
    alerts = (
        fraud_alerts(messages)
        .groupBy(F.to_date("raised_at").alias("event_date"))
        .agg(F.sum("amount").alias("potential_fraud_loss"), F.count("alert_id").alias("alert_count"))
    )
    joined = days.join(alerts, "event_date", "left")
    return joined.select(
        "event_date",
        F.col("behaviors").cast("bigint"),
        F.col("gross_revenue").cast(MONEY).alias("gross_revenue"),
        F.coalesce("potential_fraud_loss", F.lit(0)).cast(MONEY).alias("potential_fraud_loss"),
        F.coalesce("alert_count", F.lit(0)).cast("bigint").alias("alert_count"),
        F.col("current_stock").cast("bigint"),
    )


def business_health(daily: DataFrame) -> DataFrame:
    """Mart over the daily fact: net revenue and the stock-to-behaviour ratio (two
    decimals, null on a day without behaviours)."""
    ratio = F.round(F.try_divide(F.col("current_stock").cast("double"), F.col("behaviors").cast("double")), 2)
    return daily.select(
        "event_date",
        "gross_revenue",
        "potential_fraud_loss",
        (F.col("gross_revenue") - F.col("potential_fraud_loss")).cast(MONEY).alias("net_revenue"),
        "alert_count",
        "current_stock",
        F.when(F.col("behaviors") != 0, ratio).alias("stock_to_behavior_ratio"),
    )


def negative_ratio_days(health: DataFrame) -> DataFrame:
    """Data test: days whose stock-to-behaviour ratio is negative (nulls pass)."""
    return health.where(F.col("stock_to_behavior_ratio") < 0).select("event_date", "stock_to_behavior_ratio")


def upper_case_columns(df: DataFrame) -> DataFrame:
    """Column names upper-cased, as the warehouse tables expect."""
    return df.toDF(*[c.upper() for c in df.columns])


# Warehouse models over the exported tables ---------------------------------------------
# The exports land in the warehouse with upper-cased column names; these staging models
# cast and rename them, and the daily rollups aggregate each one to a row per day
# before the fact joins them, so no join fans out.

def stg_analytics(analytics_export_table: DataFrame) -> DataFrame:
    t = analytics_export_table
    return t.select(
        F.col("TIMESTAMP").cast("timestamp").alias("event_at"),
        F.col("BEHAVIOR_EVENTS").cast("bigint").alias("behavior_count"),
        F.col("ORDER_EVENTS").cast("bigint").alias("order_count"),
        F.col("TOTAL_REVENUE").cast(MONEY).alias("total_revenue"),
    )


def stg_fraud(fraud_export_table: DataFrame) -> DataFrame:
    t = fraud_export_table
    return t.select(
        F.col("ALERT_ID").cast("string").alias("alert_id"),
        F.col("USER_ID").cast("string").alias("user_id"),
        F.col("RULE").cast("string").alias("fraud_rule"),
        F.col("AMOUNT").cast(MONEY).alias("fraud_amount"),
        F.col("TIMESTAMP").cast("timestamp").alias("alerted_at"),
    )


def stg_inventory(inventory_export_table: DataFrame) -> DataFrame:
    t = inventory_export_table
    return t.select(
        F.col("UNITS").cast("bigint").alias("stock_units"),
        F.col("ORDERS").cast("bigint").alias("inventory_orders"),
        F.col("TIMESTAMP").cast("timestamp").alias("checked_at"),
    )


def daily_analytics(stg: DataFrame) -> DataFrame:
    return stg.groupBy(F.to_date("event_at").alias("event_date")).agg(
        F.sum("behavior_count").alias("behaviors"), F.sum("total_revenue").alias("gross_revenue")
    )


def daily_fraud(stg: DataFrame) -> DataFrame:
    return stg.groupBy(F.to_date("alerted_at").alias("event_date")).agg(
        F.sum("fraud_amount").alias("potential_fraud_loss"), F.count("alert_id").alias("alert_count")
    )


def daily_inventory(stg: DataFrame) -> DataFrame:
    return stg.groupBy(F.to_date("checked_at").alias("event_date")).agg(
        F.sum("stock_units").alias("current_stock")
    )


def fct_daily_summary(analytics: DataFrame, fraud: DataFrame, inventory: DataFrame) -> DataFrame:
    """Days of the analytics export, with that day's fraud losses and units (0 when
    none).  A day with only alerts or only inventory rows has no analytics row and is
    not reported."""
    j = analytics.join(fraud, "event_date", "left").join(inventory, "event_date", "left")
    return j.select(
        "event_date",
        F.col("behaviors").cast("bigint"),
        F.col("gross_revenue").cast(MONEY).alias("gross_revenue"),
        F.coalesce("potential_fraud_loss", F.lit(0)).cast(MONEY).alias("potential_fraud_loss"),
        F.coalesce("alert_count", F.lit(0)).cast("bigint").alias("alert_count"),
        F.coalesce("current_stock", F.lit(0)).cast("bigint").alias("current_stock"),
    )
