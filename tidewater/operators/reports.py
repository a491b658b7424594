"""Dashboard reports computed from the window summaries and the alert table.

Each report is a DataFrame over the summaries, never a driver-side loop.  Global
totals are scalar subqueries, which Spark evaluates once and inlines as a constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import MONEY, div_or_null, severity_label
from tidewater.operators.commerce import NONE_KEY
from tidewater.operators.windows import WINDOW_SECONDS, add_window


def leader_frequency(summary: DataFrame, column: str, name: str, count_name: str, k: int = 10) -> DataFrame:
    """The ``k`` keys that led the most windows, most first, ties by key."""
    return (
        summary.groupBy(F.col(column).alias(name))
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(name).asc())
        .limit(k)
    )


def recent_alerts(alerts: DataFrame, seconds: int = WINDOW_SECONDS, k: int = 3) -> DataFrame:
    """The ``k`` most recent alerts of each window of ``raised_at``."""
    w = add_window(alerts, ts="raised_at", seconds=seconds)
    order = Window.partitionBy("window_start").orderBy(F.col("raised_at").desc(), F.col("alert_id").asc())
    return (
        w.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("window_start", F.col("rank").cast("int"), "alert_id", "raised_at", "severity", "rule", "amount")
    )


def alert_feed(alerts: DataFrame) -> DataFrame:
    """Display rows, newest first: time of day, marked severity, rule, user, amount."""
    return alerts.select(
        "alert_id",
        "raised_at",
        F.date_format("raised_at", "HH:mm:ss").alias("time"),
        severity_label(F.col("severity")).alias("severity_label"),
        "rule",
        "user_id",
        F.concat(F.lit("Rs."), F.format_number(F.col("amount"), 0)).alias("amount_text"),
    ).orderBy(F.col("raised_at").desc(), F.col("alert_id").asc())


def latest_rows(df: DataFrame, ts: str, n: int = 100, tie: str | None = None) -> DataFrame:
    """The newest ``n`` rows by ``ts`` (ties by ``tie`` ascending)."""
    order = [F.col(ts).desc()] + ([F.col(tie).asc()] if tie else [])
    return df.orderBy(*order).limit(n)


def metric_series(analytics: DataFrame, inventory: DataFrame) -> DataFrame:
    """Long time series: revenue, behaviour count and average order value per analytics
    window; fulfilment rate per inventory window."""
    a = analytics.select(
        "timestamp",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        F.col("behavior_events").cast("double").alias("behavior_events"),
        F.col("avg_order_value").cast("double").alias("avg_order_value"),
    ).unpivot("timestamp", ["total_revenue", "behavior_events", "avg_order_value"], "metric", "value")
    i = inventory.select("timestamp", F.lit("fulfillment_rate").alias("metric"),
                         F.col("fulfillment_rate").cast("double").alias("value"))
    return a.unionByName(i).orderBy("metric", "timestamp")


def dashboard_kpis(analytics: DataFrame, inventory: DataFrame, alerts: DataFrame) -> DataFrame:
    """One headline row: behaviour events, revenue, orders, alerts, HIGH alerts and the
    unweighted mean fulfilment rate over inventory windows."""
    totals = analytics.agg(
        F.coalesce(F.sum("behavior_events"), F.lit(0)).cast("bigint").alias("total_behavior_events"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        F.coalesce(F.sum("order_events"), F.lit(0)).cast("bigint").alias("total_orders"),
    )
    alert_counts = alerts.agg(
        F.count(F.lit(1)).alias("total_alerts"),
        F.count_if(F.col("severity") == "HIGH").alias("high_alerts"),
    )
    rate = inventory.agg(F.avg(F.coalesce("fulfillment_rate", F.lit(0.0))).alias("avg_fulfillment_rate"))
    return totals.select(
        "total_behavior_events",
        "total_revenue",
        "total_orders",
        alert_counts.select("total_alerts").scalar().cast("bigint").alias("total_alerts"),
        alert_counts.select("high_alerts").scalar().cast("bigint").alias("high_alerts"),
        rate.scalar().cast("double").alias("avg_fulfillment_rate"),
    )


def order_status_share(analytics: DataFrame) -> DataFrame:
    """Placed, delivered and cancelled order events over all windows, with shares."""
    sums = analytics.agg(
        F.coalesce(F.sum("orders_placed"), F.lit(0)).cast("bigint").alias("placed"),
        F.coalesce(F.sum("orders_delivered"), F.lit(0)).cast("bigint").alias("delivered"),
        F.coalesce(F.sum("orders_cancelled"), F.lit(0)).cast("bigint").alias("cancelled"),
    )
    total = F.col("placed") + F.col("delivered") + F.col("cancelled")
    shares = sums.select(
        "placed", "delivered", "cancelled",
        *[div_or_null(F.col(s), total).alias(f"{s}_share") for s in ("placed", "delivered", "cancelled")],
    )
    return shares.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("status"), F.col(s).alias("orders"), F.col(f"{s}_share").alias("share"))
                    for s in ("placed", "delivered", "cancelled")
                ]
            )
        )
    )


def alerts_by_severity(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("severity").agg(F.count(F.lit(1)).alias("alerts"))


def inventory_totals(inventory: DataFrame) -> DataFrame:
    return inventory.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("units_ordered", "units_delivered", "units_cancelled")]
    )


def fill_empty_windows(summary: DataFrame, seconds: int = WINDOW_SECONDS, ts: str = "timestamp") -> DataFrame:
    """Add a zero row for every idle window between the first and last active window.

    The spine of window stamps is built in two distributed steps: one row for about
    each hour of the span, then the stamps inside it, so no task or driver holds the whole
    range.  Idle windows get zero counts, 0.00 revenue and the leader ``none``.
    """
    step = int(seconds)
    bounds = summary.agg(F.min(F.unix_micros(ts)).alias("lo"), F.max(F.unix_micros(ts)).alias("hi"))
    block = max(1, 3600 // step) * step * 1_000_000  # micros in about an hour of whole windows
    blocks = bounds.select(
        "lo", "hi",
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.lit(block).cast("bigint"))).alias("block_lo"),
    )
    stamps = blocks.repartition("block_lo").select(
        F.explode(
            F.sequence(
                F.col("block_lo"),
                F.least(F.col("block_lo") + F.lit(block - step * 1_000_000), F.col("hi")),
                F.lit(step * 1_000_000).cast("bigint"),
            )
        ).alias("_micros")
    ).select(F.timestamp_micros("_micros").alias(ts))
    filled = stamps.join(summary, ts, "left")
    zero_counts = ["behavior_events", "order_events", "orders_placed", "orders_delivered", "orders_cancelled"]
    cols = []
    for c in summary.columns:
        if c == ts:
            cols.append(F.col(ts))
        elif c in zero_counts:
            cols.append(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c))
        elif c == "avg_order_value":
            cols.append(F.coalesce(F.col(c), F.lit(0.0)).alias(c))
        elif c == "total_revenue":
            cols.append(F.coalesce(F.col(c), F.lit(0).cast(MONEY)).cast(MONEY).alias(c))
        elif c.startswith("top_"):
            cols.append(F.coalesce(F.col(c), F.lit(NONE_KEY)).alias(c))
        else:
            cols.append(F.col(c))
    return filled.select(*cols)
