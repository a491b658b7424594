"""Daily figures that late events correct, hour by hour of arrival.

Each hour adds to the days that its events belong to.  A day's figures after an hour are its
last figures plus what the hours since have added, so a load reads its own messages and the
last row of each day that it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import MONEY
from tidewater.operators import fraud
from tidewater.operators.exports import lenient_events

FIGURES = ("behaviors", "gross_revenue", "potential_fraud_loss", "alert_count", "current_stock")
# ``events`` counts behaviour and order events: a day without any isn't reported yet.
SUMS = (*FIGURES, "events")
KINDS = {"gross_revenue": MONEY, "potential_fraud_loss": MONEY}


def _hour(arrival: str) -> Column:
    return F.date_trunc("hour", arrival).alias("loaded_hour")


def hourly_alerts(messages: DataFrame) -> DataFrame:
    """The earliest event of each alert id among those that arrived in the same hour."""
    events = fraud.alert_events(fraud.payment_events(messages)).select("alert_id", _hour("arrival"), F.struct("raised_at", "partition", "offset", "amount").alias("first"))
    return events.groupBy("alert_id", "loaded_hour").agg(F.min("first").alias("first"))


def new_first_alerts(alerts: DataFrame, known: DataFrame) -> DataFrame:
    """Alerts of a load that are earlier than all that arrived before for their id."""
    so_far = F.min("first").over(Window.partitionBy("alert_id").orderBy("loaded_hour").rowsBetween(Window.unboundedPreceding, -1))
    before = known.groupBy("alert_id").agg(F.min("first").alias("_known"))
    rows = alerts.withColumn("_before", so_far).join(before, "alert_id", "left").withColumn("_before", F.least("_before", "_known"))
    return rows.where(F.col("_before").isNull() | (F.col("first") < F.col("_before"))).select(*alerts.columns)


def daily_changes(messages: DataFrame, alerts: DataFrame, known: DataFrame) -> DataFrame:
    """What each hour of a load adds to each day's figures.

    ``alerts`` are the load's new first alerts.  Each takes the place of the one that its id
    had until then, which may have been in another day.
    """
    zero = lambda *given: [F.lit(0).cast(KINDS.get(c, "bigint")).alias(c) for c in SUMS if c not in given]
    order = ~F.col("is_behavior")
    events = lenient_events(messages).groupBy(F.to_date("window_end").alias("event_date"), _hour("arrival")).agg(
        F.count_if("is_behavior").alias("behaviors"), F.coalesce(F.sum(F.when(order, F.col("order_total"))), F.lit(0)).cast(MONEY).alias("gross_revenue"),
        F.coalesce(F.sum(F.when(order, F.col("quantity"))), F.lit(0)).cast("bigint").alias("current_stock"), F.count(F.lit(1)).alias("events"),
    )
    last = F.lag("first").over(Window.partitionBy("alert_id").orderBy("loaded_hour"))
    before = known.groupBy("alert_id").agg(F.min("first").alias("_known"))
    replaced = alerts.withColumn("_last", last).join(before, "alert_id", "left").withColumn("_last", F.coalesce("_last", "_known"))
    sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("first").alias("a")), F.struct(F.lit(-1).alias("sign"), F.col("_last").alias("a")))
    signed = replaced.select("loaded_hour", F.inline(sides)).where(F.col("a").isNotNull())
    losses = signed.groupBy(F.to_date("a.raised_at").alias("event_date"), "loaded_hour").agg(
        F.sum(F.col("sign") * F.col("a.amount")).cast(MONEY).alias("potential_fraud_loss"), F.sum("sign").cast("bigint").alias("alert_count")
    )
    return events.select("*", *zero(*events.columns)).unionByName(losses.select("*", *zero(*losses.columns)))


def restated_days(changes: DataFrame, before: DataFrame | None) -> DataFrame:
    """The figures of the touched days after each hour of a load.  ``before`` has those of
    earlier loads; the last of each day counts as one more addition."""
    keys = ["event_date", "loaded_hour"]
    added = changes.groupBy(*keys).agg(*[F.sum(c).cast(KINDS.get(c, "bigint")).alias(c) for c in SUMS]).withColumn("is_new", F.lit(True))
    if before is not None:
        last = before.groupBy("event_date").agg(F.max(F.struct("loaded_hour", *SUMS)).alias("_l")).select("event_date", "_l.*", F.lit(False).alias("is_new"))
        added = added.unionByName(last.join(changes.select("event_date").distinct(), "event_date", "left_semi"))
    so_far = Window.partitionBy("event_date").orderBy("loaded_hour").rowsBetween(Window.unboundedPreceding, 0)
    totals = added.select(*keys, "is_new", *[F.sum(c).over(so_far).cast(KINDS.get(c, "bigint")).alias(c) for c in SUMS])
    return totals.where("is_new").drop("is_new")


def stated_figures(days: DataFrame) -> DataFrame:
    """The hours in which a day first appears or any of its figures changes, with the change
    in revenue."""
    by_hour = Window.partitionBy("event_date").orderBy("loaded_hour")
    shown = days.where(F.col("events") > 0).withColumn("now", F.struct(*FIGURES)).withColumn("last", F.lag("now").over(by_hour))
    change = F.col("gross_revenue") - F.coalesce("last.gross_revenue", F.lit(0))
    changed = shown.where(F.col("last").isNull() | (F.col("now") != F.col("last")))
    return changed.select("event_date", "loaded_hour", *FIGURES, change.cast(MONEY).alias("revenue_change"))
