"""Payments matched with the placement of their order while both streams run.

A payment looks for placements from a day before it up to its own time.  Events are taken
up to 12 hours after they happened.  Both bounds together say when a placement can't match
any payment to come, and when a payment needn't wait any longer; it is then handed on,
matched or not, and forgotten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import decode as dc
from tidewater.sources.envelope import read_topic_stream
from tidewater.streaming.carried import read_results, run_carrying

LATENESS = "INTERVAL 12 hours"
REACH = "INTERVAL 24 hours"
# Messages of this topic have no content; their arrival moves the clock of idle streams on.
CLOSING_TOPIC = "clock"
FIELDS = ["payment_id", "order_id", "status", "amount", "order_total"]
MATCHES = "event_id string, payment_id string, order_id string, payment_status string, amount decimal(18,2), paid_at timestamp, placed_at timestamp, order_total decimal(18,2)"


def _clock(events: DataFrame) -> Column:
    """The newest arrival.  Its event is never old enough to be forgotten."""
    return events.agg(F.max("arrival")).scalar()


def timely_events(messages: DataFrame, known: DataFrame | None) -> DataFrame:
    """The first message of each event that arrived in time, among new messages and ``known`` events.

    A message that came before its event time can't be right.  It is remembered all the same,
    so that a repeat of it isn't taken for a good one.
    """
    events = dc.decode_messages(messages, [dc.PAYMENTS, dc.ORDERS, CLOSING_TOPIC], ["event_id", *FIELDS], distinct=False)
    closing = F.col("topic") == CLOSING_TOPIC
    events = events.withColumn("event_id", F.when(closing, F.col("offset").cast("string")).otherwise(F.col("event_id")))
    events = events.withColumn("event_time", F.when(closing, F.col("arrival")).otherwise(F.col("event_time")))
    readable = (F.col("state") == dc.OBJECT) & F.col("event_id").isNotNull() & (F.col("arrival") <= F.col("event_time") + F.expr(LATENESS))
    events = events.where(closing | readable).drop("state")
    if known is not None:
        events = events.where(F.col("event_time") >= _clock(known) - F.expr(LATENESS)).unionByName(known)
    first = F.min(F.struct("arrival", "partition", "offset", "event_time", *FIELDS)).alias("first")
    return events.groupBy("topic", "event_id").agg(first).select("topic", "event_id", "first.*")


def match_payments(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The payments that needn't wait any longer, each with the latest placement of its order in
    the day before it, and the events that still matter to others."""
    clock = _clock(events)
    waiting = F.col("event_time") >= clock - F.expr(LATENESS)
    right = F.col("arrival") >= F.col("event_time")
    placed = (F.col("topic") == dc.ORDERS) & right & dc.all_present(("order_id", "order_total")) & F.coalesce(F.col("status") == "placed", F.lit(False))
    paid = (F.col("topic") == dc.PAYMENTS) & right & dc.all_present(("payment_id", "order_id", "status", "amount"))
    payments = events.where(paid & ~waiting).select("event_id", "payment_id", "order_id", F.col("status").alias("payment_status"), "amount", F.col("event_time").alias("paid_at"))
    orders = events.where(placed).select(F.col("order_id").alias("placed_order"), F.struct(F.col("event_time").alias("at"), "event_id", "order_total").alias("placement"))
    in_reach = (F.col("placement.at") <= F.col("paid_at")) & (F.col("placement.at") >= F.col("paid_at") - F.expr(REACH))
    pairs = payments.join(orders, (F.col("order_id") == F.col("placed_order")) & in_reach, "left")
    matches = pairs.groupBy(*payments.columns).agg(F.max("placement").alias("latest"))
    matches = matches.select(*payments.columns, F.col("latest.at").alias("placed_at"), "latest.order_total")
    return matches, events.where(waiting | placed & (F.col("event_time") >= clock - F.expr(LATENESS) - F.expr(REACH)))


def run_payment_matching(spark: SparkSession, landed: str, table: str, checkpoint: str) -> DataFrame:
    """Match what has newly landed, from the checkpoint on, and return all payments that are
    decided so far."""
    run_carrying(read_topic_stream(spark, landed), timely_events, match_payments, table, checkpoint)
    return read_results(spark, table, MATCHES)
