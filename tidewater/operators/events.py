"""Reports on events as they happened: browsing sessions, product affinity, the order
ledger and bursts of failed payments.

All of them start from the first message of each event id, so re-sent messages and late
arrival change nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import MONEY
from tidewater.operators import decode as dc

BURST_MICROS = 10_000_000
CARD_TESTING_PAYMENTS = 5


def first_events(messages: DataFrame, topics: Iterable[str], fields: Iterable[str]) -> DataFrame:
    """``topic, event_id, event_time`` and ``fields`` of the first message that carried
    each event id.  Events without a readable time are left out.

    Stored copies fall together with the replays, in one aggregate that combines map-side.
    """
    fields = [f for f in fields if f != "event_id"]
    d = dc.decode_messages(messages, topics, ("event_id", *fields), distinct=False)
    d = d.where((F.col("state") == dc.OBJECT) & F.col("event_id").isNotNull())
    first = F.min(F.struct("arrival", "partition", "offset", "event_time", *fields))
    return (
        d.groupBy("topic", "event_id").agg(first.alias("_e"))
        .select("topic", "event_id", "_e.event_time", *[f"_e.{f}" for f in fields])
        .where(F.col("event_time").isNotNull())
    )


def session_events(messages: DataFrame) -> DataFrame:
    """Behaviour events that name their session, user, action and product."""
    needed = ("session_id", "user_id", "action", "product_id")
    return first_events(messages, [dc.BEHAVIOR], needed).where(dc.all_present(needed))


def session_summary(messages: DataFrame) -> DataFrame:
    """Per browsing session: start, end, duration in seconds, events, distinct products and
    users, and events that put something into the cart.  Pauses don't split a session."""
    micros = F.unix_micros("ended_at") - F.unix_micros("started_at")
    return (
        session_events(messages).groupBy("session_id").agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("product_id").alias("products"),
            F.count_distinct("user_id").alias("users"),
            F.count_if(F.col("action") == "add_to_cart").alias("cart_events"),
        )
        .select("session_id", "started_at", "ended_at", (micros / F.lit(1e6)).alias("duration_seconds"),
                "events", "products", "users", "cart_events")
    )


def products_seen_together(messages: DataFrame) -> DataFrame:
    """Pairs of products that share a session, with the number of such sessions and the
    lift: how much more often they meet than by chance.

    Sessions are reduced to their distinct products before these meet each other.  A product
    meets itself too, which counts its sessions in the same pass.
    """
    seen = session_events(messages).select("session_id", "product_id").distinct()
    a = seen.withColumnRenamed("product_id", "product_a")
    b = seen.withColumnRenamed("product_id", "product_b")
    pairs = (
        a.join(b, "session_id").where(F.col("product_a") <= F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sessions"))
    )
    alone = pairs.where(F.col("product_a") == F.col("product_b"))
    all_sessions = seen.agg(F.count_distinct("session_id")).scalar()
    return (
        pairs.where(F.col("product_a") < F.col("product_b"))
        .join(alone.select("product_a", F.col("sessions").alias("_in_a")), "product_a")
        .join(alone.select("product_b", F.col("sessions").alias("_in_b")), "product_b")
        .select("product_a", "product_b", "sessions",
                (F.col("sessions") * all_sessions.cast("double")
                 / (F.col("_in_a").cast("double") * F.col("_in_b"))).alias("lift"))
    )


def order_ledger(messages: DataFrame) -> DataFrame:
    """Order and payment events brought together: one row per order with its current status
    and total, when it was placed and delivered, its payments and what is left to pay.

    The latest event of an order or payment is the one with the greatest event time, then
    event id.  A payment counts as paid when its latest event is a success.
    """
    return _ledger(order_parts(messages))


def order_parts(messages: DataFrame) -> DataFrame:
    """One row for each order (without a payment id) and one for each of its payments: the
    latest event, and the first times of being placed and delivered."""
    fields = ("order_id", "payment_id", "status", "order_total", "amount")
    is_order = F.col("topic") == dc.ORDERS
    events = (
        first_events(messages, [dc.ORDERS, dc.PAYMENTS], fields)
        .withColumn("payment_id", F.when(~is_order, F.col("payment_id")))
        .withColumn("amount", F.when(is_order, F.col("order_total")).otherwise(F.col("amount")))
        .where(dc.all_present(("order_id", "status", "amount")) & (is_order | F.col("payment_id").isNotNull()))
    )
    return events.groupBy("order_id", "payment_id").agg(
        F.max(F.struct("event_time", "event_id", "status", "amount")).alias("latest"),
        F.min(F.when(F.col("status") == "placed", F.col("event_time"))).alias("placed_at"),
        F.min(F.when(F.col("status") == "delivered", F.col("event_time"))).alias("delivered_at"),
    )


def ledger_of_parts(parts: DataFrame) -> DataFrame:
    """The ledger from the ``order_parts`` of several loads.  An event in two loads counts once."""
    return _ledger(parts.groupBy("order_id", "payment_id").agg(
        F.max("latest").alias("latest"), F.min("placed_at").alias("placed_at"), F.min("delivered_at").alias("delivered_at")
    ))


def _ledger(parts: DataFrame) -> DataFrame:
    order = F.col("payment_id").isNull()
    paid = ~order & (F.col("latest.status") == "success")
    ledger = parts.groupBy("order_id").agg(
        F.max(F.when(order, F.col("latest"))).alias("order"),
        F.max(F.when(order, F.col("placed_at"))).alias("placed_at"),
        F.max(F.when(order, F.col("delivered_at"))).alias("delivered_at"),
        F.count("payment_id").alias("payments"),
        F.coalesce(F.sum(F.when(paid, F.col("latest.amount"))), F.lit(0)).cast(MONEY).alias("paid_amount"),
    )
    return ledger.select(
        "order_id",
        F.col("order.status").alias("order_status"),
        F.col("order.amount").alias("order_total"),
        "placed_at", "delivered_at", "payments", "paid_amount",
        (F.col("order.amount") - F.col("paid_amount")).cast(MONEY).alias("balance"),
    )


def card_testing_bursts(messages: DataFrame, suspicious: int = CARD_TESTING_PAYMENTS) -> DataFrame:
    """Per user with failed payments: their number, the most of them within any span of 10
    seconds, and when the first such span began.

    A span that starts in one 10-second slot ends in the next at the latest.  Every payment
    is therefore shown to its own slot and to the one before, and slots are searched apart:
    a user with very many payments is spread over many tasks.
    """
    length = BURST_MICROS
    failed = (
        first_events(messages, [dc.PAYMENTS], ("user_id", "status"))
        .where((F.col("status") == "failed") & F.col("user_id").isNotNull())
        .groupBy("user_id", F.unix_micros("event_time").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    )
    own = F.floor(F.col("at") / F.lit(length)).cast("bigint")
    shown = failed.select("*", own.alias("own"), F.explode(F.array(own, own - 1)).alias("slot"))
    span = Window.partitionBy("user_id", "slot").orderBy("at").rangeBetween(0, length - 1)
    starts = shown.withColumn("within", F.sum("n").over(span)).where(F.col("slot") == F.col("own"))
    fullest = F.max(F.struct("within", (-F.col("at")).alias("before")))
    return (
        starts.groupBy("user_id").agg(F.sum("n").alias("failed_payments"), fullest.alias("_f"))
        .select("user_id", "failed_payments", F.col("_f.within").alias("max_in_10s"),
                F.timestamp_micros(-F.col("_f.before")).alias("burst_at"),
                (F.col("_f.within") >= suspicious).alias("card_testing"))
    )
