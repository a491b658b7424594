"""Message-level jobs over the commerce log: de-duplication, dead letters, consumer
health, lateness, topic skew, sketches and cross-topic profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import div_or_null
from tidewater.operators import decode as dc
from tidewater.operators.fraud import fraud_alerts


def deduplicate_events(messages: DataFrame) -> DataFrame:
    """One row per (topic, event_id): the earliest arrival (ties by partition, then
    offset), with the number of distinct messages that carried the id.

    Stored copies are removed on the message identity first (evenly spread), then ids
    are reduced with map-side combining: a replay storm that repeats one event id many
    times shrinks to one partial row per map task before the shuffle, so no single task
    ever receives all of its copies.
    """
    d = dc.decode_messages(messages, None, ("event_id",))
    d = d.where((F.col("state") == dc.OBJECT) & F.col("event_id").isNotNull())
    first = F.min(F.struct("arrival", "partition", "offset"))
    return d.groupBy("topic", "event_id").agg(first.alias("_f"), F.count(F.lit(1)).alias("copies")).select(
        "topic",
        "event_id",
        F.col("_f.partition").alias("partition"),
        F.col("_f.offset").alias("offset"),
        F.col("_f.arrival").alias("timestamp"),
        "copies",
    )


def consumer_view(messages: DataFrame, keep_text: bool = False, distinct: bool = True) -> DataFrame:
    """Each consumer's messages with a validity flag and, for the invalid ones, the
    reason.  One decode of all topics feeds every consumer."""
    fields = ("status", "order_total", "quantity", "product_id", "category", "warehouse_id",
              *dc.BEHAVIOR_REQUIRED, *dc.FRAUD_CHECKED_REQUIRED)
    d = dc.decode_messages(messages, dc.TOPICS, fields, keep_text=keep_text, distinct=distinct)
    pairs = [(c, t) for c, ts in dc.CONSUMER_TOPICS.items() for t in ts]
    # One output row per (consumer, message) of a topic the consumer reads.
    entries = F.array(
        *[
            F.when(F.col("topic") == t, F.struct(F.lit(c).alias("consumer_group"), dc.valid_for(c, t).alias("valid")))
            for c, t in pairs
        ]
    )
    rows = d.select("*", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("_c"))
    return rows.select(
        F.col("_c.consumer_group").alias("consumer_group"),
        F.col("_c.valid").alias("valid"),
        F.when(~F.col("_c.valid"), dc.error_reason()).alias("error"),
        *[c for c in d.columns],
    )


def dead_letters(messages: DataFrame) -> DataFrame:
    """Messages a consumer cannot use, one row per consumer and message, with the
    reason and the original text (invalid bytes replaced, ``empty`` for no value)."""
    # Stored copies are equal, so they are removed after the valid messages are gone.
    v = consumer_view(messages, keep_text=True, distinct=False).where(~F.col("valid"))
    return v.dropDuplicates(["consumer_group", *dc.ENVELOPE_KEY]).select(
        "consumer_group",
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "error",
        "original_message",
        F.col("arrival").alias("failed_at"),
    )


def consumer_health(messages: DataFrame) -> DataFrame:
    """Per consumer: messages processed, messages failed, healthy when none failed."""
    v = consumer_view(messages)
    return v.groupBy("consumer_group").agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(~F.col("valid")).alias("failed"),
    ).withColumn("healthy", F.col("failed") == 0)


def late_event_audit(messages: DataFrame, late_seconds: float = 30.0) -> DataFrame:
    """Per topic and arrival hour: events, events later than ``late_seconds`` after
    their event time, and the worst lag in seconds."""
    d = dc.decode_messages(messages).where(dc.parseable())
    lag = (F.unix_micros("arrival") - F.unix_micros("event_time")) / F.lit(1e6)
    return (
        d.select("topic", F.date_trunc("hour", "arrival").alias("arrival_hour"), lag.alias("lag"))
        .groupBy("topic", "arrival_hour")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("lag") > late_seconds).alias("late_events"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def topic_distribution(messages: DataFrame) -> DataFrame:
    """Messages per topic and partition, per topic, and overall, with each row's share
    and the overall rate per second of arrival span."""
    arrival = "arrival" if "arrival" in messages.columns else "timestamp"
    m = messages.select("topic", "partition", "offset", F.col(arrival).alias("timestamp")).dropDuplicates(
        dc.ENVELOPE_KEY)
    counts = m.rollup("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.grouping_id().alias("_g")
    )
    totals = m.agg(
        F.count(F.lit(1)).alias("n"),
        (F.unix_micros(F.max("timestamp")) - F.unix_micros(F.min("timestamp"))).alias("span"),
    )
    span = totals.select(F.col("span") / F.lit(1e6)).scalar()
    grand = totals.select("n").scalar()
    return counts.select(
        "topic",
        "partition",
        "messages",
        div_or_null(F.col("messages"), grand).alias("share"),
        F.when(span > 0, F.col("messages") / span).alias("rate_per_second"),
    )


def approx_distinct_users_hourly(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per event-time hour of valid behaviour (HyperLogLog++)."""
    b = dc.valid_behavior(messages)
    return b.groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users")
    )


def approx_order_value_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ``order_total`` per status."""
    o = dc.decode_messages(messages, [dc.ORDERS], dc.ANALYTICS_ORDER_REQUIRED).where(
        dc.valid_for(dc.ANALYTICS, dc.ORDERS)
    )
    q = F.percentile_approx(F.col("order_total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return o.groupBy("status").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "status", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def heavy_hitter_products(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of valid behaviour events.

    Counts are exact: one aggregate with map-side combining, whose output is bounded
    by the product catalogue; the total is a scalar subquery.
    """
    b = dc.valid_behavior(messages)
    counts = b.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_events"))
    total = counts.agg(F.sum("approx_events")).scalar()
    return counts.where(F.col("approx_events") >= total * F.lit(share))


def product_funnel(messages: DataFrame) -> DataFrame:
    """Per product: views, add-to-cart events and placed orders, with step conversions."""
    d = dc.decode_messages(messages, [dc.BEHAVIOR, dc.ORDERS], (*dc.BEHAVIOR_REQUIRED, "status"))
    beh = (F.col("topic") == dc.BEHAVIOR) & dc.valid_for(dc.ANALYTICS, dc.BEHAVIOR)
    order = (F.col("topic") == dc.ORDERS) & dc.parseable() & dc.all_present(("status", "product_id"))
    d = d.where(beh | order).withColumn("_b", beh)
    out = d.groupBy("product_id").agg(
        F.count_if(F.col("_b") & (F.col("action") == "view")).alias("views"),
        F.count_if(F.col("_b") & (F.col("action") == "add_to_cart")).alias("carts"),
        F.count_if(~F.col("_b") & (F.col("status") == "placed")).alias("placed"),
    )
    return out.select(
        "product_id", "views", "carts", "placed",
        div_or_null(F.col("carts"), F.col("views")).alias("view_to_cart"),
        div_or_null(F.col("placed"), F.col("carts")).alias("cart_to_order"),
    )


def user_activity_profile(messages: DataFrame) -> DataFrame:
    """Per user across all topics: behaviour events, order events, payments and fraud
    alerts, with the user's share of all messages.

    Counting is an aggregate with map-side combining, so the dominant user costs one
    partial row per map task; alerts are reduced to one row per user before the join.
    """
    d = dc.decode_messages(messages, dc.TOPICS, ("user_id",))
    d = d.where(dc.parseable() & F.col("user_id").isNotNull())
    per_user = d.groupBy("user_id").agg(
        F.count_if(F.col("topic") == dc.BEHAVIOR).alias("behavior_events"),
        F.count_if(F.col("topic") == dc.ORDERS).alias("order_events"),
        F.count_if(F.col("topic") == dc.PAYMENTS).alias("payments"),
    )
    alerts = fraud_alerts(messages).groupBy("user_id").agg(F.count(F.lit(1)).alias("alerts"))
    mine = F.col("behavior_events") + F.col("order_events") + F.col("payments")
    total = per_user.agg(F.sum(mine)).scalar()
    joined = per_user.join(alerts, "user_id", "left")
    return joined.select(
        "user_id", "behavior_events", "order_events", "payments",
        F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"),
        div_or_null(mine, total).alias("share"),
    )
