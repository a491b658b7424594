"""Commerce reports as checkpointed streaming queries.

The stream decodes messages with the same expressions as batch, drops stored copies
within the watermark, and aggregates event-time windows.  A 30-second watermark bounds
the state: an event later than that behind the newest event time seen is dropped, and a
window is emitted once the watermark passes its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import MONEY
from tidewater.operators import decode as dc
from tidewater.operators.commerce import ORDER_STATUSES
from tidewater.functions.columns import window_bounds
from tidewater.operators.windows import WINDOW_SECONDS

WATERMARK = "30 seconds"
# Parts of a window's keys that are ranked apart.
KEY_PARTS = 64


def decoded_stream(stream: DataFrame, fields, watermark: str = WATERMARK) -> DataFrame:
    """Decode a topic stream and drop stored copies of a message within the watermark."""
    d = dc.decode_messages(stream, None, fields, distinct=False)
    # A condition on the event time is not moved below its watermark, where it would be worked out once more.
    d = d.withWatermark("event_time", watermark).where(F.col("event_time").isNotNull())
    return d.dropDuplicatesWithinWatermark(dc.ENVELOPE_KEY)


def windowed_analytics(stream: DataFrame, seconds: int = WINDOW_SECONDS, watermark: str = WATERMARK) -> DataFrame:
    """Per closed window: behaviour and order events, order counts per status and
    revenue, over the analytics consumer's valid events."""
    fields = ("user_id", *dc.BEHAVIOR_REQUIRED, *dc.ANALYTICS_ORDER_REQUIRED)
    d = decoded_stream(stream, fields, watermark)
    ok = ((F.col("topic") == dc.BEHAVIOR) & dc.valid_for(dc.ANALYTICS, dc.BEHAVIOR)) | (
        (F.col("topic") == dc.ORDERS) & dc.valid_for(dc.ANALYTICS, dc.ORDERS)
    )
    d = d.where(ok)
    beh = F.col("topic") == dc.BEHAVIOR
    aggs = [F.count_if(beh).alias("behavior_events"), F.count_if(~beh).alias("order_events")]
    aggs += [F.count_if(~beh & (F.col("status") == s)).alias(f"orders_{s}") for s in ORDER_STATUSES]
    aggs.append(F.coalesce(F.sum(F.when(~beh, F.col("order_total"))), F.lit(0)).cast(MONEY).alias("total_revenue"))
    # Group by the window struct itself: it carries the watermark, which lets append
    # mode emit each window once and drop its state.
    out = d.groupBy(window_bounds(F.col("event_time"), seconds).alias("w")).agg(*aggs)
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *[c for c in out.columns if c != "w"])


def run_to_parquet(df: DataFrame, sink: str, checkpoint: str, mode: str = "append") -> None:
    """Run a streaming frame over everything available, then stop.  Rerunning resumes
    from the checkpoint, so nothing is counted or written twice."""
    q = (
        df.writeStream.outputMode(mode)
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def run_windowed_analytics(
    spark: SparkSession, landed: str, sink: str, checkpoint: str, seconds: int = WINDOW_SECONDS,
    watermark: str = WATERMARK,
) -> DataFrame:
    """Run the window report over what has newly landed and return the closed windows
    written to ``sink`` so far."""
    from tidewater.sources.envelope import read_topic_stream

    stream = read_topic_stream(spark, landed, [dc.BEHAVIOR, dc.ORDERS])
    run_to_parquet(windowed_analytics(stream, seconds, watermark), sink, checkpoint)
    return spark.read.parquet(sink)


def deduplicate_stream(stream: DataFrame, watermark: str = "1 hour") -> DataFrame:
    """Streaming de-duplication of events per (topic, event_id).

    The state holds an event id only until the arrival-time watermark passes it, so it
    stays bounded however long the stream runs; a replay arriving later than the
    watermark is emitted again.  Read in arrival order, the first arrival is the one kept.
    """
    d = dc.decode_messages(stream, None, ("event_id",), distinct=False)
    d = d.where((F.col("state") == dc.OBJECT) & F.col("event_id").isNotNull())
    d = d.withWatermark("arrival", watermark)
    return d.dropDuplicatesWithinWatermark(["topic", "event_id"]).select(
        "topic", "event_id", "partition", "offset", F.col("arrival").alias("timestamp")
    )


# Consumers -------------------------------------------------------------------------------
# Each consumer is a set of streaming frames over the same topic stream, one per sink.
# Every frame decodes with the batch expressions and drops stored copies of a message
# within the watermark; aggregates group by the window struct so append mode emits each
# window once its end passes the watermark.

def _window_col(seconds: int):
    return window_bounds(F.col("event_time"), seconds).alias("window")


def dead_letter_stream(stream: DataFrame, consumer: str, watermark: str = WATERMARK) -> DataFrame:
    """Messages ``consumer`` cannot use, with reason and original text.

    The frame also reports the consumer's health as observed metrics named
    ``<consumer>_health`` (messages processed and failed per micro-batch), counted after
    stored copies are dropped; see ``observed_health``.
    """
    fields = dc.consumer_fields(consumer)
    d = dc.decode_messages(stream, dc.CONSUMER_TOPICS[consumer], fields, keep_text=True, distinct=False)
    ok = F.lit(False)
    for t in dc.CONSUMER_TOPICS[consumer]:
        ok = ok | ((F.col("topic") == t) & dc.valid_for(consumer, t))
    d = d.withColumn("_ok", ok).withWatermark("arrival", watermark).dropDuplicatesWithinWatermark(dc.ENVELOPE_KEY)
    d = d.observe(f"{consumer}_health", F.count(F.lit(1)).alias("processed"),
                  F.count_if(~F.col("_ok")).alias("failed"))
    return d.where(~F.col("_ok")).select(
        F.lit(consumer).alias("consumer_group"),
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        dc.error_reason().alias("error"),
        "original_message",
        F.col("arrival").alias("failed_at"),
    )


def observed_health(queries) -> dict[str, dict[str, int]]:
    """Each consumer's observed health over all micro-batches of the given queries:
    processed, failed, and healthy when nothing failed.  Queries that share a consumer's
    observed frame (its dead-letter table and topic) report the same totals once."""
    out: dict[str, dict[str, int]] = {}
    for q in queries:
        totals: dict[str, dict[str, int]] = {}
        for progress in q.recentProgress:
            for name, row in (progress.get("observedMetrics") or {}).items():
                if not name.endswith("_health"):
                    continue
                row = row.asDict() if hasattr(row, "asDict") else row
                acc = totals.setdefault(name[: -len("_health")], {"processed": 0, "failed": 0})
                acc["processed"] += int(row.get("processed", 0))
                acc["failed"] += int(row.get("failed", 0))
        for consumer, acc in totals.items():
            best = out.get(consumer)
            if best is None or acc["processed"] > best["processed"]:
                out[consumer] = acc
    for acc in out.values():
        acc["healthy"] = acc["failed"] == 0
    return out


def _valid_stream(stream: DataFrame, consumer: str, topics, fields, watermark: str) -> DataFrame:
    d = decoded_stream(stream, fields, watermark)
    ok = F.lit(False)
    for t in topics:
        ok = ok | ((F.col("topic") == t) & dc.valid_for(consumer, t))
    return d.where(ok)


def breakdown_stream(
    events: DataFrame, dims, sums=None, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Per closed window, dimension and key: events (and summed measures)."""
    sums = dict(sums or {})
    pairs = F.array(*[F.struct(F.lit(n).alias("dimension"), c.cast("string").alias("key")) for n, c in dims])
    x = events.select(_window_col(seconds), F.inline(pairs), *[c.alias(f"_m_{n}") for n, c in sums.items()])
    x = x.where(F.col("key").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(f"_m_{n}").alias(n) for n in sums]
    return x.groupBy("window", "dimension", "key").agg(*aggs)


def top_k_stream(counts: DataFrame, measure: str, limits: dict[str, int]) -> DataFrame:
    """Chained window aggregates: the top keys of each closed window and dimension, by
    ``measure`` descending then key.

    Each part of a window's keys is cut to its own top first, so that no task holds all keys
    of a window: the last step gets k keys of each part at most.
    """
    k = max(limits.values())
    best = lambda rows: F.slice(F.sort_array(rows), 1, k)
    kept = counts.where(F.col("dimension").isin(list(limits))).withColumn("part", F.pmod(F.xxhash64("key"), F.lit(KEY_PARTS)))
    parts = kept.groupBy("window", "dimension", "part").agg(best(F.collect_list(F.struct((-F.col(measure)).alias("neg"), F.col("key")))).alias("top"))
    ranked = parts.groupBy("window", "dimension").agg(best(F.flatten(F.collect_list("top"))).alias("top"))
    limit = F.lit(None).cast("int")
    for dim, n in limits.items():
        limit = F.when(F.col("dimension") == dim, F.lit(n)).otherwise(limit)
    out = ranked.select("window", "dimension", F.posexplode("top").alias("pos", "t"))
    return out.where(F.col("pos") < limit).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "dimension",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("t.key").alias("key"),
        (-F.col("t.neg")).cast("bigint").alias(measure),
    )


def flat_window(df: DataFrame) -> DataFrame:
    return df.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                     *[c for c in df.columns if c != "window"])


def analytics_streams(stream: DataFrame, seconds: int = WINDOW_SECONDS, watermark: str = WATERMARK) -> dict:
    """The analytics consumer's outputs: window report, breakdown, top-k, dead letters."""
    from tidewater.operators.commerce import BEHAVIOR_DIMENSIONS

    fields = ("user_id", *dc.BEHAVIOR_REQUIRED, *dc.ANALYTICS_ORDER_REQUIRED)
    beh = _valid_stream(stream, dc.ANALYTICS, [dc.BEHAVIOR], fields, watermark)
    dims = [("total", F.lit("all"))] + [("product" if d == "product_id" else d, F.col(d)) for d in BEHAVIOR_DIMENSIONS]
    counts = breakdown_stream(beh, dims, seconds=seconds)
    top_counts = breakdown_stream(
        beh, [("product", F.col("product_id")), ("category", F.col("category")), ("country", F.col("country"))],
        seconds=seconds,
    )
    return {
        "window_report": windowed_analytics(stream, seconds, watermark),
        "behavior_breakdown": flat_window(counts),
        "top_behavior": top_k_stream(top_counts, "n", {"product": 5, "category": 3, "country": 3}),
        "dead_letters": dead_letter_stream(stream, dc.ANALYTICS),
    }


def inventory_streams(stream: DataFrame, seconds: int = WINDOW_SECONDS, watermark: str = WATERMARK) -> dict:
    """The inventory consumer's outputs: stock movement, breakdowns, top-k by units."""
    fields = dc.INVENTORY_ORDER_REQUIRED
    orders = _valid_stream(stream, dc.INVENTORY, [dc.ORDERS], fields, watermark)

    def units(status):
        return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("quantity"))), F.lit(0)).cast("bigint")

    movement = orders.groupBy(_window_col(seconds)).agg(
        F.count(F.lit(1)).alias("order_events"),
        units("placed").alias("units_ordered"),
        units("delivered").alias("units_delivered"),
        units("cancelled").alias("units_cancelled"),
    )
    rate = F.round(F.try_divide(F.col("units_delivered").cast("double"), F.col("units_ordered").cast("double"))
                   * 100, 1)
    movement = flat_window(movement).withColumn(
        "fulfillment_rate", F.when(F.col("units_ordered") != 0, rate).cast("double"))
    dims = [("status", F.col("status")), ("warehouse", F.col("warehouse_id")), ("product", F.col("product_id")),
            ("category", F.col("category"))]
    counts = breakdown_stream(orders, dims, {"units": F.col("quantity")}, seconds)
    tops = breakdown_stream(orders, dims[2:], {"units": F.col("quantity")}, seconds)
    return {
        "stock_movement": movement,
        "inventory_breakdown": flat_window(counts).withColumn(
            "units", F.when(F.col("dimension").isin("product", "category"), F.col("units")).cast("bigint")),
        "top_inventory": top_k_stream(tops.withColumn("units", F.col("units").cast("bigint")), "units",
                                      {"product": 5, "category": 3}),
        "dead_letters": dead_letter_stream(stream, dc.INVENTORY),
    }


def alert_stream(stream: DataFrame, watermark: str = "1 hour") -> DataFrame:
    """Fraud alerts as they are raised, one per alert id within the watermark."""
    from tidewater.operators import fraud

    fields = ("event_id", "payment_id", "order_id", "user_id", "amount", "payment_method", "status",
              "account_age_days")
    pays = dc.decode_messages(stream, [dc.PAYMENTS], fields, distinct=False)
    pays = pays.where(dc.parseable() & F.col("status").isNotNull())
    alerts = fraud.alert_events(pays).withWatermark("raised_at", watermark)
    return alerts.dropDuplicatesWithinWatermark(["alert_id"]).select(*fraud.ALERT_COLUMNS)


def fraud_streams(stream: DataFrame, seconds: int = WINDOW_SECONDS, watermark: str = WATERMARK) -> dict:
    """The fraud consumer's outputs: alerts as keyed JSON messages, the per-window fraud
    report, and dead letters."""
    from tidewater.operators import fraud
    from tidewater.sources.envelope import to_envelope

    alerts = alert_stream(stream)
    fields = ("payment_id", "order_id", "user_id", "amount", "status", "account_age_days", "payment_method")
    d = decoded_stream(stream, fields, watermark).where(
        F.col("topic").isin(dc.PAYMENTS, dc.ORDERS) & dc.parseable() & F.col("status").isNotNull())
    rule, _, _ = fraud._rule_columns(fraud.LARGE, fraud.VERY_LARGE, fraud.NEW_ACCOUNT_DAYS, False)
    is_pay = F.col("topic") == dc.PAYMENTS
    d = d.withColumn("_alert", F.when(is_pay & rule.isNotNull(), F.concat(F.lit("alert-"), F.col("payment_id"))))
    aggs = [F.count_if(is_pay).alias("payments")]
    aggs += [F.count_if(is_pay & (F.col("status") == s)).alias(s) for s in fraud.PAYMENT_STATUSES]
    aggs += [
        F.count("_alert").alias("alerts_raised"),
        F.sort_array(F.collect_set("_alert")).alias("alert_ids"),
        F.count_if(~is_pay).alias("order_events"),
        F.count_if(~is_pay & (F.col("status") == "cancelled")).alias("cancelled_orders"),
    ]
    report = flat_window(d.groupBy(_window_col(seconds)).agg(*aggs))
    dead = dead_letter_stream(stream, dc.FRAUD)
    return {
        "alerts": alerts,
        "alerts_topic": to_envelope(alerts, "shop.fraud_alerts", "user_id"),
        "fraud_report": report,
        "dead_letters": dead,
        "dead_letters_topic": to_envelope(dead, "shop.dead_letters", None),
    }


def run_streams(frames: dict, out: str, checkpoints: str) -> list:
    """Run every frame to its own Parquet sink with its own checkpoint, over all
    available input, then stop; returns the finished queries (for their progress).
    File sinks commit each micro-batch once, so a rerun after a stop repeats nothing."""
    queries = [
        f.writeStream.outputMode("append").format("parquet").option("path", f"{out}/{name}")
        .option("checkpointLocation", f"{checkpoints}/{name}").trigger(availableNow=True).start()
        for name, f in frames.items()
    ]
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return queries


def export_streams(stream: DataFrame, seconds: int = WINDOW_SECONDS, watermark: str = WATERMARK) -> dict:
    """Warehouse exports as streams: per closed window, behaviour events, order events
    and revenue; order events and units; and the alerts flattened."""
    from tidewater.operators import fraud

    d = decoded_stream(stream, ("order_total", "quantity"), watermark).where(
        F.col("topic").isin(dc.BEHAVIOR, dc.ORDERS) & dc.parseable())
    beh = F.col("topic") == dc.BEHAVIOR
    analytics = d.groupBy(_window_col(seconds)).agg(
        F.count_if(beh).alias("behavior_events"),
        F.count_if(~beh).alias("order_events"),
        F.coalesce(F.sum(F.when(~beh, F.coalesce("order_total", F.lit(0).cast(MONEY)))), F.lit(0))
        .cast(MONEY).alias("total_revenue"),
    ).select(F.col("window.end").alias("timestamp"), "behavior_events", "order_events", "total_revenue")
    inventory = d.where(~beh).groupBy(_window_col(seconds)).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.coalesce("quantity", F.lit(1))).cast("bigint").alias("units"),
    ).select(F.col("window.end").alias("timestamp"), "orders", "units")
    return {
        "analytics_export": analytics,
        "inventory_export": inventory,
        "fraud_export": fraud.fraud_export(alert_stream(stream)),
    }


def run_export_streams(frames: dict, tables: str, checkpoints: str) -> None:
    """Append each export's micro-batches to its warehouse table (see ``append_batch``)."""
    from tidewater.sources.sinks import append_batch

    def sink(name):
        def write(batch: DataFrame, batch_id: int) -> None:
            append_batch(batch, f"{tables}/{name}", batch_id)

        return write

    queries = [
        f.writeStream.outputMode("append").foreachBatch(sink(name))
        .option("checkpointLocation", f"{checkpoints}/{name}").trigger(availableNow=True).start()
        for name, f in frames.items()
    ]
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
