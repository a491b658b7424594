"""The assembled commerce job: decode once, route bad messages, raise alerts, export
window summaries to warehouse tables and build the daily mart.

Outputs are written under one folder; alerts and the daily fact are read back from
storage before the outputs built on them, so each is computed once.  The daily fact is
built the warehouse way, from the exported tables through staging models and daily
rollups.  Exports are
warehouse appends (upper-cased columns, table created when absent, empty batches
skipped); the alert stream is published as JSON messages keyed by user id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import exports, fraud, messages, restatement
from tidewater.operators.decode import decode_log
from tidewater.sources.envelope import to_envelope
from tidewater.session import scratch_path
from tidewater.sources.sinks import append_batch, overwrite_table, path_exists, store_once
from tidewater.sources.tables import read_table


def run_commerce_daily_health(spark: SparkSession, root: str, out: str, load: int = 0) -> DataFrame:
    """Run the whole commerce job over the log under ``root``; returns the mart.

    Messages are decoded once, into ``decoded_log``.  The warehouse tables keep the rows of
    each ``load`` apart, so a rerun replaces its own rows and leaves those of other loads.
    """
    log = run_decode_log(spark, root, f"{out}/decoded_log")
    overwrite_table(messages.dead_letters(log), f"{out}/dead_letters")
    alerts = fraud.fraud_alerts(log)
    overwrite_table(alerts, f"{out}/alerts")
    alerts = spark.read.parquet(f"{out}/alerts")
    overwrite_table(to_envelope(alerts, "shop.fraud_alerts", "user_id"), f"{out}/alerts_topic")
    append_batch(exports.analytics_export(log), f"{out}/analytics_export", load)
    append_batch(fraud.fraud_export(alerts), f"{out}/fraud_export", load)
    append_batch(exports.inventory_export(log), f"{out}/inventory_export", load)
    daily = exports.fct_daily_summary(
        exports.daily_analytics(exports.stg_analytics(spark.read.parquet(f"{out}/analytics_export"))),
        exports.daily_fraud(exports.stg_fraud(spark.read.parquet(f"{out}/fraud_export"))),
        exports.daily_inventory(exports.stg_inventory(spark.read.parquet(f"{out}/inventory_export"))),
    )
    overwrite_table(daily, f"{out}/fct_daily_summary")
    daily = spark.read.parquet(f"{out}/fct_daily_summary")
    overwrite_table(exports.business_health(daily), f"{out}/mart_business_health")
    return spark.read.parquet(f"{out}/mart_business_health")


def run_daily_restatement(messages_: DataFrame, out: str, load: int) -> DataFrame:
    """Add one load of messages to the daily figures kept under ``out``, and return the table
    of all figures ever stated.

    A load may hold several hours; each is stated on its own.  Only days that it touches are
    worked out, from their last figures.  ``load`` numbers the loads in order of arrival; one
    that was completed before changes nothing.
    """
    spark = messages_.sparkSession

    def before(name: str, empty: DataFrame) -> DataFrame:
        """What earlier loads have stored."""
        if not path_exists(spark, f"{out}/{name}"):
            return empty.limit(0)
        return spark.read.parquet(f"{out}/{name}").where(F.col("load") < load).drop("load")

    alerts = restatement.hourly_alerts(messages_)
    store_once(spark, f"{out}/alerts/load={load}", lambda: restatement.new_first_alerts(alerts, before("alerts", alerts)))
    own = spark.read.parquet(f"{out}/alerts/load={load}")
    changes = restatement.daily_changes(messages_, own, before("alerts", alerts))
    store_once(spark, f"{out}/days/load={load}", lambda: restatement.restated_days(changes, before("days", restatement.restated_days(changes, None))))
    return restatement.stated_figures(spark.read.parquet(f"{out}/days"))


def daily_restatements(spark: SparkSession, root: str, load_hours: int = 12) -> DataFrame:
    """Bring the daily figures up to date load by load, and return every figure stated: one
    row per day and hour of arrival that changed it."""
    from tidewater.plans.streams import arrival_slices

    out = scratch_path(spark, "daily-figures")
    for number, part in enumerate(arrival_slices(read_table(spark, root, "commerce_messages"), load_hours)):
        stated = run_daily_restatement(part, out, number)
    return stated


def run_commerce_streams(
    spark: SparkSession,
    out: str,
    checkpoints: str,
    landed: str | None = None,
    kafka_options: dict | None = None,
    watermark: str = "30 seconds",
    files_per_batch: int | None = None,
    starting_offsets: str = "earliest",
) -> None:
    """Run the three consumers and the exporter as checkpointed streams over the topic
    stream (Kafka when ``kafka_options`` are given, else what has newly landed at
    ``landed``; see ``read_topic_stream`` on ``files_per_batch`` and ``starting_offsets``).

    Consumers write their reports, alerts (as keyed JSON messages) and dead letters to
    Parquet sinks under ``out``; the exporter appends to warehouse tables under
    ``out/warehouse`` once per micro-batch.  Each output has its own checkpoint, so a
    stopped job resumes where it stopped without repeating output.
    """
    from tidewater.sources.envelope import read_topic_stream
    from tidewater.streaming import commerce as sc

    def source():
        return read_topic_stream(spark, landed, kafka_options=kafka_options, files_per_batch=files_per_batch,
                                 starting_offsets=starting_offsets)

    frames = {}
    for prefix, build in (("analytics", sc.analytics_streams), ("inventory", sc.inventory_streams),
                          ("fraud", sc.fraud_streams)):
        for name, df in build(source(), watermark=watermark).items():
            frames[f"{prefix}/{name}"] = df
    sc.run_streams(frames, out, checkpoints)
    sc.run_export_streams(sc.export_streams(source(), watermark=watermark), f"{out}/warehouse",
                          f"{checkpoints}/exports")


def run_decode_log(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Decode the raw log once and store it partitioned by topic; returns the stored
    table, which every report in ``tidewater.operators`` accepts in place of the raw
    log (a report then reads only its topics' folders)."""
    log = read_table(spark, root, "commerce_messages")
    decode_log(log).write.mode("overwrite").partitionBy("topic").parquet(out)
    return spark.read.parquet(out)


ANALYTICS_SUMMARY_SCHEMA = (
    "timestamp timestamp, behavior_events bigint, top_action string, top_product string, top_category string, "
    "order_events bigint, avg_order_value double, total_revenue decimal(18,2), orders_placed bigint, "
    "orders_delivered bigint, orders_cancelled bigint"
)
INVENTORY_SUMMARY_SCHEMA = (
    "timestamp timestamp, order_events bigint, units_ordered bigint, units_delivered bigint, "
    "units_cancelled bigint, fulfillment_rate double, top_warehouse string, top_product string, "
    "top_category string, orders_placed bigint, orders_delivered bigint, orders_cancelled bigint"
)
ALERTS_CSV_SCHEMA = (
    "timestamp timestamp, alert_id string, rule string, severity string, user_id string, payment_id string, "
    "order_id string, amount decimal(18,2), detail string"
)


def run_dashboard_exports(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Write the dashboard's summary files (analytics and inventory window rows, and
    the alerts) as CSV with header rows, and return them read back with their declared
    schemas, as the dashboard loads them."""
    from tidewater.operators.commerce import analytics_summary, inventory_summary
    from tidewater.sources.sinks import read_csv, write_csv

    log = read_table(spark, root, "commerce_messages")
    alerts = fraud.fraud_alerts(log).select(
        F.col("raised_at").alias("timestamp"), "alert_id", "rule", "severity", "user_id", "payment_id", "order_id",
        "amount", "detail")
    outputs = {
        "analytics_summary": (analytics_summary(log), ANALYTICS_SUMMARY_SCHEMA),
        "inventory_summary": (inventory_summary(log), INVENTORY_SUMMARY_SCHEMA),
        "fraud_alerts": (alerts, ALERTS_CSV_SCHEMA),
    }
    for name, (df, _) in outputs.items():
        write_csv(df, f"{out}/{name}")
    return {name: read_csv(spark, f"{out}/{name}", schema) for name, (_, schema) in outputs.items()}
