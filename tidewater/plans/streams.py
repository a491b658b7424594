"""Streaming jobs run over the raw tables: the table is landed as a file-backed topic
or landing zone under the shared checkpoint folder, then processed as a checkpointed
stream.  Each run uses its own fresh folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import MONEY
from tidewater.operators import fraud, messages
from tidewater.operators.decode import ENVELOPE_KEY
from tidewater.plans import sports as sports_plans
from tidewater.session import scratch_path
from tidewater.sources.envelope import land_envelope, publish, read_topic_stream, to_envelope
from tidewater.sources.landing import archive_stream, land_documents, load_new_files, read_archive
from tidewater.sources.tables import read_table
from tidewater.streaming.commerce import run_windowed_analytics
from tidewater.streaming.payments import CLOSING_TOPIC, run_payment_matching
from tidewater.streaming.platform import OUTPUTS, run_platform
from tidewater.streaming.replays import run_without_replays


def arrival_slices(log: DataFrame, hours: int) -> Iterator[DataFrame]:
    """The messages of a log in slices of ``hours`` of arrival time, one after the other, from
    a full hour on.  An empty log makes one empty slice."""
    span = log.agg(F.date_trunc("hour", F.min("timestamp")).alias("first"), F.max("timestamp").alias("last")).first()
    start, step = span["first"] or dt.datetime(1970, 1, 1), dt.timedelta(hours=hours)
    while True:
        yield log.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(start + step)))
        start += step
        if span["last"] is None or start > span["last"]:
            return


def watermarked_window_stream(spark: SparkSession, root: str, slice_hours: int = 6) -> DataFrame:
    """Replay the commerce log as a stream and aggregate 10-second event windows behind a
    30-second watermark.

    The log is landed slice by slice in order of arrival, and the stream runs on from its
    checkpoint after each.  Only events that are too late for the watermark of the slices
    before are dropped; each window is written once it closes.
    """
    run = scratch_path(spark, "window-stream")
    for part in arrival_slices(read_table(spark, root, "commerce_messages"), slice_hours):
        # Even files, however the log is stored, keep all tasks busy here and in the stream.
        land_envelope(part.hint("rebalance"), f"{run}/landed")
        windows = run_windowed_analytics(spark, f"{run}/landed", f"{run}/windows", f"{run}/_checkpoint")
    return windows


def landed_file_load(spark: SparkSession, root: str) -> DataFrame:
    """Land the ingest outputs as JSON-lines files, load them into raw document tables
    twice (the second load finds nothing new), and count the documents per kind."""
    run = scratch_path(spark, "landed-load")
    landing = f"{run}/landing"
    land_documents(sports_plans.ingested_matches(spark, root), landing, "matches", "ingestion_timestamp")
    land_documents(sports_plans.standings_changes(spark, root), landing, "standings", "ingestion_timestamp")
    out = None
    for kind in ("matches", "standings"):
        table = f"{run}/raw_{kind}"
        for _ in range(2):
            load_new_files(spark, landing, kind, table, f"{run}/_checkpoint_{kind}")
        n = spark.read.parquet(table).agg(F.count(F.lit(1)).alias("documents")).select(
            F.lit(kind).alias("kind"), "documents"
        )
        out = n if out is None else out.unionByName(n)
    return out


def archived_messages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the commerce log as JSON documents by topic and arrival date, and read the
    archive back.  A topic holds each offset once, so the log lands without stored copies."""
    run = scratch_path(spark, "archive")
    log = read_table(spark, root, "commerce_messages")
    land_envelope(log.dropDuplicates(ENVELOPE_KEY), f"{run}/landed")
    archive_stream(read_topic_stream(spark, f"{run}/landed"), f"{run}/archive", f"{run}/_checkpoint")
    return read_archive(spark, f"{run}/archive")


def messages_without_replays(spark: SparkSession, root: str) -> DataFrame:
    """The commerce log as a stream without messages replayed within an hour."""
    run = scratch_path(spark, "replays")
    land_envelope(read_table(spark, root, "commerce_messages"), f"{run}/landed")
    return run_without_replays(spark, f"{run}/landed", f"{run}/emitted", f"{run}/_checkpoint")


def published_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Publish fraud alerts as messages keyed by user and dead letters without a key, and read
    the alerts back from their topic."""
    run = scratch_path(spark, "alert-topic")
    log = read_table(spark, root, "commerce_messages")
    for name, rows, encode in (
        ("alerts", fraud.fraud_alerts(log), fraud.encode_alerts),
        ("dead_letters", messages.dead_letters(log), lambda dead: to_envelope(dead, "shop.dead_letters", None)),
    ):
        rows.write.parquet(f"{run}/{name}")
        stream = spark.readStream.schema(rows.schema).parquet(f"{run}/{name}")
        publish(encode(stream), f"{run}/_checkpoint_{name}", f"{run}/topic_{name}")
    return fraud.decode_alerts(spark.read.parquet(f"{run}/topic_alerts"))


# For each output of the platform, the time that dates its rows, and an amount to control.
CONTROLS = {
    "commerce_analytics_job": ("window_start", "total_revenue"),
    "commerce_fraud_job": ("raised_at", "amount"),
    "commerce_inventory_job": ("window_start", None),
    "commerce_export_job": ("timestamp", "total_revenue"),
    "dead_letters": ("failed_at", None),
    "message_archive_job": (None, None),
}


def platform_totals(spark: SparkSession, root: str, slice_hours: int = 24) -> DataFrame:
    """Run all consumers, the exporter and the archiver on one stream over the commerce log,
    and return the rows and the amount of each output per day, as control totals."""
    run = scratch_path(spark, "platform")
    for part in arrival_slices(read_table(spark, root, "commerce_messages"), slice_hours):
        land_envelope(part, f"{run}/landed")
        tables = run_platform(read_topic_stream(spark, f"{run}/landed"), f"{run}/out", f"{run}/_checkpoint")
    totals = []
    for name in OUTPUTS:
        at, amount = CONTROLS[name]
        day = F.to_date(at) if at else F.make_date(*[F.col(c).cast("int") for c in ("year", "month", "day")])
        total = F.sum(amount) if amount else F.lit(None)
        daily = tables[name].groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("row_count"), total.cast(MONEY).alias("amount"))
        totals.append(daily.select(F.lit(name).alias("output"), "day", "row_count", "amount"))
    return reduce(DataFrame.unionByName, totals)


def matched_payments(spark: SparkSession, root: str, slice_hours: int = 24) -> DataFrame:
    """Match payments with the placement of their order while both streams run over the log.

    When the log is used up, messages without content move the streams' clock on, so that the last
    payments stop waiting too.
    """
    run = scratch_path(spark, "payments")
    log = read_table(spark, root, "commerce_messages")
    end = log.agg(F.coalesce(F.max("timestamp"), F.timestamp_seconds(F.lit(0))).alias("end"))
    closing = [
        end.select(
            F.lit(None).cast("binary").alias("key"), F.lit(None).cast("binary").alias("value"), F.lit(CLOSING_TOPIC).alias("topic"), F.lit(0).alias("partition"),
            F.lit(day).cast("long").alias("offset"), (F.col("end") + F.make_dt_interval(F.lit(day))).alias("timestamp"),
        )
        for day in (3, 6)
    ]
    for part in chain(arrival_slices(log, slice_hours), closing):
        land_envelope(part, f"{run}/landed")
        matches = run_payment_matching(spark, f"{run}/landed", f"{run}/matches", f"{run}/_checkpoint")
    return matches
