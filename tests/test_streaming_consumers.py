"""Commerce consumers as streams equal their batch reports, and reruns repeat nothing."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from tidewater.operators import commerce as oc
from tidewater.operators import fraud as of
from tidewater.operators import messages as om
from tidewater.sources.envelope import ENVELOPE_SCHEMA, land_envelope, read_topic_stream
from tidewater.streaming import commerce as sc

FUTURE = dt.datetime(2030, 1, 1)
WM = "2 days"


def flush_rows(spark):
    # Made up for the test: one valid, alert-free message per topic far in the future,
    # so the watermark passes every real window and all of them are emitted.
    ts = "2030-01-01T00:00:00Z"
    beh = {"event_id": "f1", "user_id": "U", "timestamp": ts, "action": "view", "product_id": "P",
           "category": "books", "device": "app", "country": "IN"}
    order = {"event_id": "f2", "timestamp": ts, "order_id": "O", "user_id": "U", "product_id": "P",
             "category": "books", "quantity": 1, "unit_price": 1.0, "order_total": 1.0, "status": "placed",
             "warehouse_id": "W"}
    pay = {"event_id": "f3", "timestamp": ts, "payment_id": "F", "order_id": "O", "user_id": "U", "amount": 1.0,
           "currency": "INR", "payment_method": "upi", "status": "success", "account_age_days": 100}
    rows = [(None, json.dumps(v).encode(), t, 99, i, FUTURE)
            for i, (t, v) in enumerate([("shop.behavior", beh), ("shop.orders", order), ("shop.payments", pay)])]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


@pytest.fixture(scope="module")
def streamed(spark, sf001, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("consumers"))
    log = spark.read.parquet(f"{sf001}/commerce_messages.parquet")
    land_envelope(log.unionByName(flush_rows(spark)), f"{base}/landed")
    frames = {}
    for prefix, build in (("a_", sc.analytics_streams), ("i_", sc.inventory_streams), ("f_", sc.fraud_streams)):
        stream = read_topic_stream(spark, f"{base}/landed")
        for name, df in build(stream, watermark=WM).items():
            frames[prefix + name] = df
    queries = sc.run_streams(frames, f"{base}/out", f"{base}/_ckpt")
    health = sc.observed_health(queries)
    first = {n: spark.read.parquet(f"{base}/out/{n}").count() for n in frames}
    sc.run_streams(frames, f"{base}/out", f"{base}/_ckpt")
    second = {n: spark.read.parquet(f"{base}/out/{n}").count() for n in frames}
    assert first == second
    return base, log, health


def read(spark, base, name, cols):
    df = spark.read.parquet(f"{base}/out/{name}")
    if "window_start" in df.columns:
        df = df.where(F.col("window_start") < F.lit(FUTURE))
    return [tuple(r) for r in df.select(*cols).collect()]


def batch(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_window_report(spark, streamed):
    base, log, _ = streamed
    cols = ["window_start", "window_end", "behavior_events", "order_events", "orders_placed", "orders_cancelled",
            "total_revenue"]
    assert_same_rows(read(spark, base, "a_window_report", cols), batch(oc.order_metrics(log), cols))


def test_breakdown_and_top_k(spark, streamed):
    base, log, _ = streamed
    cols = ["window_start", "dimension", "key", "n"]
    assert_same_rows(read(spark, base, "a_behavior_breakdown", cols), batch(oc.behavior_breakdown(log), cols))
    cols = ["window_start", "dimension", "rank", "key", "n"]
    assert_same_rows(read(spark, base, "a_top_behavior", cols), batch(oc.top_behavior(log), cols))
    cols = ["window_start", "dimension", "rank", "key", "units"]
    assert_same_rows(read(spark, base, "i_top_inventory", cols), batch(oc.top_inventory(log), cols))
    cols = ["window_start", "dimension", "key", "n", "units"]
    assert_same_rows(read(spark, base, "i_inventory_breakdown", cols), batch(oc.inventory_breakdown(log), cols))


def test_stock_movement(spark, streamed):
    base, log, _ = streamed
    cols = ["window_start", "order_events", "units_ordered", "units_delivered", "units_cancelled", "fulfillment_rate"]
    assert_same_rows(read(spark, base, "i_stock_movement", cols), batch(oc.stock_movement(log), cols))


def test_alerts_and_fraud_report(spark, streamed):
    base, log, _ = streamed
    assert_same_rows(read(spark, base, "f_alerts", of.ALERT_COLUMNS), batch(of.fraud_alerts(log), of.ALERT_COLUMNS))
    cols = ["window_start", "payments", "success", "failed", "alerts_raised", "alert_ids", "order_events",
            "cancelled_orders"]
    assert_same_rows(read(spark, base, "f_fraud_report", cols), batch(of.fraud_report(log), cols))
    topic = spark.read.parquet(f"{base}/out/f_alerts_topic")
    assert topic.count() == of.fraud_alerts(log).count()


def test_dead_letters(spark, streamed):
    base, log, _ = streamed
    cols = ["consumer_group", "source_topic", "source_partition", "source_offset", "error", "original_message"]
    got = read(spark, base, "a_dead_letters", cols) + read(spark, base, "i_dead_letters", cols) + read(
        spark, base, "f_dead_letters", cols)
    assert_same_rows(got, batch(om.dead_letters(log), cols))


def test_export_streams(spark, sf001, tmp_dir):
    from tidewater.operators import exports as oe

    log = spark.read.parquet(f"{sf001}/commerce_messages.parquet")
    land_envelope(log.unionByName(flush_rows(spark)), f"{tmp_dir}/landed")
    for _ in range(2):  # the rerun finds nothing new and appends nothing
        frames = sc.export_streams(read_topic_stream(spark, f"{tmp_dir}/landed"), watermark=WM)
        sc.run_export_streams(frames, f"{tmp_dir}/tables", f"{tmp_dir}/_ckpt")
    a = spark.read.parquet(f"{tmp_dir}/tables/analytics_export").where(F.col("TIMESTAMP") < F.lit(FUTURE))
    assert a.columns[:4] == ["TIMESTAMP", "BEHAVIOR_EVENTS", "ORDER_EVENTS", "TOTAL_REVENUE"]
    assert_same_rows([tuple(r)[:4] for r in a.collect()], batch(oe.analytics_export(log), oe.analytics_export(
        log).columns))
    i = spark.read.parquet(f"{tmp_dir}/tables/inventory_export").where(F.col("TIMESTAMP") < F.lit(FUTURE))
    assert_same_rows([tuple(r)[:3] for r in i.collect()], batch(oe.inventory_export(log), ["timestamp", "orders",
                                                                                            "units"]))
    f = spark.read.parquet(f"{tmp_dir}/tables/fraud_export")
    assert_same_rows([tuple(r)[:5] for r in f.collect()],
                     batch(of.fraud_export(of.fraud_alerts(log)), ["timestamp", "alert_id", "rule", "user_id",
                                                                   "amount"]))


def test_commerce_stream_job_runs(spark, data_root, tmp_dir):
    from tidewater.plans.commerce_jobs import run_commerce_streams

    log = spark.read.parquet(f"{data_root}/sf0.001/commerce_messages.parquet")
    land_envelope(log, f"{tmp_dir}/landed")
    run_commerce_streams(spark, f"{tmp_dir}/out", f"{tmp_dir}/_ckpt", landed=f"{tmp_dir}/landed")
    alerts = spark.read.parquet(f"{tmp_dir}/out/fraud/alerts")
    dead = spark.read.parquet(f"{tmp_dir}/out/analytics/dead_letters")
    assert dead.count() > 0 and "alert_id" in alerts.columns
    assert "LOAD_BATCH" in spark.read.parquet(f"{tmp_dir}/out/warehouse/analytics_export").columns


def test_observed_health(spark, streamed):
    base, log, health = streamed
    expected = {r.consumer_group: (r.processed, r.failed) for r in om.consumer_health(log).collect()}
    # The made-up flush messages are valid and counted by the consumers reading their topics.
    flush = {"analytics": 2, "inventory": 1, "fraud": 2}
    got = {c: (h["processed"] - flush[c], h["failed"]) for c, h in health.items()}
    assert got == expected
