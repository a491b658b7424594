"""Scheduled jobs that write tables agree with the one-pass queries."""

import datetime as dt
import json

from pyspark.sql import functions as F

from helpers import assert_same_rows
from tidewater.plans import retail


def test_retail_warehouse_build(spark, sf001, tmp_dir):
    mart = retail.run_retail_warehouse(spark, sf001, f"{tmp_dir}/warehouse")
    assert_same_rows([tuple(r) for r in mart.collect()],
                     [tuple(r) for r in retail.order_items_marked(spark, sf001).collect()])
    # Loading the last batch again appends nothing.
    items = spark.read.parquet(f"{sf001}/raw_order_items.parquet")
    last = items.agg(F.max("_loaded_at")).first()[0]
    assert retail.run_incremental_items(spark, items.where(F.col("_loaded_at") == last),
                                        f"{tmp_dir}/warehouse/fct_order_items") == 0
    for view in retail.STAGING:
        assert spark.table(view).count() >= 0


def test_customer_snapshot_runs(spark, sf001, tmp_dir):
    raw = spark.read.parquet(f"{sf001}/raw_customers.parquet")
    runs = sorted(r[0] for r in raw.select("_loaded_at").distinct().collect())
    root = f"{tmp_dir}/history"
    for at in runs:
        retail.run_customer_snapshot(spark, raw.where(F.col("_loaded_at") == at), at, root)
    path = retail.run_customer_snapshot(spark, raw.where(F.col("_loaded_at") == runs[-1]), runs[-1], root)
    hist = spark.read.parquet(path)
    assert_same_rows([tuple(r) for r in hist.collect()],
                     [tuple(r) for r in retail.customer_history(spark, sf001).collect()])
    assert isinstance(runs[0], dt.datetime)


def test_commerce_job_outputs(spark, sf001, tmp_dir):
    from tidewater.plans import commerce
    from tidewater.plans.commerce_jobs import run_commerce_daily_health

    out = f"{tmp_dir}/commerce"
    run_commerce_daily_health(spark, sf001, out)
    mart = run_commerce_daily_health(spark, sf001, out)  # a rerun replaces its own rows
    assert_same_rows([tuple(r) for r in mart.collect()],
                     [tuple(r) for r in commerce.business_health(spark, sf001).collect()])
    exported = spark.read.parquet(f"{out}/analytics_export")
    assert exported.columns == ["TIMESTAMP", "BEHAVIOR_EVENTS", "ORDER_EVENTS", "TOTAL_REVENUE", "LOAD_BATCH"]
    assert exported.count() == exported.select("TIMESTAMP").distinct().count()
    topic = spark.read.parquet(f"{out}/alerts_topic")
    alerts = spark.read.parquet(f"{out}/alerts")
    assert topic.count() == alerts.count()
    back = topic.select(F.col("key").cast("string").alias("k"),
                        F.get_json_object(F.col("value").cast("string"), "$.user_id").alias("u"))
    assert back.where(~F.col("k").eqNullSafe(F.col("u"))).count() == 0
    dead = spark.read.parquet(f"{out}/dead_letters")
    assert dead.count() == commerce.dead_letters(spark, sf001).count()


def test_sports_ingest_and_warehouse(spark, sf001, tmp_dir):
    from tidewater.plans import sports as sports_plans
    from tidewater.plans.sports_jobs import run_sports_ingest, run_sports_warehouse

    # Saved poll responses arrive as files in time order; land each table as several.
    polls = {}
    for table in ("match_feed", "standings_feed"):
        polls[table] = f"{tmp_dir}/{table}"
        feed = spark.read.parquet(f"{sf001}/{table}.parquet")
        stamps = sorted(r[0] for r in feed.select("requested_at").distinct().collect())
        step = max(1, len(stamps) // 4)
        for lo in range(0, len(stamps), step):
            part = feed.where(F.col("requested_at").between(stamps[lo], stamps[min(lo + step, len(stamps)) - 1]))
            part.coalesce(1).write.mode("append").parquet(polls[table])
    landing, ckpt = f"{tmp_dir}/landing", f"{tmp_dir}/_ckpt"
    run_sports_ingest(spark, polls["match_feed"], polls["standings_feed"], landing, ckpt)
    run_sports_ingest(spark, polls["match_feed"], polls["standings_feed"], landing, ckpt)  # restart: no new files
    mart = run_sports_warehouse(spark, landing, f"{tmp_dir}/warehouse", ckpt)
    assert_same_rows([tuple(r) for r in mart.collect()],
                     [tuple(r) for r in sports_plans.league_table(spark, sf001).collect()])
    stg = spark.read.parquet(f"{tmp_dir}/warehouse/stg_matches")
    assert_same_rows([tuple(r) for r in stg.collect()],
                     [tuple(r) for r in sports_plans.stg_matches(spark, sf001).collect()])
    stg_s = spark.read.parquet(f"{tmp_dir}/warehouse/stg_standings")
    assert_same_rows([tuple(r) for r in stg_s.collect()],
                     [tuple(r) for r in sports_plans.stg_standings(spark, sf001).collect()])


def test_document_files_and_csv(spark, tmp_dir):
    from tidewater.sources.files import load_json_documents, read_seed_csv

    # Made-up landed files: one JSON-lines file with a malformed line, one JSON array file.
    import os

    os.makedirs(f"{tmp_dir}/docs")
    with open(f"{tmp_dir}/docs/a.json", "w") as f:
        f.write('{"id": 1}\n{"id": 2\n\n{"id": 3}\n')
    with open(f"{tmp_dir}/docs/b.json", "w") as f:
        f.write('[{"id": 4}, {"id": 5}]')
    ids = sorted(r[0] for r in load_json_documents(spark, f"{tmp_dir}/docs")
                 .select(F.try_variant_get("raw_data", "$.id", "int")).collect())
    assert ids == [1, 3, 4, 5]
    with open(f"{tmp_dir}/seed.csv", "w") as f:
        f.write("order_id,delivery_date\na,2026-03-05\nb,202\n")
    from tidewater.operators.retail import load_seed

    got = {r.order_id: r.delivery_date for r in load_seed(read_seed_csv(spark, f"{tmp_dir}/seed.csv")).collect()}
    assert got == {"a": dt.date(2026, 3, 5), "b": None}


def test_reports_from_decoded_log(spark, sf001, tmp_dir):
    from tidewater.operators import commerce as oc
    from tidewater.operators import exports as oe
    from tidewater.operators import fraud as of
    from tidewater.operators import messages as om
    from tidewater.plans.commerce_jobs import run_decode_log

    decoded = run_decode_log(spark, sf001, f"{tmp_dir}/decoded")
    raw = spark.read.parquet(f"{sf001}/commerce_messages.parquet")
    for report in (oc.analytics_summary, oc.inventory_summary, oc.top_behavior, of.fraud_alerts, om.dead_letters,
                   oe.daily_summary, om.deduplicate_events, om.user_activity_profile, om.late_event_audit):
        assert_same_rows([tuple(r) for r in report(decoded).collect()], [tuple(r) for r in report(raw).collect()])


def test_dashboard_csv_round_trip(spark, sf001, tmp_dir):
    from tidewater.plans import commerce
    from tidewater.plans.commerce_jobs import run_dashboard_exports

    back = run_dashboard_exports(spark, sf001, f"{tmp_dir}/csv")
    assert_same_rows([tuple(r) for r in back["analytics_summary"].collect()],
                     [tuple(r) for r in commerce.analytics_summary(spark, sf001).collect()])
    assert_same_rows([tuple(r) for r in back["inventory_summary"].collect()],
                     [tuple(r) for r in commerce.inventory_summary(spark, sf001).collect()])
    assert back["fraud_alerts"].count() == commerce.fraud_alerts(spark, sf001).count()
    # A missing summary file reads as an empty frame with the declared columns.
    from tidewater.sources.sinks import read_csv

    empty = read_csv(spark, f"{tmp_dir}/csv/absent", "timestamp timestamp, n bigint")
    assert empty.count() == 0 and empty.columns == ["timestamp", "n"]


def test_archive_envelope(spark, tmp_dir):
    import os

    from tidewater.sources.envelope import ENVELOPE_SCHEMA
    from tidewater.sources.landing import archive_envelope

    # Made up for the test: two keyed payloads and one truncated one.
    at = dt.datetime(2026, 3, 2, 23, 59, 59)
    rows = [(b"1", b'{"id": 1}', "Football.Matches", 0, 0, at), (b"2", b'{"code": "X"}', "standings", 0, 1, at),
            (b"3", b'{"id": ', "matches", 0, 2, at)]
    archive_envelope(spark.createDataFrame(rows, ENVELOPE_SCHEMA), f"{tmp_dir}/raw")
    assert os.path.isdir(f"{tmp_dir}/raw/kind=matches/year=2026/month=03/day=02")
    back = spark.read.text(f"{tmp_dir}/raw")
    got = sorted((r.kind, r.value) for r in back.collect())
    assert [(kind, json.loads(text)) for kind, text in got] == [("matches", {"id": 1}), ("standings", {"code": "X"})]
