"""The platform stream: control totals, and what happens when it stops between outputs."""

from collections import Counter

import pytest
from helpers import assert_same_rows
from pyspark.sql import functions as F

from tidewater.plans import commerce, streams
from tidewater.plans.commerce_jobs import daily_restatements
from tidewater.plans.streams import CONTROLS, arrival_slices, platform_totals
from tidewater.sources.envelope import land_envelope, read_topic_stream
from tidewater.sources.tables import read_table
from tidewater.streaming import platform

REPORTS = {
    "commerce_analytics_job": commerce.analytics_report, "commerce_fraud_job": commerce.fraud_alerts, "commerce_inventory_job": commerce.inventory_report,
    "commerce_export_job": commerce.analytics_export, "dead_letters": commerce.dead_letters, "message_archive_job": streams.archived_messages,
}


def rows(df):
    """Rows as a multiset, whatever the order of columns."""
    return Counter(map(tuple, df.select(*sorted(df.columns)).collect()))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_outputs_equal_the_batch_reports(spark, data_root, tables):
    root, expected = f"{data_root}/{tables}", []
    for name, report in REPORTS.items():
        at, amount = CONTROLS[name]
        df = report(spark, root)
        day = F.to_date(at) if at else F.to_date(F.concat_ws("-", "year", "month", "day"))
        expected += [(name, *r) for r in df.groupBy(day).agg(F.count(F.lit(1)), (F.sum(amount) if amount else F.lit(None)).cast("decimal(18,2)")).collect()]
    assert_same_rows(platform_totals(spark, root).collect(), expected)


def test_stop_between_two_outputs(spark, odd_root, tmp_dir, monkeypatch):
    """The fourth output of the second batch fails once; nothing is lost or done twice."""
    made, store_once = Counter(), platform.store_once

    def failing(session, path, make, *more, **named):
        def counted():
            made[path] += 1
            if path.endswith("commerce_export_job/batch=1") and made[path] == 1:
                raise RuntimeError("stopped for the test")
            return make()

        store_once(session, path, counted, *more, **named)

    monkeypatch.setattr(platform, "store_once", failing)
    run = lambda: platform.run_platform(read_topic_stream(spark, f"{tmp_dir}/landed"), f"{tmp_dir}/out", f"{tmp_dir}/checkpoint")
    first, second = list(arrival_slices(read_table(spark, odd_root, "commerce_messages"), 25))[:2]
    land_envelope(first, f"{tmp_dir}/landed")
    run()
    land_envelope(second, f"{tmp_dir}/landed")
    with pytest.raises(Exception, match="stopped for the test"):
        run()
    tables = run()
    assert {count for path, count in made.items() if "export_job/batch=1" not in path} == {1}
    for name, report in REPORTS.items():
        assert rows(tables[name]) == rows(report(spark, odd_root)), name
    before = dict(made)
    again = run()
    assert made == before and rows(again["commerce_fraud_job"]) == rows(tables["commerce_fraud_job"])


def test_streamed_order_ledger(spark, sf001, tmp_dir):
    """However the log is cut, the ledger is that of the whole log."""
    for part in arrival_slices(read_table(spark, sf001, "commerce_messages"), 13):
        land_envelope(part, f"{tmp_dir}/landed")
        tables = platform.run_platform(read_topic_stream(spark, f"{tmp_dir}/landed"), f"{tmp_dir}/out", f"{tmp_dir}/checkpoint", platform.LEDGER)
    assert rows(tables["order_ledger"]) == rows(commerce.order_ledger(spark, sf001))


def test_empty_log(spark, tmp_dir):
    spark.createDataFrame([], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp").write.parquet(f"{tmp_dir}/commerce_messages.parquet")
    assert platform_totals(spark, tmp_dir).count() == streams.matched_payments(spark, tmp_dir).count() == daily_restatements(spark, tmp_dir).count() == 0
