"""Commerce reports against the plain-Python model, on generated and odd tables."""

import pytest

from commerce_model import (
    alert_events,
    analytics_job,
    analytics_summary,
    business_health,
    daily_summary,
    dead_letter_keys,
    deduplicated_events,
    exports,
    fraud_alerts,
    fraud_report,
    inventory_job,
    inventory_summary,
    late_event_audit,
    load_messages,
    product_funnel,
    top_behavior,
    user_activity_profile,
    window_leaders,
)
from helpers import assert_same_rows
from tidewater.plans import commerce


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    root = f"{data_root}/{request.param}"
    return root, load_messages(root)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_analytics_job(spark, case):
    root, msgs = case
    assert_same_rows(rows(commerce.analytics_report(spark, root)), analytics_job(msgs))


def test_inventory_job(spark, case):
    root, msgs = case
    assert_same_rows(rows(commerce.inventory_report(spark, root)), inventory_job(msgs))


def test_fraud_alerts(spark, case):
    root, msgs = case
    assert_same_rows(rows(commerce.fraud_alerts(spark, root)), fraud_alerts(msgs))


def test_fraud_alerts_with_failed(spark, case):
    root, msgs = case
    assert_same_rows(rows(commerce.fraud_alerts_with_failed(spark, root)), fraud_alerts(msgs, include_failed=True))


def test_dead_letters(spark, case):
    root, msgs = case
    assert_same_rows(rows(commerce.dead_letters(spark, root)), dead_letter_keys(msgs))


def test_valid_plus_dead_equals_input(spark, case):
    root, msgs = case
    health = {r.consumer_group: r for r in commerce.consumer_health(spark, root).collect()}
    topics = {"analytics": {"shop.behavior", "shop.orders"}, "fraud": {"shop.payments", "shop.orders"},
              "inventory": {"shop.orders"}}
    dead = dead_letter_keys(msgs)
    for group, ts in topics.items():
        assert health[group].processed == sum(1 for m in msgs if m["topic"] in ts)
        assert health[group].failed == sum(1 for d in dead if d[0] == group)


def test_top_behavior(spark, case):
    root, msgs = case
    assert_same_rows(rows(commerce.top_behavior(spark, root)), top_behavior(msgs))


def test_analytics_summary(spark, case):
    root, msgs = case
    assert_same_rows(rows(commerce.analytics_summary(spark, root)), analytics_summary(msgs))


def test_deduplicated_events(spark, case):
    root, msgs = case
    assert_same_rows(rows(commerce.deduplicated_events(spark, root)), deduplicated_events(msgs))


def test_alert_key_check(spark, case):
    root, msgs = case
    from collections import Counter

    c = Counter(a["alert_id"] for a in alert_events(msgs))
    assert_same_rows(rows(commerce.duplicate_alert_ids(spark, root)), [(k, n) for k, n in c.items() if n > 1])


def test_breakdowns_add_up(spark, case):
    root, _ = case
    b = commerce.behavior_breakdown(spark, root)
    per = b.groupBy("window_start", "dimension").sum("n").collect()
    totals = {(r.window_start, r.dimension): r["sum(n)"] for r in per}
    for (w, dim), n in totals.items():
        assert n == totals[(w, "total")]


def test_inventory_summary(spark, case):
    root, msgs = case
    assert_same_rows(rows(commerce.inventory_summary(spark, root)), inventory_summary(msgs))


def test_window_leaders(spark, case):
    root, msgs = case
    assert_same_rows(rows(commerce.window_leaders(spark, root)), window_leaders(msgs))


def test_fraud_report(spark, case):
    root, msgs = case
    assert_same_rows(rows(commerce.fraud_report(spark, root)), fraud_report(msgs))


def test_late_event_audit(spark, case):
    root, msgs = case
    assert_same_rows(rows(commerce.late_event_audit(spark, root)), late_event_audit(msgs))


def test_product_funnel(spark, case):
    root, msgs = case
    assert_same_rows(rows(commerce.product_funnel(spark, root)), product_funnel(msgs))


def test_user_activity_profile(spark, case):
    root, msgs = case
    assert_same_rows(rows(commerce.user_activity_profile(spark, root)), user_activity_profile(msgs))


def test_daily_summary_and_mart(spark, case):
    root, msgs = case
    assert_same_rows(rows(commerce.daily_summary(spark, root)), daily_summary(msgs))
    assert_same_rows(rows(commerce.business_health(spark, root)), business_health(msgs))


def test_exports(spark, case):
    root, msgs = case
    analytics, inventory = exports(msgs)
    assert_same_rows(rows(commerce.analytics_export(spark, root)), analytics)
    assert_same_rows(rows(commerce.inventory_export(spark, root)), inventory)
    expected_fraud = [(a[1], a[0], a[2], a[4] or "", a[7]) for a in fraud_alerts(msgs)]
    assert_same_rows(rows(commerce.fraud_export(spark, root)), expected_fraud)
