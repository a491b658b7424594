"""Sketch accuracy and dashboard reports, checked against exact values computed in
plain Python from the model's summaries and alerts."""

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

import commerce_model as cm
from helpers import assert_same_rows
from tidewater.plans import commerce


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    root = f"{data_root}/{request.param}"
    msgs = cm.load_messages(root)
    return root, msgs, cm.analytics_summary(msgs), cm.inventory_summary(msgs), cm.fraud_alerts(msgs)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_approx_distinct_users(spark, case):
    root, msgs, *_ = case
    exact = defaultdict(set)
    for m in msgs:
        if cm.valid_behavior(m) and m["doc"].get("user_id") is not None:
            exact[m["event_time"].replace(minute=0, second=0, microsecond=0)].add(m["doc"]["user_id"])
    got = {r.hour: r.users for r in commerce.approx_distinct_users_hourly(spark, root).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[h] - len(u)) / max(len(u), 1) for h, u in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles(spark, case):
    root, msgs, *_ = case
    values = defaultdict(list)
    for m in msgs:
        if cm.valid_analytics_order(m):
            values[m["doc"]["status"]].append(float(cm.money(m["doc"]["order_total"])))
    got = {r.status: r for r in commerce.approx_order_value_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for status, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[status].n == n
        for q, v in ((0.5, got[status].p50), (0.9, got[status].p90), (0.99, got[status].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters(spark, case):
    root, msgs, *_ = case
    c = Counter(m["doc"]["product_id"] for m in msgs if cm.valid_behavior(m))
    n = sum(c.values())
    got = {r.product_id: r.approx_events for r in commerce.heavy_hitter_products(spark, root).collect()}
    assert {p for p, k in c.items() if k >= 0.01 * n} <= set(got)
    assert all(c[p] >= 0.009 * n and abs(got[p] - c[p]) <= 0.001 * n for p in got)


def test_summary_reports(spark, case):
    root, msgs, a_sum, i_sum, alerts = case
    freq = Counter(r[3] for r in a_sum)
    top = sorted(freq.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert rows(commerce.top_product_frequency(spark, root)) == top
    wfreq = Counter(r[6] for r in i_sum)
    assert rows(commerce.busiest_warehouse_frequency(spark, root)) == sorted(
        wfreq.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    placed, delivered, cancelled = (sum(r[i] for r in a_sum) for i in (8, 9, 10))
    total = placed + delivered + cancelled
    assert_same_rows(rows(commerce.order_status_share(spark, root)),
                     [(s, n, n / total if total else None) for s, n in
                      (("placed", placed), ("delivered", delivered), ("cancelled", cancelled))])
    assert_same_rows(rows(commerce.inventory_totals(spark, root)),
                     [tuple(sum(r[i] for r in i_sum) for i in (2, 3, 4))])
    assert_same_rows(rows(commerce.alerts_by_severity(spark, root)), list(Counter(a[3] for a in alerts).items()))
    kpi = (sum(r[1] for r in a_sum), sum((r[7] for r in a_sum), Decimal(0)), sum(r[5] for r in a_sum), len(alerts),
           sum(a[3] == "HIGH" for a in alerts), sum(r[5] for r in i_sum) / len(i_sum) if i_sum else None)
    assert_same_rows(rows(commerce.dashboard_kpis(spark, root)), [kpi])
    series = [(r[0], "total_revenue", float(r[7])) for r in a_sum] + [
        (r[0], "behavior_events", float(r[1])) for r in a_sum] + [
        (r[0], "avg_order_value", r[6]) for r in a_sum] + [(r[0], "fulfillment_rate", r[5]) for r in i_sum]
    assert_same_rows(rows(commerce.metric_series(spark, root)), series)


def test_filled_summary(spark, case):
    root, msgs, a_sum, *_ = case
    got = rows(commerce.filled_analytics_summary(spark, root))
    active = {r[0]: r for r in a_sum}
    lo, hi = min(active), max(active)
    n = int((hi - lo) / dt.timedelta(seconds=10)) + 1
    assert len(got) == n
    for r in got:
        if r[0] in active:
            assert tuple(r) == tuple(active[r[0]]) or cm_equal(r, active[r[0]])
        else:
            assert r[1:] == (0, "none", "none", "none", 0, 0.0, Decimal("0.00"), 0, 0, 0)


def cm_equal(a, b):
    from helpers import norm

    return tuple(norm(x) for x in a) == tuple(norm(x) for x in b)


def test_alert_views(spark, case):
    root, msgs, a_sum, i_sum, alerts = case
    ordered = sorted(alerts, key=lambda a: (-a[1].timestamp(), a[0]))
    assert [r.alert_id for r in commerce.latest_alerts(spark, root).collect()] == [a[0] for a in ordered[:100]]
    marks = {"HIGH": "🔴", "MEDIUM": "🟠", "LOW": "🟡"}

    def words(x):
        return "{:,}".format(int(Decimal(x).quantize(Decimal(1), rounding=ROUND_HALF_EVEN)))

    feed = [(a[0], a[1], a[1].strftime("%H:%M:%S"), f"{marks.get(a[3], '⚪')} {a[3]}", a[2], a[4],
             "Rs." + words(a[7])) for a in ordered]
    got = rows(commerce.alert_feed(spark, root))
    assert_same_rows(got, feed)
    by_window = defaultdict(list)
    for a in alerts:
        by_window[cm.window_start(a[1])].append(a)
    recent = []
    for w, lst in by_window.items():
        lst.sort(key=lambda a: (-a[1].timestamp(), a[0]))
        recent += [(w, i + 1, a[0], a[1], a[3], a[2], a[7]) for i, a in enumerate(lst[:3])]
    assert_same_rows(rows(commerce.recent_alerts(spark, root)), recent)
