"""Retail models that SQL states awkwardly, against plain-Python versions."""

import hashlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import sports_model as sm
from helpers import assert_same_rows
from tidewater.plans import retail, sports


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def rows(df):
    return [tuple(r) for r in df.collect()]


def history_by_runs(root):
    """Replay extracts one run at a time, exactly as the scheduled job would."""
    raw = pq.read_table(f"{root}/raw_customers.parquet").to_pylist()
    runs = defaultdict(dict)
    for r in raw:
        key = (r["customer_id"], r["customer_unique_id"])
        at = r["_loaded_at"].replace(tzinfo=None)
        cities = runs[at].setdefault(key, set())
        cities.add(r["customer_city"])
    versions, open_ = [], {}
    for at in sorted(runs):
        snap = {k: min(c) for k, c in runs[at].items()}
        for k in list(open_):
            v = open_[k]
            if k not in snap or snap[k] != v["city"]:
                v["to"] = at
                del open_[k]
        for k, city in snap.items():
            if k not in open_:
                v = {"key": k, "city": city, "from": at, "to": None}
                versions.append(v)
                open_[k] = v
    out = []
    for v in versions:
        stamp = v["from"].strftime("%Y-%m-%d %H:%M:%S")
        rk = hashlib.md5(f"{v['key'][0]}-{v['key'][1]}-{stamp}".encode()).hexdigest()
        out.append((rk, v["key"][0], v["key"][1], v["city"], v["from"], v["to"]))
    return out


def test_customer_history(spark, root):
    assert_same_rows(rows(retail.customer_history(spark, root)), history_by_runs(root))


def title(s):
    return " ".join(w[:1].upper() + w[1:].lower() if w else w for w in s.strip(" ").split(" "))


def test_dim_orders(spark, root):
    raw = pq.read_table(f"{root}/raw_orders.parquet").to_pylist()
    expected = [(r["customer_id"], r["order_approved_at"], r["order_delivered_customer_date"],
                 r["order_estimated_delivery_date"], r["order_id"], r["order_purchase_timestamp"],
                 title(r["order_status"])) for r in raw]
    assert_same_rows(rows(retail.dim_orders(spark, root)), expected)


def test_league_qualification(spark, root):
    snaps = sm.standing_snapshots(root)
    best = {}
    for s in snaps:
        k = (s[1], s[2])
        if k not in best or (s[5], s[0]) > (best[k][5], best[k][0]):
            best[k] = s
    expected = []
    for s in best.values():
        size = max((row[0] for row in s[4]), default=0)
        for row in s[4]:
            pos = row[0]
            status = ("League Leader" if pos == 1 else "Champions League Spot" if pos <= 4 else
                      "Europa League Spot" if pos == 5 else "Relegation Zone" if pos >= size - 3 else "Mid-Table")
            expected.append((row[2], s[1], s[2], row[7], pos, row[3], row[4], row[5], row[6], row[8], row[9],
                             row[8] - row[9], status))
    got = [tuple(r)[:-1] for r in sports.league_qualification(spark, root).collect()]
    assert_same_rows(got, expected)


def test_games_add_up(spark, root):
    snaps = sm.standings_changes(sm.standing_snapshots(root))
    expected = [(s[1], s[5], row[1], row[3], row[4], row[5], row[6]) for s in snaps for row in s[4]
                if row[4] + row[5] + row[6] != row[3]]
    assert_same_rows(rows(sports.check_games_add_up(spark, root)), expected)
