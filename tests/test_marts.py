"""Distance, cohort and season reports, CSV loads and the data test run."""

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import median

import pyarrow.parquet as pq
import pytest

import sports_model as sm
from helpers import assert_same_rows
from tidewater.plans import loads, retail, sports
from tidewater.sources.files import export_csv, load_csv


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def km_between(a, b):
    (lat1, lng1), (lat2, lng2) = [[math.radians(x) for x in p] for p in (a, b)]
    angle = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(lat2) * math.cos(lng2 - lng1)
    return 6371 * math.acos(max(-1.0, min(1.0, angle)))


def test_freight_by_distance(spark, root):
    readings = defaultdict(set)
    for r in table(root, "raw_geolocation"):
        lat, lng = r["geolocation_lat"], r["geolocation_lng"]
        if lat is not None and lng is not None and abs(lat) <= 90 and abs(lng) <= 180:
            readings[r["geolocation_zip_code_prefix"]].add(tuple(r.values()))
    places = {z: (median(r[1] for r in rs), median(r[2] for r in rs)) for z, rs in readings.items()}
    home = {}
    for r in sorted(table(root, "raw_customers"), key=lambda r: r["_loaded_at"]):
        if r["customer_zip_code_prefix"] is not None:
            home[r["customer_id"]] = places.get(r["customer_zip_code_prefix"])
    sellers = {r["seller_id"]: places.get(r["seller_zip_code_prefix"]) for r in table(root, "raw_sellers")}
    orders = {r["order_id"]: r for r in table(root, "raw_orders")}
    items = table(root, "raw_order_items")
    first = {}
    for r in items:
        key = r["order_id"], r["order_item_id"]
        first[key] = min(first.get(key, r["_loaded_at"]), r["_loaded_at"])
    bands = defaultdict(list)
    for r in items:
        if r["_loaded_at"] != first[r["order_id"], r["order_item_id"]]:
            continue
        order = orders.get(r["order_id"], {})
        a, b = sellers.get(r["seller_id"]), home.get(order.get("customer_id"))
        band = None if a is None or b is None else int(km_between(a, b) // 100 * 100)
        sent, got = order.get("order_purchase_timestamp"), order.get("order_delivered_customer_date")
        days = None if got is None or got < sent else (got - sent).total_seconds() / 86400
        bands[band].append((float(r["freight_value"]), days))
    expected = []
    for band, rows in bands.items():
        days = [d for _, d in rows if d is not None]
        expected.append((band, len(rows), sum(f for f, _ in rows) / len(rows), sum(days) / len(days) if days else None))
    assert_same_rows(retail.freight_by_distance(spark, root).collect(), expected)


def test_customer_cohort_retention(spark, root):
    person = {r["customer_id"]: r["customer_unique_id"] for r in table(root, "raw_customers")}
    months = defaultdict(set)
    for r in table(root, "raw_orders"):
        if r["customer_id"] in person:
            t = r["order_purchase_timestamp"]
            months[person[r["customer_id"]]].add(t.year * 12 + t.month - 1)
    size = Counter(min(ms) for ms in months.values())
    buyers = Counter((min(ms), m - min(ms)) for ms in months.values() for m in ms)
    expected = [(dt.date(c // 12, c % 12 + 1, 1), since, size[c], n, n / size[c]) for (c, since), n in buyers.items()]
    assert_same_rows(retail.customer_cohort_retention(spark, root).collect(), expected)


def test_season_overview(spark, root):
    latest = {}
    for r in sorted(sports.normalize_matches(spark, root).collect(), key=lambda r: (r.ingestion_timestamp, r.poll_id)):
        latest[r.id] = r

    def expected(keep):
        seasons = defaultdict(list)
        for r in filter(keep, latest.values()):
            seasons[r.competition_code, r.season_year].append((r.home_score, r.away_score))
        return [(*k, len(s), sum(map(sum, s)), sum(map(sum, s)) / len(s), sum(h > a for h, a in s),
                 sum(h == a for h, a in s), sum(h < a for h, a in s)) for k, s in seasons.items()]

    assert_same_rows(sports.season_overview(spark, root).collect(), expected(lambda r: r.status == "FINISHED"))
    one = next(iter(latest.values()))
    assert_same_rows(
        sports.season_overview(spark, root, [one.competition_code], one.season_year, "").collect(),
        expected(lambda r: (r.competition_code, r.season_year) == (one.competition_code, one.season_year)))


def profile(rows, names, text):
    out = []
    for name in names:
        values = [r[name] for r in rows]
        there = [v for v in values if v is not None]
        out.append((name, len(values), len(values) - len(there), len(set(there)),
                    sum(map(len, there)) if name in text else None))
    return out


def test_csv_load_profile(spark, root):
    expected = []
    for name in loads.CSV_TABLES:
        schema = pq.read_schema(f"{root}/{name}.parquet")
        text = {f.name for f in schema if str(f.type) in ("string", "large_string")}
        expected += [(name, *row) for row in profile(table(root, name), schema.names, text)]
    assert_same_rows(loads.csv_load_profile(spark, root).collect(), expected)


def test_csv_files_are_exact_copies(spark, tmp_dir):
    # Made-up texts that CSV files tend to spoil.
    texts = [None, "", " ", " a ", '"', '""', 'a "b" c', 'ends with "', "a,b", "\\", "\\n", 'x\\"y', "line\nbreak", "\n", "a\r\nb",
             "\r", "a\rb", "é 🙂", "007", "null", "#", "\t", "'", "a\\", '\\"', '",', " ", "NaN", " ", "﻿"]
    time = dt.datetime(2026, 1, 2, 3, 4, 5, 678901)
    schema = "a string, n int, money decimal(18,2), at timestamp, x double, b string"
    rows = [(t, i, Decimal("0.10") * i, time + dt.timedelta(microseconds=i), i / 3, t) for i, t in enumerate(texts)]
    rows += [(None,) * 6, (None,) * 6, rows[5]]
    export_csv(spark.createDataFrame(rows, schema), f"{tmp_dir}/csv")
    got = [tuple(r) for r in load_csv(spark, f"{tmp_dir}/csv", schema).collect()]
    assert Counter(got) == Counter(rows)
