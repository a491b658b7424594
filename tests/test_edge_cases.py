"""Small hand-built inputs for the rules most likely to go wrong."""

import datetime as dt
import json
import random
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import assert_same_rows
from tidewater.operators import decode as dc
from tidewater.operators import fraud, history, retail, sports
from tidewater.operators.commerce import stock_movement, top_behavior
from tidewater.operators.messages import dead_letters

ENV = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def envelope(spark, rows):
    data = []
    for i, (topic, value) in enumerate(rows):
        raw = value if isinstance(value, (bytes, type(None))) else json.dumps(value).encode()
        data.append((None, raw, topic, 0, i, T0))
    return spark.createDataFrame(data, ENV)


def payment(status, amount, age, pid="P1", method="upi"):
    return {"event_id": pid, "timestamp": "2026-03-02T00:00:01Z", "payment_id": pid, "order_id": "O1",
            "user_id": "U1", "amount": amount, "currency": "INR", "payment_method": method, "status": status,
            "account_age_days": age}


def test_fraud_rules(spark):
    # Made-up payments around the rule thresholds.
    cases = [
        (payment("success", 50000.00, 0, "A"), None),
        (payment("initiated", 50000.01, 6, "B"), ("HIGH", "account age=6 days, amount=Rs.50,000")),
        (payment("success", 200000.00, 7, "C"), None),
        (payment("success", 250000.00, 7, "D"), ("MEDIUM", "amount=Rs.250,000 exceeds threshold")),
        (payment("success", 250000.00, 3, "E"), ("HIGH", "account age=3 days, amount=Rs.250,000")),
        (payment("failed", 900000.00, 1, "F"), None),
        (payment("refunded", 400000.00, 1, "G"), None),
    ]
    log = envelope(spark, [("shop.payments", p) for p, _ in cases])
    got = {r.payment_id: (r.severity, r.detail) for r in fraud.fraud_alerts(log).collect()}
    assert got == {p["payment_id"]: want for p, want in cases if want}
    with_failed = {r.payment_id: (r.severity, r.detail) for r in fraud.fraud_alerts(log, include_failed=True).collect()}
    assert with_failed["F"] == ("LOW", "payment failed via upi")


def test_window_boundaries_and_ties(spark):
    def beh(ts, product):
        return {"event_id": ts, "user_id": "U", "timestamp": ts, "action": "view", "product_id": product,
                "category": "books", "device": "app", "country": "IN"}

    log = envelope(spark, [
        ("shop.behavior", beh("2026-03-02T00:00:09.999999Z", "b")),
        ("shop.behavior", beh("2026-03-02T00:00:09+00:00", "a")),
        ("shop.behavior", beh("2026-03-02T00:00:10", "c")),
    ])
    rows = top_behavior(log).where(F.col("dimension") == "product").orderBy("window_start", "rank").collect()
    assert [(r.window_start.second, r.rank, r.key) for r in rows] == [(0, 1, "a"), (0, 2, "b"), (10, 1, "c")]


def test_fulfilment_rate(spark):
    def order(status, qty, i):
        return {"event_id": str(i), "timestamp": "2026-03-02T00:00:01Z", "order_id": str(i), "user_id": "U",
                "product_id": "P", "category": "books", "quantity": qty, "unit_price": 1.0, "order_total": 1.0,
                "status": status, "warehouse_id": "W"}

    log = envelope(spark, [("shop.orders", order("placed", 2, 1)), ("shop.orders", order("delivered", 3, 2)),
                           ("shop.orders", order("shipped", 4, 3))])
    r = stock_movement(log).first()
    assert (r.units_ordered, r.units_delivered, r.fulfillment_rate) == (2, 3, 150.0)
    only_delivered = envelope(spark, [("shop.orders", order("delivered", 3, 1))])
    assert stock_movement(only_delivered).first().fulfillment_rate is None


def test_dead_letter_reasons(spark):
    # Made up for the test: one valid event and deliberately broken messages.
    good = {"event_id": "e", "user_id": "U", "timestamp": "2026-03-02T00:00:01Z", "action": "view",
            "product_id": "p", "category": "c", "device": "d", "country": "IN"}
    missing = dict(good)
    del missing["country"]
    log = envelope(spark, [
        ("shop.behavior", b"{bad"), ("shop.behavior", b"\xff"), ("shop.behavior", b""),
        ("shop.behavior", None), ("shop.behavior", b"[]"), ("shop.behavior", missing),
        ("shop.behavior", good),
    ])
    got = sorted((r.source_offset, r.error, r.original_message) for r in dead_letters(log).collect())
    assert got == [
        (0, "Deserialization error", "{bad"),
        (1, "Deserialization error", "�"),
        (2, "Deserialization error", "empty"),
        (3, "Processing error", "empty"),
        (4, "Processing error", "[]"),
        (5, "Processing error", json.dumps(missing)),
    ]


def feed(spark, bodies, status=200):
    rows = [(i + 1, "C1", T0 + dt.timedelta(minutes=i), status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "poll_id long, competition_code string, requested_at timestamp, "
                                       "http_status int, body string")


def match(mid, **kw):
    m = {"id": mid, "utcDate": "2026-03-01T15:00:00Z", "status": "FINISHED", "matchday": 1,
         "homeTeam": {"id": 1, "name": "Home"}, "awayTeam": {"id": 2, "name": "Away"},
         "score": {"fullTime": {"home": 1, "away": 0}}}
    for k, v in kw.items():
        if v == "ABSENT":
            m.pop(k, None)
        else:
            m[k] = v
    return m


def test_match_cleaning(spark):
    # Made-up match documents, several deliberately malformed.
    ms = [
        match(1, score={"fullTime": {"home": None, "away": "x"}}),
        match(2, score={"fullTime": {"home": "3", "away": 2.7}}),
        match(3, score={"fullTime": {"home": "2.7", "away": -2.7}}),
        match(4, status="finished"),
        match(5, status=""),
        match(6, status=None),
        match(7, homeTeam="ABSENT"),
        match(8, homeTeam={"id": 1, "name": None}),
        match(9, score="ABSENT"),
        match(10, score=None),
        match(0),
        match(11, homeTeam=None),
    ]
    body = json.dumps({"filters": {"season": "2025"}, "matches": ms})
    got = {r.id: r for r in sports.match_records(feed(spark, [body, "{trunc"])).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 7, 9}
    assert (got[1].home_score, got[1].away_score) == (0, 0)
    assert (got[2].home_score, got[2].away_score) == (3, 2)
    assert (got[3].home_score, got[3].away_score) == (0, -2)
    assert got[4].status == "FINISHED" and got[5].status == "UNKNOWN"
    assert got[7].home_team == "Unknown" and got[7].season_year == 2025
    assert (got[9].home_score, got[9].away_score) == (0, 0)


def test_nested_scores(spark):
    ms = [match(1, score={"fullTime": {"home": 2.5, "away": "3"}}), match(2, score={"fullTime": {"home": "x",
                                                                                                   "away": None}})]
    body = json.dumps({"filters": {"season": "2025"}, "matches": ms + [None]})
    got = {r.match_id: r for r in sports.stg_matches_nested(feed(spark, [body])).collect()}
    assert set(got) == {1, 2}
    assert (got[1].home_score, got[1].away_score, got[1].match_result) == (3, 3, "DRAW")
    assert (got[2].home_score, got[2].away_score, got[2].score_diff, got[2].match_result) == (None, None, None, "DRAW")


def table(names, drop_points=False, **extra):
    rows = []
    for i, n in enumerate(names):
        r = {"position": i + 1, "team": {"id": 10 + i, "name": n}, "playedGames": 3, "won": 1, "draw": 1, "lost": 1,
             "points": 4, "goalsFor": 2, "goalsAgainst": 2, "goalDifference": 0}
        if drop_points and i == 0:
            del r["points"]
        rows.append(r)
    return rows


def test_standings_cleaning_and_changes(spark):
    # Made-up league tables, one with a row missing its points.
    def body(rows, typ="TOTAL", season=True):
        return json.dumps({"standings": [{"type": typ, "table": rows}], "filters": {"season": "2025"} if season else {}})

    a, b = table([" A ", "", "  "]), table(["A", "B", "C"])
    bodies = [body(a, "home"), body(a, "x", season=False), body(b), body(a), body(table(["A"], drop_points=True))]
    # Without filters a table can't be told apart from others, so it is rejected.
    for filters in ({}, {"filters": None}):
        bodies.append(json.dumps({"standings": [{"type": "TOTAL", "table": b}], **filters}))
    snaps = sports.standing_snapshots(feed(spark, bodies))
    got = {r.poll_id: r for r in snaps.collect()}
    assert set(got) == {1, 2, 3, 4}
    assert [t.team_name for t in got[1].table] == ["A", "Unknown Team", ""]
    assert (got[1].type, got[2].type, got[2].season_year) == ("HOME", "TOTAL", 2024)
    kept = sorted(r.poll_id for r in sports.standings_changes(snaps).collect())
    assert kept == [1, 3, 4]


def test_fct_matches_results(spark):
    stg = spark.createDataFrame(
        [(1, 2, 1), (2, 0, 0), (3, 0, 1), (4, None, 1)], "match_id long, home_score int, away_score int")
    got = sorted((r.match_id, r.match_result, r.home_points_earned) for r in sports.fct_matches(stg).collect())
    assert got == [(1, "HOME_WIN", 3), (2, "DRAW", 1), (3, "AWAY_WIN", 0), (4, "DRAW", 0)]


def test_league_labels(spark):
    snap = spark.createDataFrame(
        [(1, "C1", 2025, "TOTAL", [(p, p, f"T{p}", 1, 1, 0, 0, 3, 1, 0, 1) for p in (1, 4, 5, 17, 18, 20)], T0)],
        "poll_id long, competition_code string, season_year int, type string, table " + sports.TABLE_TYPE
        + ", ingestion_timestamp timestamp")
    got = {r.position: r.league_status for r in sports.mart_league_standings(snap).collect()}
    assert got == {1: "League Leader", 4: "Champions League Spot", 5: "Mid-Table", 17: "Mid-Table",
                   18: "Relegation Zone", 20: "Relegation Zone"}
    q = {r.position: r.qualification_status for r in sports.league_qualification(snap).collect()}
    assert q == {1: "League Leader", 4: "Champions League Spot", 5: "Europa League Spot", 17: "Relegation Zone",
                 18: "Relegation Zone", 20: "Relegation Zone"}


def test_title_status_and_seed(spark):
    o = spark.createDataFrame([(" delivered ",), ("DELIVERED",), ("delivered",)], "s string")
    assert {r[0] for r in o.select(retail.title_status(F.col("s"))).collect()} == {"Delivered"}
    seed = spark.createDataFrame([("a", "2026-03-05"), ("b", "202"), ("c", "2026-02-30"), ("d", None),
                                  ("e", " 2026-03-06 ")], "order_id string, delivery_date string")
    got = {r.order_id: r.delivery_date for r in retail.load_seed(seed).collect()}
    assert got == {"a": dt.date(2026, 3, 5), "b": None, "c": None, "d": None, "e": dt.date(2026, 3, 6)}


ITEMS = "order_id string, order_item_id int, product_id string, seller_id string, price decimal(18,2)"


def test_incremental_append(spark):
    first = spark.createDataFrame([("o1", 1, "p", "s", Decimal("1.00")), (None, None, "p", "s", Decimal("2.00"))],
                                  ITEMS)
    second = spark.createDataFrame(
        [("o1", 1, "p", "s", Decimal("9.99")), ("o2", 1, "p", "s", Decimal("3.00")),
         ("o2", 1, "p", "s", Decimal("3.00")), (None, None, "p", "s", Decimal("5.00"))], ITEMS)
    new = history.append_new_keys(second, first, ["order_id", "order_item_id"])
    assert sorted(r.order_id for r in new.collect()) == ["o2", "o2"]
    target = first.unionByName(new)
    assert history.append_new_keys(second, target, ["order_id", "order_item_id"]).count() == 0
    try:
        history.append_new_keys(second.drop("price"), target, ["order_id", "order_item_id"])
        raise AssertionError("changed columns were accepted")
    except ValueError:
        pass


def test_type2_history(spark):
    days = [dt.datetime(2026, 3, d, 2) for d in range(1, 6)]
    cities = {1: "X", 2: "X", 3: "Y", 5: "Y"}
    rows = [("c1", "u1", cities[d.day], d) for d in days if d.day in cities]
    rows += [("c2", "u2", "Z", d) for d in days]
    ext = spark.createDataFrame(rows, "customer_id string, customer_unique_id string, customer_city string, "
                                      "_loaded_at timestamp")
    keys, check = ["customer_id", "customer_unique_id"], ["customer_city"]
    replay = history.scd2_replay(ext, "_loaded_at", keys, check)
    got = sorted((r.customer_id, r.customer_city, r.valid_from.day, r.valid_to.day if r.valid_to else None)
                 for r in replay.collect())
    assert got == [("c1", "X", 1, 3), ("c1", "Y", 3, 4), ("c1", "Y", 5, None), ("c2", "Z", 1, None)]
    hist = None
    for d in days:
        snap = ext.where(F.col("_loaded_at") == d).drop("_loaded_at")
        # Each run's history is stored before the next run, as the scheduled job does.
        hist = history.scd2_step(hist, snap, F.lit(d).cast("timestamp"), keys, check).checkpoint()
        rerun = history.scd2_step(hist, snap, F.lit(d).cast("timestamp"), keys, check)
        assert_same_rows([tuple(r) for r in rerun.collect()], [tuple(r) for r in hist.collect()])
    assert_same_rows([tuple(r) for r in hist.collect()], [tuple(r) for r in replay.collect()])
    open_versions = replay.where(F.col("valid_to").isNull()).groupBy(*keys).count()
    assert open_versions.where("count > 1").count() == 0


def test_decode_states(spark):
    log = envelope(spark, [("shop.behavior", b'  {"timestamp": "2026-03-02T00:00:00Z"}'), ("shop.behavior", b"null")])
    got = sorted((r.offset, r.state) for r in dc.decode_messages(log).collect())
    assert got == [(0, "object"), (1, "not_object")]


def test_changes_are_found_across_segments(spark):
    rng = random.Random(5)
    rows = [(k, t, rng.choice("AAB") if rng.random() > 0.1 else None) for k in "xyz" for t in range(60)] + [("one", 3, None), (None, 1, "A"), (None, 2, "A")]
    records = spark.createDataFrame(rows, "k string, t int, v string")
    expected = sorted(sports.changes_only(records, "k", ["v"], ["t"]).collect(), key=str)
    for width in (1, 2, 7, 100):
        got = sports.changes_by_segment(records, "k", ["v"], ["t"], F.floor(F.col("t") / width))
        assert sorted(got.collect(), key=str) == expected
