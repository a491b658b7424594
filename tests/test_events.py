"""Sessions, affinity, ledger and bursts, and the streams over the log, compared with
plain-Python versions."""

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

import commerce_model as cm
from helpers import assert_same_rows
from tidewater.operators import events
from tidewater.plans import commerce, streams
from tidewater.sources.envelope import ENVELOPE_SCHEMA, land_envelope
from tidewater.sources.landing import archive_stream, read_archive
from tidewater.sources.envelope import read_topic_stream
from tidewater.streaming.replays import run_without_replays

HOUR = dt.timedelta(hours=1)


def arrival_order(m):
    return m["arrival"], m["partition"], m["offset"]


def with_id(msgs):
    return [m for m in msgs if m["state"] == "object" and m["doc"].get("event_id") is not None]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    root = f"{data_root}/{request.param}"
    msgs = cm.load_messages(root)
    firsts = {}
    for m in sorted(with_id(msgs), key=arrival_order):
        firsts.setdefault((m["topic"], m["doc"]["event_id"]), m)
    return root, msgs, [m for m in firsts.values() if m["event_time"]]


def sessions_of(firsts):
    out = defaultdict(list)
    for m in firsts:
        if m["topic"] == "shop.behavior" and cm.present(m["doc"], ("session_id", "user_id", "action", "product_id")):
            out[m["doc"]["session_id"]].append(m)
    return out


def test_session_summary(spark, case):
    root, _, firsts = case
    expected = []
    for session, ms in sessions_of(firsts).items():
        times = [m["event_time"] for m in ms]
        expected.append((session, min(times), max(times), (max(times) - min(times)).total_seconds(), len(ms),
                         len({m["doc"]["product_id"] for m in ms}), len({m["doc"]["user_id"] for m in ms}),
                         sum(m["doc"]["action"] == "add_to_cart" for m in ms)))
    assert_same_rows(commerce.session_summary(spark, root).collect(), expected)


def test_products_seen_together(spark, case):
    root, _, firsts = case
    baskets = [{m["doc"]["product_id"] for m in ms} for ms in sessions_of(firsts).values()]
    alone = Counter(p for b in baskets for p in b)
    pairs = Counter(pair for b in baskets for pair in combinations(sorted(b), 2))
    expected = [(a, b, n, n * len(baskets) / (alone[a] * alone[b])) for (a, b), n in pairs.items()]
    assert_same_rows(commerce.products_seen_together(spark, root).collect(), expected)


def test_order_ledger(spark, case):
    root, _, firsts = case
    orders, payments = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for m in firsts:
        d, key = m["doc"], (m["event_time"], m["doc"]["event_id"])
        if m["topic"] == "shop.orders" and cm.present(d, ("order_id", "status", "order_total")):
            orders[d["order_id"]].append((key, d["status"], cm.money(d["order_total"])))
        if m["topic"] == "shop.payments" and cm.present(d, ("payment_id", "order_id", "status", "amount")):
            payments[d["order_id"]][d["payment_id"]].append((key, d["status"], cm.money(d["amount"])))
    expected = []
    for order in orders.keys() | payments.keys():
        last = max(orders[order], default=(None, None, None))
        first = {s: min((k[0] for k, status, _ in orders[order] if status == s), default=None) for s in ("placed", "delivered")}
        latest = [max(p) for p in payments[order].values()]
        paid = sum((amount for _, status, amount in latest if status == "success"), Decimal(0))
        expected.append((order, last[1], last[2], first["placed"], first["delivered"], len(latest), paid,
                         None if last[2] is None else last[2] - paid))
    assert_same_rows(commerce.order_ledger(spark, root).collect(), expected)


def bursts(times_by_user):
    out = []
    for user, times in times_by_user.items():
        spans = [(sum(t <= o < t + dt.timedelta(seconds=10) for o in times), t) for t in times]
        most = max(n for n, _ in spans)
        out.append((user, len(times), most, min(t for n, t in spans if n == most), most >= 5))
    return out


def test_card_testing_bursts(spark, case):
    root, _, firsts = case
    failed = defaultdict(list)
    for m in firsts:
        if m["topic"] == "shop.payments" and m["doc"].get("status") == "failed" and m["doc"].get("user_id") is not None:
            failed[m["doc"]["user_id"]].append(m["event_time"])
    assert_same_rows(commerce.card_testing_bursts(spark, root).collect(), bursts(failed))


def envelope(spark, rows):
    """Messages from (value, topic, partition, offset, timestamp)."""
    return spark.createDataFrame([(None, bytearray(v.encode()), *rest) for v, *rest in rows], ENVELOPE_SCHEMA)


def test_bursts_cross_slots_and_exclude_their_end(spark):
    # Made-up failed payments: five within 10 seconds across a slot border, one exactly at the end.
    start = dt.datetime(2026, 1, 1, 0, 0, 7)
    times = [start + dt.timedelta(seconds=s) for s in (0, 2, 4, 4, 9, 10, 40)]
    rows = [(json.dumps({"event_id": str(i), "timestamp": t.isoformat(), "user_id": "u", "status": "failed"}),
             "shop.payments", 0, i, t) for i, t in enumerate(times)]
    got = events.card_testing_bursts(envelope(spark, rows)).collect()
    assert_same_rows(got, bursts({"u": times}))
    assert got[0].max_in_10s == 5 and got[0].card_testing


def emitted(msgs):
    last, out = {}, []
    for m in sorted(with_id(msgs), key=arrival_order):
        key = m["topic"], m["doc"]["event_id"]
        if key not in last or m["arrival"] > last[key] + HOUR:
            last[key] = m["arrival"]
            out.append((m["topic"], m["partition"], m["offset"], m["doc"]["event_id"], m["arrival"]))
    return out


def test_messages_without_replays(spark, case):
    root, msgs, _ = case
    assert_same_rows(streams.messages_without_replays(spark, root).collect(), emitted(msgs))


def test_replays_across_restarts(spark, tmp_dir):
    # Made-up replays of one event: within the hour, exactly an hour later, and later still.
    base = dt.datetime(2026, 1, 1)
    minutes = [0, 30, 60, 61, 100, 121, 122, 300]
    rows = [('{"event_id": "e"}', "shop.orders", 0, i, base + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    for cuts in ((8,), (1, 2, 3, 4, 5, 6, 7, 8), (2, 5, 8)):
        run, done = f"{tmp_dir}/{len(cuts)}", 0
        for cut in cuts:
            land_envelope(envelope(spark, rows[done:cut]), f"{run}/landed")
            done = cut
            got = run_without_replays(spark, f"{run}/landed", f"{run}/table", f"{run}/checkpoint")
        again = run_without_replays(spark, f"{run}/landed", f"{run}/table", f"{run}/checkpoint")
        for result in (got, again):
            assert sorted(r.offset for r in result.collect()) == [0, 3, 6, 7]


def test_archive_resumes_and_keeps_text(spark, tmp_dir):
    # Made-up messages: line breaks between tokens, a repeated key, plain values and broken ones.
    day = dt.datetime(2026, 3, 9, 23, 59)
    good = ['{"event_id": "a",\r\n "x": "é\\n \\u2028 \'"}', '{"event_id": 7, "n": 1.10}', "[1, 2]", '"text"',
            '{"k": 1, "k": 2}']
    bad = ["", "{'a': 1}", '{"a": 1} x', '{"a": "x\ny"}']
    rows = [(v, "t.one", 0, i, day) for i, v in enumerate(good + bad)]

    def archive():
        archive_stream(read_topic_stream(spark, f"{tmp_dir}/landed"), f"{tmp_dir}/archive", f"{tmp_dir}/checkpoint")
        return read_archive(spark, f"{tmp_dir}/archive").collect()

    land_envelope(envelope(spark, rows[:2]), f"{tmp_dir}/landed")
    assert len(archive()) == 2
    land_envelope(envelope(spark, rows[2:]), f"{tmp_dir}/landed")
    archive()
    got = archive()
    assert sorted(json.dumps(json.loads(r.payload)) for r in got) == sorted(json.dumps(json.loads(v)) for v in good)
    assert {(r.topic, r.year, r.month, r.day) for r in got} == {("t.one", "2026", "03", "09")}
    assert Counter(r.event_id for r in got) == {"a": 1, "7": 1, None: 3}


def test_archived_messages(spark, case):
    root, msgs, _ = case
    readable = []
    for m in msgs:
        if m["state"] in ("object", "not_object"):
            readable.append((m["topic"], *m["arrival"].strftime("%Y %m %d").split(), m["doc"].get("event_id")))
    got = [tuple(r)[:5] for r in streams.archived_messages(spark, root).collect()]
    assert_same_rows(got, readable)


def test_published_alerts(spark, case):
    root, *_ = case
    got = [tuple(r) for r in streams.published_alerts(spark, root).collect()]
    assert_same_rows([r[1:] for r in got], commerce.fraud_alerts(spark, root).collect())
    assert all(r[0] == r[5] for r in got)
