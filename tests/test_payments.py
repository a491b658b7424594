"""Payments matched with placements by two streams, compared with plain Python."""

import datetime as dt

import commerce_model as cm
import pytest
from helpers import assert_same_rows

from tidewater.plans.streams import matched_payments
from tidewater.sources.envelope import land_envelope
from tidewater.streaming.payments import run_payment_matching

HOUR = dt.timedelta(hours=1)


def plain_matches(root):
    firsts = {}
    for m in sorted(cm.load_messages(root), key=lambda m: (m["arrival"], m["partition"], m["offset"])):
        if m["state"] == "object" and m["doc"].get("event_id") is not None:
            firsts.setdefault((m["topic"], m["doc"]["event_id"]), m)
    timely = [m for m in firsts.values() if m["event_time"] and dt.timedelta(0) <= m["arrival"] - m["event_time"] <= 12 * HOUR]
    placed = {}
    for m in timely:
        if m["topic"] == "shop.orders" and cm.present(m["doc"], ("order_id", "status", "order_total")) and m["doc"]["status"] == "placed":
            placed.setdefault(m["doc"]["order_id"], []).append((m["event_time"], m["doc"]["event_id"], cm.money(m["doc"]["order_total"])))
    for m in timely:
        d, at = m["doc"], m["event_time"]
        if m["topic"] == "shop.payments" and cm.present(d, ("payment_id", "order_id", "status", "amount")):
            found = max((p for p in placed.get(d["order_id"], []) if at - 24 * HOUR <= p[0] <= at), default=(None, None, None))
            yield d["event_id"], d["payment_id"], d["order_id"], d["status"], cm.money(d["amount"]), at, found[0], found[2]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_every_payment_once(spark, data_root, tables):
    expected = list(plain_matches(f"{data_root}/{tables}"))
    assert sum(r[6] is None for r in expected) > 10 and sum(r[6] is not None for r in expected) > 10
    assert_same_rows(matched_payments(spark, f"{data_root}/{tables}", slice_hours=19).collect(), expected)


def test_settled_events_are_forgotten(spark, sf001, tmp_dir):
    """What is handed on is the last 12 hours of events and 36 hours of placements; a rerun repeats nothing."""
    land_envelope(spark.read.parquet(f"{sf001}/commerce_messages.parquet"), f"{tmp_dir}/landed")
    run = (spark, f"{tmp_dir}/landed", f"{tmp_dir}/matches", f"{tmp_dir}/ckpt")
    matches = run_payment_matching(*run)
    assert matches.columns == ["event_id", "payment_id", "order_id", "payment_status", "amount", "paid_at", "placed_at", "order_total"]
    decided = matches.collect()
    kept = spark.read.parquet(f"{tmp_dir}/ckpt_carried/0").collect()
    clock = max(r.arrival for r in kept)
    assert all(r.event_time >= clock - (36 if r.topic == "shop.orders" and r.status == "placed" else 12) * HOUR for r in kept)
    assert decided and all(r.paid_at < clock - 12 * HOUR for r in decided)
    assert_same_rows(run_payment_matching(*run).collect(), decided)
