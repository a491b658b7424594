"""Daily figures after every hour of arrival, compared with a full recalculation."""

import datetime as dt

import commerce_model as cm
import pytest
from helpers import assert_same_rows

from tidewater.plans.commerce import daily_summary
from tidewater.plans.commerce_jobs import daily_restatements, run_daily_restatement
from tidewater.plans.streams import arrival_slices
from tidewater.sources.tables import read_table


def plain_restatements(msgs):
    hour = lambda m: m["arrival"].replace(minute=0, second=0, microsecond=0)
    last = {}
    for h in sorted({hour(m) for m in msgs}):
        for day, *figures in cm.daily_summary([m for m in msgs if hour(m) <= h]):
            if last.get(day) != figures:
                yield day, h, *figures, figures[1] - last.get(day, [0, 0])[1]
                last[day] = figures


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_every_hour_equals_a_full_recalculation(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    found = daily_restatements(spark, root, load_hours=17).collect()
    assert_same_rows(found, plain_restatements(cm.load_messages(root)))
    final = {}
    for r in sorted(found, key=lambda r: r.loaded_hour):
        final[r.event_date] = tuple(r[:1] + r[2:7])
    assert_same_rows(daily_summary(spark, root).collect(), final.values())


def test_moved_alert_and_repeated_load(spark, tmp_dir):
    """An alert whose earlier event arrives later moves to the day before; made-up payments."""
    at = lambda day, hour: dt.datetime(2026, 3, day, hour)
    pay = lambda when: f'{{"event_id":"e{when}","timestamp":"{when.isoformat()}Z","payment_id":"p","order_id":"o","user_id":"u","amount":300000,"status":"success","account_age_days":90}}'
    order = '{{"event_id":"{0}","timestamp":"2026-03-0{0}T05:00:00Z","status":"placed"}}'
    rows = [(order.format(d), "shop.orders", d, at(3, 1)) for d in (2, 3)] + [(pay(at(3, 6)), "shop.payments", 1, at(3, 7)), (pay(at(2, 6)), "shop.payments", 2, at(3, 9))]
    log = spark.createDataFrame([(bytearray(v.encode()), t, 0, o, a) for v, t, o, a in rows], "value binary, topic string, partition int, offset long, timestamp timestamp")
    for number, part in enumerate(arrival_slices(log, 4)):
        for _ in range(2):
            found = run_daily_restatement(part, tmp_dir, number)
    found = sorted((r.event_date.day, r.loaded_hour.hour, r.alert_count) for r in found.collect())
    assert found == [(2, 1, 0), (2, 9, 1), (3, 1, 0), (3, 7, 1), (3, 9, 0)]
