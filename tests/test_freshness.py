"""Supply of the polled feeds, against plain Python."""

import datetime as dt
import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows

from tidewater.operators.freshness import feed_freshness
from tidewater.plans import sports


def is_json(text):
    try:
        json.loads(text)
    except (TypeError, ValueError):
        return False
    return True


def freshness(root, table, name):
    polls = defaultdict(dict)
    for r in pq.read_table(f"{root}/{table}.parquet").to_pylist():
        polls[r["competition_code"]][r["requested_at"], r["poll_id"]] = r["http_status"] == 200 and is_json(r["body"])
    for code, found in polls.items():
        order = sorted(found)
        good = [at for at, _ in order if found[at, _]]
        flags = [True, *[found[poll] for poll in order]]
        outages = sum(before and not now for before, now in zip(flags, flags[1:]))
        gaps = [((b - a).total_seconds(), a) for a, b in zip(good, good[1:])]
        longest = max(gaps, key=lambda gap: gap[0], default=(None, None))
        yield name, code, len(order), len(good), outages, *longest


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1", "odd"])
def test_feed_freshness(spark, data_root, which):
    root = f"{data_root}/{which}"
    expected = [*freshness(root, "match_feed", "matches"), *freshness(root, "standings_feed", "standings")]
    assert_same_rows(sports.feed_freshness(spark, root).collect(), expected)


def test_outages_and_gaps_across_days(spark):
    # Made-up polls by hours since the first day began; "x" failed, "-" has a body that isn't JSON.
    polls = {"A": {1: "ok", 23: "x", 25: "-", 26: "ok", 27: "x", 80: "ok", 134: "ok"}, "B": {1: "x", 30: "x", 60: "x"}, "C": {5: "ok"}, "D": {1: "x", 30: "ok", 31: "ok", 54: "x", 55: "ok"}}
    start = dt.datetime(2026, 3, 2)
    rows = [(i, code, start + dt.timedelta(hours=hour), 500 if kind == "x" else 200, "{" if kind == "-" else "{}") for code, found in polls.items() for i, (hour, kind) in enumerate(found.items(), ord(code) * 100)]
    feed = spark.createDataFrame(rows + rows[:4], "poll_id long, competition_code string, requested_at timestamp, http_status int, body string")
    hours = lambda n: start + dt.timedelta(hours=n)
    expected = [("f", "A", 7, 4, 2, 54 * 3600.0, hours(26)), ("f", "B", 3, 0, 1, None, None), ("f", "C", 1, 1, 0, None, None), ("f", "D", 5, 3, 2, 24 * 3600.0, hours(31))]
    assert_same_rows(feed_freshness(feed, "f").collect(), expected)
