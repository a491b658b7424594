"""Input that is nearly right is refused, and odd values don't stop a job."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions.columns import iso_timestamp
from tidewater.operators import decode as dc
from tidewater.operators.reports import fill_empty_windows
from tidewater.operators.sports import stg_matches_nested
from tidewater.sources.landing import archive_envelope

EVENT = '{"timestamp": "2026-03-02T10:00:00Z", "user_id": "u"}'


def test_only_whole_json_values_are_objects(spark):
    # Deliberately broken messages, made up for this test.
    cases = {
        EVENT: dc.OBJECT, f" {EVENT}\n": dc.OBJECT, EVENT.replace('"', "'"): dc.BAD_JSON, EVENT + EVENT: dc.BAD_JSON, EVENT + " junk}": dc.BAD_JSON, EVENT + "]": dc.BAD_JSON,
        EVENT + ",0] junk": dc.BAD_JSON, EVENT + ",0] junk}": dc.BAD_JSON, EVENT + "] junk}": dc.BAD_JSON, EVENT[:-1] + ', "x": [{"y": "]}"}]}': dc.OBJECT,
        f"{EVENT},{EVENT}": dc.BAD_JSON, f"[{EVENT}]": dc.NOT_OBJECT, "3": dc.NOT_OBJECT, EVENT[:-1]: dc.BAD_JSON, "": dc.EMPTY,
    }
    rows = [(bytearray(text.encode()), dc.BEHAVIOR, 0, i, dt.datetime(2026, 3, 2)) for i, text in enumerate(cases)]
    log = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp")
    found = {r.offset: r.state for r in dc.decode_messages(log, fields=["user_id"]).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())


def test_times_need_a_date(spark):
    texts = ["2026-03-02T10:00:00Z", "2026-03-02 10:00:00.5", "12:30:00", "T12:30", "2026-03", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(iso_timestamp(F.col("t")).isNotNull().alias("ok")).collect()
    assert [r.ok for r in rows] == [True, True, False, False, False, False]


def test_oversized_score_is_null(spark):
    body = '{"filters": {"season": "2025"}, "matches": [{"id": 1, "status": "FINISHED", "utcDate": "2026-03-01T10:00:00Z", "homeTeam": {"id": 1, "name": "A"}, "awayTeam": {"id": 2, "name": "B"}, "score": {"fullTime": {"home": "99999999999", "away": 99999999999}}}]}'
    feed = spark.createDataFrame([(1, "PL", dt.datetime(2026, 3, 2), 200, body)], "poll_id long, competition_code string, requested_at timestamp, http_status int, body string")
    row = stg_matches_nested(feed).first()
    assert (row.home_score, row.away_score) == (None, None)


def test_idle_windows_of_any_length(spark):
    start = dt.datetime(2026, 3, 2)
    active = [0, 7 * 513, 7 * 514, 7 * 1100]
    summary = spark.createDataFrame([(start + dt.timedelta(seconds=s), 1) for s in active], "timestamp timestamp, behavior_events long")
    rows = fill_empty_windows(summary, 7).collect()
    assert len(rows) == 1101 and sum(r.behavior_events for r in rows) == 4


def test_archived_message_stays_on_one_line(spark, tmp_dir):
    rows = [(bytearray(b'{"a":\n 1}'), "match", dt.datetime(2026, 3, 2)), (bytearray(b"{'a': 1}"), "match", dt.datetime(2026, 3, 2))]
    archive_envelope(spark.createDataFrame(rows, "value binary, topic string, timestamp timestamp"), f"{tmp_dir}/landing")
    assert [r.value for r in spark.read.text(f"{tmp_dir}/landing").collect()] == ['{"a":1}']
