"""Sports cleaning and change feeds against the plain-Python model."""

import hashlib
from collections import Counter

import pytest

import sports_model as sm
from helpers import assert_same_rows
from tidewater.operators import sports
from tidewater.plans import sports as plans


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def rows(df):
    return [tuple(r) for r in df.collect()]


def snapshot_rows(df):
    return [(r.poll_id, r.competition_code, r.season_year, r.type, tuple(tuple(t) for t in r.table),
             r.ingestion_timestamp) for r in df.collect()]


def test_match_records(spark, root):
    assert_same_rows(rows(plans.normalize_matches(spark, root)), sm.match_records(root))


def test_match_changes(spark, root):
    assert_same_rows(rows(plans.match_changes(spark, root)), sm.match_changes(sm.match_records(root)))


def test_ingested_matches(spark, root):
    finished = [r for r in sm.match_records(root) if r[5] == "FINISHED"]
    expected = [r[1:] for r in sm.match_changes(finished)]
    assert_same_rows(rows(plans.ingested_matches(spark, root)), expected)


def test_latest_match_state(spark, root):
    assert_same_rows(rows(plans.latest_match_state(spark, root)), sm.latest_match_state(sm.match_records(root)))


def test_standing_snapshots(spark, root):
    assert_same_rows(snapshot_rows(plans.normalize_standings(spark, root)), sm.standing_snapshots(root))


def test_standings_changes(spark, root):
    assert_same_rows(snapshot_rows(plans.standings_changes(spark, root)),
                     sm.standings_changes(sm.standing_snapshots(root)))


def test_league_table(spark, root):
    assert_same_rows(rows(plans.league_table(spark, root)), sm.league_table(sm.standing_snapshots(root)))


def test_stg_matches_dates(spark, root):
    got = rows(sports.stg_matches(plans.ingested_matches(spark, root)).select("match_id", "match_date"))
    expected = [(r[1], sm.parse_utc(r[4])) for r in
                [x for x in sm.match_changes([m for m in sm.match_records(root) if m[5] == "FINISHED"])]]
    assert_same_rows(got, expected)


NESTED = ["match_id", "league_code", "season_year", "match_date", "match_status", "home_team_id", "home_team",
          "away_team_id", "away_team", "home_score", "away_score", "score_diff", "match_result", "loaded_at"]


def test_stg_matches_nested(spark, root):
    expected = [tuple(n[c] for c in NESTED) for n in sm.nested_matches(root)]
    assert_same_rows(rows(plans.stg_matches_nested(spark, root)), expected)


def test_weekly_team_form(spark, root):
    got = [tuple(r)[:-1] for r in plans.weekly_team_form(spark, root).collect()]
    assert_same_rows(got, sm.weekly_team_form(sm.nested_matches(root)))


def test_team_elo(spark, root):
    got = [(r.competition_code, r.team, round(r.rating, 6), r.matches)
           for r in plans.team_elo_ratings(spark, root).collect()]
    expected = [(c, t, round(v, 6), n) for c, t, v, n in sm.elo(sm.latest_match_state(sm.match_records(root)))]
    assert_same_rows(got, expected)


def test_fct_matches_and_marts(spark, root):
    stg = sm.changes([m for m in sm.match_records(root) if m[5] == "FINISHED"], 1, (5, 9, 10),
                     lambda x: (x[11], x[0]))
    perf = {}
    for m in stg:
        h, a = m[9], m[10]
        p = perf.setdefault(m[7], [0, 0, 0])
        p[0] += 1
        p[1] += h + a
        p[2] += h > a
    assert_same_rows(rows(plans.mart_team_performance(spark, root)),
                     [(t, p[0], p[1] / p[0], p[2]) for t, p in perf.items()])
    ids = Counter(m[1] for m in stg)
    assert_same_rows(rows(plans.check_match_id_unique(spark, root)), [(k, n) for k, n in ids.items() if n > 1])


def test_dim_teams_and_keys(spark, root):
    snaps = sm.standings_changes(sm.standing_snapshots(root))
    teams = {(row[1], row[2], s[1]) for s in snaps for row in s[4] if row[1] is not None}
    expected = [(hashlib.md5(f"{t}-{lg}".encode()).hexdigest(), t, n, lg) for t, n, lg in teams]
    assert_same_rows(rows(plans.dim_teams(spark, root)), expected)
    keyed = plans.fct_matches_keyed(spark, root)
    assert keyed.count() == plans.stg_matches_nested(spark, root).count()
    pk = {(t, lg): k for k, t, n, lg in expected}
    for r in keyed.join(plans.stg_matches_nested(spark, root).select("match_id", "loaded_at", "home_team_id"),
                        ["match_id"]).where("processed_at = loaded_at").collect():
        assert r.home_team_pk == pk.get((r.home_team_id, r.league_code))
