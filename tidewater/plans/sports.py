"""Sports jobs over the polled ``match_feed`` and ``standings_feed`` tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import quality, sports
from tidewater.operators.freshness import feed_freshness as freshness
from tidewater.sources.tables import read_table

INGEST_COLUMNS = [c for c in sports.RECORD_COLUMNS if c != "poll_id"]


def _matches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "match_feed")


def _standings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "standings_feed")


def normalize_matches(spark, root):
    """Every polled match as a clean typed record, all statuses kept."""
    return sports.match_records(_matches(spark, root))


def normalize_standings(spark, root):
    """Every accepted league-table poll as one clean snapshot."""
    return sports.standing_snapshots(_standings(spark, root))


def match_changes(spark, root):
    """Change feed: a match record whenever its status or score changed."""
    return sports.match_changes(sports.match_records(_matches(spark, root)))


def finished_match_records(spark, root):
    """Every finished match record from every poll, without change detection."""
    return sports.only_status(sports.match_records(_matches(spark, root)), "FINISHED")


def latest_match_state(spark, root):
    """The latest polled version of every match."""
    return sports.latest_match_state(sports.match_records(_matches(spark, root)))


def ingested_matches(spark, root):
    """The match records the ingest publishes: finished matches, only when changed."""
    finished = sports.only_status(sports.match_records(_matches(spark, root)), "FINISHED")
    return sports.match_changes(finished).select(*INGEST_COLUMNS)


def standings_changes(spark, root):
    """League-table snapshots kept only when the table changed since the previous one."""
    return sports.standings_changes(sports.standing_snapshots(_standings(spark, root)))


def stg_matches(spark, root):
    """Typed staging of the landed (finished, changed) match records."""
    return sports.stg_matches(ingested_matches(spark, root))


def stg_standings(spark, root):
    """One row per team of each landed league-table snapshot."""
    return sports.stg_standings(standings_changes(spark, root))


def fct_matches(spark, root):
    """Match fact with total goals, result and home points."""
    return sports.fct_matches(stg_matches(spark, root))


def mart_team_performance(spark, root):
    """Per home team: matches, mean goals per game and home wins."""
    return sports.mart_team_performance(fct_matches(spark, root))


def dim_teams(spark, root):
    """Team dimension with a surrogate key per team and league."""
    return sports.dim_teams(stg_standings(spark, root))


def check_match_id_unique(spark, root):
    """Data test: match ids occurring more than once among staged matches."""
    return quality.check_unique(stg_matches(spark, root), ["match_id"])


def check_games_add_up(spark, root):
    """Data test: standings rows whose wins, draws and losses do not add up to games played."""
    return quality.check_games_add_up(stg_standings(spark, root))


def stg_matches_nested(spark, root):
    """Nested match documents read directly into typed rows with team ids, score difference and result."""
    return sports.stg_matches_nested(_matches(spark, root)).select(*sports.NESTED_COLUMNS)


def fct_matches_keyed(spark, root):
    """Match fact with home and away team surrogate keys."""
    nested = sports.stg_matches_nested(_matches(spark, root))
    return sports.fct_matches_keyed(nested, dim_teams(spark, root))


def weekly_team_form(spark, root):
    """Per week and home team over the latest finished matches: points, goals and share of possible points."""
    return sports.weekly_team_form(sports.stg_matches_nested(_matches(spark, root)))


def league_table(spark, root):
    """Latest league table per league and season with each team's league status."""
    latest = sports.latest_snapshots(sports.standing_snapshots(_standings(spark, root)))
    return sports.mart_league_standings(latest)


def league_qualification(spark, root):
    """Latest table per league with leader, Champions League, Europa League and relegation labels."""
    latest = sports.latest_snapshots(sports.standing_snapshots(_standings(spark, root)))
    return sports.league_qualification(latest)


def team_elo_ratings(spark, root):
    """Elo rating of every team from the latest state of finished matches."""
    return sports.team_elo_ratings(latest_match_state(spark, root))


def standings_vs_results(spark, root):
    """Each team's latest standings row reconciled with its record in the latest match results."""
    latest = sports.latest_snapshots(sports.standing_snapshots(_standings(spark, root)))
    return sports.standings_vs_results(latest, sports.stg_matches_nested(_matches(spark, root)))


def season_overview(
    spark, root, competitions: Sequence[str] | None = None, season: int | None = None,
    status: str | None = "FINISHED",
):
    """Per competition and season: matches, goals, home wins, draws and away wins."""
    return sports.season_overview(normalize_matches(spark, root), competitions, season, status)


def feed_freshness(spark, root):
    """Per feed and competition: polls, failures, outages and the longest time without a usable response."""
    return freshness(_matches(spark, root), "matches").unionByName(freshness(_standings(spark, root), "standings"))
