"""Sports feeds: polled match and league-table responses to clean records, change
feeds, staging models, facts, marts and ratings.

Bodies are parsed once into a variant.  A variant keeps the difference between an
absent key and an explicit null, which the cleaning rules depend on: an absent team
object means an unknown team, while a null one makes the record invalid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import strict_json, strip_ws, surrogate_key
from tidewater.operators.elo import ELO_SCHEMA, rate_competition, ship_with_tasks

TABLE_FIELDS = ("position", "playedGames", "won", "draw", "lost", "points", "goalsFor", "goalsAgainst",
                "goalDifference")
TABLE_TYPE = (
    "array<struct<position:int,team_id:bigint,team_name:string,playedGames:int,won:int,draw:int,lost:int,"
    "points:int,goalsFor:int,goalsAgainst:int,goalDifference:int>>"
)
STANDING_TYPES = ("TOTAL", "HOME", "AWAY")
DEFAULT_SEASON = 2024
RECORD_COLUMNS = ["poll_id", "id", "competition_code", "season_year", "utcDate", "status", "matchday",
                  "home_team", "away_team", "home_score", "away_score", "ingestion_timestamp"]
SNAPSHOT_COLUMNS = ["poll_id", "competition_code", "season_year", "type", "table", "ingestion_timestamp"]


def _get(v: Column, path: str, dtype: str) -> Column:
    return F.try_variant_get(v, path, dtype)


def _absent(v: Column) -> Column:
    return v.isNull()


def _json_null(v: Column) -> Column:
    return v.isNotNull() & F.is_variant_null(v)


def good_polls(feed: DataFrame) -> DataFrame:
    """Successful polls whose body parses, with the parsed body.

    A poll that was stored twice is still there twice.  Callers remove copies after they
    have taken what they need from the body, so that no body is ever shuffled.
    """
    return (
        feed.where(F.col("http_status") == 200)
        .select("poll_id", "competition_code", "requested_at", strict_json(F.col("body")).alias("doc"))
        .where(F.col("doc").isNotNull())
    )


def polled_matches(feed: DataFrame) -> DataFrame:
    """The matches of every good poll as variants, with their places in the response."""
    return good_polls(feed).select(
        "poll_id", "competition_code", "requested_at",
        _get(F.col("doc"), "$.filters.season", "int").alias("season_year"),
        F.posexplode(_get(F.col("doc"), "$.matches", "array<variant>")).alias("place", "m"),
    )


def _each_once(polled: DataFrame) -> DataFrame:
    return polled.dropDuplicates(["poll_id", "place"]).drop("place")


def _score(full_time: Column, side: str) -> Column:
    """A side's score: null or absent gives 0, numbers truncate toward zero, integer
    text parses, other text gives 0."""
    return F.coalesce(_get(full_time, f"$.{side}", "int"), F.lit(0))


def _team_name(team: Column) -> Column:
    name = _get(team, "$.name", "variant")
    return F.when(_absent(team) | _absent(name), F.lit("Unknown")).otherwise(_get(team, "$.name", "string"))


def _team_bad(team: Column) -> Column:
    name = _get(team, "$.name", "variant")
    return _json_null(team) | _json_null(name)


def match_records(feed: DataFrame) -> DataFrame:
    """Every polled match as a clean record, all statuses kept.

    A record is dropped when its id is null or 0, its status is null, a team object or
    team name is null, or its score (or full-time score) is null.  Status is upper-cased
    (empty becomes UNKNOWN).
    """
    polls = polled_matches(feed)
    m = F.col("m")
    home = _get(m, "$.homeTeam", "variant")
    away = _get(m, "$.awayTeam", "variant")
    score = _get(m, "$.score", "variant")
    full_time = _get(score, "$.fullTime", "variant")
    status = _get(m, "$.status", "string")
    mid = _get(m, "$.id", "bigint")
    bad = (
        mid.isNull() | (mid == 0) | status.isNull() | _team_bad(home) | _team_bad(away)
        | _json_null(score) | _json_null(full_time) | _json_null(m)
    )
    return _each_once(polls.where(~bad).select(
        "poll_id",
        "place",
        mid.alias("id"),
        "competition_code",
        "season_year",
        _get(m, "$.utcDate", "string").alias("utcDate"),
        F.when(status == "", F.lit("UNKNOWN")).otherwise(F.upper(status)).alias("status"),
        _get(m, "$.matchday", "int").alias("matchday"),
        _team_name(home).alias("home_team"),
        _team_name(away).alias("away_team"),
        _score(full_time, "home").alias("home_score"),
        _score(full_time, "away").alias("away_score"),
        F.col("requested_at").alias("ingestion_timestamp"),
    ))


def only_status(records: DataFrame, status: str | None = "FINISHED") -> DataFrame:
    """Records of one upper-cased status; None or '' keeps all."""
    return records if not status else records.where(F.col("status") == status.upper())


def stg_matches_from_documents(raw_matches: DataFrame) -> DataFrame:
    """Typed staging of landed match records held as ``raw_data`` variants."""
    v = F.col("raw_data")
    return raw_matches.select(
        _get(v, "$.id", "bigint").alias("match_id"),
        _get(v, "$.competition_code", "string").alias("league_code"),
        _get(v, "$.season_year", "int").alias("season_year"),
        F.try_to_timestamp(_get(v, "$.utcDate", "string")).alias("match_date"),
        _get(v, "$.status", "string").alias("match_status"),
        _get(v, "$.home_team", "string").alias("home_team"),
        _get(v, "$.away_team", "string").alias("away_team"),
        _get(v, "$.home_score", "int").alias("home_score"),
        _get(v, "$.away_score", "int").alias("away_score"),
    )


def stg_standings_from_documents(raw_standings: DataFrame) -> DataFrame:
    """One row per team of each landed league-table snapshot held as a variant; an
    empty or missing table gives no rows."""
    v = F.col("raw_data")
    snaps = raw_standings.select(
        _get(v, "$.competition_code", "string").alias("competition_code"),
        _get(v, "$.season_year", "int").alias("season_year"),
        F.try_to_timestamp(_get(v, "$.ingestion_timestamp", "string")).alias("ingestion_timestamp"),
        F.explode(_get(v, "$.table", "array<variant>")).alias("r"),
    )
    r = F.col("r")
    return snaps.select(
        F.col("competition_code").alias("league_code"),
        "season_year",
        F.col("ingestion_timestamp").alias("ingested_at"),
        _get(r, "$.team_id", "bigint").alias("team_id"),
        _get(r, "$.team_name", "string").alias("team_name"),
        _get(r, "$.position", "int").alias("position"),
        _get(r, "$.playedGames", "int").alias("played"),
        _get(r, "$.won", "int").alias("won"),
        _get(r, "$.draw", "int").alias("draw"),
        _get(r, "$.lost", "int").alias("lost"),
        _get(r, "$.points", "int").alias("points"),
        _get(r, "$.goalsFor", "int").alias("goals_for"),
        _get(r, "$.goalsAgainst", "int").alias("goals_against"),
        _get(r, "$.goalDifference", "int").alias("goal_diff"),
    )


def changes_only(records: DataFrame, key: str, compare: list[str], order: list[str]) -> DataFrame:
    """Keep a record only when ``compare`` differs from the key's previous record in
    ``order``; the first record of a key is always kept.

    Comparing with the previous record equals comparing with the last kept one: a
    record that was skipped was equal to the one kept before it.
    """
    w = Window.partitionBy(key).orderBy(*order)
    changed = F.lit(False)
    for c in compare:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag(F.lit(1)).over(w).isNull()
    return records.withColumn("_keep", first | changed).where("_keep").drop("_keep")


def match_changes(records: DataFrame) -> DataFrame:
    """Live change feed: a match record whenever its status or score changed."""
    return changes_only(records, "id", ["status", "home_score", "away_score"], ["ingestion_timestamp", "poll_id"])


def latest_match_state(records: DataFrame) -> DataFrame:
    """The latest polled version of every match (one aggregate, no sort of all rows)."""
    payload = [c for c in RECORD_COLUMNS if c not in ("id", "ingestion_timestamp", "poll_id")]
    last = F.max(F.struct("ingestion_timestamp", "poll_id", *payload))
    return records.groupBy("id").agg(last.alias("_r")).select(
        F.col("_r.poll_id").alias("poll_id"), "id",
        *[F.col(f"_r.{c}").alias(c) for c in payload],
        F.col("_r.ingestion_timestamp").alias("ingestion_timestamp"),
    ).select(*RECORD_COLUMNS)


def standing_snapshots(feed: DataFrame) -> DataFrame:
    """One clean league-table snapshot per accepted poll.

    Only the first standings entry is used.  Its type is upper-cased, anything other
    than TOTAL, HOME or AWAY becoming TOTAL; the season defaults to 2024.  A row that
    misses its position, team id or any count rejects the whole snapshot.  Team names
    are stripped; a null or empty name becomes 'Unknown Team'.
    """
    polls = good_polls(feed)
    doc = F.col("doc")
    first = _get(doc, "$.standings[0]", "variant")
    rows = _get(first, "$.table", "array<variant>")
    s = polls.select(
        "poll_id", "competition_code", "requested_at",
        F.coalesce(_get(doc, "$.filters.season", "int"), F.lit(DEFAULT_SEASON)).alias("season_year"),
        F.upper(_get(first, "$.type", "string")).alias("_type"),
        rows.alias("_rows"),
        _get(doc, "$.filters", "variant").alias("_filters"),
    ).where(F.col("_rows").isNotNull() & F.col("_filters").isNotNull() & ~F.is_variant_null("_filters"))

    def row_ok(r):
        ok = _get(r, "$.team.id", "bigint").isNotNull()
        for f in TABLE_FIELDS:
            ok = ok & _get(r, f"$.{f}", "int").isNotNull()
        return ok

    def row_struct(r):
        raw_name = _get(r, "$.team.name", "string")
        name = F.when(raw_name.isNull() | (raw_name == ""), F.lit("Unknown Team")).otherwise(strip_ws(raw_name))
        fields = {f: _get(r, f"$.{f}", "int") for f in TABLE_FIELDS}
        return F.struct(
            fields["position"].alias("position"),
            _get(r, "$.team.id", "bigint").alias("team_id"),
            name.alias("team_name"),
            *[fields[f].alias(f) for f in TABLE_FIELDS[1:]],
        )

    s = s.where(F.forall("_rows", row_ok))
    return s.select(
        "poll_id",
        "competition_code",
        "season_year",
        F.when(F.col("_type").isin(*STANDING_TYPES), F.col("_type")).otherwise(F.lit("TOTAL")).alias("type"),
        F.transform("_rows", row_struct).cast(TABLE_TYPE).alias("table"),
        F.col("requested_at").alias("ingestion_timestamp"),
    ).dropDuplicates(["poll_id"])


def changes_by_segment(
    records: DataFrame, key: str, compare: list[str], order: list[str], segment: Column
) -> DataFrame:
    """``changes_only`` for keys whose whole history is too long to sort in one task.

    ``segment`` cuts a history into stretches and must grow with ``order``.  Stretches are
    sorted on their own; then the first and last records of all of a key's stretches are
    put in order, which tells whether a stretch begins with a change.
    """
    within = Window.partitionBy(key, "_segment").orderBy(*order)
    # The borders of all stretches share one partition per key, everything else stays where it is.
    across = Window.partitionBy(key, "_border", F.when(~F.col("_border"), F.col("_segment"))).orderBy(*order)

    def differs(w):
        before = F.lag(F.struct(*compare)).over(w)
        return before.isNull() | ~before.eqNullSafe(F.struct(*compare))

    present = F.lit(1)
    marked = records.withColumn("_segment", segment).select(
        "*",
        differs(within).alias("_changed"),
        F.lag(present).over(within).isNull().alias("_first"),
        F.lead(present).over(within).isNull().alias("_last"),
    ).withColumn("_border", F.col("_first") | F.col("_last"))
    kept = marked.where(F.col("_changed") | F.col("_border")).withColumn("_new", differs(across))
    return kept.where(F.when(F.col("_first"), F.col("_new")).otherwise(F.col("_changed"))).select(*records.columns)


def standings_changes(snapshots: DataFrame) -> DataFrame:
    """Keep a snapshot only when its table differs from the competition's previous one.

    Tables are fingerprinted row-locally first, so that narrow rows (ids, times,
    fingerprints) are sorted rather than whole tables, a day of a competition at a time;
    the kept poll ids are joined back to their snapshots.
    """
    fp = snapshots.select(
        "poll_id", "competition_code", "ingestion_timestamp",
        F.sha2(F.to_json("table"), 256).alias("_fp"),
    )
    day = F.to_date("ingestion_timestamp")
    kept = changes_by_segment(fp, "competition_code", ["_fp"], ["ingestion_timestamp", "poll_id"], day)
    return snapshots.join(kept.select("poll_id"), "poll_id", "left_semi").select(*SNAPSHOT_COLUMNS)


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """The latest snapshot (requested time, then larger poll id) per league and season.

    The choice is an aggregate over narrow columns (combined map-side), and the chosen
    poll ids select their snapshots with a semi-join.
    """
    ids = snapshots.groupBy("competition_code", "season_year").agg(
        F.max(F.struct("ingestion_timestamp", "poll_id")).getField("poll_id").alias("poll_id")
    ).select("poll_id")
    return snapshots.join(ids, "poll_id", "left_semi")


# Staging, facts and marts ---------------------------------------------------------------

def stg_matches(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("id").alias("match_id"),
        F.col("competition_code").alias("league_code"),
        "season_year",
        F.try_to_timestamp(F.col("utcDate")).alias("match_date"),
        F.col("status").alias("match_status"),
        "home_team", "away_team", "home_score", "away_score",
    )


def stg_standings(snapshots: DataFrame) -> DataFrame:
    """One row per team per snapshot; an empty table gives no rows."""
    rows = snapshots.select(
        F.col("competition_code").alias("league_code"), "season_year",
        F.col("ingestion_timestamp").alias("ingested_at"), F.inline("table"),
    )
    return rows.select(
        "league_code", "season_year", "ingested_at", "team_id", "team_name", "position",
        F.col("playedGames").alias("played"), "won", "draw", "lost", "points",
        F.col("goalsFor").alias("goals_for"), F.col("goalsAgainst").alias("goals_against"),
        F.col("goalDifference").alias("goal_diff"),
    )


def _result(home: Column, away: Column) -> Column:
    return F.when(home > away, F.lit("HOME_WIN")).when(home < away, F.lit("AWAY_WIN")).otherwise(F.lit("DRAW"))


def fct_matches(stg: DataFrame) -> DataFrame:
    """Matches with total goals, result and home points (a null score is a DRAW worth 0)."""
    h, a = F.col("home_score"), F.col("away_score")
    return stg.select(
        "*",
        (h + a).alias("total_goals"),
        _result(h, a).alias("match_result"),
        F.when(h > a, F.lit(3)).when(h == a, F.lit(1)).otherwise(F.lit(0)).alias("home_points_earned"),
    )


def mart_team_performance(fct: DataFrame) -> DataFrame:
    """Per home team: matches, mean goals per game and home wins, best scoring first."""
    return (
        fct.groupBy(F.col("home_team").alias("team"))
        .agg(
            F.count(F.lit(1)).alias("total_matches"),
            F.avg("total_goals").alias("avg_goals_per_game"),
            F.count_if(F.col("match_result") == "HOME_WIN").alias("total_home_wins"),
        )
        .orderBy(F.col("avg_goals_per_game").desc())
    )


def dim_teams(stg: DataFrame) -> DataFrame:
    """Distinct team id, name and league with a surrogate key from id and league; a
    renamed team has two rows and one key."""
    t = stg.where(F.col("team_id").isNotNull()).select("team_id", "team_name", "league_code").distinct()
    return t.select(surrogate_key(F.col("team_id"), F.col("league_code")).alias("team_pk"), "team_id", "team_name",
                    "league_code")


def _league_rows(latest: DataFrame) -> DataFrame:
    return stg_standings(latest)


def mart_league_standings(latest: DataFrame) -> DataFrame:
    """Latest table per league and season with the league status of each team."""
    return label_league_rows(_league_rows(latest))


def label_league_rows(r: DataFrame) -> DataFrame:
    """League status per standings row: leader, Champions League (2-4), relegation
    (18 and below), else mid-table; ordered by league and position."""
    status = (
        F.when(F.col("position") == 1, F.lit("League Leader"))
        .when(F.col("position") <= 4, F.lit("Champions League Spot"))
        .when(F.col("position") >= 18, F.lit("Relegation Zone"))
        .otherwise(F.lit("Mid-Table"))
    )
    return r.select(
        "team_name", "league_code", "season_year", "points", "position", "played", "goal_diff",
        status.alias("league_status"),
    ).orderBy("league_code", "position")


def league_qualification(latest: DataFrame) -> DataFrame:
    """Latest table per league with qualification labels: leader, Champions League
    (2-4), Europa League (5) and a relegation zone of the last four places."""
    r = _league_rows(latest)
    size = F.max("position").over(Window.partitionBy("league_code", "season_year"))
    status = (
        F.when(F.col("position") == 1, F.lit("League Leader"))
        .when(F.col("position") <= 4, F.lit("Champions League Spot"))
        .when(F.col("position") == 5, F.lit("Europa League Spot"))
        .when(F.col("position") >= size - 3, F.lit("Relegation Zone"))
        .otherwise(F.lit("Mid-Table"))
    )
    return r.select(
        "team_name", "league_code", "season_year", "points", "position", "played", "won", "draw", "lost",
        "goals_for", "goals_against", (F.col("goals_for") - F.col("goals_against")).alias("goal_diff"),
        status.alias("qualification_status"), F.current_timestamp().alias("calculated_at"),
    )


def _nested_score(full_time: Column, side: str) -> Column:
    """Score as a warehouse cast reads it: numbers rounded half away from zero,
    integer text parsed, anything else null."""
    v = _get(full_time, f"$.{side}", "variant")
    kind = F.schema_of_variant(v)
    text = _get(v, "$", "string")
    as_text = F.when(text.rlike(r"^\s*[+-]?\d+\s*$"), F.trim(text).try_cast("int"))
    as_number = F.round(_get(v, "$", "decimal(38,9)"), 0).try_cast("int")
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("int"))
        .when(kind == "STRING", as_text)
        .when(kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"),
              as_number)
    )


def stg_matches_nested(feed: DataFrame) -> DataFrame:
    """Nested match documents read directly: one row per non-null match per poll with
    team ids, scores, score difference, result and load time."""
    polls = polled_matches(feed).where(F.col("m").isNotNull() & ~F.is_variant_null(F.col("m")))
    m = F.col("m")
    ft = _get(m, "$.score.fullTime", "variant")
    h, a = _nested_score(ft, "home"), _nested_score(ft, "away")
    out = _each_once(polls.select(
        "poll_id",
        "place",
        _get(m, "$.id", "bigint").alias("match_id"),
        F.col("competition_code").alias("league_code"),
        "season_year",
        F.try_to_timestamp(_get(m, "$.utcDate", "string")).alias("match_date"),
        _get(m, "$.status", "string").alias("match_status"),
        _get(m, "$.homeTeam.id", "bigint").alias("home_team_id"),
        _get(m, "$.homeTeam.name", "string").alias("home_team"),
        _get(m, "$.awayTeam.id", "bigint").alias("away_team_id"),
        _get(m, "$.awayTeam.name", "string").alias("away_team"),
        h.alias("home_score"),
        a.alias("away_score"),
        F.col("requested_at").alias("loaded_at"),
    ))
    return out.select(
        "*",
        (F.col("home_score") - F.col("away_score")).alias("score_diff"),
        _result(F.col("home_score"), F.col("away_score")).alias("match_result"),
    )


NESTED_COLUMNS = ["match_id", "league_code", "season_year", "match_date", "match_status", "home_team_id",
                  "home_team", "away_team_id", "away_team", "home_score", "away_score", "score_diff",
                  "match_result", "loaded_at"]


def fct_matches_keyed(nested: DataFrame, teams: DataFrame) -> DataFrame:
    """Matches with home and away team surrogate keys, joined on team id and league.

    The dimension is reduced to one key per (team id, league) first, so a renamed team
    never multiplies a match.
    """
    keys = teams.select("team_id", "league_code", "team_pk").distinct()
    hk = keys.select(F.col("team_id").alias("_hid"), F.col("league_code").alias("_hl"),
                     F.col("team_pk").alias("home_team_pk"))
    ak = keys.select(F.col("team_id").alias("_aid"), F.col("league_code").alias("_al"),
                     F.col("team_pk").alias("away_team_pk"))
    j = nested.join(hk, (F.col("home_team_id") == F.col("_hid")) & (F.col("league_code") == F.col("_hl")), "left")
    j = j.join(ak, (F.col("away_team_id") == F.col("_aid")) & (F.col("league_code") == F.col("_al")), "left")
    return j.select(
        "match_id", "match_date", "league_code", "home_team_pk", "away_team_pk", "home_score", "away_score",
        "score_diff", "match_result", F.col("loaded_at").alias("processed_at"),
    )


def latest_nested(nested: DataFrame) -> DataFrame:
    """The latest loaded version of each match id (ties to the larger poll id)."""
    payload = [c for c in NESTED_COLUMNS if c not in ("match_id", "loaded_at")]
    last = F.max(F.struct("loaded_at", "poll_id", *payload))
    return nested.where(F.col("match_id").isNotNull()).groupBy("match_id").agg(last.alias("_r")).select(
        "match_id", *[F.col(f"_r.{c}").alias(c) for c in payload], F.col("_r.loaded_at").alias("loaded_at")
    )


def weekly_team_form(nested: DataFrame) -> DataFrame:
    """Per week (Monday, UTC) and home team, over the latest version of each finished
    match: matches, points, goals for and against, averages and share of possible points."""
    f = latest_nested(nested).where(F.upper("match_status") == "FINISHED")
    pts = F.when(F.col("match_result") == "HOME_WIN", 3).when(F.col("match_result") == "DRAW", 1).otherwise(0)
    g = f.groupBy(F.date_trunc("week", "match_date").alias("week_start"), F.col("home_team").alias("team_name")).agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.sum(pts).cast("bigint").alias("points"),
        F.sum("home_score").cast("bigint").alias("goals_scored"),
        F.sum("away_score").cast("bigint").alias("goals_conceded"),
        F.avg("home_score").alias("avg_goals_scored"),
        F.avg("away_score").alias("avg_goals_conceded"),
    )
    return g.select(
        "week_start", "team_name", "matches_played", "points", "goals_scored", "goals_conceded",
        (F.col("goals_scored") - F.col("goals_conceded")).alias("goal_diff"),
        "avg_goals_scored", "avg_goals_conceded",
        F.round(F.col("points") / (F.col("matches_played") * 3) * 100, 2).alias("points_per_game_pct"),
        F.current_timestamp().alias("calculated_at"),
    ).orderBy("week_start", F.col("points").desc())


def team_elo_ratings(latest_records: DataFrame) -> DataFrame:
    """Elo ratings per competition from the latest state of finished matches.

    The update is inherently sequential within a competition, so each competition's
    matches (one league's fixtures: bounded by the schedule, not by data volume) are
    rated in one Arrow-batched pandas group; competitions run in parallel.
    """
    f = latest_records.where(F.col("status") == "FINISHED").select(
        "competition_code", "utcDate", "id", "home_team", "away_team", "home_score", "away_score"
    )
    ship_with_tasks()
    return f.groupBy("competition_code").applyInPandas(rate_competition, ELO_SCHEMA)


def standings_vs_results(latest: DataFrame, nested: DataFrame) -> DataFrame:
    """Reconcile each team's latest published TOTAL standings row with its record in the
    latest version of every finished match of the same league and season.

    Both sides are reduced to one row per (league, season, team id) before the join.
    The match feed only covers a window of fixtures around each poll, so the
    ``*_gap`` columns show how much of the published table the feed explains.
    """
    st = stg_standings(latest.where(F.col("type") == "TOTAL"))
    f = latest_nested(nested).where(F.upper("match_status") == "FINISHED")
    sides = f.select(
        "league_code", "season_year",
        F.inline(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), F.col("home_score").alias("gf"),
                     F.col("away_score").alias("ga")),
            F.struct(F.col("away_team_id").alias("team_id"), F.col("away_score").alias("gf"),
                     F.col("home_score").alias("ga")),
        )),
    ).where(F.col("team_id").isNotNull())
    res = sides.groupBy("league_code", "season_year", "team_id").agg(
        F.count(F.lit(1)).alias("results_played"),
        F.count_if(F.col("gf") > F.col("ga")).alias("results_won"),
        F.count_if(F.col("gf") == F.col("ga")).alias("results_drawn"),
        F.count_if(F.col("gf") < F.col("ga")).alias("results_lost"),
        F.sum("gf").cast("bigint").alias("results_goals_for"),
        F.sum("ga").cast("bigint").alias("results_goals_against"),
    )
    j = st.join(res, ["league_code", "season_year", "team_id"], "full_outer")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    return j.select(
        "league_code", "season_year", "team_id", "team_name",
        F.col("played").alias("table_played"), z("results_played").alias("results_played"),
        F.col("won").alias("table_won"), z("results_won").alias("results_won"),
        F.col("draw").alias("table_draw"), z("results_drawn").alias("results_drawn"),
        F.col("lost").alias("table_lost"), z("results_lost").alias("results_lost"),
        F.col("goals_for").alias("table_goals_for"), z("results_goals_for").alias("results_goals_for"),
        F.col("goals_against").alias("table_goals_against"),
        z("results_goals_against").alias("results_goals_against"),
        (F.col("played") - z("results_played")).alias("played_gap"),
        (F.col("points") - (z("results_won") * 3 + z("results_drawn"))).alias("points_gap"),
        (F.col("played").isNotNull() & (F.col("played") >= z("results_played"))).alias("consistent"),
    )


def season_overview(
    records: DataFrame, competitions: Sequence[str] | None = None, season: int | None = None,
    status: str | None = "FINISHED",
) -> DataFrame:
    """Per competition and season: matches in their latest state, goals, home wins, draws and
    away wins.  Without ``competitions`` or ``season`` all count; an empty status keeps all."""
    m = only_status(latest_match_state(records), status)
    if competitions is not None:
        m = m.where(F.col("competition_code").isin(list(competitions)))
    if season is not None:
        m = m.where(F.col("season_year") == season)
    home, away = F.col("home_score"), F.col("away_score")
    goals = F.sum(home.cast("bigint") + away)
    return m.groupBy("competition_code", "season_year").agg(
        F.count(F.lit(1)).alias("matches"),
        goals.alias("goals"),
        (goals / F.count(F.lit(1))).alias("avg_goals"),
        F.count_if(home > away).alias("home_wins"),
        F.count_if(home == away).alias("draws"),
        F.count_if(home < away).alias("away_wins"),
    )
