"""Scheduled sports jobs: the ingest that lands cleaned, changed records, and the
warehouse build that loads new landed files and rebuilds the models.

The ingest is a checkpointed stream over a folder of saved poll responses.  Records are
cleaned with the batch expressions, change detection keeps one fingerprint per match
(and per competition for league tables) in the state store, and each micro-batch is
landed as JSON lines under ``kind=/year=/month=/day=/batch=``; a retried batch replaces
its own folders and a restart lands nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import sports
from tidewater.sources.landing import TIMESTAMP_FORMAT, load_new_files
from tidewater.sources.sinks import overwrite_table
from tidewater.streaming.changes import stream_changes

FEED_SCHEMA = "poll_id long, competition_code string, requested_at timestamp, http_status int, body string"


def _land_batch(root: str, kind: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        cols = [c for c in batch.columns if c != "poll_id"]
        out = batch.select(
            F.to_json(F.struct(*cols), {"timestampFormat": TIMESTAMP_FORMAT}).alias("value"),
            F.date_format("ingestion_timestamp", "yyyy").alias("year"),
            F.date_format("ingestion_timestamp", "MM").alias("month"),
            F.date_format("ingestion_timestamp", "dd").alias("day"),
            F.lit(f"{batch_id:09d}").alias("batch"),
        )
        # Only this batch's folders are replaced, so a retried batch rewrites exactly
        # what it wrote before and other batches stay untouched.
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "year", "month", "day", "batch"
        ).text(f"{root}/kind={kind}")

    return write


def _run(stream: DataFrame, root: str, kind: str, checkpoint: str) -> None:
    q = (
        stream.writeStream.foreachBatch(_land_batch(root, kind))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def run_sports_ingest(
    spark: SparkSession, match_polls: str, standings_polls: str, landing: str, checkpoints: str
) -> None:
    """Clean saved poll responses, keep finished matches, emit only changes, and land
    matches and league-table snapshots as JSON lines by kind and date."""
    matches = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 4).parquet(match_polls)
    finished = sports.only_status(sports.match_records(matches), "FINISHED")
    changed = stream_changes(finished, "id", ["status", "home_score", "away_score"],
                             ["ingestion_timestamp", "poll_id"], "ingestion_timestamp", watermark="2 days",
                             final={"status": "FINISHED"})
    _run(changed, landing, "matches", f"{checkpoints}/matches")
    tables = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 4).parquet(standings_polls)
    snaps = sports.standing_snapshots(tables).withColumn("_fp", F.sha2(F.to_json("table"), 256))
    changed_tables = stream_changes(snaps, "competition_code", ["_fp"], ["ingestion_timestamp", "poll_id"],
                                    "ingestion_timestamp", watermark="2 days").drop("_fp")
    _run(changed_tables, landing, "standings", f"{checkpoints}/standings")


def run_sports_warehouse(spark: SparkSession, landing: str, warehouse: str, checkpoints: str) -> DataFrame:
    """Load newly landed files into the raw document tables, then rebuild staging,
    facts, the team dimension and the marts; the league mart replaces its table."""
    for kind in ("matches", "standings"):
        load_new_files(spark, landing, kind, f"{warehouse}/raw_{kind}", f"{checkpoints}/load_{kind}")
    stg_m = sports.stg_matches_from_documents(spark.read.parquet(f"{warehouse}/raw_matches"))
    stg_s = sports.stg_standings_from_documents(spark.read.parquet(f"{warehouse}/raw_standings"))
    overwrite_table(stg_m, f"{warehouse}/stg_matches")
    overwrite_table(stg_s, f"{warehouse}/stg_standings")
    stg_m = spark.read.parquet(f"{warehouse}/stg_matches")
    stg_s = spark.read.parquet(f"{warehouse}/stg_standings")
    fct = sports.fct_matches(stg_m)
    overwrite_table(fct, f"{warehouse}/fct_matches")
    overwrite_table(sports.dim_teams(stg_s), f"{warehouse}/dim_teams")
    overwrite_table(sports.mart_team_performance(spark.read.parquet(f"{warehouse}/fct_matches")),
                    f"{warehouse}/mart_team_performance")
    newest = stg_s.groupBy("league_code", "season_year").agg(F.max("ingested_at").alias("ingested_at"))
    latest_rows = stg_s.join(newest, ["league_code", "season_year", "ingested_at"], "left_semi")
    overwrite_table(sports.label_league_rows(latest_rows), f"{warehouse}/mart_league_standings")
    return spark.read.parquet(f"{warehouse}/mart_league_standings")
