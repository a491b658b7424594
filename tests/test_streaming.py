"""Streaming forms agree with batch, and restarts from a checkpoint repeat nothing."""

from pyspark.sql import functions as F

from helpers import assert_same_rows
from tidewater.operators import sports
from tidewater.plans import sports as sports_plans
from tidewater.streaming.changes import stream_changes
from tidewater.streaming.commerce import run_to_parquet


def test_match_change_stream_equals_batch(spark, sf001, tmp_dir):
    records = sports_plans.normalize_matches(spark, sf001)
    # Land the records one poll per file so the stream sees them in several micro-batches.
    landed = f"{tmp_dir}/records"
    records.repartition("poll_id").write.partitionBy("poll_id").parquet(landed)
    schema = records.schema
    src = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 3).parquet(landed)
           .select(*records.columns))
    changes = stream_changes(src, "id", ["status", "home_score", "away_score"],
                             ["ingestion_timestamp", "poll_id"], "ingestion_timestamp", watermark="7 days")
    sink, ckpt = f"{tmp_dir}/changes", f"{tmp_dir}/_ckpt"
    run_to_parquet(changes, sink, ckpt)
    first = [tuple(r) for r in spark.read.parquet(sink).select(*records.columns).collect()]
    batch = [tuple(r) for r in sports.match_changes(records).collect()]
    assert_same_rows(first, batch)
    run_to_parquet(changes, sink, ckpt)
    again = [tuple(r) for r in spark.read.parquet(sink).select(*records.columns).collect()]
    assert_same_rows(again, batch)


def test_landed_file_load_is_idempotent(spark, sf001):
    from tidewater.plans.streams import landed_file_load

    got = {r.kind: r.documents for r in landed_file_load(spark, sf001).collect()}
    assert got["matches"] == sports_plans.ingested_matches(spark, sf001).count()
    assert got["standings"] == sports_plans.standings_changes(spark, sf001).count()


def test_window_stream_loses_only_late_events(spark, sf001):
    """Every window is there, with all events but those behind the watermark of the slices
    before; windows that are still open at the end are not."""
    from tidewater.operators import decode as dc
    from tidewater.plans.streams import watermarked_window_stream

    log = spark.read.parquet(f"{sf001}/commerce_messages.parquet")
    usable = dc.valid_for(dc.ANALYTICS, dc.BEHAVIOR) & (F.col("topic") == dc.BEHAVIOR) | dc.valid_for(dc.ANALYTICS, dc.ORDERS) & (F.col("topic") == dc.ORDERS)
    events = dc.decode_messages(log, [dc.BEHAVIOR, dc.ORDERS], dc.consumer_fields(dc.ANALYTICS)).where(usable)
    start = log.agg(F.min("timestamp")).first()[0].timestamp()
    rows = events.select(F.col("arrival").cast("double").alias("at"), F.col("event_time").cast("double").alias("event")).collect()
    expected, mark, newest = {}, float("-inf"), float("-inf")
    for number in range(9):
        own = [r.event for r in rows if number == int((r.at - start) // (6 * 3600))]
        for event in own:
            window = event // 10 * 10
            if window + 10 > mark:
                expected[window] = expected.get(window, 0) + 1
        newest = max([newest, *own])
        mark = newest - 30
    closed = {w: n for w, n in expected.items() if w + 10 <= mark}
    stream = watermarked_window_stream(spark, sf001)
    found = {r.w: r.n for r in stream.select(F.col("window_start").cast("double").alias("w"), (F.col("behavior_events") + F.col("order_events")).alias("n")).collect()}
    assert found == closed
    assert sum(found.values()) > 0.95 * len(rows)


def test_dedup_stream_keeps_each_event_once_within_watermark(spark, sf001, tmp_dir):
    from tidewater.plans.commerce import deduplicated_events
    from tidewater.sources.envelope import land_envelope, read_topic_stream
    from tidewater.streaming.commerce import deduplicate_stream

    landed = f"{tmp_dir}/landed"
    log = spark.read.parquet(f"{sf001}/commerce_messages.parquet").withColumn("hour", F.date_trunc("hour", "timestamp"))
    # One sorted file for each hour, written one after the other, so files are read in order of arrival.
    for hour in sorted(r.hour for r in log.select("hour").distinct().collect()):
        land_envelope(log.where(F.col("hour") == F.lit(hour)).coalesce(1).sortWithinPartitions("timestamp"), landed)
    out = deduplicate_stream(read_topic_stream(spark, landed, files_per_batch=1), watermark="3 days")
    run_to_parquet(out, f"{tmp_dir}/dedup", f"{tmp_dir}/_dedup_ckpt")
    streamed = spark.read.parquet(f"{tmp_dir}/dedup")
    batch = deduplicated_events(spark, sf001)
    # With a watermark longer than the data's span, the stream equals the batch result.
    assert streamed.count() == batch.count()
    assert streamed.select("topic", "event_id").distinct().count() == batch.count()
    same = streamed.join(batch, ["topic", "event_id", "partition", "offset"]).count()
    assert same == batch.count()
