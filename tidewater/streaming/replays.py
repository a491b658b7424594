"""Replayed messages removed from a live log, remembering each event id for an hour.

A message is emitted unless its topic and event id were emitted at most an hour of arrival
time before.  What was emitted is itself the memory: each micro-batch looks only at the last
hour of it, so the memory doesn't grow with the log, and how the log is cut into
micro-batches changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import decode as dc
from tidewater.session import checkpoint_root
from tidewater.sources.envelope import read_topic_stream
from tidewater.sources.sinks import LOAD_BATCH, append_batch, path_exists

MEMORY = "1 hour"
EVENT = ["topic", "event_id"]
COLUMNS = ["topic", "partition", "offset", "event_id", "timestamp"]


def _unless_repeated(messages: DataFrame, emitted: DataFrame) -> DataFrame:
    """Messages without an emission of their event in the hour before them.  ``emitted`` has
    one row per event, none of them later than the messages still to be judged."""
    last = emitted.select(*EVENT, F.col("timestamp").alias("_last"))
    forgotten = F.col("timestamp") > F.col("_last") + F.expr(f"INTERVAL {MEMORY}")
    return messages.join(last, EVENT, "left").where(F.col("_last").isNull() | forgotten).select(*COLUMNS)


def without_replays(messages: DataFrame, emitted: DataFrame) -> DataFrame:
    """The messages of one micro-batch to emit, given those ``emitted`` before it.

    Each pass emits the first message of every event still waiting and drops its repeats, so
    there are as many passes as one event has emissions: at most one per hour of the batch.
    """
    before = emitted.groupBy(*EVENT).agg(F.max("timestamp").alias("timestamp"))
    waiting = _unless_repeated(messages, before).checkpoint()
    passes = [waiting.limit(0)]
    while not waiting.isEmpty():
        first = waiting.groupBy(*EVENT).agg(F.min(F.struct("timestamp", "partition", "offset")).alias("_m"))
        first = first.select("topic", "_m.partition", "_m.offset", "event_id", "_m.timestamp")
        passes.append(first)
        # An event's own first message is never an hour behind itself.
        waiting = _unless_repeated(waiting, first).checkpoint()
    return reduce(DataFrame.unionByName, passes)


def run_without_replays(spark: SparkSession, landed: str, table: str, checkpoint: str) -> DataFrame:
    """Run the log that has newly landed through the filter, in order of arrival, and return
    all emitted messages.  A batch that is retried replaces its own rows."""
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))

    def emit(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        events = dc.decode_messages(batch, None, ("event_id",))
        events = events.where((F.col("state") == dc.OBJECT) & F.col("event_id").isNotNull())
        events = events.withColumnRenamed("arrival", "timestamp").select(*COLUMNS)
        emitted = events.limit(0)
        if path_exists(session, table):
            start = batch.agg(F.min("timestamp") - F.expr(f"INTERVAL {MEMORY}")).scalar()
            emitted = session.read.parquet(table).where((F.col(LOAD_BATCH) < number) & (F.col("timestamp") >= start))
        append_batch(without_replays(events, emitted.select(*COLUMNS)), table, number, upper_case=False)

    query = (
        read_topic_stream(spark, landed).writeStream.foreachBatch(emit)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if not path_exists(spark, table):
        return spark.createDataFrame([], "topic string, partition int, offset long, event_id string, timestamp timestamp")
    return spark.read.parquet(table).select(*COLUMNS)
