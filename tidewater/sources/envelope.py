"""Topic envelopes as streams.

A topic stream carries Spark's Kafka layout: ``key, value, topic, partition, offset,
timestamp``.  With a broker, ``read_topic_stream`` passes options to the Kafka source;
without one, the same envelope is read from Parquet files.  To replay a log as a stream,
land one slice of arrival time after the other, and run the stream after each.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def land_envelope(messages: DataFrame, path: str) -> None:
    """Add messages to a landed log, in folders by arrival date and hour."""
    (
        messages.select(
            "key", "value", "topic", "partition", "offset", "timestamp",
            F.date_format("timestamp", "yyyy-MM-dd").alias("arrival_date"),
            F.hour("timestamp").alias("arrival_hour"),
        )
        .write.mode("append")
        .partitionBy("arrival_date", "arrival_hour")
        .parquet(path)
    )


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    topics: Iterable[str] | None = None,
    kafka_options: Mapping[str, str] | None = None,
    files_per_batch: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Stream the envelope from Kafka (``kafka_options``) or from landed files.

    Consumers of history start at the earliest offset; a job that should only see new
    messages passes ``starting_offsets="latest"``.  Once a checkpoint exists, the stream
    resumes from it whatever the starting point.

    All files that have newly landed make one micro-batch.  ``files_per_batch`` divides them,
    in the order in which they were written, which need not be that of arrival: behind a
    watermark it is safe only where files are written one after the other.
    """
    if kafka_options:
        reader = spark.readStream.format("kafka").option("startingOffsets", starting_offsets)
        reader = reader.options(**kafka_options)
        if topics and "subscribe" not in kafka_options:
            reader = reader.option("subscribe", ",".join(topics))
        df = reader.load().select("key", "value", "topic", "partition", "offset", "timestamp")
    else:
        files = spark.readStream.schema(ENVELOPE_SCHEMA + ", arrival_date string, arrival_hour int")
        if files_per_batch:
            files = files.option("maxFilesPerTrigger", files_per_batch)
        df = (
            files.parquet(path)
            .select("key", "value", "topic", "partition", "offset", "timestamp")
        )
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def to_envelope(df: DataFrame, topic: str, key: str | None) -> DataFrame:
    """Encode rows as UTF-8 JSON messages of one topic, keyed by column ``key`` (or with
    no key when None); nulls are written out."""
    cols = [c for c in df.columns]
    key_col = F.col(key).cast("string").cast("binary") if key else F.lit(None).cast("binary")
    return df.select(
        key_col.alias("key"),
        F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish(
    messages: DataFrame, checkpoint: str, path: str | None = None, kafka_options: Mapping[str, str] | None = None
):
    """Publish a stream of encoded messages (``key, value, topic``) to Kafka, or to a topic
    kept as Parquet files at ``path``.

    Runs over the available input and ends.  Published input is remembered in ``checkpoint``,
    so files never repeat a message; Kafka may, if the job dies between sending a batch and
    noting it down.
    """
    if kafka_options:
        writer = messages.writeStream.format("kafka").options(**kafka_options)
    else:
        writer = messages.writeStream.format("parquet").option("path", path)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
