"""Landing zone for document feeds: JSON lines under ``kind=<kind>/year=/month=/day=``.

``land_documents`` writes records by the UTC date of a time column.  ``load_new_files``
loads only files not loaded before into a raw document table with one ``raw_data``
variant column: a streaming file source remembers loaded files in its checkpoint, so a
rerun with no new file adds nothing, and a malformed line is skipped rather than
failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import strict_json


# Full microsecond precision and an explicit UTC offset for times inside documents.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def land_documents(records: DataFrame, root: str, kind: str, ts: str) -> None:
    """Append records as JSON lines under ``root/kind=<kind>/year/month/day`` of ``ts``."""
    cols = [c for c in records.columns]
    out = records.select(
        F.to_json(F.struct(*cols), {"timestampFormat": TIMESTAMP_FORMAT}).alias("value"),
        F.date_format(ts, "yyyy").alias("year"),
        F.date_format(ts, "MM").alias("month"),
        F.date_format(ts, "dd").alias("day"),
    )
    out.write.mode("append").partitionBy("year", "month", "day").text(f"{root}/kind={kind}")


def load_new_files(
    spark: SparkSession,
    landing_root: str,
    kind: str,
    table_path: str,
    checkpoint: str,
    continuous_every: str | None = None,
):
    """Load newly landed files of ``kind`` into the raw document table.

    With ``continuous_every`` (for example ``"5 minutes"``) the load keeps running on
    that schedule and the query handle is returned; otherwise it loads what is there
    and stops.
    """
    src = spark.readStream.format("text").option("recursiveFileLookup", True).load(f"{landing_root}/kind={kind}")
    docs = src.select(strict_json(F.col("value")).alias("raw_data")).where(F.col("raw_data").isNotNull())
    w = docs.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    if continuous_every:
        return w.trigger(processingTime=continuous_every).start()
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return None


def archive_kind(topic):
    """Landing kind of a topic: ``matches`` when its lower-cased name mentions a match,
    else ``standings``."""
    return F.when(F.lower(topic).contains("match"), F.lit("matches")).otherwise(F.lit("standings"))


def archive_envelope(envelope: DataFrame, root: str) -> None:
    """Land message payloads as JSON lines by kind and zero-padded UTC arrival date,
    skipping payloads that are not valid JSON."""
    # Written anew, a document has no line breaks and stays on one line.
    document = strict_json(F.col("value").cast("string"))
    out = envelope.where(document.isNotNull()).select(
        F.to_json(document).alias("value"),
        archive_kind(F.col("topic")).alias("kind"),
        F.date_format("timestamp", "yyyy").alias("year"),
        F.date_format("timestamp", "MM").alias("month"),
        F.date_format("timestamp", "dd").alias("day"),
    )
    out.write.mode("append").partitionBy("kind", "year", "month", "day").text(root)


def archive_rows(messages: DataFrame, text: Column, arrival: str) -> DataFrame:
    """JSON texts on one line, with the topic and UTC date of arrival that they are kept under."""
    # In valid JSON a line break can only stand between tokens, where a space does as well.
    return messages.select(
        F.regexp_replace(text, r"[\r\n]+", " ").alias("value"), "topic",
        F.date_format(arrival, "yyyy").alias("year"),
        F.date_format(arrival, "MM").alias("month"),
        F.date_format(arrival, "dd").alias("day"),
    )


def archive_stream(messages: DataFrame, root: str, checkpoint: str, continuous: bool = False):
    """Archive a topic stream as JSON lines under ``topic=/year=/month=/day=`` of arrival (UTC).

    Values that aren't valid JSON are skipped.  The file sink commits each micro-batch once
    and resumes from ``checkpoint``.  ``continuous`` keeps archiving, with a flush every 30
    seconds, and returns the running query; otherwise the call ends with the available input.
    """
    text = F.col("value").cast("string")
    documents = archive_rows(messages.where(F.is_valid_utf8(text) & strict_json(text).isNotNull()), text, "timestamp")
    writer = (
        documents.writeStream.format("text").partitionBy("topic", "year", "month", "day")
        .option("path", root).option("checkpointLocation", checkpoint)
    )
    if continuous:
        return writer.trigger(processingTime="30 seconds").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archived documents: topic, arrival date as text, event id (if any) and JSON text."""
    event_id = F.try_variant_get(F.try_parse_json("value"), "$.event_id", "string")
    documents = spark.read.text(root)
    if "topic" not in documents.columns:
        # An archive without documents has no folders to name the columns.
        documents = documents.select("value", *[F.col("value").alias(c) for c in ("topic", "year", "month", "day")])
    return documents.select(
        "topic",
        F.format_string("%04d", F.col("year").cast("int")).alias("year"),
        *[F.format_string("%02d", F.col(part).cast("int")).alias(part) for part in ("month", "day")],
        event_id.alias("event_id"), F.col("value").alias("payload"),
    )
