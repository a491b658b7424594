"""All consumers of the commerce log on one stream that is decoded once.

Each micro-batch is decoded into a table, and every output takes its part from there: the
three consumers' reports, the warehouse export, dead letters and the archive.  A part is
stored in a folder of its own, which Spark marks as complete once it is.  That mark is the
record of what is done: if the job dies between two outputs, the batch is repeated, and
only what isn't marked is computed again.

Windows and alerts of one batch may go on in a later one, however late its events are.
Parts are therefore kept in a form that adds up, and merged into the final tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import commerce, events, exports, fraud, messages
from tidewater.operators import decode as dc
from tidewater.operators.windows import merge_windows
from tidewater.sources.envelope import ENVELOPE_SCHEMA
from tidewater.sources.landing import archive_rows, read_archive
from tidewater.sources.sinks import list_children, path_exists, store_once

WINDOW = ["window_start", "window_end"]


@dataclass(frozen=True)
class Output:
    """What one decoded micro-batch adds to an output, and how all parts make its rows."""

    part: Callable[[DataFrame], DataFrame]
    merged: Callable[[DataFrame], DataFrame]


def _documents(log: DataFrame) -> DataFrame:
    """Every message that is valid JSON, as a text."""
    return archive_rows(log.where(F.col("state").isin(dc.OBJECT, dc.NOT_OBJECT)), F.col("original_message"), "arrival")


OUTPUTS = {
    "commerce_analytics_job": Output(
        lambda log: commerce.order_metrics(log).drop("avg_order_value"),
        lambda parts: commerce.with_order_value(merge_windows(parts, WINDOW)),
    ),
    "commerce_fraud_job": Output(
        lambda log: fraud.first_alerts(fraud.alert_events(fraud.payment_events(log))),
        lambda parts: fraud.first_alerts(parts).select(*fraud.ALERT_COLUMNS),
    ),
    "commerce_inventory_job": Output(
        lambda log: commerce.stock_movement(log).drop("fulfillment_rate"),
        lambda parts: commerce.with_fulfillment_rate(merge_windows(parts, WINDOW)),
    ),
    "commerce_export_job": Output(exports.analytics_export, lambda parts: merge_windows(parts, ["timestamp"])),
    "dead_letters": Output(messages.dead_letters, lambda parts: parts),
    "message_archive_job": Output(_documents, lambda parts: parts),
}
# Orders with their payments; the same event in two batches counts once.
LEDGER = {"order_ledger": Output(events.order_parts, events.ledger_of_parts)}
# The archive is kept as text, in folders by topic and date.
ARCHIVE, ARCHIVE_FOLDERS = "message_archive_job", ("topic", "year", "month", "day")


def run_platform(stream: DataFrame, out: str, checkpoint: str, outputs: Mapping[str, Output] = OUTPUTS) -> dict[str, DataFrame]:
    """Run what has newly arrived in a topic stream through all ``outputs``, and return their
    tables.  Each message is read and decoded once.

    ``out`` holds the decoded log, the parts of each output by batch, and a version of each
    merged table for every run that found new messages.  Copies of a stored message count
    once within a micro-batch; a topic holds each offset once.
    """
    spark = stream.sparkSession

    def process(batch: DataFrame, number: int) -> None:
        session, decoded, log = batch.sparkSession, f"{out}/decoded/batch={number}", dc.decode_log(batch)
        store_once(session, decoded, lambda: log, folders=("topic",))
        log = session.read.schema(log.schema).parquet(decoded)
        for name, output in outputs.items():
            text = name == ARCHIVE
            store_once(session, f"{out}/parts/{name}/batch={number}", lambda part=output.part: part(log), ARCHIVE_FOLDERS if text else (), text)

    query = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if not path_exists(spark, f"{out}/parts"):
        # Nothing has arrived yet: the tables are empty, and no batch has this number.
        process(spark.createDataFrame([], ENVELOPE_SCHEMA), -1)
    tables = {}
    for name, output in outputs.items():
        parts = f"{out}/parts/{name}"
        if name == ARCHIVE:
            tables[name] = read_archive(spark, parts)
            continue
        last = max((int(batch.removeprefix("batch=")) for batch in list_children(spark, parts)), default=0)
        # Each version is named after the last batch in it, so a merge that was cut off is made up for.
        version = f"{out}/tables/{name}/through={last}"
        store_once(spark, version, lambda output=output, parts=parts: output.merged(spark.read.parquet(parts).drop("batch")))
        tables[name] = spark.read.parquet(version)
    return tables
