"""Streams whose micro-batches hand the rows that still matter on to the next one.

The rows handed on are a small table beside the checkpoint.  A micro-batch is worked off by
ordinary joins and aggregates, and a row that is settled at once is never stored as state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import configure
from tidewater.sources.sinks import LOAD_BATCH, path_exists


def run_carrying(
    stream: DataFrame, gather: Callable[[DataFrame, DataFrame | None], DataFrame], settle: Callable[[DataFrame], tuple[DataFrame, DataFrame]], table: str, checkpoint: str
) -> None:
    """Run what has newly landed, from the checkpoint on, and append the results to ``table``.

    ``gather`` joins a micro-batch with the rows handed on to it, None for the first one.
    ``settle`` divides what it gathered into results and rows to hand on.  A micro-batch that
    is retried replaces its own rows in both tables.
    """

    def run(batch: DataFrame, number: int) -> None:
        # Streams run in a session of their own, in which adaptive execution is off.
        session = configure(batch.sparkSession)
        kept = session.read.parquet(f"{checkpoint}_carried/{number - 1}") if number else None
        rows = gather(batch, kept).persist()
        try:
            results, carried = settle(rows)
            results.write.mode("overwrite").parquet(f"{table}/{LOAD_BATCH}={number}")
            carried.write.mode("overwrite").parquet(f"{checkpoint}_carried/{number}")
        finally:
            rows.unpersist()

    stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def read_results(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All results written so far; none if no micro-batch has run yet."""
    return spark.read.schema(schema).parquet(table).drop(LOAD_BATCH) if path_exists(spark, table) else spark.createDataFrame([], schema)
