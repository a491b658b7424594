"""Sinks: tables written as Parquet folders, CSV exports and warehouse appends.

Paths may be on any Hadoop-compatible file system; existence checks go through the
session's Hadoop configuration rather than the local disk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.history import check_same_columns


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def overwrite_table(df: DataFrame, path: str) -> None:
    """Materialize a model as a replaced table."""
    df.write.mode("overwrite").parquet(path)


def store_once(
    spark: SparkSession, path: str, rows: Callable[[], DataFrame], folders: tuple[str, ...] = (), text: bool = False
) -> None:
    """Store the result of ``rows`` at ``path``, unless that was completed before."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        rows().write.mode("overwrite").partitionBy(*folders).format("text" if text else "parquet").save(path)


def append_checked(df: DataFrame, path: str) -> None:
    """Append to an existing table, refusing rows whose columns changed."""
    target = df.sparkSession.read.parquet(path)
    check_same_columns(df, target)
    df.write.mode("append").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Summary export as CSV with a header row (one file per partition)."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a summary CSV back with its declared schema; a missing folder gives an
    empty frame with the right columns."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("header", True).option("multiLine", True).csv(path)


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = [v for v in list_children(spark, root) if v.startswith("v=")]
    if not versions:
        return None
    return f"{root}/{max(versions, key=lambda v: int(v[2:]))}"


def next_version(spark: SparkSession, root: str) -> str:
    versions = [int(v[2:]) for v in list_children(spark, root) if v.startswith("v=")]
    return f"{root}/v={(max(versions) + 1) if versions else 0:06d}"


LOAD_BATCH = "LOAD_BATCH"


def append_batch(df: DataFrame, path: str, batch_id: int, upper_case: bool = True) -> bool:
    """Append one micro-batch to a warehouse table, exactly once.

    Columns are upper-cased and a ``LOAD_BATCH`` column records the batch.  Each batch
    lands in its own ``LOAD_BATCH=`` partition with dynamic overwrite, so a retried
    batch replaces its own rows instead of adding them twice.  The table is created
    when absent, a batch with different columns is refused, and an empty batch writes
    nothing.
    """
    out = (df.toDF(*[c.upper() for c in df.columns]) if upper_case else df).persist()
    try:
        if out.isEmpty():
            return False
        spark = df.sparkSession
        if path_exists(spark, path):
            existing = spark.read.parquet(path).drop(LOAD_BATCH)
            check_same_columns(out, existing)
        (
            out.withColumn(LOAD_BATCH, F.lit(int(batch_id)).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(LOAD_BATCH)
            .parquet(path)
        )
        return True
    finally:
        out.unpersist()
