"""Tumbling-window reports: the shared core of every per-window consumer report.

A report explodes each event into ``(dimension, key)`` pairs and aggregates once by
``(window, dimension, key)``.  Spark combines partial counts on the map side, so a hot
key (one user or product holding a large share of events) never concentrates raw rows
in one task: only one partial row per key and map task is shuffled.  Rankings and
leaders then work on the small aggregated table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import window_bounds

WINDOW_SECONDS = 10


def add_window(df: DataFrame, ts: str = "event_time", seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the epoch-aligned, half-open window."""
    return (
        df.withColumn("_w", window_bounds(F.col(ts), seconds))
        .withColumn("window_start", F.col("_w.start"))
        .withColumn("window_end", F.col("_w.end"))
        .drop("_w")
    )


def dimension_counts(
    events: DataFrame,
    dims: Sequence[tuple[str, Column]],
    sums: Mapping[str, Column] | None = None,
    group: Sequence[str] = ("window_start", "window_end"),
) -> DataFrame:
    """Count events (and sum measures) per group, dimension and key.

    ``dims`` pairs a dimension name with the column giving its key; a null key is
    skipped.  Output: ``*group, dimension, key, n, *sums``.
    """
    sums = dict(sums or {})
    pairs = F.array(
        *[F.struct(F.lit(name).alias("dimension"), col.cast("string").alias("key")) for name, col in dims]
    )
    measure_cols = [c.alias(f"_m_{name}") for name, c in sums.items()]
    exploded = events.select(*group, F.inline(pairs), *measure_cols).where(F.col("key").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(f"_m_{name}").alias(name) for name in sums]
    return exploded.groupBy(*group, "dimension", "key").agg(*aggs)


def top_k(
    counts: DataFrame,
    measure: str,
    limits: Mapping[str, int],
    group: Sequence[str] = ("window_start", "window_end"),
) -> DataFrame:
    """Rank keys per group and dimension by ``measure`` descending, then key ascending,
    keeping ranks up to each dimension's limit.  Spark plans this as a per-partition
    group limit ahead of the ranking, so only the top rows of each group are sorted."""
    kept = counts.where(F.col("dimension").isin(list(limits)))
    w = Window.partitionBy(*group, "dimension").orderBy(F.col(measure).desc(), F.col("key").asc())
    ranked = kept.withColumn("rank", F.row_number().over(w))
    limit = F.lit(None).cast("int")
    for dim, k in limits.items():
        limit = F.when(F.col("dimension") == dim, F.lit(k)).otherwise(limit)
    # The constant bound is what lets Spark cut each group before it is shuffled.
    return ranked.where((F.col("rank") <= max(limits.values())) & (F.col("rank") <= limit))


def leader(dimension: str, measure: str = "n") -> tuple[Column, Column]:
    """Aggregates giving the leading key of ``dimension`` and its measure within a group:
    largest measure, ties to the smallest key.  Null when the dimension has no rows."""
    on = F.col("dimension") == dimension
    best = F.min(F.when(on, F.struct((-F.col(measure)).alias("neg"), F.col("key").alias("key"))))
    return best.getField("key"), (-best.getField("neg"))


def measure_of(dimension: str, measure: str = "n", key: str | None = None) -> Column:
    """Sum of ``measure`` over one dimension (and optionally one key) within a group."""
    on = F.col("dimension") == dimension
    if key is not None:
        on = on & (F.col("key") == key)
    return F.sum(F.when(on, F.col(measure)))


def merge_windows(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add up counts and sums of the same window that come from different loads."""
    kinds = dict(parts.dtypes)
    return parts.groupBy(*keys).agg(*[F.sum(c).cast(kinds[c]).alias(c) for c in parts.columns if c not in keys])
