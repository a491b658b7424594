"""Incremental loads and type-2 history.

``append_new_keys`` is the step an incremental load runs per batch: rows whose key is
not in the target yet, with a null-safe anti-join (so a null key never suppresses other
rows, and rerunning a batch appends nothing).  ``check_same_columns`` refuses an append
whose columns differ from the target's.

Type-2 history comes in two forms that agree: ``scd2_step`` advances a history table by
one extract (what a scheduled job runs), and ``scd2_replay`` rebuilds the whole history
from every extract in one distributed pass with window functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import surrogate_key

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def check_same_columns(incoming: DataFrame, target: DataFrame) -> None:
    """Raise when the incoming columns (names and types) differ from the target's."""
    a = [(f.name, f.dataType.simpleString()) for f in incoming.schema.fields]
    b = [(f.name, f.dataType.simpleString()) for f in target.schema.fields]
    if a != b:
        raise ValueError(f"incoming columns {a} differ from target columns {b}")


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def append_new_keys(batch: DataFrame, target: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` to append: all of them on a first load, else those whose key is
    absent from ``target``.  Repeats inside the batch are all kept."""
    if target is None:
        return batch
    check_same_columns(batch, target)
    existing = target.select(*keys).distinct()
    return batch.join(existing, _null_safe_on(batch, existing, keys), "left_anti")


def _row_key(keys: Sequence[str]) -> Column:
    stamp = F.date_format(VALID_FROM, "yyyy-MM-dd HH:mm:ss")
    return surrogate_key(*[F.col(k) for k in keys], stamp)


def _one_per_key(extract: DataFrame, keys: Sequence[str], check: Sequence[str]) -> DataFrame:
    # An extract can hold a key twice; take one deterministic row per key.
    first = F.min(F.struct(*[F.col(c) for c in check]))
    return extract.groupBy(*keys).agg(first.alias("_c")).select(*keys, *[F.col(f"_c.{c}").alias(c) for c in check])


def scd2_step(
    history: DataFrame | None,
    extract: DataFrame,
    as_of: Column,
    keys: Sequence[str],
    check: Sequence[str],
) -> DataFrame:
    """The history after one more extract taken at ``as_of``.

    A new key opens a version; a changed checked column closes the open version and
    opens another; an open key missing from the extract is closed; a key that returns
    opens a new version.  Rerunning the same extract changes nothing.
    """
    snap = _one_per_key(extract.select(*keys, *check), keys, check)
    opened = snap.select(*keys, *check, as_of.alias(VALID_FROM), F.lit(None).cast("timestamp").alias(VALID_TO))
    if history is None:
        return opened.select(_row_key(keys).alias("row_key"), *keys, *check, VALID_FROM, VALID_TO)
    cols = ["row_key", *keys, *check, VALID_FROM, VALID_TO]
    closed_rows = history.where(F.col(VALID_TO).isNotNull()).select(*cols)
    open_rows = history.where(F.col(VALID_TO).isNull()).select(*cols)
    o = open_rows.alias("o")
    s = snap.alias("s")
    on = None
    for k in keys:
        c = F.col(f"o.{k}") == F.col(f"s.{k}")
        on = c if on is None else on & c
    j = o.join(s, on, "full_outer")
    in_open = F.col(f"o.{keys[0]}").isNotNull()
    in_snap = F.col(f"s.{keys[0]}").isNotNull()
    same = None
    for c in check:
        e = F.col(f"o.{c}").eqNullSafe(F.col(f"s.{c}"))
        same = e if same is None else same & e
    # Open versions that stay open, and open versions closed now (gone or changed).
    kept_or_closed = j.where(in_open).select(
        F.col("o.row_key").alias("row_key"),
        *[F.col(f"o.{k}").alias(k) for k in keys],
        *[F.col(f"o.{c}").alias(c) for c in check],
        F.col(f"o.{VALID_FROM}").alias(VALID_FROM),
        F.when(in_snap & same, F.lit(None).cast("timestamp")).otherwise(as_of).alias(VALID_TO),
    )
    new_versions = j.where(in_snap & (~in_open | ~same)).select(
        *[F.col(f"s.{k}").alias(k) for k in keys],
        *[F.col(f"s.{c}").alias(c) for c in check],
        as_of.alias(VALID_FROM),
        F.lit(None).cast("timestamp").alias(VALID_TO),
    ).select(_row_key(keys).alias("row_key"), *keys, *check, VALID_FROM, VALID_TO)
    return closed_rows.unionByName(kept_or_closed).unionByName(new_versions)


def scd2_replay(
    extracts: DataFrame,
    loaded_at: str,
    keys: Sequence[str],
    check: Sequence[str],
) -> DataFrame:
    """The history after applying every extract in ``loaded_at`` order, in one pass.

    Each key's rows are ordered by extract number; a version starts where the key first
    appears, returns after a gap, or changes its checked columns, and ends at the next
    extract after its last row (open when that row is in the latest extract).  Work is
    partitioned by key; the only global piece is the numbering of extracts, one row per
    load, which stays small whatever the table size.
    """
    runs = extracts.select(F.col(loaded_at).alias("_at")).distinct()
    runs = runs.withColumn("_run", F.dense_rank().over(Window.orderBy("_at")))
    nxt = runs.select((F.col("_run") - 1).alias("_run"), F.col("_at").alias("_next_at"))
    last_run = runs.agg(F.max("_run")).scalar()
    per = _one_per_key(
        extracts.select(*keys, *check, F.col(loaded_at).alias("_at")),
        [*keys, "_at"],
        check,
    ).join(runs, "_at")
    w = Window.partitionBy(*keys).orderBy("_run")
    prev_run = F.lag("_run").over(w)
    changed = None
    for c in check:
        e = ~F.col(c).eqNullSafe(F.lag(c).over(w))
        changed = e if changed is None else changed | e
    starts = per.withColumn("_start", (prev_run.isNull() | (prev_run != F.col("_run") - 1) | changed).cast("int"))
    starts = starts.withColumn("_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = starts.groupBy(*keys, "_version").agg(
        F.min(F.struct("_run", *check, "_at")).alias("_first"),
        F.max("_run").alias("_last_run"),
    )
    closed = versions.join(nxt, versions["_last_run"] == nxt["_run"], "left")
    return closed.select(
        *keys,
        *[F.col(f"_first.{c}").alias(c) for c in check],
        F.col("_first._at").alias(VALID_FROM),
        F.when(F.col("_last_run") == last_run, F.lit(None).cast("timestamp")).otherwise(F.col("_next_at")).alias(
            VALID_TO
        ),
    ).select(_row_key(keys).alias("row_key"), *keys, *check, VALID_FROM, VALID_TO)
