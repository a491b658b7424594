"""Exact de-duplication of batches against immutable snapshots.

A snapshot holds the distinct texts of one batch, and static filters over their digests.
A new batch is grouped by itself first.  Its digests are screened by the filters; only
those that may be known are joined with the snapshot's texts, byte for byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.frames import only_rows, row_digest, saved, small_letters, small_side
from tidewater.llm.fuse_filter import build_filter, may_contain
from tidewater.session import scratch_path

# Digests per filter; a filter of this size takes about 20 KB.
FILTER_KEYS = 1 << 14


def normalised(text: Column) -> Column:
    """A text with A-Z in lower case; a null text counts as empty."""
    return small_letters(F.coalesce(text, F.lit("")))


def sha256(text: Column) -> Column:
    """The digest of a text.  It is never null, which saves joins a second computation."""
    return F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b""))


@dataclass(frozen=True)
class Snapshot:
    """``texts``: ``sha256``, ``text``, ``rows`` (how many rows have it), ``last`` (their
    largest id and its row digest).  ``filters``: a filter for each bucket of digests."""

    texts: DataFrame
    filters: DataFrame
    buckets: int


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("sha256"), F.lit(buckets)).cast("int").alias("bucket")


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(x[:8] for x in digests), "<u8")


def take_snapshot(rows: DataFrame, path: str) -> Snapshot:
    """Store the distinct texts of ``rows`` (``id``, ``digest``, ``text``) under ``path``.

    Copies are counted before the shuffle, so that a text with very many costs one row for
    each task.  Texts are compared as a whole: digests that collide stay apart.
    """
    # Numbers of fixed size are summed up in place, so the texts needn't be sorted.
    found = rows.select("id", "digest", normalised(F.col("text")).alias("text")).groupBy("text").agg(
        F.count("*").alias("rows"), F.max("id").alias("id"), F.coalesce(F.max_by("digest", "id"), F.max("digest")).alias("digest")
    )
    found.select(sha256(F.col("text")).alias("sha256"), "text", "rows", F.struct("id", "digest").alias("last")).write.parquet(path)
    texts = rows.sparkSession.read.parquet(path)
    buckets = max(1, -(-texts.count() // FILTER_KEYS))

    def fuse(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": group["bucket"][:1], "filter": [build_filter(_keys(group["sha256"]))]})

    filters = texts.select(_bucket(buckets), "sha256").groupBy("bucket").applyInPandas(fuse, "bucket int, filter binary")
    return Snapshot(texts, saved(filters), buckets)


def known_texts(batch: Snapshot, snapshot: Snapshot) -> DataFrame:
    """The texts of ``batch`` that ``snapshot`` holds too: ``sha256``, ``check`` (a second
    hash), and ``batch`` and ``snapshot`` with the ``rows`` and ``last`` of either."""

    def screen(digests: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if not len(filters) or not len(digests):
            return digests[["sha256"]][:0]
        return digests[["sha256"]][may_contain(filters["filter"].iloc[0], _keys(digests["sha256"]))]

    digests = batch.texts.select(_bucket(snapshot.buckets), "sha256").distinct()
    positive = small_side(saved(digests.groupBy("bucket").cogroup(snapshot.filters.groupBy("bucket")).applyInPandas(screen, "sha256 binary")))
    side = lambda s, name: s.texts.join(positive, "sha256", "left_semi").select("sha256", "text", F.struct("rows", "last").alias(name))
    return side(batch, "batch").join(side(snapshot, "snapshot"), ["sha256", "text"]).select("sha256", F.xxhash64("text").alias("check"), "batch", "snapshot")


def duplicate_groups(snapshot: Snapshot, batch: Snapshot) -> DataFrame:
    """One row per text of either: ``is_new``, ``sha256``, ``check``, ``rows`` and ``last``
    over both together.  A text that both hold has a row for each."""
    found = saved(known_texts(batch, snapshot))
    both = found.select("sha256", "check", (F.col("batch.rows") + F.col("snapshot.rows")).alias("all_rows"), F.greatest("batch.last", "snapshot.last").alias("all_last"))
    every = lambda s, new: s.texts.select(F.lit(new).alias("is_new"), "sha256", F.xxhash64("text").alias("check"), "rows", "last")
    return (
        every(snapshot, False).union(every(batch, True)).join(both, ["sha256", "check"], "left")
        .select("is_new", "sha256", "check", F.coalesce("all_rows", "rows").alias("rows"), F.coalesce("all_last", "last").alias("last"))
    )


def _in_two_batches(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """Rows as ``id``, ``digest``, ``text`` and ``is_new``, and their groups.

    The half of the id range with the smaller ids is the snapshot, the rest the new batch;
    null ids are in the snapshot.
    """
    ids = docs.agg(F.min(key).alias("low"), F.max(key).alias("high")).first()
    middle = F.lit(None) if ids["low"] is None else F.lit(ids["low"] + (ids["high"] - ids["low"]) // 2)
    rows = docs.select(F.col(key).alias("id"), row_digest(docs).alias("digest"), F.col(text).alias("text"), F.coalesce(F.col(key) > middle, F.lit(False)).alias("is_new"))
    root = scratch_path(docs.sparkSession, "exact-dedup")
    older, newer = (take_snapshot(rows.where(part), f"{root}/{name}") for part, name in ((~F.col("is_new"), "snapshot"), (F.col("is_new"), "batch")))
    return rows, duplicate_groups(older, newer)


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row, the equal text that stays: ``id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.

    Texts are equal if they are identical once A-Z are lower-cased; null counts as empty.
    The row with the largest id stays.  A null id is smaller than any other.  Of different
    rows that share the largest id, one stays; rows that are equal in every column are
    marked alike.  ``key`` is a whole number.
    """
    rows, groups = _in_two_batches(docs, key, text)
    text_ = normalised(F.col("text"))
    own = rows.select("id", "digest", "is_new", sha256(text_).alias("sha256"), F.xxhash64(text_).alias("check"))
    return own.join(groups, ["is_new", "sha256", "check"]).select(
        "id", F.col("last.id").alias("keep_id"), F.col("rows").alias("group_size"),
        F.struct("id", own["digest"]).eqNullSafe(F.struct("last.id", "last.digest")).alias("kept"), F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each group of equal texts, as ``exact_duplicates`` chooses it; rows
    that are equal in every column are kept once.  Columns are those of ``docs``."""
    _, groups = _in_two_batches(docs, key, text)
    return only_rows(docs, groups.select("last.id", "last.digest").distinct(), key)
