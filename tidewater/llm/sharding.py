"""Sharding by rendezvous hashing: a record's key alone decides its shard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a shard are numbered in this many independent blocks.
SLOT_BLOCKS = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, of a record with this key.

    Every shard draws an exponential number from the hash of the key and the shard's
    number, with the shard's weight as its rate; the smallest draw wins, so a shard gets
    a share of the keys in proportion to its weight.  A shard that is appended can only
    win records for itself, and one whose weight changes only trades with the others.

    Keys are hashed as text, so an id keeps its shard when its type changes.  Null keys
    share one shard.  Equal draws go to the lower shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive numbers, one for each shard")
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)])

    def draw(shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard["shard"]), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.log(uniform) / shard["weight"]).alias("draw"), shard["shard"].alias("shard"))

    return F.array_min(F.transform(shards, draw))["shard"]


def number_slots(df: DataFrame, shard: str = "shard", slot: str = "slot", blocks: int = SLOT_BLOCKS) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    The rows of a shard are spread over ``blocks`` by a hash of the whole row.  Each block
    starts where the counts of the blocks before it end, so no task sorts a whole shard.
    The counts have at most shards times ``blocks`` rows and are broadcast.  Rows that are
    equal in every column take neighbouring slots in any order.  A null shard is numbered
    like any other.
    """
    row = F.xxhash64(*df.columns)
    at = {"slot_shard": F.coalesce(F.col(shard).cast("string"), F.lit("")), "slot_block": F.pmod(row, F.lit(blocks)), "slot_order": row}
    placed = df.withColumns(at)
    earlier = Window.partitionBy("slot_shard").orderBy("slot_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("slot_shard", "slot_block").count()
        .select("slot_shard", "slot_block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("slot_start"))
    )
    within = Window.partitionBy("slot_shard", "slot_block").orderBy("slot_order")
    return (
        placed.join(F.broadcast(starts), ["slot_shard", "slot_block"])
        .withColumn(slot, F.col("slot_start") + F.row_number().over(within) - 1)
        .drop("slot_shard", "slot_block", "slot_order", "slot_start")
    )
