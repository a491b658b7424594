"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.frames import saved, small_side


def poisson_count(rate: Column, uniform: Column) -> Column:
    """Invert the Poisson distribution with mean ``rate`` at ``uniform``, in (0, 1).

    The count is the number of values whose cumulative probability lies below
    ``uniform``.  Probabilities are built up as logarithms, so large means don't
    underflow.  A rate that is null or not positive gives 0.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("below"), F.lit(0).alias("count"))

    def step(at: Column, k: Column) -> Column:
        log_p = at["log_p"] + F.log(rate) - F.log(k)
        return F.struct(log_p.alias("log_p"), (at["below"] + F.exp(log_p)).alias("below"), (at["count"] + (at["below"] < uniform).cast("int")).alias("count"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, step, lambda at: at["count"])).otherwise(0)


def repetition_rates(docs: DataFrame, weight: Column, source: str = "source", text: str = "text", epochs: float = 1.0) -> DataFrame:
    """How often each source is to be repeated so that sources get their target shares.

    ``weight`` is computed on one row per source with the columns ``source`` and ``size``
    (UTF-8 bytes of its texts, and one for each document).  The mixture is ``epochs``
    times as large as the input.  A source without a positive weight gets the rate 0.
    """
    sizes = saved(
        docs.groupBy(F.col(source).alias("source"))
        .agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(1)).cast("double").alias("size"))
        .withColumn("weight", F.greatest(F.coalesce(weight.cast("double"), F.lit(0.0)), F.lit(0.0)))
    )
    total = sizes.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(total["weight"] or 1.0)
    return sizes.select("source", (share * F.lit(epochs * (total["size"] or 0.0)) / F.col("size")).alias("rate"))


def mix_sources(
    docs: DataFrame, weight: Column, source: str = "source", text: str = "text", key: str = "doc_id", epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """Repeat documents so that sources reach their target weights, in random order.

    Each document is repeated as often as a Poisson number says, whose mean is the rate of
    its source and whose draw hangs on the seed, the key and the text alone; some documents
    come out several times and others not at all.  Adds ``repetition_rate`` and ``copy``
    (from 0).  The copies are shuffled over all partitions and sorted by a hash.

    A null source is a source of its own; a null text counts as empty.  Rows with equal
    keys and texts are repeated equally often.  An empty table gives an empty mixture.
    """
    rates = repetition_rates(docs, weight, source, text, epochs).select(F.col("source").alias("mix_source"), F.col("rate").alias("mix_rate"))
    row = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    uniform = (F.shiftrightunsigned(row, 11) + F.lit(0.5)) / F.lit(2.0**53)
    return (
        docs.join(small_side(rates), F.col(source).eqNullSafe(F.col("mix_source")))
        .withColumn("mix_count", poisson_count(F.col("mix_rate"), uniform))
        .where("mix_count > 0")
        .withColumn("repetition_rate", F.col("mix_rate"))
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("mix_count") - 1)))
        .withColumn("mix_order", F.xxhash64(F.lit(seed + 1), F.col(key), F.col(text), F.col("copy")))
        .repartition("mix_order")
        .sortWithinPartitions("mix_order")
        .drop("mix_source", "mix_rate", "mix_count", "mix_order")
    )
