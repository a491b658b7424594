import math
from collections import Counter

from pyspark.sql import functions as F
from rows import documents, empty

from tidewater.llm.sharding import number_slots, rendezvous_shard


def shards(spark, weights, n=20_000):
    rows = spark.range(n).select("id", rendezvous_shard(F.col("id"), weights).alias("shard")).collect()
    return {r.id: r.shard for r in rows}


def test_shares_follow_weights_and_growth_moves_few(spark):
    before, after = shards(spark, [1, 1, 2]), shards(spark, [1, 1, 2, 1])
    sizes = Counter(before.values())
    for shard, share in enumerate((0.25, 0.25, 0.5)):
        assert abs(sizes[shard] - share * 20_000) < 5 * math.sqrt(20_000 * share)
    moved = {k for k in before if before[k] != after[k]}
    assert {after[k] for k in moved} == {3}
    assert abs(len(moved) - 4000) < 300


def test_slots_have_no_gaps_for_odd_rows(spark):
    docs = documents(spark).withColumn("shard", rendezvous_shard(F.col("doc_id"), [1.0] * 3))
    rows = number_slots(docs, blocks=4).collect()
    assert len(rows) == 16
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in rows if r.doc_id is None}) == 1
    assert number_slots(empty(spark)).count() == 0
