import math

from pyspark.sql import functions as F
from rows import documents, empty

from tidewater.llm.mixing import mix_sources, poisson_count


def quantile(rate, u):
    """The Poisson quantile by summing probabilities."""
    k, total = 0, math.exp(-rate)
    while total < u:
        k += 1
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
    return k


def test_poisson_inversion(spark):
    cases = [(rate, u / 97) for rate in (0.01, 0.7, 3.0, 40.0, 600.0) for u in range(1, 97, 5)]
    rows = spark.createDataFrame(cases, "rate double, u double").withColumn("n", poisson_count(F.col("rate"), F.col("u"))).collect()
    assert [r.n for r in rows] == [quantile(r.rate, r.u) for r in rows]
    odd = spark.createDataFrame([(0.0, 0.5), (None, 0.5), (-1.0, 0.5)], "rate double, u double")
    assert [r.n for r in odd.select(poisson_count(F.col("rate"), F.col("u")).alias("n")).collect()] == [0, 0, 0]


def test_sources_reach_their_shares(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "repeat('x', 99) AS text", "CASE WHEN id % 10 = 0 THEN 'rare' ELSE 'common' END AS source")
    weight = F.when(F.col("source") == "rare", 1.0).otherwise(1.0)
    mixed = mix_sources(docs, weight)
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(sizes["rare"] - 10_000) < 600 and abs(sizes["common"] - 10_000) < 600
    ids = [r.doc_id for r in mixed.limit(3000).collect()]
    assert sum(a > b for a, b in zip(ids, ids[1:], strict=False)) > 1000  # the order is random
    again = mix_sources(docs, weight)
    assert mixed.exceptAll(again).count() == 0


def test_odd_rows(spark):
    docs = documents(spark)
    mixed = mix_sources(docs, F.lit(1.0), epochs=50.0)
    assert set(docs.columns) | {"repetition_rate"} == set(mixed.columns)
    assert {r.source for r in mixed.select("source").distinct().collect()} == {"a", "b", "c", None}
    assert mix_sources(docs, F.lit(None)).count() == 0
    assert mix_sources(empty(spark), F.lit(1.0)).count() == 0
