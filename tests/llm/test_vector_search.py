import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import vector_blocks
from tidewater.llm.hard_negatives import bit_planes, hard_negatives, plane_scores, subset_sums
from tidewater.llm.top_k import exact_top_k

SCHEMA = "vec_id long, embedding array<float>, label int, score int, rank int"


def vectors(spark, rows):
    """Rows with columns whose names the results use too."""
    return spark.createDataFrame([(i, v, label, 1, 2) for i, v, label in rows], SCHEMA).repartition(3)


def made_up_rows():
    """Clusters, many copies of one vector, and rows that take no part."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.2) for _ in range(12)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.05) for x in centres[i % 4]], i % 4) for i in range(300)]
    rows += [(300 + i, [0.25] * 12, i % 2) for i in range(60)]
    odd = [None, [], [0.5], [0.1, None], [float("nan")] * 12, [float("inf")] * 12, [0.0] * 12, [-1.0] * 12]
    return rows + [(400 + i, v, 1) for i, v in enumerate(odd)] + [(500, [0.5] * 12, None), (None, [0.5] * 12, 1), rows[0], rows[20]]


def usable(rows, scale):
    """Id, label and whole components of the rows that count, each id once."""
    single = np.float32
    whole = {(i, label, tuple(math.floor(scale * float(single(x))) for x in v)) for i, v, label in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    return sorted(whole, key=lambda r: r[0])


def product(a, b):
    return sum(x * y for x, y in zip(a, b, strict=False))


@pytest.fixture(params=[8192, 50])
def blocks(request, monkeypatch):
    """Everything in one pair of blocks, or in many."""
    monkeypatch.setattr(vector_blocks, "QUERY_BLOCK", request.param)
    monkeypatch.setattr(vector_blocks, "ROW_BLOCK", request.param)


@pytest.fixture(params=["true", "false"])
def merged(request, spark):
    """Small shuffle partitions merged into one, or left apart as those of a large table."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def test_top_k_equals_a_full_comparison(spark, blocks, merged):
    rows = made_up_rows()
    found = exact_top_k(vectors(spark, rows), F.col("vec_id") % 4 == 0, 7, scale=64)
    assert found.columns == ["query_id", "rank", "row_id", "score"]
    plain = usable(rows, 64)
    want = []
    for query, _, v in plain:
        if query % 4 == 0:
            best = sorted((-product(v, w), other) for other, _, w in plain if other != query)[:7]
            want += [(query, rank, other, -score) for rank, (score, other) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_few_and_no_vectors(spark):
    few = exact_top_k(vectors(spark, [(0, [0.5], 1), (1, [0.25], 1), (2, [-1.0], 2)]), F.lit(True), 20, scale=4)
    assert sorted(map(tuple, few.collect())) == [(0, 1, 1, 2), (0, 2, 2, -8), (1, 1, 0, 2), (1, 2, 2, -4), (2, 1, 1, -4), (2, 2, 0, -8)]
    none = vectors(spark, [])
    assert exact_top_k(none, F.lit(True), 3, scale=4).count() == 0
    assert hard_negatives(none, F.lit(True), F.col("label"), 2, 2, Fraction(0), Fraction(1), scale=4).count() == 0


def test_plane_scores_are_inner_products():
    rng = np.random.default_rng(1)
    for low, high in ((-140, 130), (0, 1), (-1, 0), (-(1 << 23), 1 << 23)):
        anchors, rows = rng.integers(low, high + 1, (5, 24)), rng.integers(low, high + 1, (1500, 24))
        assert (plane_scores(subset_sums(anchors), bit_planes(rows)) == anchors @ rows.T).all()


def test_hard_negatives_equal_a_full_comparison(spark, blocks, merged):
    rows = made_up_rows()
    found = hard_negatives(vectors(spark, rows), F.col("vec_id") % 10 == 0, F.col("label"), 3, 4, Fraction(3, 10), Fraction(9, 10), scale=256)
    plain = [r for r in usable(rows, 256) if r[1] is not None]
    want = []
    for anchor, label, v in plain:
        if anchor % 10 == 0:
            scored = [(-product(v, w), other, own) for other, own, w in plain if other != anchor]
            for positive, positive_id, _ in sorted(s for s in scored if s[2] == label)[:3]:
                fit = sorted(s for s in scored if s[2] != label and -3 * positive <= -10 * s[0] <= -9 * positive)[:4]
                want += [(anchor, positive_id, rank, other, -positive, -score) for rank, (score, other, _) in enumerate(fit, 1)]
    assert len(want) > 100
    assert sorted(map(tuple, found.collect())) == sorted(want)
