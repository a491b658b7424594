"""Exact search for the highest inner products, in three phases with a uniform threshold.

A vector's score is the sum of its scores over slices of the dimensions.  Each block of
rows has a list of scores for each slice.

1. The best entries of every list are gathered with their full scores.  The k-th best of
   all is the query's cutoff: k rows reach it, so no lower score can matter.
2. The cutoff goes out with the queries.  A row can reach it only if one of its slices has
   an equal share of it, so each list gives its entries from that share on.
3. The other slices' scores of those entries are looked up; rows that reach the cutoff are
   the candidates, and the best k of them the answer.

Phase 1 moves bare scores and phase 3 little more than k rows for each query, however many
blocks there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.frames import saved
from tidewater.llm.vector_blocks import NOTHING, first_best, matrix, over_blocks, whole_vectors

# Two slices let the fewest rows through: each has to reach half of the cutoff.
SLICES = 2


def _slice_scores(left: pa.Table, right: pa.Table):
    """A function that gives, for a strip of queries, the scores of all rows in each slice,
    and where a row is the query itself."""
    rows = matrix(right["vector"])
    queries = matrix(left["vector"], rows.shape[1])
    rows = np.pad(rows, ((0, 0), (0, queries.shape[1] - rows.shape[1])))
    # Products of whole numbers are exact in doubles up to 2^53.
    exact = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(rows.shape[1], 1) < 2**53
    kind = np.float64 if exact else np.int64
    parts = [(queries[:, own].astype(kind), rows[:, own].astype(kind).T) for own in (slice(at, None, SLICES) for at in range(SLICES))]
    query_ids, row_ids = left["id"].to_numpy(), right["id"].to_numpy()
    return lambda strip: ([(q[strip] @ r).astype(np.int64) for q, r in parts], query_ids[strip, None] == row_ids)


def _gather(count: int):
    def ready(left: pa.Table, right: pa.Table):
        scores, ids = _slice_scores(left, right), left["id"].to_numpy()

        def strip(part: slice) -> pa.Table:
            lists, own = scores(part)
            total = np.sum(lists, axis=0)
            listed = np.zeros_like(own)
            for one in lists:
                one[own] = NOTHING
                listed[first_best(one, count)] = True
            total[~listed] = NOTHING
            query, row = first_best(total, count)
            return pa.table({"id": ids[part][query], "score": total[query, row]})

        return strip

    return ready


def _collect(count: int):
    def ready(left: pa.Table, right: pa.Table):
        scores, ids, row_ids = _slice_scores(left, right), left["id"].to_numpy(), right["id"].to_numpy()
        cutoffs = left["cutoff"].to_numpy()

        def strip(part: slice) -> pa.Table:
            lists, own = scores(part)
            cutoff = cutoffs[part, None]
            # In whole numbers, a share is reached if SLICES times the score reaches the cutoff.
            sufficient = np.any([one >= -(-cutoff // SLICES) for one in lists], axis=0) & ~own
            query, row = np.nonzero(sufficient)
            total = np.full(own.shape, NOTHING)
            total[query, row] = sum(one[query, row] for one in lists)
            total[total < cutoff] = NOTHING
            query, row = first_best(total, count)
            return pa.table({"query_id": ids[part][query], "row_id": row_ids[row], "score": total[query, row]})

        return strip

    return ready


def exact_top_k(rows: DataFrame, is_query: Column, count: int, scale: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row where ``is_query`` holds, the ``count`` other rows whose vectors have the
    highest inner products with its own: ``query_id``, ``rank`` from 1, ``row_id``, ``score``.

    Components are taken as floor(scale * x), so scores are whole numbers.  Ties go to the
    smaller id; fewer rows are returned if there are no more.  Rows with a null id, a null
    vector or one that holds nulls or numbers that aren't finite take no part; of rows that
    share an id, one does.  A shorter vector counts as if it went on with zeros.
    """
    vectors = whole_vectors(rows, scale, key, vector, is_query=F.coalesce(is_query, F.lit(False)))
    queries, vectors = vectors.where("is_query").drop("is_query"), vectors.drop("is_query")
    gathered = over_blocks(queries, vectors, _gather(count), "id long, score long")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score")))
    cutoffs = gathered.withColumn("place", place).where(F.col("place") <= count).groupBy("id").agg(F.min("score").alias("cutoff"), F.count("*").alias("found"))
    # With fewer than ``count`` entries there is nothing to cut off.
    least = F.when(F.col("found") == count, F.col("cutoff")).otherwise(F.lit(-(1 << 62)))
    queries = saved(queries.join(cutoffs, "id").select("id", "vector", least.alias("cutoff")))
    found = over_blocks(queries, vectors, _collect(count), "query_id long, row_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "row_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "row_id", "score")
