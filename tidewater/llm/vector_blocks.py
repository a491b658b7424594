"""Scores of vectors against vectors, block by block.

A search compares chosen rows with all rows.  Both sides are dealt into blocks of fixed
size, and every pair of blocks is one group of a cogroup: a task holds two blocks at a
time, whatever the tables' size, and returns a few rows for each query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.frames import saved

QUERY_BLOCK = 8192
ROW_BLOCK = 8192
# Queries that are scored at a time within a pair of blocks.
STRIP = 256
# Integer scores have to fit a long: components beyond this limit are refused.
LARGEST_COMPONENT = 1 << 24
NOTHING = np.iinfo(np.int64).min


def whole_vectors(rows: DataFrame, scale: int, key: str, vector: str, **more: Column) -> DataFrame:
    """``id``, ``vector`` with components floor(scale * x), and the columns in ``more``.

    Rows whose id or vector is null, or whose vector holds a null or a number that isn't
    finite, are left out, as are rows with a null in ``more``.  Of rows that share an id,
    the one with the largest vector stays.  The result is saved.
    """
    usable = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), *(c.alias(name) for name, c in more.items()))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = usable.dropna().where(finite)
    whole = F.transform("vector", lambda x: F.when(F.abs(x) * scale < LARGEST_COMPONENT, F.floor(x * scale).cast("int")).otherwise(F.raise_error(F.lit("a vector component is too large to score")).cast("int")))
    return saved(usable.withColumn("vector", whole).groupBy("id").agg(F.max(F.struct("vector", *more)).alias("row")).select("id", "row.*"))


def matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as the rows of a matrix of whole numbers.  A vector that is shorter than the
    longest, or than ``width``, counts as if it went on with zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), max(width, *lengths, 0) if len(lengths) else width), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def first_best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For each line of a matrix, where its ``count`` highest scores are: lines and columns.

    Ties go to the smaller column; places that hold ``NOTHING`` are passed over.
    """
    keep = scores != NOTHING
    if scores.shape[1] > count:
        keep &= scores >= np.partition(scores, -count, axis=1)[:, -count, None]
    line, column = np.nonzero(keep)
    order = np.lexsort((column, -scores[line, column], line))
    line, column = line[order], column[order]
    nth = np.arange(len(line)) - np.searchsorted(line, line)
    return line[nth < count], column[nth < count]


def over_blocks(queries: DataFrame, rows: DataFrame, strip: Callable[[pa.Table, pa.Table], Callable[[slice], pa.Table]], schema: str) -> DataFrame:
    """Apply a function to every pair of a block of ``queries`` and a block of ``rows``.

    ``strip`` gets both blocks, the rows in order of ``id``, and returns a function that
    answers a slice of the queries.  Both tables have a column ``id`` and are saved.
    """
    query_blocks, row_blocks = (max(1, -(-side.count() // size)) for side, size in ((queries, QUERY_BLOCK), (rows, ROW_BLOCK)))

    def deal(side: DataFrame, own: str, blocks: int, other: str, other_blocks: int) -> DataFrame:
        return side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))).groupBy("query_block", "row_block")

    def answer(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return empty
        ready = strip(left, right.sort_by("id"))
        return pa.concat_tables([ready(slice(at, at + STRIP)) for at in range(0, len(left), STRIP)])

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    empty = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    return deal(queries, "query_block", query_blocks, "row_block", row_blocks).cogroup(deal(rows, "row_block", row_blocks, "query_block", query_blocks)).applyInArrow(answer, schema)
