"""Hard negatives for contrastive training, scored with tables of subset sums.

For every eight dimensions of an anchor, a table holds the sum of each of the 256 subsets
of its components.  A candidate's components are cut into bit planes, and the bits of eight
dimensions make a byte: the byte finds in the table what the plane adds to the score.
Planes are added from the highest down, doubling the sum each time, so that scores are
exact without a multiplication.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.frames import saved
from tidewater.llm.vector_blocks import NOTHING, first_best, matrix, over_blocks, whole_vectors

GROUP = 8
# Candidates that are scored at a time; their sums stay in the processor's cache.
ROWS_AT_ONCE = 1024


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each byte, the sum of the components whose bits
    are set, for every anchor: groups x 256 x anchors."""
    grouped = anchors.reshape(len(anchors), -1, GROUP).transpose(1, 2, 0)
    sums = np.zeros((grouped.shape[0], 1, len(anchors)), anchors.dtype)
    for bit in range(GROUP):
        sums = np.concatenate([sums, sums + grouped[:, bit, None]], axis=1)
    return sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """The bits of whole numbers in two's complement, highest (the sign) first, packed by
    eight dimensions: planes x rows x groups."""
    planes = int(max(rows.max(initial=0), ~rows.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits((rows >> p & 1).astype(np.uint8), axis=1, bitorder="little") for p in reversed(range(planes))])


def plane_scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The inner products of all anchors with all rows: anchors x rows."""
    out = np.empty((sums.shape[2], planes.shape[1]), np.int64)
    for at in range(0, planes.shape[1], ROWS_AT_ONCE):
        part = slice(at, at + ROWS_AT_ONCE)
        total = 0
        for number, plane in enumerate(planes[:, part]):
            found = sum(table[plane[:, group]] for group, table in enumerate(sums))
            total = -found if number == 0 else 2 * total + found
        out[:, part] = total.T
    return out


def _scores(left: pa.Table, right: pa.Table):
    """A function that gives the scores of all rows for a strip of anchors."""
    rows = matrix(right["vector"])
    anchors = matrix(left["vector"], rows.shape[1])
    width = -(-max(anchors.shape[1], 1) // GROUP) * GROUP
    rows, anchors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (rows, anchors))
    planes = bit_planes(rows)
    fits = width * int(np.abs(anchors).max(initial=0)) * 2 ** len(planes) < 2**31
    anchors = anchors.astype(np.int32 if fits else np.int64)
    return lambda strip: plane_scores(subset_sums(anchors[strip]), planes)


def _positives(count: int):
    def ready(left: pa.Table, right: pa.Table):
        scores = _scores(left, right)
        ids, row_ids, labels, row_labels = (side[c].to_numpy() for c in ("id", "label") for side in (left, right))

        def strip(part: slice) -> pa.Table:
            found = scores(part)
            found[(labels[part, None] != row_labels) | (ids[part, None] == row_ids)] = NOTHING
            anchor, row = first_best(found, count)
            return pa.table({"id": ids[part][anchor], "positive_id": row_ids[row], "positive_score": found[anchor, row]})

        return strip

    return ready


def _negatives(count: int, low: Fraction, high: Fraction):
    def ready(left: pa.Table, right: pa.Table):
        scores = _scores(left, right)
        ids, row_ids, labels, row_labels = (side[c].to_numpy() for c in ("id", "label") for side in (left, right))
        positives = left["positives"].to_pylist()

        def strip(part: slice) -> pa.Table:
            found, mine = scores(part), positives[part]
            found[labels[part, None] == row_labels] = NOTHING
            out = []
            for place in range(max(map(len, mine))):
                has = np.array([at for at, p in enumerate(mine) if len(p) > place])
                pair = [mine[at][place] for at in has]
                own = [p["positive_score"] for p in pair]
                # Whole scores between two fractions: from the one rounded up to the other rounded down.
                least, most = (np.array([[f(p)] for p in own], np.int64) for f in (lambda p: -(-low * p // 1), lambda p: high * p // 1))
                there = found[has]
                there[(there < least) | (there > most)] = NOTHING
                anchor, row = first_best(there, count)
                out.append(pa.table({
                    "anchor_id": ids[part][has][anchor], "positive_id": np.array([p["positive_id"] for p in pair], np.int64)[anchor],
                    "positive_score": np.array(own, np.int64)[anchor], "negative_id": row_ids[row], "negative_score": there[anchor, row],
                }))
            return pa.concat_tables(out)

        return strip

    return ready


def hard_negatives(
    rows: DataFrame, is_anchor: Column, label: Column, positives: int, negatives: int, low: Fraction, high: Fraction, scale: int, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Rows of other labels that are nearly as close to an anchor as its positives are.

    An anchor's positives are the ``positives`` other rows of its label with the highest
    inner products.  For each, the ``negatives`` highest-scoring rows of other labels are
    returned whose scores lie between ``low`` and ``high`` times the positive's score, both
    included: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``.

    Components are taken as floor(scale * x), so scores are whole numbers.  Ties go to the
    smaller id.  Rows with a null id, label or vector, or with a vector that holds nulls or
    numbers that aren't finite, take no part; of rows that share an id, one does.  A shorter
    vector counts as if it went on with zeros.  ``label`` is a whole number.
    """
    vectors = whole_vectors(rows, scale, key, vector, label=label.cast("long"), is_anchor=F.coalesce(is_anchor, F.lit(False)))
    anchors, vectors = vectors.where("is_anchor").drop("is_anchor"), vectors.drop("is_anchor")
    near = over_blocks(anchors, vectors, _positives(positives), "id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id"))
    near = near.withColumn("place", place).where(F.col("place") <= positives).groupBy("id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = over_blocks(
        saved(anchors.join(near, "id")), vectors, _negatives(negatives, low, high),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
