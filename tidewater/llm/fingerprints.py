"""Document fingerprints from statistically improbable features.

Every window of a few bytes of a text has an entropy.  Most windows of a language have
about the same; the rare ones mark a document.  The rarest window of each neighbourhood is
a feature; features go into Bloom filters, a new one whenever the last is full.  Texts
that share passages share features, and so the bits of some filters.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 16  # bytes of a feature
NEIGHBOURS = 16  # windows that compete
WINS = 5  # neighbourhoods that a window must win to be a feature
FILTER_BITS = 2048
FILTER_FEATURES = 160  # a filter with so many features is full
BITS_PER_FEATURE = 5
# Texts are worked through in blocks of so many bytes, so that memory doesn't grow with them.
BLOCK = 1 << 16

# Entropy of a window times its length, in 1/1024 bits: what the n-th equal byte adds.
_COUNTS = np.arange(WINDOW + 2)
_WEIGHT = np.rint(1024 * _COUNTS * np.log2(np.maximum(_COUNTS, 1))).astype(np.int32)
_ADDS = np.diff(_WEIGHT)
# Windows of running prose mostly have about this entropy (bits a byte); the further off, the
# rarer.  The table has a rank, 0 for the rarest, for each possible sum of weights.
_COMMON = 3.15
_RANK = np.maximum(0, 255 - np.rint(128 * np.abs(np.log2(WINDOW) - np.arange(_WEIGHT[WINDOW] / 256 + 1) / (4 * WINDOW) - _COMMON))).astype(np.int32)
_RANK[-1] = 256  # one byte repeated


def window_rarity(data: np.ndarray) -> np.ndarray:
    """How common the entropy of each window of ``data`` is: 0 is the rarest.

    The entropy of a window follows from that of the window before it, by the byte that
    leaves and the one that enters.  How often these two occur in the window is counted
    for all windows at once.
    """
    n = len(data)
    before, after = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for back in range(1, WINDOW):
        same = np.equal(data[back:], data[:-back]).view(np.uint8)
        before[back:] += same
        after[:-back] += same
    first = _WEIGHT[np.bincount(data[:WINDOW], minlength=256)].sum()
    change = _ADDS[before[WINDOW:]] - _ADDS[after[: n - WINDOW]]
    repeats = np.concatenate(([first], change)).cumsum(dtype=np.int32)
    return _RANK[repeats >> 8]


def _hashes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the window at each place."""
    words = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[at].copy().view("<u8")
    mixed = (words[:, 0] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[:, 0] >> np.uint64(29))
    mixed = (mixed + words[:, 1]) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x165667B19E3779F9)
    return mixed ^ (mixed >> np.uint64(32))


def features(text: bytes) -> np.ndarray:
    """The hashes of the selected windows of a text, in order.

    A text shorter than a window is one feature, and so is the rarest window of a text in
    which no other is chosen.  A run of one byte says nothing and counts as common.
    """
    if len(text) < WINDOW:
        text = text.ljust(WINDOW, b"\0")
    data, found, rarest = np.frombuffer(text, np.uint8), [], None
    margin = NEIGHBOURS - 1
    for start in range(0, len(data) - WINDOW + 1, BLOCK):
        # The windows from ``start`` on, with those on either side that compete with them.
        low = max(0, start - margin)
        rank = window_rarity(data[low : start + BLOCK + margin + WINDOW - 1])
        key = (rank << 20) + np.arange(len(rank), dtype=np.int32)  # of equally rare windows the first wins
        best, width = key, 1
        while width < NEIGHBOURS and len(best) > width:
            best, width = np.minimum(best[:-width], best[width:]), 2 * width
        wins = np.bincount(best & 0xFFFFF, minlength=len(rank))
        own = slice(start - low, start - low + BLOCK)
        found.append(np.flatnonzero(wins[own] >= WINS) + start)
        least = int(key[own].min())
        rarest = min(rarest or (256, 0), (least >> 20, low + (least & 0xFFFFF)))
    chosen = np.concatenate(found)
    return _hashes(data, chosen if len(chosen) else np.array([rarest[1]]))


@dataclass(frozen=True)
class Digest:
    """Chained Bloom filters (a row of bits each) and the number of features in each."""

    filters: np.ndarray
    counts: np.ndarray

    def text(self) -> str:
        """Base64 of the counts and filters: about four bytes for every hundred of the text."""
        head = len(self.counts).to_bytes(4, "little")
        return base64.b64encode(head + self.counts.astype("<u2").tobytes() + np.packbits(self.filters, axis=1).tobytes()).decode()


def digest(text: str | None) -> Digest:
    """The fingerprint of a whole text; equal texts have equal ones, null counts as empty."""
    hashes = features((text or "").encode("utf-8", "surrogatepass"))
    chain = -(-len(hashes) // FILTER_FEATURES)
    filters = np.zeros((chain, FILTER_BITS), bool)
    row = np.arange(len(hashes)) // FILTER_FEATURES
    for k in range(BITS_PER_FEATURE):
        filters[row, (hashes >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = True
    return Digest(filters, np.bincount(row, minlength=chain))


def likeness(a: Digest, b: Digest) -> float:
    """How much of the shorter fingerprint is found in the other, from 0 to 1.

    Each of its filters counts as much as its best match.  The common bits of two filters
    are counted from what chance would give, up to as many as the emptier filter has.
    """
    if (len(b.counts), b.counts.sum()) < (len(a.counts), a.counts.sum()):
        a, b = b, a
    common = a.filters.astype(np.float32) @ b.filters.astype(np.float32).T
    bits_a, bits_b = a.filters.sum(axis=1)[:, None], b.filters.sum(axis=1)[None, :]
    chance, most = bits_a * bits_b / FILTER_BITS, np.minimum(bits_a, bits_b)
    # Three standard deviations above chance is where a likeness starts.
    least = np.minimum(chance + 3 * np.sqrt(chance), most - 1)
    score = np.clip((common - least) / (most - least), 0, 1)
    return float(np.average(score.max(axis=1), weights=a.counts))


def _edited(text: str, following: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text, an edited copy of it and the next document.

    Documents are taken by descending ``key``, the first follows the last, and null keys
    come last.  In the edited copy the last half of the characters is replaced by as many
    from the start of the next document.  Returns ``id``, ``n_chars``, ``edited``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.  Of equal
    keys, the order of the texts decides.  A single document follows itself.

    Texts are shuffled once, into ranges of the key.  The first document of each range is
    dealt to the range before it too, so that every task can work through its documents
    one by one and no text is held longer than its neighbour.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.percentile_approx(key, [i / tasks for i in range(1, tasks + 1)], 100 * tasks)).first()[0] or []
    cuts = sorted(set(cuts))  # ids of documents, the largest last
    ends = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<long>")
    own = F.coalesce(F.size(F.filter(ends, lambda c: c < F.col(key))), F.lit(0))
    # A document whose id ends a range is the next one for the range above; the last is so for range 0.
    after = F.when(F.col(key).isin(cuts), F.pmod(own + 1, F.lit(max(1, len(cuts))))) if cuts else F.when(F.lit(True), F.lit(0))
    dealt = (
        docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"), F.when(F.col(key).isNull(), 0).otherwise(own).alias("own"), after.alias("after"))
        .withColumn("at", F.explode(F.array_compact(F.array(F.struct(F.col("own").alias("range"), F.lit(False).alias("borrowed")), F.when(F.col("after").isNotNull(), F.struct(F.col("after").alias("range"), F.lit(True).alias("borrowed")))))))
        .select("at.range", "at.borrowed", "id", "text")
        .repartitionById(max(1, len(cuts)), F.col("range"))
        .sortWithinPartitions("range", "borrowed", F.desc_nulls_last("id"), "text")
    )

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            out = []
            for group, borrowed, id_, current in zip(*(batch.column(i) for i in range(4)), strict=True):
                group, borrowed, current = group.as_py(), borrowed.as_py(), current.as_py()
                fingerprint = digest(current) if not borrowed or waiting and waiting[0] == group else None
                if waiting and waiting[0] == group:
                    edited = _edited(waiting[2], current)
                    near = digest(edited)
                    out.append((waiting[1], len(waiting[2]), edited, waiting[3].text(), near.text(), likeness(waiting[3], near), likeness(waiting[3], fingerprint)))
                waiting = None if borrowed else (group, id_.as_py(), current, fingerprint)
            yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=names), schema=schema, preserve_index=False)

    kind = docs.schema[key].dataType
    from pyspark.sql.pandas.types import to_arrow_type

    names = ["id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    schema = pa.schema(list(zip(names, [to_arrow_type(kind), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()], strict=True)))
    return dealt.mapInArrow(walk, f"id {kind.simpleString()}, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
