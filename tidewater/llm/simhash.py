"""Near-duplicates by SimHash fingerprints and a hierarchical index in Gray order."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidewater.llm.components import connected_components
from tidewater.llm.frames import only_rows, row_digest, saved

# Bits are cut into this many equal bands; the index leaves as many free as bits may differ.
BANDS = 8
# Children of a node of the index.
FAN_OUT = 8
# Node pairs that are expanded at once.
PAIRS_AT_ONCE = 1 << 18


def simhash(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of one text, as an unsigned number.

    A-Z are lower-cased; words are runs without ASCII white space; shingles of ``shingle``
    words are joined by a space and count as often as they occur.  A text with fewer words
    is one shingle, one without words has the fingerprint zero.  A bit is set if it is set
    in more than half of the shingles' hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), dtype="<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_simhash(docs: DataFrame, text: str = "text", shingle: int = 3, name: str = "simhash") -> DataFrame:
    """Add the fingerprint of each text as a long (its bits, read as a signed number)."""

    @F.pandas_udf(LongType())
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn(name, fingerprint(F.col(text)))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the order in which neighbours differ by one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the sets of linked members; each set keeps its first member as its root."""
    while True:
        low = np.minimum(root[i], root[j])
        merged = root.copy()
        np.minimum.at(merged, root[i], low)
        np.minimum.at(merged, root[j], low)
        while not np.array_equal(merged, merged[merged]):
            merged = merged[merged]
        if np.array_equal(merged, root):
            return root
        root = merged


def index_links(groups: list[np.ndarray], distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Link the codes of each group that lie within ``distance`` bits of each other.

    The codes of a group are sorted by Gray rank, so that neighbours share most bits.  A
    node above ``FAN_OUT`` neighbours keeps the bits that all codes below it share, and
    which bits these are.  The index is joined with itself from the top: the differences
    between the shared bits of two nodes are a lower bound for all pairs below, so a pair
    of nodes beyond the distance is pruned with all that it holds.

    Returns pairs (code, first code of its set), enough to connect what is linked.
    """
    sizes = np.array([len(g) for g in groups])
    group = np.repeat(np.arange(len(groups)), sizes)
    codes = np.concatenate(groups).view(np.uint64)
    order = np.lexsort((gray_rank(codes), group))
    codes = codes[order]
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    levels = [(codes, codes, np.arange(len(codes)), np.ones(len(codes), np.int64))]
    while len(levels[-1][0]) > len(groups):
        every, some = levels[-1][:2]
        starts = np.flatnonzero(place % FAN_OUT == 0)
        levels.append((np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts), starts, np.diff(np.append(starts, len(every)))))
        place = place[starts] // FAN_OUT
    root = np.arange(len(codes))
    tops = np.arange(len(groups))
    waiting = [(len(levels) - 1, tops, tops)]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > PAIRS_AT_ONCE:
            waiting += [(level, a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]), (level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:])]
            continue
        every, some, first, count = levels[level]
        shared = ~(every[a] ^ some[a]) & ~(every[b] ^ some[b])
        near = np.bitwise_count((every[a] ^ every[b]) & shared) <= distance
        a, b = a[near], b[near]
        if level == 0:
            root = _join_roots(root, a[a != b], b[a != b])
            continue
        pairs = count[a] * count[b]
        which = np.repeat(np.arange(len(a)), pairs)
        at = np.arange(len(which)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        left, right = first[a][which] + at // count[b][which], first[b][which] + at % count[b][which]
        half = left <= right
        waiting.append((level - 1, left[half], right[half]))
    linked = np.flatnonzero(root != np.arange(len(root)))
    return codes[linked].view(np.int64), codes[root[linked]].view(np.int64)


def near_links(codes: DataFrame, distance: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect all codes within ``distance`` bits of each other.

    ``codes`` has one long column without repeats.  Two codes that differ in at most
    ``distance`` bits are equal in all but ``distance`` of the bands, so the codes are
    grouped by the rest, once for each choice of free bands, and each group gets its own
    index.  A group can't be large: with eight bands and two bits it holds at most 65,536
    codes, however many near copies there are.
    """
    if not 0 <= distance <= BANDS // 2:
        raise ValueError(f"distance must lie between 0 and {BANDS // 2}")
    width = 64 // BANDS
    masks = []
    for free in combinations(range(BANDS), distance):
        bits = ~sum(((1 << width) - 1) << (width * band) for band in free) & ((1 << 64) - 1)
        masks.append(bits - (1 << 64) if bits >> 63 else bits)
    name = codes.columns[0]
    buckets = (
        codes.withColumn("mask", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])))
        .groupBy("mask", F.col(name).bitwiseAND(F.col("mask")).alias("bits"))
        .agg(F.collect_list(name).alias("codes"))
        .where(F.size("codes") > 1)
        .select("codes")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
            groups = [flat[i:j] for i, j in zip(ends[:-1], ends[1:], strict=True)]
            if groups:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in index_links(groups, distance)], ["a", "b"])

    return buckets.mapInArrow(search, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """The group of near-duplicates of each row: ``id``, ``digest``, ``simhash``, ``root``
    and ``component``.

    Rows belong together if a chain of fingerprints leads from one to the other in which
    neighbours differ in at most ``distance`` bits.  ``root`` is the least fingerprint of
    the group, ``component`` its least id.  Texts without words all have the fingerprint
    zero and are linked like any other.  Null ids are never the least unless all are null.
    ``digest`` tells rows apart that share an id.
    """
    rows = saved(with_simhash(docs.select(F.col(key).alias("id"), row_digest(docs).alias("digest"), F.col(text).alias("text")), "text", shingle).drop("text"))
    least = saved(rows.groupBy("simhash").agg(F.min("id").alias("least")))
    roots = connected_components(near_links(least.select("simhash"), distance)).withColumnRenamed("node", "simhash")
    marked = saved(least.join(roots, "simhash", "left").withColumn("root", F.coalesce("root", "simhash")))
    named = marked.join(marked.groupBy("root").agg(F.min("least").alias("component")), "root")
    return rows.join(named.select("simhash", "root", "component"), "simhash")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """Keep one row of each group of near-duplicates: that with the least id.

    Of rows that share this id, one stays.  Columns are those of ``docs``.
    """
    groups = near_duplicate_groups(docs, key, text, shingle, distance)
    first = F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "digest")).alias("first")
    return only_rows(docs, groups.groupBy("root").agg(first).select("first.id", "first.digest"), key)
