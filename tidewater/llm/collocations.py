"""Phrases whose words occur together more often than their parts would suggest.

Phrases are counted length by length.  The counts form streams that are kept in order of
the phrase without its last word (prefix order) and without its first word (suffix order).
Sort-merge joins run through two such streams in step: the counts of a phrase's left and
right parts, and of the longer phrases around it, come from neighbouring rows, without a
hash table that would have to hold all phrases.

Only phrases that are frequent enough are kept from one length to the next, as a phrase is
never more frequent than its parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.frames import saved

# Bytes of a text as they are counted: A-Z are small, and everything that ends a piece is a
# line feed.  Bytes of longer UTF-8 characters are never among these.
COUNTED_AS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)
# Text that is counted at a time, in bytes.
CHUNK = 1 << 20
# Bits of the table that screens phrases by their parts (8 MB).  If there are very many
# frequent phrases it lets more rare ones through to the exact count, and nothing is lost.
SCREEN_BITS = 1 << 26
# Parts of a language's phrases that are ranked apart before the best of all are ranked.
PARTS = 64


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of their first words and their last word."""
    x = (left * np.uint64(0x9E3779B97F4A7C15)) ^ right
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _hashes(texts: pa.Array) -> np.ndarray:
    """Hashes of many short texts: the bytes of each as the digits of a number, mixed."""
    if not len(texts):
        return np.zeros(0, np.uint64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    digits = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]
    ends -= ends[0]
    lengths = np.diff(ends)
    powers = np.cumprod(np.full(lengths.max(), 0x9FB21C651E98DF25, np.uint64))
    sums = np.zeros(len(digits) + 1, np.uint64)
    np.cumsum((digits + np.uint64(1)) * powers[np.arange(len(digits)) - np.repeat(ends[:-1], lengths)], out=sums[1:])
    return _joined(np.diff(sums[ends]), np.uint64(0))


def _place(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(38)).astype(np.int64) % SCREEN_BITS


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch of texts in small letters with line feeds between pieces, in parts that hold
    about as much text as is counted at a time."""
    texts = batch["text"]
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    cuts = [0, *(np.flatnonzero(np.diff(ends[1:] // CHUNK)) + 1), len(texts)]
    for start, end in pairwise(cuts):
        own = ends[start : end + 1]
        counted = bytes(memoryview(data or b"")[own[0] : own[-1]]).translate(COUNTED_AS)
        part = pa.Array.from_buffers(texts.type, end - start, [None, pa.py_buffer(own - own[0]), pa.py_buffer(counted)])
        yield pa.RecordBatch.from_arrays([batch["lang"].slice(start, end - start), part], ["lang", "text"])


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys, a place of each, and for every place the number of its key."""
    coded = pa.array(keys).dictionary_encode()
    found, group_of = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    place = np.empty(len(found), np.int64)
    place[group_of] = np.arange(len(keys))
    return found, place, group_of


def _count_chunk(chunk: pa.Table, length: int, screen: np.ndarray | None) -> pa.RecordBatch:
    """Counts of the phrases of ``length`` words in texts from ``_parts``, without those that
    have a part that isn't on the screen.  For single words, a null phrase has their total."""
    pieces = pc.split_pattern(chunk["text"].combine_chunks(), "\n")
    split = pc.ascii_split_whitespace(pieces.flatten())
    words, piece = split.flatten(), pc.list_parent_indices(split).to_numpy()
    there = pc.greater(pc.binary_length(words), 0)
    words, piece = words.filter(there).dictionary_encode(), piece[there.to_numpy(zero_copy_only=False)]
    langs = chunk["lang"].combine_chunks().dictionary_encode()
    text_of = pc.list_parent_indices(pieces).to_numpy()
    lang, word = langs.indices.to_numpy()[text_of[piece]].astype(np.int64), words.indices.to_numpy().astype(np.int64)
    names, size = words.dictionary, max(len(words.dictionary), 1)
    hashes = _hashes(names) if length > 1 else None
    # Every start of a phrase has a group: phrases in the same group have the same words.
    start = np.arange(len(word))
    group, hashed = lang, _hashes(langs.dictionary)
    for n in range(length):
        if n:
            start = start[piece[np.minimum(start + n, len(piece) - 1)] == piece[start]]
            start = start[start + n < len(piece)]
        found, place, group_of = _groups(group[start] * size + word[start + n])
        if length > 1:
            hashed = _joined(hashed[found // size], hashes[found % size])
        group = np.zeros(len(word), np.int64)
        group[start] = group_of
        if n == length - 2:
            # Both parts of a phrase, without its last and without its first word, have to be frequent.
            known = np.zeros(len(word) + 1, bool)
            known[start] = screen[_place(hashed) >> 3][group_of] >> (_place(hashed) & 7)[group_of] & 1
            start = start[known[start] & known[start + 1]]
    counts = np.bincount(group_of, minlength=len(found))
    first = start[place]
    text = pc.binary_join_element_wise(*(names.take(pa.array(word[first + n])) for n in range(length)), " ")
    lang_of = langs.dictionary.take(pa.array(lang[first]))
    out = [lang_of, text, pa.array(counts, pa.int64())]
    if length == 1:
        out = [pa.concat_arrays([a, b]) for a, b in zip(out, (langs.dictionary, pa.nulls(len(langs.dictionary), pa.string()), pa.array(np.bincount(lang, minlength=len(langs.dictionary)), pa.int64())), strict=True)]
    return pa.RecordBatch.from_arrays(out, ["lang", "phrase", "count"])


def _screen(phrases: DataFrame) -> np.ndarray:
    """A table of bits that has the bit of every phrase set; its size is fixed."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = pc.split_pattern(batch["phrase"], " ")
            hashed, words, starts = _hashes(batch["lang"]), _hashes(split.flatten()), split.offsets.to_numpy()
            for n in range(int(np.diff(starts).max(initial=0))):
                hashed = _joined(hashed, words[starts[:-1] + n])
            yield pa.RecordBatch.from_arrays([pa.array(_place(hashed))], ["place"])

    place = phrases.select("lang", "phrase").mapInArrow(places, "place long")
    parts = place.groupBy(F.expr("place div 64").alias("part")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 AS int))")).alias("bits")).toArrow()
    table = np.zeros(SCREEN_BITS // 64, np.int64)
    table[parts["part"].to_numpy()] = parts["bits"].to_numpy()
    return table.view(np.uint8)


def _counted(texts: DataFrame, length: int, shorter: DataFrame | None) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of the phrases of ``length`` words."""
    screen = None if shorter is None else texts.sparkSession.sparkContext.broadcast(_screen(shorter))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in chain.from_iterable(map(_parts, batches)):
            held.append(part)
            size += part.nbytes
            if size >= CHUNK:
                yield _count_chunk(pa.Table.from_batches(held), length, screen and screen.value)
                held, size = [], 0
        if held:
            yield _count_chunk(pa.Table.from_batches(held), length, screen and screen.value)

    return texts.mapInArrow(count, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def frequent_phrases(docs: DataFrame, longest: int, least: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """Phrases of up to ``longest`` words that occur at least ``least`` times in a language:
    ``lang``, ``phrase``, ``words`` and ``count``, and a null phrase with all words' total.

    Capital letters A-Z count as small.  A phrase doesn't reach over punctuation or line
    ends.  A null language is ``und``, and a null text is empty.
    """
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    levels = []
    for length in range(1, longest + 1):
        found = _counted(texts, length, levels[-1].where("phrase IS NOT NULL") if levels else None)
        levels.append(saved(found.where((F.col("count") >= least) | F.col("phrase").isNull()).withColumn("words", F.lit(length))))
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def scored_phrases(counted: DataFrame, top: int, absorbed: int) -> DataFrame:
    """The best phrases of each language, given the table of ``frequent_phrases``."""
    phrases = counted.where("phrase IS NOT NULL")
    totals = counted.where("phrase IS NULL").select("lang", F.col("count").alias("total"))
    split = F.split("phrase", " ")
    candidates = phrases.where("words > 1").withColumn("split", split)
    part = lambda first, count: F.array_join(F.slice("split", first, count), " ")

    # Each candidate in prefix order and in suffix order stands beside the phrases it extends.
    longer = candidates.where("words > 2")
    around = longer.select("lang", part(F.lit(1), F.col("words") - 1).alias("phrase"), "count").union(longer.select("lang", part(F.lit(2), F.col("words") - 1).alias("phrase"), "count"))
    extension = around.groupBy("lang", "phrase").agg(F.max("count").alias("extension"))
    kept = candidates.join(extension.hint("merge"), ["lang", "phrase"], "left").where(F.coalesce(F.col("extension") * 100 < F.col("count") * absorbed, F.lit(True)))

    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "count", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("words")).alias("right"))
    for side in ("left", "right"):
        counts = phrases.select("lang", F.col("phrase").alias(side), F.col("count").alias(f"{side}_count"))
        cuts = cuts.join(counts.hint("merge"), ["lang", side])
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    cuts = cuts.withColumn("over", F.lit(1_000_000).cast("decimal(7,0)") * (exact("count") * exact("count"))).withColumn("under", exact("left_count") * exact("right_count"))
    lowest = F.min(F.struct(F.expr("over div under").alias("score"), "cut", "left_count", "right_count")).alias("lowest")
    scored = cuts.groupBy("lang", "phrase", "count").agg(lowest).select("lang", "phrase", "count", "lowest.left_count", "lowest.right_count", "lowest.score")

    # The best of each part of a language first, so that no task ranks a whole language.
    best = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for group in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("count"), "phrase"))
        best = best.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "count", "left_count", "right_count", "total", "score")


def collocations(docs: DataFrame, top: int, longest: int = 3, least: int = 10, absorbed: int = 50, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language whose words belong together: ``lang``, ``rank``
    from 1, ``phrase``, ``count``, ``left_count``, ``right_count``, ``total`` and ``score``.

    A phrase of 2 to ``longest`` words that occurs ``count`` >= ``least`` times is cut in two
    where floor(1,000,000 * count^2 / (left_count * right_count)) is lowest, at the first such
    place; that is its score.  ``total`` is the number of words in the language.  A phrase is
    dropped if a longer one around it occurs at least ``absorbed`` % as often.  Order is by
    score, then count, both descending, then phrase.  See ``frequent_phrases`` for odd texts.
    """
    return scored_phrases(frequent_phrases(docs, longest, least, text, lang), top, absorbed)
