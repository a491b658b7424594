"""Byte-pair encoding of whole texts, and decoding.

A tokenizer splits a text before it merges pairs, so most texts fall into short units.
What stays unsplit can be very long: scripts without spaces, encoded data, junk.  Its
merges run through the whole, so it is encoded as a tree: the halves on their own, and
then the joins anew, in windows that grow until their ends agree with either half.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tokenizing import REMEMBERED_CHARS, UNITS, batches_by_bytes, library_threads, load_tokenizer, read_definition, remembered

# An unsplit run with more characters than this is halved.
LEAF_CHARS = REMEMBERED_CHARS
# A window starts with this many tokens on either side of a join (more than a special token
# has characters), and its ends must agree in so many.
WINDOW_TOKENS = 32
AGREE_TOKENS = 4


@dataclass
class _Part:
    """Tokens of a stretch of a text, with the characters that each covers."""

    start: int
    end: int
    ids: list[int]
    spans: list[tuple[int, int]]


def _encode_parts(tokenizer, texts: list[str], starts: list[int]) -> list[_Part]:
    with library_threads():
        found = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [_Part(at, at + len(t), e.ids, [(i + at, j + at) for i, j in e.offsets]) for t, e, at in zip(texts, found, starts, strict=True)]


def _window(left: _Part, right: _Part, tokens: int) -> tuple[int, int]:
    """The stretch that the last ``tokens`` of the left and the first of the right part cover."""
    start = left.spans[-tokens][0] if tokens < len(left.ids) else left.start
    return start, right.spans[tokens - 1][1] if tokens < len(right.ids) else right.end


def _joined(left: _Part, right: _Part, tokens: int, window: _Part) -> _Part | None:
    """Both parts with the window's tokens around their join, if its ends agree with them."""
    i, j, n = max(0, len(left.ids) - tokens), min(len(right.ids), tokens), AGREE_TOKENS
    head = i == 0 or (window.ids[:n], window.spans[:n]) == (left.ids[i : i + n], left.spans[i : i + n])
    tail = j == len(right.ids) or (window.ids[-n:], window.spans[-n:]) == (right.ids[j - n : j], right.spans[j - n : j])
    if head and tail:
        return _Part(left.start, right.end, left.ids[:i] + window.ids + right.ids[j:], left.spans[:i] + window.spans + right.spans[j:])
    return None


def encode_long(tokenizer, texts: list[str], leaf: int = LEAF_CHARS) -> list[list[int]]:
    """The tokens of long texts, by tree concatenation.

    All halves of all texts are encoded together, and so are all windows of a level.
    """
    cuts = []
    for text in texts:
        pieces = 1 << max(0, (-(-len(text) // leaf) - 1).bit_length())
        cuts.append([len(text) * k // pieces for k in range(pieces + 1)])
    leaves = iter(_encode_parts(tokenizer, [t[i:j] for t, c in zip(texts, cuts, strict=True) for i, j in zip(c, c[1:], strict=False)], [i for c in cuts for i in c[:-1]]))
    parts = [[next(leaves) for _ in c[1:]] for c in cuts]
    while any(len(own) > 1 for own in parts):
        joins = {(k, at): WINDOW_TOKENS for k, own in enumerate(parts) for at in range(0, len(own) - 1, 2)}
        merged: dict[tuple[int, int], _Part] = {}
        while joins:
            spans = [_window(parts[k][at], parts[k][at + 1], tokens) for (k, at), tokens in joins.items()]
            windows = _encode_parts(tokenizer, [texts[k][i:j] for (k, _), (i, j) in zip(joins, spans, strict=True)], [i for i, _ in spans])
            found = {(k, at): _joined(parts[k][at], parts[k][at + 1], joins[k, at], window) for (k, at), window in zip(joins, windows, strict=True)}
            merged |= {join: part for join, part in found.items() if part}
            joins = {join: 2 * joins[join] for join, part in found.items() if not part}
        parts = [[merged[k, at] for at in range(0, len(own), 2)] if len(own) > 1 else own for k, own in enumerate(parts)]
    return [own[0].ids for own in parts]


def encode_texts(texts: Iterable[str | None], definition: str, leaf: int = LEAF_CHARS) -> Iterator[np.ndarray]:
    """The token ids of each text, as the tokenizer gives them for the whole text."""
    tokenizer, known = load_tokenizer(definition), remembered("ids", definition)
    for batch in batches_by_bytes(texts):
        known.make_room()
        units = [UNITS.findall(text) for text in batch]
        new = set().union(*units).difference(known)
        short, long = [u for u in new if len(u) <= leaf], [u for u in new if len(u) > leaf]
        # Tokens are kept as bytes, which take little room and are joined fast.
        packed = lambda ids: np.array(ids, np.int32).tobytes()
        known.add(short, (packed(e.ids) for e in tokenizer.encode_batch_fast(short, add_special_tokens=False)))
        rare = {unit: packed(ids) for unit, ids in zip(long, encode_long(tokenizer, long, leaf), strict=True)} if long else {}
        find = (lambda unit, rare=rare: rare[unit] if unit in rare else known[unit]) if rare else known.__getitem__
        for own in units:
            yield np.frombuffer(b"".join(map(find, own)), np.int32)


def with_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Encode each whole text and decode it again: adds ``token_ids`` and ``decoded``.

    ``tokenizer_path`` names a JSON definition of a BPE tokenizer that splits on white
    space; the driver reads it and sends it to the executors.  No special tokens are
    added, and those in a text are kept when decoding.  A null or empty text has no tokens
    and decodes to an empty text.
    """
    definition = read_definition(tokenizer_path)

    @F.pandas_udf("token_ids array<int>, decoded string")
    def encode(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # Results go back in small batches, so that a worker never holds those of many texts.
        tokenizer = load_tokenizer(definition)
        for texts in columns:
            for batch in batches_by_bytes(texts):
                ids = list(encode_texts(batch, definition))
                yield pd.DataFrame({"token_ids": ids, "decoded": [tokenizer.decode(own.tolist(), skip_special_tokens=False) for own in ids]})

    return docs.withColumn("encoded_text", encode(F.col(text))).withColumns({"token_ids": F.col("encoded_text.token_ids"), "decoded": F.col("encoded_text.decoded")}).drop("encoded_text")
