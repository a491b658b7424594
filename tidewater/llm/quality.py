"""A quality classifier without labels: heuristics vote, a model weighs them, a scorer learns.

Some simple rules each call a text good, bad or neither.  How far each can be trusted
follows from how they agree over the whole corpus; the labels they give together train a
linear scorer on hashed shapes of characters, which scores every document in any language.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType

from tidewater.llm.html_text import STOP_WORDS

# Training takes this many distinct texts, those with the smallest hashes.
TRAINING_ROWS = 4000
BUCKETS = 2048
FEATURES = BUCKETS + 5
GOOD, BAD, UNSURE = 2, 0, 1

_BYTES = np.arange(256)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_LOWER = (_BYTES >= ord("a")) & (_BYTES <= ord("z")) | (_BYTES >= 0xC0)
_SYMBOL = np.isin(_BYTES, list(b"#$%&*+/<=>@\\^_`{|}~!"))

# Characters in a shape, and the kind of each character by its code point: letters are 1,
# symbols 15, and the groups below from 2 on.
SHAPE = 6
_GROUPS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\n\v\f\r\u00a0\u3000", ".।。؟۔", ",،、，", ";:；：", "!?！？", "-'’", "\"()[]«»“”", "/", "<>{}=&")
_KIND = np.ones(0x20000, np.uint32)
for _first, _last in ((0, 0x40), (0x5B, 0x60), (0x7B, 0xBF), (0x2000, 0x2E7F), (0x1F000, 0x1FFFF)):
    _KIND[_first : _last + 1] = 15
for _number, _group in enumerate(_GROUPS, 2):
    _KIND[[ord(c) for c in _group]] = _number


def votes(text: str | None) -> list[int]:
    """What each rule says of a text: 2 good, 1 unsure, 0 bad.

    The rules look at symbols, capitals, words that follow themselves and
    for how long, the most frequent word, stop words, the ends of clauses and the length of words.  They are unsure about
    texts of fewer than ten words.
    """
    text = text or ""
    words = text.split()
    n = len(words)
    if n < 10:
        return [UNSURE] * 8
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    upper, lower, symbols = (int(counts[kind].sum()) for kind in (_UPPER, _LOWER, _SYMBOL))
    rule = lambda value, good, bad: GOOD if value <= good else BAD if value >= bad else UNSURE
    stops = sum(w in STOP_WORDS for w in map(str.lower, words)) / n
    repeats = sum(a == b for a, b in zip(words, words[1:], strict=False)) / n
    ends = sum(w[-1] in ".,;:!?" for w in words) / n
    return [
        rule(symbols / len(text), 0.01, 0.06),
        rule(upper / max(1, upper + lower), 0.12, 0.4),
        rule(repeats, 0.03, 0.15),
        GOOD if repeats <= 0.03 else rule(max(len(list(run)) for _, run in groupby(words)), 3, 8),
        rule(Counter(words).most_common(1)[0][1] / n, 0.15, 0.3),
        # A text without any may be in a language that has no list.
        UNSURE if not stops and not text.isascii() else rule(abs(stops - 0.4), 0.3, 0.4),
        rule(abs(ends - 0.15), 0.12, 0.35),
        rule(abs((upper + lower) / n - 5.5), 2.5, 6),
    ]


def hashed_features(text: str | None) -> np.ndarray:
    """The share of each bucket among the hashed shapes of six characters of a text, and how
    much falls to the fullest 4, 8, 16 and 32 buckets of its triples of characters, which is
    more where a text repeats itself.

    A shape says of each character only whether it is a letter, a capital, a digit and so
    on, so that what is learnt in one language holds in others.  Shares of a short text say
    little: all are scaled down for it, and the scale is the last feature."""
    text = text or ""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _KIND[np.minimum(points, len(_KIND) - 1)]
    if len(kinds) < SHAPE:
        return np.zeros(FEATURES, np.float32)
    buckets = lambda codes: np.bincount((codes * np.uint32(2654435761)) >> np.uint32(21), minlength=BUCKETS) / len(codes)
    repeats = buckets((points[:-2] * np.uint32(0x10DCD) + points[1:-1]) * np.uint32(0x10DCD) + points[2:])
    fullest = np.sort(np.partition(repeats, -32)[-32:])[::-1].cumsum()[[3, 7, 15, 31]]
    shapes = np.zeros(len(kinds) - SHAPE + 1, np.uint32)
    for at in range(SHAPE):
        shapes = shapes << np.uint32(4) | kinds[at : at + len(shapes)]
    trust = len(points) / (len(points) + 300)
    return (np.concatenate((np.sqrt(buckets(shapes)), fullest * 10, [1])) * trust).astype(np.float32)


def label_model(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """The probability that a text with each pattern of votes is good.

    Expectation-maximisation: given the labels, how often each rule is right about good and
    about bad texts; given that, the labels.  Rules are taken as independent of each other,
    and one that is unsure says nothing.  At first, a text is as good as few rules object.
    """
    against = (patterns == BAD).sum(axis=1)
    good = np.choose(np.minimum(against, 2), [0.95, 0.5, 0.05])
    choices = patterns[:, :, None] == np.array([BAD, GOOD])
    for _ in range(steps):
        share = (good @ counts + 1) / (counts.sum() + 2)
        log_odds = np.full(len(good), np.log(share) - np.log1p(-share))
        for weight, sign in ((good * counts, 1), ((1 - good) * counts, -1)):
            rate = np.einsum("p,pjv->jv", weight, choices) + 1
            log_odds += sign * np.einsum("pjv,jv->p", choices, np.log(rate / rate.sum(axis=1, keepdims=True)))
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return good


def fit_linear(features: np.ndarray, target: np.ndarray, steps: int = 120) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, by gradient steps with momentum."""
    middle, spread = features.mean(axis=0), features.std(axis=0) + np.float32(0.01)
    scaled, target = ((features - middle) / spread).astype(np.float32), target.astype(np.float32)
    rate = np.float32(4 / (1 + (scaled**2).sum(axis=1).mean()))
    slopes, pull, shift, lift = np.zeros(features.shape[1], np.float32), np.zeros(features.shape[1], np.float32), 0.0, 0.0
    for _ in range(steps):
        error = target - 1 / (1 + np.exp(-np.clip(scaled @ slopes + np.float32(shift), -30, 30)))
        pull = np.float32(0.9) * pull + rate * (error @ scaled / np.float32(len(target)) - np.float32(1e-3) * slopes)
        lift = 0.9 * lift + 0.2 * float(error.mean())
        slopes, shift = slopes + pull, shift + lift
    return slopes / spread, float(shift - slopes @ (middle / spread))


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features, and what is added to their sum."""

    weights: np.ndarray
    shift: float

    def score(self, text: str | None) -> float:
        """How likely a text is good, from 0 to 1."""
        return float(1 / (1 + np.exp(-np.clip(hashed_features(text) @ self.weights + self.shift, -30, 30))))


def train_quality_model(docs: DataFrame, text: str = "text", training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn the model from all documents.

    The rules vote on every document; only the number of documents with each pattern of
    votes (at most 6,561) reaches the driver.  The scorer is trained on the
    ``training_rows`` distinct texts with the smallest hashes, or on all if there are fewer,
    however many rows and copies there are.  Without any documents, every text gets the score 0.5.
    """
    vote = F.pandas_udf(lambda texts: pd.Series([votes(t) for t in texts]), ArrayType(IntegerType()))
    place = F.xxhash64(F.lit("training"), F.col(text))
    # Equal texts have equal votes, so the distinct texts of all patterns add up.
    seen = docs.select(vote(F.col(text)).alias("votes"), place.alias("place")).groupBy("votes").agg(F.count(F.lit(1)).alias("count"), F.approx_count_distinct("place", 0.02).alias("texts")).collect()
    if not seen:
        return QualityModel(np.zeros(FEATURES), 0.0)
    counts = np.array([r["count"] for r in seen], float)
    good = label_model(np.array([r["votes"] for r in seen]), counts)
    label = {tuple(r["votes"]): p for r, p in zip(seen, good, strict=True)}

    features = F.pandas_udf(lambda texts: pd.Series([hashed_features(t) for t in texts]), ArrayType(FloatType()))
    # A range of hashes with somewhat more texts than needed, since their number is an estimate; the surplus is cut off below.
    share = (1.25 * training_rows + 100) / max(1, sum(r["texts"] for r in seen))
    last = min(2**63 - 1, int(share * 2**64) - 2**63)
    # Copies are chosen together, however many there are; one of them is enough.
    chosen = docs.where(place <= F.lit(last)).select(text).distinct()
    sample = chosen.select(place.alias("place"), vote(F.col(text)).alias("votes"), features(F.col(text)).alias("features")).toArrow().sort_by("place").slice(0, training_rows)
    matrix = sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    return QualityModel(*fit_linear(matrix, np.array([label[tuple(v)] for v in sample["votes"].to_pylist()])))


def with_quality(docs: DataFrame, text: str = "text", name: str = "quality", model: QualityModel | None = None) -> DataFrame:
    """Add a score from 0 (bad) to 1 (good) for each whole text.

    The model is trained on ``docs`` unless one is given.  Null counts as empty, and equal
    texts have equal scores.
    """
    model = model or train_quality_model(docs, text)
    score = F.pandas_udf(lambda texts: pd.Series([model.score(t) for t in texts], dtype=float), DoubleType())
    return docs.withColumn(name, score(F.col(text)))
