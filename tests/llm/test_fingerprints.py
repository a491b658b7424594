import random

import numpy as np
from rows import documents, empty

from tidewater.llm import fingerprints as fp


def test_entropy_of_each_window():
    data = np.frombuffer(("The quick brown fox " * 3 + "a" * 40 + "0123456789abcdefXYZ").encode(), np.uint8)

    def rank(window):
        counts = np.unique(window, return_counts=True)[1]
        return fp._RANK[int(fp._WEIGHT[counts].sum()) >> 8]

    want = [rank(data[i : i + fp.WINDOW]) for i in range(len(data) - fp.WINDOW + 1)]
    assert fp.window_rarity(data).tolist() == want


def test_blocks_do_not_change_the_features(monkeypatch):
    rng = random.Random(4)
    text = " ".join("".join(rng.choice("etaoinshr") for _ in range(rng.randint(1, 9))) for _ in range(3000)).encode()
    whole = fp.features(text)
    for block in (64, 1000):
        monkeypatch.setattr(fp, "BLOCK", block)
        assert fp.features(text).tolist() == whole.tolist()


def test_likeness_follows_shared_text():
    rng = random.Random(6)
    words = lambda n: " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(1, 9))) for _ in range(n))
    a, b = words(600), words(600)
    half = a[: len(a) // 2] + b[: len(b) // 2]
    near = [fp.likeness(fp.digest(a), fp.digest(x)) for x in (a, a + "!", half, b)]
    assert near[0] == 1 and near[1] > 0.9 and 0.25 < near[2] < 0.8 and near[3] < 0.05


def test_next_document_is_found_across_ranges(spark):
    rng = random.Random(8)
    ids = rng.sample(range(10_000), 500)
    rows = [(i, "".join(rng.choice("abc é") for _ in range(rng.randint(0, 60))), "en", "a", 1) for i in ids]
    found = {r.id: (r.n_chars, r.edited, r.near_edited) for r in fp.compare_with_next(documents(spark, rows)).collect()}
    ordered = sorted(rows, reverse=True)
    for (i, text, *_), (_, after, *_) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        half = len(text) // 2
        assert found[i][:2] == (len(text), text[: len(text) - half] + after[:half])
        assert 0 <= found[i][2] <= 1
    assert len(found) == 500


def test_odd_rows(spark):
    rows = fp.compare_with_next(documents(spark)).collect()
    assert len(rows) == 16 and {r.fingerprint for r in rows if r.n_chars == 0} == {fp.digest(None).text()}
    assert len({r.fingerprint for r in rows if r.id in (1, 11)}) == 1
    single = fp.compare_with_next(documents(spark, [(5, "abcd", "en", "a", 4)])).first()
    assert (single.edited, single.near_next) == ("abab", 1.0)
    assert fp.compare_with_next(empty(spark)).count() == 0
