import hashlib
import random
import re
from collections import defaultdict

import numpy as np
from rows import documents, empty

from tidewater.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, known_texts, take_snapshot
from tidewater.llm.fuse_filter import build_filter, may_contain


def test_filter_finds_all_keys_and_few_others():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 3, 10, 1000, 20_000):
        keys, others = (rng.integers(0, 2**64, k, dtype=np.uint64) for k in (n, 20_000))
        made = build_filter(np.concatenate((keys, keys[:5])))
        assert may_contain(made, keys).all()
        assert may_contain(made, others).mean() < 0.01 or n < 10
    assert len(made) < 1.35 * 20_000


def plain(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), text or "")].append(doc_id)
    return {(i, max(ids, key=lambda x: (x is not None, x)), len(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}


def test_groups_match_plain_grouping(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice("abcABCé") * rng.randint(0, 4), "en", "a", 1) for i in range(300)]
    for own in (rows, [r for r in documents(spark).select("doc_id", "text", "lang", "source", "n_chars").collect()]):
        found = exact_duplicates(documents(spark, own)).collect()
        assert len(found) == len(own)
        assert {(r.id, r.keep_id, r.group_size, r.text_sha256) for r in found} == plain([r[:2] for r in own])
        assert all(r.id == r.keep_id for r in found if r.kept)


def test_one_row_of_each_group_stays(spark):
    docs = documents(spark)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    largest = {max(ids) for ids in ([1, 2, 11], [3], [4, 5], [6], [7, 8], [9], [10], [12], [13])}
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, *sorted(largest)]
    assert exact_duplicates(empty(spark)).count() == drop_exact_duplicates(empty(spark)).count() == 0


def test_new_batch_is_compared_with_a_snapshot(spark, tmp_dir):
    rows = lambda texts, at: spark.createDataFrame([(at + i, i, t) for i, t in enumerate(texts)], "id long, digest long, text string")
    old = take_snapshot(rows(["a", "b", "b", None], 0), f"{tmp_dir}/old")
    new = take_snapshot(rows(["B", "c", "", "c"], 10), f"{tmp_dir}/new")
    found = {(r.batch.last.id, r.snapshot.last.id, r.batch.rows, r.snapshot.rows) for r in known_texts(new, old).collect()}
    assert found == {(10, 2, 1, 2), (12, 3, 1, 1)}
