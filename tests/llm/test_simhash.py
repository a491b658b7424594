import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F
from rows import documents, empty

from tidewater.llm.components import connected_components
from tidewater.llm.simhash import drop_near_duplicates, gray_rank, near_duplicate_groups, near_links, simhash


def plain_simhash(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_fingerprints_match_the_definition():
    for text in (None, "", " \n", "one", "One two", "a b c d a b c", "É é ß A B C", "x\x1cy z", "  a"):
        assert simhash(text, 3) == plain_simhash(text)


def test_gray_neighbours_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64)
    ordered = codes[np.argsort(gray_rank(codes))]
    assert all(int(a ^ b).bit_count() == 1 for a, b in zip(ordered, ordered[1:], strict=False))


def test_index_connects_the_same_codes_as_all_pairs(spark):
    rng = random.Random(5)
    codes = {0, (1 << 64) - 1}
    for _ in range(25):
        centre = rng.getrandbits(64)
        for _ in range(12):
            code = centre
            for bit in rng.sample(range(64), rng.randint(0, 3)):
                code ^= 1 << bit
            codes.add(code)
    signed = lambda c: c - (1 << 64) if c >> 63 else c
    links = near_links(spark.createDataFrame([(signed(c),) for c in codes], "code long"), 2)
    found = {r.node: r.root for r in connected_components(links).collect()}
    want = plain_components([signed(c) for c in codes], lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2)
    assert {c: found.get(c, c) for c in map(signed, codes)} == want


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    star = spark.range(1000, 1200).select(F.lit(1000).cast("long").alias("a"), F.col("id").alias("b"))
    rows = connected_components(chain.union(star)).collect()
    assert len(rows) == 501 and {r.root for r in rows} == {0, 1000}


def test_odd_rows(spark):
    docs = documents(spark)
    rows = near_duplicate_groups(docs).collect()
    assert len(rows) == 16
    component = {r.id: r.component for r in rows}
    assert component[2] == component[11] == component[1] == 1
    assert component[4] == component[5] == component[6] == 4
    assert component[8] == 7 and component[None] is None
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len({r.root for r in rows}) and {1, 4, 7, None} <= set(ids)
    assert near_duplicate_groups(empty(spark)).count() == drop_near_duplicates(empty(spark)).count() == 0
