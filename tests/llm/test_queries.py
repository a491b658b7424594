"""The registered queries against plain Python over whole tables with odd rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from helpers import assert_same_rows
from tokenizers import Tokenizer

from tidewater.llm import queries

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark, odd_root):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_root}/documents.parquet").select("doc_id", "text").collect()}


def tokenizer(name):
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    found.no_truncation()
    found.no_padding()
    return found


def test_sharded_documents(spark, odd_root, docs):
    rows = queries.sharded_documents(spark, odd_root).collect()
    assert_same_rows([(r.doc_id, r.size, r.text_crc32, r.law) for r in rows], [(i, len(t.encode()) + 16, zlib.crc32(t.encode()), "key") for i, t in docs.items()])
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, queries.SHARDS)
    assert set(slots) == set(range(queries.SHARDS))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert 0 < sum(r.grown_shard == queries.SHARDS for r in rows) < 3 * len(rows) / queries.SHARDS


def test_encoded_documents(spark, odd_root, docs):
    library, expected = tokenizer("word_bpe_49k.json"), []
    for doc_id, text in docs.items():
        ids = library.encode(text, add_special_tokens=False).ids
        expected.append((doc_id, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))))
    assert_same_rows(queries.encoded_documents(spark, odd_root).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect(), expected)


def test_token_counts(spark, odd_root, docs):
    library, expected = tokenizer("byte_bpe_50k.json"), []
    for doc_id, text in docs.items():
        count = len(library.encode(text, add_special_tokens=False).ids)
        expected.append((doc_id, len(text.encode()), count, count > 512))
    assert_same_rows(queries.token_counts(spark, odd_root).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect(), expected)


def test_near_duplicates(spark, odd_root, docs):
    prints = {}
    for doc_id, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(CAPITALS))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles], np.uint64)
        prints[doc_id] = sum(1 << bit for bit in range(64) if 2 * int(((hashes >> np.uint64(bit)) & np.uint64(1)).sum()) > len(hashes))
    distinct = np.array(sorted(set(prints.values())), np.uint64)
    near = np.bitwise_count(distinct[:, None] ^ distinct[None, :]) <= 2
    # The smallest id in reach, spread along the links until nothing changes.
    least = {int(value): min(i for i, p in prints.items() if p == value) for value in distinct}
    best = np.array([least[int(value)] for value in distinct])
    while True:
        spread = np.where(near, best[None, :], best.max()).min(axis=1)
        if (spread == best).all():
            break
        best = spread
    component = dict(zip(map(int, distinct), map(int, best), strict=True))
    expected = [(i, f"{p:016x}", component[p]) for i, p in prints.items()]
    assert_same_rows(queries.near_duplicates(spark, odd_root).select("doc_id", "fingerprint", "component_id").collect(), expected)


def test_document_fingerprints(spark, odd_root, docs):
    rows = {r.doc_id: r for r in queries.document_fingerprints(spark, odd_root).collect()}
    assert set(rows) == set(docs)
    order, of_text = sorted(docs, reverse=True), {}
    for doc_id, following in zip(order, order[1:] + order[:1], strict=True):
        text, r = docs[doc_id], rows[doc_id]
        half = len(text) // 2
        edited = text[: len(text) - half] + docs[following][:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha(edited))
        assert of_text.setdefault(text, r.fingerprint) == r.fingerprint
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
        assert edited != text or r.near_edited == 1
    long = [r for r in rows.values() if r.n_chars > 500]
    assert np.mean([r.near_edited >= r.near_next for r in long]) > 0.95


def test_archived_pages(spark, odd_root):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{odd_root}/pages.parquet").collect()}
    first = {}
    for page_id in sorted(pages):
        first.setdefault(pages[page_id], page_id)
    expected = []
    for page_id, html in pages.items():
        again = len(html) >= 100 and first[html] != page_id
        expected.append((page_id, len(html), hashlib.sha256(html).hexdigest(), "revisit" if again else "response", first[html] if again else None))
    assert_same_rows(queries.archived_pages(spark, odd_root).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect(), expected)


def test_exact_duplicate_groups(spark, odd_root, docs):
    small = {i: t.translate(CAPITALS) for i, t in docs.items()}
    size, keep = Counter(small.values()), {}
    for doc_id in sorted(small):
        keep[small[doc_id]] = doc_id
    expected = [(i, keep[t], size[t], keep[t] == i, sha(t)) for i, t in small.items()]
    assert_same_rows(queries.exact_duplicate_groups(spark, odd_root).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect(), expected)
