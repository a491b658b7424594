import os
import random

import pytest
from rows import documents, empty

from tidewater.llm import tokenizing
from tidewater.llm.bpe import encode_texts, with_tokens
from tidewater.llm.token_counts import count_tokens, with_token_count
from tidewater.llm.tokenizing import batches_by_bytes, load_tokenizer, read_definition, remembered

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Made-up texts full of what tokenizers treat in their own way.
ALPHABET = "abcde fgh'ste  \n\t\x1c\x85\xa0　éè́ÉİΣς12３漢字かな<|endoftext|>!?#€😀"


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts():
    rng = random.Random(1)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.choice([0, 1, 5, 50, 1000]))) for _ in range(150)]
    unsplit = ["".join(rng.choice("abcdefghi'sétu€#!1́") for _ in range(n)) for n in (255, 256, 257, 700, 5000)]
    return [*texts, *unsplit, None, "a" * 5000, "<|endoftext|>" * 200, "漢字かな" * 900, " " * 3000, "'s" * 1000, "#'s" * 1000]


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("leaf", [16, 256])
def test_tokens_are_those_of_the_whole_text(name, leaf):
    definition = read_definition(path(name))
    remembered("ids", definition).clear()
    tokenizer = load_tokenizer(definition)
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in odd_texts()]
    assert [ids.tolist() for ids in encode_texts(odd_texts(), definition, leaf)] == want
    assert count_tokens(odd_texts(), definition).tolist() == list(map(len, want))


def test_batches_are_balanced_by_bytes():
    batches = list(batches_by_bytes(["é" * 30] * 10 + ["x" * 500] + ["y"] * 3, 100))
    assert sum(batches, []) == ["é" * 30] * 10 + ["x" * 500] + ["y"] * 3
    assert all(len(b) == 1 or len("".join(b).encode()) <= 100 for b in batches)


def test_odd_rows(spark):
    docs = documents(spark)
    tokenizer = load_tokenizer(read_definition(path(FILES[0])))
    for r in with_tokens(docs, path(FILES[0])).collect():
        want = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == want and r.decoded == tokenizer.decode(want, skip_special_tokens=False)
    counts = with_token_count(docs, path(FILES[1]))
    assert counts.columns == docs.columns and counts.where("text IS NULL OR text = ''").agg({"n_tokens": "max"}).first()[0] == 0
    assert with_tokens(empty(spark), path(FILES[0])).count() == with_token_count(empty(spark), path(FILES[1])).count() == 0


def test_memory_is_bounded(monkeypatch):
    """Units are forgotten beyond a number of bytes, and long ones aren't kept."""
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 10_000)
    definition = read_definition(path("byte_bpe_50k.json"))
    texts = [f"unit{i} other{i} " + "x" * 300 + str(i) for i in range(500)]
    monkeypatch.setattr(tokenizing, "BATCH_BYTES", 1000)
    known = tokenizing.remembered("counts", definition)
    for text in texts:
        assert count_tokens([text], definition) == [len(tokenizing.load_tokenizer(definition).encode(text, add_special_tokens=False).ids)]
        assert known.size < 12_000 and max(map(len, known)) < 300
