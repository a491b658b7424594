"""What the token operators share: loading a tokenizer and cutting texts at safe places."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache

# White space as Unicode defines it.  Python's \s also has U+001C to U+001F, which
# tokenizers treat as symbols.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

# A run of other characters with the white space before it.  A tokenizer that splits on
# white space always starts a new piece where white space follows a character that isn't,
# whatever stands around it, so these units can be encoded on their own.
UNITS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

# Bytes of units and tokens that a worker remembers; it starts afresh beyond that.  Longer
# units are too rare to be worth it.
REMEMBERED_BYTES = 64 << 20
REMEMBERED_CHARS = 256
# What a remembered unit takes besides its own characters.
UNIT_BYTES = 200

# Texts are worked through in batches of about this many bytes.
BATCH_BYTES = 1 << 21


def read_definition(tokenizer_path: str) -> str:
    """The JSON text of a tokenizer file that the driver can read."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=4)
def load_tokenizer(definition: str):
    """The tokenizer that a JSON text defines, loaded once in each Python worker.

    Spark gives every core its own task, so the library's threads stay off by default.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@contextmanager
def library_threads() -> Iterator[None]:
    """Let the library encode the texts of a batch in parallel."""
    os.environ["TOKENIZERS_PARALLELISM"] = "true"
    try:
        yield
    finally:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"


class Memory(dict):
    """What a worker knows about units, within ``REMEMBERED_BYTES``."""

    size = 0

    def make_room(self) -> None:
        """Forget everything if there is too much of it."""
        if self.size > REMEMBERED_BYTES:
            self.clear()
            self.size = 0

    def add(self, units: Iterable[str], found: Iterable) -> None:
        new = dict(zip(units, found, strict=True))
        self.size += sum(map(len, new)) + UNIT_BYTES * len(new)
        self.update(new)


@lru_cache(maxsize=8)
def remembered(use: str, definition: str) -> Memory:
    """What this worker already knows about units under a tokenizer."""
    return Memory()


def batches_by_bytes(texts: Iterable[str | None], limit: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Cut a series of texts into batches of about ``limit`` bytes; null becomes an empty
    text, and one beyond the limit stands alone."""
    batch, size = [], 0
    for text in texts:
        text = text or ""
        length = len(text.encode())
        if batch and size + length > limit:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += length
    if batch:
        yield batch
