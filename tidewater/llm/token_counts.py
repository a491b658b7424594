"""Token counts of whole texts, without the tokens."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidewater.llm.tokenizing import REMEMBERED_CHARS, UNITS, batches_by_bytes, load_tokenizer, read_definition, remembered


def count_tokens(texts: Iterable[str | None], definition: str) -> np.ndarray:
    """The number of tokens of each text.

    Texts are taken in batches of about equal bytes and split where white space follows
    another character; each different unit is encoded once.
    """
    known, tokenizer, counts = remembered("counts", definition), load_tokenizer(definition), []
    for batch in batches_by_bytes(texts):
        known.make_room()
        units = [UNITS.findall(text) for text in batch]
        new = list(set().union(*units).difference(known))
        found = dict(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
        rare = {unit: found.pop(unit) for unit in new if len(unit) > REMEMBERED_CHARS}
        known.add(found.keys(), found.values())
        counts += [sum(rare[unit] if unit in rare else known[unit] for unit in own) if rare else sum(map(known.__getitem__, own)) for own in units]
    return np.array(counts, dtype=np.int64)


def with_token_count(docs: DataFrame, tokenizer_path: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text under a byte-level BPE tokenizer.

    ``tokenizer_path`` names a JSON definition that the driver can read; it is sent to the
    executors.  No begin, end or padding tokens are added; a special token that is spelled
    out in a text counts as one, as the tokenizers library has it.  A null text counts as
    empty and has none.
    """
    definition = read_definition(tokenizer_path)

    @F.pandas_udf(LongType())
    def lengths(texts: pd.Series) -> pd.Series:
        return pd.Series(count_tokens(texts, definition))

    return docs.withColumn(name, lengths(F.col(text)))
