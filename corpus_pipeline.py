"""Prepare a corpus for training: clean, de-duplicate, mix and encode documents.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame.  ``run`` writes the result
of each stage as Parquet and reads it as the documents of the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bpe import with_tokens
from tidewater.llm.exact_dedup import drop_exact_duplicates
from tidewater.llm.frames import unused_name
from tidewater.llm.mixing import mix_sources
from tidewater.llm.quality import with_quality
from tidewater.llm.queries import LEAST_QUALITY, SOURCE_EXPONENT, tokenizer_file
from tidewater.llm.simhash import drop_near_duplicates
from tidewater.session import scratch_path
from tidewater.sources.tables import read_table


def _set_aside(docs: DataFrame, names: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Do ``work`` without the columns ``names`` that it adds; documents' own columns of these names stay as they are."""
    apart = {c: unused_name(docs, c) for c in docs.columns if c.lower() in names}
    return work(docs.withColumnsRenamed(apart)).drop(*names).withColumnsRenamed({new: old for old, new in apart.items()})


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the quality classifier finds bad."""
    name = unused_name(docs, "quality_score")
    return with_quality(docs, name=name).where(F.col(name) >= LEAST_QUALITY).drop(name)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def keep_different(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle=3, distance=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that the sources get their target shares."""
    weight = F.pow("size", F.lit(SOURCE_EXPONENT))
    return _set_aside(docs, ["repetition_rate", "copy"], lambda rows: mix_sources(rows, weight))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; adds ``token_ids`` and ``n_tokens``."""
    path = tokenizer_file("word_bpe_49k.json")
    return _set_aside(docs, ["decoded"], lambda rows: with_tokens(rows, path)).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("SimHash near-dedup", keep_different),
    ("mixing sources to target weights", mix),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    root = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
