"""The operators over the tables ``documents``, ``pages`` and ``embeddings``, with production settings.

Each function takes the session and the folder that holds the tables, works on every row
and every whole text, and returns one row per document or page unless it says otherwise.
"""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bpe import with_tokens
from tidewater.llm.collocations import collocations
from tidewater.llm.exact_dedup import exact_duplicates
from tidewater.llm.fingerprints import compare_with_next
from tidewater.llm.frames import saved
from tidewater.llm.hard_negatives import hard_negatives
from tidewater.llm.html_text import with_main_text
from tidewater.llm.mixing import mix_sources
from tidewater.llm.quality import with_quality
from tidewater.llm.sharding import number_slots, rendezvous_shard
from tidewater.llm.simhash import near_duplicate_groups
from tidewater.llm.token_counts import with_token_count
from tidewater.llm.top_k import exact_top_k
from tidewater.llm.warc import assemble_captures, read_records, write_archives
from tidewater.session import scratch_path
from tidewater.sources.tables import read_table

SHARDS = 40
CONTEXT_TOKENS = 512
# A source's weight in the mixture is its size to this power, which lifts small sources.
SOURCE_EXPONENT = 0.7
# A document below this score is rejected.
LEAST_QUALITY = 0.5


def tokenizer_file(name: str) -> str:
    """A tokenizer definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Spread the documents over 40 equal shards by their id, and number each shard's rows.

    ``grown_shard`` is where a document would be with one shard more: there or as before.
    """
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous_shard(F.col("doc_id"), [1.0] * SHARDS).alias("shard"), rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return number_slots(docs).select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every text, and return digests of the tokens and the decoded text."""
    docs = with_tokens(read_table(spark, root, "documents").select("doc_id", "text"), tokenizer_file("word_bpe_49k.json"))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return docs.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Repeat documents so that each source's share is its size to the power 0.7, in random
    order.  One row per copy."""
    return mix_sources(read_table(spark, root, "documents"), F.pow("size", F.lit(SOURCE_EXPONENT)))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = with_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over three-word shingles are linked by
    steps of at most two bits."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"), shingle=3, distance=2)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and a half-edited copy, and compare them."""
    found = compare_with_next(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count the tokens of every document, and mark those beyond a context of 512."""
    docs = with_token_count(read_table(spark, root, "documents").select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json"))
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score the quality of every document, and say whether it is good enough to keep."""
    docs = with_quality(read_table(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "quality", (F.col("quality") >= LEAST_QUALITY).alias("kept"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back and assemble the captures."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path)
    # Archives are parsed once; sizes and digests were taken from the payloads then.
    records = saved(read_records(spark, path).drop("payload")).withColumn("payload", F.lit(None).cast("binary"))
    captures = assemble_captures(records).select(
        "record_id", F.element_at(F.col("metadata")[0]["fields"], "key").cast("long").alias("page_id"), F.col("response.record_type").alias("record_type"),
        # A response refers to itself here, so that responses don't meet under one null key.
        F.coalesce("response.refers_to", "record_id").alias("first_record"), F.col("response.payload_bytes").alias("own_bytes"), F.col("response.payload_digest").alias("payload_digest"),
    )
    firsts = saved(captures.where("record_type = 'response'").groupBy(F.col("record_id").alias("first_record")).agg(F.min("page_id").alias("first_id"), F.min("own_bytes").alias("first_bytes")))
    return captures.join(firsts, "first_record", "left").select(
        "page_id", F.coalesce("own_bytes", "first_bytes").alias("payload_bytes"), "payload_digest", "record_type", F.when(F.col("record_type") == "revisit", F.col("first_id")).alias("refers_to")
    )


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the equal text that stays and how many there are."""
    return exact_duplicates(read_table(spark, root, "documents")).select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth vector: for each of its five nearest rows of the same
    label, ten rows of other labels that score 30 to 90 % as high.

    The labels of every seventh row are off by one, as a labelling error that makes close
    rows of other labels certain to exist.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, label, 5, 10, Fraction(3, 10), Fraction(9, 10), scale=256)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 rows with the highest inner products for every twentieth vector."""
    found = exact_top_k(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, 20, scale=64)
    return found.withColumnRenamed("row_id", "vec_id")


def collocated_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language that belong together most."""
    found = collocations(read_table(spark, root, "documents").select("lang", "text"), top=2000)
    return found.select("lang", "rank", "phrase", F.col("count").alias("a"), F.col("left_count").alias("l"), F.col("right_count").alias("r"), F.col("total").alias("n"), "score")
