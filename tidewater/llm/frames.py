"""Small helpers that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

# A broadcast side has at most this many narrow rows (about 100 MB in memory).
BROADCAST_ROWS = 1_000_000


def small_letters(text: Column) -> Column:
    """A text with the letters A-Z made small and all others left as they are."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Later steps don't compute it again, and a lost executor loses none of it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a saved table of narrow rows for a broadcast join if it is small.

    Its rows are counted first; a larger table is left to a shuffle join.
    """
    return F.broadcast(df) if df.count() <= limit else df


def row_digest(df: DataFrame) -> Column:
    """A hash of every column that can be hashed, which tells rows apart that share an id."""
    return F.xxhash64(*[df[c] for c, kind in df.dtypes if "map<" not in kind and "variant" not in kind])


def only_rows(docs: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs`` named by (``id``, ``digest``) in ``chosen``, each once.

    ``digest`` is ``row_digest``, so rows that share an id but differ are told apart;
    rows that are equal in every column come out once.  The texts are shuffled once: the
    removal of equal rows works on the partitions that the join has made.
    """
    tagged = docs.select(F.struct("*").alias("kept_row"), F.coalesce(F.xxhash64(F.col(key)), F.lit(0)).alias("id_hash"), row_digest(docs).alias("digest"))
    wanted = chosen.select(F.coalesce(F.xxhash64("id"), F.lit(0)).alias("id_hash"), "digest").distinct()
    return tagged.join(wanted, ["id_hash", "digest"]).dropDuplicates(["id_hash", "digest"]).select("kept_row.*")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any capitals."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
