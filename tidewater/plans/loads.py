"""Loading raw tables, with checks of what was loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import strict_json
from tidewater.operators.quality import column_profile
from tidewater.session import scratch_path
from tidewater.sources.files import export_csv, load_csv, read_document_files, write_document_files
from tidewater.sources.tables import RAW_TABLES, read_table


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows of every raw table, repeats included.  Parquet answers a bare count
    from file footers, so this reads no column data."""
    out = None
    for name in RAW_TABLES:
        c = read_table(spark, root, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = c if out is None else out.unionByName(c)
    return out


CSV_TABLES = (
    "raw_orders", "raw_customers", "raw_order_items", "raw_order_payments", "raw_order_reviews", "raw_products",
    "raw_sellers", "raw_category", "raw_geolocation",
)


def csv_load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Carry the retail tables over as CSV files and profile every column of the tables loaded
    from them."""
    run = scratch_path(spark, "csv-load")
    profiles = []
    for name in CSV_TABLES:
        source = read_table(spark, root, name)
        export_csv(source, f"{run}/csv/{name}")
        load_csv(spark, f"{run}/csv/{name}", source.schema).write.parquet(f"{run}/tables/{name}")
        loaded = spark.read.parquet(f"{run}/tables/{name}")
        profiles.append(column_profile(loaded).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, profiles)


# Check SQL (DuckDB): stored rows per raw table.
TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in RAW_TABLES
)


def landed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Land the list of matches or league tables in every polled response as a JSON file, and
    load all files into one table of raw documents.

    A response that can't be parsed or has no such list lands as it is; the load passes over
    files that aren't JSON.
    """
    landed = f"{scratch_path(spark, 'documents')}/landed"
    for kind in ("matches", "standings"):
        feed = read_table(spark, root, "match_feed" if kind == "matches" else "standings_feed")
        listed = F.try_variant_get(strict_json(F.col("body")), f"$.{kind}", "array<variant>")
        lines = F.concat(F.lit("[\n"), F.array_join(F.transform(listed, lambda d: F.coalesce(F.to_json(d), F.lit("null"))), ",\n"), F.lit("\n]"))
        texts = feed.where("body IS NOT NULL").dropDuplicates(["poll_id"]).select(F.lit(kind).alias("kind"), "poll_id", F.coalesce(lines, "body").alias("value"))
        write_document_files(texts, f"{landed}/kind={kind}", ["poll_id"])
    documents = read_document_files(spark, landed)
    own_id = F.try_variant_get("document", "$.id", "variant")
    return documents.select(
        "kind", F.col("poll_id").cast("bigint").alias("poll_id"), "position",
        F.when(F.schema_of_variant(own_id) == "BIGINT", F.try_variant_get(own_id, "$", "bigint")).alias("document_id"), F.coalesce(F.to_json("document"), F.lit("null")).alias("raw_data"),
    )
