"""Raw tables by logical name.

Every raw table is one Parquet dataset named ``<name>.parquet`` under a root folder.
Reading by name keeps Catalyst in charge: filters and the columns a query uses are
pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import configure

COMMERCE_TABLES = ("commerce_messages",)
SPORTS_TABLES = ("match_feed", "standings_feed")
RETAIL_TABLES = (
    "raw_orders",
    "raw_customers",
    "raw_order_items",
    "raw_order_payments",
    "raw_order_reviews",
    "raw_products",
    "raw_sellers",
    "raw_category",
    "order_placed",
)
RAW_TABLES = COMMERCE_TABLES + SPORTS_TABLES + RETAIL_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table under ``root``."""
    configure(spark)
    return spark.read.parquet(table_path(root, name))
