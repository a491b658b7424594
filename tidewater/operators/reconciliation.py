"""What orders cost against what was paid, from order items that later loads correct.

Each load may send items again with other prices; the newest load counts.  An item's state
says all that later loads need to know of earlier ones, so states of any loads can be
merged, in any order and more than once, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import MONEY

ITEM_KEY = ["order_id", "order_item_id"]


def item_states(raw_order_items: DataFrame) -> DataFrame:
    """One row per item: the amounts of its newest load, and the lowest and highest of all."""
    amounts = F.struct(F.col("price").cast(MONEY).alias("price"), F.col("freight_value").cast(MONEY).alias("freight_value"))
    return raw_order_items.groupBy(*ITEM_KEY).agg(
        F.max(F.struct("_loaded_at", amounts.alias("amounts"))).alias("newest"), F.min(amounts).alias("lowest"), F.max(amounts).alias("highest")
    )


def merge_item_states(states: DataFrame) -> DataFrame:
    """The states of several loads as one per item."""
    return states.groupBy(*ITEM_KEY).agg(F.max("newest").alias("newest"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))


def reconcile_orders(raw_orders: DataFrame, states: DataFrame, raw_order_payments: DataFrame) -> DataFrame:
    """Per order found in any of the three tables: its items, how many were corrected, their
    value, its payments, and what was paid too much (or, below zero, too little).

    Each table is reduced to one row per order before they meet.
    """
    amounts = F.col("newest.amounts")
    items = states.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(~F.col("lowest").eqNullSafe(F.col("highest"))).alias("corrected_items"),
        F.sum(amounts["price"] + amounts["freight_value"]).alias("order_value"),
    )
    payments = raw_order_payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("paid"))
    known = raw_orders.select("order_id", F.lit(True).alias("known_order"))
    parts = known.unionByName(items, allowMissingColumns=True).unionByName(payments, allowMissingColumns=True)
    total = lambda name, kind: F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
    return parts.groupBy("order_id").agg(
        F.coalesce(F.bool_or("known_order"), F.lit(False)).alias("known_order"), total("items", "long"), total("corrected_items", "long"),
        total("order_value", MONEY), total("payments", "long"), total("paid", MONEY),
    ).withColumn("difference", (F.col("paid") - F.col("order_value")).cast(MONEY))
