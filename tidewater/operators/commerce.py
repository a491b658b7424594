"""Per-window commerce reports: behaviour analytics, order metrics and stock movement.

All reports use event time, epoch-aligned half-open windows (10 seconds by default)
and count each message once.  Revenue sums ``order_total`` over every order event,
whatever its status: cancellations and repeated lifecycle steps included, as the
analytics consumer has always reported it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import MONEY, div_or_null
from tidewater.operators import decode as dc
from tidewater.operators.windows import (
    WINDOW_SECONDS,
    add_window,
    dimension_counts,
    leader,
    measure_of,
    top_k,
)

ORDER_STATUSES = ("placed", "confirmed", "packed", "shipped", "delivered", "cancelled")
BEHAVIOR_DIMENSIONS = ("action", "product_id", "category", "device", "country")
NONE_KEY = "none"


def analytics_events(messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Behaviour and order events the analytics consumer accepts, windowed.

    One decode pass over both topics; ``is_behavior`` tells them apart.
    """
    fields = ("user_id", *dc.BEHAVIOR_REQUIRED, *dc.ANALYTICS_ORDER_REQUIRED)
    d = dc.decode_messages(messages, [dc.BEHAVIOR, dc.ORDERS], fields)
    ok = ((F.col("topic") == dc.BEHAVIOR) & dc.valid_for(dc.ANALYTICS, dc.BEHAVIOR)) | (
        (F.col("topic") == dc.ORDERS) & dc.valid_for(dc.ANALYTICS, dc.ORDERS)
    )
    d = d.where(ok).withColumn("is_behavior", F.col("topic") == dc.BEHAVIOR)
    return add_window(d, seconds=seconds)


def inventory_events(messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Order events the inventory consumer accepts, windowed."""
    return add_window(dc.valid_orders(messages, dc.INVENTORY), seconds=seconds)


def order_metrics(messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Analytics consumer report: per window, behaviour and order totals, order counts
    per status, revenue and average order value (null without order events)."""
    ev = analytics_events(messages, seconds)
    is_order = ~F.col("is_behavior")
    aggs = [
        F.count_if(F.col("is_behavior")).alias("behavior_events"),
        F.count_if(is_order).alias("order_events"),
    ]
    aggs += [F.count_if(is_order & (F.col("status") == s)).alias(f"orders_{s}") for s in ORDER_STATUSES]
    revenue = F.sum(F.when(is_order, F.col("order_total")))
    aggs.append(F.coalesce(revenue, F.lit(0)).cast(MONEY).alias("total_revenue"))
    return with_order_value(ev.groupBy("window_start", "window_end").agg(*aggs))


def with_order_value(windows: DataFrame) -> DataFrame:
    """Add the average value of a window's order events, null without any."""
    return windows.withColumn("avg_order_value", div_or_null(F.col("total_revenue"), F.col("order_events")))


def behavior_breakdown(messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per window: behaviour events in total and per action, product, category, device
    and country.  Each dimension's counts add up to the total."""
    ev = analytics_events(messages, seconds).where(F.col("is_behavior"))
    dims = [("total", F.lit("all"))] + [
        ("product" if d == "product_id" else d, F.col(d)) for d in BEHAVIOR_DIMENSIONS
    ]
    return dimension_counts(ev, dims).select(
        "window_start", "window_end", "dimension", "key", "n"
    )


def top_behavior(
    messages: DataFrame,
    seconds: int = WINDOW_SECONDS,
    limits: dict[str, int] | None = None,
) -> DataFrame:
    """Per window: top 5 products, 3 categories and 3 countries by behaviour events."""
    limits = limits or {"product": 5, "category": 3, "country": 3}
    ev = analytics_events(messages, seconds).where(F.col("is_behavior"))
    dims = [("product", F.col("product_id")), ("category", F.col("category")), ("country", F.col("country"))]
    counts = dimension_counts(ev, [d for d in dims if d[0] in limits])
    return top_k(counts, "n", limits).select(
        "window_start", "window_end", "dimension", F.col("rank").cast("int"), "key", "n"
    )


def analytics_summary(messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """The wide dashboard row per active window, stamped with the window end.

    Leaders are the most frequent action, product and category (ties to the smallest
    key, ``none`` without behaviour); the average order value is 0 without orders.
    """
    ev = analytics_events(messages, seconds)
    beh = F.col("is_behavior")
    dims = [
        ("action", F.when(beh, F.col("action"))),
        ("product", F.when(beh, F.col("product_id"))),
        ("category", F.when(beh, F.col("category"))),
        ("status", F.when(~beh, F.col("status"))),
    ]
    counts = dimension_counts(ev, dims, {"revenue": F.col("order_total")})
    top_action, _ = leader("action")
    top_product, _ = leader("product")
    top_category, _ = leader("category")
    per = counts.groupBy("window_start", "window_end").agg(
        F.coalesce(measure_of("action"), F.lit(0)).alias("behavior_events"),
        F.coalesce(top_action, F.lit(NONE_KEY)).alias("top_action"),
        F.coalesce(top_product, F.lit(NONE_KEY)).alias("top_product"),
        F.coalesce(top_category, F.lit(NONE_KEY)).alias("top_category"),
        F.coalesce(measure_of("status"), F.lit(0)).alias("order_events"),
        F.coalesce(measure_of("status", "revenue"), F.lit(0)).alias("_revenue"),
        F.coalesce(measure_of("status", key="placed"), F.lit(0)).alias("orders_placed"),
        F.coalesce(measure_of("status", key="delivered"), F.lit(0)).alias("orders_delivered"),
        F.coalesce(measure_of("status", key="cancelled"), F.lit(0)).alias("orders_cancelled"),
    )
    return per.select(
        F.col("window_end").alias("timestamp"),
        F.col("behavior_events").cast("bigint"),
        "top_action",
        "top_product",
        "top_category",
        F.col("order_events").cast("bigint"),
        F.coalesce(div_or_null(F.col("_revenue"), F.col("order_events")), F.lit(0.0)).alias("avg_order_value"),
        F.col("_revenue").cast(MONEY).alias("total_revenue"),
        F.col("orders_placed").cast("bigint"),
        F.col("orders_delivered").cast("bigint"),
        F.col("orders_cancelled").cast("bigint"),
    )


def stock_movement(messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Inventory consumer report: per window, order events, units ordered (placed),
    delivered and cancelled, and fulfilment rate = delivered / ordered * 100 to one
    decimal (null when nothing was ordered; it can exceed 100)."""
    ev = inventory_events(messages, seconds)

    def units(status: str):
        return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("quantity"))), F.lit(0)).cast("bigint")

    return with_fulfillment_rate(ev.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("order_events"),
        units("placed").alias("units_ordered"),
        units("delivered").alias("units_delivered"),
        units("cancelled").alias("units_cancelled"),
    ))


def with_fulfillment_rate(windows: DataFrame) -> DataFrame:
    """Add the units delivered as a percentage of those ordered, null without any ordered."""
    rate = F.round(div_or_null(F.col("units_delivered"), F.col("units_ordered")) * 100, 1)
    return windows.withColumn("fulfillment_rate", F.when(F.col("units_ordered") != 0, rate).cast("double"))


def inventory_breakdown(messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per window: order events by status and warehouse; events and units by product
    and category.  All statuses count."""
    ev = inventory_events(messages, seconds)
    dims = [
        ("status", F.col("status")),
        ("warehouse", F.col("warehouse_id")),
        ("product", F.col("product_id")),
        ("category", F.col("category")),
    ]
    counts = dimension_counts(ev, dims, {"units": F.col("quantity")})
    return counts.select(
        "window_start",
        "window_end",
        "dimension",
        "key",
        "n",
        F.when(F.col("dimension").isin("product", "category"), F.col("units")).cast("bigint").alias("units"),
    )


def top_inventory(
    messages: DataFrame,
    seconds: int = WINDOW_SECONDS,
    limits: dict[str, int] | None = None,
) -> DataFrame:
    """Per window: top 5 products and top 3 categories by units over all statuses."""
    limits = limits or {"product": 5, "category": 3}
    ev = inventory_events(messages, seconds)
    dims = [("product", F.col("product_id")), ("category", F.col("category"))]
    counts = dimension_counts(ev, [d for d in dims if d[0] in limits], {"units": F.col("quantity")})
    counts = counts.withColumn("units", F.col("units").cast("bigint"))
    return top_k(counts, "units", limits).select(
        "window_start", "window_end", "dimension", F.col("rank").cast("int"), "key", "units"
    )


def inventory_summary(messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """The wide inventory dashboard row per active window, stamped with the window end.

    Busiest warehouse by events; top product and category by units over all statuses;
    fulfilment rate 0 when nothing was ordered.  Ties go to the smallest key.
    """
    ev = inventory_events(messages, seconds)
    dims = [
        ("status", F.col("status")),
        ("warehouse", F.col("warehouse_id")),
        ("product", F.col("product_id")),
        ("category", F.col("category")),
    ]
    counts = dimension_counts(ev, dims, {"units": F.col("quantity")})
    top_wh, _ = leader("warehouse", "n")
    top_product, _ = leader("product", "units")
    top_category, _ = leader("category", "units")

    def z(c):
        return F.coalesce(c, F.lit(0)).cast("bigint")

    per = counts.groupBy("window_start", "window_end").agg(
        z(measure_of("status")).alias("order_events"),
        z(measure_of("status", "units", "placed")).alias("units_ordered"),
        z(measure_of("status", "units", "delivered")).alias("units_delivered"),
        z(measure_of("status", "units", "cancelled")).alias("units_cancelled"),
        top_wh.alias("top_warehouse"),
        top_product.alias("top_product"),
        top_category.alias("top_category"),
        z(measure_of("status", key="placed")).alias("orders_placed"),
        z(measure_of("status", key="delivered")).alias("orders_delivered"),
        z(measure_of("status", key="cancelled")).alias("orders_cancelled"),
    )
    rate = F.round(div_or_null(F.col("units_delivered"), F.col("units_ordered")) * 100, 1)
    return per.select(
        F.col("window_end").alias("timestamp"),
        "order_events",
        "units_ordered",
        "units_delivered",
        "units_cancelled",
        F.coalesce(rate, F.lit(0.0)).cast("double").alias("fulfillment_rate"),
        F.coalesce("top_warehouse", F.lit(NONE_KEY)).alias("top_warehouse"),
        F.coalesce("top_product", F.lit(NONE_KEY)).alias("top_product"),
        F.coalesce("top_category", F.lit(NONE_KEY)).alias("top_category"),
        "orders_placed",
        "orders_delivered",
        "orders_cancelled",
    )


def window_leaders(messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per window with a valid behaviour or order event: leading action, product and
    category by behaviour count; busiest warehouse by order events and top product by
    units over all statuses; each with its value (null when the kind had no events)."""
    fields = ("user_id", *dc.BEHAVIOR_REQUIRED, *dc.INVENTORY_ORDER_REQUIRED)
    d = dc.decode_messages(messages, [dc.BEHAVIOR, dc.ORDERS], fields)
    beh = (F.col("topic") == dc.BEHAVIOR) & dc.valid_for(dc.ANALYTICS, dc.BEHAVIOR)
    order = (F.col("topic") == dc.ORDERS) & dc.valid_for(dc.INVENTORY, dc.ORDERS)
    ev = add_window(d.where(beh | order), seconds=seconds).withColumn("_b", beh)
    b = F.col("_b")
    dims = [
        ("action", F.when(b, F.col("action"))),
        ("product", F.when(b, F.col("product_id"))),
        ("category", F.when(b, F.col("category"))),
        ("warehouse", F.when(~b, F.col("warehouse_id"))),
        ("unit_product", F.when(~b, F.col("product_id"))),
    ]
    counts = dimension_counts(ev, dims, {"units": F.when(~b, F.col("quantity"))}, group=("window_start",))
    a, an = leader("action")
    p, pn = leader("product")
    c, cn = leader("category")
    w, wn = leader("warehouse")
    u, uu = leader("unit_product", "units")
    return counts.groupBy("window_start").agg(
        a.alias("top_action"),
        an.alias("top_action_n"),
        p.alias("top_product"),
        pn.alias("top_product_n"),
        c.alias("top_category"),
        cn.alias("top_category_n"),
        w.alias("busiest_warehouse"),
        wn.alias("busiest_warehouse_n"),
        u.alias("top_unit_product"),
        uu.cast("bigint").alias("top_unit_product_units"),
    )
