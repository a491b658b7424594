"""Retail warehouse models: staging views, dimensions, facts and marts.

Raw tables are bulk loads of an order-management system.  Staging models are plain
projections (Catalyst inlines them and prunes columns into the scan); dimensions and
facts clean and join them; marts aggregate.  Joins are equi-joins on ids; the planner
picks the strategy, and adaptive execution broadcasts a side only once it has measured
it, and splits the partitions of a dominant seller or product when they are skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import MONEY, div_or_null, title_status

ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
]
ITEM_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
                "freight_value"]
PAYMENT_COLUMNS = ["order_id", "payment_installments", "payment_sequential", "payment_type", "payment_value"]
REVIEW_COLUMNS = ["review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
                  "review_creation_date", "review_answer_timestamp"]
PRODUCT_COLUMNS = ["product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
                   "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
                   "product_width_cm"]
SELLER_COLUMNS = ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"]
CATEGORY_COLUMNS = ["product_category_name", "product_category_name_english"]
CUSTOMER_COLUMNS = ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
                    "customer_state"]
GEOLOCATION_COLUMNS = ["geolocation_city", "geolocation_lat", "geolocation_lng", "geolocation_state",
                       "geolocation_zip_code_prefix"]
FACT_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "price"]


# Staging -------------------------------------------------------------------------------

def src_orders(raw_orders: DataFrame) -> DataFrame:
    return raw_orders.select(*ORDER_COLUMNS)


def src_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Items of every load batch; an item re-sent in a later batch appears once per batch."""
    return raw_order_items.select(*ITEM_COLUMNS)


def src_order_payments(raw: DataFrame) -> DataFrame:
    return raw.select(*PAYMENT_COLUMNS)


def src_order_reviews(raw: DataFrame) -> DataFrame:
    return raw.select(*REVIEW_COLUMNS)


def src_products(raw: DataFrame) -> DataFrame:
    """Products, keeping the source's misspelled ``_lenght`` column names."""
    return raw.select(*PRODUCT_COLUMNS)


def src_sellers(raw: DataFrame) -> DataFrame:
    return raw.select(*SELLER_COLUMNS)


def src_categories(raw: DataFrame) -> DataFrame:
    return raw.select(*CATEGORY_COLUMNS)


def src_geolocation(raw_geolocation: DataFrame) -> DataFrame:
    """Zip-prefix geolocation: city, latitude, longitude, state and zip prefix."""
    return raw_geolocation.select(*GEOLOCATION_COLUMNS)


def current_extract(raw_customers: DataFrame) -> DataFrame:
    """Rows of the latest customer extract (the greatest ``_loaded_at``)."""
    latest = raw_customers.agg(F.max("_loaded_at")).scalar()
    return raw_customers.where(F.col("_loaded_at") == latest)


def src_customers(raw_customers: DataFrame) -> DataFrame:
    """The current customer extract: two ids, zip prefix, city and state."""
    return current_extract(raw_customers).select(*CUSTOMER_COLUMNS)


def current_customers(raw_customers: DataFrame) -> DataFrame:
    """The current extract with exact repeats collapsed."""
    return src_customers(raw_customers).distinct()


# Seed --------------------------------------------------------------------------------

def load_seed(order_placed: DataFrame) -> DataFrame:
    """The hand-kept delivery-date list with dates parsed leniently: text that is not a
    real ``yyyy-MM-dd`` date (cut off, impossible, null) becomes null."""
    return order_placed.select(
        "order_id",
        F.try_to_date(F.trim(F.col("delivery_date")), "yyyy-MM-dd").alias("delivery_date"),
    )


# Dimensions and facts ------------------------------------------------------------------

def dim_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders without the carrier date, status trimmed and title-cased."""
    o = src_orders(raw_orders)
    return o.select(
        "customer_id",
        "order_approved_at",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "order_id",
        "order_purchase_timestamp",
        title_status(F.col("order_status")).alias("order_status"),
    )


def fct_cust_orders(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Distinct customer, zip, order and raw status for orders whose customer is in the
    current extract."""
    c = current_customers(raw_customers).select("customer_id", "customer_zip_code_prefix")
    o = src_orders(raw_orders).select("customer_id", "order_id", "order_status")
    return o.join(c, "customer_id", "inner").select(
        "customer_id", "customer_zip_code_prefix", "order_id", "order_status"
    ).distinct()


def dim_seller_products(raw_order_items: DataFrame, raw_products: DataFrame, raw_sellers: DataFrame) -> DataFrame:
    """Every item row with the product and seller found for it; null marks an orphan.

    Product and seller ids come from the right-hand sides, so an unknown id shows null.
    """
    i = src_order_items(raw_order_items).select("order_id", F.col("product_id").alias("_pid"),
                                                F.col("seller_id").alias("_sid"))
    p = raw_products.select(F.col("product_id"))
    s = raw_sellers.select(F.col("seller_id"))
    j = i.join(p, i["_pid"] == p["product_id"], "left").join(s, F.col("_sid") == s["seller_id"], "left")
    return j.select("order_id", p["product_id"], s["seller_id"])


def first_load_items(raw_order_items: DataFrame) -> DataFrame:
    """Item rows kept by batch-by-batch incremental loading, computed in one pass.

    Loading batches in ``_loaded_at`` order and appending only rows whose
    ``(order_id, order_item_id)`` is not yet loaded keeps exactly the rows of the first
    batch that carries each key (all its repeats).  The first batch per key is an
    aggregate (combined map-side, so a key repeated very often costs one partial row
    per task); rows are then kept by a null-safe semi-join on key and batch, which
    adaptive execution splits if one key dominates.  Null keys match null keys.
    """
    key = ["order_id", "order_item_id"]
    firsts = raw_order_items.groupBy(*key).agg(F.min("_loaded_at").alias("_first"))
    on = None
    for k in key:
        c = raw_order_items[k].eqNullSafe(firsts[k])
        on = c if on is None else on & c
    on = on & (raw_order_items["_loaded_at"] == firsts["_first"])
    return raw_order_items.join(firsts, on, "left_semi")


def fct_order_items(raw_order_items: DataFrame) -> DataFrame:
    """The order-item fact after every load batch: order, item, product, seller, price."""
    return first_load_items(raw_order_items).select(*FACT_COLUMNS)


def mat_order_placed(fact: DataFrame, seed: DataFrame) -> DataFrame:
    """Fact rows marked KNOWN when some seed row for the order has a valid date.

    The seed is reduced to one row per order before the join, so the fact's row count
    is kept exactly.
    """
    known = seed.distinct().groupBy("order_id").agg(
        F.max(F.col("delivery_date").isNotNull()).alias("_known")
    )
    j = fact.join(known, "order_id", "left")
    return j.select(
        *FACT_COLUMNS,
        F.when(F.coalesce(F.col("_known"), F.lit(False)), F.lit("KNOWN")).otherwise(F.lit("UNKNOWN"))
        .alias("delivery_status"),
    )


# Marts -------------------------------------------------------------------------------

def english_category(fact: DataFrame, raw_products: DataFrame, raw_category: DataFrame) -> DataFrame:
    """Fact rows with their English category: the translation, else the original name,
    else 'unknown'."""
    p = raw_products.select(F.col("product_id").alias("_pid"), "product_category_name")
    c = raw_category.select("product_category_name", "product_category_name_english")
    j = fact.join(p, fact["product_id"] == p["_pid"], "left").join(c, "product_category_name", "left")
    return j.withColumn(
        "category",
        F.coalesce("product_category_name_english", "product_category_name", F.lit("unknown")),
    ).drop("_pid", "product_category_name_english")


def category_revenue(raw_order_items: DataFrame, raw_products: DataFrame, raw_category: DataFrame) -> DataFrame:
    f = english_category(first_load_items(raw_order_items), raw_products, raw_category)
    return f.groupBy("category").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast(MONEY).alias("revenue"),
        F.sum("freight_value").cast(MONEY).alias("freight"),
    )


def seller_sales(raw_order_items: DataFrame) -> DataFrame:
    """Per seller: items, distinct orders, revenue, freight and share of all items."""
    f = first_load_items(raw_order_items)
    per = f.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast(MONEY).alias("revenue"),
        F.sum("freight_value").cast(MONEY).alias("freight"),
    )
    total = f.agg(F.count(F.lit(1))).scalar()
    return per.withColumn("item_share", div_or_null(F.col("items"), total))


def delivery_performance_by_state(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, late deliveries and mean days to deliver."""
    o = src_orders(raw_orders).where(
        (F.lower(F.trim("order_status")) == "delivered")
        & F.col("order_delivered_customer_date").isNotNull()
        & (F.col("order_delivered_customer_date") >= F.col("order_purchase_timestamp"))
    )
    c = current_customers(raw_customers).select("customer_id", "customer_state")
    j = o.join(c, "customer_id", "inner")
    days = (F.unix_micros("order_delivered_customer_date") - F.unix_micros("order_purchase_timestamp")) / F.lit(
        86_400_000_000.0
    )
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    out = j.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(late).alias("late_orders"),
        F.avg(days).alias("avg_delivery_days"),
    )
    return out.select(
        "customer_state", "delivered_orders", "late_orders",
        div_or_null(F.col("late_orders"), F.col("delivered_orders")).alias("late_share"),
        "avg_delivery_days",
    )


def customer_purchase_history(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Per person: distinct orders, first and last purchase, repeat buyer or not."""
    people = raw_customers.select("customer_id", "customer_unique_id").distinct()
    o = src_orders(raw_orders).select("customer_id", "order_id", "order_purchase_timestamp")
    j = o.join(people, "customer_id", "inner")
    out = j.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )
    return out.withColumn("repeat_buyer", F.col("orders") > 1)


def payment_type_mix(raw_order_payments: DataFrame) -> DataFrame:
    """Per payment type: payments, distinct orders, total value, mean instalments and
    share of all value."""
    p = src_order_payments(raw_order_payments)
    per = p.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").cast(MONEY).alias("total_value"),
        F.avg("payment_installments").alias("avg_installments"),
    )
    total = p.agg(F.sum("payment_value")).scalar()
    return per.withColumn("value_share", div_or_null(F.col("total_value"), total))


def review_score_by_category(
    raw_order_reviews: DataFrame, raw_order_items: DataFrame, raw_products: DataFrame, raw_category: DataFrame
) -> DataFrame:
    """Mean review score, review count and share of 1-2 scores per English category.

    Fact rows are reduced to distinct (order, category) before meeting the reviews, so
    an order with many items never multiplies its review.
    """
    oc = english_category(first_load_items(raw_order_items), raw_products, raw_category).select(
        "order_id", "category"
    ).distinct()
    r = raw_order_reviews.where(F.col("review_score").isNotNull()).select("review_id", "order_id", "review_score")
    pairs = r.join(oc, "order_id", "inner").dropDuplicates(["review_id", "order_id", "category"])
    return pairs.groupBy("category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("avg_score"),
        F.avg(F.col("review_score").isin(1, 2).cast("double")).alias("low_share"),
    )


EARTH_RADIUS_KM = 6371
BAND_KM = 100


def zip_places(raw_geolocation: DataFrame) -> DataFrame:
    """One place per zip prefix: the median latitude and longitude of its distinct readings,
    leaving out coordinates that don't exist."""
    real = F.col("geolocation_lat").between(-90, 90) & F.col("geolocation_lng").between(-180, 180)
    return src_geolocation(raw_geolocation).where(real).distinct().groupBy(
        F.col("geolocation_zip_code_prefix").alias("zip")
    ).agg(F.median("geolocation_lat").alias("lat"), F.median("geolocation_lng").alias("lng"))


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance between two places given in degrees."""
    lat1, lng1, lat2, lng2 = (F.radians(c) for c in (lat1, lng1, lat2, lng2))
    h = F.pow(F.sin((lat2 - lat1) / 2), F.lit(2)) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lng2 - lng1) / 2), F.lit(2))
    return F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h))) * (2 * EARTH_RADIUS_KM)


def freight_by_distance(
    raw_order_items: DataFrame, raw_orders: DataFrame, raw_customers: DataFrame, raw_sellers: DataFrame,
    raw_geolocation: DataFrame,
) -> DataFrame:
    """Per 100 km between seller and customer: items, mean freight and mean days to deliver.
    Items with an unknown place on either side share the row without a distance.

    Sellers and orders get their places first, so items meet one row per key.
    """
    places = zip_places(raw_geolocation)
    homes = (
        raw_customers.where(F.col("customer_zip_code_prefix").isNotNull())
        .groupBy("customer_id").agg(F.max_by("customer_zip_code_prefix", "_loaded_at").alias("zip"))
        .join(places, "zip").select("customer_id", F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng"))
    )
    sellers = (
        raw_sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip")).join(places, "zip")
        .select("seller_id", F.col("lat").alias("from_lat"), F.col("lng").alias("from_lng"))
    )
    bought, delivered = F.unix_micros("order_purchase_timestamp"), F.unix_micros("order_delivered_customer_date")
    orders = raw_orders.join(homes, "customer_id", "left").select(
        "order_id", "to_lat", "to_lng",
        F.when(delivered >= bought, (delivered - bought) / F.lit(86_400_000_000.0)).alias("days"),
    )
    items = (
        first_load_items(raw_order_items).select("order_id", "seller_id", "freight_value")
        .join(orders, "order_id", "left").join(sellers, "seller_id", "left")
    )
    km = distance_km(F.col("from_lat"), F.col("from_lng"), F.col("to_lat"), F.col("to_lng"))
    return items.groupBy((F.floor(km / BAND_KM) * BAND_KM).cast("int").alias("from_km")).agg(
        F.count(F.lit(1)).alias("items"),
        F.avg(F.col("freight_value").cast("double")).alias("avg_freight"),
        F.avg("days").alias("avg_delivery_days"),
    )


def customer_cohort_retention(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Of the people who first bought in a month, how many bought in each month since.

    Orders are reduced to one row per person and month before people's first months are
    looked up, so nobody's many orders meet in one task.
    """
    people = raw_customers.select("customer_id", "customer_unique_id").distinct()
    month = F.trunc("order_purchase_timestamp", "month")
    active = (
        raw_orders.select("customer_id", month.alias("month")).join(people, "customer_id")
        .select("customer_unique_id", "month").distinct()
    )
    cohort = F.min("month").over(Window.partitionBy("customer_unique_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = (
        active.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("buyers"))
    )
    size = F.max("buyers").over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month", "months_since", size.alias("cohort_size"), "buyers",
        div_or_null(F.col("buyers"), size).alias("retention"),
    )


def monthly_sales(
    raw_order_items: DataFrame, raw_orders: DataFrame, raw_customers: DataFrame, raw_products: DataFrame,
    raw_category: DataFrame,
) -> DataFrame:
    """Items, orders, buyers and revenue by month, category and customer state, with
    subtotals per category, per month and in all.

    A customer has the state of the latest extract that knows them.  Items of unknown orders
    have no month; they are kept in a month of their own.
    """
    items = english_category(first_load_items(raw_order_items), raw_products, raw_category)
    customers = raw_customers.groupBy("customer_id").agg(
        F.max(F.struct("_loaded_at", "customer_state", "customer_unique_id")).alias("customer"))
    orders = raw_orders.select(
        "order_id", "customer_id", F.to_date(F.date_trunc("month", "order_purchase_timestamp")).alias("month"))
    sold = items.join(orders.join(customers, "customer_id", "left"), "order_id", "left").select(
        "month", "category", F.coalesce("customer.customer_state", F.lit("unknown")).alias("state"), "order_id",
        F.col("customer.customer_unique_id").alias("buyer"), "price",
    )
    levels = {"state": ["month", "category", "state"], "category": ["month", "category"], "month": ["month"], "total": []}
    split = [F.col(c) for c in levels["state"]]
    sums = sold.groupingSets([[F.col(c) for c in by] for by in levels.values()], *split).agg(
        (F.grouping("month") + F.grouping("category") + F.grouping("state")).alias("summed_up"),
        F.count(F.lit(1)).alias("items"), F.count_distinct("order_id").alias("orders"),
        F.count_distinct("buyer").alias("buyers"), F.sum("price").cast(MONEY).alias("revenue"),
    )
    level = F.element_at(F.array(*[F.lit(name) for name in levels]), (F.col("summed_up") + 1).cast("int"))
    return sums.select(level.alias("level"), "month", "category", "state", "items", "orders", "buyers", "revenue")
