"""Retail warehouse jobs.

Query functions return one model as a DataFrame.  The ``run_*`` functions are the
scheduled jobs: they write staging views, tables, the incremental fact and the history
table under a warehouse folder, keeping state across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import history, quality, reconciliation, retail
from tidewater.sources.sinks import (
    append_checked,
    latest_version,
    next_version,
    overwrite_table,
    path_exists,
)
from tidewater.session import checkpoint_root
from tidewater.sources.tables import read_table

CUSTOMER_KEY = ["customer_id", "customer_unique_id"]
ITEM_KEY = ["order_id", "order_item_id"]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def src_orders(spark, root):
    """Staging view of raw orders."""
    return retail.src_orders(_t(spark, root, "raw_orders"))


def src_order_items(spark, root):
    """Staging view of raw order items over all load batches."""
    return retail.src_order_items(_t(spark, root, "raw_order_items"))


def src_order_payments(spark, root):
    """Staging view of raw order payments."""
    return retail.src_order_payments(_t(spark, root, "raw_order_payments"))


def src_order_reviews(spark, root):
    """Staging view of raw order reviews, texts untouched."""
    return retail.src_order_reviews(_t(spark, root, "raw_order_reviews"))


def src_products(spark, root):
    """Staging view of raw products (the source's column names kept)."""
    return retail.src_products(_t(spark, root, "raw_products"))


def src_sellers(spark, root):
    """Staging view of raw sellers."""
    return retail.src_sellers(_t(spark, root, "raw_sellers"))


def src_categories(spark, root):
    """Staging view of category names and their English names."""
    return retail.src_categories(_t(spark, root, "raw_category"))


def src_customers(spark, root):
    """Staging view of the latest customer extract."""
    return retail.src_customers(_t(spark, root, "raw_customers"))


def load_seed_order_placed(spark, root):
    """The delivery-date list with dates parsed leniently (invalid dates become null)."""
    return retail.load_seed(_t(spark, root, "order_placed"))


def dim_orders(spark, root):
    """Order dimension: status trimmed and title-cased, carrier date dropped."""
    return retail.dim_orders(_t(spark, root, "raw_orders"))


def fct_cust_orders(spark, root):
    """Distinct customer, zip prefix, order and raw status for orders whose customer is current."""
    return retail.fct_cust_orders(_t(spark, root, "raw_orders"), _t(spark, root, "raw_customers"))


def dim_seller_products(spark, root):
    """Each order item with its product and seller ids, null where no match exists."""
    return retail.dim_seller_products(
        _t(spark, root, "raw_order_items"), _t(spark, root, "raw_products"), _t(spark, root, "raw_sellers")
    )


def order_items_fact(spark, root):
    """The order-item fact after loading every batch incrementally (one-pass form)."""
    return retail.fct_order_items(_t(spark, root, "raw_order_items"))


def order_items_marked(spark, root):
    """Order-item fact rows marked with whether a delivery date is known."""
    fact = retail.fct_order_items(_t(spark, root, "raw_order_items"))
    seed = retail.load_seed(_t(spark, root, "order_placed"))
    return retail.mat_order_placed(fact, seed)


def customer_history(spark, root):
    """Type-2 history of customer city over all extracts, rebuilt in one pass."""
    return history.scd2_replay(_t(spark, root, "raw_customers"), "_loaded_at", CUSTOMER_KEY, ["customer_city"])


def retail_relationships(spark, root):
    """Referential data tests: child keys with no parent row, per relation."""
    t = {n: _t(spark, root, n) for n in ("raw_orders", "raw_customers", "raw_order_items", "raw_order_payments",
                                         "raw_order_reviews", "raw_products", "raw_sellers")}
    checks = [
        ("items_orders", "raw_order_items", "order_id", "raw_orders", "order_id"),
        ("items_products", "raw_order_items", "product_id", "raw_products", "product_id"),
        ("items_sellers", "raw_order_items", "seller_id", "raw_sellers", "seller_id"),
        ("payments_orders", "raw_order_payments", "order_id", "raw_orders", "order_id"),
        ("reviews_orders", "raw_order_reviews", "order_id", "raw_orders", "order_id"),
        ("orders_customers", "raw_orders", "customer_id", "raw_customers", "customer_id"),
    ]
    out = None
    for name, child, ccol, parent, pcol in checks:
        r = quality.check_relationship(name, t[child], ccol, t[parent], pcol)
        out = r if out is None else out.unionByName(r)
    return out


def category_revenue(spark, root):
    """Item revenue, freight, items and orders per English product category."""
    return retail.category_revenue(
        _t(spark, root, "raw_order_items"), _t(spark, root, "raw_products"), _t(spark, root, "raw_category")
    )


def delivery_performance_by_state(spark, root):
    """Per customer state: delivered orders, late deliveries and mean days to deliver."""
    return retail.delivery_performance_by_state(_t(spark, root, "raw_orders"), _t(spark, root, "raw_customers"))


def seller_sales(spark, root):
    """Per seller: items, distinct orders, revenue, freight and share of all items."""
    return retail.seller_sales(_t(spark, root, "raw_order_items"))


def customer_purchase_history(spark, root):
    """Per person: orders, first and last purchase, and whether they bought more than once."""
    return retail.customer_purchase_history(_t(spark, root, "raw_orders"), _t(spark, root, "raw_customers"))


def payment_type_mix(spark, root):
    """Per payment type: payments, orders, total value, mean instalments and value share."""
    return retail.payment_type_mix(_t(spark, root, "raw_order_payments"))


def review_score_by_category(spark, root):
    """Mean review score, review count and share of low scores per English category."""
    return retail.review_score_by_category(
        _t(spark, root, "raw_order_reviews"),
        _t(spark, root, "raw_order_items"),
        _t(spark, root, "raw_products"),
        _t(spark, root, "raw_category"),
    )


def freight_by_distance(spark, root):
    """Per 100 km between seller and customer: items, mean freight and mean days to deliver."""
    names = ("raw_order_items", "raw_orders", "raw_customers", "raw_sellers", "raw_geolocation")
    return retail.freight_by_distance(*[_t(spark, root, name) for name in names])


def customer_cohort_retention(spark, root):
    """Per month of first purchase: how many of its people bought in each month since."""
    return retail.customer_cohort_retention(_t(spark, root, "raw_orders"), _t(spark, root, "raw_customers"))


# Scheduled jobs ----------------------------------------------------------------------

def monthly_sales_summary(spark, root):
    """Monthly items, orders, buyers and revenue by category and customer state, with subtotals."""
    names = ["raw_order_items", "raw_orders", "raw_customers", "raw_products", "raw_category"]
    return retail.monthly_sales(*[_t(spark, root, name) for name in names])


def order_reconciliation(spark, root):
    """Per order: its value after all corrections of its items, what was paid, and the difference."""
    states = reconciliation.item_states(_t(spark, root, "raw_order_items"))
    return reconciliation.reconcile_orders(_t(spark, root, "raw_orders"), states, _t(spark, root, "raw_order_payments"))


STAGING = {
    "src_orders": ("raw_orders", retail.src_orders),
    "src_order_items": ("raw_order_items", retail.src_order_items),
    "src_order_payments": ("raw_order_payments", retail.src_order_payments),
    "src_order_reviews": ("raw_order_reviews", retail.src_order_reviews),
    "src_products": ("raw_products", retail.src_products),
    "src_sellers": ("raw_sellers", retail.src_sellers),
    "src_categories": ("raw_category", retail.src_categories),
    "src_customers": ("raw_customers", retail.src_customers),
}


def register_staging_views(spark: SparkSession, root: str) -> list[str]:
    """Expose the staging models as temporary views named after them."""
    for view, (table, model) in STAGING.items():
        model(_t(spark, root, table)).createOrReplaceTempView(view)
    return list(STAGING)


def run_incremental_items(
    spark: SparkSession, batch: DataFrame, target_path: str, full_refresh: bool = False
) -> int:
    """Append one load batch to the order-item fact at ``target_path``.

    The first load (or a full refresh) writes the whole batch; later loads append the
    rows whose (order_id, order_item_id) is new, and never rewrite loaded rows.  The
    append fails if the batch's columns differ from the fact's.  Returns rows appended.
    """
    rows = batch.select(*retail.FACT_COLUMNS)
    checkpoint_root(spark)
    if full_refresh or not path_exists(spark, target_path):
        rows.write.mode("overwrite").parquet(target_path)
        return spark.read.parquet(target_path).count()
    target = spark.read.parquet(target_path)
    # The new rows are computed from the target, then appended to it: checkpoint them to
    # reliable storage first, so a lost task can never recompute them from a target that
    # already holds part of the append.
    staged = history.append_new_keys(rows, target, ITEM_KEY).checkpoint(eager=True)
    n = staged.count()
    if n:
        append_checked(staged, target_path)
    return n


def src_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of zip-prefix geolocation: city, latitude, longitude, state and zip."""
    return retail.src_geolocation(_t(spark, root, "raw_geolocation"))


def run_retail_warehouse(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The whole retail build: staging views, dimensions, facts, the incremental
    order-item fact (batch by batch) and the delivery-status mart, written under
    ``out``.  Returns the mart as read back from storage."""
    register_staging_views(spark, root)
    overwrite_table(dim_orders(spark, root), f"{out}/dim_orders")
    overwrite_table(fct_cust_orders(spark, root), f"{out}/fct_cust_orders")
    overwrite_table(dim_seller_products(spark, root), f"{out}/dim_seller_products")
    overwrite_table(load_seed_order_placed(spark, root), f"{out}/order_placed")
    raw_items = _t(spark, root, "raw_order_items")
    fact_path = f"{out}/fct_order_items"
    batches = [r[0] for r in raw_items.select("_loaded_at").distinct().orderBy("_loaded_at").collect()]
    for i, at in enumerate(batches):
        run_incremental_items(spark, raw_items.where(F.col("_loaded_at") == at), fact_path, full_refresh=(i == 0))
    fact = spark.read.parquet(fact_path)
    seed = spark.read.parquet(f"{out}/order_placed")
    mart = retail.mat_order_placed(fact, seed)
    overwrite_table(mart, f"{out}/mat_order_placed")
    return spark.read.parquet(f"{out}/mat_order_placed")


def run_customer_snapshot(spark: SparkSession, extract: DataFrame, as_of, history_root: str) -> str:
    """Advance the customer history by one extract.

    History versions are immutable folders: run ``k`` reads version ``k-1`` and writes
    version ``k``, so a path is never overwritten while it is being read.  Returns the
    folder of the new version.
    """
    current = latest_version(spark, history_root)
    hist = spark.read.parquet(current) if current else None
    out = history.scd2_step(hist, extract, F.lit(as_of).cast("timestamp"), CUSTOMER_KEY, ["customer_city"])
    path = next_version(spark, history_root)
    out.write.mode("errorifexists").parquet(path)
    return path


# Check SQL (DuckDB, raw tables registered as views under their names) ------------

def run_item_merge(spark: SparkSession, load: DataFrame, table_root: str) -> DataFrame:
    """Merge one load of order items into the item table: new items are added, corrected
    ones updated.  Returns the table, which ``reconcile_orders`` takes.

    Each run writes a new version of the table, so that a run that fails leaves the last one
    as it was.  Merging a load again changes nothing.
    """
    current = latest_version(spark, table_root)
    states = reconciliation.item_states(load)
    if current:
        states = reconciliation.merge_item_states(spark.read.parquet(current).unionByName(states))
    path = next_version(spark, table_root)
    states.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


SRC_ORDERS_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM raw_orders
"""

SRC_ORDER_ITEMS_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
FROM raw_order_items
"""

SRC_ORDER_PAYMENTS_SQL = """
SELECT order_id, payment_installments, payment_sequential, payment_type, payment_value FROM raw_order_payments
"""

SRC_ORDER_REVIEWS_SQL = """
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp
FROM raw_order_reviews
"""

SRC_PRODUCTS_SQL = """
SELECT product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM raw_products
"""

SRC_SELLERS_SQL = "SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM raw_sellers"

SRC_CATEGORIES_SQL = "SELECT product_category_name, product_category_name_english FROM raw_category"

SRC_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM raw_customers WHERE _loaded_at = (SELECT max(_loaded_at) FROM raw_customers)
"""

LOAD_SEED_SQL = """
SELECT order_id,
       CASE WHEN regexp_full_match(trim(delivery_date), '\\d{4}-\\d{2}-\\d{2}')
            THEN try_strptime(trim(delivery_date), '%Y-%m-%d')::DATE END AS delivery_date
FROM order_placed
"""

FCT_CUST_ORDERS_SQL = """
WITH c AS (SELECT DISTINCT customer_id, customer_zip_code_prefix FROM raw_customers
           WHERE _loaded_at = (SELECT max(_loaded_at) FROM raw_customers))
SELECT DISTINCT o.customer_id, c.customer_zip_code_prefix, o.order_id, o.order_status
FROM raw_orders o JOIN c ON o.customer_id = c.customer_id
"""

DIM_SELLER_PRODUCTS_SQL = """
SELECT i.order_id, p.product_id, s.seller_id
FROM raw_order_items i
LEFT JOIN raw_products p ON i.product_id = p.product_id
LEFT JOIN raw_sellers s ON i.seller_id = s.seller_id
"""

ORDER_ITEMS_FACT_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, price FROM (
  SELECT *, min(_loaded_at) OVER (PARTITION BY order_id, order_item_id) AS first_batch FROM raw_order_items)
WHERE _loaded_at = first_batch
"""

ORDER_ITEMS_MARKED_SQL = """
WITH fact AS (""" + ORDER_ITEMS_FACT_SQL + """),
seed AS (SELECT order_id, bool_or(d IS NOT NULL) AS known FROM (
  SELECT DISTINCT order_id,
         CASE WHEN regexp_full_match(trim(delivery_date), '\\d{4}-\\d{2}-\\d{2}')
              THEN try_strptime(trim(delivery_date), '%Y-%m-%d')::DATE END AS d
  FROM order_placed) GROUP BY order_id)
SELECT f.*, CASE WHEN coalesce(s.known, false) THEN 'KNOWN' ELSE 'UNKNOWN' END AS delivery_status
FROM fact f LEFT JOIN seed s ON f.order_id = s.order_id
"""

_FIRST_LOAD_ITEMS = """
SELECT * FROM (SELECT *, min(_loaded_at) OVER (PARTITION BY order_id, order_item_id) AS first_batch
               FROM raw_order_items) WHERE _loaded_at = first_batch
"""

_ITEM_CATEGORY = """
SELECT f.*, coalesce(c.product_category_name_english, p.product_category_name, 'unknown') AS category
FROM (""" + _FIRST_LOAD_ITEMS + """) f
LEFT JOIN raw_products p ON f.product_id = p.product_id
LEFT JOIN raw_category c ON p.product_category_name = c.product_category_name
"""

CATEGORY_REVENUE_SQL = """
SELECT category, count(*) AS items, count(DISTINCT order_id) AS orders,
       sum(price)::DECIMAL(18,2) AS revenue, sum(freight_value)::DECIMAL(18,2) AS freight
FROM (""" + _ITEM_CATEGORY + """) GROUP BY category
"""

SELLER_SALES_SQL = """
WITH f AS (""" + _FIRST_LOAD_ITEMS + """)
SELECT seller_id, count(*) AS items, count(DISTINCT order_id) AS orders,
       sum(price)::DECIMAL(18,2) AS revenue, sum(freight_value)::DECIMAL(18,2) AS freight,
       count(*)::DOUBLE / (SELECT count(*) FROM f) AS item_share
FROM f GROUP BY seller_id
"""

DELIVERY_PERFORMANCE_SQL = """
WITH c AS (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
           FROM raw_customers WHERE _loaded_at = (SELECT max(_loaded_at) FROM raw_customers)),
o AS (SELECT * FROM raw_orders WHERE lower(trim(order_status)) = 'delivered'
      AND order_delivered_customer_date IS NOT NULL
      AND order_delivered_customer_date >= order_purchase_timestamp)
SELECT c.customer_state, count(*) AS delivered_orders,
       count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_orders,
       (count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date))::DOUBLE
         / count(*) AS late_share,
       avg((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0)
         AS avg_delivery_days
FROM o JOIN c ON o.customer_id = c.customer_id GROUP BY c.customer_state
"""

CUSTOMER_PURCHASE_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT customer_id, customer_unique_id FROM raw_customers)
SELECT p.customer_unique_id, count(DISTINCT o.order_id) AS orders,
       min(o.order_purchase_timestamp) AS first_purchase, max(o.order_purchase_timestamp) AS last_purchase,
       count(DISTINCT o.order_id) > 1 AS repeat_buyer
FROM raw_orders o JOIN p ON o.customer_id = p.customer_id GROUP BY p.customer_unique_id
"""

PAYMENT_TYPE_MIX_SQL = """
SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       sum(payment_value)::DECIMAL(18,2) AS total_value, avg(payment_installments) AS avg_installments,
       sum(payment_value)::DOUBLE / nullif((SELECT sum(payment_value) FROM raw_order_payments), 0)::DOUBLE
         AS value_share
FROM raw_order_payments GROUP BY payment_type
"""

REVIEW_SCORE_BY_CATEGORY_SQL = """
WITH oc AS (SELECT DISTINCT order_id, category FROM (""" + _ITEM_CATEGORY + """)),
pairs AS (SELECT DISTINCT r.review_id, r.order_id, oc.category, r.review_score
          FROM raw_order_reviews r JOIN oc ON r.order_id = oc.order_id WHERE r.review_score IS NOT NULL)
SELECT category, count(*) AS reviews, avg(review_score) AS avg_score,
       avg(CASE WHEN review_score IN (1, 2) THEN 1.0 ELSE 0.0 END) AS low_share
FROM pairs GROUP BY category
"""

RETAIL_RELATIONSHIPS_SQL = """
SELECT 'items_orders' AS relation, order_id AS child_key, count(*) AS child_rows FROM raw_order_items
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
  GROUP BY order_id
UNION ALL
SELECT 'items_products', product_id, count(*) FROM raw_order_items
  WHERE product_id IS NOT NULL
    AND product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL)
  GROUP BY product_id
UNION ALL
SELECT 'items_sellers', seller_id, count(*) FROM raw_order_items
  WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM raw_sellers WHERE seller_id IS NOT NULL)
  GROUP BY seller_id
UNION ALL
SELECT 'payments_orders', order_id, count(*) FROM raw_order_payments
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
  GROUP BY order_id
UNION ALL
SELECT 'reviews_orders', order_id, count(*) FROM raw_order_reviews
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
  GROUP BY order_id
UNION ALL
SELECT 'orders_customers', customer_id, count(*) FROM raw_orders
  WHERE customer_id IS NOT NULL
    AND customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
  GROUP BY customer_id
"""

MONTHLY_SALES_SQL = """
WITH customers AS (
  SELECT customer_id, max_by(customer_state, _loaded_at) AS state, max_by(customer_unique_id, _loaded_at) AS buyer
  FROM raw_customers GROUP BY customer_id),
sold AS (
  SELECT date_trunc('month', o.order_purchase_timestamp)::DATE AS month, i.category, coalesce(c.state, 'unknown') AS state,
         i.order_id, c.buyer, i.price
  FROM (""" + _ITEM_CATEGORY + """) i LEFT JOIN raw_orders o ON i.order_id = o.order_id
  LEFT JOIN customers c ON o.customer_id = c.customer_id)
SELECT CASE grouping(month, category, state) WHEN 0 THEN 'state' WHEN 1 THEN 'category' WHEN 3 THEN 'month' ELSE 'total' END AS level,
       month, category, state, count(*) AS items, count(DISTINCT order_id) AS orders, count(DISTINCT buyer) AS buyers,
       sum(price)::DECIMAL(18,2) AS revenue
FROM sold GROUP BY GROUPING SETS ((month, category, state), (month, category), (month), ())
"""

ORDER_RECONCILIATION_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY _loaded_at DESC) AS place,
         min((price, freight_value)) OVER (PARTITION BY order_id, order_item_id)
           <> max((price, freight_value)) OVER (PARTITION BY order_id, order_item_id) AS corrected
  FROM raw_order_items),
items AS (
  SELECT order_id, count(*) AS items, count(*) FILTER (corrected) AS corrected_items, sum(price + freight_value) AS order_value
  FROM ranked WHERE place = 1 GROUP BY order_id),
payments AS (SELECT order_id, count(*) AS payments, sum(payment_value) AS paid FROM raw_order_payments GROUP BY order_id),
ids AS (SELECT order_id FROM raw_orders UNION SELECT order_id FROM items UNION SELECT order_id FROM payments)
SELECT order_id, order_id IN (SELECT order_id FROM raw_orders) AS known_order, coalesce(items, 0), coalesce(corrected_items, 0),
       coalesce(order_value, 0), coalesce(payments, 0), coalesce(paid, 0), coalesce(paid, 0) - coalesce(order_value, 0)
FROM ids LEFT JOIN items USING (order_id) LEFT JOIN payments USING (order_id)
"""
