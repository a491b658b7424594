"""Queries that plain SQL can state, compared with the same SQL run in DuckDB."""

import duckdb
import pytest

from helpers import assert_same_rows
from tidewater.plans import commerce, loads, retail
from tidewater.sources.tables import RAW_TABLES, table_path

CASES = [
    (retail.src_orders, retail.SRC_ORDERS_SQL),
    (retail.src_order_items, retail.SRC_ORDER_ITEMS_SQL),
    (retail.src_order_payments, retail.SRC_ORDER_PAYMENTS_SQL),
    (retail.src_order_reviews, retail.SRC_ORDER_REVIEWS_SQL),
    (retail.src_products, retail.SRC_PRODUCTS_SQL),
    (retail.src_sellers, retail.SRC_SELLERS_SQL),
    (retail.src_categories, retail.SRC_CATEGORIES_SQL),
    (retail.src_customers, retail.SRC_CUSTOMERS_SQL),
    (retail.load_seed_order_placed, retail.LOAD_SEED_SQL),
    (retail.fct_cust_orders, retail.FCT_CUST_ORDERS_SQL),
    (retail.dim_seller_products, retail.DIM_SELLER_PRODUCTS_SQL),
    (retail.order_items_fact, retail.ORDER_ITEMS_FACT_SQL),
    (retail.order_items_marked, retail.ORDER_ITEMS_MARKED_SQL),
    (retail.category_revenue, retail.CATEGORY_REVENUE_SQL),
    (retail.seller_sales, retail.SELLER_SALES_SQL),
    (retail.delivery_performance_by_state, retail.DELIVERY_PERFORMANCE_SQL),
    (retail.customer_purchase_history, retail.CUSTOMER_PURCHASE_HISTORY_SQL),
    (retail.payment_type_mix, retail.PAYMENT_TYPE_MIX_SQL),
    (retail.review_score_by_category, retail.REVIEW_SCORE_BY_CATEGORY_SQL),
    (retail.retail_relationships, retail.RETAIL_RELATIONSHIPS_SQL),
    (retail.monthly_sales_summary, retail.MONTHLY_SALES_SQL),
    (retail.order_reconciliation, retail.ORDER_RECONCILIATION_SQL),
    (loads.table_row_counts, loads.TABLE_ROW_COUNTS_SQL),
    (commerce.topic_distribution, commerce.TOPIC_DISTRIBUTION_SQL),
    (commerce.deduplicated_events, commerce.DEDUPLICATED_EVENTS_SQL),
    (commerce.late_event_audit, commerce.LATE_EVENT_AUDIT_SQL),
    (commerce.analytics_report, commerce.ANALYTICS_REPORT_SQL),
    (commerce.inventory_report, commerce.INVENTORY_REPORT_SQL),
    (commerce.product_funnel, commerce.PRODUCT_FUNNEL_SQL),
    (commerce.consumer_health, commerce.CONSUMER_HEALTH_SQL),
    (commerce.fraud_alerts, commerce.FRAUD_ALERTS_SQL),
    (commerce.alerts_by_severity, commerce.ALERTS_BY_SEVERITY_SQL),
    (commerce.fraud_export, commerce.FRAUD_EXPORT_SQL),
    (commerce.duplicate_alert_ids, commerce.DUPLICATE_ALERT_IDS_SQL),
    (commerce.daily_summary, commerce.FCT_DAILY_SUMMARY_SQL),
    (commerce.business_health, commerce.BUSINESS_HEALTH_SQL),
    (commerce.negative_ratio_days, commerce.NEGATIVE_RATIO_DAYS_SQL),
    (commerce.alert_feed, commerce.ALERT_FEED_SQL),
    (commerce.latest_alerts, commerce.LATEST_ALERTS_SQL),
    (commerce.recent_alerts, commerce.RECENT_ALERTS_SQL),
    (commerce.user_activity_profile, commerce.USER_ACTIVITY_PROFILE_SQL),
    (commerce.analytics_export, commerce.ANALYTICS_EXPORT_SQL),
    (commerce.inventory_export, commerce.INVENTORY_EXPORT_SQL),
    (commerce.behavior_breakdown, commerce.BEHAVIOR_BREAKDOWN_SQL),
    (commerce.top_behavior, commerce.TOP_BEHAVIOR_SQL),
    (commerce.analytics_summary, commerce.ANALYTICS_SUMMARY_ROWS_SQL),
    (commerce.top_product_frequency, commerce.TOP_PRODUCT_FREQUENCY_SQL),
    (commerce.order_status_share, commerce.ORDER_STATUS_SHARE_SQL),
    (commerce.inventory_breakdown, commerce.INVENTORY_BREAKDOWN_SQL),
    (commerce.top_inventory, commerce.TOP_INVENTORY_SQL),
    (commerce.inventory_summary, commerce.INVENTORY_SUMMARY_ROWS_SQL),
    (commerce.inventory_totals, commerce.INVENTORY_TOTALS_SQL),
    (commerce.busiest_warehouse_frequency, commerce.BUSIEST_WAREHOUSE_FREQUENCY_SQL),
    (commerce.window_leaders, commerce.WINDOW_LEADERS_SQL),
    (commerce.fraud_report, commerce.FRAUD_REPORT_SQL),
    (commerce.filled_analytics_summary, commerce.FILLED_ANALYTICS_SUMMARY_SQL),
]


def duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, data_root, odd_root, which, query, sql):
    root = f"{data_root}/sf0.01" if which == "sf0.01" else odd_root
    actual = [tuple(r) for r in query(spark, root).collect()]
    expected = duck(root, sql)
    assert_same_rows(actual, expected)
