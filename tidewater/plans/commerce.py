"""Commerce stream jobs over the ``commerce_messages`` log.

Each function reads the raw log under ``root`` and returns one report.  They all
share the same decoding, so a report never disagrees with another about which
messages were valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import commerce, events, exports, fraud, messages, reports
from tidewater.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "commerce_messages")


def analytics_report(spark: SparkSession, root: str) -> DataFrame:
    """Analytics consumer: per-window behaviour and order totals, status counts,
    revenue and average order value."""
    return commerce.order_metrics(_log(spark, root))


def behavior_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per 10-second window: behaviour events in total and per action, product, category, device and country."""
    return commerce.behavior_breakdown(_log(spark, root))


def top_behavior(spark: SparkSession, root: str) -> DataFrame:
    """Per 10-second window: top 5 products, top 3 categories and top 3 countries by behaviour events."""
    return commerce.top_behavior(_log(spark, root))


def top_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per 10-second window: top 5 products and top 3 categories by units ordered over all statuses."""
    return commerce.top_inventory(_log(spark, root))


def window_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Per 10-second window: leading action, product and category, busiest warehouse and
    top product by units, with their values."""
    return commerce.window_leaders(_log(spark, root))


def analytics_summary(spark: SparkSession, root: str) -> DataFrame:
    """The wide per-window analytics dashboard row, stamped with the window end."""
    return commerce.analytics_summary(_log(spark, root))


def filled_analytics_summary(spark: SparkSession, root: str) -> DataFrame:
    """The analytics dashboard rows with idle windows filled in as zero rows, for a gap-free series."""
    return reports.fill_empty_windows(commerce.analytics_summary(_log(spark, root)))


def inventory_report(spark: SparkSession, root: str) -> DataFrame:
    """Inventory consumer: per-window units ordered, delivered, cancelled and the
    fulfilment rate."""
    return commerce.stock_movement(_log(spark, root))


def inventory_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per 10-second window: order events by status and warehouse; events and units by product and category."""
    return commerce.inventory_breakdown(_log(spark, root))


def inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    """The wide per-window inventory dashboard row, stamped with the window end."""
    return commerce.inventory_summary(_log(spark, root))


def inventory_export(spark: SparkSession, root: str) -> DataFrame:
    """Per window with an order: order events and units over all statuses, as exported to the warehouse."""
    return exports.inventory_export(_log(spark, root))


def analytics_export(spark: SparkSession, root: str) -> DataFrame:
    """Per window with an event: behaviour events, order events and revenue, as exported to the warehouse."""
    return exports.analytics_export(_log(spark, root))


def fraud_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Fraud consumer: one alert per alert id."""
    return fraud.fraud_alerts(_log(spark, root))


def fraud_alerts_with_failed(spark: SparkSession, root: str) -> DataFrame:
    """Fraud alerts with the optional LOW rule for failed payments switched on."""
    return fraud.fraud_alerts(_log(spark, root), include_failed=True)


def fraud_report(spark: SparkSession, root: str) -> DataFrame:
    """Per 10-second window: payments by status, alerts raised and their ids, order and cancellation counts."""
    return fraud.fraud_report(_log(spark, root))


def fraud_export(spark: SparkSession, root: str) -> DataFrame:
    """Alerts flattened for the warehouse: time, id, rule, user and amount, with blanks filled."""
    return fraud.fraud_export(fraud.fraud_alerts(_log(spark, root)))


def duplicate_alert_ids(spark: SparkSession, root: str) -> DataFrame:
    """Data test on the alert export of a replayed stream: alert ids occurring more than once."""
    return fraud.duplicate_alert_ids(_log(spark, root))


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily fact: behaviours, gross revenue, units and the day's suspected fraud losses."""
    return exports.daily_summary(_log(spark, root))


def business_health(spark: SparkSession, root: str) -> DataFrame:
    """Daily business-health mart: revenue net of suspected fraud, alert counts and the
    stock-to-behaviour ratio."""
    return exports.business_health(exports.daily_summary(_log(spark, root)))


def negative_ratio_days(spark: SparkSession, root: str) -> DataFrame:
    """Data test on the business-health mart: days with a negative stock-to-behaviour ratio."""
    return exports.negative_ratio_days(business_health(spark, root))


def top_product_frequency(spark: SparkSession, root: str) -> DataFrame:
    """The ten products that led the most analytics windows."""
    summary = commerce.analytics_summary(_log(spark, root))
    return reports.leader_frequency(summary, "top_product", "product", "windows_as_top")


def busiest_warehouse_frequency(spark: SparkSession, root: str) -> DataFrame:
    """The ten warehouses that were busiest in the most inventory windows."""
    summary = commerce.inventory_summary(_log(spark, root))
    return reports.leader_frequency(summary, "top_warehouse", "warehouse", "times_busiest")


def recent_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The three most recent alerts of each 10-second window."""
    return reports.recent_alerts(fraud.fraud_alerts(_log(spark, root)))


def alert_feed(spark: SparkSession, root: str) -> DataFrame:
    """All alerts newest first, formatted for display: time of day, marked severity, rule, user, amount."""
    return reports.alert_feed(fraud.fraud_alerts(_log(spark, root)))


def latest_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The 100 newest fraud alerts."""
    alerts = fraud.fraud_alerts(_log(spark, root)).select(*fraud.ALERT_COLUMNS)
    return reports.latest_rows(alerts, "raised_at", 100, tie="alert_id")


def metric_series(spark: SparkSession, root: str) -> DataFrame:
    """Time series for the dashboard: revenue, behaviour count, average order value and fulfilment rate."""
    log = _log(spark, root)
    return reports.metric_series(commerce.analytics_summary(log), commerce.inventory_summary(log))


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One headline row: behaviour events, revenue, orders, alerts, HIGH alerts and mean fulfilment rate."""
    log = _log(spark, root)
    return reports.dashboard_kpis(
        commerce.analytics_summary(log), commerce.inventory_summary(log), fraud.fraud_alerts(log)
    )


def order_status_share(spark: SparkSession, root: str) -> DataFrame:
    """Placed, delivered and cancelled order events over all windows, with each one's share."""
    return reports.order_status_share(commerce.analytics_summary(_log(spark, root)))


def alerts_by_severity(spark: SparkSession, root: str) -> DataFrame:
    """Number of fraud alerts per severity."""
    return reports.alerts_by_severity(fraud.fraud_alerts(_log(spark, root)))


def inventory_totals(spark: SparkSession, root: str) -> DataFrame:
    """Units ordered, delivered and cancelled over the whole log."""
    return reports.inventory_totals(commerce.inventory_summary(_log(spark, root)))


def deduplicated_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per topic and event id (first arrival), with the number of messages that carried it."""
    return messages.deduplicate_events(_log(spark, root))


def dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Messages each consumer cannot use, with the reason and the original text."""
    return messages.dead_letters(_log(spark, root))


def consumer_health(spark: SparkSession, root: str) -> DataFrame:
    """Per consumer: messages processed, messages failed, and whether it is healthy."""
    return messages.consumer_health(_log(spark, root))


def late_event_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and arrival hour: events, events over 30 seconds late, and the worst lag."""
    return messages.late_event_audit(_log(spark, root))


def topic_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Messages per topic and partition, per topic and overall, with shares and the overall rate."""
    return messages.topic_distribution(_log(spark, root))


def approx_distinct_users_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users per event-time hour of behaviour."""
    return messages.approx_distinct_users_hourly(_log(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per status."""
    return messages.approx_order_value_quantiles(_log(spark, root))


def heavy_hitter_products(spark: SparkSession, root: str) -> DataFrame:
    """Products holding at least 1% of behaviour events."""
    return messages.heavy_hitter_products(_log(spark, root))


def product_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per product: views, add-to-cart events and placed orders, with step conversions."""
    return messages.product_funnel(_log(spark, root))


def user_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per user: behaviour, order and payment events and alerts, with the user's share of all messages."""
    return messages.user_activity_profile(_log(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per browsing session: start, end, duration, events, products, users and cart events."""
    return events.session_summary(_log(spark, root))


def products_seen_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that turn up in the same browsing sessions, with their lift."""
    return events.products_seen_together(_log(spark, root))


def order_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Per order: current status and total, when placed and delivered, payments and balance."""
    return events.order_ledger(_log(spark, root))


def card_testing_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the densest 10 seconds of failed payments."""
    return events.card_testing_bursts(_log(spark, root))


# Check SQL (DuckDB): messages per topic and partition, per topic and overall.
TOPIC_DISTRIBUTION_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM commerce_messages),
span AS (SELECT (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS s, count(*) AS n FROM m)
SELECT topic, "partition", count(*) AS messages,
       count(*)::DOUBLE / (SELECT n FROM span) AS share,
       CASE WHEN (SELECT s FROM span) > 0 THEN count(*) / (SELECT s FROM span) END AS rate_per_second
FROM m GROUP BY ROLLUP (topic, "partition")
"""


# Check SQL (DuckDB): messages that are UTF-8 JSON objects, decoded with DuckDB's parser.
_JSON_OBJECTS = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM commerce_messages),
t AS (SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS txt
      FROM m WHERE octet_length(value) > 0),
o AS (SELECT * FROM t WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT')
"""

DEDUPLICATED_EVENTS_SQL = _JSON_OBJECTS + """,
e AS (SELECT topic, "partition", "offset", "timestamp", json_extract_string(txt, '$.event_id') AS event_id FROM o),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic, event_id ORDER BY "timestamp", "partition", "offset")
                     AS rn,
                  count(*) OVER (PARTITION BY topic, event_id) AS copies
           FROM e WHERE event_id IS NOT NULL)
SELECT topic, event_id, "partition", "offset", "timestamp", copies FROM ranked WHERE rn = 1
"""

LATE_EVENT_AUDIT_SQL = _JSON_OBJECTS + """,
e AS (SELECT topic, "timestamp" AS arrival,
             try_cast(json_extract_string(txt, '$.timestamp') AS TIMESTAMPTZ) AS event_time FROM o),
l AS (SELECT topic, date_trunc('hour', arrival) AS arrival_hour,
             (epoch_us(arrival) - epoch_us(event_time)) / 1e6 AS lag
      FROM e WHERE event_time IS NOT NULL)
SELECT topic, arrival_hour, count(*) AS events, count(*) FILTER (WHERE lag > 30) AS late_events,
       max(lag) AS max_lag_seconds
FROM l GROUP BY topic, arrival_hour
"""

_ORDER_STATUS_COUNTS = ",\n".join(
    f"       count(*) FILTER (WHERE topic = 'shop.orders' AND status = '{s}') AS orders_{s}"
    for s in ("placed", "confirmed", "packed", "shipped", "delivered", "cancelled")
)

ANALYTICS_REPORT_SQL = _JSON_OBJECTS + """,
e AS (SELECT topic, try_cast(json_extract_string(txt, '$.timestamp') AS TIMESTAMPTZ) AS et,
             json_extract_string(txt, '$.action') AS action, json_extract_string(txt, '$.product_id') AS product_id,
             json_extract_string(txt, '$.category') AS category, json_extract_string(txt, '$.device') AS device,
             json_extract_string(txt, '$.country') AS country, json_extract_string(txt, '$.status') AS status,
             try_cast(json_extract(txt, '$.order_total') AS DECIMAL(18,2)) AS order_total
      FROM o WHERE topic IN ('shop.behavior', 'shop.orders')),
v AS (SELECT *, to_timestamp(floor(epoch_us(et) / 10000000) * 10) AS ws FROM e
      WHERE et IS NOT NULL AND (
        (topic = 'shop.behavior' AND action IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL
         AND device IS NOT NULL AND country IS NOT NULL)
        OR (topic = 'shop.orders' AND status IS NOT NULL AND order_total IS NOT NULL)))
SELECT ws AS window_start, ws + INTERVAL 10 SECOND AS window_end,
       count(*) FILTER (WHERE topic = 'shop.behavior') AS behavior_events,
       count(*) FILTER (WHERE topic = 'shop.orders') AS order_events,
""" + _ORDER_STATUS_COUNTS + """,
       coalesce(sum(order_total) FILTER (WHERE topic = 'shop.orders'), 0)::DECIMAL(18,2) AS total_revenue,
       (sum(order_total) FILTER (WHERE topic = 'shop.orders'))::DOUBLE
         / nullif(count(*) FILTER (WHERE topic = 'shop.orders'), 0) AS avg_order_value
FROM v GROUP BY ws
"""

INVENTORY_REPORT_SQL = _JSON_OBJECTS + """,
e AS (SELECT try_cast(json_extract_string(txt, '$.timestamp') AS TIMESTAMPTZ) AS et,
             json_extract_string(txt, '$.status') AS status, try_cast(json_extract(txt, '$.quantity') AS INTEGER) AS qty,
             json_extract_string(txt, '$.product_id') AS product_id, json_extract_string(txt, '$.category') AS category,
             json_extract_string(txt, '$.warehouse_id') AS warehouse_id
      FROM o WHERE topic = 'shop.orders'),
v AS (SELECT *, to_timestamp(floor(epoch_us(et) / 10000000) * 10) AS ws FROM e
      WHERE et IS NOT NULL AND status IS NOT NULL AND qty IS NOT NULL AND product_id IS NOT NULL
        AND category IS NOT NULL AND warehouse_id IS NOT NULL),
w AS (SELECT ws, count(*) AS order_events,
             coalesce(sum(qty) FILTER (WHERE status = 'placed'), 0) AS units_ordered,
             coalesce(sum(qty) FILTER (WHERE status = 'delivered'), 0) AS units_delivered,
             coalesce(sum(qty) FILTER (WHERE status = 'cancelled'), 0) AS units_cancelled
      FROM v GROUP BY ws)
SELECT ws AS window_start, ws + INTERVAL 10 SECOND AS window_end, order_events, units_ordered, units_delivered,
       units_cancelled,
       CASE WHEN units_ordered <> 0
            THEN round((units_delivered::DECIMAL(38,10) / units_ordered) * 100, 1)::DOUBLE END AS fulfillment_rate
FROM w
"""

PRODUCT_FUNNEL_SQL = _JSON_OBJECTS + """,
e AS (SELECT topic, try_cast(json_extract_string(txt, '$.timestamp') AS TIMESTAMPTZ) AS et,
             json_extract_string(txt, '$.action') AS action, json_extract_string(txt, '$.product_id') AS product_id,
             json_extract_string(txt, '$.category') AS category, json_extract_string(txt, '$.device') AS device,
             json_extract_string(txt, '$.country') AS country, json_extract_string(txt, '$.status') AS status
      FROM o),
v AS (SELECT * FROM e WHERE et IS NOT NULL AND product_id IS NOT NULL AND (
        (topic = 'shop.behavior' AND action IS NOT NULL AND category IS NOT NULL AND device IS NOT NULL
         AND country IS NOT NULL)
        OR (topic = 'shop.orders' AND status IS NOT NULL))),
p AS (SELECT product_id,
             count(*) FILTER (WHERE topic = 'shop.behavior' AND action = 'view') AS views,
             count(*) FILTER (WHERE topic = 'shop.behavior' AND action = 'add_to_cart') AS carts,
             count(*) FILTER (WHERE topic = 'shop.orders' AND status = 'placed') AS placed
      FROM v GROUP BY product_id)
SELECT product_id, views, carts, placed, carts::DOUBLE / nullif(views, 0) AS view_to_cart,
       placed::DOUBLE / nullif(carts, 0) AS cart_to_order
FROM p
"""

CONSUMER_HEALTH_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", value FROM commerce_messages),
t AS (SELECT topic, "partition", "offset",
             CASE WHEN octet_length(value) > 0 THEN try(decode(value)) END AS txt FROM m),
o AS (SELECT topic,
             CASE WHEN json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS doc FROM t),
p AS (SELECT topic, doc AS txt,
             try_cast(json_extract_string(doc, '$.timestamp') AS TIMESTAMPTZ) IS NOT NULL AS parsed FROM o),
f AS (SELECT topic, parsed,
             parsed AND json_extract_string(txt, '$.status') IS NOT NULL AS has_status,
             parsed AND json_extract_string(txt, '$.action') IS NOT NULL
               AND json_extract_string(txt, '$.product_id') IS NOT NULL
               AND json_extract_string(txt, '$.category') IS NOT NULL
               AND json_extract_string(txt, '$.device') IS NOT NULL
               AND json_extract_string(txt, '$.country') IS NOT NULL AS behavior_ok,
             parsed AND json_extract_string(txt, '$.status') IS NOT NULL
               AND try_cast(json_extract(txt, '$.order_total') AS DECIMAL(18,2)) IS NOT NULL AS analytics_order_ok,
             parsed AND json_extract_string(txt, '$.status') IS NOT NULL
               AND try_cast(json_extract(txt, '$.quantity') AS INTEGER) IS NOT NULL
               AND json_extract_string(txt, '$.product_id') IS NOT NULL
               AND json_extract_string(txt, '$.category') IS NOT NULL
               AND json_extract_string(txt, '$.warehouse_id') IS NOT NULL AS inventory_ok,
             parsed AND json_extract_string(txt, '$.status') IS NOT NULL
               AND (coalesce(json_extract_string(txt, '$.status') NOT IN ('initiated', 'success'), true)
                    OR (try_cast(json_extract(txt, '$.amount') AS DECIMAL(18,2)) IS NOT NULL
                        AND try_cast(json_extract(txt, '$.account_age_days') AS INTEGER) IS NOT NULL
                        AND json_extract_string(txt, '$.user_id') IS NOT NULL
                        AND json_extract_string(txt, '$.payment_id') IS NOT NULL
                        AND json_extract_string(txt, '$.order_id') IS NOT NULL)) AS payment_ok
      FROM p),
c AS (SELECT 'analytics' AS consumer_group, topic,
             CASE WHEN topic = 'shop.behavior' THEN behavior_ok ELSE analytics_order_ok END AS ok
      FROM f WHERE topic IN ('shop.behavior', 'shop.orders')
      UNION ALL
      SELECT 'fraud', topic, CASE WHEN topic = 'shop.payments' THEN payment_ok ELSE has_status END
      FROM f WHERE topic IN ('shop.payments', 'shop.orders')
      UNION ALL
      SELECT 'inventory', topic, inventory_ok FROM f WHERE topic = 'shop.orders')
SELECT consumer_group, count(*) AS processed, count(*) FILTER (WHERE NOT ok) AS failed,
       count(*) FILTER (WHERE NOT ok) = 0 AS healthy
FROM c GROUP BY consumer_group
"""

_ALERT_EVENTS = _JSON_OBJECTS + """,
p AS (SELECT "partition", "offset", try_cast(json_extract_string(txt, '$.timestamp') AS TIMESTAMPTZ) AS et,
             json_extract_string(txt, '$.status') AS status, json_extract_string(txt, '$.payment_id') AS payment_id,
             json_extract_string(txt, '$.order_id') AS order_id, json_extract_string(txt, '$.user_id') AS user_id,
             try_cast(json_extract(txt, '$.amount') AS DECIMAL(18,2)) AS amount,
             try_cast(json_extract(txt, '$.account_age_days') AS INTEGER) AS age
      FROM o WHERE topic = 'shop.payments'),
r AS (SELECT *, CASE WHEN status IN ('initiated', 'success') AND amount IS NOT NULL AND age IS NOT NULL
                          AND user_id IS NOT NULL AND payment_id IS NOT NULL AND order_id IS NOT NULL
                     THEN CASE WHEN amount > 50000 AND age < 7 THEN 'HIGH' WHEN amount > 200000 THEN 'MEDIUM' END
                END AS severity
      FROM p WHERE et IS NOT NULL AND status IS NOT NULL),
ev AS (SELECT 'alert-' || payment_id AS alert_id, et AS raised_at,
              CASE severity WHEN 'HIGH' THEN 'new_account_large_payment' ELSE 'very_large_payment' END AS rule,
              severity, user_id, payment_id, order_id, amount,
              CASE WHEN severity = 'HIGH'
                   THEN 'account age=' || age || ' days, amount=Rs.' || format('{:,}', round_even(amount, 0)::BIGINT)
                   ELSE 'amount=Rs.' || format('{:,}', round_even(amount, 0)::BIGINT) || ' exceeds threshold'
              END AS detail,
              "partition", "offset"
       FROM r WHERE severity IS NOT NULL),
alerts AS (SELECT alert_id, raised_at, rule, severity, user_id, payment_id, order_id, amount, detail
           FROM (SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY raised_at, "partition", "offset") AS rn
                 FROM ev) WHERE rn = 1)
"""

FRAUD_ALERTS_SQL = _ALERT_EVENTS + "SELECT * FROM alerts"

ALERTS_BY_SEVERITY_SQL = _ALERT_EVENTS + "SELECT severity, count(*) AS alerts FROM alerts GROUP BY severity"

FRAUD_EXPORT_SQL = _ALERT_EVENTS + """
SELECT raised_at AS "timestamp", alert_id, rule, coalesce(user_id, '') AS user_id, amount FROM alerts
"""

DUPLICATE_ALERT_IDS_SQL = _ALERT_EVENTS + """
SELECT alert_id, count(*) AS occurrences FROM ev GROUP BY alert_id HAVING count(*) > 1
"""

DAILY_SUMMARY_SQL = _ALERT_EVENTS + """,
le AS (SELECT topic, try_cast(json_extract_string(txt, '$.timestamp') AS TIMESTAMPTZ) AS et,
              coalesce(try_cast(json_extract(txt, '$.order_total') AS DECIMAL(18,2)), 0) AS order_total,
              coalesce(try_cast(json_extract(txt, '$.quantity') AS INTEGER), 1) AS qty
       FROM o WHERE topic IN ('shop.behavior', 'shop.orders')),
days AS (SELECT CAST(to_timestamp(floor(epoch_us(et) / 10000000) * 10 + 10) AS DATE) AS event_date,
                count(*) FILTER (WHERE topic = 'shop.behavior') AS behaviors,
                coalesce(sum(order_total) FILTER (WHERE topic = 'shop.orders'), 0) AS gross_revenue,
                coalesce(sum(qty) FILTER (WHERE topic = 'shop.orders'), 0) AS current_stock
         FROM le WHERE et IS NOT NULL GROUP BY 1),
loss AS (SELECT CAST(raised_at AS DATE) AS event_date, sum(amount) AS potential_fraud_loss, count(*) AS alert_count
         FROM alerts GROUP BY 1),
daily AS (SELECT d.event_date, d.behaviors, d.gross_revenue::DECIMAL(18,2) AS gross_revenue,
                 coalesce(l.potential_fraud_loss, 0)::DECIMAL(18,2) AS potential_fraud_loss,
                 coalesce(l.alert_count, 0) AS alert_count, d.current_stock
          FROM days d LEFT JOIN loss l ON d.event_date = l.event_date)
"""

FCT_DAILY_SUMMARY_SQL = DAILY_SUMMARY_SQL + "SELECT * FROM daily"

BUSINESS_HEALTH_SQL = DAILY_SUMMARY_SQL + """
SELECT event_date, gross_revenue, potential_fraud_loss, (gross_revenue - potential_fraud_loss)::DECIMAL(18,2)
         AS net_revenue, alert_count, current_stock,
       CASE WHEN behaviors <> 0 THEN round(current_stock::DOUBLE / behaviors, 2) END AS stock_to_behavior_ratio
FROM daily
"""

NEGATIVE_RATIO_DAYS_SQL = "SELECT event_date, stock_to_behavior_ratio FROM (" + BUSINESS_HEALTH_SQL + """
) WHERE stock_to_behavior_ratio < 0
"""

ALERT_FEED_SQL = _ALERT_EVENTS + """
SELECT alert_id, raised_at, strftime(raised_at, '%H:%M:%S') AS "time",
       CASE severity WHEN 'HIGH' THEN '🔴' WHEN 'MEDIUM' THEN '🟠' WHEN 'LOW' THEN '🟡' ELSE '⚪' END || ' ' || severity
         AS severity_label,
       rule, user_id, 'Rs.' || format('{:,}', round_even(amount, 0)::BIGINT) AS amount_text
FROM alerts
"""

LATEST_ALERTS_SQL = _ALERT_EVENTS + """
SELECT * FROM alerts ORDER BY raised_at DESC, alert_id LIMIT 100
"""

RECENT_ALERTS_SQL = _ALERT_EVENTS + """
SELECT window_start, rank, alert_id, raised_at, severity, rule, amount FROM (
  SELECT *, to_timestamp(floor(epoch_us(raised_at) / 10000000) * 10) AS window_start,
         row_number() OVER (PARTITION BY floor(epoch_us(raised_at) / 10000000)
                            ORDER BY raised_at DESC, alert_id) AS rank
  FROM alerts) WHERE rank <= 3
"""

USER_ACTIVITY_PROFILE_SQL = _ALERT_EVENTS + """,
u AS (SELECT topic, json_extract_string(txt, '$.user_id') AS user_id
      FROM o WHERE try_cast(json_extract_string(txt, '$.timestamp') AS TIMESTAMPTZ) IS NOT NULL),
per AS (SELECT user_id, count(*) FILTER (WHERE topic = 'shop.behavior') AS behavior_events,
               count(*) FILTER (WHERE topic = 'shop.orders') AS order_events,
               count(*) FILTER (WHERE topic = 'shop.payments') AS payments
        FROM u WHERE user_id IS NOT NULL GROUP BY user_id),
a AS (SELECT user_id, count(*) AS alerts FROM alerts GROUP BY user_id)
SELECT per.user_id, behavior_events, order_events, payments, coalesce(a.alerts, 0) AS alerts,
       (behavior_events + order_events + payments)::DOUBLE / (SELECT count(*) FROM u WHERE user_id IS NOT NULL)
         AS share
FROM per LEFT JOIN a ON per.user_id = a.user_id
"""

_LENIENT = _JSON_OBJECTS + """,
le AS (SELECT topic, try_cast(json_extract_string(txt, '$.timestamp') AS TIMESTAMPTZ) AS et,
              coalesce(try_cast(json_extract(txt, '$.order_total') AS DECIMAL(18,2)), 0) AS order_total,
              coalesce(try_cast(json_extract(txt, '$.quantity') AS INTEGER), 1) AS qty
       FROM o WHERE topic IN ('shop.behavior', 'shop.orders')),
w AS (SELECT *, to_timestamp(floor(epoch_us(et) / 10000000) * 10 + 10) AS window_end FROM le WHERE et IS NOT NULL)
"""

ANALYTICS_EXPORT_SQL = _LENIENT + """
SELECT window_end AS "timestamp", count(*) FILTER (WHERE topic = 'shop.behavior') AS behavior_events,
       count(*) FILTER (WHERE topic = 'shop.orders') AS order_events,
       coalesce(sum(order_total) FILTER (WHERE topic = 'shop.orders'), 0)::DECIMAL(18,2) AS total_revenue
FROM w GROUP BY window_end
"""

INVENTORY_EXPORT_SQL = _LENIENT + """
SELECT window_end AS "timestamp", count(*) AS orders, sum(qty) AS units
FROM w WHERE topic = 'shop.orders' GROUP BY window_end
"""

_ANALYTICS_EVENTS = _JSON_OBJECTS + """,
e AS (SELECT topic, try_cast(json_extract_string(txt, '$.timestamp') AS TIMESTAMPTZ) AS et,
             json_extract_string(txt, '$.action') AS action, json_extract_string(txt, '$.product_id') AS product_id,
             json_extract_string(txt, '$.category') AS category, json_extract_string(txt, '$.device') AS device,
             json_extract_string(txt, '$.country') AS country, json_extract_string(txt, '$.status') AS status,
             try_cast(json_extract(txt, '$.order_total') AS DECIMAL(18,2)) AS order_total
      FROM o WHERE topic IN ('shop.behavior', 'shop.orders')),
v AS (SELECT *, to_timestamp(floor(epoch_us(et) / 10000000) * 10) AS ws FROM e
      WHERE et IS NOT NULL AND (
        (topic = 'shop.behavior' AND action IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL
         AND device IS NOT NULL AND country IS NOT NULL)
        OR (topic = 'shop.orders' AND status IS NOT NULL AND order_total IS NOT NULL))),
b AS (SELECT * FROM v WHERE topic = 'shop.behavior'),
dk AS (SELECT ws, 'total' AS dimension, 'all' AS key FROM b
       UNION ALL SELECT ws, 'action', action FROM b
       UNION ALL SELECT ws, 'product', product_id FROM b
       UNION ALL SELECT ws, 'category', category FROM b
       UNION ALL SELECT ws, 'device', device FROM b
       UNION ALL SELECT ws, 'country', country FROM b),
counts AS (SELECT ws, dimension, key, count(*) AS n FROM dk GROUP BY ws, dimension, key),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ws, dimension ORDER BY n DESC, key) AS rk FROM counts)
"""

BEHAVIOR_BREAKDOWN_SQL = _ANALYTICS_EVENTS + """
SELECT ws AS window_start, ws + INTERVAL 10 SECOND AS window_end, dimension, key, n FROM counts
"""

TOP_BEHAVIOR_SQL = _ANALYTICS_EVENTS + """
SELECT ws AS window_start, ws + INTERVAL 10 SECOND AS window_end, dimension, rk AS rank, key, n FROM ranked
WHERE (dimension = 'product' AND rk <= 5) OR (dimension IN ('category', 'country') AND rk <= 3)
"""

ANALYTICS_SUMMARY_SQL = _ANALYTICS_EVENTS + """,
lead AS (SELECT ws, max(key) FILTER (WHERE dimension = 'action') AS top_action,
                max(key) FILTER (WHERE dimension = 'product') AS top_product,
                max(key) FILTER (WHERE dimension = 'category') AS top_category
         FROM ranked WHERE rk = 1 GROUP BY ws),
per AS (SELECT ws, count(*) FILTER (WHERE topic = 'shop.behavior') AS behavior_events,
               count(*) FILTER (WHERE topic = 'shop.orders') AS order_events,
               coalesce(sum(order_total) FILTER (WHERE topic = 'shop.orders'), 0) AS revenue,
               count(*) FILTER (WHERE topic = 'shop.orders' AND status = 'placed') AS orders_placed,
               count(*) FILTER (WHERE topic = 'shop.orders' AND status = 'delivered') AS orders_delivered,
               count(*) FILTER (WHERE topic = 'shop.orders' AND status = 'cancelled') AS orders_cancelled
        FROM v GROUP BY ws),
summary AS (
  SELECT per.ws + INTERVAL 10 SECOND AS "timestamp", behavior_events, coalesce(top_action, 'none') AS top_action,
         coalesce(top_product, 'none') AS top_product, coalesce(top_category, 'none') AS top_category,
         order_events, CASE WHEN order_events > 0 THEN revenue::DOUBLE / order_events ELSE 0.0 END AS avg_order_value,
         revenue::DECIMAL(18,2) AS total_revenue, orders_placed, orders_delivered, orders_cancelled
  FROM per LEFT JOIN lead ON per.ws = lead.ws)
"""

ANALYTICS_SUMMARY_ROWS_SQL = ANALYTICS_SUMMARY_SQL + "SELECT * FROM summary"

TOP_PRODUCT_FREQUENCY_SQL = ANALYTICS_SUMMARY_SQL + """
SELECT top_product AS product, count(*) AS windows_as_top FROM summary GROUP BY top_product
ORDER BY windows_as_top DESC, product LIMIT 10
"""

ORDER_STATUS_SHARE_SQL = ANALYTICS_SUMMARY_SQL + """,
status_totals AS (SELECT coalesce(sum(orders_placed), 0) AS p, coalesce(sum(orders_delivered), 0) AS d,
                         coalesce(sum(orders_cancelled), 0) AS c FROM summary)
SELECT 'placed' AS status, p AS orders, p::DOUBLE / nullif(p + d + c, 0) AS share FROM status_totals
UNION ALL SELECT 'delivered', d, d::DOUBLE / nullif(p + d + c, 0) FROM status_totals
UNION ALL SELECT 'cancelled', c, c::DOUBLE / nullif(p + d + c, 0) FROM status_totals
"""

_INVENTORY_EVENTS = _JSON_OBJECTS + """,
e AS (SELECT try_cast(json_extract_string(txt, '$.timestamp') AS TIMESTAMPTZ) AS et,
             json_extract_string(txt, '$.status') AS status, try_cast(json_extract(txt, '$.quantity') AS INTEGER) AS qty,
             json_extract_string(txt, '$.product_id') AS product_id, json_extract_string(txt, '$.category') AS category,
             json_extract_string(txt, '$.warehouse_id') AS warehouse_id
      FROM o WHERE topic = 'shop.orders'),
v AS (SELECT *, to_timestamp(floor(epoch_us(et) / 10000000) * 10) AS ws FROM e
      WHERE et IS NOT NULL AND status IS NOT NULL AND qty IS NOT NULL AND product_id IS NOT NULL
        AND category IS NOT NULL AND warehouse_id IS NOT NULL),
dk AS (SELECT ws, 'status' AS dimension, status AS key, qty FROM v
       UNION ALL SELECT ws, 'warehouse', warehouse_id, qty FROM v
       UNION ALL SELECT ws, 'product', product_id, qty FROM v
       UNION ALL SELECT ws, 'category', category, qty FROM v),
counts AS (SELECT ws, dimension, key, count(*) AS n, sum(qty) AS units FROM dk GROUP BY ws, dimension, key),
by_units AS (SELECT *, row_number() OVER (PARTITION BY ws, dimension ORDER BY units DESC, key) AS rk FROM counts),
by_events AS (SELECT *, row_number() OVER (PARTITION BY ws, dimension ORDER BY n DESC, key) AS rk FROM counts)
"""

INVENTORY_BREAKDOWN_SQL = _INVENTORY_EVENTS + """
SELECT ws AS window_start, ws + INTERVAL 10 SECOND AS window_end, dimension, key, n,
       CASE WHEN dimension IN ('product', 'category') THEN units END AS units
FROM counts
"""

TOP_INVENTORY_SQL = _INVENTORY_EVENTS + """
SELECT ws AS window_start, ws + INTERVAL 10 SECOND AS window_end, dimension, rk AS rank, key, units FROM by_units
WHERE (dimension = 'product' AND rk <= 5) OR (dimension = 'category' AND rk <= 3)
"""

INVENTORY_SUMMARY_SQL = _INVENTORY_EVENTS + """,
per AS (SELECT ws, count(*) AS order_events,
               coalesce(sum(qty) FILTER (WHERE status = 'placed'), 0) AS units_ordered,
               coalesce(sum(qty) FILTER (WHERE status = 'delivered'), 0) AS units_delivered,
               coalesce(sum(qty) FILTER (WHERE status = 'cancelled'), 0) AS units_cancelled,
               count(*) FILTER (WHERE status = 'placed') AS orders_placed,
               count(*) FILTER (WHERE status = 'delivered') AS orders_delivered,
               count(*) FILTER (WHERE status = 'cancelled') AS orders_cancelled
        FROM v GROUP BY ws),
lead AS (SELECT ws,
                max(key) FILTER (WHERE dimension = 'product') AS top_product,
                max(key) FILTER (WHERE dimension = 'category') AS top_category
         FROM by_units WHERE rk = 1 GROUP BY ws),
wh AS (SELECT ws, max(key) AS top_warehouse FROM by_events WHERE rk = 1 AND dimension = 'warehouse' GROUP BY ws),
summary AS (
  SELECT per.ws + INTERVAL 10 SECOND AS "timestamp", order_events, units_ordered, units_delivered, units_cancelled,
         CASE WHEN units_ordered <> 0
              THEN round((units_delivered::DECIMAL(38,10) / units_ordered) * 100, 1)::DOUBLE ELSE 0.0 END
           AS fulfillment_rate,
         top_warehouse, top_product, top_category, orders_placed, orders_delivered, orders_cancelled
  FROM per JOIN lead ON per.ws = lead.ws JOIN wh ON per.ws = wh.ws)
"""

INVENTORY_SUMMARY_ROWS_SQL = INVENTORY_SUMMARY_SQL + "SELECT * FROM summary"

INVENTORY_TOTALS_SQL = INVENTORY_SUMMARY_SQL + """
SELECT coalesce(sum(units_ordered), 0) AS units_ordered, coalesce(sum(units_delivered), 0) AS units_delivered,
       coalesce(sum(units_cancelled), 0) AS units_cancelled
FROM summary
"""

BUSIEST_WAREHOUSE_FREQUENCY_SQL = INVENTORY_SUMMARY_SQL + """
SELECT top_warehouse AS warehouse, count(*) AS times_busiest FROM summary GROUP BY top_warehouse
ORDER BY times_busiest DESC, warehouse LIMIT 10
"""

WINDOW_LEADERS_SQL = _JSON_OBJECTS + """,
e AS (SELECT topic, try_cast(json_extract_string(txt, '$.timestamp') AS TIMESTAMPTZ) AS et,
             json_extract_string(txt, '$.action') AS action, json_extract_string(txt, '$.product_id') AS product_id,
             json_extract_string(txt, '$.category') AS category, json_extract_string(txt, '$.device') AS device,
             json_extract_string(txt, '$.country') AS country, json_extract_string(txt, '$.status') AS status,
             try_cast(json_extract(txt, '$.quantity') AS INTEGER) AS qty,
             json_extract_string(txt, '$.warehouse_id') AS warehouse_id
      FROM o WHERE topic IN ('shop.behavior', 'shop.orders')),
v AS (SELECT *, to_timestamp(floor(epoch_us(et) / 10000000) * 10) AS ws FROM e
      WHERE et IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL AND (
        (topic = 'shop.behavior' AND action IS NOT NULL AND device IS NOT NULL AND country IS NOT NULL)
        OR (topic = 'shop.orders' AND status IS NOT NULL AND qty IS NOT NULL AND warehouse_id IS NOT NULL))),
dk AS (SELECT ws, 'action' AS dimension, action AS key, 1 AS m FROM v WHERE topic = 'shop.behavior'
       UNION ALL SELECT ws, 'product', product_id, 1 FROM v WHERE topic = 'shop.behavior'
       UNION ALL SELECT ws, 'category', category, 1 FROM v WHERE topic = 'shop.behavior'
       UNION ALL SELECT ws, 'warehouse', warehouse_id, 1 FROM v WHERE topic = 'shop.orders'
       UNION ALL SELECT ws, 'unit_product', product_id, qty FROM v WHERE topic = 'shop.orders'),
counts AS (SELECT ws, dimension, key, sum(m) AS n FROM dk GROUP BY ws, dimension, key),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ws, dimension ORDER BY n DESC, key) AS rk
                        FROM counts) WHERE rk = 1),
windows AS (SELECT DISTINCT ws FROM v)
SELECT w.ws AS window_start,
       max(key) FILTER (WHERE dimension = 'action') AS top_action,
       max(n) FILTER (WHERE dimension = 'action') AS top_action_n,
       max(key) FILTER (WHERE dimension = 'product') AS top_product,
       max(n) FILTER (WHERE dimension = 'product') AS top_product_n,
       max(key) FILTER (WHERE dimension = 'category') AS top_category,
       max(n) FILTER (WHERE dimension = 'category') AS top_category_n,
       max(key) FILTER (WHERE dimension = 'warehouse') AS busiest_warehouse,
       max(n) FILTER (WHERE dimension = 'warehouse') AS busiest_warehouse_n,
       max(key) FILTER (WHERE dimension = 'unit_product') AS top_unit_product,
       max(n) FILTER (WHERE dimension = 'unit_product') AS top_unit_product_units
FROM windows w LEFT JOIN best b ON w.ws = b.ws GROUP BY w.ws
"""

FRAUD_REPORT_SQL = _ALERT_EVENTS + """,
fe AS (SELECT topic, "partition", "offset", try_cast(json_extract_string(txt, '$.timestamp') AS TIMESTAMPTZ) AS et,
              json_extract_string(txt, '$.status') AS status
       FROM o WHERE topic IN ('shop.payments', 'shop.orders')),
fv AS (SELECT fe.*, to_timestamp(floor(epoch_us(et) / 10000000) * 10) AS ws, ev.alert_id
       FROM fe LEFT JOIN ev ON fe.topic = 'shop.payments' AND fe."partition" = ev."partition"
                            AND fe."offset" = ev."offset"
       WHERE et IS NOT NULL AND status IS NOT NULL)
SELECT ws AS window_start, ws + INTERVAL 10 SECOND AS window_end,
       count(*) FILTER (WHERE topic = 'shop.payments') AS payments,
       count(*) FILTER (WHERE topic = 'shop.payments' AND status = 'initiated') AS initiated,
       count(*) FILTER (WHERE topic = 'shop.payments' AND status = 'success') AS success,
       count(*) FILTER (WHERE topic = 'shop.payments' AND status = 'failed') AS failed,
       count(*) FILTER (WHERE topic = 'shop.payments' AND status = 'refunded') AS refunded,
       count(alert_id) AS alerts_raised,
       coalesce(list_sort(list(DISTINCT alert_id) FILTER (WHERE alert_id IS NOT NULL)), []) AS alert_ids,
       count(*) FILTER (WHERE topic = 'shop.orders') AS order_events,
       count(*) FILTER (WHERE topic = 'shop.orders' AND status = 'cancelled') AS cancelled_orders
FROM fv GROUP BY ws
"""

FILLED_ANALYTICS_SUMMARY_SQL = ANALYTICS_SUMMARY_SQL + """,
bounds AS (SELECT min("timestamp") AS lo, max("timestamp") AS hi FROM summary),
spine AS (SELECT unnest(generate_series(lo, hi, INTERVAL 10 SECOND)) AS "timestamp" FROM bounds)
SELECT sp."timestamp", coalesce(behavior_events, 0) AS behavior_events, coalesce(top_action, 'none') AS top_action,
       coalesce(top_product, 'none') AS top_product, coalesce(top_category, 'none') AS top_category,
       coalesce(order_events, 0) AS order_events, coalesce(avg_order_value, 0.0) AS avg_order_value,
       coalesce(total_revenue, 0)::DECIMAL(18,2) AS total_revenue, coalesce(orders_placed, 0) AS orders_placed,
       coalesce(orders_delivered, 0) AS orders_delivered, coalesce(orders_cancelled, 0) AS orders_cancelled
FROM spine sp LEFT JOIN summary su ON sp."timestamp" = su."timestamp"
"""
