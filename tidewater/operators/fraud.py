"""Rule-based fraud alerts on payment events, and the per-window fraud report.

Rules, checked only for payments whose status is ``initiated`` or ``success``; at most
one alert per payment event, the first matching rule wins, comparisons are strict:

* amount > large (50,000) and account age < new_days (7): HIGH ``new_account_large_payment``
* otherwise amount > very_large (200,000): MEDIUM ``very_large_payment``
* optionally, a ``failed`` payment: LOW ``failed_payment``

The alert id is ``alert-<payment_id>``; a replayed payment raises the same id again,
so the alert table keeps one row per id (the earliest event).  Alerts are stamped with
the payment's event time, so reprocessing the same messages gives identical alerts.
The rules are stateless: the account age travels on the payment, so no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import MONEY, amount_words
from tidewater.operators import decode as dc
from tidewater.operators.windows import WINDOW_SECONDS, add_window
from tidewater.sources.envelope import to_envelope

LARGE = 50_000
VERY_LARGE = 200_000
NEW_ACCOUNT_DAYS = 7

PAYMENT_STATUSES = ("initiated", "success", "failed", "refunded")
ALERT_COLUMNS = [
    "alert_id", "raised_at", "rule", "severity", "user_id", "payment_id", "order_id", "amount", "detail",
]


def payment_events(messages: DataFrame) -> DataFrame:
    """Payments with a parseable time and a status: what the fraud consumer reads."""
    fields = ("event_id", "payment_id", "order_id", "user_id", "amount", "payment_method", "status",
              "account_age_days")
    d = dc.decode_messages(messages, [dc.PAYMENTS], fields)
    return d.where(dc.parseable() & F.col("status").isNotNull())


def _rule_columns(
    large: float, very_large: float, new_days: int, include_failed: bool
) -> tuple[Column, Column, Column]:
    checked = F.col("status").isin(*dc.FRAUD_CHECKED_STATUSES) & dc.all_present(dc.FRAUD_CHECKED_REQUIRED)
    high = checked & (F.col("amount") > F.lit(large)) & (F.col("account_age_days") < F.lit(new_days))
    medium = checked & (F.col("amount") > F.lit(very_large))
    low = F.lit(include_failed) & (F.col("status") == "failed") & F.col("payment_id").isNotNull()
    amount_text = F.concat(F.lit("Rs."), amount_words(F.col("amount")))
    rule = (
        F.when(high, F.lit("new_account_large_payment"))
        .when(medium, F.lit("very_large_payment"))
        .when(low, F.lit("failed_payment"))
    )
    severity = F.when(high, F.lit("HIGH")).when(medium, F.lit("MEDIUM")).when(low, F.lit("LOW"))
    detail = (
        F.when(
            high,
            F.concat(F.lit("account age="), F.col("account_age_days").cast("string"), F.lit(" days, amount="),
                     amount_text),
        )
        .when(medium, F.concat(F.lit("amount="), amount_text, F.lit(" exceeds threshold")))
        .when(low, F.concat(F.lit("payment failed via "), F.coalesce(F.col("payment_method"), F.lit("None"))))
    )
    return rule, severity, detail


def alert_events(
    payments: DataFrame,
    large: float = LARGE,
    very_large: float = VERY_LARGE,
    new_days: int = NEW_ACCOUNT_DAYS,
    include_failed: bool = False,
) -> DataFrame:
    """One row per alert-raising payment event (repeats not removed), with the
    envelope columns kept for ordering."""
    rule, severity, detail = _rule_columns(large, very_large, new_days, include_failed)
    return (
        payments.withColumn("rule", rule)
        .where(F.col("rule").isNotNull())
        .select(
            F.concat(F.lit("alert-"), F.col("payment_id")).alias("alert_id"),
            F.col("event_time").alias("raised_at"),
            "rule",
            severity.alias("severity"),
            "user_id",
            "payment_id",
            "order_id",
            F.col("amount").cast(MONEY).alias("amount"),
            detail.alias("detail"),
            "partition",
            "offset",
            "arrival",
        )
    )


def first_alerts(events: DataFrame) -> DataFrame:
    """The earliest event of each alert id, in the columns of ``alert_events``."""
    rest = ["raised_at", "partition", "offset", *[c for c in ALERT_COLUMNS if c not in ("alert_id", "raised_at")]]
    return events.groupBy("alert_id").agg(F.min(F.struct(*rest)).alias("_a")).select("alert_id", "_a.*")


def fraud_alerts(
    messages: DataFrame,
    large: float = LARGE,
    very_large: float = VERY_LARGE,
    new_days: int = NEW_ACCOUNT_DAYS,
    include_failed: bool = False,
) -> DataFrame:
    """The alert table: one row per alert id, from its earliest payment event
    (ties broken by partition, then offset)."""
    ev = alert_events(payment_events(messages), large, very_large, new_days, include_failed)
    return first_alerts(ev).select(*ALERT_COLUMNS)


def fraud_report(messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per window with a payment or order: payments by status, alerts raised (events)
    with their distinct ids sorted, order events and cancelled orders."""
    fields = ("payment_id", "order_id", "user_id", "amount", "status", "account_age_days", "payment_method")
    d = dc.decode_messages(messages, [dc.PAYMENTS, dc.ORDERS], fields)
    d = d.where(dc.parseable() & F.col("status").isNotNull())
    rule, _, _ = _rule_columns(LARGE, VERY_LARGE, NEW_ACCOUNT_DAYS, False)
    is_pay = F.col("topic") == dc.PAYMENTS
    ev = add_window(d, seconds=seconds).withColumn(
        "_alert", F.when(is_pay & rule.isNotNull(), F.concat(F.lit("alert-"), F.col("payment_id")))
    )
    aggs = [F.count_if(is_pay).alias("payments")]
    aggs += [F.count_if(is_pay & (F.col("status") == s)).alias(s) for s in PAYMENT_STATUSES]
    aggs += [
        F.count("_alert").alias("alerts_raised"),
        F.sort_array(F.collect_set("_alert")).alias("alert_ids"),
        F.count_if(~is_pay).alias("order_events"),
        F.count_if(~is_pay & (F.col("status") == "cancelled")).alias("cancelled_orders"),
    ]
    return ev.groupBy("window_start", "window_end").agg(*aggs)


def fraud_export(alerts: DataFrame) -> DataFrame:
    """Alerts flattened for the warehouse: missing text becomes '', severity dropped."""
    return alerts.select(
        F.col("raised_at").alias("timestamp"),
        "alert_id",
        F.coalesce("rule", F.lit("")).alias("rule"),
        F.coalesce("user_id", F.lit("")).alias("user_id"),
        F.col("amount").cast(MONEY).alias("amount"),
    )


def duplicate_alert_ids(messages: DataFrame) -> DataFrame:
    """Data test on exported alerts: every alert-raising payment event exported once,
    as a replayed stream would export it; failing rows are ids seen more than once."""
    ev = alert_events(payment_events(messages))
    return (
        ev.groupBy("alert_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


ALERT_TOPIC = "shop.fraud.alerts"
# Times travel as seconds since 1970, exact to the microsecond.
_SECONDS = "decimal(20,6)"
_ALERT_JSON = (
    f"alert_id string, raised_at {_SECONDS}, rule string, severity string, user_id string, payment_id string, "
    f"order_id string, amount {MONEY}, detail string"
)


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts as JSON messages keyed by user, with times as seconds since 1970."""
    seconds = (F.unix_micros("raised_at").cast("decimal(20,0)") / F.lit(1_000_000)).cast(_SECONDS)
    return to_envelope(alerts.select(*ALERT_COLUMNS).withColumn("raised_at", seconds), ALERT_TOPIC, "user_id")


def decode_alerts(messages: DataFrame) -> DataFrame:
    """The alerts in messages written by ``encode_alerts``, with each message's key."""
    alert = F.from_json(F.col("value").cast("string"), _ALERT_JSON)
    raised = F.timestamp_micros((F.col("_a.raised_at") * 1_000_000).cast("bigint"))
    return messages.select(F.col("key").cast("string").alias("message_key"), alert.alias("_a")).select(
        "message_key", *[(raised if c == "raised_at" else F.col(f"_a.{c}")).alias(c) for c in ALERT_COLUMNS]
    )
