"""Decoding the commerce message log.

The log holds one row per stored message with the envelope
``key, value, topic, partition, offset, timestamp``.  ``(topic, partition, offset)``
identifies a message; a row stored twice is an exact copy, so decoding keeps one row
per identity.  A message re-sent at a new offset is a new message.

Decoding is one pass of built-in expressions: the bytes are checked for UTF-8, parsed
once into a variant, and the fields each consumer needs are read from the variant by
path.  Nothing leaves the JVM.  Only narrow typed columns reach the de-duplication
shuffle, never the raw bytes (unless the dead-letter text is asked for).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import MONEY, is_one_json_value, iso_timestamp, strict_json

BEHAVIOR = "shop.behavior"
ORDERS = "shop.orders"
PAYMENTS = "shop.payments"
TOPICS = (BEHAVIOR, ORDERS, PAYMENTS)

# Declared event schemas: field name -> Spark type, per topic.
BEHAVIOR_FIELDS = {
    "event_id": "string",
    "user_id": "string",
    "timestamp": "string",
    "action": "string",
    "product_id": "string",
    "category": "string",
    "price": MONEY,
    "device": "string",
    "country": "string",
    "session_id": "string",
}
ORDER_FIELDS = {
    "event_id": "string",
    "timestamp": "string",
    "order_id": "string",
    "user_id": "string",
    "product_id": "string",
    "category": "string",
    "quantity": "int",
    "unit_price": MONEY,
    "order_total": MONEY,
    "status": "string",
    "warehouse_id": "string",
}
PAYMENT_FIELDS = {
    "event_id": "string",
    "timestamp": "string",
    "payment_id": "string",
    "order_id": "string",
    "user_id": "string",
    "amount": MONEY,
    "currency": "string",
    "payment_method": "string",
    "status": "string",
    "account_age_days": "int",
}
FIELD_TYPES = {**BEHAVIOR_FIELDS, **ORDER_FIELDS, **PAYMENT_FIELDS}

# Parse states of a message value.
NULL_VALUE = "null"
EMPTY = "empty"
BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"
NOT_OBJECT = "not_object"
OBJECT = "object"

DESERIALIZATION_ERROR = "Deserialization error"
PROCESSING_ERROR = "Processing error"

ENVELOPE_KEY = ["topic", "partition", "offset"]


def _field(doc: Column, name: str, dtype: str) -> Column:
    return F.try_variant_get(doc, f"$.{name}", dtype)


def _json_schema(fields: Iterable[str]) -> str:
    cols = [f"`{n}` {FIELD_TYPES.get(n, 'string')}" for n in dict.fromkeys(("timestamp", *fields))]
    return ", ".join(cols + ["`_corrupt` string"])


def decode_messages(
    messages: DataFrame,
    topics: Iterable[str] | None = None,
    fields: Iterable[str] = (),
    keep_text: bool = False,
    distinct: bool = True,
) -> DataFrame:
    """Parse message values into typed columns.

    Output: ``topic, partition, offset, arrival, state, event_time`` plus one column per
    requested field (typed as declared; a missing, null or mistyped field is null), and
    ``original_message`` when ``keep_text``.  ``state`` is one of ``null, empty,
    bad_utf8, bad_json, not_object, object``.  ``event_time`` is the parsed ``timestamp``
    field.  With ``distinct`` the result has one row per (topic, partition, offset).

    Parsing takes two paths.  Almost every message is a well-formed object, which
    ``from_json`` with the declared schema reads in one streaming pass.  The few it
    flags (malformed, not an object, trailing text, a field of the wrong type) are
    re-read with the exact variant parser, which tells invalid JSON from valid
    non-objects and keeps the value of every field it can.
    """
    fields = [n for n in dict.fromkeys(fields) if n != "timestamp"]
    m = messages
    if topics is not None:
        m = m.where(F.col("topic").isin(list(topics)))
    if "state" in m.columns:
        # Already decoded (see ``decode_log``): one row per message, every field typed.
        cols = ["topic", "partition", "offset", "arrival", "state", "event_time", *fields]
        if keep_text:
            cols.append("original_message")
        return m.select(*cols)
    text = F.col("value").cast("string")
    m = m.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("arrival"),
        text.alias("_text"),
        F.octet_length("value").alias("_bytes"),
    )
    utf8 = F.is_valid_utf8(F.col("_text"))
    readable = F.col("_text").isNotNull() & (F.col("_bytes") > 0) & utf8
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}
    m = m.withColumn("_readable", readable)
    parsed = F.when(F.col("_readable"), F.from_json(F.col("_text"), _json_schema(fields), options))
    # Conditions on the fields are not moved below an exploded array, where each would parse the text again.
    m = m.select("*", F.explode(F.array(parsed)).alias("_j"))
    fast = (
        F.col("_readable")
        & F.col("_j._corrupt").isNull()
        & F.rtrim(F.col("_text")).endswith("}")
        & F.ltrim(F.col("_text")).startswith("{")
        # An object whose only closing brace is the last character has nothing behind it.
        & ((F.locate("}", "_text") == F.length(F.rtrim("_text"))) | is_one_json_value(F.col("_text")))
    )
    m = m.withColumn("_fast", fast)
    m = m.withColumn("_doc", F.when(F.col("_readable") & ~F.col("_fast"), strict_json(F.col("_text"))))
    state = (
        F.when(F.col("_text").isNull(), F.lit(NULL_VALUE))
        .when(F.col("_bytes") == 0, F.lit(EMPTY))
        .when(~F.col("_readable"), F.lit(BAD_UTF8))
        .when(F.col("_fast"), F.lit(OBJECT))
        .when(F.col("_doc").isNull(), F.lit(BAD_JSON))
        .when(~F.col("_text").rlike(r"^\s*\{"), F.lit(NOT_OBJECT))
        .otherwise(F.lit(OBJECT))
    )

    def field(name: str, dtype: str) -> Column:
        return F.when(F.col("_fast"), F.col(f"_j.{name}")).otherwise(_field(F.col("_doc"), name, dtype))

    cols = [
        "topic",
        "partition",
        "offset",
        "arrival",
        state.alias("state"),
        iso_timestamp(field("timestamp", "string")).alias("event_time"),
    ]
    for name in fields:
        cols.append(field(name, FIELD_TYPES.get(name, "string")).alias(name))
    if keep_text:
        cols.append(
            F.when((F.col("_text").isNull()) | (F.col("_bytes") == 0), F.lit("empty"))
            .otherwise(F.make_valid_utf8(F.col("_text")))
            .alias("original_message")
        )
    out = m.select(*cols)
    if distinct:
        out = out.dropDuplicates(ENVELOPE_KEY)
    return out


def decode_log(messages: DataFrame) -> DataFrame:
    """The whole log decoded once: one row per message with every declared field and
    the dead-letter text.  Stored (partitioned by topic), it replaces the raw log as the
    input of every report, so message bytes are parsed once however many reports run."""
    return decode_messages(messages, None, FIELD_TYPES, keep_text=True)


def parseable() -> Column:
    """A UTF-8 JSON object whose ``timestamp`` parses: enough for lenient decoding."""
    return (F.col("state") == OBJECT) & F.col("event_time").isNotNull()


def all_present(names: Iterable[str]) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


# Consumers, the topics they read and the fields they need from each.
ANALYTICS = "analytics"
FRAUD = "fraud"
INVENTORY = "inventory"

BEHAVIOR_REQUIRED = ("action", "product_id", "category", "device", "country")
ANALYTICS_ORDER_REQUIRED = ("status", "order_total")
FRAUD_PAYMENT_REQUIRED = ("status",)
FRAUD_CHECKED_STATUSES = ("initiated", "success")
FRAUD_CHECKED_REQUIRED = ("amount", "account_age_days", "user_id", "payment_id", "order_id")
FRAUD_ORDER_REQUIRED = ("status",)
INVENTORY_ORDER_REQUIRED = ("status", "quantity", "product_id", "category", "warehouse_id")

CONSUMER_TOPICS = {
    ANALYTICS: (BEHAVIOR, ORDERS),
    FRAUD: (PAYMENTS, ORDERS),
    INVENTORY: (ORDERS,),
}


def valid_for(consumer: str, topic: str) -> Column:
    """True when the decoded row is usable by ``consumer`` on ``topic``."""
    base = parseable()
    if consumer == ANALYTICS and topic == BEHAVIOR:
        return base & all_present(BEHAVIOR_REQUIRED)
    if consumer == ANALYTICS and topic == ORDERS:
        return base & all_present(ANALYTICS_ORDER_REQUIRED)
    if consumer == FRAUD and topic == PAYMENTS:
        checked = F.col("status").isin(*FRAUD_CHECKED_STATUSES)
        return (
            base
            & all_present(FRAUD_PAYMENT_REQUIRED)
            & (~checked | all_present(FRAUD_CHECKED_REQUIRED))
        )
    if consumer == FRAUD and topic == ORDERS:
        return base & all_present(FRAUD_ORDER_REQUIRED)
    if consumer == INVENTORY and topic == ORDERS:
        return base & all_present(INVENTORY_ORDER_REQUIRED)
    raise ValueError(f"consumer {consumer!r} does not read {topic!r}")


def consumer_fields(consumer: str) -> tuple[str, ...]:
    if consumer == ANALYTICS:
        return BEHAVIOR_REQUIRED + ANALYTICS_ORDER_REQUIRED
    if consumer == FRAUD:
        return FRAUD_PAYMENT_REQUIRED + FRAUD_CHECKED_REQUIRED
    if consumer == INVENTORY:
        return INVENTORY_ORDER_REQUIRED
    raise ValueError(consumer)


def error_reason() -> Column:
    """Why a message cannot be used; null for a usable one.  Evaluate together with a
    validity column: a parsed object that fails validation is a processing error."""
    return (
        F.when(F.col("state").isin(EMPTY, BAD_UTF8, BAD_JSON), F.lit(DESERIALIZATION_ERROR))
        .otherwise(F.lit(PROCESSING_ERROR))
    )


def valid_behavior(messages: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Behaviour events the analytics consumer accepts, one row per message."""
    fields = ("event_id", "user_id", *BEHAVIOR_REQUIRED, *extra)
    d = decode_messages(messages, [BEHAVIOR], fields)
    return d.where(valid_for(ANALYTICS, BEHAVIOR))


def valid_orders(messages: DataFrame, consumer: str, extra: Iterable[str] = ()) -> DataFrame:
    """Order events a consumer accepts, one row per message."""
    fields = ("event_id", "order_id", "user_id", "product_id", "category", "quantity",
              "order_total", "status", "warehouse_id", *extra)
    d = decode_messages(messages, [ORDERS], fields)
    return d.where(valid_for(consumer, ORDERS))
