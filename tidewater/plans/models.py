"""Learned models over the retail tables, trained and applied with Spark ML.

Both models train on a time-ordered split (the newest fifth of labelled rows is held
out), report their held-out quality next to each prediction, and score the rows whose
outcome is not known yet.  Feature building is joins and aggregates; training is Spark
ML's distributed optimisation, so neither step gathers data on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.retail import first_load_items
from tidewater.session import checkpoint_root
from tidewater.sources.tables import read_table

DAY_MICROS = 86_400_000_000.0
HOLDOUT_SHARE = 0.2


def _days(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(DAY_MICROS)


def _time_split(df: DataFrame, ts: str) -> tuple[DataFrame, DataFrame]:
    """Train on the older rows, hold out the newest share (by an approximate quantile)."""
    cut = df.agg(F.percentile_approx(F.unix_micros(ts), 1 - HOLDOUT_SHARE, 10_000)).scalar()
    return df.where(F.unix_micros(ts) <= cut), df.where(F.unix_micros(ts) > cut)


def _state_at(states: str, moment: str) -> Column:
    """The state of the last extract up to ``moment``, or of the first one if all are later."""
    known = F.filter(states, lambda s: s["_loaded_at"] <= F.col(moment))
    return F.coalesce(F.try_element_at(known, F.lit(-1)), F.try_element_at(states, F.lit(1)))["state"]


def _stored(features: DataFrame) -> DataFrame:
    """Write features to the checkpoint folder: every pass of the training reads them again."""
    checkpoint_root(features.sparkSession)
    return features.checkpoint()


def order_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per order with what is known at approval time, plus the outcome."""
    orders = read_table(spark, root, "raw_orders")
    items = first_load_items(read_table(spark, root, "raw_order_items"))
    sellers = read_table(spark, root, "raw_sellers").select("seller_id", "seller_state")
    per_order = items.join(sellers, "seller_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").cast("double").alias("price_total"),
        F.sum("freight_value").cast("double").alias("freight_total"),
        F.count_distinct("seller_id").alias("sellers"),
        F.min(F.struct(F.col("order_item_id"), F.col("seller_state"))).getField("seller_state").alias("seller_state"),
        F.max("shipping_limit_date").alias("shipping_limit"),
    )
    # The states of each customer by extract; an extract may lack customers that others have.
    customers = read_table(spark, root, "raw_customers").where(F.col("customer_state").isNotNull())
    customers = customers.groupBy("customer_id", "_loaded_at").agg(F.max("customer_state").alias("state")).groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("_loaded_at", "state"))).alias("states")
    )
    status = F.lower(F.trim("order_status"))
    o = orders.join(per_order, "order_id", "left").join(customers, "customer_id", "left")
    return o.select(
        "order_id",
        "order_purchase_timestamp",
        status.alias("status"),
        F.coalesce(_state_at("states", "order_approved_at"), F.lit("unknown")).alias("customer_state"),
        F.coalesce("seller_state", F.lit("unknown")).alias("seller_state"),
        F.coalesce("items", F.lit(0)).cast("double").alias("items"),
        F.coalesce("price_total", F.lit(0.0)).alias("price_total"),
        F.coalesce("freight_total", F.lit(0.0)).alias("freight_total"),
        F.coalesce("sellers", F.lit(0)).cast("double").alias("sellers"),
        F.coalesce(_days("order_approved_at", "order_purchase_timestamp"), F.lit(0.0)).alias("approval_days"),
        _days("order_estimated_delivery_date", "order_purchase_timestamp").alias("promised_days"),
        F.coalesce(_days("shipping_limit", "order_purchase_timestamp"), F.lit(0.0)).alias("ship_limit_days"),
        F.dayofweek("order_purchase_timestamp").cast("double").alias("weekday"),
        F.month("order_purchase_timestamp").cast("double").alias("month"),
        F.col("order_approved_at").isNotNull().alias("approved"),
        F.when(
            (status == "delivered") & F.col("order_delivered_customer_date").isNotNull(),
            (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("double"),
        ).alias("label"),
    )


def late_delivery_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each open order (approved, not delivered, not cancelled) arrives
    after its estimated date, from a logistic regression over approval-time features."""
    feats = _stored(order_features(spark, root))
    labelled = feats.where(F.col("label").isNotNull())
    train, test = _time_split(labelled, "order_purchase_timestamp")
    stages = [
        StringIndexer(inputCols=["customer_state", "seller_state"], outputCols=["cs_i", "ss_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["cs_i", "ss_i"], outputCols=["cs_v", "ss_v"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=["cs_v", "ss_v", "items", "price_total", "freight_total", "sellers", "approval_days",
                       "promised_days", "ship_limit_days", "weekday", "month"],
            outputCol="features", handleInvalid="keep",
        ),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    open_orders = feats.where(
        F.col("label").isNull() & F.col("approved") & ~F.col("status").isin("canceled", "unavailable", "delivered")
    )
    scored = model.transform(open_orders)
    return scored.select(
        "order_id", "status", "customer_state", "promised_days",
        vector_to_array("probability")[1].alias("late_probability"),
        (F.col("prediction") == 1.0).alias("predicted_late"),
        F.lit(float(auc)).alias("holdout_auc"),
    )


def review_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per review with its text and the facts of its order, plus the score."""
    reviews = read_table(spark, root, "raw_order_reviews").dropDuplicates(["review_id", "order_id"])
    orders = read_table(spark, root, "raw_orders").select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"
    )
    items = first_load_items(read_table(spark, root, "raw_order_items")).groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("items"),
        F.sum("price").cast("double").alias("price_total"),
        F.sum("freight_value").cast("double").alias("freight_total"),
    )
    r = reviews.join(orders, "order_id", "left").join(items, "order_id", "left")
    title, text = F.coalesce("review_comment_title", F.lit("")), F.coalesce("review_comment_message", F.lit(""))
    delay = _days("order_delivered_customer_date", "order_estimated_delivery_date")
    return r.select(
        "review_id", "order_id", "review_creation_date",
        title.alias("title"),
        text.alias("text"),
        F.length(text).cast("double").alias("text_length"),
        F.coalesce(delay, F.lit(0.0)).alias("delay_days"),
        F.coalesce((delay > 0).cast("double"), F.lit(0.0)).alias("late"),
        F.col("order_delivered_customer_date").isNull().cast("double").alias("undelivered"),
        F.coalesce("items", F.lit(0.0)).alias("items"),
        F.coalesce("price_total", F.lit(0.0)).alias("price_total"),
        F.coalesce("freight_total", F.lit(0.0)).alias("freight_total"),
        (F.col("review_score") - 1).cast("double").alias("label"),
    )


def review_score_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted score (1-5) for every review whose score is missing, from a multinomial
    logistic regression over hashed review words and order facts."""
    feats = _stored(review_features(spark, root))
    labelled = feats.where(F.col("label").isNotNull())
    train, test = _time_split(labelled, "review_creation_date")
    stages = [
        # A title sums a review up in a word or two, so its words count apart from those of the message.
        RegexTokenizer(inputCol="title", outputCol="title_words", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2),
        HashingTF(inputCol="title_words", outputCol="title_tf", numFeatures=1 << 10),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        VectorAssembler(
            inputCols=["title_tf", "tfidf", "text_length", "delay_days", "late", "undelivered", "items", "price_total",
                       "freight_total"],
            outputCol="features",
        ),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=50,
                           regParam=0.05),
    ]
    model = Pipeline(stages=stages).fit(train)
    acc = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy").evaluate(model.transform(test))
    missing = feats.where(F.col("label").isNull())
    return model.transform(missing).select(
        "review_id", "order_id",
        (F.col("prediction") + 1).cast("int").alias("predicted_score"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
        F.lit(float(acc)).alias("holdout_accuracy"),
    )
