from collections import Counter

import pytest

from tidewater.plans.models import late_delivery_model, order_features, review_features, review_score_model


def test_orders_have_the_customer_state_known_at_their_approval(spark, sf001):
    states = {}
    for r in spark.read.parquet(f"{sf001}/raw_customers.parquet").where("customer_state is not null").collect():
        extracts = states.setdefault(r.customer_id, {})
        extracts[r._loaded_at] = max(extracts.get(r._loaded_at, ""), r.customer_state)
    orders = {r.order_id: r for r in spark.read.parquet(f"{sf001}/raw_orders.parquet").collect()}
    seen = set()
    for r in order_features(spark, sf001).select("order_id", "customer_state").collect():
        extracts, approved = states.get(orders[r.order_id].customer_id), orders[r.order_id].order_approved_at
        if not extracts:
            expected = "unknown"
        else:
            earlier = [at for at in extracts if approved and at <= approved]
            expected = extracts[max(earlier) if earlier else min(extracts)]
            seen.add(bool(earlier))
        assert r.customer_state == expected
    assert seen == {True, False}


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.1"


def test_late_deliveries_are_told_from_others(spark, sf01):
    rows = late_delivery_model(spark, sf01).collect()
    assert rows and all(0 <= r.late_probability <= 1 for r in rows)
    assert rows[0].holdout_auc > 0.55  # chance, and any constant answer, gives 0.5


def test_review_scores_beat_the_most_frequent_one(spark, sf01):
    rows = review_score_model(spark, sf01).collect()
    labelled = review_features(spark, sf01).where("label is not null").select("label", "review_creation_date").collect()
    labelled.sort(key=lambda r: (r.review_creation_date is not None, r.review_creation_date))
    newest = Counter(r.label for r in labelled[int(len(labelled) * 0.8):])
    assert rows and {r.predicted_score for r in rows} <= {1, 2, 3, 4, 5}
    assert rows[0].holdout_accuracy > max(newest.values()) / newest.total() + 0.005
