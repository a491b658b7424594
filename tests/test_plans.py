"""Physical plans of every batch query: no row-at-a-time Python, no cross or
nested-loop joins, no window without a partition (except where one row per load is
numbered), and filters pushed into the scan."""

import inspect

import pytest

from tidewater.plans import commerce, loads, retail, sports

MODULES = [commerce, loads, retail, sports]
QUERIES = [
    (m.__name__.rsplit(".", 1)[-1], name, fn)
    for m in MODULES
    for name, fn in inspect.getmembers(m, inspect.isfunction)
    if fn.__module__ == m.__name__ and list(inspect.signature(fn).parameters) == ["spark", "root"]
    and not name.startswith("_") and name != "register_staging_views"
]
# Numbering the customer extracts (one row per load) is the one global window.
GLOBAL_WINDOW_OK = {"customer_history"}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan):
    """Window specs whose first argument is an ordering or the frame itself, i.e.
    that have no partition keys."""
    found = []
    for part in plan.split("windowspecdefinition(")[1:]:
        first = part.split(",", 1)[0]
        if " ASC" in first or " DESC" in first or first.startswith("specifiedwindowframe"):
            found.append(first)
    return found


@pytest.mark.parametrize("module,name,fn", QUERIES, ids=[f"{m}.{n}" for m, n, _ in QUERIES])
def test_plan_shape(spark, data_root, module, name, fn):
    plan = plan_text(fn(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in GLOBAL_WINDOW_OK:
        assert not unpartitioned_windows(plan)
    else:
        assert all(w.startswith("_at") for w in unpartitioned_windows(plan))
    if "FlatMapGroupsInPandas" in plan:
        assert name == "team_elo_ratings"


def test_pushdown(spark, data_root):
    plan = plan_text(commerce.fraud_alerts(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,shop.payments)]" in plan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


def test_top_lists_are_cut_before_they_are_ranked(spark, sf001):
    from tidewater.plans import commerce

    plan = commerce.top_behavior(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_conditions_on_fields_parse_no_message_again(spark, sf001, tmp_path, capsys):
    from pyspark.sql import functions as F

    from tidewater.operators import decode as dc
    from tidewater.sources.envelope import land_envelope, read_topic_stream
    from tidewater.streaming.commerce import windowed_analytics

    log = spark.read.parquet(f"{sf001}/commerce_messages.parquet")
    land_envelope(log.limit(10), f"{tmp_path}/landed")
    timed = dc.decode_messages(log, None, ["event_id"], distinct=False).where(F.col("event_time").isNotNull() & F.col("event_id").isNotNull())
    for events in (timed, windowed_analytics(read_topic_stream(spark, f"{tmp_path}/landed"))):
        capsys.readouterr()
        events.explain()
        assert capsys.readouterr().out.count("from_json(") == 1
