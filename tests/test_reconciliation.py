from helpers import as_bag

from tidewater.operators.reconciliation import reconcile_orders
from tidewater.plans import retail


def test_loads_merged_one_by_one_equal_all_at_once(spark, sf001, tmp_dir):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    items = read("raw_order_items")
    loads = sorted(r[0] for r in items.select("_loaded_at").distinct().collect())
    assert len(loads) > 1
    # The last load is merged twice, and the first one comes late again.
    for at in [*loads, loads[-1], loads[0]]:
        states = retail.run_item_merge(spark, items.where(items["_loaded_at"] == at), f"{tmp_dir}/items")
    got = reconcile_orders(read("raw_orders"), states, read("raw_order_payments")).collect()
    assert as_bag(got) == as_bag(retail.order_reconciliation(spark, sf001).collect())
    assert any(r.corrected_items for r in got)
