"""The newest stored version of each order: what is picked, and what is shuffled for it."""

from __future__ import annotations

from pyspark.sql import functions as F

from cakeledger.operators.latest import latest_stored_orders

# Made-up versions: a newer one, exact copies, two that differ but are equally new, times that are NULL, and no order id.
ROWS = [(1, 10, "PAID"), (1, 20, "PENDING"), (2, 10, "PAID"), (2, 10, "PAID"), (3, 10, "PAID"), (3, 10, "PENDING"),
        (4, None, "PAID"), (4, None, None), (5, None, "PAID"), (5, 10, "VOIDED"), (None, 10, "PAID"), (None, 20, None)]


def stored_versions(spark):
    rows = spark.createDataFrame(ROWS, "order_id long, updated int, financial_status string")
    return rows.select("order_id", F.timestamp_seconds("updated").alias("updated_at"), "financial_status")


def test_one_version_per_order_and_ties_by_hash(spark):
    stored = stored_versions(spark)
    hashed = stored.select("*", F.xxhash64(*stored.columns).alias("hash")).collect()
    expected = set()
    for order_id in {row.order_id for row in hashed}:
        versions = [row for row in hashed if row.order_id == order_id]
        newest = max(versions, key=lambda row: (row.updated_at is not None, row.updated_at and row.updated_at.timestamp(), row.hash))
        expected.add(tuple(newest)[:3])
    for parts in (1, 5):
        found = [tuple(row) for row in latest_stored_orders(stored.repartition(parts)).collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_the_hash_is_not_shuffled(spark):
    plan = latest_stored_orders(stored_versions(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "xxhash64" not in plan[plan.index("Exchange hashpartitioning"):]
