"""Load guards, idempotency and the day-by-day backfill."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from cakeledger.operators.merge import upsert_latest
from cakeledger.plans.common import order_pages, orders
from cakeledger.operators.latest import latest_order_versions
from cakeledger.schemas import ORDER_COLUMNS
from cakeledger.sources.tables import table_path
from tests.compare import norm


def bag(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_upsert_is_idempotent(spark, odd_dir):
    batch = latest_order_versions(order_pages(spark, odd_dir), with_versions=False)
    once = upsert_latest(orders(spark, odd_dir), batch)
    assert bag(upsert_latest(once, batch)) == bag(once)


def test_upsert_on_several_columns_treats_nulls_as_equal(spark):
    columns = "a int, b string, v int"
    stored = spark.createDataFrame([(1, None, 1), (1, "x", 1), (2, "x", 5)], columns)
    batch = spark.createDataFrame([(1, None, 2), (2, "x", 4), (3, "y", 1)], columns)
    want = [(1, "x", 1), (1, None, 2), (2, "x", 5), (3, "y", 1)]
    for bound in (None, 3):
        got = upsert_latest(stored, batch, ["a", "b"], "v", batch_rows_bound=bound).collect()
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
