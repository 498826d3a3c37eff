"""Loads keep orders by creation month and rewrite only touched months."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F
from cakeledger.plans.common import orders
from cakeledger.schemas import LANDING_KEYS, ORDER_COLUMNS, ORDERS
from cakeledger.session import new_run_dir
from cakeledger.sources.months import merge_months, read_months
from tests.compare import norm


def bag(df):
    return Counter(tuple(norm(v) for v in r) for r in df.select(*ORDER_COLUMNS).collect())


def locations(spark, table):
    out = {}
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        month = row[0].split("=", 1)[1]
        desc = spark.sql(f"DESCRIBE TABLE EXTENDED {table} PARTITION (created_month='{month}')").collect()
        out[month] = next(r[1] for r in desc if r[0] == "Location")
    return out


def test_an_order_that_moves_leaves_its_month(spark):
    # Made-up orders: the only one of March turns out to be from May, and one has no creation time.
    def rows(*values):
        full = [{"order_id": i, "created_at": c, "updated_at": dt.datetime(2024, 6, u)} for i, c, u in values]
        return spark.createDataFrame([tuple(r.get(c) for c in ORDER_COLUMNS) for r in full], ORDERS)

    base = rows((1, dt.datetime(2024, 3, 5), 1), (2, dt.datetime(2024, 4, 5), 1), (3, None, 1))
    batch = rows((1, dt.datetime(2024, 5, 5), 2)).select("*", *[F.lit(1).alias(key) for key in LANDING_KEYS])
    folders = merge_months(base, {}, batch, new_run_dir(spark, "months-test"), 1)
    assert set(folders) == {"2024-03", "2024-05"} and folders["2024-03"] == ""
    found = {r.order_id: r.created_at for r in read_months(base, folders).collect()}
    assert found == {1: dt.datetime(2024, 5, 5), 2: dt.datetime(2024, 4, 5), 3: None}

