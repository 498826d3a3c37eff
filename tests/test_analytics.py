"""Sketch-based answers stay within their stated error of the exact answers."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cakeledger.operators import analytics as operators
from cakeledger.operators.requests import is_paid
from cakeledger.plans import analytics, warehouse
from cakeledger.plans.common import orders


def test_heavy_customers_bounds(spark, sf_small):
    threshold = 0.01
    o = orders(spark, sf_small).filter(F.col("customer_id").isNotNull())
    n = o.count()
    exact = {r["customer_id"]: r["count"] / n for r in o.groupBy("customer_id").count().collect()}
    got = {r["customer_id"]: r["share"] for r in analytics.approx_heavy_customers(spark, sf_small, threshold).collect()}
    assert 6000000000001 in got
    for cid, share in exact.items():
        if share >= threshold:
            assert cid in got
    for cid, share in got.items():
        assert exact[cid] >= threshold / 2
        assert abs(share - exact[cid]) <= threshold / 10


def test_weekly_distinct_customers_within_five_percent(spark, sf_small):
    o = orders(spark, sf_small)
    wk = F.date_trunc("week", F.to_date("created_at")).cast("date").alias("week_start")
    exact = {r[0]: (r[1], r[2]) for r in o.groupBy(wk).agg(F.countDistinct("customer_id"), F.count(F.lit(1))).collect()}
    got = {r[0]: (r[1], r[2]) for r in analytics.approx_weekly_distinct_customers(spark, sf_small).collect()}
    assert got.keys() == exact.keys()
    for w, (c, n) in exact.items():
        assert got[w][1] == n
        assert abs(got[w][0] - c) <= 0.05 * c


def test_value_quantiles_within_rank_error(spark, sf_small):
    o = orders(spark, sf_small).filter(is_paid() & F.col("total_price").isNotNull())
    month = F.trunc(F.to_date("created_at"), "month")
    prices = {}
    for r in o.select(month.alias("m"), F.col("total_price").cast("double").alias("p")).collect():
        prices.setdefault(r["m"], []).append(r["p"])
    for r in analytics.approx_order_value_quantiles(spark, sf_small).collect():
        values = prices[r["month"]]
        assert r["n"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            le = sum(x <= v for x in values) / len(values)
            lt = sum(x < v for x in values) / len(values)
            assert le >= q - 0.01 and lt <= q + 0.01


def test_forecast_quality_where_history_is_large(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = warehouse.weekly_workload_forecast(spark, folder).collect()
    assert len(rows) == 22
    actual = sum(r["actual_requests"] for r in rows)
    predicted = sum(r["predicted_requests"] for r in rows)
    mape = sum(abs(r["predicted_requests"] - r["actual_requests"]) / r["actual_requests"] for r in rows) / 22
    assert abs(predicted - actual) <= 0.10 * actual
    assert mape <= 0.15


def test_describe_covers_every_column(spark, sf_tiny):
    rows = warehouse.describe_tables(spark, sf_tiny).collect()
    assert len(rows) == 13 + 10 + 9 + 9 + 3
    types = {(r["table_name"], r["column_name"]): (r["data_type"], r["catalog_type"]) for r in rows}
    assert types[("shop_orders", "total_price")] == ("decimal(20,4)", "decimal(20,4)")
    assert types[("customer_versions", "is_active")] == ("boolean", "boolean")
    assert types[("customer_versions", "effective_start_date")] == ("date", "date")
    assert types[("customer_versions", "number_of_orders")] == ("int", "int")


# Made-up orders: order, customer, version, pickup. Customer 1 comes twice in a month, order 3 moved to another month,
# 05:30 UTC on 1 March is still February in Chicago, and some customers and pickups are missing.
PICKUPS = [(1, 1, 1, dt.datetime(2024, 1, 10)), (2, 1, 1, dt.datetime(2024, 1, 20)), (3, 1, 1, dt.datetime(2024, 2, 10)),
           (3, 1, 2, dt.datetime(2024, 3, 10)), (4, 2, 1, dt.datetime(2024, 1, 15)), (4, 2, 1, dt.datetime(2024, 1, 15)),
           (5, 2, 1, dt.datetime(2024, 3, 1, 5, 30)), (6, None, 1, dt.datetime(2024, 1, 15)), (7, 3, 1, None)]


def returning(spark):
    stored = spark.createDataFrame(PICKUPS, "order_id long, customer_id long, version int, pickup_date timestamp")
    stored = stored.withColumn("updated_at", F.timestamp_seconds("version"))
    return operators.returning_customers(stored, "America/Chicago")


def test_returning_customers_by_month(spark):
    january = dt.date(2024, 1, 1)
    assert sorted(tuple(row) for row in returning(spark).collect()) == [
        (january, 0, 2, 2, 1.0), (january, 1, 1, 2, 0.5), (january, 2, 1, 2, 0.5)]


def test_returning_customers_shuffle_no_hashes(spark):
    plan = returning(spark)._jdf.queryExecution().executedPlan().toString()
    # The last shuffle listed is the first one to run.
    assert "xxhash64" not in plan[plan.rindex("Exchange hashpartitioning"):]
