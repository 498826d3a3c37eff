"""Rendered pages load back to the same orders; generated requests are repeatable."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cakeledger.operators.generate import (render_order_pages, synthesize_customers, synthesize_order_lines,
                                           synthesize_order_requests)
from cakeledger.operators.latest import latest_stored_orders
from cakeledger.plans.common import orders, versions
from cakeledger.schemas import ORDERS
from tests.compare import norm


def bag(df):
    from collections import Counter
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_synthesized_customers(spark, sf_tiny):
    stored = versions(spark, sf_tiny)
    people = synthesize_customers(stored, 1500, 3)
    assert bag(people) == bag(synthesize_customers(stored.repartition(7), 1500, 3))
    rows = people.collect()
    largest = stored.agg(F.max("customer_id")).first()[0]
    assert sorted(r.customer_id for r in rows) == [largest + 1 + i for i in range(1500)]
    assert all(r.email == f"{r.first_name}.{r.last_name}@example.com" for r in rows)
    assert all(len(r.phone) == 12 and r.phone.startswith("+1") and r.phone[2:].isdigit() for r in rows)
    assert people.groupBy("first_name", "last_name").count().agg(F.max("count")).first()[0] <= 75


def test_order_lines_add_up(spark, odd_dir):
    lines = synthesize_order_lines(orders(spark, odd_dir))
    totals = lines.groupBy("order_id").agg(F.sum(F.col("price") + F.col("tax")).alias("t"), F.count("*").alias("n"))
    both = latest_stored_orders(orders(spark, odd_dir)).filter("order_id is not null").join(totals, "order_id", "left")
    assert both.filter("n is null or t != total_price").count() == 0
    remaining = F.coalesce(F.lower(F.trim("draft_type")) == "remaining", F.lit(False))
    assert both.filter((F.col("n") == 2) != remaining).count() == 0


def test_rendered_pages_chain(spark, sf_tiny):
    pages = render_order_pages(orders(spark, sf_tiny))
    from cakeledger.sources.pages import chain_audit
    audit = chain_audit(pages, "orders")
    assert audit.filter("NOT complete").count() == 0
    assert audit.filter("copies > 0").count() == 0


def _synth(spark, folder, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    ids = versions(spark, folder).select("customer_id").repartition(partitions)
    return synthesize_order_requests(spark, ids, 300, 7, dt.datetime(2024, 12, 2), dt.datetime(2024, 12, 30))


def test_synthesized_requests_do_not_depend_on_partitioning(spark, sf_tiny):
    try:
        a = bag(_synth(spark, sf_tiny, 3))
        b = bag(_synth(spark, sf_tiny, 11))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a == b and sum(a.values()) == 600


def test_synthesized_request_shape(spark, sf_tiny):
    df = _synth(spark, sf_tiny, 4)
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    per = df.groupBy("request_no").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id", "theme", "flavor", "allergies",
                                                       "pickup_date").alias("shared"),
        F.max(F.when(F.col("draft_type") == "remaining", F.col("total_price"))).alias("rem"),
        F.max(F.when(F.col("draft_type") == "deposit", F.col("total_price"))).alias("dep"),
        F.min("created_at").alias("t"), F.max("pickup_date").alias("p"))
    assert per.filter("n != 2 OR shared != 1 OR rem - dep != 20").count() == 0
    assert per.filter("p != t + INTERVAL 6 DAYS").count() == 0
    known = versions(spark, sf_tiny).select("customer_id").distinct()
    assert df.join(known, "customer_id", "left_anti").count() == 0
    assert df.select("order_id").distinct().count() == df.count()
    prices = {r[0] for r in df.filter("draft_type = 'deposit'").select(F.col("total_price").cast("double")).collect()}
    assert prices <= {113.5, 163.5, 213.5}


def test_rendering_moves_plain_rows_only(spark, sf_tiny):
    plan = render_order_pages(orders(spark, sf_tiny))._jdf.queryExecution().optimizedPlan().toString()
    grouped = plan[plan.index("collect_list"):]  # what is brought together by page, and all below it
    assert "gid://shop/" not in grouped


def test_rendering_reads_orders_for_rows_and_counts_only(spark, sf_tiny):
    plan = render_order_pages(orders(spark, sf_tiny))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2


def test_only_the_last_page_of_a_day_has_no_next(spark):
    # Made-up orders: exactly two full pages on the first day, and one row more on the second.
    stored = spark.createDataFrame(
        [(100 * day + i, dt.datetime(2024, 12, day, 9, 40 - i)) for day, n in ((2, 20), (3, 21)) for i in range(n)],
        "order_id long, at timestamp")
    fields = {"order_id": "order_id", "created_at": "at", "processed_at": "at", "updated_at": "at"}
    stored = stored.select(*[(F.col(fields[f.name]) if f.name in fields else F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in ORDERS])
    pages = render_order_pages(stored).select(
        F.dayofmonth("window_start"), "page_no", F.get_json_object("body", "$.data.orders.pageInfo.hasNextPage"),
        F.get_json_object("body", "$.data.orders.edges[0].node.id")).collect()
    first = "gid://shop/Order/"
    assert {tuple(p) for p in pages} == {
        (2, 1, "true", f"{first}219"), (2, 2, "false", f"{first}209"),
        (3, 1, "true", f"{first}320"), (3, 2, "true", f"{first}310"), (3, 3, "false", f"{first}300")}
