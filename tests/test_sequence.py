"""Positions within groups: NULL groups count, and the rows are dealt out once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cakeledger.operators.sequence import positions_within

ROWS = [("a", 1, 5), ("a", 1, 12), ("a", 1, 13), ("a", None, 1), ("a", None, 30), (None, 1, 7), (None, None, 8),
        (None, None, 9), (None, None, 25)]


@pytest.fixture(params=["-1", "10m"], ids=["sorted join", "broadcast join"])
def placed(spark, request):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    rows = spark.createDataFrame(ROWS, "kind string, day int, n int")
    yield positions_within(rows, ["kind", "day"], ["n"], F.floor(F.col("n") / 10), size="rows")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_positions_and_sizes_with_null_groups(placed):
    expected = set()
    for kind, day, n in ROWS:
        group = sorted(row[2] for row in ROWS if row[:2] == (kind, day))
        expected.add((kind, day, n, group.index(n), len(group)))
    found = [tuple(row) for row in placed.collect()]
    assert len(found) == len(ROWS) and set(found) == expected


def test_rows_are_not_dealt_again_for_the_offsets(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(100).select((F.col("id") % 3).alias("kind"), "id", F.lit("text").alias("text"))
        rows = rows.withColumn("kind", F.when(F.col("kind") > 0, F.col("kind")))
        plan = positions_within(rows, ["kind"], ["id"], F.floor(F.col("id") / 10))._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One for the rows; the others count them by bucket, add up the counts and bring the sums to the rows.
    assert plan.toString().count("Exchange hashpartitioning") == 4
