"""Column functions on hand-made odd values.

All ids, times and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cakeledger.functions import columns as C


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_global_ids(spark):
    assert one(spark, C.gid_to_id, "gid://shop/Order/5000000000001") == 5000000000001
    assert one(spark, C.gid_to_id, "gid://shop/Order/12abc") is None
    assert one(spark, C.gid_to_id, "gid://shop/Order/") is None
    assert one(spark, C.gid_to_id, None) is None


def test_instants_need_an_offset(spark):
    assert one(spark, C.parse_instant, "2024-07-15T11:00:00-0500") == dt.datetime(2024, 7, 15, 16, 0)
    assert one(spark, C.parse_instant, "2024-06-19T12:00:00-05:00") == dt.datetime(2024, 6, 19, 17, 0)
    assert one(spark, C.parse_instant, "2024-06-03T20:00:00Z") == dt.datetime(2024, 6, 3, 20, 0)
    for bad in ("soon", "TBD", "", "2024-06-03", "2024-06-03T20:00:00"):
        assert one(spark, C.parse_instant, bad) is None


def test_numbers(spark):
    assert one(spark, C.parse_whole_number, "3") == 3
    for bad in ("3.7", "n/a", "", "99999999999"):
        assert one(spark, C.parse_whole_number, bad) is None
    assert str(one(spark, C.parse_money, "108.5")) == "108.5000"
    assert one(spark, C.parse_money, "abc") is None


def test_local_time_across_daylight_saving(spark):
    winter = dt.datetime(2024, 12, 3, 15, 0)
    summer = dt.datetime(2024, 7, 3, 15, 0)
    df = spark.createDataFrame([(winter,), (summer,)], "v timestamp")
    rows = df.select(C.utc_offset_minutes("v", "America/Chicago").alias("o"),
                     C.local_date("v", "America/Chicago").alias("d")).collect()
    assert [r["o"] for r in rows] == [-360, -300]
    late = spark.createDataFrame([(dt.datetime(2024, 12, 3, 3, 0),)], "v timestamp")
    assert late.select(C.local_date("v", "America/Chicago")).first()[0] == dt.date(2024, 12, 2)


def test_zone_day_start(spark):
    got = spark.range(1).select(C.zone_day_start(dt.date(2024, 6, 20), "America/Chicago")).first()[0]
    assert got == dt.datetime(2024, 6, 20, 5, 0)
