"""Smaller helpers: time-zone conversions, schemas, tables, SQL and generators.

Names, phone numbers and rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cakeledger.functions import columns as C
from cakeledger.sources import tables


def test_local_to_utc_reads_ambiguous_time_as_standard(spark):
    df = spark.createDataFrame([("2024-11-03 01:30:00",), ("2024-03-10 02:30:00",), ("2024-07-01 10:00:00",)], "w string")
    got = [r[0] for r in df.select(C.local_to_utc(F.col("w"), "America/Chicago")).collect()]
    assert got == [dt.datetime(2024, 11, 3, 7, 30), dt.datetime(2024, 3, 10, 8, 30), dt.datetime(2024, 7, 1, 15, 0)]


def test_text_conversions_and_dates(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 3, 15, 0), "2024-12-03 09:00:00", "9999-12-31")],
                               "t timestamp, w string, d string")
    r = df.select(C.utc_to_local_text("t", "America/Chicago").alias("a"),
                  C.local_to_utc_text(F.col("w"), "America/Chicago").alias("b"),
                  C.parse_date("d").alias("c"),
                  C.business_date(dt.datetime(2024, 12, 3, 3, 0), "America/Chicago").alias("e")).first()
    assert (r["a"], r["b"], r["c"], r["e"]) == ("2024-12-03 09:00:00", "2024-12-03T15:00:00Z",
                                                  dt.date(9999, 12, 31), dt.date(2024, 12, 2))


def test_timeline_and_contacts(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 6, 20, 15, 0), " Ada Stone ")], "t timestamp, n string")
    r = df.select(C.request_timeline("t", "America/Chicago").alias("tl"), C.contact_fields("n").alias("c")).first()
    assert r["tl"][0] == "2024-06-20T10:00:00-05:00" and r["tl"][4] == "2024-06-26T10:00:00-05:00"
    assert (r["c"]["first_name"], r["c"]["last_name"], r["c"]["email"]) == ("Ada", "Stone", "Ada.Stone@example.com")
    assert r["c"]["phone"].startswith("+1555") and len(r["c"]["phone"]) == 12


def test_cast_pad_and_create(spark, tmp_path):
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.TimestampType())])
    df = spark.createDataFrame([("1", "x", "soon"), ("3.7", "y", "2024-01-01T00:00:00Z")], "a string, extra string, b string")
    cast = tables.cast_to_schema(df, schema)
    assert cast.columns == ["a", "extra", "b"]
    assert [tuple(r) for r in cast.collect()] == [(1, "x", None), (None, "y", dt.datetime(2024, 1, 1))]
    with pytest.raises(ValueError):
        tables.cast_to_schema(df.drop("b"), schema)
    padded = tables.pad_columns(df.select("extra"), schema)
    assert padded.schema["b"].dataType == T.TimestampType() and padded.first()["a"] is None
    empty = tables.create_table(spark, str(tmp_path / "t.parquet"), schema)
    assert empty.count() == 0 and empty.schema.fieldNames() == ["a", "b"]
    with pytest.raises(FileExistsError):
        tables.create_table(spark, str(tmp_path / "t.parquet"), schema)


def test_sql_over_tables_and_keys(spark, sf_tiny):
    df = tables.sql_over_tables(spark, sf_tiny, {"shop_orders": "shop_orders"},
                                "WITH p AS (SELECT * FROM shop_orders WHERE financial_status = :s) SELECT count(*) FROM p",
                                args={"s": "PAID"})
    assert df.first()[0] > 0
    keys = [r[0] for r in tables.list_keys(spark.read.parquet(f"{sf_tiny}/shop_orders.parquet"), "order_id", 5).collect()]
    assert keys == sorted(keys) and len(keys) == 5
