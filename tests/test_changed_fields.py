"""Loads that follow the landed fields, and the tables' catalog entries. Page bodies here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import json
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from cakeledger.operators import metafields
from cakeledger.plans import catalog, fields
from cakeledger.plans import pages as page_jobs
from cakeledger.plans.common import order_pages, orders
from cakeledger.schemas import ORDERS, PAGES
from cakeledger.sources import tables
from cakeledger.sources.pages import chain_audit

LANDED = dt.datetime(2024, 6, 4, 1)


def page(number: int, *nodes: dict, day: int = 3, **more):
    body = json.dumps({"data": {"orders": {"pageInfo": {"hasNextPage": False, "endCursor": None},
                                           "edges": [{"node": node} for node in nodes]}}})
    row = dict(page_id=number, window_start=dt.date(2024, 6, day), window_end=dt.date(2024, 6, day + 1), page_no=1,
               request_cursor=None, fetched_at=LANDED, landed_at=LANDED, http_status=200, body=body)
    return tuple((row | more)[name] for name in PAGES.fieldNames())


def order(number: int, updated: str = "2024-06-03T10:00:00Z", metafields=(), **more) -> dict:
    entries = [{"node": {"key": key, "value": value, "type": kind}} for key, value, kind in metafields]
    return {"id": f"gid://shop/Order/{number}", "updatedAt": updated, "metafields": {"edges": entries}} | more


def widened(spark, *pages):
    newest = metafields.newest_metafields(spark.createDataFrame(list(pages), PAGES))
    keys = metafields.discover_keys(newest)
    return {r.order_id: r.asDict() for r in metafields.widen(newest, keys).collect()}, {
        r.key: tuple(r)[1:] for r in metafields.column_fill(metafields.widen(newest, keys), keys).collect()}


def test_a_new_key_becomes_a_column(spark):
    first = page(1, order(1, metafields=[("theme", "sea", "text"), ("theme", "sky", "text"), ("due", "2024-06-09T12:00:00-05:00", "date_time")]))
    rows, fill = widened(spark, first)
    assert rows == {1: {"order_id": 1, "theme": "sky", "due": dt.datetime(2024, 6, 9, 17)}}
    later = page(2, order(2, metafields=[("Theme", "red", "text"), ("odd. `key`", None, "text"), ("", "x", "text"),
                                         ("order_id", "9", "text"), ("due", "soon", "text")]))
    rows, fill = widened(spark, first, later, first)
    # One entry of "due" is no time now, so the column holds text; keys that differ in case have their own.
    assert fill == {"theme": ("string", 1, 1), "Theme": ("string", 1, 1), "due": ("string", 2, 2), "odd. `key`": ("string", 0, 0)}
    assert rows[2] == {"order_id": 2, "Theme": "red", "theme_2": None, "due": "soon", "odd. `key`": None}


def test_no_orders_have_no_columns(spark):
    assert widened(spark, page(1)) == ({}, {}) and widened(spark, page(1, order(5))) == ({5: {"order_id": 5}}, {})


def write_pages(spark, folder, *pages):
    spark.createDataFrame(list(pages), PAGES).write.parquet(tables.table_path(folder, "order_pages"))


def test_records_with_other_fields_become_one_typed_table(spark, tmp_path):
    write_pages(spark, str(tmp_path), page(1, order(1, tip=5, note=None), order(2, gift={"wrap": True}, tip=2.5)),
                page(2, order(3, tip="none", Tip=1, **{"odd name.": [1, 2]})), page(3, http_status=500))
    got = {r.field: tuple(r)[1:] for r in fields.landed_record_fields(spark, str(tmp_path)).collect()}
    assert got["gift"] == ("struct<wrap:boolean>", 1, 3) and got["odd name."] == ("array<bigint>", 1, 3)
    assert got["Tip"] == ("bigint", 1, 3) and got["tip_2"] == ("string", 3, 3) and got["note"] == ("string", 0, 3)
    assert got["id"] == ("string", 3, 3)


def test_every_record_stays_a_row(spark):
    texts = spark.createDataFrame([('{"a": 1}',), ("{}",), (None,), ('{"a": "x"}',)], "text string")
    rows = tables.read_records(texts.select(F.try_parse_json("text").alias("record")), "record").collect()
    assert sorted((r.a for r in rows), key=str) == ["1", None, None, "x"]


def test_records_without_fields(spark):
    records = spark.createDataFrame([("{}",), ("7",), (None,)], "text string").select(F.try_parse_json("text").alias("r"))
    assert tables.read_records(records, "r").columns == [] and tables.read_records(records.limit(0), "r").columns == []


def test_landed_fields_match_declared_ones(spark, odd_dir):
    got = {r.field: r for r in fields.landed_record_fields(spark, odd_dir).collect()}
    losses = {r.column_name: r for r in fields.cast_landed_records(spark, odd_dir).filter("entity = 'orders'").collect()}
    assert got["id"].filled == losses["order_id"].given and got["createdAt"].filled == losses["created_at"].given
    assert got["customer"].data_type == "struct<id:string>" and got["id"].records == losses["order_id"].edges


def test_losses_add_up_without_records(spark, tmp_path):
    for name in ("order_pages", "customer_pages"):
        spark.createDataFrame([], PAGES).write.parquet(tables.table_path(str(tmp_path), name))
    rows = fields.cast_landed_records(spark, str(tmp_path)).collect()
    assert len(rows) == 13 + 7 and all(tuple(r)[2:] == (0, 0, 0) for r in rows)


def test_a_changed_form_loads_and_is_reported(spark, tmp_path):
    folder = str(tmp_path)
    every = [(key, "x", "text") for key in ("draft_type", "theme", "flavor", "allergies", "pickup_date")]
    write_pages(spark, folder, page(1, order(1, metafields=every), day=3),
                page(2, order(2, metafields=[*every[1:], ("topper", "a", "text"), ("topper", "b", "text"), ("total_price", "7", "text")]),
                     order(3), day=4))
    spark.createDataFrame([], ORDERS).write.parquet(tables.table_path(folder, "shop_orders"))
    got = {tuple(r) for r in fields.load_changed_fields(spark, folder).collect()}
    day = dt.date(2024, 6, 4)
    assert got == {(day, "draft_type", "missing", 0, 2), (day, "topper", "extra", 1, 2), (day, "total_price", "clash", 1, 2)}


@pytest.mark.parametrize("zone", ["America/Chicago", "Asia/Kolkata", "America/Santiago"])
def test_local_days_and_their_windows(spark, odd_dir, zone):
    complete = {r.window_start for r in chain_audit(order_pages(spark, odd_dir), "orders").filter("complete").collect()}
    landed = {r[0] for r in order_pages(spark, odd_dir).select("window_start").distinct().collect()}
    day, utc, local = dt.timedelta(1), dt.timezone.utc, ZoneInfo(zone)
    want = defaultdict(float)
    # Every quarter of an hour belongs to one local day and one window; days without a landed window don't count.
    moment = dt.datetime.combine(min(landed) - 2 * day, dt.time(), utc)
    while moment.date() <= max(landed) + 2 * day:
        want[moment.astimezone(local).date(), moment.date()] += 0.25
        moment += dt.timedelta(minutes=15)
    touched = {d for d, window in want if window in landed}
    want = {k: (hours, k[1] in complete) for k, hours in want.items() if k[0] in touched}
    got = page_jobs.local_day_windows(spark, odd_dir, zone).filter("entity = 'orders'").collect()
    assert len(got) == len(want) and {(r.local_day, r.window_start): (r.hours, r.loaded) for r in got} == want


def test_values_are_never_read_as_sql(spark, sf_tiny):
    before = {t.name for t in spark.catalog.listTables()}
    text = "SELECT count(*) AS n FROM orders WHERE theme = :theme"
    for value in ("' OR 1 = 1 --", "x'; DROP TABLE orders"):
        assert catalog.run_sql_report(spark, sf_tiny, text, {"theme": value}).first().n == 0
    assert {t.name for t in spark.catalog.listTables()} == before


def test_restored_tables_hold_the_same_rows(spark, odd_dir):
    rows = {r.table_name: r for r in catalog.restore_catalog(spark, odd_dir).collect()}
    assert sorted(rows) == ["dim_customers_scd", "future_orders", "orders", "weekly_streamline_orders"]
    stored = orders(spark, odd_dir)
    assert rows["orders"].row_count == stored.count() and "total_price decimal(20,4)" in rows["orders"].columns
    found = spark.read.parquet(rows["orders"].location)
    assert found.exceptAll(stored).isEmpty() and stored.exceptAll(found).isEmpty()
    files = glob.glob(rows["orders"].location.removeprefix("file:") + "/*.parquet")
    spark.sql(rows["orders"].definition)  # the table exists, so nothing changes
    assert glob.glob(rows["orders"].location.removeprefix("file:") + "/*.parquet") == files
