"""Warehouse-wide jobs: table descriptions, the full refresh, generated data, forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cakeledger.operators import forecast, generate, reports
from cakeledger.plans.common import DEFAULT_AS_OF, DEFAULT_LOAD_END, DEFAULT_LOAD_START, orders, versions
from cakeledger.plans.customers import apply_customer_history
from cakeledger.plans.orders import load_orders
from cakeledger.session import new_run_dir
from cakeledger.sources.tables import (describe, loaded_table_name, location_of, read_table, register_table, table_path,
                                       write_table)

STORED_TABLES = ["shop_orders", "customer_versions", "order_pages", "customer_pages", "order_deletes"]


def describe_tables(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Every column of every stored table as read, with its catalog type."""
    rows = []
    for name in STORED_TABLES:
        rows.extend(r[:5] for r in describe(read_table(spark, warehouse_dir, name), name))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, catalog_type string")


def refresh_warehouse(spark: SparkSession, warehouse_dir: str, start_date=DEFAULT_LOAD_START,
                      end_date=DEFAULT_LOAD_END, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run both loads for one date range, then both reports from the loaded tables.

    All four tables are published in the catalog; the next refresh starts from the loaded ones.

    Returns one row per written table with its path and row count.
    """
    loaded_orders = load_orders(spark, warehouse_dir, start_date, end_date)
    loaded_history = apply_customer_history(spark, warehouse_dir, start_date=start_date, end_date=end_date)
    active = loaded_history.filter("is_active")
    run = new_run_dir(spark, "refresh_warehouse")
    future = write_table(reports.future_orders(loaded_orders, active, as_of), table_path(run, "future_orders"))
    weekly = write_table(reports.paid_upcoming_orders(loaded_orders, active, as_of),
                         table_path(run, "weekly_streamline_orders"))
    for name in ("future_orders", "weekly_streamline_orders"):
        register_table(spark, name, table_path(run, name))

    def loaded_path(name: str) -> str:
        entry = loaded_table_name(warehouse_dir, name)  # absent if no load has changed anything yet
        return location_of(spark, entry) if spark.catalog.tableExists(entry) else table_path(warehouse_dir, name)

    tables = [("shop_orders", loaded_path("shop_orders"), loaded_orders),
              ("customer_versions", loaded_path("customer_versions"), loaded_history),
              ("future_orders", table_path(run, "future_orders"), future),
              ("weekly_streamline_orders", table_path(run, "weekly_streamline_orders"), weekly)]
    counts = [(name, path, table.count()) for name, path, table in tables]
    return spark.createDataFrame(counts, "table_name string, path string, row_count bigint")


def render_order_pages(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The latest stored orders rendered as landed order pages."""
    return generate.render_order_pages(orders(spark, warehouse_dir))


def synthesize_order_requests(spark: SparkSession, warehouse_dir: str, n: int | None = None, seed: int = 42,
                              start: dt.datetime = dt.datetime(2024, 12, 2, tzinfo=dt.timezone.utc),
                              end: dt.datetime = dt.datetime(2024, 12, 29, tzinfo=dt.timezone.utc),
                              status: str = "PAID") -> DataFrame:
    """Stand-in requests drawn over the stored customers (one per customer by default)."""
    ids = versions(spark, warehouse_dir).select("customer_id")
    if n is None:
        n = ids.distinct().count()
    return generate.synthesize_order_requests(spark, ids, n, seed, start, end, status)


def synthesize_customers(spark: SparkSession, warehouse_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Invented customers to fill a test warehouse: as many as are stored by default."""
    stored = versions(spark, warehouse_dir).select("customer_id")
    if n is None:
        n = stored.filter("customer_id is not null").distinct().count()
    return generate.synthesize_customers(stored, n, seed)


def synthesize_order_lines(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Stand-in line items for every stored order, adding up to its total."""
    return generate.synthesize_order_lines(orders(spark, warehouse_dir))


def weekly_workload_forecast(spark: SparkSession, warehouse_dir: str, train_before=dt.date(2024, 6, 3),
                             horizon: int = 22) -> DataFrame:
    """Forecast weekly requests for ``horizon`` weeks from ``train_before``, with actuals."""
    weekly = forecast.weekly_requests(orders(spark, warehouse_dir))
    return forecast.forecast_weeks(spark, weekly, train_before, horizon)


__all__ = ["describe_tables", "refresh_warehouse", "render_order_pages", "synthesize_customers", "synthesize_order_lines",
           "synthesize_order_requests",            "weekly_workload_forecast"]
