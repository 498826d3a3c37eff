"""Shared defaults and table loaders for the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cakeledger import schemas
from cakeledger.session import prepare_session
from cakeledger.sources.tables import read_table

# Report date used when none is given: a Monday, 00:00 UTC.
DEFAULT_AS_OF = dt.datetime(2024, 12, 2, tzinfo=dt.timezone.utc)
# The shop's business time zone.
BUSINESS_ZONE = "America/Chicago"
# Range of fetch windows the landed pages cover by default.
DEFAULT_LOAD_START = dt.date(2024, 6, 3)
DEFAULT_LOAD_END = dt.date(2024, 12, 8)

TABLE_SCHEMAS = {
    "shop_orders": schemas.ORDERS,
    "customer_versions": schemas.CUSTOMER_VERSIONS,
    "order_pages": schemas.PAGES,
    "customer_pages": schemas.PAGES,
    "order_deletes": schemas.ORDER_DELETES,
}


def table(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema (fails if it is missing)."""
    prepare_session(spark)
    return read_table(spark, warehouse_dir, name, TABLE_SCHEMAS.get(name))


def orders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return table(spark, warehouse_dir, "shop_orders")


def versions(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return table(spark, warehouse_dir, "customer_versions")


def order_pages(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return table(spark, warehouse_dir, "order_pages")


def customer_pages(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return table(spark, warehouse_dir, "customer_pages")


def active_versions(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return versions(spark, warehouse_dir).filter("is_active")


# --- Reference SQL fragments (DuckDB dialect, session time zone UTC) ---------------
# They restate the jobs' rules independently over the same tables, registered as
# views under their table names, and are used to check the jobs.

AS_OF_SQL = "TIMESTAMPTZ '2024-12-02 00:00:00+00'"

LATEST_STORED_ORDERS_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
    FROM shop_orders) WHERE rn = 1)"""

_ISO = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})"


def sql_gid(expr: str) -> str:
    tail = f"string_split({expr}, '/')[-1]"
    return f"CASE WHEN regexp_full_match({tail}, '[0-9]+') THEN TRY_CAST({tail} AS BIGINT) END"


def sql_instant(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_ISO}') THEN TRY_CAST({expr} AS TIMESTAMPTZ) END"


def sql_metafield(key: str) -> str:
    return (f"(SELECT m.value->>'$.node.value' FROM json_each(node, '$.metafields.edges') m "
            f"WHERE m.value->>'$.node.key' = '{key}' ORDER BY CAST(m.key AS INTEGER) DESC LIMIT 1)")


def valid_pages_cte(entity: str, table: str) -> str:
    return f"""
pages AS (
  SELECT page_id, landed_at, window_start, body FROM {table}
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data.{entity}.edges') = 'ARRAY'),
edges AS (
  SELECT p.page_id, p.landed_at, p.window_start, CAST(e.key AS INTEGER) AS edge_index, e.value -> '$.node' AS node
  FROM pages p, json_each(p.body, '$.data.{entity}.edges') e)"""


ORDER_EDGES_CTE = valid_pages_cte("orders", "order_pages") + f""",
typed AS (
  SELECT page_id, edge_index, landed_at, window_start, node,
    {sql_gid("node->>'$.id'")} AS order_id,
    node->>'$.name' AS order_name,
    {sql_instant("node->>'$.createdAt'")} AS created_at,
    {sql_instant("node->>'$.processedAt'")} AS processed_at,
    {sql_instant("node->>'$.updatedAt'")} AS updated_at,
    node->>'$.displayFinancialStatus' AS financial_status,
    {sql_gid("node->>'$.customer.id'")} AS customer_id,
    TRY_CAST(trim(node->>'$.totalPriceSet.shopMoney.amount') AS DECIMAL(20,4)) AS total_price,
    {sql_metafield("draft_type")} AS draft_type,
    {sql_metafield("theme")} AS theme,
    {sql_metafield("flavor")} AS flavor,
    {sql_metafield("allergies")} AS allergies,
    {sql_metafield("pickup_date")} AS pickup_text
  FROM edges),
landed AS (
  SELECT * EXCLUDE (pickup_text), {sql_instant("pickup_text")} AS pickup_date FROM typed)"""

ORDER_COLUMNS_SQL = ("order_id, order_name, created_at, processed_at, updated_at, financial_status, customer_id, "
                     "total_price, draft_type, theme, flavor, allergies, pickup_date")

LATEST_LANDED_ORDERS_CTE = ORDER_EDGES_CTE + """,
landed_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
      ORDER BY updated_at DESC NULLS LAST, landed_at DESC, page_id DESC, edge_index DESC) AS rn,
      count(*) OVER (PARTITION BY order_id) AS versions
    FROM landed WHERE order_id IS NOT NULL) WHERE rn = 1)"""

CUSTOMER_EDGES_CTE = valid_pages_cte("customers", "customer_pages") + f""",
customer_rows AS (
  SELECT page_id, edge_index, landed_at,
    {sql_gid("node->>'$.id'")} AS customer_id,
    node->>'$.firstName' AS first_name, node->>'$.lastName' AS last_name,
    node->>'$.email' AS email, node->>'$.phone' AS phone,
    CASE WHEN regexp_full_match(trim(node->>'$.numberOfOrders'), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(node->>'$.numberOfOrders') AS INTEGER) END AS number_of_orders,
    {sql_instant("node->>'$.updatedAt'")} AS updated_at
  FROM edges)"""

LATEST_CUSTOMER_CHANGES_CTE = CUSTOMER_EDGES_CTE + """,
changes AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) + 1 AS effective_date,
      row_number() OVER (PARTITION BY customer_id, CAST(updated_at AT TIME ZONE 'UTC' AS DATE)
        ORDER BY updated_at DESC, landed_at DESC, page_id DESC, edge_index DESC) AS rn
    FROM customer_rows WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1)"""

REQUESTS_CTE = LATEST_STORED_ORDERS_CTE + f""",
requests AS (
  SELECT customer_id, pickup_date, count(*) AS order_count,
    count(*) FILTER (WHERE financial_status = 'PAID') AS paid_count,
    count(*) FILTER (WHERE financial_status = 'PAID') > 0 AS ready,
    arg_min_null(theme, order_id) AS theme, arg_min_null(flavor, order_id) AS flavor,
    arg_min_null(allergies, order_id) AS allergies, arg_min_null(order_name, order_id) AS first_order_name,
    CAST(sum(total_price) AS DECIMAL(30,4)) AS total_price,
    count(*) FILTER (WHERE lower(trim(draft_type)) = 'deposit') AS deposits,
    count(*) FILTER (WHERE lower(trim(draft_type)) = 'remaining') AS remainings,
    list_sort(list_distinct(list(financial_status) FILTER (WHERE financial_status IS NOT NULL))) AS statuses
  FROM latest
  WHERE customer_id IS NOT NULL AND pickup_date IS NOT NULL AND pickup_date > {AS_OF_SQL}
  GROUP BY customer_id, pickup_date)"""

ACTIVE_VERSION_CTE = """
active_one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY effective_start_date DESC, updated_at DESC) AS rn
    FROM customer_versions WHERE is_active) WHERE rn = 1)"""
