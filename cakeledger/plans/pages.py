"""Jobs over the landed response pages: parsing, validation, audits and flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cakeledger.operators import flatten
from cakeledger.plans.common import BUSINESS_ZONE, ORDER_EDGES_CTE, sql_gid, sql_instant, customer_pages, order_pages
from cakeledger.sources import pages as P
from cakeledger.sources.tables import write_new_table


def read_order_pages(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Each landed order page with validity, page info and edge count."""
    return P.page_summary(order_pages(spark, warehouse_dir), "orders")


def read_customer_pages(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Each landed customer page with validity, page info and edge count."""
    return P.page_summary(customer_pages(spark, warehouse_dir), "customers")


def rejected(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return (P.rejected_pages(order_pages(spark, warehouse_dir), "orders")
            .unionByName(P.rejected_pages(customer_pages(spark, warehouse_dir), "customers")))


def quarantine_bad_pages(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Write every page a load must reject, with its reason, to a quarantine table."""
    return write_new_table(rejected(spark, warehouse_dir), "quarantine", "rejected_pages")


def page_chain_audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Completeness of each fetch's cursor chain, for both page kinds."""
    return (P.chain_audit(order_pages(spark, warehouse_dir), "orders")
            .unionByName(P.chain_audit(customer_pages(spark, warehouse_dir), "customers")))


def resume_points(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Where broken fetches of either kind must resume, and the days never fetched."""
    return (P.resume_points(order_pages(spark, warehouse_dir), "orders")
            .unionByName(P.resume_points(customer_pages(spark, warehouse_dir), "customers")))


def local_day_windows(spark: SparkSession, warehouse_dir: str, zone: str = BUSINESS_ZONE) -> DataFrame:
    """The daily UTC fetches that each local business day needs, and whether they are complete."""
    return (P.local_day_windows(order_pages(spark, warehouse_dir), "orders", zone)
            .unionByName(P.local_day_windows(customer_pages(spark, warehouse_dir), "customers", zone)))


def flatten_orders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return flatten.flatten_orders(order_pages(spark, warehouse_dir))


def pivot_metafields(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return flatten.pivot_metafields(order_pages(spark, warehouse_dir))


def flatten_customers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return flatten.flatten_customers(customer_pages(spark, warehouse_dir))


def list_metafields(spark: SparkSession, warehouse_dir: str, order_ids: DataFrame | None = None) -> DataFrame:
    return flatten.list_metafields(order_pages(spark, warehouse_dir), order_ids)


def limit_metafields(spark: SparkSession, warehouse_dir: str, n: int = flatten.SOURCE_ORDER_METAFIELD_LIMIT) -> DataFrame:
    return flatten.limit_metafields(order_pages(spark, warehouse_dir), n)


def unparseable_order_values(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return flatten.unparseable_order_values(order_pages(spark, warehouse_dir))


# --- Reference SQL (DuckDB), restating each job's rules for checking ---------------

def _page_summary_sql(entity: str, table: str) -> str:
    ok = f"coalesce(http_status = 200 AND json_type(j, '$.data.{entity}.edges') = 'ARRAY', false)"
    return f"""
SELECT page_id, window_start, page_no, landed_at, {ok} AS valid,
  CAST(json_extract(j, '$.data.{entity}.pageInfo.hasNextPage') AS BOOLEAN) AS has_next_page,
  json_extract_string(j, '$.data.{entity}.pageInfo.endCursor') AS end_cursor,
  CASE WHEN {ok} THEN CAST(json_array_length(j, '$.data.{entity}.edges') AS INTEGER) END AS edge_count
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM {table})"""


READ_ORDER_PAGES_SQL = _page_summary_sql("orders", "order_pages")
READ_CUSTOMER_PAGES_SQL = _page_summary_sql("customers", "customer_pages")


def _rejected_sql(entity: str, table: str) -> str:
    return f"""
SELECT * FROM (
  SELECT '{entity}' AS entity, page_id, window_start, http_status,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_status'
         WHEN j IS NULL THEN 'malformed'
         WHEN coalesce(json_array_length(j, '$.errors'), 0) > 0 THEN 'errors'
         WHEN json_type(j, '$.data.{entity}') IS NULL OR json_type(j, '$.data.{entity}') = 'NULL' THEN 'errors'
    END AS reason,
    json_extract_string(j, '$.errors[0].message') AS message
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM {table}))
WHERE reason IS NOT NULL"""


QUARANTINE_BAD_PAGES_SQL = _rejected_sql("orders", "order_pages") + "\nUNION ALL" + _rejected_sql("customers", "customer_pages")


def _resume_points_sql(entity: str, table: str) -> str:
    return f"""
SELECT '{entity}' AS entity, * FROM (
  WITH p AS (
    SELECT window_start, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date, request_cursor, j,
      coalesce(http_status = 200 AND json_type(j, '$.data.{entity}.edges') = 'ARRAY', false) AS valid
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM {table})),
  needed AS (
    SELECT window_start, fetch_date, NULL AS resume_cursor FROM p
    UNION SELECT window_start, fetch_date, request_cursor FROM p
    UNION SELECT window_start, fetch_date, j->>'$.data.{entity}.pageInfo.endCursor' FROM p
      WHERE valid AND j->>'$.data.{entity}.pageInfo.hasNextPage' = 'true')
  SELECT * FROM needed n WHERE NOT EXISTS (
    SELECT 1 FROM p WHERE valid AND p.window_start = n.window_start AND p.fetch_date = n.fetch_date
      AND p.request_cursor IS NOT DISTINCT FROM n.resume_cursor)
  UNION ALL
  SELECT CAST(d AS DATE), NULL, NULL
  FROM (SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 DAY)) AS d FROM {table})
  WHERE CAST(d AS DATE) NOT IN (SELECT window_start FROM {table}))"""


RESUME_POINTS_SQL = _resume_points_sql("orders", "order_pages") + "\nUNION ALL" + _resume_points_sql("customers", "customer_pages")

FLATTEN_ORDERS_SQL = f"""WITH {ORDER_EDGES_CTE}
SELECT page_id, edge_index, order_id, order_name, created_at, processed_at, updated_at, financial_status,
  customer_id, total_price FROM landed"""

PIVOT_METAFIELDS_SQL = f"""WITH {ORDER_EDGES_CTE}
SELECT page_id, edge_index, order_id, draft_type, theme, flavor, allergies, pickup_text AS pickup_date FROM typed"""

LIST_METAFIELDS_SQL = f"""WITH {ORDER_EDGES_CTE}
SELECT t.page_id, t.edge_index, t.order_id, CAST(m.key AS INTEGER) AS position,
  {sql_gid("m.value->>'$.node.id'")} AS metafield_id,
  m.value->>'$.node.namespace' AS namespace, m.value->>'$.node.key' AS key,
  m.value->>'$.node.value' AS value, m.value->>'$.node.type' AS type
FROM typed t, json_each(t.node, '$.metafields.edges') m"""

LIMIT_METAFIELDS_SQL = f"""WITH {ORDER_EDGES_CTE}
SELECT page_id, edge_index, order_id,
  CAST(coalesce(json_array_length(node, '$.metafields.edges'), 0) AS INTEGER) AS total,
  CAST(least(coalesce(json_array_length(node, '$.metafields.edges'), 0), 10) AS INTEGER) AS kept,
  coalesce((SELECT list(m.value->>'$.node.key' ORDER BY CAST(m.key AS INTEGER))
            FROM json_each(node, '$.metafields.edges') m WHERE CAST(m.key AS INTEGER) < 10), []) AS kept_keys
FROM typed"""

UNPARSEABLE_ORDER_VALUES_SQL = f"""WITH {ORDER_EDGES_CTE},
raw AS (
  SELECT page_id, edge_index, order_id, unnest([
    {{'field': 'id', 'value': node->>'$.id', 'ok': order_id IS NOT NULL}},
    {{'field': 'customer.id', 'value': node->>'$.customer.id', 'ok': customer_id IS NOT NULL}},
    {{'field': 'createdAt', 'value': node->>'$.createdAt', 'ok': created_at IS NOT NULL}},
    {{'field': 'processedAt', 'value': node->>'$.processedAt', 'ok': processed_at IS NOT NULL}},
    {{'field': 'updatedAt', 'value': node->>'$.updatedAt', 'ok': updated_at IS NOT NULL}},
    {{'field': 'amount', 'value': node->>'$.totalPriceSet.shopMoney.amount', 'ok': total_price IS NOT NULL}},
    {{'field': 'pickup_date', 'value': pickup_text, 'ok': {sql_instant("pickup_text")} IS NOT NULL}}]) AS e
  FROM typed)
SELECT page_id, edge_index, order_id, e.field AS field, e.value AS value FROM raw
WHERE e.value IS NOT NULL AND NOT e.ok"""


def fetch_order_pages(spark: SparkSession, warehouse_dir: str, start_date=None, end_date=None,
                      fetcher: str = "replay", **options) -> DataFrame:
    """Fetch order and customer pages for a date range, one parallel task per day.

    With the default ``replay`` fetcher the landed page tables stand in for the shop.
    """
    from cakeledger.plans.common import DEFAULT_LOAD_END, DEFAULT_LOAD_START
    from cakeledger.sources.api import fetch_pages
    from cakeledger.sources.tables import table_path
    from pyspark.sql import functions as F
    start_date, end_date = start_date or DEFAULT_LOAD_START, end_date or DEFAULT_LOAD_END
    fetched = []
    for entity, table in (("orders", "order_pages"), ("customers", "customer_pages")):
        opts = dict(options, fetcher=fetcher)
        if fetcher == "replay":
            opts["replay_path"] = table_path(warehouse_dir, table)
        fetched.append(fetch_pages(spark, entity, start_date, end_date, **opts)
                       .select(F.lit(entity).alias("entity"), "*"))
    return fetched[0].unionByName(fetched[1])
