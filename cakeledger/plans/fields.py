"""Order and customer loads that follow the landed fields instead of a fixed list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cakeledger.operators import metafields
from cakeledger.operators.casts import cast_losses, count_casts
from cakeledger.operators.flatten import customer_texts, flatten_customers, order_edges, order_rows, order_texts
from cakeledger.operators.merge import upsert_latest
from cakeledger.plans.common import (CUSTOMER_EDGES_CTE, LATEST_LANDED_ORDERS_CTE, ORDER_EDGES_CTE, customer_pages,
                                     order_pages, orders, sql_instant)
from cakeledger.schemas import LANDING_KEYS, ORDER_COLUMNS, ORDER_METAFIELD_KEYS
from cakeledger.session import new_run_dir
from cakeledger.sources.pages import valid_pages
from cakeledger.sources.tables import read_records, table_path, write_new_table, write_table


def widen_orders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Store each landed order's newest metafields, one typed column per key that the data holds.

    A key that the shop starts to use becomes a column of the next run. Returns each key's type
    and how much of its column is filled.
    """
    run = new_run_dir(spark, "widen_orders")
    newest = write_table(metafields.newest_metafields(order_pages(spark, warehouse_dir)), table_path(run, "newest_metafields"))
    keys = metafields.discover_keys(newest)
    wide = write_table(metafields.widen(newest, keys), table_path(run, "wide_orders"))
    return metafields.column_fill(wide, keys)


def landed_record_fields(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Store every landed order record with all fields it came with, typed by what they hold.

    Shows what the shop sends, declared or not: one row per field of the stored table with its
    type and the records that have it.
    """
    nodes = F.try_variant_get(F.try_parse_json("body"), "$.data.orders.edges", "array<struct<node: variant>>")
    records = write_new_table(valid_pages(order_pages(spark, warehouse_dir), "orders")
                              .select(F.explode(nodes).alias("edge")).select("edge.node"), "landed_records", "records")
    typed = write_new_table(read_records(records, "node"), "landed_records", "typed_records")
    quoted = ["`" + name.replace("`", "``") + "`" for name in typed.columns]
    filled = typed.agg(F.count(F.lit(1)), *map(F.count, quoted)).first()
    rows = [(field.name, field.dataType.simpleString(), n, filled[0]) for field, n in zip(typed.schema.fields, filled[1:])]
    return spark.createDataFrame(rows, "field string, data_type string, filled bigint, records bigint")


def cast_landed_records(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Store all landed orders and customers typed, and tell how many values each column lost.

    The losses are counted by the write itself.
    """
    landed_orders = order_rows(order_edges(order_pages(spark, warehouse_dir)), keep=("node",))
    landed_customers = flatten_customers(customer_pages(spark, warehouse_dir), keep=("node",))
    rows = []
    for entity, landed, texts in (("orders", landed_orders, order_texts()), ("customers", landed_customers, customer_texts())):
        counted, seen = count_casts(landed, texts)
        write_new_table(counted.select(*texts), "cast_landed_records", entity)
        rows += [(entity, *losses) for losses in cast_losses(seen, texts)]
    return spark.createDataFrame(rows, "entity string, column_name string, edges bigint, given bigint, lost bigint")


def field_differences(loads: DataFrame) -> DataFrame:
    """Where loads differ from the declared order columns, from ``loads(window_start, keys)``, a row per edge.

    'missing': a declared metafield that no edge of the load has. 'extra': a landed one without a
    column. 'clash': a landed one named like a column that it must not fill.
    """
    core = [c for c in ORDER_COLUMNS if c not in ORDER_METAFIELD_KEYS]
    totals = loads.groupBy("window_start").agg(F.count("*").alias("load_edges"))
    found = (loads.select("window_start", F.explode("keys").alias("field"))
             .groupBy("window_start", "field").agg(F.count("*").alias("edges")))
    declared = totals.select("window_start", F.explode(F.array(*map(F.lit, ORDER_METAFIELD_KEYS))).alias("field"))
    missing = declared.join(found, ["window_start", "field"], "left_anti").withColumn("edges", F.lit(0).cast("long"))
    problem = F.when(F.col("edges") == 0, "missing").when(F.col("field").isin(core), "clash").otherwise("extra")
    return (found.filter(~F.col("field").isin(ORDER_METAFIELD_KEYS)).unionByName(missing).join(totals, "window_start")
            .select("window_start", "field", problem.alias("problem"), "edges", "load_edges"))


def load_changed_fields(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Load all landed orders, whatever fields they have, and report how each day's differ from the declared ones."""
    run = new_run_dir(spark, "load_changed_fields")
    keys = F.array_distinct(F.filter(F.transform("node.metafields.edges", lambda e: e["node"]["key"]), lambda k: k.isNotNull()))
    edges = order_edges(order_pages(spark, warehouse_dir)).withColumn("keys", keys)
    landed = write_table(order_rows(edges, keep=("keys",)), table_path(run, "landed_orders"))
    batch = landed.filter(F.col("order_id").isNotNull()).select(*ORDER_COLUMNS, *LANDING_KEYS)
    write_table(upsert_latest(orders(spark, warehouse_dir), batch, batch_order=LANDING_KEYS), table_path(run, "shop_orders"))
    return field_differences(landed)


# --- Reference SQL (DuckDB), restating each job's rules for checking ---------------

_KEYS = ", ".join(f"'{c}'" for c in metafields.CORE_COLUMNS)

WIDEN_ORDERS_SQL = f"""WITH {LATEST_LANDED_ORDERS_CTE},
entries AS (
  SELECT order_id, CAST(m.key AS INTEGER) AS position, m.value->>'$.node.key' AS key, m.value->>'$.node.value' AS value,
    coalesce(m.value->>'$.node.type' = 'date_time', false) AS timed
  FROM landed_latest, json_each(node, '$.metafields.edges') m),
kinds AS (
  SELECT key, bool_and(timed) AS is_time FROM entries WHERE key <> '' AND key NOT IN ({_KEYS}) GROUP BY key),
last AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, key ORDER BY position DESC) AS rn FROM entries),
cells AS (
  SELECT key, is_time, CASE WHEN is_time THEN CAST(epoch_us({sql_instant("value")}) AS VARCHAR) ELSE value END AS cell
  FROM last JOIN kinds USING (key) WHERE rn = 1)
SELECT key, CASE WHEN is_time THEN 'timestamp' ELSE 'string' END AS data_type, count(cell) AS filled,
  count(DISTINCT cell) AS distinct_values
FROM cells GROUP BY key, is_time"""


def _losses_sql(entity: str, source: str, texts: dict[str, str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{entity}' AS entity, '{column}' AS column_name, count(*) AS edges, count({text}) AS given, "
        f"count(*) FILTER ({text} IS NOT NULL AND {column} IS NULL) AS lost FROM {source}" for column, text in texts.items())


CAST_LANDED_RECORDS_SQL = f"""
SELECT * FROM (WITH {ORDER_EDGES_CTE}, texts AS (
  SELECT l.*, t.pickup_text FROM landed l JOIN typed t USING (page_id, edge_index))
{_losses_sql("orders", "texts", {
    "order_id": "node->>'$.id'", "order_name": "order_name", "created_at": "node->>'$.createdAt'",
    "processed_at": "node->>'$.processedAt'", "updated_at": "node->>'$.updatedAt'", "financial_status": "financial_status",
    "customer_id": "node->>'$.customer.id'", "total_price": "node->>'$.totalPriceSet.shopMoney.amount'",
    "draft_type": "draft_type", "theme": "theme", "flavor": "flavor", "allergies": "allergies", "pickup_date": "pickup_text"})})
UNION ALL
SELECT * FROM (WITH {CUSTOMER_EDGES_CTE}, texts AS (
  SELECT c.*, e.node FROM customer_rows c JOIN edges e USING (page_id, edge_index))
{_losses_sql("customers", "texts", {
    "customer_id": "node->>'$.id'", "first_name": "first_name", "last_name": "last_name", "email": "email", "phone": "phone",
    "number_of_orders": "node->>'$.numberOfOrders'", "updated_at": "node->>'$.updatedAt'"})})"""

LOAD_CHANGED_FIELDS_SQL = f"""WITH {ORDER_EDGES_CTE},
loads AS (SELECT window_start, count(*) AS load_edges FROM landed GROUP BY 1),
found AS (
  SELECT window_start, key AS field, count(*) AS edges FROM (
    SELECT DISTINCT page_id, edge_index, window_start, m.value->>'$.node.key' AS key
    FROM landed, json_each(node, '$.metafields.edges') m) WHERE key IS NOT NULL GROUP BY 1, 2),
declared AS (SELECT unnest(['draft_type', 'theme', 'flavor', 'allergies', 'pickup_date']) AS field)
SELECT window_start, field, CASE WHEN field IN ('order_id', 'order_name', 'created_at', 'processed_at', 'updated_at',
    'financial_status', 'customer_id', 'total_price') THEN 'clash' ELSE 'extra' END AS problem, edges, load_edges
FROM found JOIN loads USING (window_start) WHERE field NOT IN (FROM declared)
UNION ALL
SELECT window_start, field, 'missing', 0, load_edges FROM loads, declared
WHERE NOT EXISTS (FROM found f WHERE f.window_start = loads.window_start AND f.field = declared.field)"""
