"""Jobs on the tables' catalog entries: reports given as SQL, and the life of a table's definition."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cakeledger import schemas
from cakeledger.operators import reports
from cakeledger.plans.common import DEFAULT_AS_OF, active_versions, orders, versions
from cakeledger.session import new_run_dir
from cakeledger.sources.tables import catalog_type, create_table, definition_of, drop_table, location_of, sql_over_tables, table_path

UPCOMING_INCOME = """
SELECT financial_status, draft_type, count(*) AS orders, sum(total_price) AS total_price
FROM orders
WHERE pickup_date > :as_of
  AND customer_id IN (SELECT customer_id FROM dim_customers_scd WHERE is_active)
GROUP BY financial_status, draft_type"""


def run_sql_report(spark: SparkSession, warehouse_dir: str, text: str = UPCOMING_INCOME,
                   values: dict[str, object] | None = None) -> DataFrame:
    """Run a report given as SQL text over the tables ``orders`` and ``dim_customers_scd``.

    ``values`` has a value for each ``:name`` in the text. The default text shows what upcoming
    orders of known customers bring in, by payment status and kind of order.
    """
    if values is None:
        values = {"as_of": DEFAULT_AS_OF} if text is UPCOMING_INCOME else {}
    return sql_over_tables(spark, warehouse_dir, {"orders": "shop_orders", "dim_customers_scd": "customer_versions"},
                           text, values)


def restore_catalog(spark: SparkSession, warehouse_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    database: str | None = None) -> DataFrame:
    """Create and fill the warehouse's four tables, drop their entries and restore them from saved definitions.

    The entries live in ``database``, by default one named after this run, so that no other
    table of the same name is touched. The definitions are saved as a table of the run, and the
    files never move. Returns each restored table as it reads.
    """
    run = new_run_dir(spark, "restore_catalog")
    database = database or f"warehouse_{run.rsplit('/', 1)[-1]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{run}/database'")
    stored, history, active = orders(spark, warehouse_dir), versions(spark, warehouse_dir), active_versions(spark, warehouse_dir)
    contents = {
        "orders": stored.select(*schemas.ORDER_COLUMNS),
        "dim_customers_scd": history.select(*schemas.CUSTOMER_VERSION_COLUMNS),
        "weekly_streamline_orders": reports.paid_upcoming_orders(stored, active, as_of),
        "future_orders": reports.future_orders(stored, active, as_of),
    }
    definitions = []
    for name, rows in contents.items():
        create_table(spark, table_path(run, name), rows.schema, catalog_name=f"{database}.{name}")
        rows.write.insertInto(f"{database}.{name}")
        definitions.append((name, definition_of(spark, f"{database}.{name}")))
    spark.createDataFrame(definitions, "table_name string, definition string").write.parquet(table_path(run, "definitions"))
    for name in contents:
        drop_table(spark, f"{database}.{name}")
    rows = []
    for name, definition in sorted(spark.read.parquet(table_path(run, "definitions")).collect()):
        spark.sql(definition)
        table = spark.table(f"{database}.{name}")
        rows.append((name, [f"{f.name} {catalog_type(f.dataType)}" for f in table.schema.fields], table.count(),
                     location_of(spark, f"{database}.{name}"), definition))
    return spark.createDataFrame(
        rows, "table_name string, columns array<string>, row_count bigint, location string, definition string")


# --- Reference SQL (DuckDB), restating each job's rules for checking ---------------

RUN_SQL_REPORT_SQL = """
SELECT o.financial_status, o.draft_type, count(*) AS orders, CAST(sum(o.total_price) AS DECIMAL(30,4)) AS total_price
FROM shop_orders o SEMI JOIN (SELECT customer_id FROM customer_versions WHERE is_active) c ON c.customer_id = o.customer_id
WHERE o.pickup_date > TIMESTAMPTZ '2024-12-02 00:00:00+00'
GROUP BY ALL"""
