"""Customer history jobs: current and past versions, audits, change detection, loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cakeledger.operators import analytics, history
from cakeledger.operators.contacts import contact_rows, merge_contacts
from cakeledger.functions.columns import gid_to_id, parse_instant, parse_whole_number
from cakeledger.operators.flatten import flatten_customers
from cakeledger.operators.persons import link_accounts
from cakeledger.operators.latest import latest_customer_changes, landed_order, latest_per_key
from cakeledger.plans.common import ACTIVE_VERSION_CTE, CUSTOMER_EDGES_CTE, LATEST_CUSTOMER_CHANGES_CTE, customer_pages, versions
from cakeledger.schemas import CUSTOMER_VERSION_COLUMNS, CUSTOMER_VERSIONS
from cakeledger.session import new_run_dir
from cakeledger.sources import pages as P
from cakeledger.sources.tables import current_table, loaded_table_name, register_table, table_path, write_table


def current_customers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return history.current_versions(versions(spark, warehouse_dir))


def customer_as_of(spark: SparkSession, warehouse_dir: str, on_date=dt.date(2024, 6, 1)) -> DataFrame:
    return history.versions_as_of(versions(spark, warehouse_dir), on_date)


def customer_change_diff(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return history.change_diff(versions(spark, warehouse_dir))


def history_integrity_audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return history.integrity_audit(versions(spark, warehouse_dir))


def latest_customer_changes_job(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """One landed change per customer and effective date, the latest winning."""
    return latest_customer_changes(customer_pages(spark, warehouse_dir)).select(
        "customer_id", "effective_date", "first_name", "last_name", "email", "phone", "number_of_orders",
        "updated_at")


def detect_customer_changes(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Customers whose latest landed change differs from their current stored version."""
    changes = latest_customer_changes(customer_pages(spark, warehouse_dir))
    latest = latest_per_key(changes, ["customer_id"], [F.col("updated_at").desc(), *landed_order()])
    return history.detect_changes(latest, versions(spark, warehouse_dir))


def link_customer_accounts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Each account with the person it belongs to, by emails and phones that any version ever had."""
    return link_accounts(versions(spark, warehouse_dir))


def new_customers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return analytics.new_customers(flatten_customers(customer_pages(spark, warehouse_dir)),
                                   versions(spark, warehouse_dir))


def list_customer_ids(spark: SparkSession, warehouse_dir: str, n: int = 250) -> DataFrame:
    """The ``n`` smallest distinct customer ids, ranked 1..n."""
    ids = (versions(spark, warehouse_dir).select("customer_id").filter(F.col("customer_id").isNotNull())
           .distinct().orderBy("customer_id").limit(n))
    # The window spans at most n rows (after the limit).
    return ids.select(F.row_number().over(Window.orderBy("customer_id")).cast("int").alias("rank"), "customer_id")


def stage_landed_customers(pages: DataFrame, path: str) -> DataFrame:
    """Parse the pages once into a staged table: typed edges plus one row per rejected page."""
    parsed = P.parse_pages(pages, "customers")
    staged = parsed.select(
        "page_id", "landed_at", "window_start", "http_status", "valid", "reject_reason",
        P.first_error().alias("message"),
        F.posexplode_outer(F.when(F.col("valid"), F.col("doc.data.customers.edges"))).alias("edge_index", "edge"))
    n = F.col("edge.node")
    typed = staged.select(
        "page_id", F.col("edge_index").cast("int").alias("edge_index"), "landed_at", "window_start",
        "http_status", "valid", "reject_reason", "message",
        gid_to_id(n.getField("id")).alias("customer_id"),
        n.getField("firstName").alias("first_name"), n.getField("lastName").alias("last_name"),
        n.getField("email").alias("email"), n.getField("phone").alias("phone"),
        parse_whole_number(n.getField("numberOfOrders")).alias("number_of_orders"),
        parse_instant(n.getField("updatedAt")).alias("updated_at"))
    return write_table(typed, path)


def apply_customer_history(spark: SparkSession, warehouse_dir: str, target: str | None = None,
                           start_date=None, end_date=None) -> DataFrame:
    """Apply landed customer pages to the stored type-2 history and write the result.

    ``target`` names the catalog table that is read and republished, as in ``load_orders``.
    Invalid pages are written aside; the history table must exist; when no change
    applies nothing is written and the stored history is returned.  With a date
    range, only changes whose UTC ``updatedAt`` day lies in it are applied.
    """
    name = target or loaded_table_name(warehouse_dir, "customer_versions")
    stored = current_table(spark, name, warehouse_dir, "customer_versions")
    run = new_run_dir(spark, "apply_customer_history")
    staged = stage_landed_customers(customer_pages(spark, warehouse_dir), table_path(run, "staged_pages"))
    write_table(staged.filter(F.col("reject_reason").isNotNull())
                .select(F.lit("customers").alias("entity"), "page_id", "window_start", "http_status",
                        F.col("reject_reason").alias("reason"), "message").distinct(),
                table_path(run, "rejected_pages"))
    edges = staged.filter(F.col("valid") & F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull())
    if start_date is not None:
        edges = edges.filter(F.to_date("updated_at") >= F.lit(str(start_date)).cast("date"))
    if end_date is not None:
        edges = edges.filter(F.to_date("updated_at") <= F.lit(str(end_date)).cast("date"))
    changes = latest_per_key(edges.withColumn("effective_date", F.date_add(F.to_date("updated_at"), 1)),
                             ["customer_id", "effective_date"], [F.col("updated_at").desc(), *landed_order()])
    # The staged table is compact, so counting its edges is cheap; it bounds the changes.
    result, opened = history.apply_changes(stored, changes, changes_bound=edges.count())
    if opened.isEmpty():
        return stored
    written = write_table(result, table_path(run, "customer_versions"))
    register_table(spark, name, table_path(run, "customer_versions"))
    return written


def replay_customer_loads(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rebuild the customer history from landed pages alone, from an empty history."""
    empty = spark.createDataFrame([], CUSTOMER_VERSIONS)
    result, _ = history.apply_changes(empty, latest_customer_changes(customer_pages(spark, warehouse_dir)))
    return result.select(*CUSTOMER_VERSION_COLUMNS)


def repair_customer_history(spark: SparkSession, warehouse_dir: str, target: str | None = None) -> DataFrame:
    """Write the stored history without copies, gaps or overlaps, one version active per customer.

    Reports join orders to active versions, so a customer with two of them has every order
    listed twice. ``target`` names a catalog table to repair and republish instead of the
    folder's own history.
    """
    stored = current_table(spark, target, warehouse_dir, "customer_versions") if target else versions(spark, warehouse_dir)
    path = table_path(new_run_dir(spark, "repair_customer_history"), "customer_versions")
    written = write_table(history.repair_history(stored), path)
    if target:
        register_table(spark, target, path)
    return written


def upsert_customer_contacts(spark: SparkSession, warehouse_dir: str, target: str | None = None,
                             match_nulls: bool = True) -> DataFrame:
    """Merge the contacts of landed customer pages into the stored contact book.

    ``target`` names the book's catalog table, which is read and republished. Without a
    stored book one is first written from the customer history.
    """
    run = new_run_dir(spark, "upsert_customer_contacts")
    if target and spark.catalog.tableExists(target):
        book = spark.table(target)
    else:
        book = write_table(merge_contacts(contact_rows(versions(spark, warehouse_dir)), match_nulls),
                           table_path(run, "contacts_from_history"))
    landed = contact_rows(flatten_customers(customer_pages(spark, warehouse_dir)))
    path = table_path(run, "customer_contacts")
    written = write_table(merge_contacts(book.unionByName(landed), match_nulls), path)
    if target:
        register_table(spark, target, path)
    return written


# --- Reference SQL (DuckDB), restating each job's rules for checking ---------------

REPAIR_CUSTOMER_HISTORY_SQL = """
WITH versions AS (
  SELECT DISTINCT customer_id, first_name, last_name, email, phone, number_of_orders, updated_at, effective_start_date
  FROM customer_versions),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY effective_start_date, updated_at,
    first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST, phone NULLS FIRST,
    number_of_orders NULLS FIRST) AS n FROM versions)
SELECT v.* EXCLUDE (n), coalesce(f.effective_start_date, DATE '9999-12-31') AS effective_end_date,
  f.n IS NULL AS is_active
FROM numbered v LEFT JOIN numbered f ON f.customer_id = v.customer_id AND f.n = v.n + 1"""

CUSTOMER_CONTACTS_SQL = f"""WITH {CUSTOMER_EDGES_CTE}
SELECT customer_id, email, phone, min(updated_at) AS first_seen, max(updated_at) AS last_seen
FROM (SELECT customer_id, email, phone, updated_at FROM customer_versions
      UNION ALL SELECT customer_id, email, phone, updated_at FROM customer_rows)
WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL AND coalesce(email, phone) IS NOT NULL
GROUP BY ALL"""

CURRENT_CUSTOMERS_SQL = """
SELECT *, count(*) OVER (PARTITION BY customer_id) AS active_rows
FROM customer_versions WHERE is_active"""

CUSTOMER_AS_OF_SQL = """
SELECT * FROM customer_versions
WHERE effective_start_date <= DATE '2024-06-01' AND DATE '2024-06-01' < effective_end_date"""

CUSTOMER_CHANGE_DIFF_SQL = """WITH d AS (SELECT DISTINCT * FROM customer_versions),
s AS (
  SELECT customer_id, effective_start_date,
    row_number() OVER w AS seq,
    first_name, last_name, email, phone, CAST(number_of_orders AS VARCHAR) AS number_of_orders,
    lag(first_name) OVER w AS p_first_name, lag(last_name) OVER w AS p_last_name, lag(email) OVER w AS p_email,
    lag(phone) OVER w AS p_phone, CAST(lag(number_of_orders) OVER w AS VARCHAR) AS p_number_of_orders
  FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY effective_start_date, updated_at))
SELECT customer_id, effective_start_date, 'first_name' AS column_name, p_first_name AS old_value, first_name AS new_value
  FROM s WHERE seq > 1 AND first_name IS DISTINCT FROM p_first_name
UNION ALL SELECT customer_id, effective_start_date, 'last_name', p_last_name, last_name
  FROM s WHERE seq > 1 AND last_name IS DISTINCT FROM p_last_name
UNION ALL SELECT customer_id, effective_start_date, 'email', p_email, email
  FROM s WHERE seq > 1 AND email IS DISTINCT FROM p_email
UNION ALL SELECT customer_id, effective_start_date, 'phone', p_phone, phone
  FROM s WHERE seq > 1 AND phone IS DISTINCT FROM p_phone
UNION ALL SELECT customer_id, effective_start_date, 'number_of_orders', p_number_of_orders, number_of_orders
  FROM s WHERE seq > 1 AND number_of_orders IS DISTINCT FROM p_number_of_orders"""

HISTORY_INTEGRITY_AUDIT_SQL = """WITH per AS (
  SELECT customer_id, count(*) FILTER (WHERE is_active) AS active, count(*) AS n,
    count(*) FILTER (WHERE (is_active AND effective_end_date <> DATE '9999-12-31')
                        OR (NOT is_active AND effective_end_date = DATE '9999-12-31')) AS bad_flag,
    count(*) FILTER (WHERE effective_end_date < effective_start_date) AS reversed
  FROM customer_versions GROUP BY 1),
dup AS (
  SELECT customer_id, sum(c) AS duplicate_row FROM (
    SELECT customer_id, count(*) AS c FROM customer_versions
    GROUP BY customer_id, first_name, last_name, email, phone, number_of_orders, updated_at,
      effective_start_date, effective_end_date, is_active HAVING count(*) > 1)
  GROUP BY 1),
pairs AS (
  SELECT customer_id, count(*) FILTER (WHERE effective_start_date < prev_end) AS overlap,
    count(*) FILTER (WHERE effective_start_date > prev_end) AS gap
  FROM (SELECT customer_id, effective_start_date,
          lag(effective_end_date) OVER (PARTITION BY customer_id ORDER BY effective_start_date, effective_end_date) AS prev_end
        FROM customer_versions) WHERE prev_end IS NOT NULL GROUP BY 1)
SELECT customer_id, 'multiple_active' AS problem, active AS count FROM per WHERE active > 1
UNION ALL SELECT customer_id, 'no_active', n FROM per WHERE active = 0
UNION ALL SELECT customer_id, 'duplicate_row', duplicate_row FROM dup
UNION ALL SELECT customer_id, 'overlap', overlap FROM pairs WHERE overlap > 0
UNION ALL SELECT customer_id, 'gap', gap FROM pairs WHERE gap > 0
UNION ALL SELECT customer_id, 'bad_flag', bad_flag FROM per WHERE bad_flag > 0
UNION ALL SELECT customer_id, 'reversed', reversed FROM per WHERE reversed > 0"""

LIST_CUSTOMER_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS rank, customer_id
FROM (SELECT DISTINCT customer_id FROM customer_versions WHERE customer_id IS NOT NULL ORDER BY 1 LIMIT 250)"""

FLATTEN_CUSTOMERS_SQL = f"""WITH {CUSTOMER_EDGES_CTE}
SELECT * FROM customer_rows"""

LATEST_CUSTOMER_CHANGES_SQL = f"""WITH {LATEST_CUSTOMER_CHANGES_CTE}
SELECT customer_id, effective_date, first_name, last_name, email, phone, number_of_orders, updated_at FROM changes"""

DETECT_CUSTOMER_CHANGES_SQL = f"""WITH {LATEST_CUSTOMER_CHANGES_CTE}, {ACTIVE_VERSION_CTE},
last_change AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn FROM changes) WHERE rn = 1),
j AS (
  SELECT c.customer_id, c.updated_at, list_filter([
      CASE WHEN c.first_name IS DISTINCT FROM a.first_name THEN 'first_name' END,
      CASE WHEN c.last_name IS DISTINCT FROM a.last_name THEN 'last_name' END,
      CASE WHEN c.email IS DISTINCT FROM a.email THEN 'email' END,
      CASE WHEN c.phone IS DISTINCT FROM a.phone THEN 'phone' END,
      CASE WHEN c.number_of_orders IS DISTINCT FROM a.number_of_orders THEN 'number_of_orders' END],
      lambda x: x IS NOT NULL) AS changed_columns
  FROM last_change c JOIN active_one a ON a.customer_id = c.customer_id
  WHERE c.updated_at > a.updated_at)
SELECT * FROM j WHERE len(changed_columns) > 0"""

NEW_CUSTOMERS_SQL = f"""WITH {CUSTOMER_EDGES_CTE},
r AS (SELECT * FROM customer_rows WHERE customer_id IS NOT NULL
      AND customer_id NOT IN (SELECT customer_id FROM customer_versions WHERE customer_id IS NOT NULL))
SELECT customer_id, min(updated_at) AS first_seen, max(updated_at) AS last_seen,
  arg_max_null(first_name, (coalesce(updated_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), landed_at, page_id, edge_index)) AS first_name,
  arg_max_null(last_name, (coalesce(updated_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), landed_at, page_id, edge_index)) AS last_name,
  arg_max_null(email, (coalesce(updated_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), landed_at, page_id, edge_index)) AS email,
  arg_max_null(phone, (coalesce(updated_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), landed_at, page_id, edge_index)) AS phone,
  arg_max_null(number_of_orders, (coalesce(updated_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), landed_at, page_id, edge_index)) AS number_of_orders
FROM r GROUP BY customer_id"""

REPLAY_CUSTOMER_LOADS_SQL = f"""WITH {LATEST_CUSTOMER_CHANGES_CTE},
seq AS (
  SELECT *, lag(first_name) OVER w AS p1, lag(last_name) OVER w AS p2, lag(email) OVER w AS p3,
    lag(phone) OVER w AS p4, lag(number_of_orders) OVER w AS p5, row_number() OVER w AS k
  FROM changes WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date)),
opened AS (
  SELECT * FROM seq WHERE k = 1 OR first_name IS DISTINCT FROM p1 OR last_name IS DISTINCT FROM p2
    OR email IS DISTINCT FROM p3 OR phone IS DISTINCT FROM p4 OR number_of_orders IS DISTINCT FROM p5)
SELECT customer_id, first_name, last_name, email, phone, number_of_orders, updated_at,
  effective_date AS effective_start_date,
  coalesce(lead(effective_date) OVER w, DATE '9999-12-31') AS effective_end_date,
  lead(effective_date) OVER w IS NULL AS is_active
FROM opened WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date)"""

LINKED_ACCOUNTS_SQL = """WITH RECURSIVE contacts AS (
  SELECT DISTINCT customer_id, 'e' || nullif(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '') AS contact
  FROM customer_versions WHERE customer_id IS NOT NULL
  UNION SELECT customer_id, 'p' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')
  FROM customer_versions WHERE customer_id IS NOT NULL),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
  FROM contacts a JOIN contacts b USING (contact) WHERE a.customer_id <> b.customer_id),
reached AS (
  SELECT customer_id, customer_id AS other FROM contacts
  UNION SELECT r.customer_id, l.b FROM reached r JOIN links l ON l.a = r.other)
SELECT customer_id, min(other) AS person_id, count(DISTINCT other) AS accounts FROM reached GROUP BY 1"""
