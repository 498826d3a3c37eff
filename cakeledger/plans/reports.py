"""Report jobs: upcoming orders, the weekly queue, requests and workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cakeledger.operators import reports, requests
from cakeledger.plans.common import (AS_OF_SQL, BUSINESS_ZONE, DEFAULT_AS_OF, LATEST_LANDED_ORDERS_CTE,
                                     LATEST_STORED_ORDERS_CTE, REQUESTS_CTE, active_versions, order_pages, orders,
                                     versions)
from cakeledger.session import new_run_dir
from cakeledger.sources.tables import register_table, table_path, write_table


def _store_sorted(report: DataFrame, job: str, name: str, order: list[str]) -> DataFrame:
    """Write the report, publish it in full as catalog table ``name`` and return it in order."""
    path = table_path(new_run_dir(report.sparkSession, job), name)
    written = write_table(report, path)
    register_table(report.sparkSession, name, path)
    return written.orderBy(*order)


def future_orders(spark: SparkSession, warehouse_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All upcoming orders with the customer's current first name, stored in pickup order."""
    report = reports.future_orders(orders(spark, warehouse_dir), active_versions(spark, warehouse_dir), as_of)
    return _store_sorted(report, "future_orders", "future_orders", ["pickup_date"])


def paid_upcoming_orders(spark: SparkSession, warehouse_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Paid upcoming orders with the current first name, stored in pickup order."""
    report = reports.paid_upcoming_orders(orders(spark, warehouse_dir), active_versions(spark, warehouse_dir), as_of)
    return _store_sorted(report, "paid_upcoming_orders", "weekly_streamline_orders", ["pickup_date"])


def weekly_queue(spark: SparkSession, warehouse_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """This week's ready requests, stored in pickup then customer order."""
    report = requests.weekly_queue(orders(spark, warehouse_dir), active_versions(spark, warehouse_dir), as_of)
    return _store_sorted(report, "weekly_queue", "weekly_queue", ["pickup_date", "customer_id"])


def this_week_orders(spark: SparkSession, warehouse_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.this_week_orders(orders(spark, warehouse_dir), as_of)


def orphan_orders(spark: SparkSession, warehouse_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.orphan_orders(orders(spark, warehouse_dir), versions(spark, warehouse_dir), as_of)


def local_pickup_schedule(spark: SparkSession, warehouse_dir: str, as_of=DEFAULT_AS_OF,
                          zone: str = BUSINESS_ZONE) -> DataFrame:
    return reports.local_pickup_schedule(orders(spark, warehouse_dir), as_of, zone)


def todays_pickups(spark: SparkSession, warehouse_dir: str, now=DEFAULT_AS_OF, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Who comes to the counter on the business day that holds ``now``, with the time in the shop."""
    return reports.todays_pickups(orders(spark, warehouse_dir), now, zone)


def export_reports_json(spark: SparkSession, warehouse_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the future-orders report as JSON lines for the display layer."""
    report = reports.future_orders(orders(spark, warehouse_dir), active_versions(spark, warehouse_dir), as_of)
    run = new_run_dir(spark, "export_reports_json")
    # Compute the report once: keep (pickup_date, doc), then emit the JSON lines from it.
    docs = write_table(reports.report_json(report), table_path(run, "future_orders_docs"))
    docs.select("doc").write.text(f"{run}/future_orders_json")
    return docs


def request_rollup(spark: SparkSession, warehouse_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return requests.request_rollup(orders(spark, warehouse_dir), as_of)


def pair_audit(spark: SparkSession, warehouse_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return requests.pair_audit(orders(spark, warehouse_dir), as_of)


def missing_payment_requests(spark: SparkSession, warehouse_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return requests.missing_payment_requests(orders(spark, warehouse_dir), active_versions(spark, warehouse_dir), as_of)


def find_moved_partners(spark: SparkSession, warehouse_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Deposits and remaining orders that belong together although their pickup times differ."""
    return requests.moved_partners(orders(spark, warehouse_dir), as_of)


def workload_by_day(spark: SparkSession, warehouse_dir: str, as_of=DEFAULT_AS_OF, zone: str = BUSINESS_ZONE) -> DataFrame:
    return requests.workload_by_day(orders(spark, warehouse_dir), as_of, zone)


def workload_by_week(spark: SparkSession, warehouse_dir: str, as_of=DEFAULT_AS_OF, zone: str = BUSINESS_ZONE) -> DataFrame:
    return requests.workload_by_week(orders(spark, warehouse_dir), as_of, zone)


def upcoming_mix_by_week(spark: SparkSession, warehouse_dir: str, as_of=DEFAULT_AS_OF,
                         zone: str = BUSINESS_ZONE) -> DataFrame:
    return requests.upcoming_mix_by_week(orders(spark, warehouse_dir), as_of, zone)


def balance_due_requests(spark: SparkSession, warehouse_dir: str, as_of=DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Requests picked up within ``days`` whose deposit is paid and balance is not."""
    return requests.balance_due_requests(orders(spark, warehouse_dir), active_versions(spark, warehouse_dir),
                                         as_of, days)


def request_milestones(spark: SparkSession, warehouse_dir: str, as_of=DEFAULT_AS_OF,
                       zone: str = BUSINESS_ZONE) -> DataFrame:
    """When each step of an upcoming request is due, in local time, and which are overdue."""
    return requests.request_milestones(orders(spark, warehouse_dir), as_of, zone)


def baking_instructions(spark: SparkSession, warehouse_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What upcoming orders ask for beyond the stored columns, such as inscriptions."""
    return reports.baking_instructions(orders(spark, warehouse_dir), order_pages(spark, warehouse_dir), as_of)


# --- Reference SQL (DuckDB), restating each job's rules for checking ---------------

def _local_iso_sql(instant: str) -> str:
    wall = f"({instant} AT TIME ZONE 'America/Chicago')"
    minutes = f"CAST(round((epoch({wall}) - epoch({instant})) / 60) AS INTEGER)"
    return (f"strftime({wall}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN {minutes} < 0 THEN '-' ELSE '+' END"
            f" || printf('%02d%02d', abs({minutes}) // 60, abs({minutes}) % 60)")


REQUEST_MILESTONES_SQL = f"""WITH {LATEST_STORED_ORDERS_CTE},
typed AS (SELECT *, lower(trim(draft_type)) AS kind FROM latest WHERE customer_id IS NOT NULL AND pickup_date > {AS_OF_SQL}),
started AS (
  SELECT customer_id, pickup_date, min(created_at) FILTER (WHERE kind = 'deposit') AS t,
    count(*) FILTER (WHERE kind = 'remaining') AS remainings,
    count(*) FILTER (WHERE kind = 'deposit' AND financial_status = 'PAID') AS paid_deposits,
    count(*) FILTER (WHERE kind = 'remaining' AND financial_status = 'PAID') AS paid_remainings
  FROM typed GROUP BY ALL HAVING count(*) FILTER (WHERE kind = 'deposit') > 0)
SELECT customer_id, pickup_date, {_local_iso_sql("t")} AS deposit_created,
  {_local_iso_sql("(t + INTERVAL 24 HOUR)")} AS remaining_due,
  {_local_iso_sql("(t + INTERVAL 72 HOUR)")} AS deposit_payment_due,
  {_local_iso_sql("(t + INTERVAL 120 HOUR)")} AS remaining_payment_due,
  {_local_iso_sql("pickup_date")} AS pickup,
  list_filter([
    CASE WHEN t + INTERVAL 24 HOUR < {AS_OF_SQL} AND remainings = 0 THEN 'remaining_order' END,
    CASE WHEN t + INTERVAL 72 HOUR < {AS_OF_SQL} AND paid_deposits = 0 THEN 'deposit_payment' END,
    CASE WHEN t + INTERVAL 120 HOUR < {AS_OF_SQL} AND paid_remainings = 0 THEN 'remaining_payment' END
  ], lambda s: s IS NOT NULL) AS overdue
FROM started"""

BAKING_INSTRUCTIONS_SQL = f"""WITH {LATEST_LANDED_ORDERS_CTE}, {LATEST_STORED_ORDERS_CTE},
merged AS (
  SELECT n.order_id, n.node,
    CASE WHEN s.order_id IS NULL OR n.updated_at >= s.updated_at THEN n.order_name ELSE s.order_name END AS order_name,
    CASE WHEN s.order_id IS NULL OR n.updated_at >= s.updated_at THEN n.pickup_date ELSE s.pickup_date END AS pickup_date
  FROM landed_latest n LEFT JOIN latest s ON s.order_id = n.order_id),
entries AS (
  SELECT order_id, order_name, pickup_date, m.value->>'$.node.key' AS instruction, m.value->>'$.node.value' AS value,
    row_number() OVER (PARTITION BY order_id, m.value->>'$.node.key' ORDER BY CAST(m.key AS INTEGER) DESC) AS n
  FROM merged, json_each(node, '$.metafields.edges') m WHERE pickup_date > {AS_OF_SQL})
SELECT order_id, order_name, pickup_date, instruction, value FROM entries
WHERE n = 1 AND instruction NOT IN ('draft_type', 'theme', 'flavor', 'allergies', 'pickup_date', 'order_name')"""

FUTURE_ORDERS_SQL = f"""
SELECT o.order_name, v.first_name, o.financial_status, o.draft_type, o.theme, o.flavor, o.allergies, o.pickup_date
FROM shop_orders o JOIN customer_versions v ON v.customer_id = o.customer_id AND v.is_active
WHERE o.pickup_date > {AS_OF_SQL}
ORDER BY o.pickup_date"""

PAID_UPCOMING_ORDERS_SQL = f"""
SELECT o.order_name, v.first_name, o.draft_type, o.theme, o.flavor, o.allergies, o.pickup_date
FROM shop_orders o JOIN customer_versions v ON v.customer_id = o.customer_id AND v.is_active
WHERE o.pickup_date > {AS_OF_SQL} AND o.financial_status = 'PAID'
ORDER BY o.pickup_date"""

THIS_WEEK_ORDERS_SQL = f"""
SELECT * FROM shop_orders
WHERE pickup_date > {AS_OF_SQL} AND pickup_date < TIMESTAMPTZ '2024-12-09 00:00:00+00'"""

ORPHAN_ORDERS_SQL = f"""WITH per AS (SELECT customer_id, bool_or(is_active) AS any_active FROM customer_versions GROUP BY 1)
SELECT * FROM (
  SELECT o.order_id, o.order_name, o.customer_id, o.pickup_date, o.financial_status,
    CASE WHEN o.customer_id IS NULL THEN 'no_customer'
         WHEN p.customer_id IS NULL THEN 'unknown_customer'
         WHEN NOT p.any_active THEN 'no_active_version' END AS reason
  FROM shop_orders o LEFT JOIN per p ON p.customer_id = o.customer_id
  WHERE o.pickup_date > {AS_OF_SQL})
WHERE reason IS NOT NULL"""

LOCAL_PICKUP_SCHEDULE_SQL = f"""
SELECT order_id, order_name, pickup_date,
  strftime(pickup_date AT TIME ZONE 'America/Chicago', '%Y-%m-%d %H:%M:%S') AS local_pickup,
  CAST(pickup_date AT TIME ZONE 'America/Chicago' AS DATE) AS local_day,
  CAST(hour(pickup_date AT TIME ZONE 'America/Chicago') AS INTEGER) AS local_hour,
  CAST((epoch(pickup_date AT TIME ZONE 'America/Chicago') - epoch(pickup_date)) / 60 AS INTEGER) AS utc_offset_minutes
FROM shop_orders WHERE pickup_date > {AS_OF_SQL}"""

REQUEST_ROLLUP_SQL = f"""WITH {REQUESTS_CTE}
SELECT customer_id, pickup_date, order_count, paid_count, ready, theme, flavor, allergies, first_order_name, total_price
FROM requests"""

PAIR_AUDIT_SQL = f"""WITH {REQUESTS_CTE}
SELECT customer_id, pickup_date, deposits, remainings,
  CASE WHEN deposits = 0 THEN 'missing_deposit' WHEN remainings = 0 THEN 'missing_remaining'
       WHEN deposits > 1 OR remainings > 1 THEN 'duplicate' ELSE 'complete' END AS status
FROM requests"""

MOVED_PARTNERS_SQL = f"""WITH {REQUESTS_CTE},
cakes AS (
  SELECT *, lower(trim(theme, E' \\t\\n\\r')) AS t, lower(trim(flavor, E' \\t\\n\\r')) AS f,
    lower(trim(allergies, E' \\t\\n\\r')) AS a FROM requests)
SELECT d.customer_id, d.pickup_date AS deposit_pickup, r.pickup_date AS remaining_pickup,
  d.first_order_name AS deposit_order, r.first_order_name AS remaining_order
FROM cakes d JOIN cakes r ON d.customer_id = r.customer_id AND d.t IS NOT DISTINCT FROM r.t
  AND d.f IS NOT DISTINCT FROM r.f AND d.a IS NOT DISTINCT FROM r.a
WHERE d.deposits > 0 AND d.remainings = 0 AND r.deposits = 0 AND r.remainings > 0"""

MISSING_PAYMENT_REQUESTS_SQL = f"""WITH {REQUESTS_CTE}
SELECT r.customer_id, r.pickup_date, r.order_count, r.statuses, v.first_name, v.email, v.phone
FROM requests r LEFT JOIN customer_versions v ON v.customer_id = r.customer_id AND v.is_active
WHERE r.paid_count = 0
ORDER BY r.pickup_date, r.customer_id"""

WORKLOAD_BY_DAY_SQL = f"""WITH {REQUESTS_CTE}
SELECT CAST(pickup_date AT TIME ZONE 'America/Chicago' AS DATE) AS pickup_day, count(*) AS requests,
  count(*) FILTER (WHERE ready) AS ready_requests, CAST(sum(order_count) AS BIGINT) AS orders
FROM requests GROUP BY 1"""

WORKLOAD_BY_WEEK_SQL = f"""WITH {REQUESTS_CTE}
SELECT CAST(date_trunc('week', CAST(pickup_date AT TIME ZONE 'America/Chicago' AS DATE)) AS DATE) AS week_start,
  count(*) AS requests, count(*) FILTER (WHERE ready) AS ready_requests, CAST(sum(order_count) AS BIGINT) AS orders
FROM requests GROUP BY 1"""

UPCOMING_MIX_BY_WEEK_SQL = f"""WITH {REQUESTS_CTE}
SELECT CAST(date_trunc('week', CAST(pickup_date AT TIME ZONE 'America/Chicago' AS DATE)) AS DATE) AS week_start,
  lower(trim(flavor)) AS flavor, lower(trim(theme)) AS theme,
  count(*) AS requests, count(*) FILTER (WHERE ready) AS ready_requests
FROM requests GROUP BY 1, 2, 3"""

WEEKLY_QUEUE_SQL = f"""WITH {LATEST_STORED_ORDERS_CTE},
requests AS (
  SELECT customer_id, pickup_date, count(*) AS order_count,
    count(*) FILTER (WHERE financial_status = 'PAID') AS paid_count,
    arg_min_null(theme, order_id) AS theme, arg_min_null(flavor, order_id) AS flavor, arg_min_null(allergies, order_id) AS allergies
  FROM latest
  WHERE customer_id IS NOT NULL AND pickup_date > {AS_OF_SQL} AND pickup_date < TIMESTAMPTZ '2024-12-09 00:00:00+00'
  GROUP BY 1, 2)
SELECT r.customer_id, v.first_name, r.pickup_date, r.order_count, r.paid_count, r.theme, r.flavor, r.allergies
FROM requests r JOIN customer_versions v ON v.customer_id = r.customer_id AND v.is_active
WHERE r.paid_count > 0
ORDER BY r.pickup_date, r.customer_id"""

BALANCE_DUE_REQUESTS_SQL = f"""WITH {LATEST_STORED_ORDERS_CTE},
r AS (
  SELECT customer_id, pickup_date, arg_min_null(order_name, order_id) AS first_order_name,
    count(*) FILTER (WHERE lower(trim(draft_type)) = 'deposit' AND financial_status = 'PAID') AS paid_deposits,
    count(*) FILTER (WHERE lower(trim(draft_type)) = 'remaining' AND financial_status IS DISTINCT FROM 'PAID') AS unpaid,
    CAST(sum(total_price) FILTER (WHERE lower(trim(draft_type)) = 'remaining'
                                  AND financial_status IS DISTINCT FROM 'PAID') AS DECIMAL(30,4)) AS balance_due
  FROM latest
  WHERE customer_id IS NOT NULL AND pickup_date > {AS_OF_SQL}
    AND pickup_date <= {AS_OF_SQL} + INTERVAL 14 DAY
  GROUP BY 1, 2)
SELECT r.customer_id, r.pickup_date, r.first_order_name, r.balance_due, v.first_name, v.email, v.phone
FROM r LEFT JOIN customer_versions v ON v.customer_id = r.customer_id AND v.is_active
WHERE r.paid_deposits > 0 AND r.unpaid > 0
ORDER BY r.pickup_date, r.customer_id"""

TODAYS_PICKUPS_SQL = f"""WITH {LATEST_STORED_ORDERS_CTE}
SELECT order_id, order_name, customer_id, financial_status, draft_type, theme, flavor, allergies, pickup_date,
  strftime(pickup_date AT TIME ZONE 'America/Chicago', '%H:%M') AS local_time
FROM latest
WHERE CAST(pickup_date AT TIME ZONE 'America/Chicago' AS DATE) = CAST({AS_OF_SQL} AT TIME ZONE 'America/Chicago' AS DATE)"""
