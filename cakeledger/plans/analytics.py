"""Analytics jobs over the stored orders and customer history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cakeledger.operators import analytics
from cakeledger.plans.common import ACTIVE_VERSION_CTE, LATEST_STORED_ORDERS_CTE, BUSINESS_ZONE, orders, versions


def monthly_revenue(spark: SparkSession, warehouse_dir: str, zone: str = BUSINESS_ZONE) -> DataFrame:
    return analytics.monthly_revenue(orders(spark, warehouse_dir), zone)


def customer_order_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return analytics.customer_order_summary(orders(spark, warehouse_dir))


def order_count_reconciliation(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return analytics.order_count_reconciliation(orders(spark, warehouse_dir), versions(spark, warehouse_dir))


def orders_with_historic_customer(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return analytics.orders_with_historic_customer(orders(spark, warehouse_dir), versions(spark, warehouse_dir))


def top_customers_by_spend(spark: SparkSession, warehouse_dir: str, k: int = 20) -> DataFrame:
    return analytics.top_customers_by_spend(orders(spark, warehouse_dir), k)


def approx_weekly_distinct_customers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return analytics.approx_weekly_distinct_customers(orders(spark, warehouse_dir))


def approx_order_value_quantiles(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return analytics.approx_order_value_quantiles(orders(spark, warehouse_dir))


def approx_heavy_customers(spark: SparkSession, warehouse_dir: str, threshold: float = 0.01) -> DataFrame:
    return analytics.approx_heavy_customers(orders(spark, warehouse_dir), threshold)


def returning_customers(spark: SparkSession, warehouse_dir: str, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Customers who come back, by the month of their first pickup and the months since."""
    return analytics.returning_customers(orders(spark, warehouse_dir), zone)


# --- Reference SQL (DuckDB), restating each job's rules for checking ---------------

RETURNING_CUSTOMERS_SQL = f"""WITH {LATEST_STORED_ORDERS_CTE},
active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', pickup_date AT TIME ZONE 'America/Chicago') AS DATE) AS month
  FROM latest WHERE customer_id IS NOT NULL AND pickup_date IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
  count(*) AS customers, any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS share
FROM active JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2"""

MONTHLY_REVENUE_SQL = f"""WITH {LATEST_STORED_ORDERS_CTE}
SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'America/Chicago') AS DATE) AS month,
  count(*) AS orders, count(*) FILTER (WHERE financial_status = 'PAID') AS paid_orders,
  CAST(coalesce(sum(total_price) FILTER (WHERE financial_status = 'PAID'), 0) AS DECIMAL(30,4)) AS paid_revenue,
  count(DISTINCT customer_id) AS customers
FROM latest GROUP BY 1"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""WITH {LATEST_STORED_ORDERS_CTE}
SELECT customer_id, count(*) AS orders, count(DISTINCT pickup_date) AS requests,
  count(*) FILTER (WHERE financial_status = 'PAID') AS paid_orders,
  CAST(coalesce(sum(total_price) FILTER (WHERE financial_status = 'PAID'), 0) AS DECIMAL(30,4)) AS paid_value,
  min(created_at) AS first_order_at, max(created_at) AS last_order_at
FROM latest WHERE customer_id IS NOT NULL GROUP BY customer_id"""

ORDER_COUNT_RECONCILIATION_SQL = f"""WITH {LATEST_STORED_ORDERS_CTE}, {ACTIVE_VERSION_CTE},
stored AS (SELECT customer_id, count(*) AS n FROM latest WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT coalesce(a.customer_id, s.customer_id) AS customer_id, a.number_of_orders AS recorded,
    coalesce(s.n, 0) AS stored, coalesce(s.n, 0) - a.number_of_orders AS difference
  FROM active_one a FULL OUTER JOIN stored s ON a.customer_id = s.customer_id)
WHERE difference IS DISTINCT FROM 0"""

ORDERS_WITH_HISTORIC_CUSTOMER_SQL = f"""WITH {LATEST_STORED_ORDERS_CTE},
v AS (SELECT DISTINCT * FROM customer_versions)
SELECT l.order_id, l.created_at, l.customer_id, v.first_name, v.last_name, v.email, v.effective_start_date
FROM latest l LEFT JOIN v ON v.customer_id = l.customer_id
  AND v.effective_start_date <= CAST(l.created_at AT TIME ZONE 'UTC' AS DATE) AND CAST(l.created_at AT TIME ZONE 'UTC' AS DATE) < v.effective_end_date"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""WITH {LATEST_STORED_ORDERS_CTE},
spend AS (
  SELECT customer_id, CAST(coalesce(sum(total_price), 0) AS DECIMAL(30,4)) AS paid_value, count(*) AS paid_orders
  FROM latest WHERE customer_id IS NOT NULL AND financial_status = 'PAID' GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY paid_value DESC, customer_id) AS INTEGER) AS rank,
    customer_id, paid_value, paid_orders FROM spend)
WHERE rank <= 20"""
