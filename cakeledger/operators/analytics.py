"""Order analytics: revenue, customer summaries, reconciliations and sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cakeledger.functions.columns import differs, local_date, week_start
from cakeledger.operators.history import current_version_per_customer
from cakeledger.operators.latest import latest_stored_orders
from cakeledger.operators.requests import is_paid


def _paid_value():
    return F.coalesce(F.sum(F.when(is_paid(), F.col("total_price"))), F.lit(0)).cast("decimal(30,4)")


def monthly_revenue(orders: DataFrame, zone: str) -> DataFrame:
    """Orders, paid orders, paid revenue and customers per local creation month."""
    latest = latest_stored_orders(orders, ["created_at", "financial_status", "total_price", "customer_id"])
    month = F.trunc(local_date("created_at", zone), "month").alias("month")
    return latest.groupBy(month).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(is_paid()).alias("paid_orders"),
        _paid_value().alias("paid_revenue"),
        F.count_distinct("customer_id").alias("customers"))


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Per customer: orders, requests, paid orders and value, first and last order.

    The shared counter account is one hot group; the aggregate combines map-side,
    and the distinct pickup count is expanded on (customer, pickup), so no task
    holds the hot customer's rows.
    """
    latest = (latest_stored_orders(orders, ["customer_id", "pickup_date", "financial_status", "total_price",
                                            "created_at"])
              .filter(F.col("customer_id").isNotNull()))
    return latest.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("pickup_date").alias("requests"),
        F.count_if(is_paid()).alias("paid_orders"),
        _paid_value().alias("paid_value"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"))


def order_count_reconciliation(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Customers whose recorded order count differs from the orders stored for them."""
    stored = (latest_stored_orders(orders, ["customer_id"]).filter(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("stored")))
    recorded = current_version_per_customer(versions).select("customer_id", F.col("number_of_orders").alias("recorded"))
    both = recorded.join(stored, "customer_id", "full")
    out = both.select("customer_id", F.col("recorded").cast("int").alias("recorded"),
                      F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"))
    out = out.withColumn("difference", (F.col("stored") - F.col("recorded")).cast("bigint"))
    return out.filter(F.col("difference").isNull() | (F.col("difference") != 0))


def orders_with_historic_customer(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Each order with the customer version valid on its UTC creation date.

    An equi-join on customer_id with the validity range as an extra join
    condition; a left join keeps orders with no valid version.
    """
    latest = latest_stored_orders(orders, ["created_at", "customer_id"]).select("order_id", "created_at", "customer_id")
    v = versions.dropDuplicates().select(
        F.col("customer_id").alias("_v_customer_id"), "first_name", "last_name", "email",
        "effective_start_date", "effective_end_date")
    created = F.to_date("created_at")
    cond = ((F.col("customer_id") == F.col("_v_customer_id"))
            & (F.col("effective_start_date") <= created) & (created < F.col("effective_end_date")))
    return (latest.join(v, cond, "left")
            .select("order_id", "created_at", "customer_id", "first_name", "last_name", "email",
                    "effective_start_date"))


def top_customers_by_spend(orders: DataFrame, k: int) -> DataFrame:
    """The top ``k`` customers by paid value; ties by customer id.

    ``orderBy().limit(k)`` runs as a per-partition top-k and a merge of k-row
    lists, so no task ever sorts all customers.
    """
    latest = (latest_stored_orders(orders, ["customer_id", "financial_status", "total_price"])
              .filter(F.col("customer_id").isNotNull() & is_paid()))
    spend = latest.groupBy("customer_id").agg(
        F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(30,4)").alias("paid_value"),
        F.count(F.lit(1)).alias("paid_orders"))
    top = spend.orderBy(F.col("paid_value").desc(), F.col("customer_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("paid_value").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "paid_value", "paid_orders")


def stored_vs_landed(orders: DataFrame, landed_latest: DataFrame) -> DataFrame:
    """Order ids in both, where the landed version is newer than the stored one."""
    stored = latest_stored_orders(orders, ["pickup_date", "financial_status"]).select(
        "order_id", *[F.col(c).alias(f"old_{c}") for c in ("updated_at", "pickup_date", "financial_status")])
    return landed_latest.join(stored, "order_id", "inner").filter(F.col("updated_at") > F.col("old_updated_at"))


def pickup_changes(orders: DataFrame, landed_latest: DataFrame) -> DataFrame:
    """Orders whose newest landed version moves the pickup time."""
    both = stored_vs_landed(orders, landed_latest).filter(differs(F.col("pickup_date"), F.col("old_pickup_date")))
    shift = (F.unix_micros("pickup_date") - F.unix_micros("old_pickup_date")) / F.lit(3_600_000_000.0)
    return both.select("order_id", "customer_id", F.col("old_pickup_date").alias("old_pickup"),
                       F.col("pickup_date").alias("new_pickup"), shift.cast("double").alias("shift_hours"))


def status_changes(orders: DataFrame, landed_latest: DataFrame) -> DataFrame:
    """Counts of payment-status transitions from stored to newest landed versions."""
    both = stored_vs_landed(orders, landed_latest).filter(
        differs(F.col("financial_status"), F.col("old_financial_status")))
    return (both.groupBy(F.col("old_financial_status").alias("old_status"),
                         F.col("financial_status").alias("new_status"))
            .agg(F.count(F.lit(1)).alias("orders")))


def stale_order_replays(orders: DataFrame, landed_rows: DataFrame) -> DataFrame:
    """Landed edges older than the latest stored version of the same order."""
    stored = orders.groupBy("order_id").agg(F.max("updated_at").alias("stored_updated_at"))
    edges = landed_rows.filter(F.col("order_id").isNotNull() & F.col("updated_at").isNotNull())
    return (edges.join(stored, "order_id", "inner")
            .filter(F.col("updated_at") < F.col("stored_updated_at"))
            .select("page_id", "edge_index", "order_id", F.col("updated_at").alias("edge_updated_at"),
                    "stored_updated_at", "landed_at"))


def new_customers(customer_rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Customers seen in landed pages with no stored version at all."""
    rows = customer_rows.filter(F.col("customer_id").isNotNull()).join(
        versions.select("customer_id"), "customer_id", "left_anti")
    attrs = F.struct("first_name", "last_name", "email", "phone", "number_of_orders")
    order_key = F.struct(F.coalesce(F.col("updated_at"), F.lit("0001-01-01").cast("timestamp")),
                         "landed_at", "page_id", "edge_index")
    return (rows.groupBy("customer_id").agg(
        F.min("updated_at").alias("first_seen"), F.max("updated_at").alias("last_seen"),
        F.max_by(attrs, order_key).alias("_a"))
        .select("customer_id", "first_seen", "last_seen", "_a.*"))


def approx_weekly_distinct_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct ordering customers per UTC creation week (HyperLogLog++), exact row counts."""
    return (orders.groupBy(week_start(F.to_date("created_at")).alias("week_start"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"),
                 F.count(F.lit(1)).alias("orders")))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile paid order value per UTC creation month.

    ``percentile_approx`` keeps a bounded summary per group; its rank error is at
    most 1 / ``accuracy``.
    """
    paid = orders.filter(is_paid() & F.col("total_price").isNotNull())
    q = F.percentile_approx(F.col("total_price").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (paid.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_heavy_customers(orders: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Customers holding at least ``threshold`` of the orders, in one bounded pass.

    A frequent-items sketch (``approx_top_k``) tracks at most ``M`` customers per
    task and merges across tasks.  With M >= 40 / threshold its count error is below
    threshold / 10 of all rows, so reporting estimates of at least 0.75 * threshold
    finds every customer at or above the threshold and none below half of it.
    """
    tracked = max(10_000, math.ceil(40 / threshold))
    k = math.ceil(2 / threshold)
    keyed = orders.filter(F.col("customer_id").isNotNull())
    summary = keyed.agg(
        F.expr(f"approx_top_k(customer_id, {k}, {tracked})").alias("top"),
        F.count(F.lit(1)).alias("n"))
    return (summary.select(F.explode("top").alias("t"), "n")
            .select(F.col("t.item").cast("bigint").alias("customer_id"),
                    (F.col("t.count") / F.col("n")).cast("double").alias("share"))
            .filter(F.col("share") >= 0.75 * threshold))


def returning_customers(orders: DataFrame, zone: str) -> DataFrame:
    """How many of the customers first served in a month come back in each later month.

    A customer is active in the local month of every pickup. Orders are reduced to one row
    per customer and month before any grouping by customer, so the counter account stays small.
    """
    pickups = (latest_stored_orders(orders, ["customer_id", "pickup_date"])
               .filter(F.col("customer_id").isNotNull() & F.col("pickup_date").isNotNull()))
    active = pickups.select("customer_id", F.trunc(local_date("pickup_date", zone), "month").alias("month")).distinct()
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    counts = cohorts.groupBy("cohort_month", later).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max("customers").over(Window.partitionBy("cohort_month"))  # all are active in the first month
    return (counts.withColumn("cohort_size", size)
            .withColumn("share", F.col("customers") / F.col("cohort_size")))
