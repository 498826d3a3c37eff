"""Customer requests: a deposit order plus a remaining-balance order.

The shop has no request id; a request is the set of orders sharing
``(customer_id, pickup_date)``, with rows missing either part left out.  All
queries here start from the latest stored version of each upcoming order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cakeledger.functions.columns import instant, local_date, local_iso, normal_text, week_start

REQUEST_KEY = ["customer_id", "pickup_date"]
PAID = "PAID"
# Hours after a request's deposit order by which each later step is due.
REMAINING_ORDER_HOURS = 24
DEPOSIT_PAYMENT_HOURS = 72
REMAINING_PAYMENT_HOURS = 120


def draft_kind() -> Column:
    """``draft_type`` in lower case without white space around it."""
    return normal_text("draft_type")


def is_paid(c: str = "financial_status") -> Column:
    return F.coalesce(F.col(c) == F.lit(PAID), F.lit(False))


def latest_orders_where(orders: DataFrame, predicate: Column) -> DataFrame:
    """Latest stored version of each order, for the orders whose latest version matches.

    Equal to filtering the full per-order reduction by ``predicate``, but cheaper
    on a large table: only ``(order_id, updated_at)`` of every row is shuffled (a
    hash aggregate with map-side combining); full rows move only for the candidates
    that pass ``predicate``, which is pushed into the scan.
    """
    newest = orders.groupBy("order_id").agg(F.max("updated_at").alias("_newest"))
    candidates = orders.filter(predicate & F.col("order_id").isNotNull())
    matched = candidates.join(newest, "order_id").filter(F.col("updated_at") == F.col("_newest")).drop("_newest")
    # Exact copies of the newest row survive the join; keep one per order.
    w = Window.partitionBy("order_id").orderBy(F.xxhash64(*[F.col(c) for c in orders.columns]))
    return matched.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def upcoming_latest_orders(orders: DataFrame, as_of, extra: Column | None = None) -> DataFrame:
    """Latest versions of orders whose pickup is strictly after ``as_of`` (and ``extra``)."""
    pred = F.col("pickup_date") > instant(as_of)
    if extra is not None:
        pred = pred & extra
    return latest_orders_where(orders, pred)


def rollup(latest_orders: DataFrame) -> DataFrame:
    """One row per request: counts, readiness, details of the smallest order id, total."""
    keyed = latest_orders.filter(F.col("customer_id").isNotNull() & F.col("pickup_date").isNotNull())
    details = F.struct("theme", "flavor", "allergies", F.col("order_name").alias("first_order_name"))
    return (keyed.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(is_paid()).alias("paid_count"),
        F.min_by(details, "order_id").alias("_d"),
        F.sum("total_price").cast("decimal(30,4)").alias("total_price"),
        F.collect_set("financial_status").alias("_statuses"),
        F.count_if(draft_kind() == "deposit").alias("deposits"),
        F.count_if(draft_kind() == "remaining").alias("remainings"),
        F.count_if((draft_kind() == "deposit") & is_paid()).alias("paid_deposits"),
        F.count_if((draft_kind() == "remaining") & ~is_paid()).alias("unpaid_remainings"),
        F.sum(F.when((draft_kind() == "remaining") & ~is_paid(), F.col("total_price")))
         .cast("decimal(30,4)").alias("balance_due"),
        F.min(F.when(draft_kind() == "deposit", F.col("created_at"))).alias("deposit_created_at"),
    ).select(*REQUEST_KEY, "order_count", "paid_count", (F.col("paid_count") > 0).alias("ready"),
             "_d.theme", "_d.flavor", "_d.allergies", "_d.first_order_name", "total_price",
             F.array_sort("_statuses").alias("statuses"), "deposits", "remainings", "paid_deposits",
             "unpaid_remainings", "balance_due", "deposit_created_at"))


def upcoming_requests(orders: DataFrame, as_of, before=None) -> DataFrame:
    """Requests with pickup after ``as_of`` (and before ``before``), rolled up."""
    extra = F.col("pickup_date") < instant(before) if before is not None else None
    return rollup(upcoming_latest_orders(orders, as_of, extra))


def request_rollup(orders: DataFrame, as_of) -> DataFrame:
    return upcoming_requests(orders, as_of).select(
        *REQUEST_KEY, "order_count", "paid_count", "ready", "theme", "flavor", "allergies",
        "first_order_name", "total_price")


def pair_audit(orders: DataFrame, as_of) -> DataFrame:
    """Label each upcoming request by its deposit and remaining orders."""
    status = (F.when(F.col("deposits") == 0, "missing_deposit")
              .when(F.col("remainings") == 0, "missing_remaining")
              .when((F.col("deposits") > 1) | (F.col("remainings") > 1), "duplicate")
              .otherwise("complete"))
    return upcoming_requests(orders, as_of).select(*REQUEST_KEY, "deposits", "remainings", status.alias("status"))


def moved_partners(orders: DataFrame, as_of) -> DataFrame:
    """Lone deposits and lone remaining orders of one customer and one cake, with their pickup times.

    A request that lacks one of its two orders may have it under another pickup time. Such
    halves are partners if theme, flavor and allergies agree but for case and outer white
    space; an absent detail agrees only with an absent one.
    """
    halves = upcoming_requests(orders, as_of).filter((F.col("deposits") > 0) != (F.col("remainings") > 0))
    cake = ["theme", "flavor", "allergies"]

    def side(kind: str, count: str) -> DataFrame:
        return halves.filter(F.col(count) > 0).select(
            "customer_id", F.col("pickup_date").alias(f"{kind}_pickup"), F.col("first_order_name").alias(f"{kind}_order"),
            *[normal_text(c).alias(c) for c in cake])

    deposit, remaining = side("deposit", "deposits").alias("d"), side("remaining", "remainings").alias("r")
    same = F.col("d.customer_id") == F.col("r.customer_id")
    for c in cake:
        same = same & F.col(f"d.{c}").eqNullSafe(F.col(f"r.{c}"))
    return deposit.join(remaining, same).select("d.customer_id", "deposit_pickup", "remaining_pickup", "deposit_order",
                                                "remaining_order")


def request_milestones(orders: DataFrame, as_of, zone: str) -> DataFrame:
    """Planned steps of each upcoming request with a deposit order, and those overdue at ``as_of``.

    Steps are counted from the earliest deposit order and shown as wall time in ``zone``
    with its offset. A step is overdue when its time has passed and what it asks for is absent.
    """
    def due(hours: int) -> Column:
        return F.col("deposit_created_at") + F.make_dt_interval(hours=F.lit(hours))

    def local(when: Column) -> Column:
        return local_iso(when, zone, offset_separator="")

    def overdue(hours: int, absent: Column, step: str) -> Column:
        return F.when((due(hours) < instant(as_of)) & absent, F.lit(step))

    return upcoming_requests(orders, as_of).filter("deposits > 0").select(
        *REQUEST_KEY,
        local(F.col("deposit_created_at")).alias("deposit_created"),
        local(due(REMAINING_ORDER_HOURS)).alias("remaining_due"),
        local(due(DEPOSIT_PAYMENT_HOURS)).alias("deposit_payment_due"),
        local(due(REMAINING_PAYMENT_HOURS)).alias("remaining_payment_due"),
        local(F.col("pickup_date")).alias("pickup"),
        F.array_compact(F.array(
            overdue(REMAINING_ORDER_HOURS, F.col("remainings") == 0, "remaining_order"),
            overdue(DEPOSIT_PAYMENT_HOURS, F.col("paid_deposits") == 0, "deposit_payment"),
            overdue(REMAINING_PAYMENT_HOURS, F.col("remainings") == F.col("unpaid_remainings"), "remaining_payment"),
        )).alias("overdue"))


def missing_payment_requests(orders: DataFrame, active_versions: DataFrame, as_of) -> DataFrame:
    """Upcoming requests with no paid order, with the customer's contact details."""
    unpaid = upcoming_requests(orders, as_of).filter(F.col("paid_count") == 0)
    contacts = active_versions.select("customer_id", "first_name", "email", "phone")
    return (unpaid.join(contacts, "customer_id", "left")
            .select("customer_id", "pickup_date", "order_count", "statuses", "first_name", "email", "phone")
            .orderBy("pickup_date", "customer_id"))


def workload(requests: DataFrame, period: Column, name: str) -> DataFrame:
    """Requests, ready requests and orders per pickup period."""
    return (requests.groupBy(period.alias(name)).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("ready").alias("ready_requests"),
        F.sum("order_count").cast("bigint").alias("orders")))


def workload_by_day(orders: DataFrame, as_of, zone: str) -> DataFrame:
    return workload(upcoming_requests(orders, as_of), local_date("pickup_date", zone), "pickup_day")


def workload_by_week(orders: DataFrame, as_of, zone: str) -> DataFrame:
    return workload(upcoming_requests(orders, as_of), week_start(local_date("pickup_date", zone)), "week_start")


def upcoming_mix_by_week(orders: DataFrame, as_of, zone: str) -> DataFrame:
    """Upcoming requests per pickup week by normalised flavor and theme."""
    reqs = upcoming_requests(orders, as_of)
    return (reqs.groupBy(week_start(local_date("pickup_date", zone)).alias("week_start"),
                         F.lower(F.trim("flavor")).alias("flavor"), F.lower(F.trim("theme")).alias("theme"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if("ready").alias("ready_requests")))


def weekly_queue(orders: DataFrame, active_versions: DataFrame, as_of) -> DataFrame:
    """This week's ready requests with the customer's first name, in pickup order.

    The week ends at the first Monday 00:00 UTC strictly after ``as_of``.
    """
    start = instant(as_of)
    week_end = F.date_trunc("week", start) + F.expr("INTERVAL 7 DAYS")
    reqs = rollup(latest_orders_where(orders, (F.col("pickup_date") > start) & (F.col("pickup_date") < week_end)))
    ready = reqs.filter("ready")
    names = active_versions.select("customer_id", "first_name")
    return (ready.join(names, "customer_id", "inner")
            .select("customer_id", "first_name", "pickup_date", "order_count", "paid_count",
                    "theme", "flavor", "allergies")
            .orderBy("pickup_date", "customer_id"))


def balance_due_requests(orders: DataFrame, active_versions: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Upcoming requests whose deposit is paid but whose balance order is not.

    Pickups within ``days`` after ``as_of``; the balance is the unpaid remaining
    orders' total.  Contact details come from the active version (NULL if none).
    """
    start = instant(as_of)
    end = start + F.make_dt_interval(F.lit(days))
    reqs = rollup(latest_orders_where(orders, (F.col("pickup_date") > start) & (F.col("pickup_date") <= end)))
    due = reqs.filter((F.col("paid_deposits") > 0) & (F.col("unpaid_remainings") > 0))
    contacts = active_versions.select("customer_id", "first_name", "email", "phone")
    return (due.join(contacts, "customer_id", "left")
            .select("customer_id", "pickup_date", "first_order_name", "balance_due", "first_name", "email", "phone")
            .orderBy("pickup_date", "customer_id"))
