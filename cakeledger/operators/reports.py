"""Fulfilment reports over the stored orders and the customer history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cakeledger.functions.columns import (business_date, instant, local_date, local_wall_time, utc_offset_minutes,
                                          zone_day_start)
from cakeledger.operators.flatten import order_edges, order_rows, other_metafields
from cakeledger.operators.latest import landed_order, latest_per_key, latest_stored_orders
from cakeledger.schemas import ORDER_METAFIELD_KEYS


def upcoming(orders: DataFrame, as_of) -> DataFrame:
    """Stored rows (duplicates kept) with a pickup strictly after ``as_of``."""
    return orders.filter(F.col("pickup_date") > instant(as_of))


def _with_first_name(orders: DataFrame, active_versions: DataFrame) -> DataFrame:
    # Inner equi-join on customer_id.  The shared counter account is a hot key on
    # the order side; adaptive execution splits its partition (skew join), and a
    # small active-version side is broadcast at run time by its measured size.
    names = active_versions.select("customer_id", "first_name")
    return orders.join(names, "customer_id", "inner")


def future_orders(orders: DataFrame, active_versions: DataFrame, as_of) -> DataFrame:
    """All upcoming orders, any status, with the current first name; pickup order."""
    return (_with_first_name(upcoming(orders, as_of), active_versions)
            .select("order_name", "first_name", "financial_status", "draft_type", "theme", "flavor",
                    "allergies", "pickup_date")
            .orderBy("pickup_date"))


def paid_upcoming_orders(orders: DataFrame, active_versions: DataFrame, as_of) -> DataFrame:
    """Paid upcoming orders with the current first name; pickup order."""
    paid = upcoming(orders, as_of).filter(F.col("financial_status") == "PAID")
    return (_with_first_name(paid, active_versions)
            .select("order_name", "first_name", "draft_type", "theme", "flavor", "allergies", "pickup_date")
            .orderBy("pickup_date"))


def week_end(as_of) -> Column:
    """The first Monday 00:00 UTC strictly after ``as_of``."""
    return F.date_trunc("week", instant(as_of)) + F.expr("INTERVAL 7 DAYS")


def this_week_orders(orders: DataFrame, as_of) -> DataFrame:
    return upcoming(orders, as_of).filter(F.col("pickup_date") < week_end(as_of))


def orphan_orders(orders: DataFrame, versions: DataFrame, as_of) -> DataFrame:
    """Upcoming orders dropped by the reports: no customer, unknown customer, none active."""
    per_customer = versions.groupBy("customer_id").agg(F.bool_or("is_active").alias("_any_active"))
    joined = upcoming(orders, as_of).join(per_customer, "customer_id", "left")
    reason = (F.when(F.col("customer_id").isNull(), "no_customer")
              .when(F.col("_any_active").isNull(), "unknown_customer")
              .when(~F.col("_any_active"), "no_active_version"))
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("order_id", "order_name", "customer_id", "pickup_date", "financial_status", "reason"))


def local_pickup_schedule(orders: DataFrame, as_of, zone: str) -> DataFrame:
    """Upcoming pickups in the business zone's wall time."""
    wall = local_wall_time("pickup_date", zone)
    return upcoming(orders, as_of).select(
        "order_id", "order_name", "pickup_date",
        F.date_format(wall, "yyyy-MM-dd HH:mm:ss").alias("local_pickup"),
        F.to_date(wall).alias("local_day"),
        F.hour(wall).alias("local_hour"),
        utc_offset_minutes("pickup_date", zone).alias("utc_offset_minutes"))


def todays_pickups(orders: DataFrame, now, zone: str) -> DataFrame:
    """Orders picked up on the business day that ``zone`` has at ``now``, each once, in pickup order.

    The day's bounds are instants, so the filter on the pickup time reaches the files.
    """
    day = business_date(now, zone)
    today = orders.filter((F.col("pickup_date") >= zone_day_start(day, zone))
                          & (F.col("pickup_date") < zone_day_start(F.date_add(day, 1), zone)))
    newest = latest_stored_orders(orders.join(today.select("order_id").distinct(), "order_id", "left_semi"))
    return (newest.filter(local_date("pickup_date", zone) == day)
            .select("order_id", "order_name", "customer_id", "financial_status", "draft_type", "theme", "flavor", "allergies",
                    "pickup_date", F.date_format(local_wall_time("pickup_date", zone), "HH:mm").alias("local_time"))
            .orderBy("pickup_date", "order_id"))


def baking_instructions(orders: DataFrame, pages: DataFrame, as_of) -> DataFrame:
    """Metafields of upcoming orders that the orders table has no column for; pickup order.

    They come from each order's newest landed version; name and pickup come from the row
    that merging this version into the stored orders leaves.
    """
    others = other_metafields([*ORDER_METAFIELD_KEYS, "order_name"])
    edges = order_edges(pages).withColumn("others", others)
    landed = (order_rows(edges, keep=("others",)).filter(F.col("order_id").isNotNull())
              .select("order_id", "order_name", "pickup_date", "updated_at", "others", "landed_at", "page_id", "edge_index"))
    newest = latest_per_key(landed, ["order_id"], [F.col("updated_at").desc_nulls_last(), *landed_order()])
    stored = latest_stored_orders(orders, ["order_name", "pickup_date"]).select(
        "order_id", F.struct("updated_at", "order_name", "pickup_date").alias("stored"))
    landed_wins = F.col("stored").isNull() | (F.col("updated_at") >= F.col("stored.updated_at"))
    merged = newest.join(stored, "order_id", "left").select(
        "order_id", "others",
        F.when(landed_wins, F.struct("order_name", "pickup_date"))
         .otherwise(F.struct("stored.order_name", "stored.pickup_date")).alias("row"))
    entries = (merged.filter(F.col("row.pickup_date") > instant(as_of))
               .select("order_id", "row.order_name", "row.pickup_date", F.posexplode("others").alias("position", "entry")))
    last = F.max_by("entry.value", "position").alias("value")
    return (entries.groupBy("order_id", "order_name", "pickup_date", F.col("entry.key").alias("instruction")).agg(last)
            .orderBy("pickup_date"))


def report_json(report: DataFrame) -> DataFrame:
    """Each report row as one JSON object, NULL fields left out, times as UTC text."""
    fields = []
    for f in report.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss'Z'")
        fields.append(c.alias(f.name))
    return report.select("pickup_date", F.to_json(F.struct(*fields)).alias("doc"))
