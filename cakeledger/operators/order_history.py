"""Every known version of each order, with the time during which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cakeledger.functions.columns import differs
from cakeledger.schemas import LANDING_KEYS, ORDER_COLUMNS

# What a customer or the bakery would notice; a change of any opens a new version.
TRACKED_ORDER_COLUMNS = ["financial_status", "customer_id", "total_price", "draft_type", "theme", "flavor",
                         "allergies", "pickup_date"]


def order_states(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """``(order_id, updated_at, state)``: what each order looked like after each of its updates.

    ``landed`` rows carry their landing keys and win over stored ones of the same update;
    among landed rows the one that landed last wins, among stored rows the smallest. Rows
    without an order or an update time are left out. Copies are reduced before they are
    shuffled, so an order that landed very often costs no more than its updates.
    """
    state = F.struct(*TRACKED_ORDER_COLUMNS)
    rows = (landed.select(*ORDER_COLUMNS, F.struct(*LANDING_KEYS).alias("landing"))
            .unionByName(stored.select(*ORDER_COLUMNS), allowMissingColumns=True)
            .filter(F.col("order_id").isNotNull() & F.col("updated_at").isNotNull()))
    smallest = F.min(F.when(F.col("landing").isNull(), F.struct(*ORDER_COLUMNS)))
    return (rows.groupBy("order_id", "updated_at")
            .agg(F.max_by(state, "landing").alias("landed"), smallest.alias("stored"))
            .select("order_id", "updated_at", F.coalesce(
                "landed", F.when(F.col("stored").isNotNull(), F.struct(*[F.col(f"stored.{c}").alias(c)
                                                                         for c in TRACKED_ORDER_COLUMNS]))).alias("state")))


def order_history(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per order version: its values, when it began, when the next one replaced it.

    An update that changes none of the tracked values opens no version.
    """
    updates = Window.partitionBy("order_id").orderBy("updated_at")
    versions = (order_states(stored, landed)
                .withColumn("opens", (F.row_number().over(updates) == 1)
                            | differs(F.col("state"), F.lag("state").over(updates)))
                .filter("opens").withColumn("valid_to", F.lead("updated_at").over(updates)))
    return versions.select("order_id", "state.*", F.col("updated_at").alias("valid_from"), "valid_to",
                           F.col("valid_to").isNull().alias("is_current"))
