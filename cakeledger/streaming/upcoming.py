"""Per-day counts of upcoming orders, kept current from the stream of landed pages.

The state is a log of order versions under the stream's state folder: each micro-batch adds
the newest version of every order that it holds, and the counts take each order's newest entry.
So a batch costs what its own pages cost, however many orders came before. An entry read twice
changes nothing, and a late page counts by its version, not by when it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cakeledger.functions.columns import instant, local_date
from cakeledger.operators.flatten import order_edges, order_rows
from cakeledger.streaming import versions
from cakeledger.streaming.orders import read_landed_pages

VERSION = "struct<updated_at: timestamp, landed_at: timestamp, page_id: long, edge_index: int, pickup_day: date, paid: boolean>"


def order_versions(pages: DataFrame, as_of, zone: str) -> DataFrame:
    """``(order_id, version)`` of every landed edge, with its pickup day if that is after ``as_of``."""
    day = F.when(F.col("pickup_date") > instant(as_of), local_date("pickup_date", zone))
    paid = F.coalesce(F.col("financial_status") == "PAID", F.lit(False))
    version = F.struct("updated_at", "landed_at", "page_id", "edge_index", day.alias("pickup_day"), paid.alias("paid"))
    return order_rows(order_edges(pages)).filter(F.col("order_id").isNotNull()).select("order_id", version.alias("version"))


def newest(rows: DataFrame) -> DataFrame:
    """Each order's newest landed version."""
    return rows.groupBy("order_id").agg(F.max("version").alias("version"))


def add_versions(rows: DataFrame, batch_id: int, state_root: str) -> None:
    """Add the newest versions of one micro-batch to the log; a committed batch is not added again."""
    if not versions.is_committed(rows.sparkSession, state_root, batch_id):
        versions.add_rows(newest(rows), state_root, batch_id)


def stream_upcoming_counts(spark: SparkSession, landing_dir: str, state_root: str, as_of, zone: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream; returns the running query. Its progress and state live under ``state_root`` (shared storage)."""
    pages = read_landed_pages(spark, landing_dir, max_files_per_trigger)

    def each_batch(df: DataFrame, batch_id: int) -> None:
        add_versions(df, batch_id, state_root)

    writer = (order_versions(pages, as_of, zone).writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", f"{state_root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def counts_table(spark: SparkSession, state_root: str) -> DataFrame:
    """Orders and paid orders per pickup day, after the last committed micro-batch."""
    log = versions.added_rows(spark, state_root, StructType.fromDDL(f"order_id long, version {VERSION}"))
    latest = newest(log).select("version.*")
    return (latest.filter("pickup_day is not null").groupBy("pickup_day")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if("paid").alias("paid_orders")))


def batch_counts(latest_versions: DataFrame, as_of, zone: str) -> DataFrame:
    """The same counts computed in batch from the newest landed version of each order."""
    upcoming = latest_versions.filter(F.col("pickup_date") > instant(as_of))
    return (upcoming.groupBy(local_date("pickup_date", zone).alias("pickup_day"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.coalesce(F.col("financial_status") == "PAID", F.lit(False))).alias("paid_orders")))
