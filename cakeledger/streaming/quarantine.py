"""Route invalid landed order pages to a quarantine table as they land.

A plain streaming query: parse, keep rejected pages, append to a Parquet sink.
The file sink commits each batch through its metadata log, so a replayed batch is
written once and readers see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cakeledger.sources.pages import rejected_pages
from cakeledger.streaming.orders import read_landed_pages


def stream_page_quarantine(spark: SparkSession, landing_dir: str, state_root: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    rejected = rejected_pages(read_landed_pages(spark, landing_dir, max_files_per_trigger), "orders")
    writer = (rejected.drop("entity").writeStream.format("parquet")
              .option("path", f"{state_root}/quarantine")
              .option("checkpointLocation", f"{state_root}/checkpoint")
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def quarantine_table(spark: SparkSession, state_root: str) -> DataFrame:
    return (spark.read.parquet(f"{state_root}/quarantine")
            .select("page_id", "window_start", "http_status", "reason", "message")
            .dropDuplicates(["page_id"]))
