"""Apply landed customer pages to the type-2 history as a stream, page by page.

Each page is applied alone, in landing order.  A change is ignored unless it is
newer than the customer's latest ``updated_at`` in the table at that point, and that
point depends on which earlier changes were written, so the pages of a micro-batch
are folded per customer in order, inside Spark's own expressions. An array holds one
customer's changes from one micro-batch, never a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from cakeledger.operators.history import customer_state, open_end
from cakeledger.operators.latest import latest_customer_changes
from cakeledger.operators.merge import BROADCAST_ROWS
from cakeledger.schemas import CUSTOMER_VERSION_COLUMNS, CUSTOMER_VERSIONS, TRACKED_CUSTOMER_COLUMNS
from cakeledger.sources.pages import rejected_pages
from cakeledger.sources.tables import write_table
from cakeledger.streaming import versions
from cakeledger.streaming.orders import read_landed_pages

#: A change that opened a version, with its place among the customer's changes of one batch.
WRITTEN = StructType([CUSTOMER_VERSIONS["customer_id"], StructField("seq", IntegerType()), StructField("effective_date", DateType()),
                      *[CUSTOMER_VERSIONS[c] for c in TRACKED_CUSTOMER_COLUMNS], CUSTOMER_VERSIONS["updated_at"]])


def written_changes(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Changes, of those ``landed``, that open versions when each page is applied alone, in order.

    A customer's changes of the batch are sorted into one array and folded from the stored
    state on: a change that is newer than the last one written, and differs from the open
    version in a tracked attribute, is written and becomes the state.
    """
    change = F.struct("landed_at", "page_id", "effective_date", "updated_at", F.struct(*TRACKED_CUSTOMER_COLUMNS).alias("attributes"))
    changes = (landed.groupBy("customer_id")
               .agg(F.array_sort(F.collect_list(change)).alias("changes")))
    active = F.struct(*[F.col(f"_a_{c}").alias(c) for c in TRACKED_CUSTOMER_COLUMNS])
    before = F.struct(F.col("_max_updated_at").alias("latest"), F.when(F.col("_has_active"), active).alias("open"),
                      F.slice("changes", 1, 0).alias("written"))

    def apply(state, change):
        newer = state["latest"].isNull() | (change["updated_at"] > state["latest"])
        written = F.struct(change["updated_at"].alias("latest"), change["attributes"].alias("open"),
                           F.array_append(state["written"], change).alias("written"))
        return F.when(newer & ~state["open"].eqNullSafe(change["attributes"]), written).otherwise(state)

    return (changes.join(customer_state(stored), "customer_id", "left")
            .select("customer_id", F.posexplode(F.aggregate("changes", before, apply)["written"]).alias("seq", "change"))
            .select("customer_id", "seq", "change.effective_date", "change.attributes.*", "change.updated_at"))


def apply_written(stored: DataFrame, written: DataFrame) -> DataFrame:
    """The history after opening ``written`` versions and closing what they replace."""
    w = Window.partitionBy("customer_id").orderBy("seq")
    nxt = F.lead("effective_date").over(w)
    opened = written.select(
        "customer_id", *TRACKED_CUSTOMER_COLUMNS, "updated_at",
        F.col("effective_date").alias("effective_start_date"),
        F.coalesce(nxt, open_end()).alias("effective_end_date"), nxt.isNull().alias("is_active"))
    closing = written.groupBy("customer_id").agg(F.min_by("effective_date", "seq").alias("_close"))
    hit = F.col("is_active") & F.col("_close").isNotNull()
    closed = stored.join(closing, "customer_id", "left").select(
        *[(F.when(hit, F.col("_close")).otherwise(F.col(c)) if c == "effective_end_date"
           else F.when(hit, F.lit(False)).otherwise(F.col(c)) if c == "is_active" else F.col(c)).alias(c)
          for c in CUSTOMER_VERSION_COLUMNS])
    return closed.unionByName(opened.select(*CUSTOMER_VERSION_COLUMNS))


def apply_customer_batch(spark: SparkSession, pages: DataFrame, batch_id: int, initial: DataFrame,
                         state_root: str) -> None:
    if versions.is_committed(spark, state_root, batch_id):
        return
    rejected_pages(pages, "customers").write.parquet(versions.unique_path(f"{state_root}/rejected", batch_id))
    landed = latest_customer_changes(pages, per_page=True).select(
        "landed_at", "page_id", "effective_date", "customer_id", *TRACKED_CUSTOMER_COLUMNS, "updated_at")
    landed = write_table(landed, versions.unique_path(f"{state_root}/changes", batch_id))
    # Only the batch's own customers are looked up; a small batch's ids go to where the history lies.
    ids = landed.select("customer_id").distinct()
    if landed.count() <= BROADCAST_ROWS:
        ids = F.broadcast(ids)
    before = apply_written(initial.join(ids, "customer_id", "left_semi"),
                           _written(spark, state_root).join(ids, "customer_id", "left_semi"))
    versions.add_rows(written_changes(before, landed), state_root, batch_id)


def _written(spark: SparkSession, state_root: str) -> DataFrame:
    """Changes written by all committed batches; ``seq`` orders a customer's changes."""
    rows = versions.added_rows(spark, state_root, WRITTEN)
    return rows.withColumn("seq", F.struct("batch_id", "seq")).drop("batch_id")


def stream_customer_history(spark: SparkSession, landing_dir: str, initial: DataFrame, state_root: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the customer-history stream; returns the running query."""
    stream = read_landed_pages(spark, landing_dir, max_files_per_trigger)

    def each_batch(df: DataFrame, batch_id: int) -> None:
        apply_customer_batch(spark, df, batch_id, initial, state_root)

    writer = (stream.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", f"{state_root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def history_table(spark: SparkSession, state_root: str, initial: DataFrame) -> DataFrame:
    return apply_written(initial, _written(spark, state_root))
