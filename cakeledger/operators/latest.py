"""Reduce rows to the newest version per key.

Both merges assume one source row per key; these reductions make that true.  They
use ``row_number`` over a window partitioned by the key: one shuffle on the key and
a sort within each partition.  Keys are order or (customer, day) ids, which are never
hot, so no task holds more than a handful of rows per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cakeledger.operators.flatten import flatten_customers, order_edges, order_rows
from cakeledger.schemas import ORDER_COLUMNS

# Tie-breakers for landed versions: later landing, then larger page id and edge index.
def landed_order() -> list[Column]:
    return [F.col("landed_at").desc_nulls_last(), F.col("page_id").desc_nulls_last(),
            F.col("edge_index").desc_nulls_last()]


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column], count_as: str | None = None) -> DataFrame:
    """Keep the first row per ``keys`` under ``order``; optionally count rows per key."""
    w = Window.partitionBy(*keys)
    ranked = df.withColumn("_rank", F.row_number().over(w.orderBy(*order)))
    if count_as:
        ranked = ranked.withColumn(count_as, F.count(F.lit(1)).over(w))
    return ranked.filter("_rank = 1").drop("_rank")


def _row_tiebreak(df: DataFrame) -> Column:
    """A deterministic last resort between rows that tie on every ordering column."""
    return F.xxhash64(*[F.col(c) for c in df.columns]).desc()


def latest_stored_orders(orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Stored orders reduced to one row per order_id: the latest ``updated_at``.

    ``columns`` names the columns the caller needs; only those (with the key and
    ``updated_at``) are read and shuffled, so long text columns stay in the files.
    Rows tied on ``updated_at`` are exact copies in the stored table; the hash of the
    kept columns only makes the pick repeatable.

    Rows are brought together by order first and ranked there. Ranking alone would make the
    hash before the shuffle, and hashes don't compress: they took up to a third of it. It would
    also drop older versions before the shuffle, but a table keyed by order holds hardly any.
    """
    if columns is not None:
        keep = ["order_id", "updated_at", *[c for c in columns if c not in ("order_id", "updated_at")]]
        orders = orders.select(*keep)
    return latest_per_key(orders.repartition("order_id"), ["order_id"],
                          [F.col("updated_at").desc_nulls_last(), _row_tiebreak(orders)])


def landed_order_rows(pages: DataFrame) -> DataFrame:
    """Every landed order edge of valid pages as a typed order row with page keys."""
    return order_rows(order_edges(pages))


def latest_order_versions(pages: DataFrame, with_versions: bool = True) -> DataFrame:
    """The newest landed version of each order.

    Latest ``updated_at`` wins (NULL is oldest); ties go to the later landing, then
    the larger page id, then the larger edge index.  ``versions`` counts the edges
    seen for the order, repeats included.
    """
    rows = landed_order_rows(pages).filter(F.col("order_id").isNotNull())
    latest = latest_per_key(rows, ["order_id"], [F.col("updated_at").desc_nulls_last(), *landed_order()],
                            count_as="versions" if with_versions else None)
    cols = ORDER_COLUMNS + (["versions"] if with_versions else [])
    return latest.select(*cols)


def latest_order_versions_with_landing(rows: DataFrame) -> DataFrame:
    """Reduce typed landed rows (with page keys) to the newest per order, keeping landing keys."""
    rows = rows.filter(F.col("order_id").isNotNull())
    return latest_per_key(rows, ["order_id"], [F.col("updated_at").desc_nulls_last(), *landed_order()])


def customer_changes(pages: DataFrame) -> DataFrame:
    """Landed customer edges with an id and an update time, plus their effective date.

    A change takes effect on the day after its UTC ``updatedAt`` date.
    """
    return (flatten_customers(pages)
            .filter(F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull())
            .withColumn("effective_date", F.date_add(F.to_date("updated_at"), 1)))


def latest_customer_changes(pages: DataFrame, per_page: bool = False) -> DataFrame:
    """One change per customer and effective date (per page too with ``per_page``)."""
    keys = ["customer_id", "effective_date"] + (["page_id"] if per_page else [])
    return latest_per_key(customer_changes(pages), keys,
                          [F.col("updated_at").desc_nulls_last(), *landed_order()])
