"""Order metafields whose keys nobody declared: found in the data, then stored as columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cakeledger.functions.columns import gid_to_id, parse_instant
from cakeledger.operators.flatten import order_edges
from cakeledger.operators.latest import landed_order, latest_per_key
from cakeledger.sources.tables import column_names

#: Columns of a flattened order, which a metafield of the same name must not hide.
CORE_COLUMNS = ["page_id", "edge_index", "order_id", "order_name", "created_at", "processed_at", "updated_at",
                "financial_status", "customer_id", "total_price"]


@dataclass(frozen=True)
class KeyColumn:
    """A metafield key with the column that holds it, as a timestamp or as text."""

    key: str
    column: str
    is_time: bool


def newest_metafields(pages: DataFrame) -> DataFrame:
    """``(order_id, entries)``: the metafields of each order's newest landed version, in list order."""
    node = F.col("node")
    entries = F.transform("node.metafields.edges", lambda e: F.struct(
        e["node"]["key"].alias("key"), e["node"]["value"].alias("value"), e["node"]["type"].alias("type")))
    rows = order_edges(pages).select(
        "page_id", "edge_index", "landed_at", gid_to_id(node["id"]).alias("order_id"),
        parse_instant(node["updatedAt"]).alias("updated_at"), entries.alias("entries"))
    return latest_per_key(rows.filter(F.col("order_id").isNotNull()), ["order_id"],
                          [F.col("updated_at").desc_nulls_last(), *landed_order()]).select("order_id", "entries")


def discover_keys(orders: DataFrame) -> list[KeyColumn]:
    """The keys in ``orders(order_id, entries)``, in order. They become columns, so the list is as long as a schema.

    A key is a time if all its entries say so. NULL and empty keys, and those of core
    columns, are left out.
    """
    entry = F.col("entry")
    found = (orders.select(F.explode("entries").alias("entry"))
             .filter(entry["key"].isNotNull() & (entry["key"] != "") & ~entry["key"].isin(CORE_COLUMNS))
             .groupBy(entry["key"].alias("key"))
             .agg(F.bool_and(entry["type"].eqNullSafe(F.lit("date_time"))).alias("is_time")).collect())
    names = column_names([r["key"] for r in found], ["order_id"])
    return [KeyColumn(r["key"], names[r["key"]], r["is_time"]) for r in sorted(found)]


def widen(orders: DataFrame, keys: list[KeyColumn]) -> DataFrame:
    """One row per order with a column for each of ``keys``: the value of its last entry."""
    def value(key: KeyColumn):
        last = F.try_element_at(F.filter("entries", lambda e: e["key"] == key.key), F.lit(-1))["value"]
        return (parse_instant(last) if key.is_time else last).alias(key.column)

    return orders.select("order_id", *map(value, keys))


def column_fill(wide: DataFrame, keys: list[KeyColumn]) -> DataFrame:
    """``(key, data_type, filled, distinct_values)`` of every key column of ``wide``, in one pass."""
    def text(key: KeyColumn):
        column = F.col("`" + key.column.replace("`", "``") + "`")
        return F.struct(F.lit(key.key).alias("key"), (F.unix_micros(column) if key.is_time else column).cast("string").alias("text"))

    rows = wide.sparkSession.createDataFrame(
        [(k.key, "timestamp" if k.is_time else "string") for k in keys], "key string, data_type string")
    values = (wide.select(F.inline(F.array(*map(text, keys)))) if keys else rows.select("key", F.lit("").alias("text")))
    counts = (values.filter("text is not null").groupBy("key", "text").agg(F.count("*").alias("n"))
              .groupBy("key").agg(F.sum("n").alias("filled"), F.count("*").alias("distinct_values")))
    return rows.join(counts, "key", "left").fillna(0)
