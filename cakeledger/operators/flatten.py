"""Flatten landed pages into typed rows.

One row per edge comes from ``posexplode`` of the parsed page; fields are read with
nested ``select``s and cast with the column functions.  Metafields are pivoted with
``filter`` + ``try_element_at(..., -1)`` per declared key, which keeps the last
duplicate and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cakeledger.functions.columns import gid_to_id, parse_instant, parse_money, parse_whole_number
from cakeledger.schemas import ORDER_COLUMNS, ORDER_METAFIELD_KEYS
from cakeledger.sources.pages import valid_pages

SOURCE_ORDER_METAFIELD_LIMIT = 10


def order_edges(pages: DataFrame) -> DataFrame:
    """Valid order pages exploded to one row per edge: page metadata plus ``node``."""
    return (valid_pages(pages, "orders")
            .select("page_id", "landed_at", "window_start",
                    F.posexplode("doc.data.orders.edges").alias("edge_index", "edge"))
            .select("page_id", F.col("edge_index").cast("int").alias("edge_index"),
                    "landed_at", "window_start", F.col("edge.node").alias("node")))


def customer_edges(pages: DataFrame) -> DataFrame:
    """Valid customer pages exploded to one row per edge."""
    return (valid_pages(pages, "customers")
            .select("page_id", "landed_at", "window_start",
                    F.posexplode("doc.data.customers.edges").alias("edge_index", "edge"))
            .select("page_id", F.col("edge_index").cast("int").alias("edge_index"),
                    "landed_at", "window_start", F.col("edge.node").alias("node")))


def _metafields(node: str = "node"):
    return F.col(f"{node}.metafields.edges")


def metafield_value(key: str, node: str = "node"):
    """Value of the last metafield entry whose key equals ``key`` exactly (any namespace)."""
    matches = F.filter(_metafields(node), lambda e: e["node"]["key"] == F.lit(key))
    return F.try_element_at(matches, F.lit(-1)).getField("node").getField("value")


def core_order_columns(node: str = "node") -> list:
    """Typed core order fields of an edge node, in stored-table order."""
    n = F.col(node)
    return [
        gid_to_id(n.getField("id")).alias("order_id"),
        n.getField("name").alias("order_name"),
        parse_instant(n.getField("createdAt")).alias("created_at"),
        parse_instant(n.getField("processedAt")).alias("processed_at"),
        parse_instant(n.getField("updatedAt")).alias("updated_at"),
        n.getField("displayFinancialStatus").alias("financial_status"),
        gid_to_id(n.getField("customer").getField("id")).alias("customer_id"),
        parse_money(n.getField("totalPriceSet").getField("shopMoney").getField("amount")).alias("total_price"),
    ]


def flatten_orders(pages: DataFrame) -> DataFrame:
    """One typed row per order edge of valid pages, with the core order fields."""
    return order_edges(pages).select("page_id", "edge_index", *core_order_columns())


def pivot_metafields(pages: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One column per metafield key for each order edge; values stay text."""
    keys = keys or ORDER_METAFIELD_KEYS
    return order_edges(pages).select(
        "page_id", "edge_index", gid_to_id(F.col("node.id")).alias("order_id"),
        *[metafield_value(k).alias(k) for k in keys])


def order_rows(edges: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Order edges as stored-table rows (plus page keys), metafields pivoted and cast.

    A metafield never replaces a core column: only the declared keys are read.
    ``keep`` names extra input columns to carry through.
    """
    typed = edges.select(
        "page_id", "edge_index", "landed_at", "window_start", *keep, *core_order_columns(),
        *[metafield_value(k).alias(k) for k in ORDER_METAFIELD_KEYS[:-1]],
        parse_instant(metafield_value("pickup_date")).alias("pickup_date"),
    )
    return typed.select("page_id", "edge_index", "landed_at", "window_start", *keep, *ORDER_COLUMNS)


def order_texts(node: str = "node") -> dict[str, Column]:
    """Each stored order column's source text in an edge node."""
    n = F.col(node)
    return {
        "order_id": n["id"], "order_name": n["name"], "created_at": n["createdAt"], "processed_at": n["processedAt"],
        "updated_at": n["updatedAt"], "financial_status": n["displayFinancialStatus"], "customer_id": n["customer"]["id"],
        "total_price": n["totalPriceSet"]["shopMoney"]["amount"],
        **{key: metafield_value(key, node) for key in ORDER_METAFIELD_KEYS},
    }


def customer_texts(node: str = "node") -> dict[str, Column]:
    """Each customer column's source text in an edge node."""
    n = F.col(node)
    return {"customer_id": n["id"], "first_name": n["firstName"], "last_name": n["lastName"], "email": n["email"],
            "phone": n["phone"], "number_of_orders": n["numberOfOrders"], "updated_at": n["updatedAt"]}


def flatten_customers(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per customer edge of valid pages; ``keep`` may name ``node``."""
    n = F.col("node")
    return customer_edges(pages).select(
        "page_id", "edge_index", "landed_at", *keep,
        gid_to_id(n.getField("id")).alias("customer_id"),
        n.getField("firstName").alias("first_name"),
        n.getField("lastName").alias("last_name"),
        n.getField("email").alias("email"),
        n.getField("phone").alias("phone"),
        parse_whole_number(n.getField("numberOfOrders")).alias("number_of_orders"),
        parse_instant(n.getField("updatedAt")).alias("updated_at"),
    )


def list_metafields(pages: DataFrame, order_ids: DataFrame | None = None) -> DataFrame:
    """Every metafield of every order edge in long form, in list order.

    ``order_ids`` (a one-column DataFrame of ``order_id``) restricts the listing
    with a semi-join, so the id set may be as large as the table.
    """
    edges = order_edges(pages).withColumn("order_id", gid_to_id(F.col("node.id")))
    if order_ids is not None:
        edges = edges.join(order_ids.select("order_id").distinct(), "order_id", "left_semi")
    exploded = edges.select("page_id", "edge_index", "order_id",
                            F.posexplode(_metafields()).alias("position", "mf"))
    m = F.col("mf.node")
    return exploded.select(
        "page_id", "edge_index", "order_id", F.col("position").cast("int").alias("position"),
        gid_to_id(m.getField("id")).alias("metafield_id"),
        m.getField("namespace").alias("namespace"), m.getField("key").alias("key"),
        m.getField("value").alias("value"), m.getField("type").alias("type"))


def other_metafields(known: list[str], node: str = "node"):
    """Key and value of every metafield whose key is not NULL and not ``known``, in list order."""
    others = F.filter(_metafields(node), lambda e: ~e["node"]["key"].isin(known))
    return F.transform(others, lambda e: F.struct(e["node"]["key"].alias("key"), e["node"]["value"].alias("value")))


def limit_metafields(pages: DataFrame, n: int = SOURCE_ORDER_METAFIELD_LIMIT) -> DataFrame:
    """Keep the first ``n`` metafields of each edge, as the source request does."""
    mf = F.coalesce(_metafields(), F.array())
    total = F.size(mf)
    return order_edges(pages).select(
        "page_id", "edge_index", gid_to_id(F.col("node.id")).alias("order_id"),
        total.cast("int").alias("total"),
        F.least(total, F.lit(n)).cast("int").alias("kept"),
        F.transform(F.slice(mf, 1, n), lambda e: e["node"]["key"]).alias("kept_keys"),
    )


def unparseable_order_values(pages: DataFrame) -> DataFrame:
    """Order field values of valid pages that are present but do not cast."""
    n = F.col("node")
    checks = [
        ("id", n.getField("id"), gid_to_id),
        ("customer.id", n.getField("customer").getField("id"), gid_to_id),
        ("createdAt", n.getField("createdAt"), parse_instant),
        ("processedAt", n.getField("processedAt"), parse_instant),
        ("updatedAt", n.getField("updatedAt"), parse_instant),
        ("amount", n.getField("totalPriceSet").getField("shopMoney").getField("amount"), parse_money),
        ("pickup_date", metafield_value("pickup_date"), parse_instant),
    ]
    entries = F.array(*[
        F.struct(F.lit(name).alias("field"), raw.alias("value"),
                 (raw.isNotNull() & parser(raw).isNull()).alias("bad"))
        for name, raw, parser in checks])
    return (order_edges(pages)
            .select("page_id", "edge_index", gid_to_id(n.getField("id")).alias("order_id"),
                    F.explode(F.filter(entries, lambda e: e["bad"])).alias("e"))
            .select("page_id", "edge_index", "order_id", "e.field", "e.value"))
