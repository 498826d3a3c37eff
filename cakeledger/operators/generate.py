"""Generated data: landed-page renderings of stored orders and stand-in requests.

Random draws come from ``xxhash64(seed, row number, field)``, so the same
parameters give the same rows under any partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cakeledger.functions.columns import contact_fields
from cakeledger.operators.latest import latest_stored_orders
from cakeledger.operators.sequence import positions_within
from cakeledger.schemas import ORDER_COLUMNS, ORDER_METAFIELD_KEYS, PAGE_COLUMNS

PAGE_SIZE = 10
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

# Cake details a generated request draws from, as the shop's order form offers them.
THEMES = ["graduation", "baby shower", "cars"]
FLAVORS = ["strawberry", "black forest", "carrot"]
ALLERGIES = ["n/a", "dairy", "peanut"]
# Base cake prices (6, 8 and 10 inch), the fixed tax line and the decoration item.
BASE_PRICES = [100, 150, 200]
TAX = 13.5
DECORATION = 20
# Day offsets of a request's milestones from its start instant.
# Customer ids ranked together in one task at most.
ID_RANGE = 100_000
REMAINING_CREATED_DAYS = 1
PICKUP_DAYS = 6


def _iso(c: Column) -> Column:
    return F.date_format(c, ISO_FORMAT)


def _gid(kind: str, c: Column) -> Column:
    return F.concat(F.lit(f"gid://shop/{kind}/"), c.cast("string"))


def _cursor(day: Column, page_no: Column) -> Column:
    return F.base64(F.concat(F.date_format(day, "yyyyMMdd"), F.lit(":"), page_no.cast("string")).cast("binary"))


def order_node(row: Column, metafield_base: Column) -> Column:
    """The page node of a stored order ``row``: core fields plus one metafield per detail."""
    values = {k: (_iso(row[k]) if k == "pickup_date" else row[k]) for k in ORDER_METAFIELD_KEYS}
    entries = F.array(*[
        F.struct(F.struct(
            _gid("Metafield", metafield_base + F.lit(i)).alias("id"), F.lit("custom").alias("namespace"),
            F.lit(k).alias("key"), values[k].alias("value"),
            F.lit("date_time" if k == "pickup_date" else "single_line_text_field").alias("type")).alias("node"))
        for i, k in enumerate(ORDER_METAFIELD_KEYS)])
    return F.struct(
        _gid("Order", row["order_id"]).alias("id"),
        row["order_name"].alias("name"),
        _iso(row["created_at"]).alias("createdAt"),
        _iso(row["processed_at"]).alias("processedAt"),
        _iso(row["updated_at"]).alias("updatedAt"),
        row["financial_status"].alias("displayFinancialStatus"),
        F.when(row["customer_id"].isNotNull(),
               F.struct(_gid("Customer", row["customer_id"]).alias("id"))).alias("customer"),
        F.struct(F.struct(row["total_price"].cast("string").alias("amount"),
                          F.lit("USD").alias("currencyCode")).alias("shopMoney")).alias("totalPriceSet"),
        F.struct(F.filter(entries, lambda e: e["node"]["value"].isNotNull()).alias("edges")).alias("metafields"),
    )


def render_order_pages(orders: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Render the latest stored orders as landed order pages, one fetch per UTC day.

    Edges are ordered by ``processed_at`` then ``order_id``, ``page_size`` per page,
    with cursors chaining the pages of a day.
    """
    rows = (latest_stored_orders(orders).filter(F.col("processed_at").isNotNull())
            .withColumn("day", F.to_date("processed_at")))
    placed = positions_within(rows, ["day"], ["processed_at", "order_id"], F.date_trunc("minute", "processed_at"),
                              "pos", size="day_orders")
    placed = placed.withColumn("page_no", (F.floor(F.col("pos") / page_size) + 1).cast("int"))
    more = F.col("page_no") < F.ceil(F.col("day_orders") / page_size)
    # Plain rows are brought together by page; the far longer nodes are made there.
    # The columns that order a page come first, so that sorting its rows puts them in order.
    columns = ["processed_at", "order_id", *[c for c in ORDER_COLUMNS if c not in ("processed_at", "order_id")]]
    pages = (placed.select("day", "page_no", F.struct(*columns, more.alias("more_pages")).alias("row"))
             .groupBy("day", "page_no").agg(F.array_sort(F.collect_list("row")).alias("_rows")))
    has_next = F.col("_rows")[0]["more_pages"]
    body = F.to_json(F.struct(F.struct(F.struct(
        F.struct(has_next.alias("hasNextPage"), _cursor(F.col("day"), F.col("page_no")).alias("endCursor")).alias("pageInfo"),
        F.transform("_rows", lambda row: F.struct(order_node(row, row["order_id"] * 10).alias("node"))).alias("edges"),
    ).alias("orders")).alias("data")))
    fetched = F.to_timestamp(F.date_add("day", 1)) + F.expr("INTERVAL 6 HOURS")
    return pages.select(
        (F.datediff("day", F.lit("1970-01-01").cast("date")).cast("bigint") * F.lit(1 << 32) + F.col("page_no")).alias("page_id"),
        F.col("day").alias("window_start"), F.col("day").alias("window_end"), "page_no",
        F.when(F.col("page_no") > 1, _cursor(F.col("day"), F.col("page_no") - 1)).alias("request_cursor"),
        fetched.alias("fetched_at"), (fetched + F.expr("INTERVAL 1 MINUTE")).alias("landed_at"),
        F.lit(200).alias("http_status"), body.alias("body"),
    ).select(*PAGE_COLUMNS)


def _draw(seed: int, field: str, n: int) -> Column:
    """A draw in [0, n) for the current request, from a hash of (seed, request, field)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("request_no"), F.lit(field)), F.lit(n))


def _pick(values: list, seed: int, field: str) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_draw(seed, field, len(values)) + 1).cast("int"))


def synthesize_order_requests(spark: SparkSession, customer_ids: DataFrame, n: int, seed: int,
                              start: dt.datetime, end: dt.datetime, status: str = "PAID",
                              first_order_id: int = 9_000_000_000_000) -> DataFrame:
    """Generate ``n`` requests, each a deposit and a remaining order.

    Customers are drawn with replacement from ``customer_ids``: each distinct id gets
    its rank, and a request joins the rank its hash selects, so the id list never
    passes through the driver or a single task.
    """
    ids = customer_ids.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    ranked = positions_within(ids, [], ["customer_id"], F.floor(F.col("customer_id") / ID_RANGE), "rank")
    total = ids.count()
    if total == 0:
        raise ValueError("no customers to draw from")
    lo = int(start.replace(tzinfo=start.tzinfo or dt.timezone.utc).timestamp())
    hi = int(end.replace(tzinfo=end.tzinfo or dt.timezone.utc).timestamp())
    reqs = (spark.range(n).withColumnRenamed("id", "request_no")
            .withColumn("rank", _draw(seed, "customer", total))
            .withColumn("t", F.timestamp_seconds(F.lit(lo) + _draw(seed, "start", hi - lo + 1)))
            .withColumn("theme", _pick(THEMES, seed, "theme"))
            .withColumn("flavor", _pick(FLAVORS, seed, "flavor"))
            .withColumn("allergies", _pick(ALLERGIES, seed, "allergies"))
            .withColumn("base", _pick(BASE_PRICES, seed, "size")))
    reqs = reqs.join(ranked, "rank")
    legs = reqs.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("leg"))
    return legs.select(
        "request_no",
        (F.lit(first_order_id) + F.col("request_no") * 2 + F.col("leg")).alias("order_id"),
        "customer_id",
        F.when(F.col("leg") == 0, "deposit").otherwise("remaining").alias("draft_type"),
        (F.col("t") + F.make_dt_interval(F.col("leg") * REMAINING_CREATED_DAYS)).alias("created_at"),
        F.lit(status).alias("financial_status"),
        (F.col("base") + F.lit(TAX) + F.col("leg") * DECORATION).cast("decimal(20,4)").alias("total_price"),
        "theme", "flavor", "allergies",
        (F.col("t") + F.make_dt_interval(F.lit(PICKUP_DAYS))).alias("pickup_date"))


# Syllables that invented names are built from: two or three of them, each from its own list.
NAME_STARTS = ["Ba", "Ce", "Do", "Fi", "Ga", "Ju", "Ke", "Lo", "Mi", "Na", "Pe", "Ro", "Sa", "Ti", "Vo", "Wy"]
NAME_ENDS = ["bel", "dan", "fer", "len", "mir", "nor", "ric", "sten", "vin", "wen"]


def _name(seed: int, field: str) -> Column:
    return F.concat(_pick(NAME_STARTS, seed, f"{field} start"), _pick(NAME_ENDS, seed, f"{field} end"))


def synthesize_customers(stored: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` invented customers with the contact columns of the customer history.

    Their ids follow the largest id of ``stored``; nothing else of it is used.
    """
    largest = stored.agg(F.coalesce(F.max("customer_id"), F.lit(0)).alias("largest"))
    people = stored.sparkSession.range(n).withColumnRenamed("id", "request_no")
    full_name = F.concat(_name(seed, "first"), F.lit(" "), _name(seed, "last"))
    number = F.lpad(_draw(seed, "phone", 10 ** 10).cast("string"), 10, "0")
    return people.join(F.broadcast(largest)).select(
        (F.col("largest") + 1 + F.col("request_no")).alias("customer_id"),
        contact_fields(full_name, area="+1", number=number).alias("contact")).select("customer_id", "contact.*")


def synthesize_order_lines(orders: DataFrame) -> DataFrame:
    """Line items of each stored order that add up to its total: a cake, and a decoration on balance orders."""
    latest = latest_stored_orders(orders, ["order_id", "draft_type", "total_price"])
    decorated = F.coalesce(F.lower(F.regexp_replace("draft_type", r"^\s+|\s+$", "")) == "remaining", F.lit(False))

    def money(value) -> Column:
        return F.lit(value).cast("decimal(20,4)")

    rest = F.col("total_price") - money(TAX) - F.when(decorated, money(DECORATION)).otherwise(money(0))
    cake = F.struct(F.lit(1).alias("line_no"), F.lit("cake").alias("item"), rest.cast("decimal(20,4)").alias("price"),
                    money(TAX).alias("tax"))
    decoration = F.struct(F.lit(2).alias("line_no"), F.lit("decoration").alias("item"), money(DECORATION).alias("price"),
                          money(0).alias("tax"))
    return latest.select("order_id", F.inline(F.when(decorated, F.array(cake, decoration)).otherwise(F.array(cake))))
