"""Declared schemas of the stored tables and of the landed response pages.

Page leaves are declared as text and cast afterwards, so one bad value nulls one
field instead of failing the page.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Open end of a type-2 version's validity interval.
OPEN_END = "9999-12-31"

# Attributes whose change opens a new customer version (updated_at alone does not).
TRACKED_CUSTOMER_COLUMNS = ["first_name", "last_name", "email", "phone", "number_of_orders"]

# Tie-breakers between landed versions with equal updated_at: later landing, then
# larger page id, then larger edge index wins.
LANDING_KEYS = ["landed_at", "page_id", "edge_index"]

# Metafield keys pivoted into order columns, in output order.
ORDER_METAFIELD_KEYS = ["draft_type", "theme", "flavor", "allergies", "pickup_date"]

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("financial_status", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("total_price", T.DecimalType(20, 4)),
    T.StructField("draft_type", T.StringType()),
    T.StructField("theme", T.StringType()),
    T.StructField("flavor", T.StringType()),
    T.StructField("allergies", T.StringType()),
    T.StructField("pickup_date", T.TimestampType()),
])
ORDER_COLUMNS = ORDERS.fieldNames()

CUSTOMER_VERSIONS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("number_of_orders", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("effective_start_date", T.DateType()),
    T.StructField("effective_end_date", T.DateType()),
    T.StructField("is_active", T.BooleanType()),
])
CUSTOMER_VERSION_COLUMNS = CUSTOMER_VERSIONS.fieldNames()

PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("window_start", T.DateType()),
    T.StructField("window_end", T.DateType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("request_cursor", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
PAGE_COLUMNS = PAGES.fieldNames()

ORDER_DELETES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("deleted_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

_S = T.StringType()

PAGE_INFO = T.StructType([
    T.StructField("hasNextPage", T.BooleanType()),
    T.StructField("endCursor", _S),
])

METAFIELD_NODE = T.StructType([
    T.StructField("id", _S),
    T.StructField("namespace", _S),
    T.StructField("key", _S),
    T.StructField("value", _S),
    T.StructField("type", _S),
])

ORDER_NODE = T.StructType([
    T.StructField("id", _S),
    T.StructField("name", _S),
    T.StructField("createdAt", _S),
    T.StructField("processedAt", _S),
    T.StructField("updatedAt", _S),
    T.StructField("displayFinancialStatus", _S),
    T.StructField("customer", T.StructType([T.StructField("id", _S)])),
    T.StructField("totalPriceSet", T.StructType([
        T.StructField("shopMoney", T.StructType([
            T.StructField("amount", _S),
            T.StructField("currencyCode", _S),
        ])),
    ])),
    T.StructField("metafields", T.StructType([
        T.StructField("edges", T.ArrayType(T.StructType([T.StructField("node", METAFIELD_NODE)]))),
    ])),
])

CUSTOMER_NODE = T.StructType([
    T.StructField("id", _S),
    T.StructField("firstName", _S),
    T.StructField("lastName", _S),
    T.StructField("email", _S),
    T.StructField("phone", _S),
    T.StructField("numberOfOrders", _S),
    T.StructField("updatedAt", _S),
])

# Kept as JSON text, so that errors in an unexpected form don't spoil the page's other fields.
ERRORS = _S


def page_body_schema(entity: str) -> T.StructType:
    """Schema of one response page for ``entity`` ('orders' or 'customers')."""
    node = {"orders": ORDER_NODE, "customers": CUSTOMER_NODE}[entity]
    connection = T.StructType([
        T.StructField("pageInfo", PAGE_INFO),
        T.StructField("edges", T.ArrayType(T.StructType([T.StructField("node", node)]))),
    ])
    return T.StructType([
        T.StructField("data", T.StructType([T.StructField(entity, connection)])),
        T.StructField("errors", ERRORS),
    ])
