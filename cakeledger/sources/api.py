"""The shop's paginated API as a Spark data source.

``spark.read.format("shop_pages")`` fetches order or customer pages for a range of
UTC days.  Each day is one input partition, so days are fetched in parallel, and
each task follows its own day's cursor chain (``endCursor`` while ``hasNextPage``).
Pages are returned as landed: status, raw body and times, ready for the same
validation and flattening as landed files.

The fetcher is pluggable: ``http`` posts GraphQL to the shop (with retries on
throttling and gateway errors); ``replay`` serves previously landed pages from a
Parquet table, which is how loads are tested without a network.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import sys
import time
import urllib.request

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Executors run the reader; ship this module by value so they need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = ("page_id bigint, window_start date, window_end date, page_no int, request_cursor string, "
          "fetched_at timestamp, landed_at timestamp, http_status int, body string")

ORDER_QUERY = """query ($first: Int!, $after: String, $query: String!) {
  orders(first: $first, after: $after, query: $query) {
    pageInfo { hasNextPage endCursor }
    edges { node { id name createdAt processedAt updatedAt displayFinancialStatus customer { id }
      totalPriceSet { shopMoney { amount currencyCode } }
      metafields(first: 10) { edges { node { id namespace key value type } } } } } } }"""

CUSTOMER_QUERY = """query ($first: Int!, $after: String, $query: String!) {
  customers(first: $first, after: $after, query: $query) {
    pageInfo { hasNextPage endCursor }
    edges { node { id firstName lastName email phone numberOfOrders updatedAt } } } }"""

# Which timestamp field each entity's day window filters on.
WINDOW_FIELD = {"orders": "processed_at", "customers": "updated_at"}
RETRY_STATUSES = {429, 502, 503, 504}


class DaySlice(InputPartition):
    def __init__(self, day: str):
        self.day = day


class HttpFetcher:
    """Posts the entity's GraphQL query for one day window and cursor."""

    def __init__(self, options: dict):
        self.url = options["url"]
        self.token = options.get("token", "")
        self.token_header = options.get("token_header", "Authorization")
        self.page_size = int(options.get("page_size", "10"))
        self.retries = int(options.get("retries", "3"))

    def fetch(self, entity: str, day: str, cursor: str | None):
        field = WINDOW_FIELD[entity]
        variables = {"first": self.page_size, "after": cursor,
                     "query": f"{field}:>={day}T00:00:00Z {field}:<={day}T23:59:59Z"}
        payload = json.dumps({"query": ORDER_QUERY if entity == "orders" else CUSTOMER_QUERY,
                              "variables": variables}).encode()
        status, body = 0, ""
        for attempt in range(self.retries + 1):
            token = self.token if self.token_header != "Authorization" else f"Bearer {self.token}"
            req = urllib.request.Request(self.url, data=payload, method="POST", headers={
                "Content-Type": "application/json", self.token_header: token})
            try:
                with urllib.request.urlopen(req, timeout=60) as resp:
                    status, body = resp.status, resp.read().decode("utf-8", "replace")
            except urllib.error.HTTPError as err:
                status, body = err.code, err.read().decode("utf-8", "replace")
            if status not in RETRY_STATUSES or attempt == self.retries:
                break
            time.sleep(2 ** attempt)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        return None, status, body, now, now


class ReplayFetcher:
    """Serves landed pages of one day: for a cursor, the latest-landed page requested with it."""

    def __init__(self, options: dict):
        self.path = options["replay_path"]
        self._day = None
        self._by_cursor = {}

    def _load(self, day: str):
        import pyarrow.dataset as ds
        d = dt.date.fromisoformat(day)
        table = ds.dataset(self.path, format="parquet").to_table(filter=ds.field("window_start") == d)
        best = {}
        for row in table.to_pylist():
            key = row["request_cursor"]
            rank = (row["http_status"] == 200, row["landed_at"], row["page_id"])
            if key not in best or rank > best[key][0]:
                best[key] = (rank, row)
        self._day, self._by_cursor = day, {k: v[1] for k, v in best.items()}

    def fetch(self, entity: str, day: str, cursor: str | None):
        if self._day != day:
            self._load(day)
        row = self._by_cursor.get(cursor)
        if row is None:
            return None, 404, '{"errors":[{"message":"page not found"}]}', None, None
        return row["page_id"], row["http_status"], row["body"], row["fetched_at"], row["landed_at"]


FETCHERS = {"http": HttpFetcher, "replay": ReplayFetcher}


def _page_id(entity: str, day: str, page_no: int) -> int:
    digest = hashlib.sha256(f"{entity}/{day}/{page_no}".encode()).digest()
    return int.from_bytes(digest[:8], "big") >> 1


class ShopPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.entity = self.options.get("entity", "orders")
        self.start = dt.date.fromisoformat(self.options["start_date"])
        self.end = dt.date.fromisoformat(self.options["end_date"])
        self.max_pages = int(self.options.get("max_pages_per_day", "100000"))

    def partitions(self):
        days = (self.end - self.start).days + 1
        return [DaySlice((self.start + dt.timedelta(days=i)).isoformat()) for i in range(days)]

    def read(self, partition: DaySlice):
        fetcher = FETCHERS[self.options.get("fetcher", "http")](self.options)
        day = dt.date.fromisoformat(partition.day)
        cursor, page_no = None, 1
        while True:
            if page_no > self.max_pages:
                # A guard against a cursor that never ends; never truncate silently.
                raise RuntimeError(f"{self.entity} {partition.day}: more than {self.max_pages} pages; "
                                   "raise max_pages_per_day if the day is really that large")
            page_id, status, body, fetched_at, landed_at = fetcher.fetch(self.entity, partition.day, cursor)
            yield (page_id if page_id is not None else _page_id(self.entity, partition.day, page_no),
                   day, day, page_no, cursor, fetched_at, landed_at, status, body)
            if status != 200:
                return
            try:
                info = json.loads(body)["data"][self.entity]["pageInfo"]
            except (ValueError, TypeError, KeyError):
                return
            if not info or not info.get("hasNextPage") or not info.get("endCursor"):
                return
            cursor, page_no = info["endCursor"], page_no + 1


class ShopPagesDataSource(DataSource):
    """``spark.read.format("shop_pages")``: options entity, start_date, end_date, fetcher, ..."""

    @classmethod
    def name(cls) -> str:
        return "shop_pages"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return ShopPagesReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(ShopPagesDataSource)


def fetch_pages(spark: SparkSession, entity: str, start_date, end_date, **options):
    """Fetch ``entity`` pages for the UTC days [start_date, end_date], one task per day."""
    register(spark)
    reader = (spark.read.format("shop_pages").option("entity", entity)
              .option("start_date", str(start_date)).option("end_date", str(end_date)))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
