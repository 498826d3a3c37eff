"""Landed response pages: parse, validate and audit.

Each landed page is one row whose ``body`` is the JSON document returned by the
shop's paginated API.  Bodies are parsed once with a declared schema (leaves as
text); a body that is not one well-formed JSON document has no parsed form and is set
aside instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cakeledger.functions.columns import local_date, local_midnight_utc_date, zone_day_start
from cakeledger.schemas import page_body_schema

ENTITIES = ("orders", "customers")

# Reasons a page is rejected by a load, first match wins.
REASON_HTTP_STATUS = "http_status"
REASON_MALFORMED = "malformed"
REASON_ERRORS = "errors"

_END_MARK = "end of body"


def parse_pages(pages: DataFrame, entity: str) -> DataFrame:
    """Add ``doc`` (the parsed body), ``valid`` and ``reject_reason`` to landed pages.

    * ``valid``: HTTP 200, the body is well-formed JSON and ``data.<entity>.edges``
      is an array (possibly empty).  Loads read only valid pages.
    * ``reject_reason``: 'http_status' (not 200), 'malformed' (not JSON), 'errors'
      (a non-empty ``errors`` array, or ``data.<entity>`` null or missing); NULL
      for an accepted page.
    """
    if entity not in ENTITIES:
        raise ValueError(f"entity must be one of {ENTITIES}, not {entity!r}")
    # In a list with an end mark behind it, a body is the only other element just if it is one
    # whole JSON document: text after the document would hide the mark or add elements. The
    # generated row keeps Spark from parsing once more for every later use of the result.
    wrapped = F.from_json(F.concat(F.lit("["), "body", F.lit(f',{{"errors":"{_END_MARK}"}}]')),
                          T.ArrayType(page_body_schema(entity)), {"allowSingleQuotes": "false"})
    parsed = pages.select("*", F.explode_outer(F.array(wrapped)).alias("_docs"))
    whole = (F.size("_docs") == 2) & (F.try_element_at("_docs", F.lit(2))["errors"] == _END_MARK)
    parsed = parsed.withColumn("doc", F.when(whole, F.col("_docs")[0])).drop("_docs")
    malformed = F.col("doc").isNull()
    connection = F.col(f"doc.data.{entity}")
    errors = F.regexp_replace(F.col("doc.errors"), r"\s", "")
    has_errors = F.coalesce(~errors.isin("", "[]", "null", "{}"), F.lit(False))
    status_ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    valid = status_ok & ~malformed & connection.getField("edges").isNotNull()
    reason = (F.when(~status_ok, F.lit(REASON_HTTP_STATUS))
              .when(malformed, F.lit(REASON_MALFORMED))
              .when(has_errors | connection.isNull(), F.lit(REASON_ERRORS)))
    return parsed.withColumn("valid", valid).withColumn("reject_reason", reason)


def first_error() -> Column:
    """Message of a parsed page's first error; NULL where there is none in the usual form."""
    errors = F.from_json("doc.errors", "array<struct<message: string>>")
    return F.try_element_at(errors, F.lit(1)).getField("message")


def valid_pages(pages: DataFrame, entity: str) -> DataFrame:
    """Only the pages a load may read, parsed."""
    return parse_pages(pages, entity).filter("valid")


def page_summary(pages: DataFrame, entity: str) -> DataFrame:
    """One row per landed page: metadata, validity, page info and edge count."""
    parsed = parse_pages(pages, entity)
    conn = F.col(f"doc.data.{entity}")
    return parsed.select(
        "page_id", "window_start", "page_no", "landed_at", "valid",
        conn.getField("pageInfo").getField("hasNextPage").alias("has_next_page"),
        conn.getField("pageInfo").getField("endCursor").alias("end_cursor"),
        F.when(F.col("valid"), F.size(conn.getField("edges"))).cast("int").alias("edge_count"),
    )


def rejected_pages(pages: DataFrame, entity: str) -> DataFrame:
    """Pages a load must reject, with the reason and the first error message."""
    parsed = parse_pages(pages, entity)
    return (parsed.filter(F.col("reject_reason").isNotNull())
            .select(F.lit(entity).alias("entity"), "page_id", "window_start", "http_status",
                    F.col("reject_reason").alias("reason"),
                    first_error().alias("message")))


def chain_audit(pages: DataFrame, entity: str) -> DataFrame:
    """Check each fetch of a window for a complete cursor chain.

    A fetch is all pages of one entity sharing ``window_start`` and the UTC date of
    ``fetched_at``.  Complete means page numbers run 1..max with no gap, every page
    k > 1 has a row whose request cursor is the end cursor of some page k-1 row, and
    a page numbered max is valid with ``hasNextPage`` false.  Everything is
    computed with grouped aggregates and one self-join on (fetch, page_no), so no
    fetch is ever collected into a single task's memory.
    """
    parsed = parse_pages(pages, entity)
    conn = F.col(f"doc.data.{entity}")
    rows = parsed.select(
        F.lit(entity).alias("entity"), "window_start",
        F.to_date("fetched_at").alias("fetch_date"), "page_no", "request_cursor",
        conn.getField("pageInfo").getField("endCursor").alias("end_cursor"),
        (F.col("valid") & (conn.getField("pageInfo").getField("hasNextPage") == F.lit(False))).alias("is_last"),
    )
    fetch = ["entity", "window_start", "fetch_date"]
    per_page = rows.groupBy(*fetch, "page_no").agg(
        F.count(F.lit(1)).alias("copies_of_page"),
        F.bool_or(F.coalesce("is_last", F.lit(False))).alias("any_last"),
    )
    # Does page k have a row continuing from some page k-1 row's end cursor?
    prev = rows.select(*fetch, (F.col("page_no") + 1).alias("page_no"),
                       F.col("end_cursor").alias("prev_end_cursor")).filter(F.col("prev_end_cursor").isNotNull()).distinct()
    linked = (rows.filter(F.col("page_no") > 1).alias("r")
              .join(prev.alias("p"),
                    [F.col("r." + c) == F.col("p." + c) for c in fetch + ["page_no"]]
                    + [F.col("r.request_cursor") == F.col("p.prev_end_cursor")], "left_semi")
              .select(*fetch, "page_no").distinct().withColumn("linked", F.lit(True)))
    pages_info = (per_page.join(linked, fetch + ["page_no"], "left")
                  .withColumn("ok_link", (F.col("page_no") == 1) | F.coalesce("linked", F.lit(False))))
    max_no = F.max("page_no")
    result = pages_info.groupBy(*fetch).agg(
        F.count(F.lit(1)).alias("pages"),
        max_no.cast("int").alias("max_page_no"),
        (F.sum("copies_of_page") - F.count(F.lit(1))).alias("copies"),
        F.min("page_no").alias("min_page_no"),
        F.bool_and("ok_link").alias("all_linked"),
        F.max_by("any_last", "page_no").alias("last_ok"),
    )
    complete = ((F.col("min_page_no") == 1) & (F.col("pages") == F.col("max_page_no"))
                & F.col("all_linked") & F.col("last_ok"))
    return result.select(*fetch, "pages", "max_page_no", "copies", F.coalesce(complete, F.lit(False)).alias("complete"))


def resume_points(pages: DataFrame, entity: str) -> DataFrame:
    """Cursors from which broken fetches must go on, and days that were never fetched.

    A fetch, as in ``chain_audit``, needs its first page (cursor NULL), every page it asked
    for and the page after each valid one that has a next. A cursor that no valid page of the
    fetch answers is a resume point. A day between the first and last window without any page
    has NULL as its fetch date and cursor.
    """
    fetch = ["window_start", "fetch_date"]
    info = F.col(f"doc.data.{entity}.pageInfo")

    def need(cursor, answered):
        return F.struct(cursor.cast("string").alias("resume_cursor"), answered.alias("answered"))

    has_next = F.col("valid") & F.coalesce(info.getField("hasNextPage"), F.lit(False))
    first = need(F.lit(None), F.lit(False))
    needs = F.array(first, need(F.col("request_cursor"), F.col("valid")),
                    F.when(has_next, need(info.getField("endCursor"), F.lit(False))).otherwise(first))
    gaps = (parse_pages(pages, entity)
            .select("window_start", F.to_date("fetched_at").alias("fetch_date"), F.inline(needs))
            .groupBy(*fetch, "resume_cursor").agg(F.bool_or("answered").alias("answered"))
            .filter(~F.col("answered")).select(*fetch, "resume_cursor"))
    days = pages.select("window_start").distinct()
    span = days.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi")).filter("lo IS NOT NULL")
    unfetched = (span.select(F.explode(F.sequence("lo", "hi")).alias("window_start"))
                 .join(days, "window_start", "left_anti")
                 .select("window_start", F.lit(None).cast("date").alias("fetch_date"),
                         F.lit(None).cast("string").alias("resume_cursor")))
    return gaps.unionByName(unfetched).select(F.lit(entity).alias("entity"), *fetch, "resume_cursor")


def local_day_windows(pages: DataFrame, entity: str, zone: str) -> DataFrame:
    """The daily UTC fetches that each local day needs, with the hours of overlap and whether they are complete.

    Local days are those that some landed window touches. A day is as long as the zone's
    clocks make it; its windows are listed whether or not they were ever fetched.
    """
    day_hours = F.expr("INTERVAL 1 DAY")
    landed = pages.select(F.col("window_start").cast("timestamp").alias("opens")).distinct()
    last_moment = F.col("opens") + day_hours - F.expr("INTERVAL 1 MICROSECOND")
    days = landed.select(F.explode(F.sequence(local_date("opens", zone), local_date(last_moment, zone))).alias("local_day")).distinct()
    spans = days.select("local_day", zone_day_start(F.col("local_day"), zone).alias("begins"),
                        zone_day_start(F.date_add("local_day", 1), zone).alias("ends"))
    last_window = F.to_date(F.col("ends") - F.expr("INTERVAL 1 MICROSECOND"))
    windows = spans.filter("begins < ends").select(
        "*", F.explode(F.sequence(local_midnight_utc_date(F.col("local_day"), zone), last_window)).alias("window_start"))
    opens = F.col("window_start").cast("timestamp")
    overlap = F.unix_micros(F.least("ends", opens + day_hours)) - F.unix_micros(F.greatest("begins", opens))
    complete = chain_audit(pages, entity).filter("complete").select("window_start", F.lit(True).alias("loaded")).distinct()
    return (windows.join(complete, "window_start", "left")
            .select(F.lit(entity).alias("entity"), "local_day", "window_start", (overlap / 3_600_000_000).alias("hours"),
                    F.coalesce("loaded", F.lit(False)).alias("loaded")))
