"""Page audits and the paginated source, checked against plain-Python restatements."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest

from cakeledger.operators.flatten import flatten_orders
from cakeledger.plans import pages
from cakeledger.plans.common import order_pages
from cakeledger.sources.pages import parse_pages
from tests import brute


def hand_chain_audit(folder):
    out = {}
    for entity, table in (("orders", "order_pages"), ("customers", "customer_pages")):
        fetches = defaultdict(list)
        for p in brute.read_rows(f"{folder}/{table}.parquet"):
            fetches[(p["window_start"], p["fetched_at"].date())].append(p)
        for (ws, fd), rows in fetches.items():
            nos = {r["page_no"] for r in rows}
            mx = max(nos)
            ends = defaultdict(set)
            last_ok = False
            for r in rows:
                try:
                    doc = json.loads(r["body"])
                    info = doc["data"][entity]["pageInfo"]
                    end = info.get("endCursor") if isinstance(info, dict) else None
                except (ValueError, TypeError, KeyError):
                    end, info = None, None
                if end is not None:
                    ends[r["page_no"]].add(end)
                valid = brute.page_edges(r, entity) is not None
                if r["page_no"] == mx and valid and isinstance(info, dict) and info.get("hasNextPage") is False:
                    last_ok = True
            linked = all(any(r["request_cursor"] in ends[k - 1] for r in rows if r["page_no"] == k)
                         for k in nos if k > 1)
            complete = nos == set(range(1, mx + 1)) and linked and last_ok
            out[(entity, ws, fd)] = (len(nos), mx, len(rows) - len(nos), complete)
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_page_chain_audit_equals_hand_check(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = {(r["entity"], r["window_start"], r["fetch_date"]): (r["pages"], r["max_page_no"], r["copies"], r["complete"])
           for r in pages.page_chain_audit(spark, folder).collect()}
    assert got == hand_chain_audit(folder)


def test_replayed_fetch_follows_cursor_chains(spark, odd_dir):
    fetched = pages.fetch_order_pages(spark, odd_dir, "2024-07-01", "2024-07-10")
    rows = fetched.filter("entity = 'orders'").collect()
    by_day = defaultdict(list)
    for r in rows:
        by_day[r["window_start"]].append(r)
    assert len(by_day) == 10
    for day, chain in by_day.items():
        chain.sort(key=lambda r: r["page_no"])
        assert [r["page_no"] for r in chain] == list(range(1, len(chain) + 1))
        assert chain[0]["request_cursor"] is None
        for prev, cur in zip(chain, chain[1:]):
            assert json.loads(prev["body"])["data"]["orders"]["pageInfo"]["endCursor"] == cur["request_cursor"]


def test_quarantine_reasons_first_match(spark, odd_dir):
    got = {(r["entity"], r["page_id"]): r["reason"] for r in pages.rejected(spark, odd_dir).collect()}
    for entity, table in (("orders", "order_pages"), ("customers", "customer_pages")):
        for p in brute.read_rows(f"{odd_dir}/{table}.parquet"):
            if p["http_status"] != 200:
                want = "http_status"
            else:
                try:
                    doc = json.loads(p["body"])
                except ValueError:
                    want = "malformed"
                else:
                    bad = bool(doc.get("errors")) or not isinstance(doc.get("data"), dict) \
                        or doc["data"].get(entity) is None
                    want = "errors" if bad else None
            assert got.get((entity, p["page_id"])) == want, (entity, p["page_id"])


def test_flatten_keeps_unicode_and_nulls(spark, odd_dir):
    rows = pages.flatten_customers(spark, odd_dir).collect()
    assert any(r["phone"] is None for r in rows)
    assert any(any(ord(ch) > 127 for ch in (r["first_name"] or "")) for r in rows)


def test_only_whole_json_documents_are_valid(spark):
    # Made-up page bodies, most of them broken on purpose.
    good = '{"data": {"orders": {"edges": []}}}'
    bodies = [(good, None), (good + " trailing", "malformed"), (good + "," + good, "malformed"), ("", "malformed"),
              (good + "] junk", "malformed"), (good + ",{}] junk", "malformed"),
              ("  ", "malformed"), (None, "malformed"), (good.replace('"', "'"), "malformed"), (good[:-3], "malformed"),
              ('{"data": {"orders": null}, "errors": "too busy"}', "errors"),
              ('{"data": {"orders": {"edges": []}}, "errors": [{"message": "late"}]}', "errors"),
              ('{"data": {"orders": {"edges": []}}, "errors": []}', None), ("{}", "errors")]
    pages = spark.createDataFrame([(i, 200, b) for i, (b, _) in enumerate(bodies)], "page_id int, http_status int, body string")
    got = {r.page_id: r.reject_reason for r in parse_pages(pages, "orders").collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(bodies)}


def test_pages_are_parsed_once(spark, sf_tiny):
    plan = flatten_orders(order_pages(spark, sf_tiny))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
