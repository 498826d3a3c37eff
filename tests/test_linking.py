"""Linking accounts, finding moved partners and keeping order versions. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cakeledger.operators.order_history import order_history
from cakeledger.operators.persons import link_accounts
from cakeledger.operators.requests import moved_partners
from cakeledger.schemas import ORDERS

DAY = [dt.datetime(2024, 12, d, 12) for d in range(1, 29)]


def order(order_id, updated, pickup=None, kind="deposit", customer=1, theme="Space", status="PAID", allergies=None):
    return (order_id, f"#{order_id}", DAY[0], DAY[0], updated, status, customer, Decimal("10.0000"), kind, theme, "lemon",
            allergies, pickup)


def test_accounts_link_over_long_chains_and_odd_contacts(spark):
    chain = [(i, f"Link{i // 2}@example.com ", f"+1 555 {(i + 1) // 2:04d}") for i in range(1, 60)]
    rows = chain + [(100, None, None), (101, " ", "n/a"), (102, "", "-"), (103, "link3@EXAMPLE.com", None),
                    (104, "15550001", None), (None, "link3@example.com", None), (7, None, None)]
    got = {r.customer_id: (r.person_id, r.accounts)
           for r in link_accounts(spark.createDataFrame(rows, "customer_id long, email string, phone string")).collect()}
    alone = {i: (i, 1) for i in (100, 101, 102, 104)}
    assert got == {**{i: (1, 60) for i in [*range(1, 60), 103]}, **alone}


def test_accounts_of_no_customers(spark):
    assert link_accounts(spark.createDataFrame([], "customer_id long, email string, phone string")).count() == 0


def test_partners_agree_in_all_details_of_the_cake(spark):
    rows = [order(1, DAY[0], DAY[10]), order(1, DAY[0], DAY[10]), order(2, DAY[0], DAY[11], " Remaining", theme=" SPACE\n"),
            order(3, DAY[0], DAY[12], "remaining"), order(4, DAY[0], DAY[13], "remaining", allergies="nuts"),
            order(5, DAY[0], DAY[14], "remaining", customer=2), order(6, DAY[0], DAY[15]),
            order(7, DAY[0], DAY[15], "remaining"), order(8, DAY[0], DAY[16], "remaining", customer=None)]
    found = moved_partners(spark.createDataFrame(rows, ORDERS), DAY[1]).collect()
    assert sorted((r.customer_id, r.deposit_order, r.remaining_order, r.remaining_pickup) for r in found) == [
        (1, "#1", "#2", DAY[11]), (1, "#1", "#3", DAY[12])]


def test_order_versions_open_only_when_something_changed(spark):
    stored = spark.createDataFrame([order(1, DAY[1], status="PENDING"), order(1, DAY[3], status="VOIDED"),
                                    order(2, None), order(None, DAY[1])], ORDERS)
    landed = [(*order(1, DAY[3]), DAY[5], 1, 0), (*order(1, DAY[3], status="EXPIRED"), DAY[4], 2, 0),
              (*order(1, DAY[4]), DAY[5], 1, 1), (*order(1, DAY[6], status="PENDING"), DAY[7], 3, 0)]
    schema = spark.createDataFrame([], ORDERS).selectExpr(
        "*", "timestamp'2024-01-01' AS landed_at", "1L AS page_id", "1 AS edge_index").schema
    for rows in (landed, landed[::-1] * 3):  # landing again and in another order changes nothing
        found = order_history(stored, spark.createDataFrame(rows, schema)).orderBy("valid_from").collect()
        assert [(r.order_id, r.financial_status, r.valid_from, r.valid_to, r.is_current) for r in found] == [
            (1, "PENDING", DAY[1], DAY[3], False), (1, "PAID", DAY[3], DAY[6], False), (1, "PENDING", DAY[6], None, True)]
