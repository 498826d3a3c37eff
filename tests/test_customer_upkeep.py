"""Repairing the customer history and keeping the contact book. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from cakeledger.operators.contacts import contact_rows, merge_contacts
from cakeledger.operators.history import integrity_audit, repair_history
from cakeledger.plans.common import versions
from cakeledger.plans.customers import upsert_customer_contacts
from cakeledger.plans.reports import request_milestones
from tests.test_loads import bag


def test_repaired_history_is_sound_and_stays_as_it_is(spark, odd_dir):
    stored = versions(spark, odd_dir)
    once = repair_history(stored)
    assert integrity_audit(stored).count() > 0
    assert integrity_audit(once).count() == 0
    assert bag(repair_history(once)) == bag(once)
    assert bag(once.filter("is_active").select("customer_id")) == bag(stored.select("customer_id").distinct())


def test_contacts_merge_by_exact_text_and_nulls(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    rows = [(1, "a@example.com", None, day[1]), (1, "a@example.com", None, day[0]), (1, "A@example.com", "1", day[2]),
            (1, "A@example.com", "1", day[3]), (1, None, None, day[0]), (None, "a@example.com", "1", day[0]),
            (2, "a@example.com", "1", None)]
    entries = contact_rows(spark.createDataFrame(rows, "customer_id long, email string, phone string, updated_at timestamp"))
    both = (1, "A@example.com", "1", day[2], day[3])
    merged = merge_contacts(entries)
    assert sorted(map(tuple, merged.collect())) == [both, (1, "a@example.com", None, day[0], day[1])]
    assert bag(merge_contacts(merged.unionByName(entries))) == bag(merged)
    apart = merge_contacts(entries, match_nulls=False)
    assert bag(apart) == {both: 1, (1, "a@example.com", None, day[0], day[0]): 1, (1, "a@example.com", None, day[1], day[1]): 1}


def test_a_second_merge_into_the_stored_book_changes_nothing(spark, odd_dir):
    first = bag(upsert_customer_contacts(spark, odd_dir, target="contacts_under_test"))
    assert bag(upsert_customer_contacts(spark, odd_dir, target="contacts_under_test")) == first
    assert bag(spark.table("contacts_under_test")) == first


def test_milestones_name_the_offset_in_force(spark, sf_tiny):
    rows = request_milestones(spark, sf_tiny, as_of=dt.datetime(2024, 11, 1)).collect()
    offsets = {r[c][-5:] for r in rows for c in ("deposit_created", "pickup")}
    assert offsets == {"-0500", "-0600"}
