"""Type-2 history loads equal a change-by-change application in plain Python."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from cakeledger.plans import customers
from tests import brute
from tests.compare import norm


def as_rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.select(*brute.HISTORY_COLUMNS).collect())


def as_hand_rows(hist):
    return Counter(tuple(norm(h[c]) for c in brute.HISTORY_COLUMNS) for h in hist)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_apply_customer_history_equals_hand_application(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert as_rows(customers.apply_customer_history(spark, folder)) == as_hand_rows(brute.batch_history(folder))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_replay_customer_loads_equals_hand_application(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    result = customers.replay_customer_loads(spark, folder)
    assert as_rows(result) == as_hand_rows(brute.batch_history(folder, start_empty=True))


def test_replayed_history_is_well_formed(spark, sf_small):
    result = customers.replay_customer_loads(spark, sf_small)
    from cakeledger.operators.history import integrity_audit
    problems = integrity_audit(result).groupBy("problem").count().collect()
    assert problems == [], problems


def test_apply_fails_without_history_table(spark, sf_small, tmp_path):
    with pytest.raises(FileNotFoundError):
        customers.apply_customer_history(spark, str(tmp_path))


def test_closed_versions_never_change(spark, sf_small):
    from cakeledger.plans.common import versions
    stored = versions(spark, sf_small).filter("NOT is_active")
    after = customers.apply_customer_history(spark, sf_small)
    assert stored.exceptAll(after).count() == 0
