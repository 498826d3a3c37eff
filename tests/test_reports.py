"""Report rendering and the layout of stored reports."""

from __future__ import annotations

import datetime as dt
import json

from cakeledger.operators import reports
from cakeledger.plans import reports as report_jobs
from cakeledger.plans.common import DEFAULT_AS_OF, active_versions, orders


def test_report_json_parses_back_to_the_row(spark, odd_dir):
    report = reports.future_orders(orders(spark, odd_dir), active_versions(spark, odd_dir), DEFAULT_AS_OF)
    rows = report.collect()
    docs = report_jobs.export_reports_json(spark, odd_dir).collect()
    assert len(docs) == len(rows)
    expected = sorted(json.dumps({k: (v.strftime("%Y-%m-%dT%H:%M:%SZ") if isinstance(v, dt.datetime) else v)
                                  for k, v in r.asDict().items() if v is not None}, sort_keys=True) for r in rows)
    got = sorted(json.dumps(json.loads(d["doc"]), sort_keys=True) for d in docs)
    assert got == expected
    assert all(list(json.loads(d["doc"]))[0] in ("order_name", "first_name") for d in docs)


def test_week_end_is_next_monday(spark):
    got = spark.range(1).select(reports.week_end(dt.datetime(2024, 12, 2)).alias("e"),
                                reports.week_end(dt.datetime(2024, 12, 8, 23)).alias("f")).first()
    assert got["e"] == dt.datetime(2024, 12, 9) and got["f"] == dt.datetime(2024, 12, 9)
