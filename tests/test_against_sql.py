"""Each query with a SQL statement of its result, checked against DuckDB on the same tables."""

from __future__ import annotations

import pytest

from lumberyard.plans import applog, clicks, ledger, members, messages, orders, scores, telemetry, words
from tests.compare import assert_same


def _cases():
    out = []
    for module in (applog, clicks, ledger, members, messages, orders, scores, telemetry, words):
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                job = getattr(module, name, None)
                if callable(job):
                    out.append((name, job, getattr(module, attr)))
    return sorted(out)


CASES = _cases()


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, job, sql):
    if name == "publish_table":
        from lumberyard.sources.catalog import drop_table
        drop_table(spark, members.WAREHOUSE, "members")
    assert_same(job(spark, sf_dir), duck, sql)
