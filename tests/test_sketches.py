"""The approximate reports stay within their stated error bounds of exact answers."""

import pytest

from finledger import jobs
from finledger.plans import ledger_sql
from tests.compare import duckdb_rows


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_entities_estimate_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    est = {r.month: r.entities_estimate for r in jobs.approx_entities_per_month(spark, data_dir).collect()}
    _, exact = duckdb_rows(data_dir, ledger_sql.APPROX_ENTITIES_PER_MONTH_EXACT_SQL)
    assert set(est) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(est[month] - n) <= 0.05 * n, (month, est[month], n)


EXACT_CLASS_VALUES = ledger_sql._q(
    """v AS (SELECT cls, CAST(amount * rate_to_usd AS DOUBLE) AS v FROM uax WHERE amount * rate_to_usd IS NOT NULL)
SELECT cls, v FROM v"""
)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.account_class: r for r in jobs.approx_amount_quantiles(spark, data_dir).collect()}
    _, rows = duckdb_rows(data_dir, EXACT_CLASS_VALUES)
    by_class = {}
    for cls, v in rows:
        by_class.setdefault(cls, []).append(v)
    assert set(got) == set(by_class)
    for cls, values in by_class.items():
        values.sort()
        n = len(values)
        assert got[cls].row_count == n
        for q, est in ((0.5, got[cls].p50), (0.9, got[cls].p90), (0.99, got[cls].p99)):
            lo = sum(1 for v in values if v < est)
            hi = sum(1 for v in values if v <= est)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (cls, q, est, lo, hi, target)
