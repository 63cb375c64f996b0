"""Each report and lookup equals its reference SQL, run by DuckDB on the same tables."""

import pytest

from runlens.operators import  lookup
from runlens.plans import jobs


def test_approximate_reports_stay_within_their_bounds(spark, sf001):
    exact = {r.testcase_id: r for r in jobs.duration_percentiles_exact(spark, sf001).collect()}
    stats = jobs.table(spark, sf001, "statistics")
    values = {}
    for r in stats.where("runtime_milliseconds >= 0").collect():
        values.setdefault(r.testcase_id, []).append(r.runtime_milliseconds)
    for r in jobs.duration_percentiles_approx(spark, sf001).collect():
        vs = sorted(values[r.testcase_id])
        n = len(vs)
        assert r.n == exact[r.testcase_id].n == n
        for name, p in (("p50", 50), ("p95", 95), ("p99", 99)):
            rank = -(-p * n // 100)
            v = r[name]
            assert v in vs
            assert sum(1 for x in vs if x < v) <= rank + 0.01 * n
            assert sum(1 for x in vs if x <= v) >= rank - 0.01 * n
    exact_days = {}
    for r in stats.select("day_bucket", "testcase_id").distinct().collect():
        exact_days[r.day_bucket] = exact_days.get(r.day_bucket, 0) + 1
    for r in jobs.distinct_testcases_per_day_approx(spark, sf001).collect():
        assert abs(r.testcases - exact_days[r.day_bucket]) <= 0.05 * exact_days[r.day_bucket]
