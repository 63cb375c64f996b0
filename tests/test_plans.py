"""Plan shapes that keep a busy test case out of a single task."""

import re

from runlens import schemas
from runlens.functions.times import instant
from runlens.operators import har, health, lookup


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _window_specs(plan):
    return re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)


def _stats(spark, sf001):
    return spark.read.schema(schemas.STATISTICS).parquet(f"{sf001}/statistics.parquet")


def test_sequence_reports_window_by_test_case_and_chunk(spark, sf001):
    stats = _stats(spark, sf001)
    for df in (health.failure_streaks(stats), health.run_gaps(stats), health.slow_runs_vs_trailing_median(stats),
               lookup.bulk_statistics_lookup(stats, spark.createDataFrame([(1, "x", None)], schemas.LOOKUP_REQUESTS),
                                             instant("2025-11-28 06:00:00"))):
        plan = _plan(df)
        specs = _window_specs(plan)
        assert specs
        # Row-level windows are partitioned by a chunk as well; windows by test case alone
        # run over the small per-chunk tables only.
        assert any("_chunk" in s for s in specs)


def test_exact_percentiles_never_buffer_a_group(spark, sf001):
    plan = _plan(health.duration_percentiles_exact(_stats(spark, sf001)))
    assert "percentile(" not in plan.lower() and "percentile_disc" not in plan.lower()


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(health.latest_n_runs(_stats(spark, sf001), 100))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    tr = spark.read.schema(schemas.TESTRESULTS).parquet(f"{sf001}/testresults.parquet")
    assert "Partial" in _plan(har.slowest_entries_topk(tr, 10))
