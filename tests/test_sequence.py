"""Chunked ordering helpers and exact order statistics against brute force, with a hot group."""

import random

from runlens.operators import health, quantiles


def _data(spark, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        g = "hot" if rnd.random() < 0.4 else f"g{rnd.randint(0, 20)}"
        rows.append((g, rnd.randint(0, 20 * 86400), rnd.choice([None, rnd.randint(0, 5000), rnd.randint(0, 50)]), i))
    return rows, spark.createDataFrame(rows, "g STRING, t BIGINT, v INT, id INT")


def test_nearest_rank_matches_sorting(spark):
    rows, df = _data(spark)
    ranks = {"p50": quantiles.percentile_rank(0.5), "p95": quantiles.percentile_rank(0.95),
             "med": quantiles.lower_median_rank()}
    got = {r.g: r for r in quantiles.nearest_rank(df, ["g"], "v", ranks).collect()}
    for g in {r[0] for r in rows}:
        vs = sorted(r[2] for r in rows if r[0] == g and r[2] is not None)
        n = len(vs)
        assert got[g].n == n
        assert got[g].p50 == vs[-(-50 * n // 100) - 1]
        assert got[g].p95 == vs[-(-95 * n // 100) - 1]
        assert got[g].med == vs[(n + 1) // 2 - 1]


def test_medians_of_all_prefixes_match_sorting():
    rng = random.Random(8)
    for length in (1, 2, 3, 40):
        values = [rng.randint(0, 12) for _ in range(length)]
        expected = []
        for n in range(1, length + 1):
            median = sorted(values[:n])[(n + 1) // 2 - 1]
            expected.append((median, sum(abs(v - median) for v in values[:n])))
        assert health.prefix_medians(values) == expected
