"""Health analytics over the statistics table: summaries, percentiles, outages.

Every aggregate here combines map-side before its shuffle. Work that
depends on the order of a test case's runs (streaks, gaps, trailing
medians) goes through ``runlens.operators.sequence``, and exact medians and
percentiles through ``runlens.operators.quantiles``, so that the busiest
test case never lands in a single task.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.times import day_bucket, minus_days
from runlens.operators import quantiles, sequence

RUN = "testresult_datetime_run"


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def _has_server_errors() -> Column:
    return _zero("number_of_500") > 0


def _run_order() -> list[Column]:
    """Run time, ties by day bucket: the order in which a test case's runs happened."""
    return [F.col(RUN).asc(), F.col("day_bucket").asc()]


def statistics_view(statistics: DataFrame) -> DataFrame:
    """The read model: key columns, result id as stored, measures with null read as 0."""
    return statistics.select(
        "testcase_id", "day_bucket", "testresult_id", RUN,
        *[_zero(c).cast("int").alias(c) for c in
          ["runtime_milliseconds", "number_of_200", "number_of_400", "number_of_500"]])


def error_runs(statistics: DataFrame) -> DataFrame:
    """Stored runs that received at least one 4xx or 5xx response."""
    return statistics.where((_zero("number_of_400") > 0) | (_zero("number_of_500") > 0))


def daily_testcase_summary(statistics: DataFrame) -> DataFrame:
    """Per (test case, day bucket): runs, empty and failing runs, durations, response totals."""
    rt = F.col("runtime_milliseconds")
    measured = F.when(rt >= 0, rt)
    return statistics.groupBy("testcase_id", "day_bucket").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(rt == -1).alias("empty_runs"),
        F.count_if(_has_server_errors()).alias("error_runs"),
        F.avg(measured).alias("avg_runtime_ms"),
        F.max(measured).alias("max_runtime_ms"),
        F.sum(_zero("number_of_200")).cast("bigint").alias("total_200"),
        F.sum(_zero("number_of_400")).cast("bigint").alias("total_400"),
        F.sum(_zero("number_of_500")).cast("bigint").alias("total_500"))


def testcase_activity(statistics: DataFrame) -> DataFrame:
    """Per test case: first and last run, number of runs and of day buckets."""
    return statistics.groupBy("testcase_id").agg(
        F.min(RUN).alias("first_run"), F.max(RUN).alias("last_run"),
        F.count(F.lit(1)).alias("runs"), F.countDistinct("day_bucket").alias("days"))


def silent_testcases(statistics: DataFrame, now: Column, silence_seconds: int = 86_400) -> DataFrame:
    """Test cases whose latest run is more than ``silence_seconds`` before ``now``."""
    last = statistics.groupBy("testcase_id").agg(F.max(RUN).alias("last_run"))
    silent = F.floor((F.unix_micros(now) - F.unix_micros(F.col("last_run"))) / 1_000_000)
    return (last.where(F.unix_micros(F.col("last_run")) < F.unix_micros(now) - silence_seconds * 1_000_000)
            .select("testcase_id", "last_run", silent.cast("bigint").alias("silent_seconds")))


def hourly_error_rate(statistics: DataFrame) -> DataFrame:
    """Per test case and UTC hour: runs, runs with server errors and their share."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col(RUN)) / 3600) * 3600)
    agg = statistics.groupBy("testcase_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(_has_server_errors()).alias("error_runs"))
    return agg.select("*", (F.col("error_runs") / F.col("runs")).alias("error_rate"))


def bucket_mismatch_audit(statistics: DataFrame) -> DataFrame:
    """Stored rows whose day bucket is not the UTC date of their run time."""
    utc = day_bucket(F.col(RUN))
    return (statistics.where(F.col("day_bucket") != utc)
            .select("testcase_id", "day_bucket", RUN, utc.alias("utc_day")))


def distinct_testcases_per_day_approx(statistics: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct test cases per day bucket (HyperLogLog++, mergeable partials)."""
    return statistics.groupBy("day_bucket").agg(
        F.approx_count_distinct("testcase_id", rsd).alias("testcases"))


PERCENTILES = {"p50": 0.50, "p95": 0.95, "p99": 0.99}


def _durations(statistics: DataFrame) -> DataFrame:
    return statistics.where(F.col("runtime_milliseconds") >= 0).select("testcase_id", "runtime_milliseconds")


def duration_percentiles_exact(statistics: DataFrame) -> DataFrame:
    """Per test case, exact nearest-rank 50th, 95th and 99th percentiles of run duration."""
    ranks = {name: quantiles.percentile_rank(p) for name, p in PERCENTILES.items()}
    result = quantiles.nearest_rank(_durations(statistics), ["testcase_id"], "runtime_milliseconds", ranks)
    return result.select("testcase_id", F.col("n").cast("bigint").alias("n"),
                         *[F.col(name).cast("int").alias(name) for name in PERCENTILES])


def duration_percentiles_approx(statistics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per test case, approximate percentiles in one aggregation (rank error about n/accuracy)."""
    d = _durations(statistics)
    agg = d.groupBy("testcase_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("runtime_milliseconds", list(PERCENTILES.values()), accuracy).alias("_p"))
    return agg.select("testcase_id", "n",
                      *[F.col("_p")[i].cast("int").alias(name) for i, name in enumerate(PERCENTILES)])


def latest_n_runs(statistics: DataFrame, n: int = 100) -> DataFrame:
    """Per test case, its ``n`` newest runs with measures (null as 0), rank 1 = newest.

    The rank filter becomes a WindowGroupLimit: each task keeps at most ``n``
    rows per test case before the shuffle, so a busy test case moves ``n``
    rows per task rather than all of its runs.
    """
    w = Window.partitionBy("testcase_id").orderBy(
        F.col(RUN).desc(), F.col("day_bucket").desc(), F.col("testresult_id").asc_nulls_last())
    view = statistics_view(statistics)
    return (view.select("*", F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= n)
            .select("testcase_id", "rank", "day_bucket", "testresult_id", RUN,
                    "runtime_milliseconds", "number_of_200", "number_of_400", "number_of_500"))


def failure_streaks(statistics: DataFrame, min_runs: int = 3) -> DataFrame:
    """Per test case, stretches of ``min_runs`` or more consecutive runs with server errors.

    Each failing run is labelled with the latest non-failing run at or before
    it; failing runs sharing a label are one stretch.
    """
    rows = statistics.select("testcase_id", "day_bucket", RUN, "number_of_500",
                             _has_server_errors().alias("_failing"))
    labelled = sequence.last_marked_before(
        rows, ["testcase_id"], _run_order(), sequence.day_chunk(RUN),
        marked=~F.col("_failing"), key=F.struct(F.col(RUN), F.col("day_bucket")), name="_since")
    streaks = (labelled.where(F.col("_failing"))
               .groupBy("testcase_id", "_since")
               .agg(F.min(RUN).alias("streak_start"), F.max(RUN).alias("streak_end"),
                    F.count(F.lit(1)).alias("runs"),
                    F.sum("number_of_500").cast("bigint").alias("total_500")))
    return streaks.where(F.col("runs") >= min_runs).select(
        "testcase_id", "streak_start", "streak_end", "runs", "total_500")


def outage_incidents(statistics: DataFrame) -> DataFrame:
    """Failure streaks that overlap in time, of whatever test cases, merged into incidents.

    A streak opens a new incident when it starts after every earlier streak has ended. How far earlier streaks reach
    is a running maximum, taken within each hour and carried over from the hours before, so no task sorts all streaks.
    """
    order = [F.col("streak_start"), F.col("streak_end"), F.col("testcase_id")]
    hour = sequence.hour_chunk("streak_start")
    reached = sequence.greatest_before(failure_streaks(statistics), [], order, hour, "streak_end", "_reached")
    opens = F.col("_reached").isNull() | (F.col("streak_start") > F.col("_reached"))
    marked = sequence.last_marked_before(reached, [], order, hour, opens, F.col("streak_start"), "incident_start")
    return marked.groupBy("incident_start").agg(
        F.max("streak_end").alias("incident_end"), F.countDistinct("testcase_id").alias("testcases"),
        F.count("*").alias("streaks"), F.sum("runs").alias("runs"), F.sum("total_500").alias("total_500"))


def prefix_medians(values: list[int]) -> list[tuple[int, int]]:
    """For the first 1, 2, ... values: their lower median and the sum of their distances from it."""
    low, high, sums, found = [], [], [0, 0], []  # heaps of the lower half (negated) and the upper half
    for value in values:
        moved = -heapq.heappushpop(low, -value)  # the greatest of the lower half and the new value
        sums[0] += value - moved
        heapq.heappush(high, moved)
        sums[1] += moved
        if len(high) > len(low):
            moved = heapq.heappop(high)
            heapq.heappush(low, -moved)
            sums = [sums[0] + moved, sums[1] - moved]
        median = -low[0]
        found.append((median, median * (len(low) - len(high)) - sums[0] + sums[1]))
    return found


def _best_splits(batches):
    """For each series of (day, value) in day order, the split whose sides lie closest to their medians."""
    for batch in batches:
        rows = []
        for case, series in zip(batch.column("testcase_id").to_pylist(), batch.column("series").to_pylist(), strict=True):
            values = [point["value"] for point in series]
            before, after = prefix_medians(values), prefix_medians(values[::-1])[::-1]
            at = min(range(1, len(values)), key=lambda i: before[i - 1][1] + after[i][1])
            rows.append({"testcase_id": case, "shift_day": series[at]["day"], "days_before": at, "days_after": len(values) - at,
                         "before_ms": before[at - 1][0], "after_ms": after[at][0]})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("testcase_id", pa.string()), ("shift_day", pa.string()), ("days_before", pa.int64()),
                                                          ("days_after", pa.int64()), ("before_ms", pa.int32()), ("after_ms", pa.int32())]))


def duration_level_shift(statistics: DataFrame) -> DataFrame:
    """Per test case, the day from which its usual duration differs most clearly from before, and both levels.

    A day's value is the lower median of its durations; the best split of the days leaves the least sum of distances from the
    lower median of either side, the earliest of equal ones. A series has one value a day, so it stays small however many runs there are.
    """
    runs = statistics.where(F.col("runtime_milliseconds") >= 0).select("testcase_id", day_bucket(RUN).alias("day"), "runtime_milliseconds")
    daily = quantiles.nearest_rank(runs, ["testcase_id", "day"], "runtime_milliseconds", {"value": quantiles.lower_median_rank()})
    series = daily.groupBy("testcase_id").agg(F.array_sort(F.collect_list(F.struct("day", "value"))).alias("series")).where(F.size("series") > 1)
    return series.mapInArrow(_best_splits, "testcase_id string, shift_day string, days_before bigint, days_after bigint, before_ms int, after_ms int")


def run_gaps(statistics: DataFrame, min_runs: int = 10, factor: int = 3) -> DataFrame:
    """Gaps between consecutive runs longer than ``factor`` times the test case's median gap."""
    rows = statistics.select("testcase_id", "day_bucket", RUN)
    counts = rows.groupBy("testcase_id").agg(F.count(F.lit(1)).alias("_runs"))
    eligible = rows.join(counts.where(F.col("_runs") >= min_runs).select("testcase_id"), "testcase_id",
                         "left_semi")
    with_prev = sequence.previous_value(eligible, ["testcase_id"], _run_order(),
                                        sequence.day_chunk(RUN), RUN, "_prev")
    gaps = with_prev.where(F.col("_prev").isNotNull()).select(
        "testcase_id", F.col("_prev").alias("gap_start"), F.col(RUN).alias("gap_end"),
        (F.unix_seconds(F.col(RUN)) - F.unix_seconds(F.col("_prev"))).alias("gap_seconds"))
    medians = quantiles.nearest_rank(gaps, ["testcase_id"], "gap_seconds",
                                     {"median_gap_seconds": quantiles.lower_median_rank()})
    return (gaps.join(medians.select("testcase_id", "median_gap_seconds"), "testcase_id")
            .where(F.col("gap_seconds") > factor * F.col("median_gap_seconds"))
            .select("testcase_id", "gap_start", "gap_end", F.col("gap_seconds").cast("bigint"),
                    F.col("median_gap_seconds").cast("bigint")))


def slow_runs_vs_trailing_median(statistics: DataFrame, window_runs: int = 20,
                                 factor: int = 3) -> DataFrame:
    """Runs slower than ``factor`` times the median of the test case's previous ``window_runs``."""
    rows = statistics.where(F.col("runtime_milliseconds") >= 0).select(
        "testcase_id", "day_bucket", RUN, "runtime_milliseconds")
    with_prev = sequence.preceding_values(
        rows, ["testcase_id"], _run_order(), sequence.day_chunk(RUN),
        "runtime_milliseconds", window_runs, "_prev", "_before")
    lo, hi = (window_runs + 1) // 2 - 1, window_runs // 2
    ordered = F.array_sort(F.col("_prev"))
    median = (ordered[lo].cast("double") + ordered[hi].cast("double")) / 2
    flagged = (with_prev.where(F.col("_before") >= window_runs)
               .select("testcase_id", "day_bucket", RUN, "runtime_milliseconds",
                       median.alias("trailing_median")))
    return flagged.where(F.col("runtime_milliseconds") > factor * F.col("trailing_median"))


def testcase_health_30d(statistics: DataFrame, now: Column, days: int = 30) -> DataFrame:
    """Per test case over the last ``days`` days: runs, errors, availability, median duration."""
    recent = statistics.where((F.col(RUN) >= minus_days(now, days)) & (F.col(RUN) <= now))
    rt = F.col("runtime_milliseconds")
    summary = recent.groupBy("testcase_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(_has_server_errors()).alias("error_runs"),
        F.count_if(rt == -1).alias("empty_runs"),
        F.max(RUN).alias("last_run"))
    medians = quantiles.nearest_rank(recent.where(rt >= 0), ["testcase_id"], "runtime_milliseconds",
                                     {"median_runtime_ms": quantiles.lower_median_rank()})
    return (summary.join(medians.select("testcase_id", "median_runtime_ms"), "testcase_id", "left")
            .select("testcase_id", "runs", "error_runs", "empty_runs",
                    (1 - F.col("error_runs") / F.col("runs")).alias("availability"),
                    "last_run", F.col("median_runtime_ms").cast("int").alias("median_runtime_ms")))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what each report returns; tests compare the reports with it. Reports that
# take "now" are stated at 2025-11-28 06:00:00 UTC.

STATISTICS_VIEW_SQL = """
SELECT testcase_id, day_bucket, testresult_id, testresult_datetime_run,
       COALESCE(runtime_milliseconds, 0) AS runtime_milliseconds,
       COALESCE(number_of_200, 0) AS number_of_200, COALESCE(number_of_400, 0) AS number_of_400,
       COALESCE(number_of_500, 0) AS number_of_500
FROM statistics
"""

ERROR_RUNS_SQL = """
SELECT * FROM statistics
WHERE COALESCE(number_of_400, 0) > 0 OR COALESCE(number_of_500, 0) > 0
"""

DAILY_TESTCASE_SUMMARY_SQL = """
SELECT testcase_id, day_bucket, COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE runtime_milliseconds = -1) AS empty_runs,
       COUNT(*) FILTER (WHERE COALESCE(number_of_500, 0) > 0) AS error_runs,
       AVG(runtime_milliseconds) FILTER (WHERE runtime_milliseconds >= 0) AS avg_runtime_ms,
       MAX(runtime_milliseconds) FILTER (WHERE runtime_milliseconds >= 0) AS max_runtime_ms,
       CAST(SUM(COALESCE(number_of_200, 0)) AS BIGINT) AS total_200,
       CAST(SUM(COALESCE(number_of_400, 0)) AS BIGINT) AS total_400,
       CAST(SUM(COALESCE(number_of_500, 0)) AS BIGINT) AS total_500
FROM statistics GROUP BY testcase_id, day_bucket
"""

TESTCASE_ACTIVITY_SQL = """
SELECT testcase_id, MIN(testresult_datetime_run) AS first_run, MAX(testresult_datetime_run) AS last_run,
       COUNT(*) AS runs, COUNT(DISTINCT day_bucket) AS days
FROM statistics GROUP BY testcase_id
"""

SILENT_TESTCASES_SQL = """
SELECT testcase_id, MAX(testresult_datetime_run) AS last_run,
       CAST(FLOOR(epoch(TIMESTAMPTZ '2025-11-28 06:00:00+00') - epoch(MAX(testresult_datetime_run))) AS BIGINT)
           AS silent_seconds
FROM statistics GROUP BY testcase_id
HAVING MAX(testresult_datetime_run) < TIMESTAMPTZ '2025-11-27 06:00:00+00'
"""

HOURLY_ERROR_RATE_SQL = """
SELECT testcase_id, to_timestamp(FLOOR(epoch(testresult_datetime_run) / 3600) * 3600) AS hour,
       COUNT(*) AS runs, COUNT(*) FILTER (WHERE COALESCE(number_of_500, 0) > 0) AS error_runs,
       COUNT(*) FILTER (WHERE COALESCE(number_of_500, 0) > 0) / COUNT(*) AS error_rate
FROM statistics GROUP BY 1, 2
"""

BUCKET_MISMATCH_AUDIT_SQL = """
SELECT testcase_id, day_bucket, testresult_datetime_run,
       strftime(timezone('UTC', testresult_datetime_run), '%Y-%m-%d') AS utc_day
FROM statistics
WHERE day_bucket <> strftime(timezone('UTC', testresult_datetime_run), '%Y-%m-%d')
"""

DURATION_PERCENTILES_EXACT_SQL = """
WITH v AS (
  SELECT testcase_id, runtime_milliseconds AS r,
         ROW_NUMBER() OVER (PARTITION BY testcase_id ORDER BY runtime_milliseconds) AS rn,
         COUNT(*) OVER (PARTITION BY testcase_id) AS n
  FROM statistics WHERE runtime_milliseconds >= 0)
SELECT testcase_id, n,
       MAX(r) FILTER (WHERE rn = (n * 50 + 99) // 100) AS p50,
       MAX(r) FILTER (WHERE rn = (n * 95 + 99) // 100) AS p95,
       MAX(r) FILTER (WHERE rn = (n * 99 + 99) // 100) AS p99
FROM v GROUP BY testcase_id, n
"""

LATEST_N_RUNS_SQL = """
SELECT * FROM (
  SELECT testcase_id,
         CAST(ROW_NUMBER() OVER (PARTITION BY testcase_id ORDER BY testresult_datetime_run DESC,
              day_bucket DESC, testresult_id ASC NULLS LAST) AS INT) AS rank,
         day_bucket, testresult_id, testresult_datetime_run,
         COALESCE(runtime_milliseconds, 0) AS runtime_milliseconds,
         COALESCE(number_of_200, 0) AS number_of_200, COALESCE(number_of_400, 0) AS number_of_400,
         COALESCE(number_of_500, 0) AS number_of_500
  FROM statistics) WHERE rank <= 100
"""

FAILURE_STREAKS_SQL = """
WITH o AS (
  SELECT testcase_id, testresult_datetime_run AS ts, number_of_500,
         COALESCE(number_of_500, 0) > 0 AS failing,
         ROW_NUMBER() OVER (PARTITION BY testcase_id ORDER BY testresult_datetime_run, day_bucket) AS rn,
         ROW_NUMBER() OVER (PARTITION BY testcase_id, COALESCE(number_of_500, 0) > 0
                            ORDER BY testresult_datetime_run, day_bucket) AS rn_same
  FROM statistics)
SELECT testcase_id, MIN(ts) AS streak_start, MAX(ts) AS streak_end, COUNT(*) AS runs,
       CAST(SUM(number_of_500) AS BIGINT) AS total_500
FROM o WHERE failing GROUP BY testcase_id, rn - rn_same HAVING COUNT(*) >= 3
"""

RUN_GAPS_SQL = """
WITH busy AS (SELECT testcase_id FROM statistics GROUP BY 1 HAVING COUNT(*) >= 10),
o AS (
  SELECT s.testcase_id, testresult_datetime_run AS ts,
         LAG(testresult_datetime_run) OVER (PARTITION BY s.testcase_id
                                            ORDER BY testresult_datetime_run, day_bucket) AS prev
  FROM statistics s JOIN busy USING (testcase_id)),
g AS (
  SELECT testcase_id, prev AS gap_start, ts AS gap_end,
         CAST(epoch(ts) - epoch(prev) AS BIGINT) AS gap_seconds
  FROM o WHERE prev IS NOT NULL),
m AS (
  SELECT testcase_id, gap_seconds,
         ROW_NUMBER() OVER (PARTITION BY testcase_id ORDER BY gap_seconds) AS rn,
         COUNT(*) OVER (PARTITION BY testcase_id) AS cnt
  FROM g),
med AS (SELECT testcase_id, MAX(gap_seconds) FILTER (WHERE rn = (cnt + 1) // 2) AS median_gap_seconds
        FROM m GROUP BY 1)
SELECT g.testcase_id, gap_start, gap_end, gap_seconds, median_gap_seconds
FROM g JOIN med USING (testcase_id) WHERE gap_seconds > 3 * median_gap_seconds
"""

SLOW_RUNS_VS_TRAILING_MEDIAN_SQL = """
WITH o AS (
  SELECT testcase_id, day_bucket, testresult_datetime_run, runtime_milliseconds,
         ROW_NUMBER() OVER (PARTITION BY testcase_id ORDER BY testresult_datetime_run, day_bucket) AS rn,
         list_sort(LIST(runtime_milliseconds) OVER (PARTITION BY testcase_id
             ORDER BY testresult_datetime_run, day_bucket ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)) AS prev
  FROM statistics WHERE runtime_milliseconds >= 0),
t AS (SELECT *, (CAST(prev[10] AS DOUBLE) + CAST(prev[11] AS DOUBLE)) / 2 AS trailing_median FROM o WHERE rn > 20)
SELECT testcase_id, day_bucket, testresult_datetime_run, runtime_milliseconds, trailing_median
FROM t WHERE runtime_milliseconds > 3 * trailing_median
"""

TESTCASE_HEALTH_30D_SQL = """
WITH r AS (
  SELECT * FROM statistics
  WHERE testresult_datetime_run >= TIMESTAMPTZ '2025-10-29 06:00:00+00'
    AND testresult_datetime_run <= TIMESTAMPTZ '2025-11-28 06:00:00+00'),
agg AS (
  SELECT testcase_id, COUNT(*) AS runs,
         COUNT(*) FILTER (WHERE COALESCE(number_of_500, 0) > 0) AS error_runs,
         COUNT(*) FILTER (WHERE runtime_milliseconds = -1) AS empty_runs,
         MAX(testresult_datetime_run) AS last_run
  FROM r GROUP BY 1),
m AS (
  SELECT testcase_id, runtime_milliseconds AS v,
         ROW_NUMBER() OVER (PARTITION BY testcase_id ORDER BY runtime_milliseconds) AS rn,
         COUNT(*) OVER (PARTITION BY testcase_id) AS cnt
  FROM r WHERE runtime_milliseconds >= 0),
med AS (SELECT testcase_id, MAX(v) FILTER (WHERE rn = (cnt + 1) // 2) AS median_runtime_ms FROM m GROUP BY 1)
SELECT agg.testcase_id, runs, error_runs, empty_runs, 1 - error_runs / runs AS availability,
       last_run, median_runtime_ms
FROM agg LEFT JOIN med USING (testcase_id)
"""

OUTAGE_INCIDENTS_SQL = f"""
WITH streaks AS ({FAILURE_STREAKS_SQL}),
reached AS (
  SELECT *, MAX(streak_end) OVER (ORDER BY streak_start, streak_end, testcase_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM streaks),
numbered AS (
  SELECT *, COUNT(*) FILTER (WHERE reached IS NULL OR streak_start > reached)
              OVER (ORDER BY streak_start, streak_end, testcase_id ROWS UNBOUNDED PRECEDING) AS incident FROM reached)
SELECT MIN(streak_start) AS incident_start, MAX(streak_end) AS incident_end, COUNT(DISTINCT testcase_id) AS testcases,
       COUNT(*) AS streaks, CAST(SUM(runs) AS BIGINT) AS runs, CAST(SUM(total_500) AS BIGINT) AS total_500
FROM numbered GROUP BY incident
"""

DURATION_LEVEL_SHIFT_SQL = """
WITH daily AS (
  SELECT testcase_id, strftime(timezone('UTC', testresult_datetime_run), '%Y-%m-%d') AS day,
         quantile_disc(runtime_milliseconds, 0.5) AS ms
  FROM statistics WHERE runtime_milliseconds >= 0 GROUP BY ALL),
splits AS (
  SELECT testcase_id, day, COUNT(*) OVER earlier AS days_before, COUNT(*) OVER later AS days_after,
         quantile_disc(ms, 0.5) OVER earlier AS before_ms, quantile_disc(ms, 0.5) OVER later AS after_ms
  FROM daily
  WINDOW earlier AS (PARTITION BY testcase_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         later AS (PARTITION BY testcase_id ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
costs AS (
  SELECT s.*, SUM(ABS(d.ms - IF(d.day < s.day, s.before_ms, s.after_ms))) AS cost
  FROM splits s JOIN daily d USING (testcase_id) WHERE s.days_before > 0 GROUP BY ALL)
SELECT testcase_id, day AS shift_day, days_before, days_after, before_ms, after_ms
FROM costs QUALIFY ROW_NUMBER() OVER (PARTITION BY testcase_id ORDER BY cost, day) = 1
"""
