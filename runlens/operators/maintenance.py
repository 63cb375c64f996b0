"""Checks around changes of the statistics table: what would be overwritten or collide, and what became of each run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens import schemas
from runlens.functions.times import day_bucket
from runlens.operators.har import measure_runs, run_statistics
from runlens.sources.tables import legacy_as_bucketed

KEY = schemas.STATISTICS_KEY
MEASURES = schemas.MEASURES


def _same(prefix_a: str, prefix_b: str) -> Column:
    same = F.lit(True)
    for m in MEASURES:
        same = same & F.col(f"{prefix_a}{m}").eqNullSafe(F.col(f"{prefix_b}{m}"))
    return same


def _prefixed(df: DataFrame, prefix: str, keep: list[str]) -> DataFrame:
    return df.select(*keep, *[F.col(m).alias(f"{prefix}{m}") for m in MEASURES])


def reanalysis_diff(testresults: DataFrame, statistics: DataFrame) -> DataFrame:
    """Staged runs whose statistics key is already stored, with stored and new measures."""
    new = _prefixed(run_statistics(testresults), "new_", ["testresult_id", *KEY])
    stored = _prefixed(statistics, "stored_", KEY)
    joined = new.join(stored, KEY)
    return joined.select(
        "testresult_id", *KEY,
        F.col("stored_runtime_milliseconds").alias("stored_runtime_ms"),
        F.col("new_runtime_milliseconds").alias("new_runtime_ms"),
        F.col("stored_number_of_500").alias("stored_500"), F.col("new_number_of_500").alias("new_500"),
        _same("stored_", "new_").alias("same_measures"))


def rebucket_conflicts(legacy: DataFrame, statistics: DataFrame) -> DataFrame:
    """Legacy rows whose bucketed key already exists, with both sets of measures."""
    old = _prefixed(legacy_as_bucketed(legacy), "legacy_", KEY)
    current = _prefixed(statistics, "current_", KEY)
    return old.join(current, KEY).select(
        *KEY,
        F.col("legacy_runtime_milliseconds").alias("legacy_runtime_ms"),
        F.col("current_runtime_milliseconds").alias("current_runtime_ms"),
        F.col("legacy_number_of_500").alias("legacy_500"),
        F.col("current_number_of_500").alias("current_500"),
        _same("legacy_", "current_").alias("same_measures"))


def statistics_key_collisions(testresults: DataFrame, statistics: DataFrame) -> DataFrame:
    """Staged keys shared by two staged runs or already present in statistics."""
    staged = (testresults.where(F.col("testcase_id").isNotNull() & F.col("datetime_run").isNotNull())
              .select("testcase_id", day_bucket("datetime_run").alias("day_bucket"),
                      F.col("datetime_run").alias("testresult_datetime_run"))
              .groupBy(*KEY).agg(F.count(F.lit(1)).alias("staged_results")))
    stored = statistics.select(*KEY).distinct().withColumn("in_statistics", F.lit(True))
    joined = staged.join(stored, KEY, "left").select(
        *KEY, "staged_results", F.coalesce("in_statistics", F.lit(False)).alias("in_statistics"))
    return joined.where((F.col("staged_results") >= 2) | F.col("in_statistics"))


def batch_outcomes(staged: DataFrame, statistics: DataFrame) -> DataFrame:
    """What a statistics batch makes of every staged run: saved, overwritten by another staged run, or the reason it is rejected.

    Of runs with one statistics key the greatest result id is stored (``saved_id``). ``replaced_stored`` tells whether
    ``statistics``, the table before the batch, held the key of a saved run. Each HAR is parsed once and only keys are shuffled; a
    rejected run has a group of its own, so that many of them do not meet in one task.
    """
    accepted = F.col("reason").isNull()
    runs = measure_runs(staged).select(
        "testresult_id", "testcase_id", F.when(accepted, day_bucket("datetime_run")).alias("day_bucket"),
        F.col("datetime_run").alias("testresult_datetime_run"), "reason",
        F.when(~accepted, F.col("testresult_id")).alias("_rejected"))
    winner = F.max("testresult_id").over(Window.partitionBy(*KEY, "_rejected"))
    stored = statistics.select(*KEY).distinct().withColumn("_stored", F.lit(True))
    judged = runs.withColumn("saved_id", F.when(accepted, winner)).join(stored, KEY, "left")
    saved = accepted & (F.col("saved_id") == F.col("testresult_id"))
    return judged.select(
        "testresult_id", "testcase_id",
        F.coalesce("reason", F.when(saved, "saved").otherwise("overwritten")).alias("outcome"), "saved_id",
        (saved & F.coalesce("_stored", F.lit(False))).alias("replaced_stored"))


# Reference SQL (DuckDB, tables registered as views under their names).

REBUCKET_CONFLICTS_SQL = """
SELECT l.testcase_id, s.day_bucket, l.datetime_run AS testresult_datetime_run,
       l.runtime_milliseconds AS legacy_runtime_ms, s.runtime_milliseconds AS current_runtime_ms,
       l.number_of_500 AS legacy_500, s.number_of_500 AS current_500,
       (l.runtime_milliseconds IS NOT DISTINCT FROM s.runtime_milliseconds
        AND l.number_of_200 IS NOT DISTINCT FROM s.number_of_200
        AND l.number_of_400 IS NOT DISTINCT FROM s.number_of_400
        AND l.number_of_500 IS NOT DISTINCT FROM s.number_of_500) AS same_measures
FROM legacy_statistics l JOIN statistics s
  ON s.testcase_id = l.testcase_id AND s.testresult_datetime_run = l.datetime_run
 AND s.day_bucket = strftime(timezone('UTC', l.datetime_run), '%Y-%m-%d')
"""

STATISTICS_KEY_COLLISIONS_SQL = """
WITH k AS (
  SELECT testcase_id, strftime(timezone('UTC', datetime_run), '%Y-%m-%d') AS day_bucket,
         datetime_run AS testresult_datetime_run, COUNT(*) AS staged_results
  FROM testresults WHERE testcase_id IS NOT NULL AND datetime_run IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT DISTINCT testcase_id, day_bucket, testresult_datetime_run FROM statistics)
SELECT k.testcase_id, k.day_bucket, k.testresult_datetime_run, k.staged_results,
       s.testcase_id IS NOT NULL AS in_statistics
FROM k LEFT JOIN s USING (testcase_id, day_bucket, testresult_datetime_run)
WHERE k.staged_results >= 2 OR s.testcase_id IS NOT NULL
"""
