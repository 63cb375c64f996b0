"""Analytics over export files and the staging backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.sources import export

# Export file names carry their export instant as yyyyMMdd'T'HHmmss'Z' (UTC).
EXPORT_STAMP_PATTERN = r"(\d{8}T\d{6})Z"


def export_instant(file_name):
    stamp = F.regexp_extract(file_name, EXPORT_STAMP_PATTERN, 1)
    return F.when(stamp != "", F.try_to_timestamp(F.concat(stamp, F.lit("+0000")),
                                                  F.lit("yyyyMMdd'T'HHmmssZ")))


def _records(lines: DataFrame) -> DataFrame:
    return export.normalize_results(export.read_result_export(lines))


def export_duplicate_ids(lines: DataFrame) -> DataFrame:
    """Result ids exported more than once: how often, how many distinct HARs, first and last file."""
    return (_records(lines).groupBy("testresult_id").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct(F.sha2("har", 256)).alias("distinct_hars"),
        F.min("file_name").alias("first_file"), F.max("file_name").alias("last_file"))
        .where(F.col("records") >= 2))


def late_arrivals(lines: DataFrame, max_lag_seconds: int = 86_400) -> DataFrame:
    """Exported runs that reached their file more than ``max_lag_seconds`` after they ran."""
    r = _records(lines).select("file_name", "line_no", "testresult_id", "datetime_run",
                               export_instant(F.col("file_name")).alias("_exported"))
    lag = F.floor((F.unix_micros(F.col("_exported")) - F.unix_micros(F.col("datetime_run"))) / 1_000_000)
    return (r.select("file_name", "line_no", "testresult_id", "datetime_run",
                     lag.cast("bigint").alias("lag_seconds"))
            .where(F.col("lag_seconds") > max_lag_seconds))


def export_failure_summary(lines: DataFrame) -> DataFrame:
    """Per test case, over each result's winning record: runs, failed runs, runs with a screenshot."""
    winners = export.latest_per_result(_records(lines).select(
        "file_name", "line_no", "testresult_id", "testcase_id", "exit_code", "fail_screenshot_filename"))
    shot = F.col("fail_screenshot_filename")
    return winners.groupBy("testcase_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(~F.coalesce(F.col("exit_code") == "0", F.lit(False))).alias("failed_runs"),
        F.count_if(shot.isNotNull() & (shot != "")).alias("with_screenshot"))


def staged_backlog_by_testcase(testresults: DataFrame) -> DataFrame:
    """Per test case (null included): staged results, oldest and newest run, HAR bytes."""
    size = F.octet_length("har")
    return testresults.groupBy("testcase_id").agg(
        F.count(F.lit(1)).alias("staged"),
        F.min("datetime_run").alias("oldest_run"), F.max("datetime_run").alias("newest_run"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("har_bytes"),
        F.max(size).cast("bigint").alias("max_har_bytes"))


# Reference SQL (DuckDB, tables registered as views under their names).

STAGED_BACKLOG_BY_TESTCASE_SQL = """
SELECT testcase_id, COUNT(*) AS staged, MIN(datetime_run) AS oldest_run, MAX(datetime_run) AS newest_run,
       CAST(COALESCE(SUM(strlen(har)), 0) AS BIGINT) AS har_bytes, CAST(MAX(strlen(har)) AS BIGINT) AS max_har_bytes
FROM testresults GROUP BY testcase_id
"""

COUNT_STAGED_RESULTS_SQL = "SELECT COUNT(*) AS staged FROM testresults"
