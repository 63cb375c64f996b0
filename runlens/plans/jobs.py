"""Jobs over a folder of tables: one function per report or pipeline.

Every job takes a SparkSession and a folder holding the tables as Parquet
(``testresults``, ``export_lines``, ``statistics``, ``legacy_statistics``,
``lookup_requests``; ``<folder>/<table>.parquet``) and returns a DataFrame.
Jobs that change tables first copy the given statistics and staging tables
into new tables under the shared work folder (``spark.checkpoint.dir``), so
the inputs are never modified, and return the resulting table.

Lookups and health reports are evaluated as of ``ASKED_AT``, the instant the
lookup requests of a folder were asked, unless another ``now`` is given.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens import schemas
from runlens.functions.times import instant
from runlens.operators import exports, failures, har, health, lookup, maintenance
from runlens.plans import batch
from runlens.sources import export, tables

# JSON strings of any length; by default Spark's reader refuses those over 20 million characters.
ANY_LENGTH = {"maxStringLen": "2147483647"}
# The instant at which lookup_requests were asked; reports use it as "now".
ASKED_AT = "2025-11-28 06:00:00"
# Parameters of the single-test-case lookups: the earliest run wanted.
SINCE_BOUND = "2025-11-20 00:00:00"
LOOKUP_MIN_DATETIME = "2025-11-27 12:00:00+0100"
# Parameters of the keyed bucket scan.
SCAN_DAY = "2025-11-27"
SCAN_SINCE = "2025-11-27 12:00:00"


def _now(now: str | None) -> Column:
    return instant(now or ASKED_AT)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder, read under its fixed schema."""
    ddl = {"testresults": schemas.TESTRESULTS, "export_lines": schemas.EXPORT_LINES,
           "statistics": schemas.STATISTICS, "legacy_statistics": schemas.LEGACY_STATISTICS,
           "lookup_requests": schemas.LOOKUP_REQUESTS}.get(name)
    reader = spark.read.schema(ddl) if ddl else spark.read
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """``df`` in as many parts as ``runlens.parse.partitions`` says; as it is scanned when that is unset.

    Parsing HARs is CPU bound. A table of a few large files can come in fewer splits than there are cores; whoever
    runs the job on such a table may spread its rows. A large table has splits enough, and its text is not to be shuffled.
    """
    parts = df.sparkSession.conf.get("runlens.parse.partitions", None)
    return df.repartition(int(parts)) if parts else df


def _results(spark, d):
    return spread(table(spark, d, "testresults"))


def _stats(spark, d):
    return table(spark, d, "statistics")


def _lines(spark, d):
    return spread(table(spark, d, "export_lines"))


def _requests(spark, d):
    return table(spark, d, "lookup_requests")


# HAR analysis of the staging table.

def run_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return har.run_statistics(_results(spark, tables_dir))


def rejected_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return har.rejected_results(_results(spark, tables_dir))


def har_entry_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return har.har_entry_counts(_results(spark, tables_dir))


def har_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return har.har_entries_view(_results(spark, tables_dir))


def status_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return har.status_class_counts(_results(spark, tables_dir))


def run_time_sum_vs_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return har.run_time_sum_vs_span(_results(spark, tables_dir))


def run_duration_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return har.run_duration_bounds(_results(spark, tables_dir))


def entry_status_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return har.entry_status_histogram(_results(spark, tables_dir))


def slowest_entries_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return har.slowest_entries_topk(_results(spark, tables_dir), 10)


def host_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return har.host_error_summary(_results(spark, tables_dir))


def host_timing_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return har.host_timing_breakdown(_results(spark, tables_dir))


def page_step_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return har.page_step_breakdown(_results(spark, tables_dir))


def broken_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failures.broken_resources(_results(spark, tables_dir))


def host_wait_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failures.host_wait_attribution(_results(spark, tables_dir))


def har_parse_rate_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time the HAR analysis of the whole staging table: MB parsed per second per core."""
    results = _results(spark, tables_dir)
    megabytes = results.select((F.sum(F.octet_length("har")) / 1e6).alias("mb")).first()["mb"] or 0.0
    cores = spark.sparkContext.defaultParallelism
    start = time.perf_counter()
    har.measure_runs(results).write.format("noop").mode("overwrite").save()
    seconds = time.perf_counter() - start
    rows = results.count()
    measured = [(rows, float(megabytes), cores, seconds, megabytes / seconds / cores if seconds else None)]
    return spark.createDataFrame(measured, "runs BIGINT, megabytes DOUBLE, cores INT, seconds DOUBLE, "
                                           "mb_per_second_per_core DOUBLE")


# The staging backlog.

def count_staged_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.count_results(_results(spark, tables_dir))


def staged_backlog_by_testcase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.staged_backlog_by_testcase(_results(spark, tables_dir))


# Health reports over the statistics table.

def statistics_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.statistics_view(_stats(spark, tables_dir))


def error_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.error_runs(_stats(spark, tables_dir))


def daily_testcase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.daily_testcase_summary(_stats(spark, tables_dir))


def testcase_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.testcase_activity(_stats(spark, tables_dir))


def silent_testcases(spark: SparkSession, tables_dir: str, now: str | None = None) -> DataFrame:
    return health.silent_testcases(_stats(spark, tables_dir), _now(now))


def hourly_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.hourly_error_rate(_stats(spark, tables_dir))


def bucket_mismatch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.bucket_mismatch_audit(_stats(spark, tables_dir))


def distinct_testcases_per_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.distinct_testcases_per_day_approx(_stats(spark, tables_dir))


def duration_percentiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.duration_percentiles_exact(_stats(spark, tables_dir))


def duration_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.duration_percentiles_approx(_stats(spark, tables_dir))


def latest_n_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.latest_n_runs(_stats(spark, tables_dir), 100)


def failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.failure_streaks(_stats(spark, tables_dir))


def outage_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.outage_incidents(_stats(spark, tables_dir))


def duration_level_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.duration_level_shift(_stats(spark, tables_dir))


def run_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.run_gaps(_stats(spark, tables_dir))


def slow_runs_vs_trailing_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.slow_runs_vs_trailing_median(_stats(spark, tables_dir))


def testcase_health_30d(spark: SparkSession, tables_dir: str, now: str | None = None) -> DataFrame:
    return health.testcase_health_30d(_stats(spark, tables_dir), _now(now))


# Lookups.

def statistics_json_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.statistics_json_rows(_stats(spark, tables_dir))


def statistics_bucket_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats = _stats(spark, tables_dir)
    return lookup.statistics_bucket_scan(stats, lookup.busiest_testcase(stats), SCAN_DAY,
                                         instant(SCAN_SINCE))


def statistics_since(spark: SparkSession, tables_dir: str, now: str | None = None) -> DataFrame:
    stats = _stats(spark, tables_dir)
    return lookup.statistics_since(stats, lookup.busiest_testcase(stats), instant(SINCE_BOUND), _now(now))


def statistics_lookup(spark: SparkSession, tables_dir: str, now: str | None = None) -> DataFrame:
    stats = _stats(spark, tables_dir)
    return lookup.statistics_lookup(stats, lookup.busiest_testcase(stats), LOOKUP_MIN_DATETIME, _now(now))


def statistics_lookup_json(spark: SparkSession, tables_dir: str, now: str | None = None) -> DataFrame:
    stats = _stats(spark, tables_dir)
    return lookup.statistics_lookup_json(stats, lookup.busiest_testcase(stats), LOOKUP_MIN_DATETIME,
                                         _now(now))


def lookup_request_validation(spark: SparkSession, tables_dir: str, now: str | None = None) -> DataFrame:
    return lookup.lookup_request_validation(_requests(spark, tables_dir), _now(now))


def lookup_day_buckets(spark: SparkSession, tables_dir: str, now: str | None = None) -> DataFrame:
    return lookup.lookup_day_buckets(_requests(spark, tables_dir), _now(now))


def bulk_statistics_lookup(spark: SparkSession, tables_dir: str, now: str | None = None) -> DataFrame:
    return lookup.bulk_statistics_lookup(_stats(spark, tables_dir), _requests(spark, tables_dir), _now(now))


def lookup_result_counts(spark: SparkSession, tables_dir: str, now: str | None = None) -> DataFrame:
    return lookup.lookup_result_counts(_stats(spark, tables_dir), _requests(spark, tables_dir), _now(now))


def export_statistics_json(spark: SparkSession, tables_dir: str, now: str | None = None) -> DataFrame:
    """Write one JSON document per lookup request and return them as written."""
    docs = lookup.export_statistics_json(_stats(spark, tables_dir), _requests(spark, tables_dir), _now(now))
    path = batch.new_work_path(spark, "lookup-documents")
    lookup.write_json_documents(docs, path)
    return spark.read.schema("request_id BIGINT, status INT, body STRING").options(**ANY_LENGTH).json(path)


def lookup_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.lookup_near_misses(_requests(spark, tables_dir), _stats(spark, tables_dir))


# Export files.

def read_result_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export.read_result_export(_lines(spark, tables_dir))


def normalize_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export.normalize_results(export.read_result_export(_lines(spark, tables_dir)))


def rejected_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export.rejected_export_lines(_lines(spark, tables_dir))


def import_result_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export.import_result_export(_lines(spark, tables_dir), _results(spark, tables_dir))


def export_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.export_duplicate_ids(_lines(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.late_arrivals(_lines(spark, tables_dir))


def export_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.export_failure_summary(_lines(spark, tables_dir))


def failed_run_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failures.failed_run_triage(_lines(spark, tables_dir))


def script_failure_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failures.script_failure_causes(_lines(spark, tables_dir))


def export_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export.export_file_audit(_lines(spark, tables_dir))


# Audits before changing the statistics table.

def reanalysis_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maintenance.reanalysis_diff(_results(spark, tables_dir), _stats(spark, tables_dir))


def rebucket_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maintenance.rebucket_conflicts(table(spark, tables_dir, "legacy_statistics"),
                                          _stats(spark, tables_dir))


def statistics_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maintenance.statistics_key_collisions(_results(spark, tables_dir), _stats(spark, tables_dir))


def batch_outcome_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the end-to-end batch makes of every run staged after importing the export files."""
    return maintenance.batch_outcomes(import_result_export(spark, tables_dir), _stats(spark, tables_dir))


# Pipelines that change tables (on copies under the work folder).

def upsert_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = batch.materialize_statistics(spark, _stats(spark, tables_dir))
    return tables.upsert_statistics(spark, path, har.run_statistics(_results(spark, tables_dir)))


def rebucket_legacy_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = batch.materialize_statistics(spark, _stats(spark, tables_dir))
    return tables.rebucket_legacy_statistics(spark, path, table(spark, tables_dir, "legacy_statistics"))


def compute_statistics_and_drain(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats_path = batch.materialize_statistics(spark, _stats(spark, tables_dir))
    staging = batch.materialize_testresults(spark, _results(spark, tables_dir))
    return batch.compute_statistics_and_drain(spark, staging, stats_path).statistics


def exports_to_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats_path = batch.materialize_statistics(spark, _stats(spark, tables_dir))
    staging = batch.materialize_testresults(spark, _results(spark, tables_dir))
    return batch.exports_to_statistics(spark, _lines(spark, tables_dir), staging, stats_path).statistics


def drain_backlog_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats_path = batch.materialize_statistics(spark, _stats(spark, tables_dir))
    staging = batch.materialize_testresults(spark, _results(spark, tables_dir))
    return batch.drain_backlog_rounds(spark, _lines(spark, tables_dir), staging, stats_path).statistics


def repair_day_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.repair_day_buckets(spark, batch.materialize_statistics(spark, _stats(spark, tables_dir)))


def drain_while_importing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What staging holds when export files were imported between a drain's save and its purge."""
    stats_path = batch.materialize_statistics(spark, _stats(spark, tables_dir))
    staging = batch.materialize_testresults(spark, _results(spark, tables_dir))
    saved = batch.save_statistics(spark, staging, stats_path)
    batch.import_exports(spark, _lines(spark, tables_dir), staging)
    tables.purge_consumed(spark, staging, saved.snapshot)
    return tables.staged_results(spark, staging).select("testresult_id", "testcase_id", "datetime_run", "har")


def strict_statistics_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the strict batch failed, on how many runs, and the size of both tables afterwards."""
    stats_path = batch.materialize_statistics(spark, _stats(spark, tables_dir))
    staging = batch.materialize_testresults(spark, _results(spark, tables_dir))
    try:
        batch.compute_statistics_and_drain(spark, staging, stats_path, strict=True)
        bad_runs = 0
    except batch.UnreadableEntry as error:
        bad_runs = error.runs
    staged = tables.staged_backlog(spark, staging).count()
    return tables.read_statistics(spark, stats_path).agg(
        F.lit(bad_runs > 0).alias("failed"), F.lit(bad_runs).cast("bigint").alias("bad_runs"),
        F.count("*").alias("statistics_rows"), F.lit(staged).cast("bigint").alias("staged_rows"))
