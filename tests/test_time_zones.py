"""Results do not depend on the session time zone: buckets and formats are computed in UTC."""

import pytest

from runlens.plans import jobs
from runlens.testing import compare

QUERIES = ["run_statistics", "bulk_statistics_lookup", "lookup_request_validation", "hourly_error_rate",
           "bucket_mismatch_audit", "statistics_json_rows", "failure_streaks", "read_result_export"]


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_in_another_session_zone(spark, sf001, name):
    job = getattr(jobs, name)
    in_utc = compare.spark_rows(job(spark, sf001))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        elsewhere = compare.spark_rows(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert compare.diff(elsewhere, in_utc) is None
