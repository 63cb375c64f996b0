"""Texts of any size pass through tasks a few at a time."""

import json
from pathlib import Path

import pyarrow.parquet as pq

from runlens.functions.strict_json import read_har, record_fields
from runlens.operators import har
from runlens.session import new_work_path
from runlens.sources import export


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _lines(spark):
    """Export lines made up for this test: a result that comes twice in one place, then once more in a later file."""
    def record(run):
        return f'{{"id": "r1", "testcaseId": "t", "datetimeRun": "2025-11-27 12:00:0{run}", "har": "{run}"}},'

    return spark.createDataFrame([("a", 1, record(1)), ("a", 1, record(1)), ("b", 1, record(2)), ("b", 1, record(2))],
                                 "file_name STRING, line_no BIGINT, line STRING")


def test_hars_are_not_collected_in_arrow_batches(spark):
    results = spark.createDataFrame([("r", "{}")], "testresult_id STRING, har STRING")
    plan = _plan(har.parsed_results(results, "testresult_id").where("json_ok"))
    assert "MapInArrow" not in plan and plan.count("BatchEvalPython") == 1
    assert read_har(None) == (False, []) and read_har(b"{}") == (True, []) and read_har(b"{")[0] is False


def test_export_records_are_not_collected_in_arrow_batches(spark):
    plan = _plan(export.rejected_export_lines(_lines(spark)))
    assert "MapInArrow" not in plan and plan.count("BatchEvalPython") == 1
    assert record_fields(None, ["id"]) is None and record_fields(b'{"id": 1.50}', ["id"]) == ["1.50"]


def test_hars_that_are_not_kept_are_read_with_their_lines(spark):
    # Made-up records: usable HARs as text and as an object, a damaged one, none, and a line that is no record.
    entry = {"startedDateTime": "2025-11-27T12:00:00.000Z", "time": 5.5, "response": {"status": 500}}
    hars = [json.dumps({"log": {"entries": [entry, entry]}}), {"log": {"entries": [entry]}}, "{}", '{"log"', None]
    records = [json.dumps({"id": f"r{i}", "testcaseId": "t", "datetimeRun": "2025-11-27 12:00:00", "har": h}) for i, h in enumerate(hars)]
    lines = spark.createDataFrame([("a", i, line) for i, line in enumerate([*records, "{"])], "file_name STRING, line_no BIGINT, line STRING")
    found, expected = (har.measure_runs(export.import_lines(lines, read_hars=read).withColumnRenamed("reason", "line_reason"), ("line_no", "line_reason"))
                       for read in (True, False))
    assert (_plan(found).count("BatchEvalPython"), _plan(expected).count("BatchEvalPython")) == (1, 2)
    assert sorted(found.collect(), key=lambda r: r.line_no) == sorted(expected.collect(), key=lambda r: r.line_no)
    assert [r.number_of_500 for r in found.orderBy("line_no").collect()] == [2, 1, 0, 0, 0, 0]


def test_import_sorts_no_hars(spark):
    staged = spark.createDataFrame([("r0", "t", None, "old", False), ("r1", "t", None, "old", False)],
                                   "testresult_id STRING, testcase_id STRING, datetime_run TIMESTAMP, har STRING, is_analyzed BOOLEAN")
    after = export.import_result_export(_lines(spark), staged)
    plan = _plan(after)
    assert "SortMergeJoin" not in plan
    assert not [step for step in plan.splitlines() if "SortAggregate" in step and "har" in step]
    assert sorted((r.testresult_id, r.har) for r in after.collect()) == [("r0", "old"), ("r1", "2")]
