"""HAR analysis: worked-out runs, edge cases, strict JSON, and a plain-Python cross-check."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from runlens import schemas
from runlens.operators import har
from tests import har_by_hand

RUN = dt.datetime(2022, 5, 9, 21, 15, 40, tzinfo=dt.timezone.utc)


def _har(entries):
    return json.dumps({"log": {"entries": entries}})


def _entry(status, time, start):
    return {"startedDateTime": start, "time": time, "response": {"status": status}}


def _results(spark, rows):
    return spark.createDataFrame([(i, tc, run, h, False) for i, tc, run, h in rows], schemas.TESTRESULTS)


def _stats(spark, rows):
    out = har.run_statistics(_results(spark, rows)).collect()
    return {r["testresult_id"]: r for r in out}


def test_runs_worked_out_by_hand(spark):
    night = dt.datetime(2021, 7, 31, 23, 30, tzinfo=dt.timezone.utc)
    rows = [
        ("a", "shop", night, _har([_entry(204, 120, "2021-08-01T01:30:02.500+02:00"), _entry(503, 30, "2021-08-01T01:30:01+02:00"),
                                   _entry(301, 1, "2021-07-31T23:30:01.100Z")])),
        ("b", "shop", RUN, _har([_entry(404, 900, "2021-08-01T00:00:00Z"), _entry("404", 5, "2021-08-01T00:00:00.700Z")])),
        ("c", "shop", RUN, _har([_entry(200, -9_100_000_000_000_000, "2021-08-01T00:00:00Z"), _entry(200, 7, "2021-08-01T00:00:00Z")])),
    ]
    got = {k: (r.day_bucket, r.runtime_milliseconds, r.number_of_200, r.number_of_400, r.number_of_500)
           for k, r in _stats(spark, rows).items()}
    assert got == {"a": ("2021-07-31", 1620, 1, 0, 1), "b": ("2022-05-09", 900, 0, 1, 0), "c": ("2022-05-09", 7, 2, 0, 0)}


@pytest.mark.parametrize("end,reason", [('"}]}}', None), ('"}]}', "bad_json"), ('"}]}} {}', "bad_json"), ('","time":1}]}}', "bad_json")])
def test_captures_of_140_megabytes(spark, end, reason):
    entry = json.dumps(_entry(200, 5, "2021-08-01T00:00:00Z"))[:-1]
    body = F.repeat(F.lit("response body "), 10_000_000)
    rows = _results(spark, [("long", "shop", RUN, "")]).withColumn(
        "har", F.concat(F.lit('{"log":{"entries":[' + entry + ',"body":"'), body, F.lit(end)))
    (run,) = har.measure_runs(rows).select("reason", "runtime_milliseconds", "number_of_200").collect()
    assert tuple(run) == ((None, 5, 1) if reason is None else (reason, -1, 0))


@pytest.mark.parametrize("text", [_har([]), "{}", "[]", "null", ' {"log": {"entries": {"a": 1}}} '])
def test_runs_without_entries(spark, text):
    r = _stats(spark, [("r", "tc", RUN, text)])["r"]
    assert (r.runtime_milliseconds, r.number_of_200, r.number_of_400, r.number_of_500) == (-1, 0, 0, 0)


def test_status_class_boundaries(spark):
    statuses = [0, 199, 200, 299, 300, 399, 400, 499, 500, 599, 600]
    text = _har([_entry(s, 1, "2024-12-31T23:59:59Z") for s in statuses])
    r = _stats(spark, [("r", "tc", RUN, text)])["r"]
    assert (r.runtime_milliseconds, r.number_of_200, r.number_of_400, r.number_of_500) == (1, 2, 2, 2)


def test_number_typing(spark):
    rows = [
        ("string_status", "tc", RUN, _har([_entry("200", 10, "2024-12-31T23:59:59Z")])),
        ("fraction", "tc", RUN, '{"log":{"entries":[{"startedDateTime":"2024-12-31T23:59:59Z",'
                                '"time":10.9,"response":{"status":299.9}}]}}'),
        ("zulu", "tc", RUN, _har([_entry(200, 5, "2024-12-31T23:59:59+00:00")])),
    ]
    got = _stats(spark, rows)
    assert (got["string_status"].runtime_milliseconds, got["string_status"].number_of_200) == (10, 0)
    assert (got["fraction"].runtime_milliseconds, got["fraction"].number_of_200) == (10, 1)
    assert (got["zulu"].runtime_milliseconds, got["zulu"].number_of_200) == (5, 1)


@pytest.mark.parametrize("text,reason", [
    ('{"log":', "bad_json"),
    ("", "bad_json"),
    ('{"log":{"entries":[]}} trailing', "bad_json"),
    ('{"log":{"entries":[]}}]x', "bad_json"),
    ('{"log":{"entries":[]}},1] x', "bad_json"),
    ('{"log":{"entries":[]},"log":{}}', "bad_json"),
    ("{'log': {}}", "bad_json"),
    (_har([{"startedDateTime": "2020-05-05T10:00:00Z", "response": {"status": 200}}]), "bad_entry"),
    (_har([_entry(200, None, "2020-05-05T10:00:00Z")]), "bad_entry"),
    (_har([_entry(200, "5", "2020-05-05T10:00:00Z")]), "bad_entry"),
    (_har([_entry(200, 5, "2020-05-05 10:00:00Z")]), "bad_entry"),
    (_har([_entry(200, 5, "2020-05-05T10:00:00.1234Z")]), "bad_entry"),
    (_har([_entry(200, 5, "2020-05-05T10:00:00+0200")]), "bad_entry"),
    (_har([_entry(200, 5, "2021-02-29T10:00:00Z")]), "bad_entry"),
    (_har([5]), "bad_entry"),
    (_har([_entry(200, 3_000_000_000, "2020-05-05T10:00:00Z")]), "overflow"),
    (None, "missing_field"),
])
def test_rejected_reasons(spark, text, reason):
    got = har.rejected_results(_results(spark, [("r", "tc", RUN, text)])).collect()
    assert [(r.testresult_id, r.reason) for r in got] == [("r", reason)]


def test_pretty_printed_and_escaped_text_is_valid(spark):
    text = json.dumps({"log": {"entries": [_entry(204, 7, "2020-05-05T10:00:00.5-05:00")]},
                       "note": "café ☃"}, indent=2)
    r = _stats(spark, [("r", "tc", RUN, text)])["r"]
    assert (r.runtime_milliseconds, r.number_of_200) == (7, 1)


def test_entry_order_and_zone_do_not_matter(spark):
    """The same three requests, written in reverse and in another time zone."""
    clock = ["05:30:00.250", "05:30:01.000", "05:29:59.900"]
    entries = [_entry(status, time, f"2020-07-01T{at}+05:30") for status, time, at in zip([200, 500, 404], [90, 40, 15], clock)]
    utc = [_entry(200, 90, "2020-07-01T00:00:00.250Z"), _entry(500, 40, "2020-07-01T00:00:01Z"), _entry(404, 15, "2020-06-30T23:59:59.900Z")]
    got = _stats(spark, [("a", "tc", RUN, _har(entries)), ("b", "tc", RUN, _har(entries[::-1])), ("c", "tc", RUN, _har(utc))])
    assert {k: tuple(r[c] for c in schemas.MEASURES) for k, r in got.items()} == dict.fromkeys("abc", (1140, 1, 1, 1))


def test_counts_never_exceed_entries(spark, sf001):
    tr = spark.read.schema(schemas.TESTRESULTS).parquet(f"{sf001}/testresults.parquet")
    counts = har.har_entry_counts(tr).where("parse_ok")
    stats = har.run_statistics(tr)
    bad = stats.join(counts, "testresult_id").where(
        F.col("number_of_200") + F.col("number_of_400") + F.col("number_of_500") > F.col("entry_count"))
    assert bad.count() == 0


def _cross_check(spark, folder):
    tr = spark.read.schema(schemas.TESTRESULTS).parquet(f"{folder}/testresults.parquet")
    expected_rows, expected_rejects = {}, {}
    for r in tr.collect():
        reason, stats = har_by_hand.measure(r.testresult_id, r.testcase_id, r.datetime_run, r.har)
        if reason is None:
            expected_rows[r.testresult_id] = stats
        else:
            expected_rejects[r.testresult_id] = reason
    got_rows = {r.testresult_id: (r.number_of_200, r.number_of_400, r.number_of_500, r.runtime_milliseconds)
                for r in har.run_statistics(tr).collect()}
    got_rejects = {r.testresult_id: r.reason for r in har.rejected_results(tr).collect()}
    assert got_rows == expected_rows
    assert got_rejects == expected_rejects
    assert len(got_rows) + len(got_rejects) == tr.count()


def test_matches_plain_python_on_staged_results(spark, sf001):
    _cross_check(spark, sf001)


def test_matches_plain_python_on_odd_rows(spark, odd_dir):
    _cross_check(spark, odd_dir)


def test_har_is_parsed_once_and_never_shuffled(spark, sf001):
    tr = spark.read.schema(schemas.TESTRESULTS).parquet(f"{sf001}/testresults.parquet")
    plan = har.run_statistics(tr)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BatchEvalPython") == 1 and "MapInArrow" not in plan and "Exchange" not in plan


def test_public_entry_operators(spark):
    text = _har([_entry(200, 10, "2020-02-29T23:59:58Z"), _entry(404, 15, "2020-03-01T01:00:00.436+01:00"),
                 _entry("500", 1, "2020-02-29T23:59:59Z")])
    runs = har.parsed_results(spark.createDataFrame([(text,), ('{"log":{"entries":[]}}',)], "har STRING"))
    got = runs.select(har.typed_entries(F.col("entries")).alias("e")).select(
        har.run_duration(F.col("e")).alias("d"), har.status_class_count(F.col("e"), 200).alias("c2"),
        har.status_class_count(F.col("e"), 400).alias("c4"), F.size(har.status_class_filter(F.col("e"), 500)).alias("c5")).collect()
    assert [tuple(r) for r in got] == [(2451, 1, 1, 0), (-1, 0, 0, 0)]


def test_numbers_beyond_every_type(spark):
    long, start = "7" * 5000, "2020-01-01T00:00:00Z"
    rows = [("status", "tc", RUN, '{"log":{"entries":[{"startedDateTime":"%s","time":1e0,"response":{"status":%s}}]}}' % (start, long)),
            ("time", "tc", RUN, '{"log":{"entries":[{"startedDateTime":"%s","time":1e999999999}]}}' % start)]
    got = {r.testresult_id: (r.reason, r.runtime_milliseconds) for r in har.measure_runs(_results(spark, rows)).collect()}
    assert got["status"] == (None, 1) and got["time"][0] == "overflow"
