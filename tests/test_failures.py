"""Failure reports against plain Python over staged and exported runs, odd rows and runs made up for these tests."""

import datetime as dt
import json
import re

import pytest

from runlens import schemas
from runlens.operators import failures, har, maintenance
from runlens.plans import jobs
from runlens.sources import export
from tests import har_by_hand as ref

BLANK = " \t\n\x0b\f\r"
DAY = dt.datetime(2025, 3, 4, 23, 0)


def fails(status):
    return status is not None and (status == 0 or 400 <= status < 600)


def made_up_har(*requests):
    """A HAR of (url, start in ms after midnight, time in ms, status) requests."""
    def entry(url, start, time, status):
        at = f"2025-03-04T00:{start // 60000:02}:{start // 1000 % 60:02}.{start % 1000:03}Z"
        return {"startedDateTime": at, "time": time, "request": {"url": url}, "response": {"status": status}}
    return json.dumps({"log": {"entries": [entry(*r) for r in requests]}})


def staged_tables(spark, *folders):
    return [jobs.table(spark, folder, "testresults") for folder in folders]


def failed_records(spark, lines):
    """The latest usable record of each result, if its script failed."""
    latest = {}
    for r in export.normalize_results(export.read_result_export(lines), "output").collect():
        if r.testresult_id not in latest or (r.file_name, r.line_no) > (latest[r.testresult_id].file_name, latest[r.testresult_id].line_no):
            latest[r.testresult_id] = r
    return [r for r in latest.values() if r.exit_code != "0"]


def made_up_lines(spark):
    """Export lines made up for these tests: replaced records, undated requests, broken HARs, blank and numbered messages."""
    undated = json.loads(made_up_har(("http://a/1", 0, 1, 500), ("http://a/2", 9, 1, 404), ("http://a/3", 9, 1, 0)))
    undated["log"]["entries"][0]["startedDateTime"] = "soon"
    records = [
        ("r1", "1", "step 12 of 30\r\n  \r\n", json.dumps(undated)), ("r2", "0", "fine", made_up_har(("http://a/", 0, 1, 500))),
        ("r3", None, None, "{"), ("r4", "1", "first\rstep 7 of 9\t", made_up_har(("http://a/", 0, 1, 200))),
        ("r5", " 0", " \n\t", "{}"), ("r2", "2", "late", made_up_har(("http://b/", 5, 1, 599), ("http://b/x", 4, 1, 600))), ("r1", "1", "step 1 of 2", json.dumps(undated))]
    lines = [json.dumps({"id": i, "testcaseId": "t", "datetimeRun": "2025-03-04 01:02:03", "exitCode": code, "output": out, "har": h})
             for i, code, out, h in records]
    return spark.createDataFrame([("made-up.json", n, line) for n, line in enumerate(lines)], schemas.EXPORT_LINES)


@pytest.fixture(scope="module")
def line_tables(spark, sf001, odd_dir):
    return [made_up_lines(spark), jobs.table(spark, sf001, "export_lines"), jobs.table(spark, odd_dir, "export_lines")]


def test_triage_finds_the_earliest_failing_request(spark, line_tables):
    for lines in line_tables:
        expected = set()
        for r in failed_records(spark, lines):
            entries = ref.entry_rows(r.testresult_id, r.har)
            failing = [e for e in entries or [] if fails(e[4])]
            first = min(failing, key=lambda e: (e[2] is None, e[2] or 0, e[1]), default=[None] * 6)
            expected.add((r.testresult_id, r.testcase_id, r.datetime_run, r.exit_code, None if entries is None else len(failing), first[1], first[5], first[4]))
        assert {tuple(r) for r in failures.failed_run_triage(lines).collect()} == expected != set()
    found = {r.testresult_id: (r.failing_requests, r.position, r.url) for r in failures.failed_run_triage(line_tables[0]).collect()}
    assert found == {"r1": (3, 1, "http://a/2"), "r2": (1, 0, "http://b/"), "r3": (None, None, None), "r4": (0, None, None), "r5": (0, None, None)}


def test_causes_group_messages_that_differ_in_numbers(spark, line_tables):
    for lines in line_tables:
        groups = {}
        for r in failed_records(spark, lines):
            said = [line.strip(BLANK) for line in re.split("[\r\n]", r.output or "") if line.strip(BLANK)]
            groups.setdefault((r.exit_code, re.sub("[0-9]+", "N", said[-1]) if said else None), []).append(r)
        expected = {(*key, len(found), len({r.testcase_id for r in found}), min(r.datetime_run for r in found), max(r.datetime_run for r in found))
                    for key, found in groups.items()}
        assert {tuple(r) for r in failures.script_failure_causes(lines).collect()} == expected != set()
    assert {(r.exit_code, r.message): r.runs for r in failures.script_failure_causes(line_tables[0]).collect()} == {
        ("1", "step N of N"): 2, ("2", "late"): 1, (None, None): 1, (" 0", None): 1}


def made_up_runs(spark):
    """Runs made up for these tests: over midnight, at one instant, without some resources, with overlapping and timeless requests."""
    a, b, c = "http://One.example/a?q=1", "http://one.example/b#top", "http://two.example/c"
    rows = [("1", 0, [(a, 0, 50, 200), (b, 10, 20, 500)]), ("2", 30, [(a, 0, 50, 404), (a, 20, 100, 200), (c, 60, 80, 0)]),
            ("3", 60, [(b, 0, 10, 503)]), ("4", 90, [(a, 0, 5, 0), (a, 5, 5, 500), (c, 7, 0.5, 200), ("about:blank", 8, 1, 200)]),
            ("5", 90, [(a, 0, 30, 410), (b, 0, 30, 500), (c, 10, 40, 200), (c, 100, -20, 200)]), ("6", 120, [])]
    return spark.createDataFrame([(i, "t", DAY + dt.timedelta(minutes=m), made_up_har(*requests), False) for i, m, requests in rows], schemas.TESTRESULTS)


def test_broken_resources_match_plain_python(spark, sf001, odd_dir):
    for results in [made_up_runs(spark), *staged_tables(spark, sf001, odd_dir)]:
        testcases = {}
        for r in results.collect():
            for e in ref.entry_rows(r.testresult_id, r.har) or []:
                if e[5] is not None and r.testcase_id is not None and r.datetime_run is not None:
                    run = testcases.setdefault(r.testcase_id, {}).setdefault((r.datetime_run, r.testresult_id), {})
                    run.setdefault(re.split("[?#]", e[5])[0], []).append(e[4])
        expected = set()
        for testcase, runs in testcases.items():
            for resource, statuses in runs[max(runs)].items():
                if not any(map(fails, statuses)):
                    continue
                streak, last_ok = [], None
                for when in sorted(runs, reverse=True):
                    if resource in runs[when]:
                        if not any(map(fails, runs[when][resource])):
                            last_ok = when[0]
                            break
                        streak.append(when[0])
                expected.add((testcase, resource, max(filter(fails, statuses)), len(streak), streak[-1], last_ok))
        assert {tuple(r) for r in failures.broken_resources(results).collect()} == expected != set()
    found = {r.resource: (r.failing_runs, r.last_ok) for r in failures.broken_resources(made_up_runs(spark)).collect()}
    assert found == {"http://One.example/a": (3, DAY), "http://one.example/b": (3, None)}


def test_waits_for_one_host_match_plain_python(spark, sf001, odd_dir):
    for results in [made_up_runs(spark), *staged_tables(spark, sf001, odd_dir)]:
        expected = {}
        for r in results.collect():
            reason, measures = ref.measure(r.testresult_id, r.testcase_id, r.datetime_run, r.har)
            if reason is not None or measures[3] < 0:
                continue
            spans = [(ref.host_of(e[5]), e[2], e[2] + e[3]) for e in ref.entry_rows(r.testresult_id, r.har)]
            for host in {s[0] for s in spans} - {None}:
                expected.setdefault((r.testcase_id, host), [0, 0, 0])[0] += 1
            times = sorted({t for s in spans for t in s[1:]})
            for start, end in zip(times, times[1:]):
                busy = {host for host, first, last in spans if first <= start < last}
                for host in busy - {None}:
                    expected[r.testcase_id, host][1] += end - start
                    expected[r.testcase_id, host][2] += (end - start) * (len(busy) == 1)
        assert {(r.testcase_id, r.host): [r.runs, r.busy_ms, r.alone_ms] for r in failures.host_wait_attribution(results).collect()} == expected != {}


def test_every_staged_run_has_the_outcome_of_the_batch(spark, sf001):
    staged, stats = jobs.import_result_export(spark, sf001), jobs.table(spark, sf001, "statistics")
    again = staged.limit(40).withColumn("testresult_id", staged["testresult_id"].substr(1, 5))
    staged = spark.createDataFrame(staged.unionByName(again.dropDuplicates(["testresult_id"])).collect(), staged.schema)
    keys = {r.testresult_id: (r.testcase_id, r.day_bucket, r.testresult_datetime_run) for r in har.run_statistics(staged).collect()}
    reasons = {r.testresult_id: r.reason for r in har.rejected_results(staged).collect()}
    before, saved = {tuple(r) for r in stats.select(*schemas.STATISTICS_KEY).collect()}, {}
    for i, key in keys.items():
        saved[key] = max(i, saved.get(key, ""))
    expected = {(i, reasons[i], None, False) for i in reasons} | {
        (i, "saved" if saved[key] == i else "overwritten", saved[key], saved[key] == i and key in before) for i, key in keys.items()}
    found = maintenance.batch_outcomes(staged, stats).collect()
    assert len(found) == staged.count()
    assert {(r.testresult_id, r.outcome, r.saved_id, r.replaced_stored) for r in found} == expected


def test_the_audit_counts_the_rows_that_the_batch_adds(spark, sf001):
    added = jobs.exports_to_statistics(spark, sf001)
    outcomes = jobs.batch_outcome_audit(spark, sf001).where("outcome = 'saved'")
    assert added.count() - jobs.table(spark, sf001, "statistics").count() == outcomes.where("not replaced_stored").count()
    stored = {r.testresult_id for r in added.select("testresult_id").collect()}
    assert {r.saved_id for r in outcomes.collect()} <= stored
