"""Export analytics and pre-upsert audits against plain Python over the same rows."""

import datetime as dt
import json
import re

from runlens import schemas
from runlens.operators import exports, har, maintenance
from runlens.sources import export


def _records(spark, folder):
    """Normalized export records computed in plain Python: (file, line, id, tc, run, har, exit, shot)."""
    lines = spark.read.schema(schemas.EXPORT_LINES).parquet(f"{folder}/export_lines.parquet").collect()
    out = []
    for r in lines:
        t = r.line.strip(" \t\n\x0b\f\r")
        if t in ("", "[", "]"):
            continue
        body = t[:-1] if t.endswith(",") else t
        try:
            pairs = json.loads(body, object_pairs_hook=lambda p: (p, dict(p)))
        except ValueError:
            continue
        if not isinstance(pairs, tuple) or len({k for k, _ in pairs[0]}) != len(pairs[0]):
            continue
        rec = pairs[1]

        def text(k):
            v = rec.get(k)
            if v is None or isinstance(v, str):
                return v
            return json.dumps(v[1] if isinstance(v, tuple) else v, separators=(",", ":"))
        run = text("datetimeRun")
        parsed = None
        if run and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", run):
            try:
                parsed = dt.datetime.strptime(run, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                parsed = None
        if text("id") is None or text("testcaseId") is None or text("har") is None or parsed is None:
            continue
        out.append((r.file_name, r.line_no, text("id"), text("testcaseId"), parsed, text("har"),
                    text("exitCode"), text("failScreenshotFilename")))
    return out


def test_normalized_records_match(spark, sf001):
    lines = spark.read.schema(schemas.EXPORT_LINES).parquet(f"{sf001}/export_lines.parquet")
    got = sorted((r.file_name, r.line_no, r.testresult_id, r.testcase_id, r.datetime_run, r.har, r.exit_code,
                  r.fail_screenshot_filename)
                 for r in export.normalize_results(export.read_result_export(lines)).collect())
    assert got == sorted(_records(spark, sf001))


def test_duplicates_late_arrivals_and_failures(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        lines = spark.read.schema(schemas.EXPORT_LINES).parquet(f"{folder}/export_lines.parquet")
        recs = _records(spark, folder)
        by_id = {}
        for r in recs:
            by_id.setdefault(r[2], []).append(r)
        want_dupes = {i: (len(rs), len({r[5] for r in rs}), min(r[0] for r in rs), max(r[0] for r in rs))
                      for i, rs in by_id.items() if len(rs) >= 2}
        got_dupes = {r.testresult_id: (r.records, r.distinct_hars, r.first_file, r.last_file)
                     for r in exports.export_duplicate_ids(lines).collect()}
        assert got_dupes == want_dupes
        want_late = {}
        for r in recs:
            m = re.search(r"(\d{8}T\d{6})Z", r[0])
            if not m:
                continue
            exported = dt.datetime.strptime(m.group(1), "%Y%m%dT%H%M%S")
            lag = int((exported - r[4]).total_seconds())
            if lag > 86400:
                want_late[(r[0], r[1])] = (r[2], lag)
        got_late = {(r.file_name, r.line_no): (r.testresult_id, r.lag_seconds)
                    for r in exports.late_arrivals(lines).collect()}
        assert got_late == want_late
        winners = {i: max(rs, key=lambda r: (r[0], r[1])) for i, rs in by_id.items()}
        want_fail = {}
        for r in winners.values():
            agg = want_fail.setdefault(r[3], [0, 0, 0])
            agg[0] += 1
            agg[1] += r[6] != "0"
            agg[2] += r[7] is not None and r[7] != ""
        got_fail = {r.testcase_id: [r.runs, r.failed_runs, r.with_screenshot]
                    for r in exports.export_failure_summary(lines).collect()}
        assert got_fail == want_fail


def test_reanalysis_diff_pairs_staged_and_stored_rows(spark, sf001):
    tr = spark.read.schema(schemas.TESTRESULTS).parquet(f"{sf001}/testresults.parquet")
    stats = spark.read.schema(schemas.STATISTICS).parquet(f"{sf001}/statistics.parquet")
    stored = {(r.testcase_id, r.day_bucket, r.testresult_datetime_run): r for r in stats.collect()}
    want = {}
    for r in har.run_statistics(tr).collect():
        s = stored.get((r.testcase_id, r.day_bucket, r.testresult_datetime_run))
        if s is None:
            continue
        same = all(getattr(s, m) == getattr(r, m) for m in schemas.MEASURES)
        want[r.testresult_id] = (s.runtime_milliseconds, r.runtime_milliseconds, s.number_of_500,
                                 r.number_of_500, same)
    got = {r.testresult_id: (r.stored_runtime_ms, r.new_runtime_ms, r.stored_500, r.new_500, r.same_measures)
           for r in maintenance.reanalysis_diff(tr, stats).collect()}
    assert got == want and len(got) > 0
