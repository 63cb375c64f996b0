"""Entry-level HAR reports against the plain-Python statement, on staged and odd rows."""

import datetime as dt

import pytest

from runlens import schemas
from runlens.operators import har
from runlens.plans import jobs
from tests import har_by_hand as ref


@pytest.fixture(scope="module")
def staged(spark, sf001, data_dir):
    import os
    folders = [sf001] + ([os.path.join(data_dir, "odd")] if os.path.isdir(os.path.join(data_dir, "odd")) else [])
    out = []
    for folder in folders:
        tr = spark.read.schema(schemas.TESTRESULTS).parquet(f"{folder}/testresults.parquet")
        rows = tr.collect()
        expected = {}
        for r in rows:
            got = ref.entry_rows(r.testresult_id, r.har)
            if got is not None:
                expected[r.testresult_id] = (r, got)
        out.append((tr, rows, expected))
    return out


def _ms(ts):
    if ts is None:
        return None
    return round((ts.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
                 .total_seconds() * 1000)


def test_har_entries_and_counts(spark, staged):
    for tr, rows, expected in staged:
        got = sorted((r.testresult_id, r.position, _ms(r.started_at), r.time_ms, r.status, r.url)
                     for r in har.har_entries_view(tr).collect())
        want = sorted(x for _, es in expected.values() for x in es)
        assert got == want
        counts = {r.testresult_id: (r.parse_ok, r.entry_count) for r in har.har_entry_counts(tr).collect()}
        assert counts == {r.testresult_id: ((True, len(expected[r.testresult_id][1]))
                                            if r.testresult_id in expected else (False, None)) for r in rows}


def test_status_classes_and_histogram(spark, staged):
    for tr, rows, expected in staged:
        got = {(r.testresult_id, r.status_base): r.entries for r in har.status_class_counts(tr).collect()}
        want = {}
        for rid, (_, es) in expected.items():
            for base in (100, 200, 300, 400, 500):
                want[(rid, base)] = sum(1 for e in es if e[4] is not None and base <= e[4] < base + 100)
        assert got == want
        hist = {r.status: r.entries for r in har.entry_status_histogram(tr).collect()}
        want_hist = {}
        for _, es in expected.values():
            for e in es:
                want_hist[e[4]] = want_hist.get(e[4], 0) + 1
        assert hist == want_hist


def test_host_summary_and_topk(spark, staged):
    for tr, rows, expected in staged:
        per_host = {}
        for _, es in expected.values():
            for e in es:
                h = ref.host_of(e[5])
                if h is None:
                    continue
                agg = per_host.setdefault(h, [0, 0, 0, 0, []])
                agg[0] += 1
                s = e[4]
                agg[1] += s is not None and 400 <= s < 500
                agg[2] += s is not None and 500 <= s < 600
                agg[3] += s == 0
                if e[3] is not None:
                    agg[4].append(e[3])
        got = {r.host: (r.entries, r.n_4xx, r.n_5xx, r.n_aborted, r.avg_time_ms)
               for r in har.host_error_summary(tr).collect()}
        assert set(got) == set(per_host)
        for h, (n, n4, n5, na, times) in per_host.items():
            g = got[h]
            assert g[:4] == (n, n4, n5, na)
            assert (g[4] is None and not times) or abs(g[4] - sum(times) / len(times)) < 1e-6
        by_case = {}
        for rid, (r, es) in expected.items():
            if r.testcase_id is None:
                continue
            for e in es:
                if e[3] is not None:
                    by_case.setdefault(r.testcase_id, []).append((-e[3], rid, e[1], e[5], e[3], e[4]))
        want = sorted((tc, i + 1, x[1], x[2], x[3], x[4], x[5]) for tc, xs in by_case.items()
                      for i, x in enumerate(sorted(xs)[:10]))
        got_top = sorted(tuple(r) for r in har.slowest_entries_topk(tr, 10).collect())
        assert got_top == want


def test_sum_vs_span_and_bounds(spark, staged):
    for tr, rows, expected in staged:
        want_sum, want_bounds = {}, {}
        for r in rows:
            reason, stats = ref.measure(r.testresult_id, r.testcase_id, r.datetime_run, r.har)
            if reason is not None or r.testresult_id not in expected:
                continue
            es = expected[r.testresult_id][1]
            runtime = stats[3]
            if es:
                total = sum(e[3] if e[3] is not None else ref.trunc(0) for e in es)
                want_sum[r.testresult_id] = (len(es), total, runtime,
                                             None if runtime == 0 else total / runtime)
            if runtime >= 0:
                starts = [e[2] for e in es]
                want_bounds[r.testresult_id] = (min(starts), runtime)
        got_sum = {r.testresult_id: (r.entry_count, r.sum_time_ms, r.runtime_milliseconds, r.parallelism)
                   for r in har.run_time_sum_vs_span(tr).collect()}
        assert got_sum.keys() == want_sum.keys()
        for k, v in want_sum.items():
            g = got_sum[k]
            assert g[:3] == v[:3] and ((g[3] is None and v[3] is None) or abs(g[3] - v[3]) < 1e-9)
        got_bounds = {r.testresult_id: (_ms(r.first_start), r.runtime_milliseconds, _ms(r.last_end))
                      for r in har.run_duration_bounds(tr).collect()}
        assert {k: v[:2] for k, v in got_bounds.items()} == want_bounds
        assert all(v[2] - v[0] == v[1] for v in got_bounds.values())


def test_page_steps_match_plain_python(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        results, runs = jobs.table(spark, folder, "testresults"), {}
        for r in results.collect():
            if ref.measure(r.testresult_id, r.testcase_id, r.datetime_run, r.har)[0] is not None:
                continue
            document, steps = ref.strict_json(r.har), {}
            entries = ref.entries_of(document)
            pages = document["log"].get("pages") if entries else []
            ids = [p.get("id") if isinstance(p, dict) else None for p in pages] if isinstance(pages, list) else []
            for e in entries:
                if isinstance(e.get("pageref"), str) and e["pageref"] in ids:
                    start = ref.start_ms(e["startedDateTime"])
                    steps.setdefault(ids.index(e["pageref"]) + 1, []).append((start, start + int(e["time"]), ref.status_of(e) or 0))
            for page, found in steps.items():
                runs.setdefault((r.testcase_id, page), []).append(
                    (max(f[1] for f in found) - min(f[0] for f in found), len(found), sum(400 <= f[2] < 600 for f in found)))
        expected = {(*key, len(found), sum(f[1] for f in found), sum(f[2] for f in found), sorted(f[0] for f in found)[(len(found) + 1) // 2 - 1])
                    for key, found in runs.items()}
        assert {tuple(r) for r in har.page_step_breakdown(results).collect()} == expected != set()
