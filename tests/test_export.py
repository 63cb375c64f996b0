"""Export lines: framing, records, rejects, escapes and the import's last-line-wins rule."""

import json

from runlens import schemas
from runlens.sources import export


def _record(**fields):
    base = {"id": "r1", "testcaseId": "tc", "datetimeRun": "2025-11-30 00:02:25", "exitCode": "0",
            "output": "", "failScreenshotFilename": None, "har": '{"log":{"entries":[]}}'}
    base.update(fields)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


def _lines(spark, lines, name="exports/a-20251130T010000Z.json"):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(lines)], schemas.EXPORT_LINES)


def test_every_line_is_framing_record_or_rejected(spark):
    lines = ["[", "  " + _record(id="a") + ",  ", _record(id="b", testcaseId="caf\\u00e9") + ",", "",
             "   ", _record(id="c")[:40], "[" + _record(id="d") + "]", _record(id="e", har=...) + ",",
             _record(id="f", datetimeRun="2025-11-31 00:00:00") + ",", _record(id="g", datetimeRun="") + ",",
             _record(id="h", exitCode=1) + ",", '{"id": "x", "id": "y"}', "]"]
    df = _lines(spark, lines)
    records = {r.id: r for r in export.read_result_export(df).collect()}
    rejected = {r.line_no: r.reason for r in export.rejected_export_lines(df).collect()}
    normalized = {r.testresult_id for r in export.normalize_results(export.read_result_export(df)).collect()}
    assert normalized == {"a", "b", "h"}
    assert records["h"].exitCode == "1"
    assert records["a"].failScreenshotFilename is None
    assert rejected == {6: "bad_json", 7: "bad_json", 8: "missing_field", 9: "bad_datetime", 10: "bad_datetime",
                        12: "bad_json"}
    audit = export.export_file_audit(df).first()
    assert (audit.lines, audit.framing, audit.records, audit.rejected, audit.distinct_ids) == (13, 4, 3, 6, 3)


def test_escapes_are_decoded(spark):
    line = '{"id":"r\\u00fc","testcaseId":"t","datetimeRun":"2025-11-30 00:00:00","har":"{\\"log\\":{}}"}'
    r = export.read_result_export(_lines(spark, [line])).first()
    assert r.id == "rü" and r.har == '{"log":{}}' and r.exitCode is None


def test_other_values_keep_their_json_text(spark):
    line = '{"id": 2.0, "testcaseId": {"b": 1, "a" : [1.50, 1E+2, true, null, "\\u00fc \\" x"]}, "exitCode": 12345678901234567890123, "output": false}'
    r = export.read_result_export(_lines(spark, [line])).first()
    assert (r.id, r.testcaseId, r.exitCode, r.output, r.har) == (
        "2.0", '{"b":1,"a":[1.50,1E+2,true,null,"ü \\" x"]}', "12345678901234567890123", "false", None)


def test_later_line_wins_and_replaces_staged_result(spark):
    older = _lines(spark, [_record(id="r1", har='{"v":1}') + ","], "exports/a-20251130T010000Z.json")
    newer = _lines(spark, [_record(id="r1", har='{"v":2}') + ",", _record(id="r2")],
                   "exports/b-20251130T020000Z.json")
    staged = spark.createDataFrame([("r1", "tc", None, '{"v":0}', False), ("r9", "tc", None, "{}", None)],
                                   schemas.TESTRESULTS)
    after = {r.testresult_id: r.har for r in export.import_result_export(older.unionByName(newer), staged).collect()}
    assert after == {"r1": '{"v":2}', "r2": '{"log":{"entries":[]}}', "r9": "{}"}


def test_text_files_keep_line_order_across_splits(spark, tmp_path):
    # Made-up export files; the second is large enough to be read in several splits.
    small = ["[", _record(id="s1") + ",", _record(id="s2"), "]"]
    big = ["["] + [_record(id=f"b{i:05d}", output="x" * 200) + "," for i in range(3000)] + ["]"]
    (tmp_path / "exports-20251130T010000Z.json").write_text("\n".join(small) + "\n")
    (tmp_path / "exports-20251130T020000Z.json").write_text("\n".join(big) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = export.read_export_text(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in lines:
        by_file.setdefault(r.file_name.rsplit("/", 1)[-1], []).append((r.line_no, r.line))
    for name, expected in (("exports-20251130T010000Z.json", small), ("exports-20251130T020000Z.json", big)):
        assert sorted(by_file[name]) == list(enumerate(expected, start=1))
