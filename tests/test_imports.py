"""Files streamed into staging: the log and the staged rows for any batching and after a stop."""

import json
import random
from pathlib import Path

import pytest
from runlens.session import new_work_path
from runlens.streaming import imports


def _record(result, har):
    return json.dumps({"id": result, "testcaseId": "shop", "datetimeRun": "2025-11-30 00:02:25", "har": har})


@pytest.fixture(scope="module")
def files():
    """Made-up export files with repeated results, bad lines and one file without a record."""
    rng, files = random.Random(2), {"day/f9.json": ["[", "]"]}
    for i in range(6):
        records = [_record(f"r{rng.randrange(12)}", f"har {i}.{k}") for k in range(rng.randint(1, 5))]
        files[f"day/f{i}.json"] = ["[", *[f"{r}," for r in records], "", "{broken", "]"]
    return files


def _land(folder, files):
    for name, lines in files.items():
        target = Path(folder.removeprefix("file:")) / name
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text("\n".join(lines))


def _expected(files, staged):
    known, log, rows = set(staged), set(), dict(staged)
    for name in sorted(files):
        found = [(json.loads(line.rstrip(",")), at) for at, line in enumerate(files[name], start=1) if line.startswith('{"')]
        ids = {record["id"] for record, _ in found}
        log.add((name, len(found), len(ids - known), len(ids & known)))
        known |= ids
        rows |= {record["id"]: (record["har"], name, at) for record, at in found}
    return log, rows


def test_staged_ids_are_not_sent_to_the_driver(spark):
    records = spark.createDataFrame([("f", "r1"), ("f", "r1"), ("f", "r2")], "file_name STRING, testresult_id STRING")
    held = imports.held_results(records, spark.createDataFrame([("r1",), ("r1",)], "testresult_id STRING"))
    assert "Broadcast" not in held._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.testresult_id, r.records, r.staged_before) for r in held.collect()) == [("r1", 2, True), ("r2", 1, None)]
