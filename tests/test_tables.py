"""Upserts, drains and migrations on Parquet tables: idempotent, snapshot-bound, day-local."""

import datetime as dt
import glob
import json
import os
import random

import pytest
from runlens.operators import har
from runlens.plans import jobs
from runlens.session import new_work_path
from runlens.sources import export

UTC = dt.timezone.utc


def _stat(tc, day, ts, rid, rt):
    return (tc, day, ts, rid, 1, 0, 0, rt)


def _har(ms):
    return json.dumps({"log": {"entries": [{"startedDateTime": "2025-11-27T10:00:00Z", "time": ms,
                                            "response": {"status": 200}}]}})


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_an_import_during_a_drain_is_left_for_the_next_one(spark, sf001):
    left = jobs.drain_while_importing(spark, sf001)
    records = export.normalize_results(export.read_result_export(jobs.table(spark, sf001, "export_lines")))
    wanted = export.latest_per_result(records).select(*left.columns)
    assert _rows(left) == _rows(wanted)


def test_work_paths_are_fresh(spark):
    assert new_work_path(spark, "x") != new_work_path(spark, "x")


def test_only_own_work_folders_are_removed(spark, tmp_path):
    from runlens.session import remove_work_path
    foreign = tmp_path / "kept"
    foreign.mkdir()
    (foreign / "file.txt").write_text("stays")
    remove_work_path(spark, str(foreign))
    assert (foreign / "file.txt").read_text() == "stays"
    own = new_work_path(spark, "scratch")
    spark.range(3).write.parquet(own)
    remove_work_path(spark, own)
    assert spark.sparkContext._jvm.org.apache.hadoop.fs.Path(own).getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()).exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(own)) is False
