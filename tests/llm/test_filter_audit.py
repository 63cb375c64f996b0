"""The filter audit against SQL on whole tables and against plain Python on odd rows."""

import itertools
import re

import duckdb
import pytest

from runlens.llm import filter_audit
from runlens.testing import compare
from tests.llm.odd_documents import SCHEMA, odd_documents

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def test_one_pass_counts_what_separate_searches_find():
    for text in ["", " ", "a", " a", "a ", "AB ab\tAB\n#x", "é É 漢字 $", "A" * 9 + "\x0b" + "A" * 9, "\x1cx\x85y z"]:
        words = WORDS.findall(text)
        assert filter_audit.measure(text.encode()) == (
            len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall("[#$%&*|]", text)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, folder):
    tables = duckdb.connect()
    for name in ("documents", "labels"):
        tables.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{folder}/{name}.parquet')")
    found = compare.spark_rows(filter_audit.filter_interactions(spark, f"{data_dir}/{folder}"))
    assert compare.diff(found, tables.execute(filter_audit.FILTER_INTERACTIONS_SQL).fetchall()) is None


def test_odd_rows_match_a_walk_through_every_order(spark):
    docs, rows = odd_documents(spark, [" ".join(f"w{i}" for i in range(60)), "LOUD " * 60, " ".join(f"w{i}" for i in range(60)), "$ " * 70])
    labels = spark.createDataFrame([(0, 1, 0), (0, 0, 1), (7, None, 1), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    fails = []
    for doc_id, text, _, source, *_ in rows:
        text = text or ""
        words, place = WORDS.findall(text), (doc_id is None, doc_id or 0)
        failed = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                  "E": any((t or "") == text and (d is None, d or 0) < place for d, t, *_ in rows)}
        fails.append((source or "", {f for f, hit in failed.items() if hit}, doc_id == 0, doc_id in (0, 7)))
    removed_by, expected = {}, {}
    for part in {p for p, *_ in fails}:
        own = [f for f in fails if f[0] == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                out = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                removed_by[part, f] = removed_by.get((part, f), 0) + len(out)
                expected[part, order, step] = (len(left), len(out), sum(f in d[1] for d in own) - len(out), sum(d[1] == {f} for d in own),
                                               sum(d[2] for d in out), sum(d[3] for d in out))
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audited(docs, labels).collect()}
    assert found == {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_an_empty_table_has_no_parts(spark):
    assert filter_audit.audited(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id int, quality int, toxic int")).collect() == []
