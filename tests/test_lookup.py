"""Lookups: the seeded cases, the JSON body, validation and the bulk lookup."""

import datetime as dt
import json
import random

import pytest

from runlens import schemas
from runlens.functions import times
from runlens.operators import lookup

def now():
    return times.instant("2024-01-10 00:00:00")
UTC = dt.timezone.utc


def _table(spark, runs):
    """Statistics rows for (test case, run time, result id, duration) tuples."""
    return spark.createDataFrame([(case, f"{at:%Y-%m-%d}", at, result, 12, 3, 1, ms) for case, at, result, ms in runs], schemas.STATISTICS)


def _random_runs(seed):
    """Runs of three test cases at random seconds of the 45 days around the lookups' now."""
    rng, start = random.Random(seed), dt.datetime(2023, 12, 1, tzinfo=UTC)
    return [(rng.choice(["cart", "Cart", "feed"]), start + dt.timedelta(seconds=second), f"n{i}", i)
            for i, second in enumerate(rng.sample(range(45 * 86_400), 150))]


def _by_hand(runs, case, bound):
    """Result ids of a lookup in plain Python: at most 30 days back, through the day of now, newest first."""
    at_now = dt.datetime(2024, 1, 10, tzinfo=UTC)
    since = max(at_now - dt.timedelta(days=30), dt.datetime.strptime(bound, "%Y-%m-%d %H:%M:%S%z") if bound else at_now - dt.timedelta(days=99))
    found = [(at, result) for c, at, result, _ in runs if c == case and since <= at < at_now + dt.timedelta(days=1)]
    return [result for _, result in sorted(found, reverse=True)]


def test_lookups_match_plain_python(spark):
    runs = _random_runs(4)
    exact = f"{runs[7][1]:%Y-%m-%d %H:%M:%S%z}"  # the bound itself is included
    requests = [(case, bound) for case in ("cart", "Cart", "CART") for bound in (None, exact, "2023-12-24 18:00:00-0330", "2024-03-01 00:00:00+0000")]
    for case, bound in requests:
        got = lookup.statistics_lookup(_table(spark, runs), case, bound, now()).orderBy("position").collect()
        assert [r.testresult_id for r in got] == _by_hand(runs, case, bound)
        assert [r.position for r in got] == list(range(1, len(got) + 1))


@pytest.mark.parametrize("bad", ["foo", "", "2024-01-09T08:00:00+0000", "2024-01-09 08:00:00+01:00",
                                 "2024-01-09 08:00:00", "2024-02-30 08:00:00+0000"])
def test_invalid_bound_is_an_error_quoting_the_input(spark, bad):
    with pytest.raises(ValueError) as err:
        lookup.statistics_lookup(_table(spark, _random_runs(1)), "cart", bad, now())
    assert str(err.value) == (f"Invalid minTestresultDatetimeRun format. You provided '{bad}', "
                              "use yyyy-MM-dd HH:mm:ssZ (e.g. 2016-01-02 03:04:05+0600)")
    body = lookup.statistics_lookup_json(_table(spark, _random_runs(1)), "cart", bad, now()).first()
    assert body.status == 400 and json.loads(body.body) == {"message": str(err.value)}


def test_thirty_day_limit_is_an_instant(spark):
    inside = ("login", dt.datetime(2023, 12, 11, 0, 0, 0, tzinfo=UTC), "inside", 1)
    outside = ("login", dt.datetime(2023, 12, 10, 23, 59, 59, tzinfo=UTC), "outside", 1)
    got = lookup.statistics_lookup(_table(spark, [inside, outside]), "login", None, now()).collect()
    assert [r.testresult_id for r in got] == ["inside"]


def test_later_today_is_found_and_tomorrow_is_not(spark):
    today = ("testcase4", dt.datetime(2024, 1, 10, 23, 0, 0, tzinfo=UTC), "today", 1)
    tomorrow = ("testcase4", dt.datetime(2024, 1, 11, 0, 0, 1, tzinfo=UTC), "tomorrow", 1)
    got = lookup.statistics_lookup(_table(spark, [today, tomorrow]), "testcase4", None, now()).collect()
    assert [r.testresult_id for r in got] == ["today"]


def test_json_body_keys_and_format(spark):
    ts = dt.datetime(2021, 3, 4, 5, 6, 7, 1000, UTC)
    stats = spark.createDataFrame([("tc", "2021-03-04", ts, "run-e", 31, 7, 2, 987)],
                                  schemas.STATISTICS)
    row = lookup.statistics_json_rows(stats).first()
    assert row.json == ('{"testresultId":"run-e","testresultDatetimeRun":"2021-03-04 05:06:07+0000",'
                        '"runtimeMilliseconds":987,"numberOf200":31,"numberOf400":7,"numberOf500":2}')
    nulls = spark.createDataFrame([("tc", "2021-03-04", ts, None, None, None, None, None)], schemas.STATISTICS)
    assert lookup.statistics_json_rows(nulls).first().json == (
        '{"testresultId":null,"testresultDatetimeRun":"2021-03-04 05:06:07+0000",'
        '"runtimeMilliseconds":0,"numberOf200":0,"numberOf400":0,"numberOf500":0}')


def test_json_body_of_a_lookup(spark):
    runs = _random_runs(2)
    body = lookup.statistics_lookup_json(_table(spark, runs), "feed", "2024-01-02 00:00:00+0000", now()).first()
    assert body.status == 200
    assert [o["testresultId"] for o in json.loads(body.body)] == _by_hand(runs, "feed", "2024-01-02 00:00:00+0000") != []
    empty = lookup.statistics_lookup_json(_table(spark, runs), "unknown", None, now()).first()
    assert (empty.status, empty.body) == (200, "[]")


def test_bulk_lookup_matches_plain_python(spark):
    runs, rng = _random_runs(3), random.Random(9)
    asked = [(i, rng.choice(["cart", "feed", "nobody"]), rng.choice([None, "today", "", f"2023-12-{rng.randint(1, 31):02} 07:00:00+0900", "2030-01-01 00:00:00+0000"]))
             for i in range(25)]
    requests, stats = spark.createDataFrame(asked, schemas.LOOKUP_REQUESTS), _table(spark, runs)
    bulk = lookup.bulk_statistics_lookup(stats, requests, now()).collect()
    documents = {r.request_id: r for r in lookup.export_statistics_json(stats, requests, now()).collect()}
    counts = {r.request_id: (r.rows, r.invalid) for r in lookup.lookup_result_counts(stats, requests, now()).collect()}
    for request, case, bound in asked:
        mine = sorted((r for r in bulk if r.request_id == request), key=lambda r: r.position or 0)
        if bound in ("today", ""):
            assert [r.position for r in mine] == [None] and f"'{bound}'" in mine[0].error
            assert documents[request].status == 400 and counts[request] == (0, True)
            continue
        expected = _by_hand(runs, case, bound)
        assert [r.testresult_id for r in mine] == expected
        assert [o["testresultId"] for o in json.loads(documents[request].body)] == expected
        assert counts[request] == (len(expected), False)


def test_day_buckets_newest_first(spark):
    requests = spark.createDataFrame([(1, "tc", None), (2, "tc", "2024-01-08 12:00:00+0000"),
                                      (3, "tc", "2024-02-01 00:00:00+0000")], schemas.LOOKUP_REQUESTS)
    got = lookup.lookup_day_buckets(requests, now()).collect()
    by_req = {}
    for r in got:
        by_req.setdefault(r.request_id, []).append((r.day_rank, r.day_bucket))
    assert len(by_req[1]) == 31
    assert sorted(by_req[2]) == [(1, "2024-01-10"), (2, "2024-01-09"), (3, "2024-01-08")]
    assert 3 not in by_req
    v = {r.request_id: r for r in lookup.lookup_request_validation(requests, now()).collect()}
    assert v[3].future is True and v[1].future is False
    assert v[1].since == dt.datetime(2023, 12, 11, 0, 0, 0)


def test_positions_are_numbered_across_hours(spark):
    base = dt.datetime(2024, 1, 9, 0, 0, 0, tzinfo=UTC)
    extra = [("busy", base + dt.timedelta(minutes=7 * i), f"r{i:03d}", i) for i in range(400)]
    got = lookup.statistics_since(_table(spark, extra), "busy", times.instant("2024-01-08 00:00:00"), now())
    rows = got.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 401))
    assert [r.testresult_id for r in rows] == [f"r{i:03d}" for i in reversed(range(400))]


def test_near_misses(spark):
    at = dt.datetime(2024, 1, 5, tzinfo=UTC)
    requests = spark.createDataFrame([(1, " basket ", None), (2, "NEWS", None), (3, "basket", None),
                                      (4, "", None), (5, "nothing", None)], schemas.LOOKUP_REQUESTS)
    known = [("basket", at, "b", 1), ("news", at, "n", 1)]
    got = {r.request_id: (r.candidates, r.suggestion) for r in lookup.lookup_near_misses(requests, _table(spark, known)).collect()}
    assert got == {1: (1, "basket"), 2: (1, "news")}
    both = _table(spark, [*known, ("BASKET", at, "u", 1)])
    got = {r.request_id: (r.candidates, r.suggestion) for r in lookup.lookup_near_misses(requests, both).collect()}
    assert got == {1: (2, "BASKET"), 2: (1, "news")}
