"""Statistics lookups: validated, bounded to 30 days, newest first.

A lookup names a test case and an earliest run time (``min_datetime``,
``yyyy-MM-dd HH:mm:ssZ``; absent means the epoch). The bound is raised to
``now - 30 days``, and the day buckets from the bound's UTC date to today's
are read, so rows later today are found and rows in later buckets are not.

``bulk_statistics_lookup`` answers a whole table of such requests in one
job: each valid request is expanded to its (at most 31) day buckets and
equi-joined with the statistics on (test case, day bucket), so a busy test
case is spread over its days, and the statistics scan is pruned to the 31
reachable buckets. Positions are numbered per request within hour chunks
(``runlens.operators.sequence``), never over a whole request in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions import times
from runlens.functions.times import day_bucket
from runlens.operators import sequence
from runlens.operators.health import statistics_view

RUN = "testresult_datetime_run"
MEASURES = ["runtime_milliseconds", "number_of_200", "number_of_400", "number_of_500"]
RESULT_COLUMNS = ["testresult_id", RUN, *MEASURES]
# A request side below this estimated size is broadcast to the statistics scan.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Generous estimate of one (request, day bucket) row in memory.
_REQUEST_DAY_ROW_BYTES = 256


def _newest_first() -> list[Column]:
    """Newest run first, ties by day bucket descending, then result id ascending (nulls last)."""
    return [F.col(RUN).desc(), F.col("day_bucket").desc(), F.col("testresult_id").asc_nulls_last()]


def statistics_json(testresult_id: Column, run: Column, measures: list[Column]) -> Column:
    """The compact JSON object of one lookup row, keys in the API's order; nulls kept."""
    rt, n2, n4, n5 = measures
    return F.to_json(F.struct(
        testresult_id.alias("testresultId"),
        times.format_utc(run).alias("testresultDatetimeRun"),
        rt.alias("runtimeMilliseconds"), n2.alias("numberOf200"),
        n4.alias("numberOf400"), n5.alias("numberOf500")), {"ignoreNullFields": "false"})


def statistics_json_rows(statistics: DataFrame) -> DataFrame:
    """Every statistics row as the JSON object lookups return (null measures read as 0)."""
    v = statistics_view(statistics)
    return v.select("testcase_id", "day_bucket", RUN, statistics_json(
        F.col("testresult_id"), F.col(RUN), [F.col(c) for c in MEASURES]).alias("json"))


def statistics_bucket_scan(statistics: DataFrame, testcase_id: str, day: str,
                           since: Column) -> DataFrame:
    """Keyed range scan: one test case's rows in one day bucket at or after ``since``."""
    return statistics.where((F.col("testcase_id") == F.lit(testcase_id))
                            & (F.col("day_bucket") == F.lit(day)) & (F.col(RUN) >= since))


def busiest_testcase(statistics: DataFrame) -> str | None:
    """The test case with the most statistics rows (ties: the smallest id)."""
    top = (statistics.groupBy("testcase_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("testcase_id")).limit(1).collect())
    return top[0]["testcase_id"] if top else None


def lookup_request_validation(requests: DataFrame, now: Column) -> DataFrame:
    """Per request: the clamped bound ``since``, the bucket range to read, or the error."""
    parsed = times.parse_min_datetime(F.col("min_datetime"))
    since = times.clamp_lookback(parsed, now)
    first = day_bucket(since)
    last = F.when(since.isNotNull(), day_bucket(now))
    return requests.select(
        "request_id", "testcase_id", since.alias("since"),
        first.alias("first_bucket"), last.alias("last_bucket"),
        F.when(since.isNotNull(), first > last).alias("future"),
        times.min_datetime_error(F.col("min_datetime")).alias("error"))


def lookup_day_buckets(requests: DataFrame, now: Column) -> DataFrame:
    """Per valid, non-future request, the day buckets to read, newest first (day_rank 1)."""
    v = lookup_request_validation(requests, now).where(F.col("error").isNull() & ~F.col("future"))
    return v.select("request_id", F.posexplode(
        times.day_buckets_between(F.col("first_bucket"), F.col("last_bucket")))
        .alias("_pos", "day_bucket")).select(
        "request_id", "day_bucket", (F.col("_pos") + 1).cast("int").alias("day_rank"))


def reachable_buckets(now: Column, days: int = times.LOOKBACK_DAYS) -> Column:
    """Partition filter for any lookup answered at ``now``: the last ``days`` + 1 buckets."""
    return F.col("day_bucket").between(day_bucket(times.minus_days(now, days)), day_bucket(now))


def statistics_since(statistics: DataFrame, testcase_id: str, since: Column, now: Column) -> DataFrame:
    """One test case's rows at or after ``since`` up to today's bucket, newest first.

    No 30-day limit applies; ``position`` 1 is the newest row.
    """
    rows = statistics.where(
        (F.col("testcase_id") == F.lit(testcase_id))
        & F.col("day_bucket").between(day_bucket(since), day_bucket(now))
        & (F.col(RUN) >= since))
    return _numbered(statistics_view(rows), [])


def _numbered(view: DataFrame, group: list[str]) -> DataFrame:
    ranked = sequence.positions(view, group, _newest_first(), sequence.hour_chunk(RUN),
                                chunk_descending=True)
    return ranked.select(*group, "position", *RESULT_COLUMNS)


def validate_min_datetime(spark: SparkSession, min_datetime: str | None, now: Column) -> Column:
    """The clamped bound for one lookup, as a literal; raises ValueError when invalid."""
    text = F.lit(min_datetime).cast("string")
    row = spark.range(1).select(
        F.unix_micros(times.clamp_lookback(times.parse_min_datetime(text), now)).alias("since"),
        times.min_datetime_error(text).alias("error")).first()
    if row["error"] is not None:
        raise ValueError(row["error"])
    return F.timestamp_micros(F.lit(row["since"]))


def statistics_lookup(statistics: DataFrame, testcase_id: str, min_datetime: str | None,
                      now: Column) -> DataFrame:
    """The lookup of one test case: validated, at most 30 days back, newest first."""
    since = validate_min_datetime(statistics.sparkSession, min_datetime, now)
    return statistics_since(statistics, testcase_id, since, now)


def statistics_lookup_json(statistics: DataFrame, testcase_id: str, min_datetime: str | None,
                           now: Column) -> DataFrame:
    """The HTTP body of one lookup: status 200 and the JSON array, or 400 and the message."""
    spark = statistics.sparkSession
    try:
        since = validate_min_datetime(spark, min_datetime, now)
    except ValueError as invalid:
        return spark.range(1).select(
            F.lit(400).alias("status"),
            F.to_json(F.struct(F.lit(str(invalid)).alias("message"))).alias("body"))
    rows = statistics_since(statistics, testcase_id, since, now).withColumn(
        "_one", F.lit(1))
    bodies = _json_bodies(rows, ["_one"])
    return (spark.range(1).select(F.lit(1).alias("_one"))
            .join(bodies, "_one", "left")
            .select(F.lit(200).alias("status"), F.coalesce("body", F.lit("[]")).alias("body")))


def _json_bodies(numbered: DataFrame, group: list[str]) -> DataFrame:
    """Per group, '[' + its rows' JSON objects in position order + ']'.

    Objects are first joined per hour chunk, then the chunk texts per group,
    so no task sorts a whole group's rows.
    """
    objs = numbered.select(
        *group, "position", sequence.hour_chunk(RUN).alias("_chunk"),
        statistics_json(F.col("testresult_id"), F.col(RUN), [F.col(c) for c in MEASURES]).alias("_json"))
    chunks = objs.groupBy(*group, "_chunk").agg(
        F.min("position").alias("_first"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "_json"))),
                                 lambda s: s["_json"]), ",").alias("_text"))
    return chunks.groupBy(*group).agg(
        F.concat(F.lit("["), F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("_first", "_text"))), lambda s: s["_text"]), ","),
            F.lit("]")).alias("body"))


def _request_days(requests: DataFrame, now: Column) -> DataFrame:
    v = lookup_request_validation(requests, now).where(F.col("error").isNull() & ~F.col("future"))
    return v.select("request_id", "testcase_id", "since", F.explode(
        times.day_buckets_between(F.col("first_bucket"), F.col("last_bucket"))).alias("day_bucket"))


def _matches(statistics: DataFrame, requests: DataFrame, now: Column) -> DataFrame:
    """Every (request, statistics row) pair the lookups return, unnumbered."""
    days = _request_days(requests, now)
    estimated = requests.count() * (times.LOOKBACK_DAYS + 1) * _REQUEST_DAY_ROW_BYTES
    if estimated <= BROADCAST_LIMIT_BYTES:
        days = F.broadcast(days)
    stats = statistics.where(reachable_buckets(now))
    joined = stats.join(days, ["testcase_id", "day_bucket"]).where(F.col(RUN) >= F.col("since"))
    return joined.select("request_id", "day_bucket", "testresult_id", RUN,
                         *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in MEASURES])


def bulk_statistics_lookup(statistics: DataFrame, requests: DataFrame, now: Column) -> DataFrame:
    """Answer every request as ``statistics_lookup`` would; invalid ones give one error row."""
    matches = _matches(statistics, requests, now)
    numbered = _numbered(matches, ["request_id"]).withColumn("error", F.lit(None).cast("string"))
    errors = (lookup_request_validation(requests, now).where(F.col("error").isNotNull())
              .select("request_id", F.lit(None).cast("int").alias("position"),
                      *[F.lit(None).cast(t).alias(c) for c, t in
                        [("testresult_id", "string"), (RUN, "timestamp"),
                         *[(m, "int") for m in MEASURES]]],
                      "error"))
    return numbered.unionByName(errors)


def lookup_result_counts(statistics: DataFrame, requests: DataFrame, now: Column) -> DataFrame:
    """Per request, how many rows the bulk lookup returns (0 for none or an invalid request)."""
    counts = _matches(statistics, requests, now).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_rows"))
    v = lookup_request_validation(requests, now)
    return v.join(counts, "request_id", "left").select(
        "request_id", F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows"),
        F.col("error").isNotNull().alias("invalid"))


def export_statistics_json(statistics: DataFrame, requests: DataFrame, now: Column) -> DataFrame:
    """Per request, the HTTP status and JSON body of its answer ('[]' when nothing matches)."""
    bulk = bulk_statistics_lookup(statistics, requests, now)
    bodies = _json_bodies(bulk.where(F.col("error").isNull()), ["request_id"])
    v = lookup_request_validation(requests, now)
    message = F.to_json(F.struct(F.col("error").alias("message")))
    return v.join(bodies, "request_id", "left").select(
        "request_id",
        F.when(F.col("error").isNotNull(), 400).otherwise(200).alias("status"),
        F.when(F.col("error").isNotNull(), message)
        .otherwise(F.coalesce("body", F.lit("[]"))).alias("body"))


def write_json_documents(documents: DataFrame, path: str) -> None:
    """Write one JSON line per request: its id, status and body."""
    documents.write.mode("errorifexists").json(path)


def lookup_near_misses(requests: DataFrame, statistics: DataFrame) -> DataFrame:
    """Requests matching no test case exactly that would after fixing case or spaces."""
    known = statistics.select("testcase_id").distinct()
    unmatched = requests.join(known, "testcase_id", "left_anti")
    normalized = F.upper(F.regexp_replace(F.col("testcase_id"), r"^\s+|\s+$", ""))
    candidates = known.select(F.upper("testcase_id").alias("_norm"), F.col("testcase_id").alias("_candidate"))
    hits = (unmatched.select("request_id", "testcase_id", normalized.alias("_norm"))
            .where(F.col("_norm") != "")
            .join(candidates, "_norm"))
    return hits.groupBy("request_id", "testcase_id").agg(
        F.countDistinct("_candidate").alias("candidates"), F.min("_candidate").alias("suggestion"))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the lookups return when asked at 2025-11-28 06:00:00 UTC; tests compare
# the lookups with it.

_VALIDATION_CTE = r"""
v0 AS (
  SELECT request_id, testcase_id, min_datetime,
         CASE WHEN regexp_full_match(COALESCE(min_datetime, '1970-01-01 00:00:00+0000'),
                                     '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{4}')
              THEN try_strptime(COALESCE(min_datetime, '1970-01-01 00:00:00+0000'), '%Y-%m-%d %H:%M:%S%z')
         END AS parsed
  FROM lookup_requests),
v AS (
  SELECT request_id, testcase_id,
         CASE WHEN parsed IS NOT NULL
              THEN GREATEST(parsed, TIMESTAMPTZ '2025-10-29 06:00:00+00') END AS since,
         CASE WHEN parsed IS NOT NULL THEN strftime(timezone('UTC',
              GREATEST(parsed, TIMESTAMPTZ '2025-10-29 06:00:00+00')), '%Y-%m-%d') END AS first_bucket,
         CASE WHEN parsed IS NOT NULL THEN '2025-11-28' END AS last_bucket,
         CASE WHEN parsed IS NULL
              THEN 'Invalid minTestresultDatetimeRun format. You provided ''' || min_datetime
                   || ''', use yyyy-MM-dd HH:mm:ssZ (e.g. 2016-01-02 03:04:05+0600)' END AS error
  FROM v0)"""

LOOKUP_REQUEST_VALIDATION_SQL = f"""
WITH {_VALIDATION_CTE}
SELECT request_id, testcase_id, since, first_bucket, last_bucket,
       CASE WHEN since IS NOT NULL THEN first_bucket > last_bucket END AS future, error
FROM v
"""

LOOKUP_DAY_BUCKETS_SQL = f"""
WITH {_VALIDATION_CTE},
d AS (
  SELECT request_id, last_bucket,
         unnest(generate_series(CAST(first_bucket AS DATE), CAST(last_bucket AS DATE), INTERVAL 1 DAY)) AS day
  FROM v WHERE error IS NULL AND first_bucket <= last_bucket)
SELECT request_id, strftime(day, '%Y-%m-%d') AS day_bucket,
       CAST(date_diff('day', CAST(day AS DATE), CAST(last_bucket AS DATE)) + 1 AS INT) AS day_rank
FROM d
"""

_MATCHES_CTE = """
m AS (
  SELECT v.request_id, s.*
  FROM v JOIN statistics s
    ON s.testcase_id = v.testcase_id AND s.day_bucket BETWEEN v.first_bucket AND v.last_bucket
   AND s.testresult_datetime_run >= v.since
  WHERE v.error IS NULL)"""

BULK_STATISTICS_LOOKUP_SQL = f"""
WITH {_VALIDATION_CTE}, {_MATCHES_CTE}
SELECT request_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY testresult_datetime_run DESC,
            day_bucket DESC, testresult_id ASC NULLS LAST) AS INT) AS position,
       testresult_id, testresult_datetime_run,
       COALESCE(runtime_milliseconds, 0) AS runtime_milliseconds,
       COALESCE(number_of_200, 0) AS number_of_200, COALESCE(number_of_400, 0) AS number_of_400,
       COALESCE(number_of_500, 0) AS number_of_500, CAST(NULL AS VARCHAR) AS error
FROM m
UNION ALL
SELECT request_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, error FROM v WHERE error IS NOT NULL
"""

LOOKUP_RESULT_COUNTS_SQL = f"""
WITH {_VALIDATION_CTE}, {_MATCHES_CTE},
c AS (SELECT request_id, COUNT(*) AS n FROM m GROUP BY 1)
SELECT v.request_id, COALESCE(c.n, 0) AS rows, v.error IS NOT NULL AS invalid
FROM v LEFT JOIN c USING (request_id)
"""

_BUSIEST = """(SELECT testcase_id FROM statistics GROUP BY testcase_id
               ORDER BY COUNT(*) DESC, testcase_id LIMIT 1)"""

STATISTICS_SINCE_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY testresult_datetime_run DESC, day_bucket DESC,
            testresult_id ASC NULLS LAST) AS INT) AS position,
       testresult_id, testresult_datetime_run,
       COALESCE(runtime_milliseconds, 0) AS runtime_milliseconds,
       COALESCE(number_of_200, 0) AS number_of_200, COALESCE(number_of_400, 0) AS number_of_400,
       COALESCE(number_of_500, 0) AS number_of_500
FROM statistics
WHERE testcase_id = {_BUSIEST} AND day_bucket BETWEEN '2025-11-20' AND '2025-11-28'
  AND testresult_datetime_run >= TIMESTAMPTZ '2025-11-20 00:00:00+00'
"""

STATISTICS_LOOKUP_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY testresult_datetime_run DESC, day_bucket DESC,
            testresult_id ASC NULLS LAST) AS INT) AS position,
       testresult_id, testresult_datetime_run,
       COALESCE(runtime_milliseconds, 0) AS runtime_milliseconds,
       COALESCE(number_of_200, 0) AS number_of_200, COALESCE(number_of_400, 0) AS number_of_400,
       COALESCE(number_of_500, 0) AS number_of_500
FROM statistics
WHERE testcase_id = {_BUSIEST} AND day_bucket BETWEEN '2025-11-27' AND '2025-11-28'
  AND testresult_datetime_run >= TIMESTAMPTZ '2025-11-27 11:00:00+00'
"""

STATISTICS_BUCKET_SCAN_SQL = f"""
SELECT * FROM statistics
WHERE testcase_id = {_BUSIEST} AND day_bucket = '2025-11-27'
  AND testresult_datetime_run >= TIMESTAMPTZ '2025-11-27 12:00:00+00'
"""

LOOKUP_NEAR_MISSES_SQL = r"""
WITH known AS (SELECT DISTINCT testcase_id FROM statistics),
u AS (
  SELECT request_id, testcase_id, upper(regexp_replace(testcase_id, '^\s+|\s+$', '', 'g')) AS norm
  FROM lookup_requests r WHERE testcase_id NOT IN (SELECT testcase_id FROM known))
SELECT u.request_id, u.testcase_id, COUNT(DISTINCT k.testcase_id) AS candidates,
       MIN(k.testcase_id) AS suggestion
FROM u JOIN known k ON upper(k.testcase_id) = u.norm
WHERE u.norm <> ''
GROUP BY u.request_id, u.testcase_id
"""

STATISTICS_JSON_ROWS_SQL = """
SELECT testcase_id, day_bucket, testresult_datetime_run,
       '{"testresultId":' || COALESCE(CAST(to_json(testresult_id) AS VARCHAR), 'null')
       || ',"testresultDatetimeRun":"' || strftime(timezone('UTC', testresult_datetime_run), '%Y-%m-%d %H:%M:%S')
       || '+0000","runtimeMilliseconds":' || CAST(COALESCE(runtime_milliseconds, 0) AS VARCHAR)
       || ',"numberOf200":' || CAST(COALESCE(number_of_200, 0) AS VARCHAR)
       || ',"numberOf400":' || CAST(COALESCE(number_of_400, 0) AS VARCHAR)
       || ',"numberOf500":' || CAST(COALESCE(number_of_500, 0) AS VARCHAR) || '}' AS json
FROM statistics
"""
