"""HAR analysis: from staged test results to one statistics row per run.

Each HAR is read once, by a strict JSON parser that keeps only the fields these
operators need (``functions.strict_json``), so captures of any size are analysed. It runs
a few rows at a time inside the tasks that scan the table; everything after it is
DataFrame expressions over typed entries. No shuffle happens between the scan and the output.

A run's statistics:

* ``number_of_200/400/500``: entries whose ``response.status`` is a JSON
  number ``n`` with ``c <= trunc(n) < c + 100``; strings such as ``"200"``,
  null or a missing status count nowhere.
* ``runtime_milliseconds``: the wall-clock span ``max(start + trunc(time)) -
  min(start)``, not a sum: gaps count and overlapping requests count once.
  A run without entries gets -1.

A run is rejected (see ``rejected_results``) when a needed column is null,
the HAR is not strict JSON, an entry has a non-numeric ``time`` or a bad
``startedDateTime``, or the span does not fit an INT.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.strict_json import HAR_TYPE, TIMING_PHASES, read_har
from runlens.functions.times import day_bucket, parse_entry_start_millis

INT_MAX = 2_147_483_647
INT_MIN = -2_147_483_648

STATUS_BASES = [100, 200, 300, 400, 500]


def barrier(df: DataFrame, *cols: Column) -> DataFrame:
    """Evaluate ``cols`` once per row, in a one-element ``inline``.

    Catalyst pushes filters below projections by copying the projected
    expressions into the filter. Expensive per-row expressions (a walk over
    all entries) must not be copied, and a Generate stops the copy: filters
    on its output stay above it.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def parsed_results(testresults: DataFrame, *keep: str) -> DataFrame:
    """Columns ``keep``, ``har_is_null``, ``json_ok`` (the HAR is one strict JSON value) and ``entries``.

    ``entries`` holds the elements of ``log.entries`` when that is an array; it is empty otherwise. The column ``har`` may
    have been read already, together with the export line that it came in.
    """
    if testresults.schema["har"].dataType.typeName() == "struct":
        return testresults.select(*keep, F.col("har").isNull().alias("har_is_null"), F.coalesce("har.json_ok", F.lit(False)).alias("json_ok"),
                                  F.coalesce("har.entries", F.array()).alias("entries"))
    # Not deterministic, so that no filter on the result makes Spark read the HARs twice.
    read = F.udf(read_har, HAR_TYPE, useArrow=False).asNondeterministic()
    parsed = testresults.select(*keep, F.col("har").isNull().alias("har_is_null"), read(F.col("har").cast("binary")).alias("_read"))
    return parsed.select(*keep, "har_is_null", "_read.json_ok", "_read.entries")


def typed_entries(entries: Column) -> Column:
    """Entries with their start in epoch ms (null if malformed); a time too long to add to it becomes null."""
    started = F.transform(entries, lambda e: e.withField("start_ms", parse_entry_start_millis(e["started"])))
    return F.transform(started, lambda e: e.withField(
        "time_ms", F.when(F.try_add(F.coalesce(e["start_ms"], F.lit(0)), e["time_ms"]).isNotNull(), e["time_ms"])))


def status_class_filter(entries: Column, base: int) -> Column:
    """Typed entries whose status lies in ``[base, base + 100)``; no status never matches."""
    return F.filter(entries, lambda e: (e.status >= base) & (e.status < base + 100))


def status_class_count(entries: Column, base: int) -> Column:
    """How many typed entries have a status in ``[base, base + 100)``; 0 when none."""
    return F.size(status_class_filter(entries, base))


def entry_end_millis(entry: Column) -> Column:
    """When a typed entry ended: its start plus its (truncated) time, in epoch ms."""
    return entry.start_ms + entry.time_ms


def run_duration(entries: Column) -> Column:
    """The run's wall-clock span in ms (a BIGINT, -1 without entries): latest end - earliest start."""
    return F.when(F.size(entries) == 0, F.lit(-1).cast("bigint")).otherwise(
        F.array_max(F.transform(entries, entry_end_millis))
        - F.array_min(F.transform(entries, lambda e: e.start_ms)))


def measure_runs(testresults: DataFrame, carry: tuple[str, ...] = (), keep_entries: bool = False) -> DataFrame:
    """Every staged run with its measures and, for runs that give no row, the reason.

    Columns: testresult_id, testcase_id, datetime_run, the ``carry`` columns,
    reason, entry_count, first_start_ms, last_end_ms, sum_time_ms,
    number_of_200/400/500, runtime_milliseconds and, if asked for, the typed ``entries``.
    """
    kept = ["entries"] if keep_entries else []
    ids = ("testresult_id", "testcase_id", "datetime_run", *carry)
    parsed = parsed_results(testresults, *ids)
    typed = barrier(parsed, *[F.col(c) for c in (*ids, "har_is_null", "json_ok")], typed_entries(F.col("entries")).alias("entries"))
    ents = F.col("entries")
    first_start = F.array_min(F.transform(ents, lambda e: e.start_ms))
    last_end = F.array_max(F.transform(ents, entry_end_millis))
    measured = typed.select(
        *ids, *kept, "har_is_null", "json_ok",
        F.size(ents).alias("entry_count"),
        F.exists(ents, lambda e: e.start_ms.isNull() | ~e.time_is_number).alias("bad_entry"),
        F.exists(ents, lambda e: e.time_is_number & e.time_ms.isNull()).alias("huge_time"),
        first_start.alias("first_start_ms"),
        last_end.alias("last_end_ms"),
        F.aggregate(ents, F.lit(0).cast("bigint"),
                    lambda acc, e: acc + F.coalesce(e.time_ms, F.lit(0))).alias("sum_time_ms"),
        status_class_count(ents, 200).alias("number_of_200"),
        status_class_count(ents, 400).alias("number_of_400"),
        status_class_count(ents, 500).alias("number_of_500"),
    )
    measured = barrier(measured, *[F.col(c) for c in measured.columns])
    span = F.col("last_end_ms") - F.col("first_start_ms")
    reason = (
        F.when(F.col("testresult_id").isNull() | F.col("testcase_id").isNull()
               | F.col("datetime_run").isNull() | F.col("har_is_null"), F.lit("missing_field"))
        .when(~F.col("json_ok"), F.lit("bad_json"))
        .when(F.col("bad_entry"), F.lit("bad_entry"))
        .when(F.col("huge_time") | (F.col("entry_count") > 0) & ((span > INT_MAX) | (span < INT_MIN)),
              F.lit("overflow")))
    return measured.select(
        *ids, reason.alias("reason"),
        "entry_count", "first_start_ms", "last_end_ms", "sum_time_ms",
        "number_of_200", "number_of_400", "number_of_500",
        F.when(F.col("entry_count") == 0, F.lit(-1))
        .otherwise(F.when((span <= INT_MAX) & (span >= INT_MIN), span).cast("int"))
        .alias("runtime_milliseconds"), *kept)


def to_statistics_rows(measured: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Accepted runs of ``measure_runs`` in the statistics table's layout (plus ``carry``)."""
    return measured.where(F.col("reason").isNull()).select(
        *carry, "testcase_id",
        day_bucket("datetime_run").alias("day_bucket"),
        F.col("datetime_run").alias("testresult_datetime_run"),
        "testresult_id", "number_of_200", "number_of_400", "number_of_500",
        "runtime_milliseconds")


def run_statistics(testresults: DataFrame) -> DataFrame:
    """One statistics row per staged run whose HAR can be analysed (the flagship operator)."""
    return to_statistics_rows(measure_runs(testresults))


def rejected_results(testresults: DataFrame) -> DataFrame:
    """Staged runs that give no statistics row, with the first reason that applies."""
    return (measure_runs(testresults).where(F.col("reason").isNotNull())
            .select("testresult_id", "reason"))


def run_time_sum_vs_span(testresults: DataFrame) -> DataFrame:
    """Summed request time next to the run's span, and their ratio (request overlap)."""
    a = measure_runs(testresults).where(F.col("reason").isNull() & (F.col("entry_count") > 0))
    rt = F.col("runtime_milliseconds")
    return a.select(
        "testresult_id", F.col("entry_count").cast("int").alias("entry_count"),
        F.col("sum_time_ms").cast("bigint").alias("sum_time_ms"), "runtime_milliseconds",
        F.when(rt != 0, F.col("sum_time_ms").cast("double") / rt).alias("parallelism"))


def run_duration_bounds(testresults: DataFrame) -> DataFrame:
    """When each run's first request started and its last one ended, next to its span."""
    a = measure_runs(testresults).where(
        F.col("reason").isNull() & (F.col("runtime_milliseconds") >= 0))
    return a.select(
        "testresult_id",
        F.timestamp_millis(F.col("first_start_ms")).alias("first_start"),
        F.timestamp_millis(F.col("last_end_ms")).alias("last_end"),
        "runtime_milliseconds")


def har_entry_counts(testresults: DataFrame) -> DataFrame:
    """Whether each staged HAR is strict JSON and how many entries ``log.entries`` holds."""
    return parsed_results(testresults, "testresult_id").select(
        "testresult_id", F.col("json_ok").alias("parse_ok"), F.when(F.col("json_ok"), F.size("entries")).alias("entry_count"))


def har_entries(testresults: DataFrame, *keep: str) -> DataFrame:
    """One row per recorded request: position, start, time, status and URL.

    Also carries ``testcase_id``, the ``keep`` columns, ``page_no`` (the 1-based place of the entry's page in
    ``log.pages``) and the timing phases; ``har_entries_view`` projects the documented six columns.
    """
    ids = ("testresult_id", "testcase_id", *keep)
    exploded = parsed_results(testresults, *ids).select(*ids, F.posexplode("entries").alias("position", "entry"))
    e, whole = F.col("entry"), F.col("entry.time_ms")
    return exploded.select(
        *ids, F.col("position").cast("int").alias("position"),
        F.timestamp_millis(parse_entry_start_millis(e["started"])).alias("started_at"),
        F.when(whole.between(INT_MIN, INT_MAX), whole).cast("int").alias("time_ms"),
        e["status"].alias("status"), e["url"].alias("url"), e["page_no"].alias("page_no"), *[e[p].alias(p) for p in TIMING_PHASES])


def har_entries_view(testresults: DataFrame) -> DataFrame:
    return har_entries(testresults).select(
        "testresult_id", "position", "started_at", "time_ms", "status", "url")


def status_class_counts(testresults: DataFrame) -> DataFrame:
    """Per strictly parsed run, five rows: entries per status class 1xx to 5xx."""
    p = parsed_results(testresults, "testresult_id").where("json_ok")
    counts = F.array(*[F.struct(F.lit(b).alias("status_base"), status_class_count(F.col("entries"), b).alias("entries"))
                       for b in STATUS_BASES])
    return p.select("testresult_id", F.inline(counts))


def entry_status_histogram(testresults: DataFrame) -> DataFrame:
    """Number of recorded requests per status value, null status included."""
    return (har_entries(testresults).groupBy("status")
            .agg(F.count(F.lit(1)).alias("entries")))


def slowest_entries_topk(testresults: DataFrame, k: int = 10) -> DataFrame:
    """Per test case, the ``k`` slowest recorded requests across its staged runs.

    ``row_number() <= k`` becomes a WindowGroupLimit that keeps at most ``k``
    rows per test case in every task before the shuffle, so a busy test case
    sends ``k`` rows per task, not all of its entries.
    """
    e = har_entries(testresults).where(F.col("time_ms").isNotNull() & F.col("testcase_id").isNotNull())
    w = Window.partitionBy("testcase_id").orderBy(
        F.desc("time_ms"), F.asc("testresult_id"), F.asc("position"))
    return (e.select("testcase_id", "testresult_id", "position", "url", "time_ms", "status",
                     F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= k)
            .select("testcase_id", "rank", "testresult_id", "position", "url", "time_ms", "status"))


def url_host(url: Column) -> Column:
    """Lower-case host of a ``scheme://host...`` URL; null for other text or an empty host."""
    host = F.lower(F.regexp_extract(url, r"^[^:/?#]+://([^/:?#]*)", 1))
    return F.when(host != "", host)


def _entries_with_host(testresults: DataFrame) -> DataFrame:
    e = har_entries(testresults)
    return e.select("*", url_host(F.col("url")).alias("host")).where(F.col("host").isNotNull())


def host_error_summary(testresults: DataFrame) -> DataFrame:
    """Per request host: entries, client and server errors, aborted requests, mean time."""
    s = F.col("status")
    return _entries_with_host(testresults).groupBy("host").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if((s >= 400) & (s < 500)).alias("n_4xx"),
        F.count_if((s >= 500) & (s < 600)).alias("n_5xx"),
        F.count_if(s == 0).alias("n_aborted"),
        F.avg("time_ms").alias("avg_time_ms"))


def host_timing_breakdown(testresults: DataFrame) -> DataFrame:
    """Per request host, the mean of each HAR timing phase (-1, not applicable, left out)."""
    e = _entries_with_host(testresults)
    e = e.select("host", *[F.when(F.col(p) >= 0, F.col(p)).alias(p) for p in TIMING_PHASES])
    return e.groupBy("host").agg(
        F.count(F.lit(1)).alias("entries"),
        *[F.avg(p).alias(f"avg_{p}") for p in TIMING_PHASES])


def page_step_breakdown(testresults: DataFrame) -> DataFrame:
    """Per test case and page of its scenario: runs, requests, failed requests and the typical time the page took.

    Over the runs that give a statistics row. ``page_no`` is the page's place in the HAR's list of pages; requests of no page
    are left out. A run's time on a page is the span of its requests there, taken inside the parsed row; the lower median over runs is
    found among the counted distinct spans, so each HAR is read once and only small rows are shuffled.
    """
    runs = measure_runs(testresults, keep_entries=True).where(F.col("reason").isNull()).select(
        "testcase_id", F.filter("entries", lambda e: e.page_no.isNotNull()).alias("entries"))

    def step(page):
        return F.filter("entries", lambda e: e.page_no == page)

    pages = F.array_distinct(F.transform("entries", lambda e: e.page_no))
    steps = runs.select("testcase_id", F.inline(F.transform(pages, lambda p: F.struct(
        p.alias("page_no"), F.size(step(p)).alias("requests"),
        F.size(F.filter(step(p), lambda e: e.status.between(400, 599))).alias("errors"), run_duration(step(p)).alias("span")))))
    page = ["testcase_id", "page_no"]
    counted = steps.groupBy(*page, "span").agg(F.count("*").alias("n"), F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    upto = F.sum("n").over(Window.partitionBy(*page).orderBy("span"))
    middle = F.ceil(F.sum("n").over(Window.partitionBy(*page)) / 2)
    return counted.withColumn("median", F.when((upto - F.col("n") < middle) & (middle <= upto), F.col("span"))).groupBy(*page).agg(
        F.sum("n").alias("runs"), F.sum("requests").alias("requests"), F.sum("errors").alias("error_requests"), F.max("median").alias("median_span_ms"))
