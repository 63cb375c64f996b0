"""What is failing, since when, and which host or script is to blame.

A request fails when its status is 0 (the browser gave up on it) or 400 to 599; a request without a status
does not. A run's browser script failed unless its exit code is exactly ``0``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.times import day_bucket, parse_entry_start_millis
from runlens.operators import har
from runlens.session import new_work_path
from runlens.sources import export


def request_fails(status: Column) -> Column:
    return (status == 0) | status.between(400, 599)


def script_failed(exit_code: Column) -> Column:
    return ~F.coalesce(exit_code == "0", F.lit(False))


def failed_run_triage(lines: DataFrame) -> DataFrame:
    """Per exported run whose script failed: how many requests failed, and the earliest of them.

    No failing request means that the script itself is at fault; ``failing_requests`` is null when the HAR is not strict JSON.
    Only HARs of failed runs are parsed, in the tasks that read the lines, so no HAR text is shuffled to find each result's
    latest record.
    """
    ids = ["file_name", "line_no", "testresult_id", "testcase_id", "datetime_run", "exit_code"]
    records = export.normalize_results(export.read_result_export(lines)).withColumn(
        "har", F.when(script_failed(F.col("exit_code")), F.col("har")))

    def request(entry, position):
        start = parse_entry_start_millis(entry["started"])
        return F.struct(start.isNull().alias("undated"), start.alias("start_ms"), position.alias("position"),
                        entry["url"].alias("url"), entry["status"].alias("status"))

    failing = F.filter(F.transform("entries", request), lambda r: request_fails(r["status"]))
    found = har.barrier(har.parsed_results(records, *ids), *[F.col(c) for c in ids], F.col("json_ok"), failing.alias("failing"))
    narrow = found.select(*ids, F.when(F.col("json_ok"), F.size("failing")).cast("bigint").alias("failing_requests"),
                          F.array_min("failing").alias("first"))
    return export.latest_per_result(narrow).where(script_failed(F.col("exit_code"))).select(
        "testresult_id", "testcase_id", "datetime_run", "exit_code", "failing_requests", "first.position", "first.url", "first.status")


def last_message(output: Column) -> Column:
    """The last line of a script's output that is not blank, each number in it replaced by ``N``; null without one."""
    blank = F.lit(export.WHITE_SPACE)
    text = F.btrim(output, blank)
    line = F.btrim(F.element_at(F.split(text, "[\r\n]"), -1), blank)
    return F.when(text != "", F.regexp_replace(line, "[0-9]+", "N"))


def script_failure_causes(lines: DataFrame) -> DataFrame:
    """Failed runs by exit code and last message: how many, in how many test cases, first and last.

    Test cases are counted by grouping on them first, so one message that most runs end with is summed up in many tasks.
    """
    records = export.normalize_results(export.read_result_export(lines), "output").select(
        "file_name", "line_no", "testresult_id", "testcase_id", "datetime_run", "exit_code", last_message(F.col("output")).alias("message"))
    failed = export.latest_per_result(records).where(script_failed(F.col("exit_code")))
    by_testcase = failed.groupBy("exit_code", "message", "testcase_id").agg(
        F.count("*").alias("runs"), F.min("datetime_run").alias("first_run"), F.max("datetime_run").alias("last_run"))
    return by_testcase.groupBy("exit_code", "message").agg(
        F.sum("runs").alias("runs"), F.count("*").alias("testcases"), F.min("first_run").alias("first_run"), F.max("last_run").alias("last_run"))


def broken_resources(testresults: DataFrame) -> DataFrame:
    """Per test case, the resources that fail in its latest run, for how many runs in a row, and when they last worked.

    A resource is a URL without its query and fragment. Runs that did not request it neither count nor end a sequence.
    Sequences are found inside each UTC day first and then put together from one row per day, so a resource that every run of a
    busy test case requests is not sorted in one task. The small table of resources is written once, because
    both the latest runs and the result come from it.
    """
    status = F.col("status")
    requests = har.har_entries(testresults, "datetime_run").where(
        F.col("url").isNotNull() & F.col("testcase_id").isNotNull() & F.col("datetime_run").isNotNull())
    resource = F.substring_index(F.substring_index("url", "?", 1), "#", 1)
    runs = requests.groupBy("testcase_id", resource.alias("resource"), "datetime_run", "testresult_id").agg(
        F.max(F.when(request_fails(status), status)).alias("status")).select(
        "testcase_id", "resource", day_bucket("datetime_run").alias("day"), F.struct("datetime_run", "testresult_id").alias("run"), "status")

    key = ["testcase_id", "resource"]
    worked = F.max(F.when(status.isNull(), F.col("run")))
    since_then = status.isNotNull() & (F.col("last_ok").isNull() | (F.col("run") > F.col("last_ok")))
    days = runs.withColumn("last_ok", worked.over(Window.partitionBy(*key, "day"))).groupBy(*key, "day").agg(
        F.max("last_ok").alias("last_ok"), F.count_if(since_then).alias("failing"),
        F.min(F.when(since_then, F.col("run.datetime_run"))).alias("since"), F.max(F.struct("run", "status")).alias("last"))

    ended = days.withColumn("last_ok", F.max("last_ok").over(Window.partitionBy(*key)))
    unbroken = F.col("last_ok").isNull() | (F.col("day") >= day_bucket("last_ok.datetime_run"))
    resources = ended.groupBy(*key).agg(
        F.max("last").alias("last"), F.sum(F.when(unbroken, F.col("failing"))).alias("failing_runs"),
        F.min(F.when(unbroken, F.col("since"))).alias("failing_since"), F.max("last_ok.datetime_run").alias("last_ok"))

    path = new_work_path(testresults.sparkSession, "resources")
    resources.select(*key, "last.run", "last.status", "failing_runs", "failing_since", "last_ok").write.parquet(path)
    written = testresults.sparkSession.read.parquet(path)
    latest = written.groupBy("testcase_id").agg(F.max("run").alias("run"))
    return written.where(status.isNotNull()).join(latest, ["testcase_id", "run"]).select(
        *key, "status", "failing_runs", "failing_since", "last_ok")


def host_wait_attribution(testresults: DataFrame) -> DataFrame:
    """Per test case and request host: in how many runs, how long its requests were in flight, and how long nothing else was.

    ``alone_ms`` is the time a run would gain at most if that host answered at once. Within a run, each host's requests
    become intervals that do not overlap; their ends, in order of time, tell when exactly one host was busy. The
    windows hold the requests of one run each, and only their times and hosts are shuffled. Requests without a host
    give no row but do keep others from being alone.
    """
    e = F.col("entry")
    runs = har.measure_runs(testresults, keep_entries=True).where(F.col("reason").isNull() & (F.col("runtime_milliseconds") >= 0))
    requests = runs.select("testresult_id", "testcase_id", F.explode("entries").alias("entry")).select(
        "testresult_id", "testcase_id", F.coalesce(har.url_host(e["url"]), F.lit("")).alias("host"),
        e["start_ms"].alias("start"), har.entry_end_millis(e).alias("end")).repartition("testresult_id")

    earlier = Window.partitionBy("testresult_id", "host").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest("start", F.max("end").over(earlier))
    intervals = requests.withColumn("begin", begin).withColumn("end", F.greatest("begin", "end"))
    busy = F.col("end") - F.col("begin")
    opens = F.when(busy > 0, 1).otherwise(0)
    ends = intervals.select("testresult_id", "testcase_id", "host", F.inline(F.array(
        F.struct(F.col("begin").alias("at"), opens.alias("opened"), busy.alias("busy")),
        F.struct(F.col("end").alias("at"), (-opens).alias("opened"), F.lit(0).cast("bigint").alias("busy")))))

    # Ordered by time alone, so rows of the same instant are summed together.
    in_time = Window.partitionBy("testresult_id").orderBy("at")
    counted = ends.withColumn("hosts_busy", F.sum("opened").over(in_time))
    step = F.when(F.lag("hosts_busy").over(in_time) == 1, F.col("at") - F.lag("at").over(in_time)).otherwise(0)
    timed = counted.withColumn("step", step).withColumn("alone_until", F.sum("step").over(in_time))
    per_run = timed.groupBy("testresult_id", "testcase_id", "host").agg(
        F.sum("busy").alias("busy_ms"), F.sum(-F.col("opened") * F.col("alone_until")).alias("alone_ms"))
    return per_run.where(F.col("host") != "").groupBy("testcase_id", "host").agg(
        F.count("*").alias("runs"), F.sum("busy_ms").alias("busy_ms"), F.sum("alone_ms").alias("alone_ms"))
