"""Export files: JSON arrays written one record per line.

An export file has ``[`` on its first line, one record per line followed by
a comma (except the last) and ``]`` on its last line. Reading it as lines
keeps files splittable, unlike a multi-line JSON read, and lets every line
be accounted for: framing, a record, or a rejected line with a reason.

The operators take a lines table ``(file_name, line_no, line)``;
``read_export_text`` builds one from a folder of text files.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens import schemas
from runlens.functions.strict_json import HAR_TYPE, record_fields, record_with_har
from runlens.functions.times import parse_run_datetime
from runlens.session import SMALL_ROW_GROUPS, new_work_path

FIELDS = schemas.EXPORT_RECORD_FIELDS


def name_in_folder(spark: SparkSession, path: Column, folder: str) -> Column:
    """A file's path below ``folder``; the whole path of a file elsewhere."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    at = F.locate(root, path)
    return F.when(at > 0, path.substr(at + len(root), F.length(path))).otherwise(path)


def numbered_lines(raw: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` of text read in splits; ``raw`` has file_name, ``_block`` (the split's first byte) and line.

    Files stay splittable: a line's number is its place in its split plus the lines of the splits before it, which come from
    a count with one row per split. The text itself is never shuffled or gathered.
    """
    placed = raw.withColumn("_pos", F.monotonically_increasing_id())
    splits = placed.groupBy("file_name", "_block").agg(F.min("_pos").alias("_first"), F.count("*").alias("_lines"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_name", "_block", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1).alias("_start"))
    return placed.join(F.broadcast(starts), ["file_name", "_block"]).select(
        "file_name", (F.col("_pos") + F.col("_start")).alias("line_no"), "line")


def read_export_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the export files in a folder, sub-folders included, as ``(file_name, line_no, line)``; names are relative to it.

    Fails if the path cannot be read.
    """
    return numbered_lines(spark.read.option("recursiveFileLookup", "true").text(path).select(
        name_in_folder(spark, F.col("_metadata.file_path"), path).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"), F.col("value").alias("line")))


# White space trimmed from both ends of a line: space, tab, LF, VT, FF, CR.
WHITE_SPACE = " \t\n\u000b\f\r"


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE))


def _without_trailing_comma(text: Column) -> Column:
    return F.when(text.endswith(","), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def classify_export_lines(lines: DataFrame, read_hars: bool = False) -> DataFrame:
    """Every line with ``kind`` (framing, record or bad_json) and, for records, the seven fields.

    A record is a line that holds one strict JSON object. Its strings are decoded; another value gives its
    compact JSON text with numbers as they were written, a missing field or JSON null gives null.
    With ``read_hars`` the column ``har`` holds what ``har.measure_runs`` needs of the HAR instead of its text: a job that
    keeps no HARs then moves each one once, from the line to the parser.
    """
    t = _trimmed(F.col("line"))
    framing = (t == "") | (t == "[") | (t == "]")
    body = F.when(~framing, _without_trailing_comma(t)).cast("binary")
    # Not deterministic, so that no filter on the result makes Spark read the lines twice.
    types = ", ".join(f"{f} {HAR_TYPE if read_hars and f == 'har' else 'string'}" for f in FIELDS)
    read = F.udf(partial(record_with_har if read_hars else record_fields, fields=FIELDS), types, useArrow=False).asNondeterministic()
    found = lines.select("file_name", "line_no", framing.alias("_framing"), read(body).alias("_record"))
    kind = F.when(F.col("_framing"), "framing").when(F.col("_record").isNotNull(), "record").otherwise("bad_json")
    return found.select("file_name", "line_no", kind.alias("kind"), "_record.*")


def read_result_export(lines: DataFrame) -> DataFrame:
    """Typed export records, one per line holding a JSON object, with line provenance."""
    return (classify_export_lines(lines).where(F.col("kind") == "record")
            .select("file_name", "line_no", *FIELDS))


def _normalized_with_reason(records: DataFrame, *keep: str) -> DataFrame:
    run = parse_run_datetime(F.col("datetimeRun"))
    reason = (F.when(F.col("id").isNull() | F.col("testcaseId").isNull() | F.col("har").isNull(),
                     F.lit("missing_field"))
              .when(run.isNull(), F.lit("bad_datetime")))
    kind = F.col("kind") if "kind" in records.columns else F.lit("record")
    return records.select(
        "file_name", "line_no", kind.alias("_kind"),
        F.col("id").alias("testresult_id"), F.col("testcaseId").alias("testcase_id"),
        run.alias("datetime_run"), "har", F.lit(False).alias("is_analyzed"),
        F.col("exitCode").alias("exit_code"),
        F.col("failScreenshotFilename").alias("fail_screenshot_filename"),
        reason.alias("reason"), *keep)


def normalize_results(records: DataFrame, *keep: str) -> DataFrame:
    """Records in the staging table's layout (with line provenance); unusable ones left out.

    Keeps id, test case, run time (parsed as UTC) and HAR; failed runs are
    kept, since their HARs still describe the requests made. ``keep`` names
    further record fields to carry along.
    """
    return (_normalized_with_reason(records, *keep).where(F.col("reason").isNull())
            .select("file_name", "line_no", "testresult_id", "testcase_id", "datetime_run", "har",
                    "is_analyzed", "exit_code", "fail_screenshot_filename", *keep))


def import_lines(lines: DataFrame, read_hars: bool = False) -> DataFrame:
    """Every non-framing line once: normalized record columns and the reject reason (null if usable)."""
    classified = classify_export_lines(lines, read_hars).where(F.col("kind") != "framing")
    normalized = _normalized_with_reason(classified)
    return normalized.select(
        "file_name", "line_no", "testresult_id", "testcase_id", "datetime_run", "har", "is_analyzed",
        "exit_code", "fail_screenshot_filename",
        F.when(F.col("_kind") == "bad_json", F.lit("bad_json")).otherwise(F.col("reason")).alias("reason"))


def rejected_export_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither framing nor a usable record, with the first reason that applies."""
    return import_lines(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def latest_per_result(normalized: DataFrame) -> DataFrame:
    """Per result id, the record latest in (file_name, line_no) order: the import's winner."""
    winner = F.max_by(F.struct(*[F.col(c) for c in normalized.columns]),
                      F.struct("file_name", "line_no"))
    return normalized.groupBy("testresult_id").agg(winner.alias("_w")).select("_w.*")


def import_result_export(lines: DataFrame, staging: DataFrame) -> DataFrame:
    """The staging table after importing ``lines``: imported results replace staged ones by id.

    The records are written to a work folder first, which stays, since the result reads it. Which record of a result is the
    latest is then found without their HARs, and no join sorts HARs: the ids are hashed, and the HARs pass by.
    """
    columns = ["testresult_id", "testcase_id", "datetime_run", "har", "is_analyzed"]
    path = new_work_path(lines.sparkSession, "export-records")
    (normalize_results(read_result_export(lines)).select("file_name", "line_no", *columns)
     .withColumn("place", F.monotonically_increasing_id()).write.options(**SMALL_ROW_GROUPS).mode("errorifexists").parquet(path))
    records = lines.sparkSession.read.parquet(path)
    latest = records.groupBy("testresult_id").agg(F.max_by("place", F.struct("file_name", "line_no")).alias("place"))
    imported = records.join(latest.select("place").hint("shuffle_hash"), "place", "left_semi").select(columns)
    kept = staging.join(latest.select("testresult_id").hint("shuffle_hash"), "testresult_id", "left_anti")
    return kept.select(columns).unionByName(imported)


def export_file_audit(lines: DataFrame) -> DataFrame:
    """Per export file: lines, framing, records, rejected lines and distinct result ids."""
    classified = classify_export_lines(lines)
    with_reason = classified.select(
        "file_name", "kind", "id",
        F.when(F.col("kind") == "record",
               F.when(F.col("id").isNull() | F.col("testcaseId").isNull() | F.col("har").isNull()
                      | parse_run_datetime(F.col("datetimeRun")).isNull(), F.lit(False))
               .otherwise(F.lit(True))).alias("_usable"))
    return with_reason.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "framing").alias("framing"),
        F.count_if(F.col("_usable")).alias("records"),
        F.count_if((F.col("kind") == "bad_json") | ~F.coalesce(F.col("_usable"), F.lit(True))).alias("rejected"),
        F.countDistinct(F.when(F.col("_usable"), F.col("id"))).alias("distinct_ids"))
