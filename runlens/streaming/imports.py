"""Export files imported into staging as they land, each exactly once, with a log per file.

The checkpoint records which files were read. A micro-batch adds its records to staging as one
folder with a name of its own, which appears in one step; a batch that is repeated after a stop finds that folder and
adds nothing. All batches count as one import, so of two records of a result the one later in (file, line)
order wins, however the files were batched. The log keeps which results each file held; whether a file added or
replaced them is worked out from the whole log, and so does not depend on the batches either.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.session import SMALL_ROW_GROUPS, new_work_path, remove_landed_files, remove_work_path
from runlens.sources import export, tables
from runlens.streaming.stream import export_line_stream, lines_of_batch

LOG = "file_name STRING, testresult_id STRING, records BIGINT, staged_before BOOLEAN"


@dataclass
class FileImports:
    """Where a stream of imports reads, writes and keeps its progress; the same values resume it."""
    landing: str
    staging: str
    checkpoint: str
    log: str
    quarantine: str
    started: int

    @classmethod
    def create(cls, spark: SparkSession, landing: str, staging_path: str) -> "FileImports":
        """A new stream of imports, its checkpoint, log and rejected lines under the work folder."""
        root = new_work_path(spark, "file-imports")
        return cls(landing, staging_path, f"{root}/checkpoint", f"{root}/log", f"{root}/rejected-lines", time.time_ns() // 1000)


def held_results(records: DataFrame, staged: DataFrame) -> DataFrame:
    """Per file and result id: its records, and ``staged_before`` where ``staged`` has the id.

    The staged ids grow with the backlog and are needed in every micro-batch, so they are hashed in the tasks, never broadcast.
    """
    before = staged.select("testresult_id").distinct().withColumn("staged_before", F.lit(True))
    return (records.groupBy("file_name", "testresult_id").agg(F.count("*").alias("records"))
            .join(before.hint("shuffle_hash"), "testresult_id", "left"))


def import_batch(spark: SparkSession, t: FileImports, batch: DataFrame, batch_id: int) -> None:
    """Import one micro-batch; safe to repeat."""
    lines, own = lines_of_batch(batch, t.landing), f"import-{t.started}-"
    parsed_path = new_work_path(spark, f"import-batch-{batch_id}")
    export.import_lines(lines).write.options(**SMALL_ROW_GROUPS).mode("errorifexists").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    (parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
     .write.mode("overwrite").parquet(f"{t.quarantine}/batch={batch_id}"))
    records = parsed.where(F.col("reason").isNull())
    others = [f for f in tables.snapshot_files(spark, t.staging) if not f.rsplit("/", 1)[-1].startswith(own)]
    held = held_results(records, tables.read_testresults(spark, *others))
    files = lines.select("file_name").distinct().withColumn("records", F.lit(0).cast("bigint"))  # files without a usable record count too
    (files.unionByName(held, allowMissingColumns=True).select(*[c.split()[0] for c in LOG.split(", ")])
     .write.mode("overwrite").parquet(f"{t.log}/batch={batch_id}"))
    tables.append_to_staging(records.select(
        "testresult_id", "testcase_id", "datetime_run", "har", "is_analyzed", F.lit(t.started).alias("import_batch"),
        F.col("file_name").alias("import_file"), F.col("line_no").alias("import_line")), t.staging, f"{own}{batch_id:09d}")
    remove_work_path(spark, parsed_path)


def import_landed_files(spark: SparkSession, t: FileImports, max_files_per_trigger: int | None = None) -> DataFrame:
    """Import every file landed so far, then clear those files; returns the log.

    Files are deleted only from a landing folder that this process made. In any other they stay, and the checkpoint
    keeps them from being imported again.
    """
    query = (export_line_stream(spark, t.landing, max_files_per_trigger).writeStream
             .foreachBatch(lambda df, batch_id: import_batch(spark, t, df, batch_id))
             .option("checkpointLocation", t.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    log = import_log(spark, t)
    remove_landed_files(spark, t.landing, [r["file_name"] for r in log.select("file_name").collect()])
    return log


def import_log(spark: SparkSession, t: FileImports) -> DataFrame:
    """Per imported file: its usable records, and how many results it added to staging or replaced there.

    A file adds a result that staging did not hold before the stream and no earlier file (in name order) has.
    """
    held = spark.read.schema(LOG).parquet(t.log)
    first = held.groupBy("testresult_id").agg(F.min("file_name").alias("first_file"))
    added = F.col("staged_before").isNull() & (F.col("first_file") == F.col("file_name"))
    known = F.col("testresult_id").isNotNull()
    return held.join(first, "testresult_id", "left").groupBy("file_name").agg(
        F.sum("records").alias("records"), F.count_if(known & added).alias("added"), F.count_if(known & ~added).alias("replaced"))
