"""Session settings and the shared work folder.

Jobs that write intermediate tables (upserts, staging versions, stream
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared storage on a cluster, so a
lost executor never takes a written table with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every runlens job relies on: UTC rendering of instants, AQE for
# runtime re-planning and skew splitting, and strict (ANSI) arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Options for writing Parquet files with HARs. Spark reads thousands of rows of a row group at once, and HARs compress so well
# that one of the usual size holds gigabytes of text.
SMALL_ROW_GROUPS = {"parquet.block.row.count.limit": "200"}


def build_session(master: str | None = None, app_name: str = "runlens",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings in RECOMMENDED_CONF."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``). Only a local
    session without one gets a fresh folder of its own, as in tests.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="runlens-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: runlens writes its tables and "
        "stream checkpoints under that shared folder")


# Work folders this process named; only these may be removed again.
_MADE: set[str] = set()


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder name under the shared folder."""
    path = f"{shared_dir(spark)}/runlens/{name}-{uuid.uuid4().hex[:12]}"
    _MADE.add(path)
    return path


def remove_work_path(spark: SparkSession, path: str) -> None:
    """Delete an intermediate folder named by ``new_work_path`` in this process.

    Any other path is left alone: inputs, tables passed in and folders from
    earlier runs are never removed.
    """
    if path not in _MADE:
        return
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
    _MADE.discard(path)


def remove_in_work_path(spark: SparkSession, folder: str, name: str) -> None:
    """Delete the folder ``name`` inside one named by ``new_work_path`` in this process; do nothing in any other folder."""
    if folder in _MADE:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def remove_landed_files(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Delete files of a landing folder named by ``new_work_path`` in this process; do nothing in any other folder."""
    if folder not in _MADE:
        return
    jvm = spark.sparkContext._jvm
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, False)
