"""Spark session settings used by the jobs and their tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: zone-less hourly time axes are interpreted in UTC,
# adaptive execution re-plans joins and coalesces small shuffles at run time.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Folders that this process has named for its own use.
_OWN_FOLDERS: set[str] = set()


def build_session(master: str | None = None, app_name: str = "districtflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and persistent state.

    Uses ``spark.checkpoint.dir`` from the session. Only a local-mode session
    without that setting gets a fresh private folder of its own; a cluster
    session without it is an error, because machine-local folders do not
    survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="districtflow-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_subfolder(root: str, prefix: str) -> str:
    """A new, unused sub-path of ``root`` for one run's state or output."""
    path = f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    _OWN_FOLDERS.add(path)
    return path


def remove_subfolder(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``fresh_subfolder`` named in this run; any other path is an error."""
    if path not in _OWN_FOLDERS:
        raise ValueError(f"{path} was not made by this run")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _OWN_FOLDERS.discard(path)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used for intermediate results that several later steps read (such as demand
    base shapes): they are computed once, the lineage is cut, and a lost
    executor does not force the upstream job to run again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_columns(df):
    """Like ``materialize``, but written as compressed columns.

    For long hourly tables, whose repeated names take most of a checkpoint's room. How rows are dealt to tasks is lost.
    """
    path = fresh_subfolder(checkpoint_root(df.sparkSession), "hours")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
