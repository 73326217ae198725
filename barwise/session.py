"""Session helpers: UTC time, table loading and a shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    """All bar maths assume UTC days and hours; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    ensure_utc(spark)
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names a folder every executor can reach; a job must use it for
    checkpoints and intermediate tables.  ``fallback`` is only used when the
    session names none (local runs and tests); it is then set on the session.
    Without either, a fresh local folder is made in local mode; elsewhere that
    is an error, as executors could not reach it.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    if fallback is None:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        fallback = tempfile.mkdtemp(prefix="barwise-ckpt-")
    try:
        spark.conf.set("spark.checkpoint.dir", fallback)
    except Exception:
        # Some deployments refuse runtime changes of core settings; the
        # folder is then only used by this process.
        pass
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any file system that Spark knows; none if the folder does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []


def scratch_path(spark: SparkSession, label: str, fallback: str | None = None) -> str:
    """A fresh, unique folder below the checkpoint root for one job's outputs."""
    root = checkpoint_root(spark, fallback)
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")
