"""Locating input tables and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read archive table ``name`` (one Parquet dataset per table) from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and job outputs.

    On a cluster this is ``spark.checkpoint.dir``, which every executor can
    reach; without it the job stops. Only in local mode is a fresh folder made
    and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="nightlog-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the working root for one run of a job, so
    that reruns never see (or delete) each other's files."""
    return f"{work_root(spark)}/nightlog/{name}-{uuid.uuid4().hex[:12]}"
