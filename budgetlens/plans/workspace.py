"""Shared folders of a run: checkpoints and job outputs.

On a cluster both must live on storage every executor reaches (HDFS, an
object store, a shared mount).  The session settings decide:

* ``spark.checkpoint.dir`` -- where lineage is cut with ``checkpoint()``;
* ``spark.budgetlens.output.dir`` -- where the registered jobs write, by
  default a ``budgetlens-output`` folder beside the checkpoints.

Only a local session without these settings gets a fresh private folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_SETTING = "spark.budgetlens.output.dir"


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts]) if "://" in base else os.path.join(base, *parts)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    setting = spark.conf.get("spark.checkpoint.dir", None)
    if not setting:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        setting = tempfile.mkdtemp(prefix="budgetlens-checkpoints-")
    sc.setCheckpointDir(setting)
    return sc.getCheckpointDir() or setting


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs (see module docstring)."""
    setting = spark.conf.get(OUTPUT_SETTING, None)
    if setting:
        return setting
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return _join(base, "budgetlens-output")
    if not _is_local(spark):
        raise RuntimeError(f"set {OUTPUT_SETTING} or spark.checkpoint.dir to a shared folder")
    spark.conf.set(OUTPUT_SETTING, tempfile.mkdtemp(prefix="budgetlens-output-"))
    return spark.conf.get(OUTPUT_SETTING)


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder where every run of ``job`` over the tables of ``source`` keeps its results."""
    return _join(output_root(spark), job, hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16])


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under :func:`output_root`."""
    return _join(output_root(spark), job, uuid.uuid4().hex)
