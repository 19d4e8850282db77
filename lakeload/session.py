"""Session helpers: where the loader may keep its working files."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, archives and checkpoints made by one job.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder), which
    on a cluster names storage that every executor can reach. A local session without
    the setting gets a temporary folder, since driver and tasks share the machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakeload-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; the loader needs a shared folder for its tables"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the work root for one run of one job."""
    return f"{work_root(spark)}/lakeload/{label}-{uuid.uuid4().hex[:12]}"


def unique_suffix() -> str:
    return uuid.uuid4().hex[:10]
