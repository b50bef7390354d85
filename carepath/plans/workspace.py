"""Where jobs write their outputs.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session), one new folder per run, unless the caller passes a path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for this session."""
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base and sc.master.startswith("local"):
        # A single-machine session (tests, a laptop): a fresh local folder is shared
        # by every task, so it can serve as the checkpoint folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="carepath-"))
        base = sc.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "or pass an output path"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """``out_dir`` if given, else a new folder for this run of ``job`` in the shared folder."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_dir(spark)}/carepath/{job}/{uuid.uuid4().hex}"
