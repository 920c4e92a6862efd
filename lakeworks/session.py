"""Session helpers: building a session and finding a shared folder for job output.

Jobs that must materialise data (partitioned tables, keyed tables, checkpoints,
stream state) write below the folder named by ``spark.checkpoint.dir``.  On a
cluster that folder is shared storage that every executor can reach, so
checkpoints and written tables survive the loss of an executor.  Only a local
session with no such setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "lakeworks",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and UTC session time."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job output.

    Reads the session's checkpoint folder.  When it is unset and the session is
    local, a private temporary folder is created and installed as the checkpoint
    folder; a cluster session without the setting is refused, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeworks-"))
    return sc.getCheckpointDir()


_MADE: set[str] = set()


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the shared root.

    The folder is remembered as made by this process, so writers may replace
    its contents (see :func:`replace_mode`).
    """
    root = shared_root(spark).rstrip("/")
    path = f"{root}/lakeworks/{job}-{uuid.uuid4().hex[:12]}"
    _MADE.add(path)
    return path


def made_here(path: str) -> bool:
    """Whether ``path`` lies in a folder created by :func:`job_dir` in this process."""
    path = path.rstrip("/")
    return any(path == made or path.startswith(made + "/") for made in _MADE)


def replace_mode(path: str) -> str:
    """Save mode for a write that replaces ``path``.

    Only folders this process created may be overwritten; any other path is
    written with ``errorifexists``, so existing data that the library did not
    make is never removed.
    """
    return "overwrite" if made_here(path) else "errorifexists"


