"""Session helpers: building a session, the shared work folder and shipping the package to executors."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "rakecast") -> SparkSession:
    """A session configured the way the jobs expect (AQE on, UTC, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    return builder.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """The shared folder for intermediate and job-owned tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``. When the
    setting is absent and the session runs in local mode, a private folder is
    created and registered as the checkpoint folder; on a cluster the setting is
    required, because a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="rakecast-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the workspace for one run of a job."""
    return f"{workspace(spark)}/{name}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark`` (once per session).

    Equivalent to ``--py-files``: the package is zipped on the driver and added
    to the session, which distributes it to every executor.
    """
    import zipfile

    flag = "spark.rakecast.shipped"
    if spark.conf.get(flag, "false") == "true":
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="rakecast-pkg-"), "rakecast.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, names in os.walk(root):
            for n in names:
                if n.endswith(".py"):
                    full = os.path.join(folder, n)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(flag, "true")
