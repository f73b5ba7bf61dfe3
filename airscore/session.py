"""Spark session settings and the shared working folder."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every airscore job relies on: adaptive execution with skew-join
# splitting and runtime broadcast of measured-small sides, UTC wall clock,
# Arrow transfer for the Python stages, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "airscore",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, written tables and model bundles.

    It is chosen once per Spark context: the folder that the session names in
    ``spark.checkpoint.dir``, else the one given to ``setCheckpointDir``. When
    neither is set and Spark runs in local mode, a fresh folder is taken under
    the system temporary folder; on a cluster this is an error, because the
    executors would not see a machine-local folder.
    """
    sc = spark.sparkContext
    chosen = getattr(sc, "_airscore_shared_dir", None)
    if chosen:
        return chosen
    path = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    in_use = sc._jsc.sc().getCheckpointDir()
    if not path and in_use.isDefined():
        # Spark adds a folder of its own below the one it was given.
        path = in_use.get().rstrip("/").rpartition("/")[0]
    if not path:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="airscore-")
    if not in_use.isDefined():
        sc.setCheckpointDir(path)
    sc._airscore_shared_dir = path.rstrip("/")
    return sc._airscore_shared_dir


WORKSPACE_CONF = "spark.airscore.workspace"


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder's ``airscore`` area.

    The optional setting ``spark.airscore.workspace`` names a sub-area, so
    separate runs (for example trials) can keep their stores, checkpoints and
    bundles apart.
    """
    space = spark.conf.get(WORKSPACE_CONF, None)
    area = ["airscore", space] if space else ["airscore"]
    return "/".join([shared_dir(spark), *area, *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the shared folder for one run's scratch output."""
    return work_path(spark, "runs", uuid.uuid4().hex, *parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system API."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per Spark context.

    The package is zipped and handed to ``addPyFile``, which serves the
    archive from the driver to every executor.
    """
    sc = spark.sparkContext
    if getattr(sc, "_airscore_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = work_path(spark, "pyfiles", f"airscore-{uuid.uuid4().hex}.zip")
    if target.startswith("file:"):
        target = target[len("file:"):]
    if not target.startswith("/"):
        target = os.path.join(tempfile.mkdtemp(prefix="airscore-pyfiles-"), os.path.basename(target))
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "wb") as fh:
        fh.write(buf.getvalue())
    sc.addPyFile(target)
    sc._airscore_shipped = True
