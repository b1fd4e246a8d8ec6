"""Session and shared-folder helpers.

Jobs that cut lineage, keep streaming progress or store tables between runs
need a folder every executor can reach.  That is the folder the cluster names
in ``spark.checkpoint.dir``.  Only a local session, whose executors share the
driver's disk, gets a folder under its warehouse when the setting is absent.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "hazardlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings every job here assumes (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # Streaming state (per report, per station-day) lives in RocksDB, off the JVM heap.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return spark.conf.get("spark.checkpoint.dir", None) or folder


def hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path`` and the path, as the session's Hadoop configuration resolves them."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, whatever the scheme of the path."""
    fs, hpath = hadoop_path(spark, path)
    return fs.exists(hpath)


def run_folder(spark: SparkSession, name: str) -> str:
    """The full address of a new folder under the shared checkpoint root, for one run of one job."""
    fs, hpath = hadoop_path(spark, f"{checkpoint_root(spark).rstrip('/')}/hazardlens/{name}-{uuid.uuid4().hex[:12]}")
    fs.mkdirs(hpath)
    return fs.makeQualified(hpath).toString()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs that run Python on executors need the package there.  A zip of it is
    written on the driver and handed to ``addPyFile``, which sends it to every
    executor, also to those that join later.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="hazardlens-"), "hazardlens"), "zip",
                                  os.path.dirname(package_dir), os.path.basename(package_dir))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
