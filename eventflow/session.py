"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpointed intermediate records are removed once no plan refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Per-word state of the streaming word count grows with the vocabulary.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "eventflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the application.

    Column functions that run in Python workers (the lenient reader, word
    folding, per-word state) are imported there by name. A zip of the package
    is handed to ``addPyFile`` once per application, so executors need no
    installation of their own. The zip is written on the Spark driver, which
    serves it to the executors.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="eventflow-package-")
    archive = shutil.make_archive(os.path.join(staging, "eventflow"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh folder of its own, because a machine-local folder
    is not visible to other executors on a cluster.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="eventflow-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder and continue from there.

    Used where a plan consumes the same decoded records more than once: the
    work upstream (decoding, batch assignment) then runs once instead of once
    per consumer, and the lineage is cut, so a lost executor costs a re-read,
    not a recomputation. Spark removes the files once no plan refers to them.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/eventflow/{purpose}-{uuid.uuid4().hex}"


def write_files(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet and remove its shuffle files as soon as that is done.

    Otherwise Spark keeps them until its driver collects garbage, which a driver
    with much memory seldom does, so a job of many steps fills the disks with
    the shuffles of all of them. Nothing reads them again: later steps read ``path``.
    """
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, None)
    conf.set(key, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            conf.unset(key)
        else:
            conf.set(key, before)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared root and continue from the files.

    Where results are joined round after round, this is better than
    :func:`materialize`: a checkpoint keeps the estimated size of its plan, and
    estimates multiply with every join, while files show their true size.
    """
    path = new_work_dir(df.sparkSession, "stored")
    write_files(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` as :func:`store` gives it, for the time of a ``with`` block; its files are removed afterwards.

    What is derived from it must be stored before the block ends.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "passing")
    write_files(df, path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` ran to its end."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)
