"""Spark session and checkpoint-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "fleet_signals") -> SparkSession:
    """Session with the settings the jobs expect: UTC, AQE on, UI off."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, also made the context's checkpoint folder.

    It is the session's ``spark.checkpoint.dir`` or else the folder already set on the context.
    Only a local session that names neither gets a scratch folder of its own; on a cluster a
    machine-local folder would be invisible to the other machines, so that raises.
    """
    context = spark.sparkContext._jsc.sc()
    chosen = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir().isDefined():
        if not chosen:
            if not context.isLocal():
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            chosen = tempfile.mkdtemp(prefix="fleet-checkpoints-")
        spark.sparkContext.setCheckpointDir(chosen)
    return (chosen or context.getCheckpointDir().get()).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under the checkpoint folder for a job's written tables. Spark creates the
    folder on the first write, on whatever file system the checkpoint folder lies."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


#: Whether Spark removes a query's shuffle files as soon as the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """The shuffle files behind tables written in this block go once they are written, so a job of
    many steps holds those of one step at a time."""
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the checkpoint folder and read back: cuts the lineage, and
    later stages survive the loss of executors. The shuffle files behind it are freed."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    with freed_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_status(spark: SparkSession, path: str):
    """Hadoop's status of a path on any file system, or None if there is nothing."""
    jvm = spark._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(place) if files.exists(place) else None


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, by adding a zip of it to the session (as
    ``--py-files`` would). Done once per application."""
    import shutil

    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    base = tempfile.mkdtemp(prefix="fleet-pyfiles-")
    archive = shutil.make_archive(os.path.join(base, "fleet_signals"), "zip",
                                  root_dir=os.path.dirname(pkg), base_dir=os.path.basename(pkg))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)
