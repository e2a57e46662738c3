"""Session settings and the shared work folder.

Jobs that write stages, quarantine tables or store versions put them under a work folder. On a
cluster that folder is the shared location named by ``spark.checkpoint.dir`` (or an explicit
``venuekit.work.dir``); only a local session without either setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a venuekit job relies on; applied by ``build_session`` and checked by ``tune``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "venuekit", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are designed for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the session (``spark.checkpoint.dir`` or a folder set on the context); a local
    session without one gets a new private folder, a cluster session without one is an error
    because executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif _is_local(spark):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="venuekit-ckpt-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        current = sc.getCheckpointDir()
    return current.removeprefix("file:")


def work_dir(spark: SparkSession) -> str:
    """Root of the folders the jobs write: ``venuekit.work.dir`` or ``<checkpoint dir>/venuekit``."""
    explicit = spark.conf.get("venuekit.work.dir", None)
    if explicit:
        return explicit
    return os.path.join(checkpoint_dir(spark), "venuekit")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so repeated runs never collide."""
    return os.path.join(work_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``venuekit`` importable in Python workers (once per application).

    Jobs with a Python step (HTML parsing, Unicode normalisation) call this. The archive is built
    in a temporary folder of the driver; ``addPyFile`` hands it to the executors.
    """
    import venuekit

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(venuekit.__file__))
    target = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="venuekit-py-")), "venuekit")
    sc.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(package_dir), "venuekit"))
    _SHIPPED.add(sc.applicationId)


def materialize(df, label: str):
    """Write ``df`` once as Parquet in a fresh folder of the shared work area and read it back.

    Used where one costly intermediate feeds several branches: the lineage is cut like a
    checkpoint, and unlike an RDD checkpoint each branch still reads only the columns it needs.
    """
    spark = df.sparkSession
    path = os.path.join(new_run_dir(spark, label), "data")
    df.write.parquet(path)
    return spark.read.parquet(path)
