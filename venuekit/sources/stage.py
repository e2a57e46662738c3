"""Versioned Parquet stages: every write is a new version folder plus an atomic pointer switch.

A stage folder holds ``versions/<name>/`` (Parquet) and a ``_CURRENT`` file naming the version
readers should use. Overwriting a stage writes a complete new version first and only then moves
the pointer, so a failed overwrite leaves the earlier content whole and readers never see a
half-written stage.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import materialize
from . import fs

LOG = logging.getLogger(__name__)
POINTER = "_CURRENT"


def new_version_name() -> str:
    """A sortable, unique version name from the UTC time: ``20260101T000000.000000Z-<id>``."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S.%fZ") + "-" + uuid.uuid4().hex[:8]


def version_path(stage: str, version: str) -> str:
    return os.path.join(stage, "versions", version)


def _pointer(spark: SparkSession, stage: str) -> list[str]:
    text = fs.read_text(spark, os.path.join(stage, POINTER))
    return [] if text is None else text.split("\t")


def current_version(spark: SparkSession, stage: str) -> str | None:
    """The version readers should use, or None for a stage never written."""
    parts = _pointer(spark, stage)
    return parts[0] if parts else None


def current_tag(spark: SparkSession, stage: str) -> str | None:
    """The tag published with the current version (e.g. the last applied batch), if any."""
    parts = _pointer(spark, stage)
    return parts[1] if len(parts) > 1 else None


def switch(spark: SparkSession, stage: str, version: str, tag: str | None = None) -> None:
    """Atomically make ``version`` current, optionally with a tag."""
    fs.write_text_atomic(spark, os.path.join(stage, POINTER), version if tag is None else f"{version}\t{tag}")


def list_versions(spark: SparkSession, stage: str) -> list[str]:
    return fs.list_dirs(spark, os.path.join(stage, "versions"))


def write_version(df: DataFrame, stage: str, partition_by=None, tag: str | None = None) -> str:
    """Write ``df`` as a new version of ``stage`` and make it current; returns the version name."""
    spark = df.sparkSession
    version = new_version_name()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(stage, version))
    switch(spark, stage, version, tag)
    return version


def append(df: DataFrame, stage: str) -> DataFrame:
    """Add rows to the current version of ``stage``, creating it if absent; returns the added rows.

    The rows are settled before the stage changes, so they may be computed from the stage itself.
    """
    spark = df.sparkSession
    rows = materialize(df, "appended")
    version = current_version(spark, stage)
    if version is None:
        write_version(rows, stage)
    else:
        rows.write.mode("append").parquet(version_path(stage, version))
    return rows


def report(spark: SparkSession, stage: str, **figures: int) -> None:
    """Log figures of a run and publish them as the one row of ``stage``."""
    LOG.info("%s: %s", os.path.basename(stage), figures)
    write_version(spark.createDataFrame([tuple(figures.values())], ", ".join(f"{name} bigint" for name in figures)), stage)


def read_current(spark: SparkSession, stage: str, schema=None) -> DataFrame | None:
    """The current version of ``stage``, or None when the stage has never been written."""
    version = current_version(spark, stage)
    if version is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version_path(stage, version))


def read_version(spark: SparkSession, stage: str, version: str) -> DataFrame:
    return spark.read.parquet(version_path(stage, version))
