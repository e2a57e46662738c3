"""Keyed tables that are split into buckets by a hash of their key, so that a load writes only what it touches.

Layout under the table's folder:

* ``versions/<version>/_bucket=<n>/`` - the buckets that one version wrote;
* ``manifests/<version>`` - one line of JSON: for each bucket the version whose files hold it, and figures
  of the whole table that loads need (such as the largest id);
* ``_CURRENT`` - the version readers use, replaced by an atomic rename.

A new version writes the touched buckets in full and takes over all others by name. Every version stays readable,
and two versions differ only in buckets that their manifests place differently.
"""

from __future__ import annotations

import json
import os
from collections.abc import Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from . import fs, stage

#: Enough for small tables; choose the number so that a bucket holds some hundred megabytes.
BUCKETS = 16
BUCKET = "_bucket"


@dataclass(frozen=True)
class Manifest:
    """Where the buckets of one version lie: ``homes[n]`` is the version that wrote bucket n, or None if it is empty."""

    keys: list[str]
    homes: list[str | None]
    figures: dict[str, int] = field(default_factory=dict)


def bucket_of(manifest: Manifest) -> Column:
    """The bucket of a row, from its key columns."""
    return F.pmod(F.xxhash64(*manifest.keys), F.lit(len(manifest.homes))).cast("int")


def _manifest_path(root: str, version: str) -> str:
    return os.path.join(root, "manifests", version)


def read_manifest(spark: SparkSession, root: str, version: str | None = None) -> Manifest | None:
    """The manifest of a version (by default the current one), or None if nothing was ever published."""
    version = version or stage.current_version(spark, root)
    return None if version is None else Manifest(**json.loads(fs.read_text(spark, _manifest_path(root, version))))


def read(spark: SparkSession, root: str, schema: StructType | str, manifest: Manifest, only: Collection[int] | None = None) -> DataFrame:
    """The rows of all buckets, or ``only`` of some."""
    chosen = range(len(manifest.homes)) if only is None else sorted(only)
    paths = [os.path.join(stage.version_path(root, manifest.homes[n]), f"{BUCKET}={n}") for n in chosen if manifest.homes[n]]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def touched(manifest: Manifest, rows: DataFrame) -> list[int]:
    """The buckets that the keys of ``rows`` fall into; never more than the table has."""
    return sorted(row[0] for row in rows.select(bucket_of(manifest)).distinct().collect())


def differing(before: Manifest, after: Manifest) -> list[int] | None:
    """Buckets that may hold other rows in one version than in the other; None if the tables are split differently."""
    if len(before.homes) != len(after.homes):
        return None
    return [n for n, pair in enumerate(zip(before.homes, after.homes)) if pair[0] != pair[1]]


def write(rows: DataFrame, root: str, manifest: Manifest, only: Collection[int] | None = None) -> tuple[str, Manifest]:
    """Write all rows of all buckets, or ``only`` of some, as a version that no reader sees yet."""
    spark = rows.sparkSession
    version = stage.new_version_name()
    path = stage.version_path(root, version)
    rows.withColumn(BUCKET, bucket_of(manifest)).repartition(BUCKET).write.partitionBy(BUCKET).parquet(path)
    written = {int(name.split("=")[1]) for name in fs.list_dirs(spark, path) if name.startswith(BUCKET)}
    replaced = range(len(manifest.homes)) if only is None else set(only)
    homes = [(version if n in written else None) if n in replaced else home for n, home in enumerate(manifest.homes)]
    return version, Manifest(manifest.keys, homes, dict(manifest.figures))


def publish(spark: SparkSession, root: str, version: str, manifest: Manifest, tag: str | None = None) -> None:
    """Make a written version the current one."""
    fs.write_text_atomic(spark, _manifest_path(root, version), json.dumps(asdict(manifest)))
    stage.switch(spark, root, version, tag)
