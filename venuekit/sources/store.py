"""The venue store: a versioned Parquet table keyed by (restaurant_name, cleaned_address).

Layout under the store folder:

* the versions, manifests and pointer of a table in buckets (``buckets.py``);
* ``snapshots/<UTC time>/`` - backups taken on request, never touched by loads;
* ``_TABLE`` - the declared key (not NULL and unique), checked before a version is published.

A load reads and writes only the buckets that its keys fall into. It writes them in full as a new version, so a
failed or partial load is never visible and earlier versions stay readable.
"""

from __future__ import annotations

import datetime as _dt
import json
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schemas import STAGE_COLUMNS, STORE_COLUMNS, STORE_KEY, STORE_SCHEMA
from ..session import materialize
from . import buckets, fs, stage

DECLARATION = "_TABLE"


class ConstraintViolation(Exception):
    """A batch would break the store's key constraint; nothing was published."""


def exists(spark: SparkSession, root: str) -> bool:
    return stage.current_version(spark, root) is not None


def create_store(spark: SparkSession, root: str, n_buckets: int = buckets.BUCKETS) -> bool:
    """Create an empty store with its key declaration if absent; returns True if created."""
    if exists(spark, root):
        return False
    seed_store(spark, root, spark.createDataFrame([], STORE_SCHEMA), n_buckets)
    return True


def read_store(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """The store as it is, or as an earlier version left it."""
    manifest = buckets.read_manifest(spark, root, version)
    if manifest is None:
        raise FileNotFoundError(f"no venue store at {root}")
    return buckets.read(spark, root, STORE_SCHEMA, manifest)


def seed_store(spark: SparkSession, root: str, rows: DataFrame, n_buckets: int = buckets.BUCKETS) -> str:
    """Publish ``rows`` (already in store layout) as the whole store, split into ``n_buckets``.

    Seeding a store with its own rows splits it anew, once its buckets have grown too large.
    """
    declaration = json.dumps({"key": STORE_KEY, "not_null": STORE_KEY, "unique": [STORE_KEY]})
    fs.write_text_atomic(spark, os.path.join(root, DECLARATION), declaration)
    return _publish(spark, root, rows, buckets.Manifest(STORE_KEY, [None] * n_buckets, {"largest_id": 0}), check=False)


def key_violations(df: DataFrame) -> DataFrame:
    """Rows breaking the key: NULL key parts, or keys present more than once."""
    null_key = F.col("restaurant_name").isNull() | F.col("cleaned_address").isNull()
    dup = df.filter(~null_key).groupBy(*STORE_KEY).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return df.filter(null_key).select(*STORE_KEY).unionByName(dup.select(*STORE_KEY))


def number_keys(keys: DataFrame) -> DataFrame:
    """Add ``number`` to every row: 1, 2, 3 and so on without gaps.

    Each partition counts its own rows; only one count per partition is summed up in order.
    """
    placed = materialize(keys.withColumn("_place", F.monotonically_increasing_id()), "new-keys")
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    within = F.col("_place") - F.shiftleft("_part", 33)
    return placed.join(offsets, "_part").select(*keys.columns, (F.col("_offset") + within + 1).alias("number"))


def merge(store: DataFrame, batch: DataFrame, largest_id: int, now=None) -> DataFrame:
    """Upsert ``batch`` (34 stage columns, one row per key) into ``store``.

    Matched keys keep id and created_at and take every batch value, NULLs included; updated_at
    becomes ``now``. New keys get the ids that follow ``largest_id``. Unmatched store rows pass
    through unchanged. The join is a full outer equi-join on the key (NULL keys never match).
    """
    now = F.current_timestamp() if now is None else now
    s = store.select(*[F.col(c).alias("s_" + c) for c in STORE_COLUMNS]).withColumn("_in_store", F.lit(True))
    new = number_keys(batch.select(*STORE_KEY).join(store.select(*STORE_KEY), STORE_KEY, "left_anti"))
    b = batch.join(new, STORE_KEY, "left").select(*[F.col(c).alias("b_" + c) for c in STAGE_COLUMNS], "number")
    b = b.withColumn("_in_batch", F.lit(True))
    cond = (F.col("s_restaurant_name") == F.col("b_restaurant_name")) & (F.col("s_cleaned_address") == F.col("b_cleaned_address"))
    joined = s.join(b, cond, "full_outer")
    in_batch = F.col("_in_batch").isNotNull()
    in_store = F.col("_in_store").isNotNull()
    return joined.select(
        F.when(in_store, F.col("s_id")).otherwise(largest_id + F.col("number")).alias("id"),
        F.when(in_store, F.col("s_created_at")).otherwise(now).alias("created_at"),
        F.when(in_batch, now).otherwise(F.col("s_updated_at")).alias("updated_at"),
        *[F.when(in_batch, F.col("b_" + c)).otherwise(F.col("s_" + c)).alias(c) for c in STAGE_COLUMNS],
    )


def _publish(
    spark: SparkSession, root: str, rows: DataFrame, manifest: buckets.Manifest, check: bool = True, tag: str | None = None,
    only: list[int] | None = None,
) -> str:
    version, after = buckets.write(rows.select(*STORE_COLUMNS), root, manifest, only)
    written = spark.read.schema(STORE_SCHEMA).parquet(stage.version_path(root, version))
    if check and key_violations(written).limit(1).count() > 0:
        raise ConstraintViolation(f"version {version} breaks the store key; not published")
    largest = written.agg(F.max("id")).first()[0] or 0
    after.figures["largest_id"] = max(largest, manifest.figures["largest_id"])
    buckets.publish(spark, root, version, after, tag)
    return version


def publish(spark: SparkSession, root: str, new_store: DataFrame, tag: str | None = None) -> str:
    """Write ``new_store`` as the next version and switch to it, after checking the key."""
    return _publish(spark, root, new_store, buckets.read_manifest(spark, root), tag=tag)


def load(spark: SparkSession, root: str, batch: DataFrame, tag: str | None = None) -> str:
    """Merge ``batch`` into the store as a new version, which it returns.

    Only the buckets that the batch's keys fall into are read, checked and written. A key always falls into
    the same bucket, so no key can be repeated across buckets.
    """
    manifest = buckets.read_manifest(spark, root)
    only = buckets.touched(manifest, batch)
    merged = merge(buckets.read(spark, root, STORE_SCHEMA, manifest, only), batch, manifest.figures["largest_id"])
    return _publish(spark, root, merged, manifest, tag=tag, only=only)


def upsert(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the store at ``root``, created if absent; returns the new store."""
    create_store(spark, root)
    load(spark, root, materialize(batch, "load"))
    return read_store(spark, root)


def changes(spark: SparkSession, root: str, before: str, after: str) -> DataFrame:
    """(restaurant_name, cleaned_address, change, changed_columns) between two versions of the store.

    ``change`` is 'inserted', with no changed columns, or 'updated', with the names of the data columns whose value differs, in
    the store's order. NULL equals NULL. Keys whose 34 data columns are equal in both have no row. Only
    buckets that were written in between are read.
    """
    old, new = (buckets.read_manifest(spark, root, version) for version in (before, after))
    only = buckets.differing(old, new)
    earlier = buckets.read(spark, root, STORE_SCHEMA, old, only).select(*STORE_KEY, F.struct(*STAGE_COLUMNS).alias("_before"))
    later = buckets.read(spark, root, STORE_SCHEMA, new, only).select(*STORE_KEY, F.struct(*STAGE_COLUMNS).alias("_after"))
    differs = [F.when(~F.col(f"_before.{c}").eqNullSafe(F.col(f"_after.{c}")), F.lit(c)) for c in STAGE_COLUMNS]
    known = F.col("_before").isNotNull()
    compared = later.join(earlier, STORE_KEY, "left").select(
        *STORE_KEY,
        F.when(known, "updated").otherwise("inserted").alias("change"),
        F.when(known, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
    return compared.filter((F.col("change") == "inserted") | (F.size("changed_columns") > 0))


def snapshot(spark: SparkSession, root: str) -> str:
    """Copy the current store to ``snapshots/<UTC time>``; returns the snapshot version."""
    now = _dt.datetime.now(_dt.timezone.utc)
    version = now.strftime("%Y%m%dT%H%M%S.%fZ")
    read_store(spark, root).write.mode("errorifexists").parquet(os.path.join(root, "snapshots", version))
    return version


def list_snapshots(spark: SparkSession, root: str) -> list[str]:
    return fs.list_dirs(spark, os.path.join(root, "snapshots"))


def read_snapshot(spark: SparkSession, root: str, version: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "snapshots", version)).select(*STORE_COLUMNS)
