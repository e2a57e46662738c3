"""Readers for the stored input tables (one Parquet dataset per table in a folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_rows")


def enriched_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "enriched_rows")


def venue_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "venue_store")


def guide_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "guide_pages")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_pages")


def place_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Place fetches as stored; rows equal in page_id are copies of one fetch.

    Jobs parse first and collapse copies afterwards on the small parsed columns, so the
    HTML itself is never shuffled.
    """
    return read_table(spark, folder, "place_pages")


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per page_id of a table whose equal-page_id rows are copies.

    The aggregation is partial per task, so a row copied many times never concentrates in one task.
    """
    cols = [c for c in pages.columns if c != "page_id"]
    return pages.groupBy("page_id").agg(*[F.first(c).alias(c) for c in cols])
