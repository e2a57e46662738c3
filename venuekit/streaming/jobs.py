"""Streaming jobs over a folder of stored tables: each runs to the end of the available input.

The stored table is read as a file stream (new files in the folder become new batches), and the
job stops when everything available is processed. Called again with the same ``root``, it resumes from its
checkpoint there; without one, it starts over in a folder of its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..plans import jobs
from ..session import new_run_dir
from ..sources import store, tables
from .batches import table_stream
from .pipelines import count_weekly_cards, enrich_stream, extract_guides, ingest_listings, upsert_stream

# Seconds between city repairs while listings stream in.
REPAIR_INTERVAL = 300.0


def stream_ingest_listings_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "stream_ingest_listings")
    return ingest_listings(spark, table_stream(spark, folder, "listing_rows"), root).ingested(spark)


def stream_city_repair_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "stream_city_repair")
    job = ingest_listings(spark, table_stream(spark, folder, "listing_rows"), root, repair_every=REPAIR_INTERVAL)
    return job.repaired_rows(spark)


def stream_extract_guides_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "stream_extract_guides")
    source = table_stream(spark, folder, "guide_pages")
    return extract_guides(spark, source, tables.listing_rows(spark, folder), root)


def stream_upsert_store_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The store starts as the stored venue table."""
    root = root or new_run_dir(spark, "stream_upsert_store")
    store_root = os.path.join(root, "store")
    if not store.exists(spark, store_root):
        store.seed_store(spark, store_root, tables.venue_store(spark, folder))
    return upsert_stream(spark, table_stream(spark, folder, "enriched_rows"), store_root, root)


def stream_place_enrichment_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "stream_place_enrichment")
    cleaned = jobs.clean_listings_frame(spark, folder)
    return enrich_stream(spark, cleaned, table_stream(spark, folder, "place_pages"), root)


def stream_weekly_cards_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "stream_weekly_cards")
    return count_weekly_cards(spark, table_stream(spark, folder, "listing_rows"), root)
