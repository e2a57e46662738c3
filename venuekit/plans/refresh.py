"""The refresh as a repeated job: every run goes on from the stages and the store that the last one left.

A run appends new cards to the raw stage, cleans it whole, enriches only the listings that no earlier run enriched and
loads only enriched lines that were not loaded yet. A run that was stopped halfway is finished by the next one.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.extract import parse_guide_pages
from ..schemas import CLEANED_COLUMNS, PLACE_FIELD_TYPES, RAW_FIELDS, STAGE_COLUMNS
from ..sources import stage, store
from .cleaning import clean_listings
from .load import load_listings
from .pipeline import first_cards, resume_enrichment, to_stage_text

RESULT_COLUMNS = [
    "restaurant_name", "address", "cleaned_address", "city", "state", "zip", "google_maps_link", "star_rating",
    "number_of_reviews", "restaurant_category", "price_range", "latitude", "longitude",
]


@dataclass(frozen=True)
class VenueStages:
    """The raw, cleaned and enriched stages and the store under one folder."""

    root: str

    @property
    def raw(self) -> str:
        return os.path.join(self.root, "raw")

    @property
    def cleaned(self) -> str:
        return os.path.join(self.root, "cleaned")

    @property
    def enriched(self) -> str:
        return os.path.join(self.root, "enriched")

    @property
    def store(self) -> str:
        return os.path.join(self.root, "store")


def start(spark: SparkSession, stages: VenueStages, listings: DataFrame, enriched: DataFrame, venues: DataFrame) -> None:
    """Fill the stages that don't exist yet. Lines enriched before the first run belong to no run."""
    if stage.current_version(spark, stages.raw) is None:
        stage.write_version(listings.select(*RAW_FIELDS, "row_no"), stages.raw)
    if stage.current_version(spark, stages.enriched) is None:
        stage.write_version(enriched.select("line_no", *STAGE_COLUMNS, F.lit(None).cast("int").alias("run")), stages.enriched)
    if not store.exists(spark, stages.store):
        store.seed_store(spark, stages.store, venues)


def _numbered_after(rows: DataFrame, order: list[str], earlier: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``column`` going on from its largest value in ``earlier``, in the given order."""
    largest = earlier.agg(F.coalesce(F.max(column), F.lit(0))).first()[0]
    return store.number_keys(rows.orderBy(*order)).withColumn(column, F.col("number") + largest)


def run(spark: SparkSession, stages: VenueStages, guide_pages: DataFrame, place_pages: DataFrame) -> None:
    """Refresh the stages and the store from the pages fetched so far."""
    raw = stage.read_current(spark, stages.raw)
    cards = first_cards(parse_guide_pages(guide_pages), raw)
    new = _numbered_after(cards, ["fetched_at", "page_id", "card_pos"], raw, "row_no")
    stage.append(new.select(*RAW_FIELDS, "row_no"), stages.raw)

    stage.write_version(clean_listings(stage.read_current(spark, stages.raw)).select(*CLEANED_COLUMNS), stages.cleaned)
    cleaned = stage.read_current(spark, stages.cleaned).filter(F.col("restaurant_name").isNotNull())

    enriched = stage.read_current(spark, stages.enriched)
    added = _numbered_after(resume_enrichment(cleaned, place_pages, [enriched]), ["row_no"], enriched, "line_no")
    number = enriched.agg(F.coalesce(F.max("run"), F.lit(0)) + 1).first()[0]
    lines = to_stage_text(added, line_no="line_no").withColumn("run", F.lit(number).cast("int"))
    stage.append(lines, stages.enriched)

    # The store's tag is the last line loaded into it.
    loaded = stage.current_tag(spark, stages.store)
    lines = stage.read_current(spark, stages.enriched)
    waiting = lines if loaded is None else lines.filter(F.col("line_no") > int(loaded))
    last = waiting.agg(F.max("line_no")).first()[0]
    if last is not None:
        load_listings(spark, waiting, stages.store, tag=str(last))


def refreshed(spark: SparkSession, stages: VenueStages) -> DataFrame:
    """Every listing that a run enriched, with the number of the run and typed place fields."""
    lines = stage.read_current(spark, stages.enriched).filter(F.col("run").isNotNull())
    return lines.select("run", *[F.col(c).cast(PLACE_FIELD_TYPES.get(c, "string")) for c in RESULT_COLUMNS])
