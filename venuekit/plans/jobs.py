"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads whole tables, runs its operators and returns the result as a lazy DataFrame.
Jobs whose purpose includes writing (a stage, a quarantine table, a store version) write under
the session's work folder and return what they wrote, read back. Where such a job takes the place of
its stage or store, runs that name the same place continue each other's work. Reported counts are a
stage of one row beside it.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import address as addr
from ..functions.text import clean_text
from ..operators import cleaning, dedup, enrich, extract, identity, nearby, reconcile, reports, sightings, typed, venues
from ..schemas import CLEANED_COLUMNS, SECTION_COLUMNS, STAGE_COLUMNS
from ..session import materialize, new_run_dir
from ..sources import csv_stage, stage, store, tables
from . import cleaning as clean_plan
from . import load, pipeline, refresh

MID_2025 = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


# ---- address standardisation -------------------------------------------------------------

def parse_address_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = tables.listing_rows(spark, folder).select("row_no", "address")
    return addr.parse_address(rows).select("row_no", "cleaned_address", "city", "state", "zip")


def abbreviate_states_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = tables.listing_rows(spark, folder)
    return rows.select("row_no", addr.abbreviate_states(F.col("address")).alias("address_abbr"))


def _staged_address(spark: SparkSession, folder: str) -> DataFrame:
    rows = tables.listing_rows(spark, folder).select("row_no", "address")
    return addr.parse_address(rows, keep=True)


def address_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = tables.listing_rows(spark, folder).select("row_no", addr.abbreviate_states(F.col("address")).alias("a"))
    return rows.select("row_no", addr.address_tokens(F.col("a")).alias("tokens"))


def address_state_zip_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = tables.listing_rows(spark, folder).select("row_no", addr.abbreviate_states(F.col("address")).alias("a"))
    tok = rows.select("row_no", addr.address_tokens(F.col("a")).alias("tokens"))
    return addr.with_state_zip(tok).select("row_no", "state", "zip", "dc_city", "rest")


def address_city_street_job(spark: SparkSession, folder: str) -> DataFrame:
    return _staged_address(spark, folder).select("row_no", "street", "city")


def normalize_street_job(spark: SparkSession, folder: str) -> DataFrame:
    return _staged_address(spark, folder).select("row_no", "cleaned_address")


def clean_text_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = tables.listing_rows(spark, folder)
    return rows.select("row_no", clean_text(F.col("restaurant_name")).alias("clean_name"))


def lookup_url_job(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.with_lookup_url(clean_listings_frame(spark, folder)).select("row_no", "lookup_url")


# ---- cleaning ------------------------------------------------------------------------------

def clean_listings_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned listing stage computed from listing_rows, materialised once in the checkpoint folder.

    Reports read the cleaned stage in several branches (estimates and exact recounts, stage
    figures); reading one materialised copy keeps them from recomputing the cleaning plan.
    """
    cleaned = clean_plan.clean_listings(tables.listing_rows(spark, folder)).select(*CLEANED_COLUMNS)
    return materialize(cleaned, "cleaned_listings")


def clean_listings_job(spark: SparkSession, folder: str, cleaned_stage: str | None = None) -> DataFrame:
    """Run the cleaning job and overwrite the cleaned listing stage; returns the stage."""
    target = cleaned_stage or os.path.join(new_run_dir(spark, "clean_listings"), "cleaned")
    cleaned = clean_plan.clean_listings(tables.listing_rows(spark, folder)).select(*CLEANED_COLUMNS)
    stage.write_version(cleaned, target)
    return stage.read_current(spark, target)


def _cleaned_input(spark: SparkSession, folder: str) -> DataFrame:
    """Listings with a zip and filled cities; all other columns as stored."""
    return clean_plan.cleaned_input(tables.listing_rows(spark, folder), scrub=False)


def fill_missing_city_job(spark: SparkSession, folder: str) -> DataFrame:
    return _cleaned_input(spark, folder)


def dedup_name_address_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_name_address(_cleaned_input(spark, folder))


def dedup_name_city_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.surviving_rows(_cleaned_input(spark, folder), dedup.PASSES[:2])


def dedup_name_zip_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.surviving_rows(_cleaned_input(spark, folder), dedup.PASSES)


def dedup_cascade_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_cascade(_cleaned_input(spark, folder))


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses as stored with their parsed parts."""
    return clean_plan.parsed_stage(tables.listing_rows(spark, folder).select("row_no", "address"), scrub=False)


def require_zip_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.require_zip(_parsed(spark, folder)).select("row_no", "cleaned_address", "city", "state", "zip")


def require_location_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.require_location(_parsed(spark, folder)).select("row_no", "city", "zip")


def ambiguous_zip_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.ambiguous_zip_groups(_cleaned_input(spark, folder))


def cleaning_step_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_plan.cleaning_step_counts(tables.listing_rows(spark, folder))


def address_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine listings whose address does not standardise; returns the quarantine table."""
    rejects = reports.address_rejects(_parsed(spark, folder))
    target = os.path.join(new_run_dir(spark, "address_rejects"), "quarantine")
    stage.write_version(rejects, target)
    return stage.read_current(spark, target)


def cleaning_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cleaning_stats(clean_listings_frame(spark, folder))


def venues_by_location_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.venues_by_location(clean_listings_frame(spark, folder))


def chain_footprint_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.chain_footprint(clean_listings_frame(spark, folder))


def top_chains_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_chains(reports.chain_footprint(clean_listings_frame(spark, folder)))


def approx_distinct_venues_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_venues_by_state(clean_listings_frame(spark, folder))


def name_variant_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.name_variant_groups(clean_listings_frame(spark, folder))


def fill_defaults_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = tables.listing_rows(spark, folder)
    cols = ["restaurant_name", "restaurant_description", "address", "phone", "website", "google_maps_link", "venue_id"]
    return cleaning.fill_defaults(rows.select("row_no", *cols))


def new_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = tables.listing_rows(spark, folder).select(
        "restaurant_name", "address", "restaurant_description", "phone", "website",
        "google_maps_link", "embedded_links", "venue_id", "row_no",
    )
    return reconcile.new_listings(rows)


# ---- reconciliation against the enriched stage ---------------------------------------------

def missing_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.missing_names(clean_listings_frame(spark, folder), tables.enriched_rows(spark, folder))


def missing_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.missing_listings(clean_listings_frame(spark, folder), tables.enriched_rows(spark, folder))


def find_missing_listings_job(spark: SparkSession, folder: str, missing_stage: str | None = None) -> DataFrame:
    """Overwrite the missing-listings stage with the cleaned rows whose name was never enriched, and count them."""
    missing = reconcile.missing_listings(clean_listings_frame(spark, folder), tables.enriched_rows(spark, folder))
    target = missing_stage or os.path.join(new_run_dir(spark, "find_missing_listings"), "missing")
    stage.write_version(missing, target)
    written = stage.read_current(spark, target)
    stage.report(spark, target + "_report", missing=written.count())
    return written


def pending_enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.pending_enrichment(clean_listings_frame(spark, folder), tables.enriched_rows(spark, folder))


def chain_shadowing_job(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.chain_shadowing(clean_listings_frame(spark, folder), tables.enriched_rows(spark, folder))


def stage_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.stage_reconciliation(
        tables.listing_rows(spark, folder), clean_listings_frame(spark, folder),
        tables.enriched_rows(spark, folder), tables.venue_store(spark, folder),
    )


# ---- enriched stage and store reports ------------------------------------------------------

def stage_quality_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stage_quality_profile(tables.enriched_rows(spark, folder), STAGE_COLUMNS)


def category_rating_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_rating_summary(tables.venue_store(spark, folder))


def approx_rating_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rating_quantiles(tables.venue_store(spark, folder))


def check_store_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.table_profile(tables.venue_store(spark, folder))


# ---- archive and guide pages ---------------------------------------------------------------

def _archive(spark: SparkSession, folder: str) -> DataFrame:
    return extract.parse_archive_pages(tables.archive_pages(spark, folder))


def _cards(spark: SparkSession, folder: str) -> DataFrame:
    return extract.guide_card_rows(extract.parse_guide_pages(tables.guide_pages(spark, folder)))


def archive_frontier_job(spark: SparkSession, folder: str) -> DataFrame:
    return extract.archive_fetch_frontier(_archive(spark, folder))


def archive_links_job(spark: SparkSession, folder: str) -> DataFrame:
    return extract.archive_links(_archive(spark, folder))


def archive_cutoff_job(spark: SparkSession, folder: str) -> DataFrame:
    return extract.archive_cutoff(_archive(spark, folder))


def discover_guide_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the guide URL list for the extraction job; returns the list."""
    urls = extract.discover_guide_urls(_archive(spark, folder))
    target = os.path.join(new_run_dir(spark, "discover_guide_urls"), "guide_urls")
    stage.write_version(urls, target)
    return stage.read_current(spark, target)


def plan_next_fetches_job(spark: SparkSession, folder: str, fetch_list: str | None = None) -> DataFrame:
    """Write the list of pages that the next crawl has to fetch; returns it."""
    target = fetch_list or os.path.join(new_run_dir(spark, "plan_next_fetches"), "fetches")
    archive = materialize(_archive(spark, folder), "archive")
    lookups = enrich.with_lookup_url(clean_listings_frame(spark, folder)).select("lookup_url")
    waiting = extract.next_fetches(archive, tables.guide_pages(spark, folder), tables.place_pages(spark, folder), lookups)
    stage.write_version(waiting, target)
    return stage.read_current(spark, target)


def listing_cards_job(spark: SparkSession, folder: str) -> DataFrame:
    return extract.listing_cards(_cards(spark, folder))


def card_description_job(spark: SparkSession, folder: str) -> DataFrame:
    return extract.card_description(_cards(spark, folder))


def card_links_job(spark: SparkSession, folder: str) -> DataFrame:
    return extract.card_links(_cards(spark, folder))


def card_contacts_job(spark: SparkSession, folder: str) -> DataFrame:
    return extract.card_contacts(_cards(spark, folder))


def require_name_address_job(spark: SparkSession, folder: str) -> DataFrame:
    cards = extract.listing_cards(_cards(spark, folder))
    return cleaning.require_name_address(cards).select("page_id", "card_pos", "restaurant_name", "address")


def guide_card_yield_job(spark: SparkSession, folder: str) -> DataFrame:
    return extract.guide_card_yield(extract.parse_guide_pages(tables.guide_pages(spark, folder)))


def guide_fetch_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    parsed = extract.parse_guide_pages(tables.guide_pages(spark, folder))
    return extract.guide_fetch_coverage(_archive(spark, folder), parsed)


def extract_listings_job(spark: SparkSession, folder: str, raw_stage: str | None = None) -> DataFrame:
    """Append first sightings of cards new to the stored listings and the raw stage; returns the appended rows."""
    target = raw_stage or os.path.join(new_run_dir(spark, "extract_listings"), "raw")
    key = ["restaurant_name", "address"]
    known = tables.listing_rows(spark, folder).select(*key)
    earlier = stage.read_current(spark, target)
    if earlier is not None:
        known = known.union(earlier.select(*key))
    parsed = extract.parse_guide_pages(tables.guide_pages(spark, folder))
    return stage.append(pipeline.extract_listings(parsed, known), target)


# ---- place pages ---------------------------------------------------------------------------

def _places(spark: SparkSession, folder: str, distinct: bool = True) -> DataFrame:
    return extract.parse_place_pages(tables.place_pages(spark, folder), distinct)


def place_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return extract.place_fields(_places(spark, folder)).select(
        "page_id", "star_rating", "number_of_reviews", "restaurant_category", "price_range"
    )


def place_coordinates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates need only the URL, so no page is read or parsed for them."""
    fetches = tables.place_pages(spark, folder).select("page_id", "final_url").distinct()
    return fetches.select("page_id", *extract.place_coordinates())


def place_sections_job(spark: SparkSession, folder: str) -> DataFrame:
    return extract.place_fields(_places(spark, folder)).select("page_id", *SECTION_COLUMNS)


def place_not_offered_job(spark: SparkSession, folder: str) -> DataFrame:
    return extract.place_fields(_places(spark, folder)).select("page_id", "doesnt_offer")


def place_options_job(spark: SparkSession, folder: str) -> DataFrame:
    return extract.place_options(_places(spark, folder))


def first_match_text_job(spark: SparkSession, folder: str) -> DataFrame:
    parsed = _places(spark, folder)
    return parsed.select("page_id", extract.first_match_text(parsed, ["place_title", "main_label"]).alias("place_name"))


def latest_page_fetch_job(spark: SparkSession, folder: str) -> DataFrame:
    guides = extract.latest_fetches(tables.guide_pages(spark, folder)).withColumn("source", F.lit("guide"))
    places = extract.latest_fetches(tables.place_pages(spark, folder)).withColumn("source", F.lit("place"))
    return guides.unionByName(places).select("source", "url", "page_id", "fetched_at", "fetch_count")


def attribute_prevalence_job(spark: SparkSession, folder: str) -> DataFrame:
    pages = tables.place_pages(spark, folder)
    current = extract.latest_fetches(pages).select("page_id")
    options = extract.place_options(extract.parse_place_pages(pages, distinct=False)).join(current, "page_id", "left_semi")
    return reports.attribute_prevalence(options)


def store_rating_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    pages = tables.place_pages(spark, folder)
    current = extract.latest_fetches(pages).select("url", "page_id")
    ratings = extract.place_fields(extract.parse_place_pages(pages)).select("page_id", F.col("star_rating").alias("page_rating"))
    return reports.rating_drift(tables.venue_store(spark, folder), current.join(ratings, "page_id"))


# ---- enrichment ----------------------------------------------------------------------------

def enrich_listings_frame(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.enrich_listings(clean_listings_frame(spark, folder), _places(spark, folder, distinct=False))


def enrich_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enriched stage (every cleaned row, 34 fields); returns the stage."""
    target = os.path.join(new_run_dir(spark, "enrich_listings"), "enriched")
    stage.write_version(enrich_listings_frame(spark, folder), target)
    return stage.read_current(spark, target)


def resume_enrichment_job(spark: SparkSession, folder: str, enriched_stage: str | None = None) -> DataFrame:
    """Enrich the cleaned rows earlier runs did not finish and append them to the stage; returns the appended rows."""
    target = enriched_stage or os.path.join(new_run_dir(spark, "resume_enrichment"), "enriched")
    earlier = stage.read_current(spark, target)
    done = [tables.enriched_rows(spark, folder), *([] if earlier is None else [earlier])]
    rows = pipeline.resume_enrichment(clean_listings_frame(spark, folder), tables.place_pages(spark, folder), done)
    return stage.append(rows, target)


# ---- loading and the venue store -----------------------------------------------------------

def _seeded_store(spark: SparkSession, folder: str, name: str) -> str:
    """A store folder for this run, seeded with the stored venue table as its first version."""
    root = os.path.join(new_run_dir(spark, name), "store")
    store.seed_store(spark, root, tables.venue_store(spark, folder))
    return root


def require_name_job(spark: SparkSession, folder: str, report_stage: str | None = None) -> DataFrame:
    """Enriched rows with a name; how many had none is reported."""
    rows = tables.enriched_rows(spark, folder)
    target = report_stage or os.path.join(new_run_dir(spark, "require_name"), "require_name_report")
    stage.report(spark, target, dropped_no_name=rows.filter(F.col("restaurant_name").isNull()).count())
    return cleaning.require_name(rows).select("line_no", *STAGE_COLUMNS)


def nullify_missing_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.nullify_missing(tables.enriched_rows(spark, folder), STAGE_COLUMNS).select("line_no", *STAGE_COLUMNS)


def constraint_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write load rows that break the key to a quarantine table; returns them."""
    rejects = load.constraint_check(load.scrubbed(tables.enriched_rows(spark, folder)))
    target = os.path.join(new_run_dir(spark, "constraint_check"), "quarantine")
    stage.write_version(rejects, target)
    return stage.read_current(spark, target)


def upsert_store_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = cleaning.nullify_missing(tables.enriched_rows(spark, folder), STAGE_COLUMNS)
    root = _seeded_store(spark, folder, "upsert_store")
    return store.upsert(spark, root, load.upsert_batch(rows))


def load_listings_job(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Load the enriched rows into the store, which starts as the stored venue table; returns the store.

    Rejected lines and the counts of a load are stages beside the store.
    """
    root = store_root or os.path.join(new_run_dir(spark, "load_listings"), "store")
    if not store.exists(spark, root):
        store.seed_store(spark, root, tables.venue_store(spark, folder))

    def record(report: load.LoadReport) -> None:
        stage.report(spark, root + "_report", dropped_no_name=report.dropped_no_name, rejected=report.rejected)

    load.load_listings(spark, tables.enriched_rows(spark, folder), root, root + "_quarantine", record=record)
    return store.read_store(spark, root)


def load_report_job(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Load the enriched rows as ``load_listings_job`` does; returns how many were dropped, rejected, superseded and so on."""
    root = store_root or os.path.join(new_run_dir(spark, "load_report"), "store")
    if not store.exists(spark, root):
        store.seed_store(spark, root, tables.venue_store(spark, folder))
    return load.load_outcomes(spark, tables.enriched_rows(spark, folder), root)


def create_store_job(spark: SparkSession, folder: str) -> DataFrame:
    root = _seeded_store(spark, folder, "create_store")
    store.create_store(spark, root)
    return store.read_store(spark, root)


def snapshot_store_job(spark: SparkSession, folder: str) -> DataFrame:
    root = _seeded_store(spark, folder, "snapshot_store")
    version = store.snapshot(spark, root)
    return store.read_snapshot(spark, root, version)


def store_export_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the store in the stage layout to CSV; returns the file's rows, read back."""
    rows = load.export_layout(tables.venue_store(spark, folder))
    target = os.path.join(new_run_dir(spark, "store_export_csv"), "export")
    csv_stage.write_csv(rows, target)
    return csv_stage.read_csv(spark, target, STAGE_COLUMNS)


def enrich_and_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the cleaned stage, write the enriched stage and load it into the store."""
    run = new_run_dir(spark, "enrich_and_load")
    enriched_stage = os.path.join(run, "enriched")
    stage.write_version(pipeline.to_stage_text(enrich_listings_frame(spark, folder), line_no="row_no"), enriched_stage)
    root = os.path.join(run, "store")
    store.seed_store(spark, root, tables.venue_store(spark, folder))
    load.load_listings(spark, stage.read_current(spark, enriched_stage), root)
    return store.read_store(spark, root)


def refresh_venues_job(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "refresh_venues")
    enriched = pipeline.refresh_venues(
        _archive(spark, folder), tables.guide_pages(spark, folder), _places(spark, folder, distinct=False)
    )
    enriched_stage = os.path.join(run, "enriched")
    stage.write_version(enriched, enriched_stage)
    root = os.path.join(run, "store")
    store.seed_store(spark, root, tables.venue_store(spark, folder))
    load.load_listings(spark, stage.read_current(spark, enriched_stage), root)
    return store.read_store(spark, root)


def incremental_refresh_job(
    spark: SparkSession, folder: str, root: str | None = None, as_of: Sequence[dt.datetime | None] = (MID_2025, None)
) -> DataFrame:
    """Refresh once for each of the times, with the pages fetched before it (None: all); returns all rows enriched so far.

    The stages under ``root`` start as the stored ones and are continued by every later call.
    """
    stages = refresh.VenueStages(root or new_run_dir(spark, "incremental_refresh"))
    refresh.start(
        spark, stages, tables.listing_rows(spark, folder), tables.enriched_rows(spark, folder), tables.venue_store(spark, folder)
    )
    for moment in as_of:
        seen = F.lit(True) if moment is None else F.col("fetched_at") < F.lit(moment)
        refresh.run(spark, stages, tables.guide_pages(spark, folder).filter(seen), tables.place_pages(spark, folder).filter(seen))
    return refresh.refreshed(spark, stages)


# ---- venue analytics -----------------------------------------------------------------------

def store_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_totals(tables.venue_store(spark, folder))


def top_venues_by_city_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_venues_by_city(tables.venue_store(spark, folder))


def nearest_venues_job(spark: SparkSession, folder: str) -> DataFrame:
    return nearby.nearest(tables.venue_store(spark, folder))


def typed_venues_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the typed venue table, and its unreadable cells to a quarantine stage beside it; returns the table."""
    target = target or os.path.join(new_run_dir(spark, "typed_venues"), "typed")
    venue_rows = tables.venue_store(spark, folder)
    stage.write_version(typed.typed_venues(venue_rows), target)
    written = stage.read_current(spark, target)
    stage.write_version(typed.unreadable_cells(venue_rows, written), target + "_quarantine")
    return written


def master_venues_job(spark: SparkSession, folder: str, membership_stage: str | None = None) -> DataFrame:
    """Write which venue each listing row belongs to, and return one record per venue."""
    target = membership_stage or os.path.join(new_run_dir(spark, "master_venues"), "membership")
    parsed = clean_plan.parsed_stage(tables.listing_rows(spark, folder))
    stage.write_version(identity.venue_of_sightings(parsed), target)
    return identity.master_venues(parsed, stage.read_current(spark, target))


def match_listings_to_store_job(spark: SparkSession, folder: str) -> DataFrame:
    return identity.stored_venue_of_listings(tables.listing_rows(spark, folder), tables.venue_store(spark, folder))


def chain_city_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.chain_city_coverage(clean_listings_frame(spark, folder), tables.enriched_rows(spark, folder))


def _parsed_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """All listing rows with the parts of their address as stored, before any filter; other placeholders are NULL."""
    columns = ["row_no", "restaurant_name", "address", "google_maps_link", "guide_url", "scraped_at"]
    return cleaning.placeholders_to_null(clean_plan.parsed_stage(tables.listing_rows(spark, folder).select(*columns), scrub=False))


def venue_guide_mentions_job(spark: SparkSession, folder: str) -> DataFrame:
    return sightings.venue_guide_mentions(_parsed_sightings(spark, folder))


def rolling_distinct_venues_job(spark: SparkSession, folder: str, monthly_stage: str | None = None) -> DataFrame:
    """Store one sketch of the venues seen per month, and count the last one, three and twelve months from them."""
    target = monthly_stage or os.path.join(new_run_dir(spark, "rolling_distinct_venues"), "monthly")
    stage.write_version(sightings.monthly_venues(_parsed_sightings(spark, folder)), target)
    return sightings.rolling_venues(stage.read_current(spark, target))


def rating_at_sighting_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every sighting with the place page that was current then, and its rating and reviews."""
    rows = materialize(enrich.with_lookup_url(_parsed_sightings(spark, folder)).select("row_no", "lookup_url", "scraped_at"), "lookups")
    pages = extract.place_fields(_places(spark, folder, distinct=False))
    current = sightings.as_of(
        rows, pages.withColumnRenamed("url", "lookup_url"), "lookup_url", "scraped_at", "fetched_at",
        ["page_id", "star_rating", "number_of_reviews"], "row_no",
    )
    return rows.join(current, "row_no").select("row_no", "lookup_url", "page_id", "fetched_at", "star_rating", "number_of_reviews")


def place_fetch_staleness_job(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = enrich.with_lookup_url(clean_listings_frame(spark, folder))
    return sightings.place_staleness(cleaned, tables.listing_rows(spark, folder), tables.place_pages(spark, folder))


def venue_sighting_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    return venues.sighting_clusters(_cleaned_input(spark, folder))


def impute_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return venues.impute_category(tables.venue_store(spark, folder))
