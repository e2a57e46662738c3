"""Enrichment: attach place-page attributes to cleaned listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import percent_encode
from ..schemas import CLEANED_COLUMNS, MAPS_SEARCH_PREFIX, PLACE_FIELDS, PLACEHOLDERS
from .extract import latest_per_key, place_fields


def with_lookup_url(df: DataFrame, search_prefix: str = MAPS_SEARCH_PREFIX) -> DataFrame:
    """Add lookup_url: the map link when usable, else a search URL of name, raw address, city, state."""
    link = F.col("google_maps_link")
    usable = link.isNotNull() & (link != "") & (link != PLACEHOLDERS["google_maps_link"])
    query = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in ["restaurant_name", "address", "city", "state"]])
    search = F.concat(F.lit(search_prefix), percent_encode(query))
    return df.withColumn("lookup_url", F.when(usable, link).otherwise(search))


def current_place_fields(parsed_places: DataFrame) -> DataFrame:
    """Place fields of the latest fetch (largest fetched_at, then page_id) of every URL."""
    return latest_per_key(place_fields(parsed_places), "url")


def with_place_fields(cleaned: DataFrame, places: DataFrame) -> DataFrame:
    """Every cleaned listing plus the fields of its place page (all NULL without one); ``places`` has a row per URL.

    A left join on the lookup URL keeps the row count. The
    optimizer broadcasts the places when their measured size is small and otherwise sort-merges, splitting
    skewed lookup URLs (many listings of a chain sharing one map link).
    """
    pages = places.select(F.col("url").alias("_place_url"), *PLACE_FIELDS)
    listings = with_lookup_url(cleaned)
    return listings.join(pages, F.col("lookup_url") == F.col("_place_url"), "left").select(*CLEANED_COLUMNS, *PLACE_FIELDS)


def enrich_listings(cleaned: DataFrame, parsed_places: DataFrame) -> DataFrame:
    """Every cleaned listing plus the fields of the latest fetch of its place page."""
    return with_place_fields(cleaned, current_place_fields(parsed_places))
