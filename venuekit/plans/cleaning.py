"""The cleaning job: standardise, filter, fill cities and deduplicate raw listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.cleaning import parsed_listings, require_location, require_zip
from ..operators.dedup import DEDUP_COLUMNS, PASSES, dedup_cascade, fill_missing_city
from ..schemas import CLEANED_COLUMNS
from ..session import materialize as write_and_read


def parsed_stage(listings: DataFrame, states: str = "all", scrub: bool = True) -> DataFrame:
    """Every raw listing with its parsed address columns, written once and read back.

    Filters on parsed columns (zip present, city or zip present, rejects) are applied to this
    read, where they become Parquet scan filters. Applied to the unmaterialised plan, the
    optimizer would push them below the parse and evaluate the whole parse inside the filter as
    well as in the projection.
    """
    return write_and_read(parsed_listings(listings, states, scrub), "parsed_listings")


def parsed_with_zip(listings: DataFrame, states: str = "all", scrub: bool = True) -> DataFrame:
    """Raw listings parsed, rows without zip dropped.

    The parse is the costly step and its output feeds two branches (the per-zip city statistics
    and the rows themselves); both read the materialised parsed stage, each only its columns.
    """
    return require_zip(parsed_stage(listings, states, scrub)).select(*CLEANED_COLUMNS)


def cleaned_input(listings: DataFrame, states: str = "all", scrub: bool = True) -> DataFrame:
    """Raw listings parsed, rows without zip dropped and cities filled: the input of the dedup passes."""
    return fill_missing_city(parsed_with_zip(listings, states, scrub))


def clean_listings(listings: DataFrame, states: str = "all", fill_cities: bool = True, require_zip_code: bool = True) -> DataFrame:
    """Standardise addresses, drop rows without zip, fill cities, remove duplicates.

    The result does not depend on input order or partitioning: every "first row" choice is
    decided by an explicit ordering that ends in the unique row_no.
    """
    if require_zip_code:
        parsed = parsed_with_zip(listings, states)
    else:
        parsed = parsed_stage(listings, states).select(*CLEANED_COLUMNS)
    if fill_cities:
        parsed = fill_missing_city(parsed)
    return dedup_cascade(parsed)


def cleaning_step_counts(listings: DataFrame, states: str = "all") -> DataFrame:
    """Rows that survive each step of the cleaning job, as (step, rows_out) in step order.

    All counts come from one plan; the steps share their scans and shuffles through exchange reuse.
    """
    has_zip = parsed_with_zip(listings, states)
    filled = fill_missing_city(has_zip)
    narrow = filled.select(*DEDUP_COLUMNS)
    w1 = PASSES[0](narrow)
    w2 = PASSES[1](w1)
    w3 = PASSES[2](w2)
    located = require_location(w3)
    steps = [
        ("input", listings), ("has_zip", has_zip), ("city_filled", filled), ("name_address", w1),
        ("name_city", w2), ("name_zip", w3), ("has_location", located),
    ]
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows_out")).select(F.lit(name).alias("step"), F.lit(i).alias("_i"), "rows_out")
        for i, (name, df) in enumerate(steps)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.coalesce(1).orderBy("_i").drop("_i")
