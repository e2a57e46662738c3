"""Row filters and field scrubbing for the listing stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.address import parse_address
from ..functions.text import WS_RE2, is_blank
from ..schemas import NOT_AVAILABLE, PLACEHOLDERS, STAGE_COLUMNS


def placeholders_to_null(df: DataFrame, fields=None) -> DataFrame:
    """A field equal to its own placeholder ('Phone Not Found', ...) or empty becomes NULL."""
    fields = [f for f in (fields or PLACEHOLDERS) if f in df.columns]
    return df.withColumns(
        {f: F.when((F.col(f) != "") & (F.col(f) != PLACEHOLDERS[f]), F.col(f)) for f in fields}
    )


def fill_defaults(df: DataFrame, fields=None) -> DataFrame:
    """Write each field's placeholder into NULL or empty values, for the compatibility export.

    White-space-only text is not empty and is kept.
    """
    fields = [f for f in (fields or PLACEHOLDERS) if f in df.columns]
    return df.withColumns(
        {f: F.when(F.col(f).isNull() | (F.col(f) == ""), F.lit(PLACEHOLDERS[f])).otherwise(F.col(f)) for f in fields}
    )


def require_name_address(df: DataFrame) -> DataFrame:
    """Keep rows whose restaurant_name and address are both present and non-empty."""
    return df.filter(
        F.col("restaurant_name").isNotNull() & (F.col("restaurant_name") != "")
        & F.col("address").isNotNull() & (F.col("address") != "")
    )


def require_zip(df: DataFrame) -> DataFrame:
    """Keep parsed rows with a non-empty zip."""
    return df.filter(F.col("zip").isNotNull() & (F.col("zip") != ""))


def require_location(df: DataFrame) -> DataFrame:
    """Drop parsed rows that have neither a city nor a zip."""
    return df.filter(F.col("city").isNotNull() | F.col("zip").isNotNull())


def require_name(df: DataFrame) -> DataFrame:
    """Keep rows with a non-NULL restaurant_name (a blank name is kept here)."""
    return df.filter(F.col("restaurant_name").isNotNull())


def nullify_missing(df: DataFrame, columns) -> DataFrame:
    """Blank cells (empty or only Unicode white space) and exact 'Not available' become NULL."""
    return df.withColumns(
        {c: F.when(~is_blank(F.col(c)) & (F.col(c) != NOT_AVAILABLE), F.col(c)) for c in columns}
    )


def normalize_column_name(name: str) -> str:
    """'Restaurant Name' -> 'restaurant_name': lower case, spaces to underscores."""
    return name.lower().replace(" ", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[normalize_column_name(c) for c in df.columns])


def parsed_listings(listings: DataFrame, states: str = "all", scrub: bool = True) -> DataFrame:
    """Raw listings with the four parsed address columns; ``scrub`` turns placeholders into NULL."""
    return parse_address(placeholders_to_null(listings) if scrub else listings, "address", states)


_RAW_TEXT = ["restaurant_name", "restaurant_description", "address", "phone", "website", "google_maps_link", "venue_id"]

# SQL stating the result (checked with DuckDB in the tests): the placeholder of each field in place of NULL or empty values.
FILL_DEFAULTS_SQL = "SELECT row_no, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR {c} = '' THEN '{PLACEHOLDERS[c]}' ELSE {c} END AS {c}" for c in _RAW_TEXT
) + " FROM listing_rows"


# SQL stating the result (checked with DuckDB in the tests): enriched lines that have a name, unchanged.
REQUIRE_NAME_SQL = "SELECT line_no, " + ", ".join(STAGE_COLUMNS) + " FROM enriched_rows WHERE restaurant_name IS NOT NULL"

# SQL stating the result (checked with DuckDB in the tests): blank and 'Not available' cells of the enriched stage as NULL.
NULLIFY_MISSING_SQL = "SELECT line_no, " + ", ".join(
    f"CASE WHEN regexp_full_match({c}, '{WS_RE2}*') OR {c} = '{NOT_AVAILABLE}' THEN NULL ELSE {c} END AS {c}"
    for c in STAGE_COLUMNS
) + " FROM enriched_rows"
