"""Quality figures and venue analytics over the cleaned stage and the venue store."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import WS_RE2, clean_text, count_or_null, is_blank, number_or_null, whole_number_or_null
from ..schemas import NOT_AVAILABLE
from ..session import ship_package


def cleaning_stats(cleaned: DataFrame) -> DataFrame:
    """Total rows, rows without city and rows complete in city, state and zip (zeros when empty)."""
    return cleaned.agg(
        F.count(F.lit(1)).alias("total_entries"),
        F.count_if(F.col("city").isNull()).alias("missing_cities"),
        F.count_if(F.col("city").isNotNull() & F.col("state").isNotNull() & F.col("zip").isNotNull()).alias("complete_entries"),
    )


def address_rejects(parsed: DataFrame) -> DataFrame:
    """Rows whose address did not standardise, with the first reason that applies."""
    reason = (
        F.when(
            F.col("cleaned_address").isNull() & F.col("city").isNull() & F.col("state").isNull() & F.col("zip").isNull(),
            F.lit("no_parts"),
        )
        .when(F.col("zip").isNull(), F.lit("no_zip"))
        .when(F.col("cleaned_address").isNull(), F.lit("no_street"))
    )
    return parsed.select("row_no", "address", reason.alias("reason")).filter(F.col("reason").isNotNull())


def venues_by_location(cleaned: DataFrame) -> DataFrame:
    """Listing rows and distinct (name, cleaned_address) venues per (state, city).

    Distinct venues are counted in two aggregation steps (distinct pairs, then count), both
    combined per task, instead of one count-distinct that holds every pair of a group in memory.
    """
    pairs = cleaned.groupBy("state", "city", "restaurant_name", "cleaned_address").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("state", "city").agg(
        F.sum("n").alias("listings"), F.count(F.lit(1)).alias("venues")
    )


def chain_footprint(cleaned: DataFrame) -> DataFrame:
    """Names at two or more distinct cleaned addresses, with their spread over cities and states."""
    per_addr = (
        cleaned.groupBy("restaurant_name", "cleaned_address", "state", "city")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_addr.groupBy("restaurant_name")
        .agg(
            F.count_distinct("cleaned_address").alias("addresses"),
            F.count_distinct(F.when(F.col("city").isNotNull() & F.col("state").isNotNull(), F.struct("state", "city"))).alias("cities"),
            F.count_distinct("state").alias("states"),
            F.sum("n").alias("listings"),
        )
        .filter(F.col("addresses") >= 2)
    )


def top_chains(footprint: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` names with the most addresses; ties by name in code-point order."""
    w = Window.orderBy(F.desc("addresses"), F.asc("restaurant_name"))
    top = footprint.orderBy(F.desc("addresses"), F.asc("restaurant_name")).limit(n)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "restaurant_name", "addresses")


def distinct_venues_by_state(cleaned: DataFrame) -> DataFrame:
    """Distinct (name, cleaned_address) venues per state, counted exactly in two steps.

    Equal venues are combined within each task before the shuffle, so a large state or a frequent
    name never lands in one task.
    """
    venues = cleaned.groupBy("state", "restaurant_name", "cleaned_address").agg(F.count(F.lit(1)).alias("listings"))
    return venues.groupBy("state").agg(F.count(F.lit(1)).alias("venues_est"))


@F.pandas_udf(T.StringType())
def _name_key(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s).casefold())


def name_key(name_col):
    """White space collapsed, NFKC-normalised, case-folded name (Spark has no NFKC function)."""
    return _name_key(clean_text(name_col))


def with_name_key(df: DataFrame) -> DataFrame:
    ship_package(df.sparkSession)
    return df.withColumn("name_key", name_key(F.col("restaurant_name")))


def name_variant_groups(cleaned: DataFrame) -> DataFrame:
    """(name key, cleaned_address, zip) groups listed under two or more exact names."""
    per_name = (
        cleaned.groupBy("restaurant_name", "cleaned_address", "zip")
        .agg(F.count(F.lit(1)).alias("n"))
        .transform(with_name_key)
    )
    return (
        per_name.groupBy("name_key", "cleaned_address", "zip")
        .agg(F.array_sort(F.collect_list("restaurant_name")).alias("names"), F.sum("n").alias("rows"))
        .filter(F.size("names") >= 2)
    )


def _rating_figures() -> list[Column]:
    rating = number_or_null(F.col("star_rating"))
    reviews = whole_number_or_null(F.col("number_of_reviews"))
    return [
        F.count(F.lit(1)).alias("venues"),
        F.count(rating).alias("rated"),
        F.avg(rating).alias("avg_rating"),
        F.coalesce(F.sum(reviews), F.lit(0)).cast("bigint").alias("total_reviews"),
    ]


def category_rating_summary(store: DataFrame) -> DataFrame:
    """Venues, rated venues, mean rating and total whole-number reviews per category."""
    return store.groupBy("restaurant_category").agg(*_rating_figures())


def store_totals(store: DataFrame) -> DataFrame:
    """The figures of ``category_rating_summary`` for all venues, each state and each city, as a whole and by category.

    All six groupings come from one pass. ``place_level`` and ``by_category`` tell a NULL in the data from
    a column that the grouping leaves out.
    """
    state, city, category = map(F.col, ("state", "city", "restaurant_category"))
    places = [[], [state], [state, city]]
    totals = store.groupingSets([*places, *[[*place, category] for place in places]], state, city, category).agg(
        F.when(F.grouping("city") == 0, "city").when(F.grouping("state") == 0, "state").otherwise("all").alias("place_level"),
        (F.grouping("restaurant_category") == 0).alias("by_category"),
        *_rating_figures(),
    )
    # Without any venue the grand total would be a row of zeros.
    return totals.filter("venues > 0").select(
        "place_level", "by_category", "state", "city", "restaurant_category", "venues", "rated", "avg_rating", "total_reviews"
    )


def top_venues_by_city(store: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` best-rated venues of each (state, city), by rating, then reviews, then smallest id.

    Ranks above ``count`` are dropped within each task before the shuffle, so a city that holds a third of
    all venues sends only a few rows from each.
    """
    rated = store.select(
        "state", "city", "id", "restaurant_name",
        number_or_null(F.col("star_rating")).alias("star_rating"), count_or_null(F.col("number_of_reviews")).alias("number_of_reviews"),
    ).filter(F.col("city").isNotNull() & F.col("star_rating").isNotNull())
    order = Window.partitionBy("state", "city").orderBy(F.desc("star_rating"), F.desc_nulls_last("number_of_reviews"), "id")
    ranked = rated.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
    return ranked.select("state", "city", "rank", "id", "restaurant_name", "star_rating", "number_of_reviews")


def chain_city_coverage(cleaned: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per name at two or more addresses: its cities, and those where the enriched stage has a row of it."""
    named = cleaned.filter(F.col("restaurant_name").isNotNull())
    addresses = named.filter(F.col("cleaned_address").isNotNull()).select("restaurant_name", "cleaned_address").distinct()
    chains = addresses.groupBy("restaurant_name").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2).drop("n")
    place = ["restaurant_name", "state", "city"]
    cities = named.filter(F.col("city").isNotNull()).select(*place).distinct()
    covered = enriched.select(*[F.col(c).alias(f"_{c}") for c in place]).distinct()
    same = (F.col("_restaurant_name") == F.col("restaurant_name")) & (F.col("_city") == F.col("city")) & F.col("_state").eqNullSafe(F.col("state"))
    counts = cities.join(covered, same, "left").groupBy("restaurant_name").agg(
        F.count(F.lit(1)).alias("cities"), F.count("_city").alias("covered_cities")
    )
    filled = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("cities", "covered_cities")]
    return chains.join(counts, "restaurant_name", "left").select(
        "restaurant_name", *filled, (F.col("covered_cities") / F.col("cities")).alias("coverage")
    )


# SQL stating the result (checked with DuckDB in the tests): venues, rated venues, mean rating and whole-number reviews per category.
CATEGORY_RATING_SUMMARY_SQL = f"""
WITH t AS (
  SELECT restaurant_category,
         regexp_replace(star_rating, '^{WS_RE2}+|{WS_RE2}+$', '', 'g') AS r_text,
         regexp_replace(number_of_reviews, '^{WS_RE2}+|{WS_RE2}+$', '', 'g') AS n_text
  FROM venue_store
), v AS (
  SELECT restaurant_category,
         CASE WHEN regexp_full_match(r_text, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(r_text AS DOUBLE) END AS r,
         CASE WHEN regexp_full_match(n_text, '-?[0-9]+') THEN TRY_CAST(n_text AS BIGINT) END AS n
  FROM t
)
SELECT restaurant_category, count(*) AS venues, count(r) AS rated, avg(r) AS avg_rating,
       coalesce(sum(n), 0)::BIGINT AS total_reviews
FROM v GROUP BY restaurant_category
"""


def rating_quantiles(store: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile rating per category (a bounded-size sketch per group)."""
    ratings = store.select("restaurant_category", number_or_null(F.col("star_rating")).alias("r"))
    q = F.percentile_approx("r", [0.5, 0.9], accuracy)
    per_category = ratings.groupBy("restaurant_category").agg(F.count("r").alias("rated"), q.alias("q"))
    return per_category.filter(F.col("rated") > 0).select(
        "restaurant_category", "rated", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def stage_quality_profile(stage: DataFrame, columns) -> DataFrame:
    """Per column: total, NULL, blank, placeholder and distinct non-NULL values.

    The counts come from one aggregation pass; distinct values use one stacked
    (column, value) aggregation, combined per task, rather than one count-distinct per column.
    """
    counts = stage.agg(
        F.count(F.lit(1)).alias("total"),
        *[
            F.struct(
                F.count_if(F.col(c).isNull()).alias("null_cells"),
                F.count_if(F.col(c).isNotNull() & is_blank(F.col(c))).alias("blank_cells"),
                F.count_if((F.col(c) == NOT_AVAILABLE) | F.col(c).endswith(" Not Found")).alias("placeholder_cells"),
            ).alias(f"_c{i}")
            for i, c in enumerate(columns)
        ],
    )
    per_col = counts.select(
        "total",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("_pos"), F.col(f"_c{i}.*")) for i, c in enumerate(columns)])),
    )
    stacked = stage.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in columns])).alias("cv")
    ).select("cv.column_name", "cv.v").filter(F.col("v").isNotNull())
    distinct = stacked.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    return (
        per_col.join(distinct, "column_name", "left")
        .select(
            "column_name", "total", "null_cells", "blank_cells", "placeholder_cells",
            F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"), "_pos",
        )
        .coalesce(1).orderBy("_pos").drop("_pos")
    )


def table_profile(store: DataFrame, order_by: str = "id") -> DataFrame:
    """Row count and the non-NULL fields of the first row (smallest ``order_by``), in column order.

    Timestamps are shown in UTC as 'YYYY-MM-DD HH:MM:SS' with '.ffffff' only when not whole seconds.
    """
    def as_text(name, dtype):
        c = F.col(name)
        if dtype == "timestamp":
            utc = F.to_utc_timestamp(c, F.current_timezone())
            whole = F.date_format(utc, "yyyy-MM-dd HH:mm:ss")
            frac = F.date_format(utc, "SSSSSS")
            return F.when(frac == "000000", whole).otherwise(F.concat(whole, F.lit("."), frac))
        return c.cast("string")

    first = store.orderBy(order_by).limit(1)
    cells = first.select(
        F.inline(F.array(*[
            F.struct(F.lit(i).alias("_pos"), F.lit(n).alias("column_name"), as_text(n, t).alias("value"))
            for i, (n, t) in enumerate(store.dtypes)
        ]))
    ).filter(F.col("value").isNotNull())
    total = store.agg(F.count(F.lit(1))).scalar()
    return cells.coalesce(1).orderBy("_pos").select(total.alias("total_rows"), "column_name", "value")


def attribute_prevalence(options: DataFrame) -> DataFrame:
    """Per (section_title, option_text): distinct pages offering it and distinct pages denying it."""
    marks = options.select("section_title", "option_text", "negative", "page_id").distinct()
    return marks.groupBy("section_title", "option_text").agg(
        F.count_if(~F.col("negative")).alias("offered_pages"),
        F.count_if(F.col("negative")).alias("not_offered_pages"),
    )


def rating_drift(store: DataFrame, current_ratings: DataFrame) -> DataFrame:
    """Stored venues whose numeric star rating differs from their current place page's rating.

    ``current_ratings`` holds (url, page_id, page_rating), one row per URL. A NULL on one side
    counts as a difference, NULL on both does not.
    """
    stored = store.select("id", "google_maps_link", number_or_null(F.col("star_rating")).alias("stored_rating"))
    joined = stored.join(current_ratings, F.col("google_maps_link") == F.col("url"))
    return joined.filter(~F.col("stored_rating").eqNullSafe(F.col("page_rating"))).select(
        "id", "stored_rating", "page_rating", "page_id"
    )
