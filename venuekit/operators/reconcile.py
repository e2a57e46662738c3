"""Set operations between pipeline stages: first sightings, resume checks and reconciliation.

Key sets are reduced with ``distinct`` before an anti or semi join; the distinct is a partial
aggregate, so a key repeated in a third of the rows still reaches the join as one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .dedup import first_per_group


def key_set(df: DataFrame, keys: Sequence[str], prefix: str = "_k_") -> DataFrame:
    """Distinct non-NULL key tuples of ``df``, renamed with ``prefix`` for joining."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond).select(*[F.col(k).alias(prefix + k) for k in keys]).distinct()


def _eq(keys: Sequence[str], prefix: str = "_k_"):
    cond = None
    for k in keys:
        c = F.col(k) == F.col(prefix + k)
        cond = c if cond is None else cond & c
    return cond


def anti_join_keys(df: DataFrame, other: DataFrame, keys: Sequence[str], other_keys: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` whose key tuple is absent from ``other`` (exact text; NULL never matches)."""
    other_keys = list(other_keys or keys)
    ks = key_set(other, other_keys).toDF(*["_k_" + k for k in keys])
    return df.join(ks, _eq(keys), "left_anti")


def semi_join_keys(df: DataFrame, other: DataFrame, keys: Sequence[str], other_keys: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` whose key tuple is present in ``other``."""
    other_keys = list(other_keys or keys)
    ks = key_set(other, other_keys).toDF(*["_k_" + k for k in keys])
    return df.join(ks, _eq(keys), "left_semi")


def new_listings(listings: DataFrame, order: str = "row_no") -> DataFrame:
    """Admit a row only if no earlier row has the same exact (restaurant_name, address); NULL equals NULL."""
    return first_per_group(listings, ["restaurant_name", "address"], [order])


# SQL stating the result (checked with DuckDB in the tests): the first sighting (smallest row_no) of every exact (name, address), NULL equal to NULL.
NEW_LISTINGS_SQL = """
SELECT restaurant_name, address, restaurant_description, phone, website, google_maps_link,
       embedded_links, venue_id, row_no
FROM listing_rows
QUALIFY row_number() OVER (PARTITION BY restaurant_name, address ORDER BY row_no) = 1
"""


def missing_names(cleaned: DataFrame, enriched: DataFrame) -> DataFrame:
    """Distinct cleaned names that equal no non-NULL enriched name (EXCEPT DISTINCT on the name)."""
    names = cleaned.select("restaurant_name").distinct()
    return anti_join_keys(names, enriched, ["restaurant_name"])


def missing_listings(cleaned: DataFrame, enriched: DataFrame) -> DataFrame:
    """All cleaned rows whose name is missing from the enriched stage (name only, as a chain check)."""
    return anti_join_keys(cleaned, enriched, ["restaurant_name"])


def pending_enrichment(cleaned: DataFrame, enriched: DataFrame) -> DataFrame:
    """Cleaned rows with no enriched row of the same exact (restaurant_name, address)."""
    return anti_join_keys(cleaned, enriched, ["restaurant_name", "address"])


def done_enrichment(cleaned: DataFrame, enriched: DataFrame) -> DataFrame:
    """The complement of ``pending_enrichment``."""
    return semi_join_keys(cleaned, enriched, ["restaurant_name", "address"])


def chain_shadowing(cleaned: DataFrame, enriched: DataFrame) -> DataFrame:
    """Names enriched at some addresses but not at others, hidden by the name-only check.

    For each name present in both stages: its cleaned rows and those whose cleaned_address no
    enriched row of that name carries; names with no such row are left out.
    """
    enriched_names = key_set(enriched, ["restaurant_name"])
    enriched_pairs = key_set(enriched, ["restaurant_name", "cleaned_address"], "_p_")
    rows = cleaned.join(enriched_names, F.col("restaurant_name") == F.col("_k_restaurant_name"), "left_semi")
    marked = rows.join(
        enriched_pairs,
        (F.col("restaurant_name") == F.col("_p_restaurant_name")) & (F.col("cleaned_address") == F.col("_p_cleaned_address")),
        "left",
    )
    return (
        marked.groupBy("restaurant_name")
        .agg(
            F.count(F.lit(1)).alias("cleaned_rows"),
            F.count_if(F.col("_p_restaurant_name").isNull()).alias("unenriched_rows"),
        )
        .filter(F.col("unenriched_rows") > 0)
    )


def _stage_figures(df: DataFrame, keys: Sequence[str], downstream: DataFrame | None, down_keys: Sequence[str] | None):
    """Scalar subqueries for one stage: rows, distinct keys, keys absent downstream."""
    rows = df.agg(F.count(F.lit(1))).scalar()
    ks = key_set(df, keys)
    n_keys = ks.agg(F.count(F.lit(1))).scalar()
    if downstream is None:
        return rows, n_keys, F.lit(0).cast("bigint")
    dk = key_set(downstream, list(down_keys)).toDF(*["_d_" + k for k in keys])
    cond = None
    for k in keys:
        c = F.col("_k_" + k) == F.col("_d_" + k)
        cond = c if cond is None else cond & c
    return rows, n_keys, ks.join(dk, cond, "left_anti").agg(F.count(F.lit(1))).scalar()


def stage_reconciliation(raw: DataFrame, cleaned: DataFrame, enriched: DataFrame, store: DataFrame) -> DataFrame:
    """Rows, distinct keys and keys missing downstream for each listing stage.

    Raw and cleaned keys are (restaurant_name, address); enriched and store keys are
    (restaurant_name, cleaned_address). Every figure is a scalar subquery over its stage.
    """
    na = ["restaurant_name", "address"]
    nc = ["restaurant_name", "cleaned_address"]
    stages = [
        ("raw", raw, na, cleaned, na),
        ("cleaned", cleaned, na, enriched, na),
        ("enriched", enriched, nc, store, nc),
        ("store", store, nc, None, None),
    ]
    spark = raw.sparkSession
    out = None
    for name, df, keys, down, down_keys in stages:
        rows, n_keys, nd = _stage_figures(df, keys, down, down_keys)
        row = spark.range(1).select(
            F.lit(name).alias("stage"), rows.alias("rows"), n_keys.alias("keys"), nd.alias("not_downstream")
        )
        out = row if out is None else out.unionByName(row)
    return out.coalesce(1)
