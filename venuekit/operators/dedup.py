"""City fill and the three-pass duplicate removal of the cleaning job.

"Keep the first row of each group under an ordering" is written as an aggregation,
``min(struct(ordering..., row))``, instead of a window: the aggregate is combined per task
before the shuffle, so a group holding a third of all rows (a big chain in one city) sends at
most one candidate per task instead of all its rows to one reducer. NULLs sort last because each
ordering field is preceded by its own is-NULL flag. Grouping treats NULL as equal to NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cleaning import require_location


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str], descending: bool = False) -> DataFrame:
    """One row per ``keys`` group: the row that sorts first by ``order`` (NULLs last).

    Ascending by default; ``descending=True`` keeps the row with the largest ordering instead.
    """
    rest = [c for c in df.columns if c not in order]
    sort_fields = []
    for i, c in enumerate(order):
        flag = F.col(c).isNotNull() if descending else F.col(c).isNull()
        sort_fields += [flag.alias(f"_n{i}"), F.col(c).alias(f"_v{i}")]
    pick = F.max if descending else F.min
    best = pick(F.struct(*sort_fields, F.struct(*rest).alias("_row"))).alias("_best")
    picked = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(best)
    out = picked.select(
        *[F.col(f"_best._v{i}").alias(c) for i, c in enumerate(order)],
        *[F.col(f"_best._row.{c}").alias(c) for c in rest],
    )
    return out.select(*df.columns)


def city_groups(parsed: DataFrame) -> DataFrame:
    """Per (state, zip): row count, NULL-city rows and the smallest and largest non-NULL city."""
    return parsed.groupBy("state", "zip").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("city").isNull()).alias("null_city_rows"),
        F.min("city").alias("min_city"),
        F.max("city").alias("max_city"),
    )


def fill_missing_city(parsed: DataFrame) -> DataFrame:
    """Give NULL cities the only non-NULL city of their (state, zip) group, NULL state included.

    The group table is a partial aggregate with one row per (state, zip), however hot a group
    is. Adaptive execution broadcasts it when its measured size is small (it is bounded by the
    number of zip codes, not by the rows) and otherwise sort-merges with skewed partitions split.
    """
    groups = (
        city_groups(parsed)
        .filter(F.col("min_city") == F.col("max_city"))
        .select(F.col("state").alias("_g_state"), F.col("zip").alias("_g_zip"), F.col("min_city").alias("_fill"))
    )
    cond = F.col("state").eqNullSafe(F.col("_g_state")) & F.col("zip").eqNullSafe(F.col("_g_zip"))
    return (
        parsed.join(groups, cond, "left")
        .withColumn("city", F.coalesce(F.col("city"), F.col("_fill")))
        .select(*parsed.columns)
    )


def ambiguous_zip_groups(parsed: DataFrame) -> DataFrame:
    """(state, zip) groups naming two or more distinct cities, which the city fill leaves alone."""
    return (
        parsed.groupBy("state", "zip")
        .agg(
            F.array_sort(F.collect_set("city")).alias("cities"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("city").isNull()).alias("null_city_rows"),
        )
        .filter(F.size("cities") >= 2)
    )


# The columns the passes look at; the rest of a row only comes back for the survivors.
DEDUP_COLUMNS = ["restaurant_name", "cleaned_address", "city", "zip", "row_no"]


def _pass_name_address(df: DataFrame) -> DataFrame:
    return first_per_group(df, ["restaurant_name", "cleaned_address"], ["city", "zip", "row_no"])


def _pass_name_city(df: DataFrame) -> DataFrame:
    return first_per_group(df, ["restaurant_name", "city"], ["cleaned_address", "city", "zip", "row_no"])


def _pass_name_zip(df: DataFrame) -> DataFrame:
    return first_per_group(df, ["restaurant_name", "zip"], ["city", "cleaned_address", "zip", "row_no"])


# The three passes of the cleaning job, in order.
PASSES = [_pass_name_address, _pass_name_city, _pass_name_zip]


def surviving_rows(df: DataFrame, passes) -> DataFrame:
    """Rows of ``df`` that survive ``passes`` run in order over the dedup columns only.

    The passes shuffle five narrow columns instead of whole rows (descriptions, link lists);
    survivors are matched back to their full rows once, by the unique row_no.
    """
    narrow = df.select(*DEDUP_COLUMNS)
    for step in passes:
        narrow = step(narrow)
    return df.join(narrow.select("row_no"), "row_no", "left_semi").select(*df.columns)


def dedup_name_address(df: DataFrame) -> DataFrame:
    """First pass: one row per (restaurant_name, cleaned_address), first by city, zip, row_no."""
    return surviving_rows(df, [_pass_name_address])


def dedup_name_city(df: DataFrame) -> DataFrame:
    """Second pass: one row per (restaurant_name, city), first by cleaned_address, city, zip, row_no."""
    return surviving_rows(df, [_pass_name_city])


def dedup_name_zip(df: DataFrame) -> DataFrame:
    """Third pass: one row per (restaurant_name, zip), first by city, cleaned_address, zip, row_no."""
    return surviving_rows(df, [_pass_name_zip])


def dedup_cascade(df: DataFrame) -> DataFrame:
    """The three passes in order (sequential, not a closure), then drop rows without city and zip."""
    return surviving_rows(df, [_pass_name_address, _pass_name_city, _pass_name_zip, require_location])
