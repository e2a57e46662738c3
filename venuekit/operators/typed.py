"""The all-text venue store as a typed table, with a list of the cells that can't be read."""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType, ArrayType

from ..functions.text import count_or_null, number_or_null
from ..schemas import SECTION_COLUMNS, STAGE_COLUMNS
from ..session import ship_package

LINK_LIST = ArrayType(StructType([StructField("text", StringType()), StructField("url", StringType())]))
UNCHANGED = ["id", "restaurant_name", "cleaned_address", "city", "state", "zip", "restaurant_category", "price_range"]
READ = ["star_rating", "number_of_reviews", "latitude", "longitude", "embedded_links"]


def written_links(text: str | None) -> list[dict] | None:
    """The links of a list as Python writes it, or None for any other text."""
    try:
        links = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    sound = isinstance(links, list) and all(
        isinstance(link, dict) and sorted(link, key=str) == ["text", "url"] and all(isinstance(v, str) for v in link.values()) for link in links
    )
    return links if sound and repr(links) == text else None


@F.pandas_udf(LINK_LIST)
def _links(texts: pd.Series) -> pd.Series:
    return texts.map(written_links)


def typed_venues(store: DataFrame) -> DataFrame:
    """Numbers, link lists and option lists instead of text, one row per venue.

    Text that can't be read gives NULL, and ``unreadable`` names its column. Option lists are split at every ', '.
    """
    ship_package(store.sparkSession)
    values = {
        **{c: number_or_null(F.col(c)) for c in ("star_rating", "latitude", "longitude")},
        "number_of_reviews": count_or_null(F.col("number_of_reviews")),
        "embedded_links": _links("embedded_links"),
    }
    typed = store.select("*", *[value.alias(f"_{c}") for c, value in values.items()])
    in_order = [c for c in STAGE_COLUMNS if c in READ]
    lost = F.array_compact(F.array(*[F.when(F.col(c).isNotNull() & F.col(f"_{c}").isNull(), F.lit(c)) for c in in_order]))
    options = [F.split(c, ", ", -1).alias(c) for c in [*SECTION_COLUMNS, "doesnt_offer"]]
    return typed.select(*UNCHANGED, *[F.col(f"_{c}").alias(c) for c in READ], *options, lost.alias("unreadable"))


def unreadable_cells(store: DataFrame, typed: DataFrame) -> DataFrame:
    """(id, column_name, text) of every cell that ``typed`` names as unreadable."""
    cells = typed.select("id", F.explode("unreadable").alias("column_name"))
    texts = F.create_map(*[part for c in READ for part in (F.lit(c), F.col(c))])
    return cells.join(store.select("id", texts.alias("texts")), "id").select("id", "column_name", F.col("texts")[F.col("column_name")].alias("text"))
