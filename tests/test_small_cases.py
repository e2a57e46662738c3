"""Results worked out by hand for a few made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from venuekit.operators import cleaning, enrich, reconcile
from venuekit.schemas import CLEANED_SCHEMA

DAY = dt.datetime(2025, 1, 1)
HOST = "https://www.tablenotes.example"


def cleaned(spark, rows):
    """Cleaned listings from (row_no, name, address, city, state, map link)."""
    names = ["row_no", "restaurant_name", "address", "city", "state", "google_maps_link"]
    return spark.createDataFrame([{f: None for f in CLEANED_SCHEMA.names} | dict(zip(names, r)) for r in rows], CLEANED_SCHEMA)


def test_lookup_by_link_or_by_search(spark):
    rows = cleaned(spark, [
        (1, "Cafe & B", "1 Elm St", "Reno", "NV", None),
        (2, "A", "x", None, None, "https://maps.example/7"),
        (3, "A", "x", "Reno", None, "Google Maps Link Not Found"),
    ])
    urls = [r.lookup_url for r in enrich.with_lookup_url(rows, "s/").orderBy("row_no").collect()]
    assert urls == ["s/Cafe%20%26%20B%201%20Elm%20St%20Reno%20NV", "https://maps.example/7", "s/A%20x%20Reno%20"]


def test_names_never_enriched(spark):
    stage = lambda *rows: spark.createDataFrame(rows, "restaurant_name string, cleaned_address string")
    wanted, done = stage(("A", "1"), ("A", "2"), ("B", "1"), ("B", "1"), ("C", "5")), stage(("A", "1"), (None, "1"), ("C", "5"))
    assert [r.restaurant_name for r in reconcile.missing_names(wanted, done).collect()] == ["B"]
    assert [tuple(r)[:3] for r in reconcile.chain_shadowing(wanted, done).collect()] == [("A", 2, 1)]


def test_cards_need_name_and_address(spark):
    rows = spark.createDataFrame([("A", "x"), (None, "x"), ("A", None)], "restaurant_name string, address string")
    assert cleaning.require_name_address(rows).filter(F.col("address") == "x").count() == cleaning.require_name_address(rows).count() == 1
