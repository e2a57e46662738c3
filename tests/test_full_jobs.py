"""Whole jobs on a few stored pages and rows, worked out by hand. Pages and rows are made up for the tests."""

import datetime as dt

import pytest

from tests.test_venue_reports import _venues
from venuekit.operators import cleaning, reports
from venuekit.plans import jobs
from venuekit.schemas import RAW_FIELDS, STAGE_HEADERS

DAY = dt.datetime(2025, 3, 1)
HOST = "https://www.tablenotes.example"
PLACE = '<div class="F7nice">{} (10)</div><button class="DkEaL" jsaction="x.category">Diner</button>'


def card(name, address, link):
    return (
        f'<section class="c-mapstack__card"><div class="c-mapstack__card-hed"><h1>{name}</h1></div><div class="c-mapstack__info">'
        f'<div class="c-mapstack__address"><a href="{link}">{address}</a></div></div></section>'
    )


@pytest.fixture()
def folder(spark, tmp_path):
    """Two guides, of which the archive links to the first, three place pages, two listings and a store of two venues."""
    pages = "page_id long, url string, final_url string, html string, fetched_at timestamp"
    entry = '<div class="c-compact-river__entry"><a href="/maps/one">x</a></div>'
    tables = {
        "archive_pages": ([(1, f"{HOST}/maps/archives", None, entry, DAY)], pages),
        "guide_pages": ([
            (1, f"{HOST}/maps/one", None, card("A", "1 Elm St, Reno, NV 89501", "m/a") + card("New", "2 Elm St, Reno, NV 89501", "m/n") + card("No zip", "3 Elm St", "m/z"), DAY),
            (2, f"{HOST}/maps/two", None, card("Unlinked", "9 Elm St, Reno, NV 89501", "m/u"), DAY),
        ], pages),
        "place_pages": ([(1, "m/a", None, PLACE.format(4.5), DAY), (2, "m/a", None, PLACE.format(3.5), DAY + dt.timedelta(1)), (3, "m/l", None, PLACE.format(2.5), DAY)], pages),
        "listing_rows": (
            [(1, "Listed", None, "5 Elm St, Reno, NV 89501", None, None, "m/l", [], None), (2, "A", None, "1 Elm St, Reno, NV 89501", None, None, "m/a", [], None)],
            "row_no long, restaurant_name string, restaurant_description string, address string, phone string, website string, google_maps_link string, "
            "embedded_links array<struct<text:string,url:string>>, venue_id string",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    venues = [{"restaurant_name": "A", "cleaned_address": "1 Elm St", "star_rating": "1.0", "phone": "old"}, {"restaurant_name": "B", "cleaned_address": "7 Elm St", "star_rating": "5.0"}]
    _venues(spark, venues).write.parquet(str(tmp_path / "venue_store.parquet"))
    return str(tmp_path)


def stored(frame):
    return {(r.restaurant_name, r.cleaned_address): (r.id, r.star_rating, r.restaurant_category, r.phone) for r in frame.collect()}


def test_refresh_takes_linked_guides_into_the_store(spark, folder):
    assert stored(jobs.refresh_venues_job(spark, folder)) == {
        ("A", "1 Elm St"): (1, "3.5", "Diner", None), ("B", "7 Elm St"): (2, "5.0", None, None), ("New", "2 Elm St"): (3, None, None, None),
    }


def test_enriched_listings_reach_the_store(spark, folder):
    assert stored(jobs.enrich_and_load_job(spark, folder)) == {
        ("A", "1 Elm St"): (1, "3.5", "Diner", None), ("B", "7 Elm St"): (2, "5.0", None, None), ("Listed", "5 Elm St"): (3, "2.5", "Diner", None),
    }


def test_cleaning_figures(spark):
    rows = spark.createDataFrame([("X", "TX", "1"), (None, "TX", "1"), ("X", None, "1"), ("X", "TX", None), (None, None, None)], "city string, state string, zip string")
    assert tuple(reports.cleaning_stats(rows).first()) == (5, 2, 1)


def test_profile_shows_the_first_venue(spark):
    table = spark.createDataFrame([(7, "B", None), (3, "A", None), (9, None, "x")], "id long, name string, note string")
    assert [tuple(r) for r in reports.table_profile(table).collect()] == [(3, "id", "3"), (3, "name", "A")]


def test_headers_become_column_names(spark):
    headers = [STAGE_HEADERS[c] for c in RAW_FIELDS] + ["Service options", "Doesnt Offer"]
    rows = spark.createDataFrame([tuple(map(str, range(len(headers))))], headers)
    renamed = cleaning.normalize_columns(rows)
    assert renamed.columns == [*RAW_FIELDS, "service_options", "doesnt_offer"] and tuple(renamed.first()) == tuple(rows.first())
