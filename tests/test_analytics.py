"""Venue analytics against brute-force versions on rows built here, and model hold-out accuracy."""

import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from venuekit.operators.reports import chain_footprint, name_variant_groups, rating_quantiles, top_chains
from venuekit.operators.venues import holdout_accuracy, sighting_clusters

ROWS = "row_no long, restaurant_name string, cleaned_address string, city string, zip string, state string"

# Made-up sightings: links through city and zip, NULL names, case variants.
SIGHTINGS = [
    (1, "A", "1 Elm", "Austin", "78701", "TX"),
    (2, "A", "2 Oak", "Austin", "78702", "TX"),      # city links to 1
    (3, "A", "3 Bay", "Buda", "78702", "TX"),        # zip links to 2
    (4, "A", "4 Fir", "Kyle", "78799", "TX"),        # alone
    (5, "B", "1 Elm", "Austin", "78701", "TX"),      # other name: alone
    (6, None, "1 Elm", "Austin", "78701", "TX"),     # NULL name links nothing
    (7, None, "1 Elm", "Austin", "78701", "TX"),
    (8, "A", None, None, "78799", None),             # zip links to 4
    (9, "a", "1 Elm", "Austin", "78701", "TX"),      # case matters
    (10, "B", "9 Ash", None, "78701", "TX"),         # zip links to 5
]


def brute_clusters(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if a[1] is None or a[1] != b[1]:
                continue
            if any(a[k] is not None and a[k] == b[k] for k in (2, 3, 4)):
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for r in rows:
        members.setdefault(find(r[0]), []).append(r[0])
    return {n: (min(m), len(m)) for m in members.values() for n in m}


def test_clusters_match_union_find(spark):
    df = spark.createDataFrame(SIGHTINGS, ROWS)
    got = {r.row_no: (r.cluster_id, r.cluster_size) for r in sighting_clusters(df).collect()}
    assert got == brute_clusters(SIGHTINGS)


def test_clusters_on_table_are_consistent(spark, sf001):
    from venuekit.plans.cleaning import cleaned_input

    rows = cleaned_input(spark.read.parquet(f"{sf001}/listing_rows.parquet"))
    small = rows.filter(F.col("state").isin("TX", "CA", "NY")).select("row_no", "restaurant_name", "cleaned_address", "city", "zip", "state")
    local = [tuple(r) for r in small.collect()]
    got = {r.row_no: (r.cluster_id, r.cluster_size) for r in sighting_clusters(small).collect()}
    assert got == brute_clusters(local)


def test_name_variants_group_case_space_and_unicode_forms(spark):
    composed = "Café Luna"
    decomposed = unicodedata.normalize("NFD", composed)
    rows = [
        (1, composed, "1 Elm", "78701"), (2, decomposed, "1 Elm", "78701"), (3, "CAFÉ  LUNA", "1 Elm", "78701"),
        (4, "Cafe Luna", "1 Elm", "78701"), (5, "Solo", None, None), (6, "SOLO", None, None), (7, composed, "1 Elm", "78701"),
    ]
    df = spark.createDataFrame(rows, "row_no long, restaurant_name string, cleaned_address string, zip string")
    got = {(r.name_key, r.cleaned_address, r.zip): (list(r.names), r.rows) for r in name_variant_groups(df).collect()}
    assert got == {
        ("café luna", "1 Elm", "78701"): (sorted([composed, decomposed, "CAFÉ  LUNA"]), 4),
        ("solo", None, None): (["SOLO", "Solo"], 2),
    }


def test_chain_footprint_and_top_chains(spark):
    rows = [
        (1, "A", "1 Elm", "Austin", "78701", "TX"), (2, "A", "2 Oak", "Reno", "89501", "NV"), (3, "A", "2 Oak", "Reno", "89501", "NV"),
        (4, "B", "1 Elm", "Austin", "78701", "TX"), (5, "B", None, None, "78701", "TX"), (6, "C", "1 Elm", None, "1", None),
        (7, "C", "2 Elm", None, "1", None), (8, "D", "x", "Y", "1", "TX"),
    ]
    df = spark.createDataFrame(rows, ROWS)
    got = {r.restaurant_name: (r.addresses, r.cities, r.states, r.listings) for r in chain_footprint(df).collect()}
    assert got == {"A": (2, 2, 2, 3), "C": (2, 0, 0, 2)}
    ranked = [(r.rank, r.restaurant_name, r.addresses) for r in top_chains(chain_footprint(df), 1).collect()]
    assert ranked == [(1, "A", 2)]


def test_rating_quantiles_within_rank_bounds(spark, sf001):
    from venuekit.functions.text import number_or_null

    store = spark.read.parquet(f"{sf001}/venue_store.parquet")
    ratings = {}
    for r in store.select("restaurant_category", number_or_null(F.col("star_rating")).alias("x")).collect():
        if r.x is not None:
            ratings.setdefault(r.restaurant_category, []).append(r.x)
    for r in rating_quantiles(store).collect():
        values = sorted(ratings[r.restaurant_category])
        n = len(values)
        assert r.rated == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            tol = max(1, int(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


@pytest.mark.parametrize("scale,seed", [("sf0.01", 7), ("sf0.1", 3)])
def test_category_model_beats_majority(spark, data_dir, scale, seed):
    store = spark.read.parquet(f"{data_dir}/{scale}/venue_store.parquet")
    accuracy, majority = holdout_accuracy(store, seed=seed)
    assert accuracy >= 0.25 and accuracy >= 2 * majority
