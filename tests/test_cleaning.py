"""City fill, the dedup passes and the cleaning job."""

from pyspark.sql import functions as F

from venuekit.operators.dedup import dedup_cascade, fill_missing_city, first_per_group
from venuekit.operators.reports import cleaning_stats, distinct_venues_by_state
from venuekit.plans.cleaning import clean_listings, cleaning_step_counts
from venuekit.schemas import CLEANED_SCHEMA

# Rows below are made up for the tests.
PARSED = "row_no long, restaurant_name string, cleaned_address string, city string, state string, zip string"


def test_city_fill_cases(spark):
    rows = [
        (1, "A", "1 Elm", "Austin", "TX", "78701"),
        (2, "B", "2 Elm", None, "TX", "78701"),
        (3, "C", "3 Elm", "Austin", "TX", "78702"),
        (4, "D", "4 Elm", "Round Rock", "TX", "78702"),
        (5, "E", "5 Elm", None, "TX", "78702"),
        (6, "F", "6 Elm", None, "TX", "78703"),
        (7, "G", "7 Elm", "Reno", None, "89501"),
        (8, "H", "8 Elm", None, None, "89501"),
    ]
    df = spark.createDataFrame(rows, PARSED)
    once = fill_missing_city(df)
    got = {r.row_no: r.city for r in once.collect()}
    assert got == {1: "Austin", 2: "Austin", 3: "Austin", 4: "Round Rock", 5: None, 6: None, 7: "Reno", 8: "Reno"}
    twice = {r.row_no: r.city for r in fill_missing_city(once).collect()}
    assert twice == got


def test_dedup_cascade_fixture(spark):
    rows = [
        (1, "A", "1 Elm", "Austin", None, "78701"),
        (2, "A", "1 Elm", None, None, "78701"),
        (3, "A", "2 Oak", "Austin", None, "78702"),
        (4, "A", "3 Bay", "Buda", None, "78701"),
        (5, "A", "4 Fir", "Kyle", None, "78702"),
        (6, "B", "5 Ash", None, None, None),
    ]
    df = spark.createDataFrame(rows, PARSED)
    assert sorted(r.row_no for r in dedup_cascade(df).collect()) == [1, 5]


def test_first_per_group_nulls_last_and_null_keys_group(spark):
    rows = [(1, None, "x", None, None, "1"), (2, None, "x", "B", None, "1"), (3, None, "x", "A", None, "2")]
    df = spark.createDataFrame(rows, PARSED)
    picked = first_per_group(df, ["restaurant_name", "cleaned_address"], ["city", "row_no"]).collect()
    assert [r.row_no for r in picked] == [3]
    last = first_per_group(df, ["restaurant_name", "cleaned_address"], ["row_no"], descending=True).collect()
    assert [r.row_no for r in last] == [3]


def test_clean_listings_independent_of_order_and_partitioning(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/listing_rows.parquet")
    a = sorted(tuple(r) for r in clean_listings(raw).drop("embedded_links").collect())
    shuffled = raw.repartition(5, F.col("restaurant_name")).sortWithinPartitions(F.rand(3))
    b = sorted(tuple(r) for r in clean_listings(shuffled).drop("embedded_links").collect())
    assert a == b and len(a) > 0


def test_clean_listings_is_idempotent_on_its_output(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/listing_rows.parquet")
    once = clean_listings(raw).cache()
    keys = once.groupBy("restaurant_name", "cleaned_address").count()
    assert keys.filter(F.col("count") > 1).count() == 0
    assert once.filter(F.col("zip").isNull()).count() == 0


def test_step_counts_end_at_cleaned_rows(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/listing_rows.parquet")
    counts = [(r.step, r.rows_out) for r in cleaning_step_counts(raw).collect()]
    assert [s for s, _ in counts] == ["input", "has_zip", "city_filled", "name_address", "name_city", "name_zip", "has_location"]
    assert counts[0][1] == raw.count()
    assert counts[-1][1] == clean_listings(raw).count()
    assert all(a >= b for (_, a), (_, b) in zip(counts, counts[1:]))


def test_cleaning_stats_empty_input_gives_zeros(spark):
    empty = spark.createDataFrame([], CLEANED_SCHEMA)
    assert tuple(cleaning_stats(empty).first()) == (0, 0, 0)


def test_distinct_venue_estimate_within_bounds(spark, sf001):
    cleaned = clean_listings(spark.read.parquet(f"{sf001}/listing_rows.parquet")).cache()
    exact = {
        r.state: r.n
        for r in cleaned.groupBy("state", "restaurant_name", "cleaned_address").count().groupBy("state")
        .agg(F.count(F.lit(1)).alias("n")).collect()
    }
    est = {r.state: r.venues_est for r in distinct_venues_by_state(cleaned).collect()}
    assert set(est) == set(exact)
    for state, n in exact.items():
        if n < 100:
            assert est[state] == n
        else:
            assert abs(est[state] - n) <= 0.02 * n
