"""Jobs that name the same stage or store continue each other's work."""

import os

import pytest

from venuekit.plans import jobs
from venuekit.sources import stage, store


@pytest.mark.parametrize("job", [jobs.extract_listings_job, jobs.resume_enrichment_job])
def test_second_run_appends_nothing(spark, sf001, scratch, job):
    target = os.path.join(scratch, "stage")
    added = job(spark, sf001, target).count()
    assert added > 0
    assert job(spark, sf001, target).count() == 0
    assert stage.read_current(spark, target).count() == added


def test_second_overwrite_replaces_and_counts(spark, sf001, scratch):
    target = os.path.join(scratch, "missing")
    first = jobs.find_missing_listings_job(spark, sf001, target).count()
    assert jobs.find_missing_listings_job(spark, sf001, target).count() == first
    assert len(stage.list_versions(spark, target)) == 2
    assert stage.read_current(spark, target + "_report").first().missing == first


def test_second_load_keeps_ids(spark, sf001, scratch):
    root = os.path.join(scratch, "store")
    once = {(r.restaurant_name, r.cleaned_address): r.id for r in jobs.load_listings_job(spark, sf001, root).collect()}
    again = {(r.restaurant_name, r.cleaned_address): r.id for r in jobs.load_listings_job(spark, sf001, root).collect()}
    assert once == again and len(set(once.values())) == len(once)
    unnamed = spark.read.parquet(f"{sf001}/enriched_rows.parquet").filter("restaurant_name is null").count()
    assert stage.read_current(spark, root + "_report").first().dropped_no_name == unnamed


def test_export_is_what_the_file_holds(spark, sf001):
    exported = jobs.store_export_csv_job(spark, sf001)
    assert exported.count() == spark.read.parquet(f"{sf001}/venue_store.parquet").count()
    assert exported.inputFiles()[0].endswith(".csv")
    assert exported.filter("star_rating is null or phone = ''").count() == 0
