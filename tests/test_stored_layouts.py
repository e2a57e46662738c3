"""Jobs give the same result however a table is stored, and leave stored columns as they are."""

import os
import shutil

import pytest
from venuekit.plans import jobs
from venuekit.streaming import jobs as stream_jobs


@pytest.fixture(scope="module")
def in_parts(spark, data_dir, tmp_path_factory):
    """The small tables with listings and guides stored as folders of several files."""
    source, target = os.path.join(data_dir, "sf0.001"), str(tmp_path_factory.mktemp("parts"))
    for name in os.listdir(source):
        if name in ("listing_rows.parquet", "guide_pages.parquet"):
            spark.read.parquet(os.path.join(source, name)).repartition(3).write.parquet(os.path.join(target, name))
        else:
            shutil.copy(os.path.join(source, name), target)
    return source, target


@pytest.mark.parametrize("job", [stream_jobs.stream_ingest_listings_job, stream_jobs.stream_extract_guides_job])
def test_streams_read_all_files_of_a_table(spark, in_parts, job):
    whole, parts = (job(spark, folder).count() for folder in in_parts)
    assert whole == parts > 0


@pytest.mark.parametrize("job", [jobs.fill_missing_city_job, jobs.dedup_name_address_job, jobs.dedup_cascade_job])
def test_cleaning_keeps_stored_columns(spark, in_parts, job):
    result = job(spark, in_parts[0])
    stored = spark.read.parquet(os.path.join(in_parts[0], "listing_rows.parquet"))
    columns = [c for c in result.columns if c in stored.columns]
    assert "phone" in columns and result.count() > 0
    assert result.select(columns).exceptAll(stored.select(columns)).count() == 0
