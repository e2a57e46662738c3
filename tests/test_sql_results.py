"""Jobs against SQL that states their result, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from venuekit.functions import text
from venuekit.operators import cleaning, reconcile, reports
from venuekit.plans import jobs, load

RESULT_SQL = {
    "clean_text": (jobs.clean_text_job, text.CLEAN_TEXT_SQL),
    "fill_defaults": (jobs.fill_defaults_job, cleaning.FILL_DEFAULTS_SQL),
    "require_name": (jobs.require_name_job, cleaning.REQUIRE_NAME_SQL),
    "nullify_missing": (jobs.nullify_missing_job, cleaning.NULLIFY_MISSING_SQL),
    "new_listings": (jobs.new_listings_job, reconcile.NEW_LISTINGS_SQL),
    "category_rating_summary": (jobs.category_rating_summary_job, reports.CATEGORY_RATING_SUMMARY_SQL),
    "constraint_check": (load.constraint_check, load.CONSTRAINT_CHECK_SQL),
}


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ["listing_rows", "enriched_rows", "venue_store", "guide_pages", "place_pages"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x) for x in row) for row in rel.fetchall()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(RESULT_SQL))
def test_job_matches_result_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    job, sql = RESULT_SQL[name]
    if name == "constraint_check":
        from venuekit.sources import tables

        df = job(load.scrubbed(tables.enriched_rows(spark, folder)))
    else:
        df = job(spark, folder)
    cols, expected = _duck(folder, sql)
    got = [tuple(_norm(x) for x in row) for row in df.select(*cols).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
