"""Repeated refreshes, load reports and store histories, worked out by hand. All rows are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.test_store import _enriched, _store_rows
from venuekit.plans import jobs, load, refresh
from venuekit.sources import stage, store


def test_every_enriched_row_has_one_outcome(spark, scratch):
    root = os.path.join(scratch, "store")
    store.seed_store(spark, root, _store_rows(spark, [(1, "A", "1 Elm", "4"), (2, "B", "2 Elm", "3"), (3, "C", "3 Elm", None)]))
    lines = _enriched(spark, [
        (1, None, "9 Elm", "1"), (2, " ", "9 Elm", "1"), (3, "X", None, "1"), (4, "A", "1 Elm", "5"), (5, "A", "1 Elm", "4"),
        (6, "B", "2 Elm", "5"), (7, "C", "3 Elm", "Not available"), (8, "D", "4 Elm", "2"), (9, "a", "1 Elm", "2"),
    ])
    wanted = {"no_name": 1, "null_key": 2, "superseded": 1, "inserted": 2, "updated": 1, "unchanged": 2}
    assert {r.outcome: r.rows for r in load.load_outcomes(spark, lines, root).collect()} == wanted
    again = {r.outcome: r.rows for r in load.load_outcomes(spark, lines, root).collect()}
    assert again == wanted | {"inserted": 0, "updated": 0, "unchanged": 5}
    assert {r.rows for r in load.load_outcomes(spark, lines.limit(0), root).collect()} == {0}


def test_history_of_four_loads(spark, scratch):
    root = os.path.join(scratch, "store")
    store.seed_store(spark, root, _store_rows(spark, [(1, "A", "1 Elm", "4"), (2, "B", "2 Elm", "3")]))
    loads = [
        [(1, "A", "1 Elm", "4"), (2, "C", "3 Elm", "1")],
        [(3, "A", "1 Elm", "5"), (4, "C", "3 Elm", "1")],
        [(5, "A", "1 Elm", None), (6, "A", "1 Elm", "2"), (7, None, "2 Elm", "9")],
        [(8, "C", "3 Elm", " "), (9, "D", "4 Elm", "1")],
    ]
    history = load.load_history(spark, [_enriched(spark, rows) for rows in loads], root)
    assert sorted(tuple(r) for r in history.collect()) == [
        ("A", "1 Elm", 2, "updated", ["star_rating"]),
        ("A", "1 Elm", 3, "updated", ["star_rating"]),
        ("C", "3 Elm", 1, "inserted", []),
        ("C", "3 Elm", 4, "updated", ["star_rating"]),
        ("D", "4 Elm", 4, "inserted", []),
    ]


def test_refreshes_go_on_where_the_last_one_stopped(spark, sf001, scratch):
    stages = refresh.VenueStages(scratch)
    stored = [spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("listing_rows", "enriched_rows", "venue_store")]
    refresh.start(spark, stages, stored[0].limit(0), *stored[1:])
    first = jobs.incremental_refresh_job(spark, sf001, scratch, [dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)])
    early = {tuple(r) for r in first.collect()}
    both = [tuple(r) for r in jobs.incremental_refresh_job(spark, sf001, scratch, [None]).collect()]
    assert early and early < set(both) and {r[0] for r in both} == {1, 2}
    pairs = [r[1:3] for r in both]
    assert len(set(pairs)) == len(pairs)
    before = stored[1].select("restaurant_name", "address")
    assert not set(pairs) & {tuple(r) for r in before.collect()}

    raw = stage.read_current(spark, stages.raw)
    assert raw.count() == raw.select("row_no").distinct().count()
    version = stage.current_version(spark, stages.store)
    again = jobs.incremental_refresh_job(spark, sf001, scratch, [None])
    assert again.count() == len(both) and stage.current_version(spark, stages.store) == version
    keys = store.read_store(spark, stages.store).select("restaurant_name", "cleaned_address")
    missing = again.filter(F.col("cleaned_address").isNotNull()).select("restaurant_name", "cleaned_address").subtract(keys)
    assert missing.count() == 0
