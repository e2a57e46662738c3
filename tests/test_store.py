"""Reconciliation, constraint checks, upsert semantics and the versioned store."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from venuekit.operators.reconcile import missing_listings, new_listings, pending_enrichment
from venuekit.plans.load import constraint_check, load_listings, scrubbed, upsert_batch
from venuekit.schemas import STAGE_COLUMNS, STORE_SCHEMA
from venuekit.sources import buckets, stage, store

# Rows below are made up for the tests.
CLEANED = "row_no long, restaurant_name string, address string, cleaned_address string"


def test_name_only_and_pair_reconciliation(spark):
    cleaned = spark.createDataFrame(
        [(1, "A", "1 Elm, Austin", "1 Elm"), (2, "A", "4 Fir, Kyle", "4 Fir"), (3, "B", "5 Ash, Reno", "5 Ash")], CLEANED
    )
    enriched = spark.createDataFrame([(9, "A", "1 Elm, Austin", "1 Elm"), (10, None, "x", "x")], CLEANED)
    assert [r.row_no for r in missing_listings(cleaned, enriched).collect()] == [3]
    assert sorted(r.row_no for r in pending_enrichment(cleaned, enriched).collect()) == [2, 3]


def test_new_listings_first_sighting_and_idempotent(spark):
    rows = spark.createDataFrame(
        [(3, "A", "x", "d3"), (1, "A", "x", "d1"), (2, None, None, "d2"), (4, None, None, "d4"), (5, "a", "x", "d5")],
        "row_no long, restaurant_name string, address string, restaurant_description string",
    )
    once = new_listings(rows)
    assert sorted(r.row_no for r in once.collect()) == [1, 2, 5]
    assert sorted(r.row_no for r in new_listings(once).collect()) == [1, 2, 5]


def _enriched(spark, rows):
    """Enriched-stage lines: (line_no, name, cleaned_address, star_rating), other cells empty."""
    base = spark.createDataFrame(rows, "line_no long, restaurant_name string, cleaned_address string, star_rating string")
    others = [F.lit(None).cast("string").alias(c) for c in STAGE_COLUMNS if c not in ("restaurant_name", "cleaned_address", "star_rating")]
    return base.select("line_no", "restaurant_name", "cleaned_address", "star_rating", *others)


def _store_rows(spark, rows):
    ts = dt.datetime(2024, 1, 1)
    full = []
    for id_, name, addr, rating in rows:
        cells = {c: None for c in STAGE_COLUMNS}
        cells.update(restaurant_name=name, cleaned_address=addr, star_rating=rating)
        full.append((id_, ts, ts, *[cells[c] for c in STAGE_COLUMNS]))
    return spark.createDataFrame(full, STORE_SCHEMA)


def test_constraint_check_reasons(spark):
    lines = _enriched(spark, [(1, "A", "1 Elm", "4"), (2, "A", "1 Elm", "5"), (3, " ", "2 Oak", "1"), (4, "B", " ", "2")])
    got = {r.line_no: r.reason for r in constraint_check(scrubbed(lines)).collect()}
    assert got == {1: "superseded", 3: "null_key", 4: "null_key"}


def test_upsert_overwrites_with_null_and_keeps_identity(spark, scratch):
    root = os.path.join(scratch, "store")
    store.seed_store(spark, root, _store_rows(spark, [(10, "A", "1 Elm", "4.5"), (11, "C", "9 Oak", "3.0")]))
    before = {r.restaurant_name: r for r in store.read_store(spark, root).collect()}
    batch = _enriched(spark, [(1, "A", "1 Elm", "Not available"), (2, "B", "2 Elm", "4.0"), (3, None, "3 Elm", "1.0")])
    report = load_listings(spark, batch, root)
    after = {r.restaurant_name: r for r in store.read_store(spark, root).collect()}
    assert report.dropped_no_name == 1
    assert after["A"].star_rating is None
    assert (after["A"].id, after["A"].created_at) == (before["A"].id, before["A"].created_at)
    assert after["A"].updated_at > before["A"].updated_at
    assert after["C"] == before["C"]
    assert after["B"].id not in (10, 11) and after["B"].star_rating == "4.0"

    def data(rows):
        return sorted(tuple(r[c] for c in STAGE_COLUMNS) for r in rows.values())

    load_listings(spark, batch, root)
    again = {r.restaurant_name: r for r in store.read_store(spark, root).collect()}
    assert data(again) == data(after)
    assert {k: v.id for k, v in again.items()} == {k: v.id for k, v in after.items()}


def test_latest_line_wins_per_key(spark):
    lines = _enriched(spark, [(1, "A", "1 Elm", "1"), (5, "A", "1 Elm", "5"), (3, "A", "1 Elm", "3")])
    assert [r.star_rating for r in upsert_batch(scrubbed(lines)).collect()] == ["5"]


def test_empty_load_leaves_store_unchanged(spark, scratch):
    root = os.path.join(scratch, "store")
    store.seed_store(spark, root, _store_rows(spark, [(1, "A", "1 Elm", "4.5")]))
    version = stage.current_version(spark, root)
    report = load_listings(spark, _enriched(spark, []), root)
    assert report.version is None and stage.current_version(spark, root) == version


def test_create_is_idempotent_and_snapshot_is_frozen(spark, scratch):
    root = os.path.join(scratch, "store")
    assert store.create_store(spark, root) is True
    assert store.create_store(spark, root) is False
    assert store.read_store(spark, root).count() == 0
    load_listings(spark, _enriched(spark, [(1, "A", "1 Elm", "4")]), root)
    snap = store.snapshot(spark, root)
    load_listings(spark, _enriched(spark, [(2, "B", "2 Elm", "4")]), root)
    assert store.list_snapshots(spark, root) == [snap]
    assert store.read_snapshot(spark, root, snap).count() == 1
    assert store.read_store(spark, root).count() == 2


def test_key_violation_is_not_published(spark, scratch):
    root = os.path.join(scratch, "store")
    store.seed_store(spark, root, _store_rows(spark, [(1, "A", "1 Elm", "4.5")]))
    version = stage.current_version(spark, root)
    bad = _store_rows(spark, [(1, "A", "1 Elm", "4.5"), (2, "A", "1 Elm", "1.0")])
    with pytest.raises(store.ConstraintViolation):
        store.publish(spark, root, bad)
    assert stage.current_version(spark, root) == version


def test_new_ids_follow_without_gaps(spark, scratch):
    root = os.path.join(scratch, "store")
    store.seed_store(spark, root, _store_rows(spark, [(10, "A", "1 Elm", "4.5")]))
    for first in (0, 40):
        lines = [(n, f"B{n}", "2 Elm", "4") for n in range(first, first + 40)] + [(99, "A", "1 Elm", "3")]
        load_listings(spark, _enriched(spark, lines).repartition(7), root)
    assert sorted(r.id for r in store.read_store(spark, root).collect()) == list(range(10, 91))


def test_counts_are_reported_before_the_store_changes(spark, scratch):
    root = os.path.join(scratch, "store")
    store.create_store(spark, root)
    version, seen = stage.current_version(spark, root), []

    def record(report):
        seen.append((report.dropped_no_name, report.rejected, stage.current_version(spark, root)))

    load_listings(spark, _enriched(spark, [(1, None, "x", "1"), (2, " ", "x", "1"), (3, "A", "x", "1")]), root, record=record)
    assert seen == [(1, 1, version)]
    assert stage.current_version(spark, root) != version


def _files(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def test_a_small_load_leaves_other_buckets_alone(spark, scratch):
    root = os.path.join(scratch, "store")
    store.seed_store(spark, root, _store_rows(spark, [(n, f"N{n}", "1 Elm", "4") for n in range(1, 200)]), n_buckets=8)
    before = buckets.read_manifest(spark, root)
    first, files = stage.current_version(spark, root), _files(root)
    assert len(set(before.homes)) == 1 and len(files) == 8
    load_listings(spark, _enriched(spark, [(1, "N7", "1 Elm", "5"), (2, "N7", "1 Elm", None)]), root)
    after = buckets.read_manifest(spark, root)
    assert len(buckets.differing(before, after)) == 1
    assert files < _files(root) and len(_files(root)) == 9
    rows = {r.id: r.star_rating for r in store.read_store(spark, root).collect()}
    assert rows == {n: None if n == 7 else "4" for n in range(1, 200)}
    assert {r.star_rating for r in store.read_store(spark, root, first).collect()} == {"4"}
    changed = store.changes(spark, root, first, stage.current_version(spark, root)).collect()
    assert [tuple(r) for r in changed] == [("N7", "1 Elm", "updated", ["star_rating"])]


def test_a_store_can_be_split_anew(spark, scratch):
    root = os.path.join(scratch, "store")
    store.seed_store(spark, root, _store_rows(spark, [(n, f"N{n}", "1 Elm", "4") for n in range(1, 50)]), n_buckets=2)
    first = stage.current_version(spark, root)
    store.seed_store(spark, root, store.read_store(spark, root), n_buckets=5)
    load_listings(spark, _enriched(spark, [(1, "new", "1 Elm", "5")]), root)
    assert sorted(r.id for r in store.read_store(spark, root).collect()) == list(range(1, 51))
    changed = store.changes(spark, root, first, stage.current_version(spark, root)).collect()
    assert [tuple(r) for r in changed] == [("new", "1 Elm", "inserted", [])]
