"""CSV stage round trips and streaming jobs against their batch definitions."""

import os

from pyspark.sql import functions as F

from venuekit.operators.cleaning import parsed_listings, require_zip
from venuekit.operators.dedup import fill_missing_city
from venuekit.operators.reconcile import new_listings
from venuekit.plans.load import load_listings
from venuekit.schemas import CLEANED_COLUMNS, RAW_FIELDS, STORE_COLUMNS
from venuekit.sources import store
from venuekit.streaming.batches import folder_stream
from venuekit.streaming.pipelines import ingest_listings, upsert_stream

COLS = ["line_no", "name", "zip", "note"]


def _split_by(df, column, parts, folder):
    """Write ``df`` as ``parts`` Parquet files in ascending ``column`` ranges (arrival order)."""
    bounds = df.approxQuantile(column, [i / parts for i in range(1, parts)], 0.0) if parts > 1 else []
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(column) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(column) <= edges[i + 1])
        path = os.path.join(folder, f"part-{i:03d}")
        df.filter(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(paths, landing, upto):
    """Move the first ``upto`` arrival files into the folder the stream watches."""
    import glob
    import shutil

    os.makedirs(landing, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in glob.glob(os.path.join(p, "*.parquet")):
            dest = os.path.join(landing, f"{i:03d}.parquet")
            if not os.path.exists(dest):
                shutil.copy(f, dest)
                # The file source orders arrivals by modification time.
                os.utime(dest, (1_700_000_000 + i, 1_700_000_000 + i))


def test_listing_stream_equals_batch_across_restart(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/listing_rows.parquet")
    paths = _split_by(raw, "row_no", 4, os.path.join(scratch, "parts"))
    landing = os.path.join(scratch, "landing")
    root = os.path.join(scratch, "job")
    _feed(paths, landing, 2)
    ingest_listings(spark, folder_stream(spark, landing, raw.schema, 1), root)
    _feed(paths, landing, 4)
    job = ingest_listings(spark, folder_stream(spark, landing, raw.schema, 1), root, repair_every=0.0)
    streamed = sorted(tuple(r) for r in job.ingested(spark).drop("embedded_links").collect())
    admitted = new_listings(raw.select(*RAW_FIELDS, "row_no"))
    batch = require_zip(parsed_listings(admitted)).select(*CLEANED_COLUMNS)
    assert streamed == sorted(tuple(r) for r in batch.drop("embedded_links").collect())
    repaired = sorted(tuple(r) for r in job.repaired_rows(spark).drop("embedded_links").collect())
    assert repaired == sorted(tuple(r) for r in fill_missing_city(batch).drop("embedded_links").collect())


def test_store_stream_equals_one_load(spark, sf001, scratch):
    enriched = spark.read.parquet(f"{sf001}/enriched_rows.parquet")
    seed = spark.read.parquet(f"{sf001}/venue_store.parquet")
    once_root = os.path.join(scratch, "once")
    store.seed_store(spark, once_root, seed)
    load_listings(spark, enriched, once_root)
    paths = _split_by(enriched, "line_no", 3, os.path.join(scratch, "parts"))
    landing = os.path.join(scratch, "landing")
    _feed(paths, landing, 3)
    stream_root = os.path.join(scratch, "stream")
    store.seed_store(spark, os.path.join(stream_root, "store"), seed)
    out = upsert_stream(spark, folder_stream(spark, landing, enriched.schema, 1), os.path.join(stream_root, "store"), stream_root)
    data = [c for c in STORE_COLUMNS if c not in ("id", "created_at", "updated_at")]
    once = sorted(tuple(r) for r in store.read_store(spark, once_root).select(*data).collect())
    assert sorted(tuple(r) for r in out.select(*data).collect()) == once
    kept = seed.select("id", "restaurant_name", "cleaned_address", "created_at")
    assert out.join(kept, ["restaurant_name", "cleaned_address"]).filter(
        (out["id"] != kept["id"]) | (out["created_at"] != kept["created_at"])
    ).count() == 0


def _split_by_time(df, parts, folder):
    """Arrival files by fetch time: rank fetches by (fetched_at, page_id) and cut into ranges."""
    ranked = df.withColumn("_t", F.unix_micros("fetched_at") * 1000 + F.pmod("page_id", F.lit(1000)))
    return [p for p in _split_by(ranked, "_t", parts, folder)]


def test_replayed_store_batch_takes_effect_once(spark, sf001, scratch):
    from venuekit.sources import stage
    from venuekit.streaming.pipelines import StoreUpsert

    enriched = spark.read.parquet(f"{sf001}/enriched_rows.parquet")
    root = os.path.join(scratch, "store")
    store.seed_store(spark, root, spark.read.parquet(f"{sf001}/venue_store.parquet"))
    job = StoreUpsert(root, os.path.join(scratch, "reports"))
    middle = enriched.approxQuantile("line_no", [0.5], 0.0)[0]
    first = enriched.filter(F.col("line_no") <= middle)
    job.handle(first, 0)
    version = stage.current_version(spark, root)
    job.handle(first, 0)
    assert stage.current_version(spark, root) == version
    job.handle(enriched.filter(F.col("line_no") > middle), 1)
    assert stage.current_tag(spark, root) == "1" and stage.current_version(spark, root) != version


def test_weekly_cards_do_not_depend_on_batches(spark, scratch):
    """Made-up sightings, counted one by one and in streams cut into one and into five arrival files."""
    import datetime as dt
    import random

    from venuekit.streaming.pipelines import count_weekly_cards

    rng = random.Random(8)
    start = dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc)
    rows = [(n, start + dt.timedelta(hours=n * 5 - rng.choice([0, 0, 1, 330, 336, 340, 900])), rng.choice(["a", "b", "c", None])) for n in range(300)]
    rows += [(300, start + dt.timedelta(days=100), "a"), (301, start + dt.timedelta(days=86), "b"), (302, start + dt.timedelta(days=86, seconds=-1), "c")]
    latest, weeks = None, {}
    for _, at, guide in rows:
        week = weeks.setdefault((at - dt.timedelta(days=at.weekday())).date(), [0, set(), 0])
        late = latest is not None and latest - at > dt.timedelta(days=14)
        week[2 if late else 0] += 1
        week[1] |= set() if late or guide is None else {guide}
        latest = max(latest or at, at)
    wanted = sorted((week, cards, len(guides), late) for week, (cards, guides, late) in weeks.items())
    assert sum(row[3] for row in wanted) > 20

    table = spark.createDataFrame(rows, "row_no long, scraped_at timestamp, guide_url string")
    for parts in (1, 5):
        folder, landing = os.path.join(scratch, str(parts)), os.path.join(scratch, f"landing-{parts}")
        paths = _split_by(table, "row_no", parts, folder)
        for upto in (2, parts):
            _feed(paths, landing, upto)
            got = count_weekly_cards(spark, folder_stream(spark, landing, table.schema, 1), os.path.join(folder, "job"))
        assert sorted(tuple(r) for r in got.collect()) == wanted


def test_streams_resume_on_the_same_root(spark, sf001, scratch):
    from venuekit.streaming import jobs

    for name in ("stream_ingest_listings_job", "stream_extract_guides_job", "stream_upsert_store_job", "stream_place_enrichment_job"):
        root = os.path.join(scratch, name)
        first = getattr(jobs, name)(spark, sf001, root)
        rows = sorted(map(repr, first.collect()))
        assert rows and sorted(map(repr, getattr(jobs, name)(spark, sf001, root).collect())) == rows
        assert os.listdir(os.path.join(root, "checkpoint", "commits")).count("1") == 0
