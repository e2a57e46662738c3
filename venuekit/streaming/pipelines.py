"""Streaming versions of the incremental jobs, built on ``foreachBatch``.

What a job must remember across batches is split by key, so that a batch pays for its own keys only: keys
seen so far are in Spark's state store, the venue store and the current place pages in tables in buckets. A batch
replayed after a failure produces exactly what its first attempt would have. Progress is in the
query checkpoint: a stopped job restarts after its last committed batch.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.cleaning import parsed_listings, require_zip
from ..operators.dedup import fill_missing_city
from ..operators.enrich import with_place_fields
from ..operators.extract import latest_per_key, parse_guide_pages, parse_place_pages, place_fields
from ..operators.reconcile import anti_join_keys
from ..plans.load import LoadReport, load_listings
from ..plans.pipeline import EXTRACTED_COLUMNS, usable_cards
from ..schemas import CLEANED_COLUMNS, CLEANED_SCHEMA, EXTRACTED_SCHEMA, PLACE_FIELD_TYPES, RAW_FIELDS
from ..session import materialize
from ..sources import buckets, stage, store
from .batches import BatchLog, first_sightings, new_rows, run_available

KEY = ["restaurant_name", "address"]
PLACE_TYPES = {"url": "string", "fetched_at": "timestamp", "page_id": "bigint", **PLACE_FIELD_TYPES}
PLACE_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in PLACE_TYPES.items())
LATEST_SCHEMA = T.StructType([T.StructField("latest", T.TimestampType())])
GUIDE_SCHEMA = T.StructType([T.StructField("week_start", T.DateType()), T.StructField("guide_url", T.StringType())])
COUNT_SCHEMA = T.StructType([
    T.StructField("week_start", T.DateType()), T.StructField("cards", T.LongType()), T.StructField("too_late", T.LongType()),
])


# ---- raw listings -> cleaned stage ---------------------------------------------------------

@dataclass
class ListingIngest:
    """Admit first sightings of (name, address) by row_no, parse them and keep those with a zip.

    It takes batches of ``first_sightings``. ``cleaned`` is the append-only cleaned stage. With ``repair_every`` seconds set, the city fill is rerun over everything
    ingested so far at most that often, always from the parsed cities, and written as a new
    version of ``repaired``.
    """

    root: str
    repair_every: float | None = None
    _last_repair: float = field(default=0.0, init=False)

    @property
    def parsed(self) -> BatchLog:
        return BatchLog(os.path.join(self.root, "parsed"))

    @property
    def cleaned(self) -> BatchLog:
        return BatchLog(os.path.join(self.root, "cleaned"))

    @property
    def repaired(self) -> str:
        return os.path.join(self.root, "repaired")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The parsed rows are written before the zip filter is applied, so the filter reads a
        # column instead of being pushed into the parse (which would parse every row twice).
        self.parsed.write(parsed_listings(new_rows(batch)).select(*CLEANED_COLUMNS), batch_id)
        self.cleaned.write(require_zip(self.parsed.read_batch(spark, batch_id)), batch_id)
        if self.repair_every is not None and time.monotonic() - self._last_repair >= self.repair_every:
            self.repair(spark)

    def ingested(self, spark: SparkSession) -> DataFrame:
        return self.cleaned.read(spark, CLEANED_SCHEMA)

    def repair(self, spark: SparkSession) -> None:
        """Fill cities over everything ingested so far and publish it as the repaired stage."""
        stage.write_version(fill_missing_city(self.ingested(spark)), self.repaired)
        self._last_repair = time.monotonic()

    def repaired_rows(self, spark: SparkSession) -> DataFrame:
        return stage.read_current(spark, self.repaired)


def ingest_listings(spark: SparkSession, source: DataFrame, root: str, repair_every: float | None = None) -> ListingIngest:
    """Run the ingest stream over everything available; with repairs, a final repair at the end."""
    job = ListingIngest(root, repair_every)
    first = first_sightings(source.select(*RAW_FIELDS, "row_no"), KEY, ["row_no"])
    run_available(first, job.handle, os.path.join(root, "checkpoint"), output_mode="update")
    if repair_every is not None:
        job.repair(spark)
    return job


# ---- guide pages -> raw listing stage ------------------------------------------------------

@dataclass
class GuideExtraction:
    """Append first sightings of cards from arriving guide pages to the raw stage.

    It takes batches of ``first_sightings`` and leaves out cards whose (name, address) is in ``known``, the
    raw stage as it stood.
    """

    root: str
    known: DataFrame

    @property
    def appended(self) -> BatchLog:
        return BatchLog(os.path.join(self.root, "raw_appended"))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.appended.write(anti_join_keys(new_rows(batch), self.known, KEY).select(*EXTRACTED_COLUMNS), batch_id)


def extract_guides(spark: SparkSession, source: DataFrame, known: DataFrame, root: str) -> DataFrame:
    """Run the extraction stream over everything available; returns all rows appended so far."""
    job = GuideExtraction(root, known)
    first = first_sightings(usable_cards(parse_guide_pages(source)), KEY, ["fetched_at", "page_id", "card_pos"])
    run_available(first, job.handle, os.path.join(root, "checkpoint"), output_mode="update")
    return job.appended.read(spark, EXTRACTED_SCHEMA)


# ---- enriched stage -> venue store ---------------------------------------------------------

@dataclass
class StoreUpsert:
    """Load each batch of enriched lines into the store left by the previous batch.

    The store version published by a batch carries that batch's id; a replayed batch whose id is
    not newer than the store's is skipped, so no batch takes effect twice. Rows dropped for a
    missing name are reported per batch, before the store changes.
    """

    store_root: str
    report_root: str

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        applied = stage.current_tag(spark, self.store_root)
        if applied is not None and applied.isdigit() and int(applied) >= batch_id:
            return

        def record(report: LoadReport) -> None:
            rows = [(batch_id, report.dropped_no_name, report.rejected)]
            BatchLog(self.report_root).write(
                spark.createDataFrame(rows, "batch bigint, dropped_no_name bigint, rejected bigint"), batch_id
            )

        report = load_listings(spark, batch, self.store_root, tag=str(batch_id), record=record)
        if report.version is None:
            current = stage.current_version(spark, self.store_root)
            stage.switch(spark, self.store_root, current, str(batch_id))


def upsert_stream(spark: SparkSession, source: DataFrame, store_root: str, root: str) -> DataFrame:
    store.create_store(spark, store_root)
    job = StoreUpsert(store_root, os.path.join(root, "reports"))
    run_available(source, job.handle, os.path.join(root, "checkpoint"))
    return store.read_store(spark, store_root)


# ---- place fetches -> enriched stage -------------------------------------------------------

@dataclass
class PlaceEnrichment:
    """Keep the current fetch of every place page, as fetches arrive.

    ``places`` holds one row per URL in buckets, so a batch reads and writes only the buckets of its own URLs. Its
    versions are tagged with the batch id, so a replay is skipped.
    """

    root: str

    @property
    def places(self) -> str:
        return os.path.join(self.root, "places")

    @property
    def enriched(self) -> str:
        return os.path.join(self.root, "enriched")

    def start(self, spark: SparkSession) -> None:
        if stage.current_version(spark, self.places) is None:
            empty = spark.createDataFrame([], PLACE_SCHEMA)
            buckets.publish(spark, self.places, *buckets.write(empty, self.places, buckets.Manifest(["url"], [None] * buckets.BUCKETS)), tag="-1")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if int(stage.current_tag(spark, self.places)) >= batch_id:
            return
        manifest = buckets.read_manifest(spark, self.places)
        fetched = materialize(latest_per_key(place_fields(parse_place_pages(batch, distinct=False)), "url").select(*PLACE_TYPES), "places")
        only = buckets.touched(manifest, fetched)
        current = buckets.read(spark, self.places, PLACE_SCHEMA, manifest, only).union(fetched)
        version, manifest = buckets.write(latest_per_key(current, "url"), self.places, manifest, only)
        buckets.publish(spark, self.places, version, manifest, tag=str(batch_id))

    def publish(self, cleaned: DataFrame) -> DataFrame:
        """Write the enriched stage: every listing with the fields of its current place page."""
        spark = cleaned.sparkSession
        places = buckets.read(spark, self.places, PLACE_SCHEMA, buckets.read_manifest(spark, self.places))
        stage.write_version(with_place_fields(cleaned, places), self.enriched)
        return stage.read_current(spark, self.enriched)


def enrich_stream(spark: SparkSession, cleaned: DataFrame, source: DataFrame, root: str) -> DataFrame:
    """Take in all place fetches available and publish the enriched stage, which is returned."""
    job = PlaceEnrichment(root)
    job.start(spark)
    run_available(source, job.handle, os.path.join(root, "checkpoint"))
    return job.publish(cleaned)


# ---- listings -> weekly figures ------------------------------------------------------------

@dataclass
class WeeklyCards:
    """Count cards and guides per week (UTC, from Monday) of their sighting, leaving out those that arrive too late.

    A card is too late if an earlier one (by row_no) was seen more than ``patience`` after it. That is decided row by row,
    not by a watermark that moves once a batch, so the figures don't depend on how the stream is cut. Each batch writes
    its latest sighting, its counts and guides per week, and the late rows in a table of their own.
    """

    root: str
    patience: dt.timedelta

    def log(self, name: str) -> BatchLog:
        return BatchLog(os.path.join(self.root, name))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("row_no", "scraped_at", "guide_url").repartitionByRange("row_no").withColumn("_part", F.spark_partition_id())
        rows = materialize(rows, "arrivals")
        parts = rows.groupBy("_part").agg(F.max("scraped_at").alias("_latest"))
        before = self.log("latest").read(spark, LATEST_SCHEMA, before=batch_id).agg(F.max("latest")).first()[0]
        earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        earlier_rows = Window.partitionBy("_part").orderBy("row_no").rowsBetween(Window.unboundedPreceding, -1)
        marks = parts.select("_part", F.greatest(F.max("_latest").over(earlier_parts), F.lit(before).cast("timestamp")).alias("_mark"))
        mark = F.greatest("_mark", F.max("scraped_at").over(earlier_rows))
        late = F.coalesce(F.col("scraped_at") < mark - F.lit(self.patience), F.lit(False))
        week = F.to_date(F.date_trunc("week", F.to_utc_timestamp("scraped_at", F.current_timezone()))).alias("week_start")
        judged = materialize(rows.join(marks, "_part").select("row_no", "scraped_at", "guide_url", week, late.alias("late")), "judged")
        self.log("too_late").write(judged.filter("late").drop("late"), batch_id)
        self.log("guides").write(judged.filter("not late and guide_url is not null").select("week_start", "guide_url").distinct(), batch_id)
        counts = judged.groupBy("week_start").agg(F.count_if(~F.col("late")).alias("cards"), F.count_if("late").alias("too_late"))
        self.log("counts").write(counts, batch_id)
        self.log("latest").write(parts.agg(F.max("_latest").alias("latest")), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        """(week_start, cards, guides, too_late) over all batches so far."""
        counts = self.log("counts").read(spark, COUNT_SCHEMA).groupBy("week_start").agg(F.sum("cards").alias("cards"), F.sum("too_late").alias("too_late"))
        guides = self.log("guides").read(spark, GUIDE_SCHEMA).distinct().groupBy("week_start").agg(F.count(F.lit(1)).alias("guides"))
        joined = counts.join(guides, "week_start", "left")
        return joined.select("week_start", "cards", F.coalesce("guides", F.lit(0)).alias("guides"), "too_late")


def count_weekly_cards(spark: SparkSession, source: DataFrame, root: str, patience: dt.timedelta = dt.timedelta(days=14)) -> DataFrame:
    job = WeeklyCards(root, patience)
    run_available(source, job.handle, os.path.join(root, "checkpoint"))
    return job.result(spark)
