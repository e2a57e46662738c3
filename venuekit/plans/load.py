"""Loading the enriched stage into the venue store."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import WS_RE2, is_blank
from ..operators.cleaning import nullify_missing, require_name
from ..operators.dedup import first_per_group
from ..schemas import NOT_AVAILABLE, PLACEHOLDERS, SECTION_COLUMNS, STAGE_COLUMNS, STORE_KEY
from ..session import materialize
from ..sources import stage, store


def scrubbed(enriched: DataFrame) -> DataFrame:
    """Enriched rows with a name, blank and 'Not available' cells turned into NULL."""
    return nullify_missing(require_name(enriched), STAGE_COLUMNS)


def constraint_check(scrubbed_rows: DataFrame, order: str = "line_no") -> DataFrame:
    """Lines that break the key before an upsert: 'null_key', or 'superseded' by a later line.

    A line is superseded when a larger ``order`` value carries the same exact key; the latest
    line per key is found with a partial aggregate and compared back by a key join.
    """
    null_key = F.col("restaurant_name").isNull() | F.col("cleaned_address").isNull()
    latest = (
        scrubbed_rows.filter(~null_key).groupBy(*STORE_KEY).agg(F.max(order).alias("_latest"))
        .select(F.col("restaurant_name").alias("_n"), F.col("cleaned_address").alias("_a"), "_latest")
    )
    keyed = scrubbed_rows.filter(~null_key).join(
        latest, (F.col("restaurant_name") == F.col("_n")) & (F.col("cleaned_address") == F.col("_a"))
    )
    superseded = keyed.filter(F.col(order) < F.col("_latest")).select(order, F.lit("superseded").alias("reason"))
    nulls = scrubbed_rows.filter(null_key).select(order, F.lit("null_key").alias("reason"))
    return nulls.unionByName(superseded)


# SQL stating the result (checked with DuckDB in the tests): lines that break the store key after scrubbing, with the reason.
CONSTRAINT_CHECK_SQL = """
WITH s AS (
  SELECT line_no,
         CASE WHEN regexp_full_match(restaurant_name, '{ws}*') OR restaurant_name = 'Not available' THEN NULL ELSE restaurant_name END AS n,
         CASE WHEN regexp_full_match(cleaned_address, '{ws}*') OR cleaned_address = 'Not available' THEN NULL ELSE cleaned_address END AS a
  FROM enriched_rows WHERE restaurant_name IS NOT NULL
), k AS (
  SELECT line_no, n, a, max(line_no) OVER (PARTITION BY n, a) AS latest FROM s WHERE n IS NOT NULL AND a IS NOT NULL
)
SELECT line_no, 'null_key' AS reason FROM s WHERE n IS NULL OR a IS NULL
UNION ALL
SELECT line_no, 'superseded' AS reason FROM k WHERE line_no < latest
""".format(ws=WS_RE2)


def upsert_batch(scrubbed_rows: DataFrame, order: str = "line_no") -> DataFrame:
    """One row per key (NULL keys dropped): the row with the largest ``order``."""
    keyed = scrubbed_rows.filter(F.col("restaurant_name").isNotNull() & F.col("cleaned_address").isNotNull())
    return first_per_group(keyed, STORE_KEY, [order], descending=True).select(*STAGE_COLUMNS)


@dataclass
class LoadReport:
    version: str | None
    dropped_no_name: int
    rejected: int
    superseded: int = 0
    loaded: int = 0


def load_listings(
    spark: SparkSession, enriched: DataFrame, store_root: str, quarantine_root: str | None = None, tag: str | None = None,
    record: Callable[[LoadReport], None] | None = None,
) -> LoadReport:
    """Load the enriched stage into the store: scrub, reject, keep the latest line per key, merge.

    Creates the store if absent, counts rows dropped for having no name, writes rejected lines
    to the quarantine stage and publishes the merged store as a new version. An empty input
    leaves the store unchanged. ``record`` gets the counts before the store changes, so a load that
    took effect has always been reported.
    """
    store.create_store(spark, store_root)
    rows = scrubbed(enriched)
    if quarantine_root is not None:
        stage.write_version(constraint_check(rows).filter(F.col("reason") == "null_key"), quarantine_root)
    named = F.col("restaurant_name").isNotNull()
    usable = ~is_blank(F.col("restaurant_name")) & (F.col("restaurant_name") != NOT_AVAILABLE)
    usable = usable & ~is_blank(F.col("cleaned_address")) & (F.col("cleaned_address") != NOT_AVAILABLE)
    figures = enriched.agg(
        F.count_if(~named).alias("dropped"),
        F.count_if(named & ~F.coalesce(usable, F.lit(False))).alias("rejected"),
        F.count_if(named & F.coalesce(usable, F.lit(False))).alias("loadable"),
    ).first()
    dropped, rejected = figures["dropped"], figures["rejected"]
    if record is not None:
        record(LoadReport(None, dropped, rejected))
    if figures["loadable"] == 0:
        return LoadReport(None, dropped, rejected)
    batch = materialize(upsert_batch(rows), "load")
    loaded = batch.count()
    version = store.load(spark, store_root, batch, tag)
    return LoadReport(version, dropped, rejected, figures["loadable"] - loaded, loaded)


def load_outcomes(spark: SparkSession, enriched: DataFrame, store_root: str) -> DataFrame:
    """Load the enriched stage and count what became of its rows, as (outcome, rows).

    'no_name' and 'null_key' rows were not loaded, 'superseded' ones gave way to a later row of their key. The others are
    'inserted', 'updated' or 'unchanged', by whether one of the 34 data columns changed in the store.
    """
    store.create_store(spark, store_root)
    before = stage.current_version(spark, store_root)
    report = load_listings(spark, enriched, store_root)
    changed = {}
    if report.version is not None:
        counts = store.changes(spark, store_root, before, report.version).groupBy("change").count()
        changed = {row["change"]: row["count"] for row in counts.collect()}
    inserted, updated = changed.get("inserted", 0), changed.get("updated", 0)
    rows = {
        "no_name": report.dropped_no_name, "null_key": report.rejected, "superseded": report.superseded,
        "inserted": inserted, "updated": updated, "unchanged": report.loaded - inserted - updated,
    }
    return spark.createDataFrame(list(rows.items()), "outcome string, rows bigint")


def load_history(spark: SparkSession, loads: Iterable[DataFrame], store_root: str) -> DataFrame:
    """Load several stages one after the other, and list what each changed in the store.

    One row for each key that a load inserted or updated: the key, the load's number (from 1) as ``version``, ``change`` and
    ``changed_columns`` as in ``store.changes``. Each load leaves a version of the store; comparing two
    of them reads only the buckets that the later one wrote.
    """
    store.create_store(spark, store_root)
    parts = []
    for number, rows in enumerate(loads, 1):
        before = stage.current_version(spark, store_root)
        report = load_listings(spark, rows, store_root)
        changes = store.changes(spark, store_root, before, report.version or before)
        parts.append(changes.select(*STORE_KEY, F.lit(number).alias("version"), "change", "changed_columns"))
    return reduce(DataFrame.union, parts)


# Fields whose missing value the compatibility export writes as 'Not available'.
NOT_AVAILABLE_FIELDS = ["star_rating", "number_of_reviews", "restaurant_category", "latitude", "longitude", *SECTION_COLUMNS]


def export_layout(store_rows: DataFrame) -> DataFrame:
    """The 34 stage columns as text, with each field's placeholder in place of NULL."""
    def cell(c):
        if c in PLACEHOLDERS:
            fill = F.lit(PLACEHOLDERS[c])
        elif c in NOT_AVAILABLE_FIELDS:
            fill = F.lit(NOT_AVAILABLE)
        else:
            fill = F.lit("")
        return F.coalesce(F.col(c).cast("string"), fill).alias(c)

    return store_rows.select(*[cell(c) for c in STAGE_COLUMNS])
