"""What listing sightings tell over time: the page current at each, guides per venue, venues per month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

#: log2 of the registers of a monthly sketch: 128 KB, with a standard error of 0.3% after merging.
SKETCH_SIZE = 17


def as_of(rows: DataFrame, facts: DataFrame, key: str, time: str, valid_from: str, values: Sequence[str], id: str) -> DataFrame:
    """Each row's ``id`` with the ``values`` of the latest fact for its key that is not after its time, else NULLs.

    Facts of one time are ordered by ``values``. Both are sorted together by key and time and cut into even
    ranges, so a key with very many rows or facts spreads over many tasks and no row meets more than one fact. A range
    that begins in the middle of a key gets the last fact before it, one row for each range.
    """
    fact = F.struct(F.col(valid_from).alias("at"), *values)
    later = rows.select(F.col(key).alias("key"), F.col(time).alias("at"), F.lit(True).alias("asks"), F.col(id).alias("id"))
    earlier = facts.filter(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(valid_from).alias("at"), F.lit(False).alias("asks"), fact.alias("fact"))
    both = later.unionByName(earlier, allowMissingColumns=True)
    both = materialize(both.repartitionByRange("key", "at", "asks", "id").withColumn("part", F.spark_partition_id()), "as-of")

    earlier_parts = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("key", "part").agg(F.max("fact").alias("last")).withColumn("carried", F.max("last").over(earlier_parts))
    carried = carried.filter("carried is not null").drop("last")

    order = Window.partitionBy("part", "key").orderBy("at", "asks", "fact").rowsBetween(Window.unboundedPreceding, 0)
    filled = both.withColumn("fact", F.last("fact", ignorenulls=True).over(order)).filter("asks")
    found = filled.join(F.broadcast(carried), ["part", "key"], "left").withColumn("fact", F.coalesce("fact", "carried"))
    return found.select(F.col("id").alias(id), *[F.col(f"fact.{'at' if name == valid_from else name}").alias(name) for name in [valid_from, *values]])


def venue_guide_mentions(parsed: DataFrame) -> DataFrame:
    """Per (restaurant_name, cleaned_address): guides, sightings, first_seen and last_seen.

    Rows without either belong to no venue. Sightings are first added up per guide, so no task
    holds the guides of a venue one by one.
    """
    known = parsed.filter(F.col("restaurant_name").isNotNull() & F.col("cleaned_address").isNotNull())
    per_guide = known.groupBy("restaurant_name", "cleaned_address", "guide_url").agg(
        F.count(F.lit(1)).alias("n"), F.min("scraped_at").alias("first"), F.max("scraped_at").alias("last")
    )
    return per_guide.groupBy("restaurant_name", "cleaned_address").agg(
        F.count("guide_url").alias("guides"), F.sum("n").alias("sightings"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")
    )


def monthly_venues(parsed: DataFrame) -> DataFrame:
    """(month, venues): a sketch of the distinct venues sighted in each calendar month (UTC)."""
    known = parsed.filter(F.col("restaurant_name").isNotNull() & F.col("cleaned_address").isNotNull())
    month = F.to_date(F.date_trunc("month", F.to_utc_timestamp("scraped_at", F.current_timezone())))
    venue = F.concat("restaurant_name", F.lit("\0"), "cleaned_address")
    return known.groupBy(month.alias("month")).agg(F.hll_sketch_agg(venue, F.lit(SKETCH_SIZE)).alias("venues"))


def rolling_venues(monthly: DataFrame, windows: Sequence[int] = (1, 3, 12)) -> DataFrame:
    """(month, window_months, venues_est): distinct venues in the last months up to each month that has a sketch.

    Only the sketches are read. Merged, they count a venue seen in several months once.
    """
    length = F.explode(F.array(*map(F.lit, windows))).alias("window_months")
    ends = monthly.select("month", length)
    parts = monthly.select(F.col("month").alias("part"), "venues")
    within = (F.col("part") <= F.col("month")) & (F.col("part") > F.add_months("month", -F.col("window_months")))
    # One row a month on both sides.
    merged = ends.join(F.broadcast(parts), within).groupBy("month", "window_months").agg(F.hll_union_agg("venues").alias("venues"))
    return merged.select("month", "window_months", F.hll_sketch_estimate("venues").alias("venues_est"))


def place_staleness(cleaned: DataFrame, listings: DataFrame, place_pages: DataFrame) -> DataFrame:
    """Per lookup URL of cleaned listings: newest sighting, latest fetch and the seconds between them.

    ``cleaned`` has row_no and lookup_url. A listing is sighted wherever its stored name and address stand.
    """
    pair = ["restaurant_name", "address"]
    stored = listings.join(cleaned.select("row_no", "lookup_url"), "row_no").select(*[F.col(c).alias(f"_{c}") for c in pair], "lookup_url")
    newest = listings.groupBy(*pair).agg(F.max("scraped_at").alias("seen"))
    same = F.col("_restaurant_name").eqNullSafe(F.col("restaurant_name")) & F.col("_address").eqNullSafe(F.col("address"))
    sighted = stored.join(newest, same).groupBy("lookup_url").agg(F.max("seen").alias("newest_sighting"))
    fetched = place_pages.groupBy(F.col("url").alias("lookup_url")).agg(F.max("fetched_at").alias("latest_fetch"))
    lag = (F.unix_micros("newest_sighting") - F.unix_micros("latest_fetch")) / 1_000_000
    return sighted.join(fetched, "lookup_url", "left").select("lookup_url", "newest_sighting", "latest_fetch", lag.alias("stale_seconds"))
