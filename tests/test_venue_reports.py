"""Reports over the venue store and over sightings against plain computations. All rows are made up for the tests."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from venuekit.operators import nearby, reports, sightings, typed
from venuekit.schemas import STORE_COLUMNS, STORE_SCHEMA

UTC = dt.timezone.utc
START = dt.datetime(2025, 1, 1, tzinfo=UTC)


def _venues(spark, rows):
    """Store rows from dictionaries; absent text is NULL."""
    times = {"created_at": START, "updated_at": START, "restaurant_name": "N", "cleaned_address": "A"}
    return spark.createDataFrame([tuple((times | {"id": n} | row).get(c) for c in STORE_COLUMNS) for n, row in enumerate(rows, 1)], STORE_SCHEMA)


def _metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, p) for p in (a, b))
    x = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return int(2 * nearby.EARTH_RADIUS * math.asin(min(1, math.sqrt(x))) + 0.5)


def test_nearest_venues_equal_all_pairs(spark):
    rng = random.Random(6)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    points += [(40 + rng.gauss(0, 0.01), -100 + rng.gauss(0, 0.01)) for _ in range(150)]
    points += [(40.0, -100.0)] * 30 + [(10.0, 180.0), (10.0, -180.0), (10.001, -179.999), (90.0, 0.0), (90.0, 77.0), (-90.0, 5.0), (89.999, 180.0)]
    points = [(round(a, 6), round(b, 6)) for a, b in points]
    unusable = [("91", "0"), ("1", "-181"), ("n/a", "1"), (None, "1"), ("1e1", "2")]
    rows = [{"latitude": f" {a} ", "longitude": str(b)} for a, b in points] + [{"latitude": a, "longitude": b} for a, b in unusable]
    got = {}
    for r in nearby.nearest(_venues(spark, rows)).collect():
        got.setdefault(r.id, []).append((r["rank"], r.distance_m, r.neighbour_id))
    wanted = {}
    for n, point in enumerate(points, 1):
        near = sorted((_metres(point, other), m) for m, other in enumerate(points, 1) if m != n)[:5]
        wanted[n] = [(rank, *found) for rank, found in enumerate(near, 1)]
    assert {n: sorted(found) for n, found in got.items()} == wanted


def test_few_venues_have_fewer_neighbours(spark):
    rows = [{"latitude": "0", "longitude": "0"}, {"latitude": "0", "longitude": "180"}]
    got = sorted(tuple(r) for r in nearby.nearest(_venues(spark, rows)).collect())
    assert got == [(1, 1, 2, 20015114), (2, 1, 1, 20015114)]
    assert nearby.nearest(_venues(spark, rows[:1])).count() == 0
    assert nearby.nearest(_venues(spark, [])).count() == 0


def test_best_venues_of_each_city(spark):
    rng = random.Random(7)
    rows = [
        {"state": rng.choice(["TX", None]), "city": rng.choice(["A", "A", "A", "a", None]), "star_rating": rng.choice(["4", " 4.5", "x", None, "5"]),
         "number_of_reviews": rng.choice(["7", "-9", "12", None, "99999999999999999999"])}
        for _ in range(300)
    ]
    best = reports.top_venues_by_city(_venues(spark, rows))
    got = sorted((r.state or "", r.city, r["rank"], r.id) for r in best.collect())
    groups = {}
    for n, row in enumerate(rows, 1):
        if row["city"] and row["star_rating"] not in ("x", None):
            reviews = int(row["number_of_reviews"]) if row["number_of_reviews"] in ("7", "12") else -1
            groups.setdefault((row["state"] or "", row["city"]), []).append((-float(row["star_rating"]), -reviews, n))
    wanted = [(*place, rank, found[2]) for place, group in groups.items() for rank, found in enumerate(sorted(group)[:10], 1)]
    assert got == sorted(wanted)
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_every_subtotal_equals_its_own_grouping(spark):
    rng = random.Random(9)
    values = {"state": ["TX", "NY", None], "city": ["A", "B", None], "restaurant_category": ["Cafe", "Bar", None], "star_rating": ["4", "3.5", "-"],
              "number_of_reviews": ["3", "5", None]}
    venues = _venues(spark, [{c: rng.choice(v) for c, v in values.items()} for _ in range(200)])
    totals = [tuple(r) for r in reports.store_totals(venues).collect()]
    expected = []
    for level, place in (("all", []), ("state", ["state"]), ("city", ["state", "city"])):
        for by_category in (False, True):
            keys = place + ["restaurant_category"] * by_category
            for r in reports.category_rating_summary(venues.select("*").withColumn("restaurant_category", F.struct(F.lit(1).alias("one"), *keys))).collect():
                group = r.restaurant_category.asDict()
                expected.append((level, by_category, *(group.get(c) for c in ("state", "city", "restaurant_category")), *r[1:]))
    assert sorted(map(repr, totals)) == sorted(map(repr, expected))
    assert reports.store_totals(venues.limit(0)).count() == 0


def test_covered_cities_of_a_chain(spark):
    schema = "restaurant_name string, cleaned_address string, state string, city string"
    cleaned = [("A", "1", "TX", "X"), ("A", "2", None, "X"), ("A", "3", "TX", None), ("B", "1", "TX", "X"), ("B", "1", "NY", "X"), ("C", "1", "TX", None), ("C", "2", "TX", None),
               ("D", "1", "TX", "X"), ("D", "2", "TX", "Y"), (None, "1", "TX", "X"), (None, "2", "TX", "X")]
    enriched = [("A", "9", None, "X"), ("A", "9", None, "X"), ("B", "1", "TX", "X"), ("A", "1", "TX", "x"), ("C", "1", "TX", None)]
    got = reports.chain_city_coverage(spark.createDataFrame(cleaned, schema), spark.createDataFrame(enriched, schema))
    assert sorted(tuple(r) for r in got.collect()) == [("A", 2, 1, 0.5), ("C", 0, 0, None), ("D", 2, 0, 0.0)]


def test_latest_fact_at_each_time(spark):
    rng = random.Random(10)
    hours = lambda n: START + dt.timedelta(hours=n)
    rows = [(n, rng.choice(["a", "a", "a", "b", "c", None]), hours(rng.randrange(200))) for n in range(600)]
    facts = [(rng.choice(["a", "b", "d", None]), hours(rng.randrange(200)), n, rng.choice([None, 1.5])) for n in range(150)]
    facts += facts[:20]
    left = spark.createDataFrame(rows, "row_no long, url string, seen timestamp")
    right = spark.createDataFrame(facts, "url string, fetched timestamp, page_id long, rating double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sightings.as_of(left, right, "url", "seen", "fetched", ["page_id", "rating"], "row_no").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    def current(url, seen):
        return max(((at, page, rating) for u, at, page, rating in facts if u == url and u is not None and at <= seen), key=lambda f: f[:2], default=(None,) * 3)

    naive = lambda r: (r.row_no, r.fetched and r.fetched.astimezone(UTC), r.page_id, r.rating)
    assert sorted(map(naive, got)) == [(n, *current(url, seen)) for n, url, seen in rows]


def test_guides_of_each_venue(spark):
    schema = "restaurant_name string, cleaned_address string, guide_url string, scraped_at timestamp"
    days = [START + dt.timedelta(days=n) for n in range(5)]
    rows = [("A", "1", "g", days[3]), ("A", "1", "g", days[1]), ("A", "1", "h", days[2]), ("A", "1", None, days[4]), ("a", "1", None, days[0]), (None, "1", "g", days[0])]
    got = sightings.venue_guide_mentions(spark.createDataFrame(rows, schema)).select("restaurant_name", "guides", "sightings", F.datediff("last_seen", "first_seen"))
    assert sorted(tuple(r) for r in got.collect()) == [("A", 2, 4, 3), ("a", 0, 1, 0)]


def test_merged_sketches_count_within_two_percent(spark):
    rng = random.Random(11)
    months = [dt.datetime(2024 + n // 12, n % 12 + 1, 15, tzinfo=UTC) for n in range(15) if n != 6]
    seen = [(f"v{rng.randrange(6000)}", "1", at) for at in months[:-1] for _ in range(2500)] + [(f"v{n}", "1", months[-1]) for n in range(60)]
    rows = spark.createDataFrame(seen, "restaurant_name string, cleaned_address string, scraped_at timestamp")
    got = {(r.month, r.window_months): r.venues_est for r in sightings.rolling_venues(sightings.monthly_venues(rows.union(rows))).collect()}
    number = lambda day: day.year * 12 + day.month
    assert len(got) == 3 * len(months)
    for (month, length), estimate in got.items():
        exact = len({name for name, _, at in seen if 0 <= number(month) - number(at) < length})
        assert abs(estimate - exact) <= (0.02 * exact if exact >= 100 else 0)


def test_staleness_of_place_pages(spark):
    day = lambda n: START + dt.timedelta(days=n)
    listings = spark.createDataFrame(
        [(1, "A", "x", day(1)), (2, "A", "x", day(9)), (3, "A", "y", day(20)), (4, "B", "x", day(3))],
        "row_no long, restaurant_name string, address string, scraped_at timestamp",
    )
    cleaned = spark.createDataFrame([(1, "u"), (4, "w")], "row_no long, lookup_url string")
    pages = spark.createDataFrame([("u", day(2)), ("u", day(10)), ("u", day(10)), ("z", day(1))], "url string, fetched_at timestamp")
    got = {r.lookup_url: r.stale_seconds for r in sightings.place_staleness(cleaned, listings, pages).collect()}
    assert got == {"u": -86400.0, "w": None}


def test_typed_cells_and_unreadable_ones(spark):
    links = [{"text": "it's", "url": "/m"}, {"text": 'a "b" \'c\'\n', "url": ""}]
    rows = [
        {"star_rating": " 4.5 ", "number_of_reviews": "12", "latitude": "-1", "embedded_links": repr(links), "pets": "a, b, a", "crowd": "a,b"},
        {"star_rating": "4,5", "number_of_reviews": "-1", "latitude": None, "longitude": "", "embedded_links": "[{'text': 'x'}]"},
        {"embedded_links": "[]"}, {"embedded_links": '[{"text": "x", "url": "y"}]'},
    ]
    venues = _venues(spark, rows)
    table = typed.typed_venues(venues)
    got = {r.id: r for r in table.collect()}
    assert (got[1].star_rating, got[1].number_of_reviews, got[1].latitude, got[1].pets, got[1].crowd) == (4.5, 12, -1.0, ["a", "b", "a"], ["a,b"])
    assert [link.asDict() for link in got[1].embedded_links] == links
    assert got[3].embedded_links == [] and got[3].pets is None
    unreadable = {1: [], 2: ["embedded_links", "star_rating", "number_of_reviews", "longitude"], 3: [], 4: ["embedded_links"]}
    assert {n: r.unreadable for n, r in got.items()} == unreadable
    cells = {(r.id, r.column_name): r.text for r in typed.unreadable_cells(venues, table).collect()}
    assert len(cells) == 5 and cells[2, "star_rating"] == "4,5" and cells[2, "longitude"] == ""
