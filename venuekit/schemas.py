"""Column lists, Spark schemas and fixed vocabularies shared by every stage."""

from __future__ import annotations

from pyspark.sql import types as T

LINK = T.StructType([T.StructField("text", T.StringType()), T.StructField("url", T.StringType())])
LINKS = T.ArrayType(LINK)

# Placeholder written by the extractor when a card field is absent, per raw field.
PLACEHOLDERS = {
    "restaurant_name": "Name Not Found",
    "restaurant_description": "Description Not Found",
    "address": "Address Not Found",
    "phone": "Phone Not Found",
    "website": "Website Not Found",
    "google_maps_link": "Google Maps Link Not Found",
    "venue_id": "Venue ID Not Found",
}

# Placeholder the place lookup writes for a missing place field.
NOT_AVAILABLE = "Not available"

# Raw listing fields in stage-file order.
RAW_FIELDS = [
    "restaurant_name",
    "address",
    "restaurant_description",
    "phone",
    "website",
    "google_maps_link",
    "embedded_links",
    "venue_id",
]

# Cleaned listing columns (raw fields plus the four parsed address columns) and lineage.
CLEANED_COLUMNS = [
    "restaurant_name",
    "address",
    "restaurant_description",
    "phone",
    "website",
    "google_maps_link",
    "embedded_links",
    "venue_id",
    "cleaned_address",
    "city",
    "state",
    "zip",
    "row_no",
]

# Known attribute sections of a place page: display title and column name, in column order.
SECTION_TITLES = [
    ("Accessibility", "accessibility"),
    ("Service options", "service_options"),
    ("Highlights", "highlights"),
    ("Popular for", "popular_for"),
    ("Offerings", "offerings"),
    ("Dining options", "dining_options"),
    ("Amenities", "amenities"),
    ("Atmosphere", "atmosphere"),
    ("Planning", "planning"),
    ("Payments", "payments"),
    ("Parking", "parking"),
    ("Pets", "pets"),
    ("Children", "children"),
    ("Crowd", "crowd"),
    ("From the business", "from_the_business"),
]
SECTION_COLUMNS = [c for _, c in SECTION_TITLES]

PLACE_FIELDS = [
    "star_rating",
    "number_of_reviews",
    "restaurant_category",
    "price_range",
    "latitude",
    "longitude",
    *SECTION_COLUMNS,
    "doesnt_offer",
]

ENRICHED_COLUMNS = CLEANED_COLUMNS + PLACE_FIELDS

CLEANED_SCHEMA = T.StructType(
    [T.StructField(c, LINKS if c == "embedded_links" else T.LongType() if c == "row_no" else T.StringType()) for c in CLEANED_COLUMNS]
)

# Spark SQL types of the place fields attached by enrichment.
PLACE_FIELD_TYPES = {
    "star_rating": "double",
    "number_of_reviews": "bigint",
    "restaurant_category": "string",
    "price_range": "string",
    "latitude": "double",
    "longitude": "double",
    **{c: "array<string>" for c in SECTION_COLUMNS},
    "doesnt_offer": "array<string>",
}

# Raw listing rows extracted from guide pages, with the page and card they came from.
EXTRACTED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["restaurant_name", "address", "restaurant_description", "phone", "website", "google_maps_link"]]
    + [T.StructField("embedded_links", LINKS), T.StructField("venue_id", T.StringType()),
       T.StructField("page_id", T.LongType()), T.StructField("card_pos", T.IntegerType())]
)

# The 34 text columns of the enriched stage file and of the venue store, in stage order.
STAGE_COLUMNS = [
    "restaurant_name",
    "restaurant_description",
    "address",
    "phone",
    "website",
    "google_maps_link",
    "cleaned_address",
    "city",
    "state",
    "zip",
    "embedded_links",
    "venue_id",
    "star_rating",
    "number_of_reviews",
    "restaurant_category",
    "price_range",
    "latitude",
    "longitude",
    *SECTION_COLUMNS,
    "doesnt_offer",
]

STORE_KEY = ["restaurant_name", "cleaned_address"]
STORE_COLUMNS = ["id", "created_at", "updated_at", *STAGE_COLUMNS]

STORE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("created_at", T.TimestampType(), False),
        T.StructField("updated_at", T.TimestampType(), False),
        *[T.StructField(c, T.StringType(), c not in STORE_KEY) for c in STAGE_COLUMNS],
    ]
)

# Display headers of the CSV stage files (the names a spreadsheet user sees).
STAGE_HEADERS = {
    "restaurant_name": "Restaurant Name",
    "restaurant_description": "Restaurant Description",
    "address": "Address",
    "phone": "Phone",
    "website": "Website",
    "google_maps_link": "Google Maps Link",
    "cleaned_address": "Cleaned Address",
    "city": "City",
    "state": "State",
    "zip": "Zip",
    "embedded_links": "Embedded Links",
    "venue_id": "Venue ID",
    "star_rating": "Star Rating",
    "number_of_reviews": "Number of Reviews",
    "restaurant_category": "Restaurant Category",
    "price_range": "Price Range",
    "latitude": "Latitude",
    "longitude": "Longitude",
    **{c: t for t, c in SECTION_TITLES},
    "doesnt_offer": "Doesnt Offer",
}

# US states and DC with their postal codes, in the order the replacements are applied:
# the fifty states alphabetically, then the District of Columbia.
STATE_CODES = [
    ("Alabama", "AL"), ("Alaska", "AK"), ("Arizona", "AZ"), ("Arkansas", "AR"),
    ("California", "CA"), ("Colorado", "CO"), ("Connecticut", "CT"), ("Delaware", "DE"),
    ("Florida", "FL"), ("Georgia", "GA"), ("Hawaii", "HI"), ("Idaho", "ID"),
    ("Illinois", "IL"), ("Indiana", "IN"), ("Iowa", "IA"), ("Kansas", "KS"),
    ("Kentucky", "KY"), ("Louisiana", "LA"), ("Maine", "ME"), ("Maryland", "MD"),
    ("Massachusetts", "MA"), ("Michigan", "MI"), ("Minnesota", "MN"), ("Mississippi", "MS"),
    ("Missouri", "MO"), ("Montana", "MT"), ("Nebraska", "NE"), ("Nevada", "NV"),
    ("New Hampshire", "NH"), ("New Jersey", "NJ"), ("New Mexico", "NM"), ("New York", "NY"),
    ("North Carolina", "NC"), ("North Dakota", "ND"), ("Ohio", "OH"), ("Oklahoma", "OK"),
    ("Oregon", "OR"), ("Pennsylvania", "PA"), ("Rhode Island", "RI"), ("South Carolina", "SC"),
    ("South Dakota", "SD"), ("Tennessee", "TN"), ("Texas", "TX"), ("Utah", "UT"),
    ("Vermont", "VT"), ("Virginia", "VA"), ("Washington", "WA"), ("West Virginia", "WV"),
    ("Wisconsin", "WI"), ("Wyoming", "WY"), ("District of Columbia", "DC"),
]

GUIDE_HOST = "https://www.tablenotes.example"
MAPS_SEARCH_PREFIX = "https://maps.placefinder.example/maps/search/"
