"""US address standardisation as Spark column expressions.

An address is split into street, city, two-letter state and zip by fixed rules:

1. full state names become postal codes anywhere in the text (``abbreviate_states``);
2. the text is split on commas into trimmed, non-empty parts (``address_tokens``);
3. the last part may give state and zip by four ordered rules and is then removed
   (``address_state_zip``);
4. with two or more parts left, the last is the city; the rest joined is the street
   (``address_city_street``);
5. the street gets number ranges and floor/suite numbers normalised (``normalize_street``).

Each step is a plain expression, so the whole parse runs inside whole-stage codegen; the steps
are materialised as separate projections so the long replacement chain is evaluated once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import STATE_CODES
from .text import DIGIT, WORD, WS, empty_to_null, strip_ws

ZIP = rf"{DIGIT}{{5}}(?:-{DIGIT}{{4}})?"
DC_ZIP = rf"\AD\.C\.{WS}*({ZIP})\z"
STATE_ZIP = rf"\A([A-Z]{{2}}){WS}*({ZIP})\z"
ZIP_WORD = rf"(?<!{WORD})({ZIP})(?!{WORD})"
# Two characters, one an upper-case letter and none a lower-case one: 'TX' and 'A1', not '12' or 'Tx'.
STATE_CODE = r"(?s)\A(?=.?\p{Lu})\P{Ll}{2}\z"
NUMBER_RANGE = rf"({DIGIT}+){WS}*&{WS}*({DIGIT}+[A-Za-z]?)"
UNIT_NUMBER = rf"(?iu)(?:(?<!{WORD})(?:floor|fl|ste|suite)|(?<={WORD})#){WS}*({DIGIT}+)"


ANY_STATE = rf"(?iu)(?<!{WORD})(?:{'|'.join(name for name, _ in STATE_CODES)})(?!{WORD})"

# Names that can still match once every earlier name in the order has been replaced. 'West
# Virginia' never can: its 'Virginia' is replaced first. No other name contains another as whole
# words or overlaps one, so one left-to-right pass over these names replaces exactly what the
# ordered sequence of replacements does.
_SINGLE_PASS_NAMES = [name for name, _ in STATE_CODES if name != "West Virginia"]
SINGLE_PASS = rf"(?iu)(?<!{WORD})({'|'.join(_SINGLE_PASS_NAMES)})(?!{WORD})"


def state_pattern(name: str) -> str:
    """Whole-word, case-insensitive match of a state name."""
    return rf"(?iu)(?<!{WORD}){name}(?!{WORD})"


def _ordered_replacements(address: Column) -> Column:
    out = address
    for name, code in STATE_CODES:
        out = F.regexp_replace(out, state_pattern(name), code)
    return out


def _single_pass_replacement(address: Column):
    """(replaced text, every match found in the code table) from one split and one extraction."""
    codes = F.create_map(*[x for name, code in STATE_CODES for x in (F.lit(name.lower()), F.lit(code))])
    found = F.regexp_extract_all(address, F.lit(SINGLE_PASS), 1)
    mapped = F.transform(found, lambda m: F.try_element_at(codes, F.lower(m)))
    between = F.split(address, SINGLE_PASS, -1)
    pieces = F.zip_with(between, F.concat(mapped, F.array(F.lit(""))), lambda text, code: F.concat(text, F.coalesce(code, F.lit(""))))
    return F.array_join(pieces, ""), ~F.exists(mapped, lambda c: c.isNull())


def abbreviate_states(address: Column, states: str = "all") -> Column:
    """Replace state names by their codes, one name after another in the fixed order.

    ``states='all'`` rewrites every whole-word occurrence, streets and cities included
    ('Washington St' becomes 'WA St'); ``states='tail'`` only rewrites names in the last comma
    part, where the state is written, and tries longer names first so 'West Virginia' is kept whole.

    Most addresses hold no state name and pay for one search. The others are rewritten in one
    pass; a match whose lower-case form is not in the code table (a Unicode case variant) takes
    the ordered sequence of 51 replacements instead.
    """
    if states == "all":
        fast, complete = _single_pass_replacement(address)
        rewritten = F.when(complete, fast).otherwise(_ordered_replacements(address))
        return F.when(address.rlike(ANY_STATE), rewritten).otherwise(address)
    if states != "tail":
        raise ValueError("states must be 'all' or 'tail'")
    head = F.regexp_extract(address, r"(?s)\A(.*,)[^,]*\z", 1)
    tail = F.regexp_replace(address, r"(?s)\A.*,", "")
    for name, code in sorted(STATE_CODES, key=lambda nc: -len(nc[0])):
        tail = F.regexp_replace(tail, state_pattern(name), code)
    return F.concat(head, tail)


def address_tokens(address_abbr: Column) -> Column:
    """Tidy white space around commas, split on commas, strip parts and drop empty ones."""
    tidy = F.regexp_replace(address_abbr, f"{WS}+,", ",")
    tidy = F.regexp_replace(tidy, f",{WS}+", ", ")
    parts = F.transform(F.split(tidy, ","), strip_ws)
    return F.coalesce(F.filter(parts, lambda p: p != ""), F.array().cast("array<string>"))


def with_state_zip(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Add state, zip, dc_city and rest (tokens with the last part popped when a rule matched)."""
    last = F.try_element_at(F.col(tokens), F.lit(-1))
    zip_in_part = F.regexp_extract(last, ZIP_WORD, 1)
    state_rest = strip_ws(F.replace(last, zip_in_part, F.lit("")))
    rule = (
        F.when(last.rlike(DC_ZIP), 1)
        .when(last.rlike(STATE_ZIP), 2)
        .when(zip_in_part != "", 3)
        .when(last.rlike(STATE_CODE), 4)
    )
    staged = df.withColumn("_last", last).withColumn("_rule", rule)
    last_c, rule_c = F.col("_last"), F.col("_rule")
    state = (
        F.when(rule_c == 1, F.lit("DC"))
        .when(rule_c == 2, F.regexp_extract(last_c, STATE_ZIP, 1))
        .when((rule_c == 3) & state_rest.rlike(STATE_CODE), state_rest)
        .when(rule_c == 4, last_c)
    )
    zip_code = (
        F.when(rule_c == 1, F.regexp_extract(last_c, DC_ZIP, 1))
        .when(rule_c == 2, F.regexp_extract(last_c, STATE_ZIP, 2))
        .when(rule_c == 3, F.regexp_extract(last_c, ZIP_WORD, 1))
    )
    n = F.size(F.col(tokens))
    rest = F.when(rule_c.isNotNull(), F.slice(F.col(tokens), 1, n - 1)).otherwise(F.col(tokens))
    return (
        staged.withColumn("state", state)
        .withColumn("zip", zip_code)
        .withColumn("dc_city", F.when(rule_c == 1, F.lit("WA")))
        .withColumn("rest", rest)
        .drop("_last", "_rule")
    )


def with_city_street(df: DataFrame) -> DataFrame:
    """Pop the city from ``rest`` when two or more parts remain; join the others as the street."""
    n = F.size("rest")
    city = F.when(n >= 2, F.element_at("rest", -1)).otherwise(F.col("dc_city"))
    city = F.when(city.isNull() & (F.col("state") == "DC"), F.lit("WA")).otherwise(city)
    remaining = F.when(n >= 2, F.slice("rest", 1, n - 1)).otherwise(F.col("rest"))
    return df.withColumn("city", city).withColumn("street", empty_to_null(F.array_join(remaining, ", ")))


def normalize_street(street: Column) -> Column:
    """'12 & 14B' becomes '12-14B'; floor, fl, ste, suite or a '#' after a word plus digits becomes '#N'."""
    s = F.regexp_replace(street, NUMBER_RANGE, "$1-$2")
    return F.regexp_replace(s, UNIT_NUMBER, "#$1")


def parse_address(df: DataFrame, address: str = "address", states: str = "all", keep: bool = False) -> DataFrame:
    """Add cleaned_address, city, state and zip parsed from ``address``.

    NULL, empty or comma-only addresses give four NULLs; any empty result is NULL. With
    ``keep=True`` the intermediate columns (address_abbr, tokens, dc_city, rest, street) stay.
    """
    staged = df.withColumn("address_abbr", abbreviate_states(F.col(address), states))
    staged = staged.withColumn("tokens", address_tokens(F.col("address_abbr")))
    staged = with_city_street(with_state_zip(staged))
    out = (
        staged.withColumn("cleaned_address", empty_to_null(normalize_street(F.col("street"))))
        .withColumn("city", empty_to_null(F.col("city")))
        .withColumn("state", empty_to_null(F.col("state")))
        .withColumn("zip", empty_to_null(F.col("zip")))
    )
    if not keep:
        out = out.drop("address_abbr", "tokens", "dc_city", "rest", "street")
    return out
