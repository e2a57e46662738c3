"""Rare spellings and the common word that each is one edit away from, by permuterm rotations.

A word closed by a terminator has as many rotations as characters. Skipping the last character of a rotation
leaves a prefix that tells the word's ending and beginning around one edited place. Words that differ by
a replaced character share such a prefix; a word that lacks the character altogether has it as a whole
rotation. Sorted by prefix, near words therefore stand next to each other, at most one for each letter of the
alphabet, and each group is scanned once without writing any pairs.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuekit.llm.arrow_steps import slices
from venuekit.session import materialize, ship_package
from venuekit.sources.store import number_keys

LETTERS = "A-Za-zÀ-ÿ"
TERMINATOR = "\0"
#: Prefixes of longer words are kept as hashes, so that a word of n letters needs no n x n characters.
LONGEST_PREFIX = 64
HELD_WORDS = 200_000
ROWS = 100_000

WHOLE, SKIPS_FIRST, SKIPS_REPEATED = range(3)


def count_words(docs: DataFrame, text: str = "text", least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n): runs of Latin letters in all texts with A-Z in lower case, and how often each occurs.

    Null texts have no words. Each task adds up its own words before the shuffle.
    """
    ship_package(docs.sparkSession)
    pattern = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def flushed(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                for value in part.column("text").drop_null().to_pylist():
                    counts.update(pattern.findall(value.encode("utf-8", "replace").lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield flushed(counts)
                    counts = Counter()
        yield flushed(counts)

    counted = docs.select(F.col(text).alias("text")).mapInArrow(run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def running_hashes(word: str) -> list[str]:
    """A hash of the first 0, 1, 2 and so on characters."""
    state, hashes = xxhash.xxh3_128(), []
    for character in ["", *word]:
        state.update(character.encode())
        hashes.append(state.hexdigest())
    return hashes


def rotations(word: str, skipped: int) -> list[str]:
    """All rotations of the closed word, each without its last ``skipped`` (0 or 1) characters.

    The one at place i holds what follows the skipped character i, the terminator and what precedes it.
    """
    size = len(word) - skipped
    if size <= LONGEST_PREFIX:
        return [word[i + skipped :] + TERMINATOR + word[:i] for i in range(size + 1)]
    before, after = running_hashes(word), running_hashes(word[::-1])
    return [after[size - i] + before[i] for i in range(size + 1)]


def prefixes(words: DataFrame) -> DataFrame:
    """(prefix, place, kind): each word's whole rotations and those that skip a character.

    A character equal to the one before it is told apart, as without either of them the word is the same.
    """
    ship_package(words.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(found, pa.string()), pa.array(places, pa.int64()), pa.array(kinds, pa.int8())], names=["prefix", "place", "kind"]
            )

        found, places, kinds = [], [], []
        for batch in batches:
            for word, place in zip(batch.column("word").to_pylist(), batch.column("place").to_pylist()):
                found += rotations(word, 0)
                kinds += [WHOLE] * (len(word) + 1)
                found += rotations(word, 1)
                kinds += [SKIPS_REPEATED if a == b else SKIPS_FIRST for a, b in zip(word, [None, *word])]
                places += [place] * (len(found) - len(places))
                if len(found) >= ROWS:
                    yield rows()
                    found, places, kinds = [], [], []
        yield rows()

    return words.select("word", "place").mapInArrow(run, "prefix string, place bigint, kind tinyint")


def near_words(words: DataFrame) -> DataFrame:
    """(place, n_near, best) for each of the words with a near one: how many, and the first of them.

    ``words`` has a ``place`` for each word. Two words are near if one inserted, deleted or replaced character
    makes them equal.
    """
    group = Window.partitionBy("prefix").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    whole, skipping, edits = (F.count_if(c).over(group) for c in (F.col("kind") == WHOLE, F.col("kind") != WHOLE, F.col("kind") == SKIPS_FIRST))
    first, second = F.min("place").over(group), F.nth_value("place", 2).over(group)
    scanned = prefixes(words).select(
        "place",
        F.when(F.col("kind") == WHOLE, edits)
        .otherwise(skipping - 1 + F.when(F.col("kind") == SKIPS_FIRST, whole).otherwise(0)).alias("near"),
        F.when(F.col("place") == first, second).otherwise(first).alias("other"),
    )
    return scanned.filter("other is not null").groupBy("place").agg(F.sum("near").alias("n_near"), F.min("other").alias("best"))


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of ``words`` (word, n), which holds a word once.

    ``form`` is the most frequent near word (of equals the first in code-point order) if it occurs at least
    ``times`` (2 or more) as often; ``root`` is where following the forms ends, the word itself if it has none.
    Rows without a word or count are left out; an empty word is near all words of one character.
    """
    if times < 2:
        raise ValueError("forms must be more frequent than their variants")
    counted = words.filter("word is not null and n > 0").select("word", "n")
    ordered = materialize(number_keys(counted.orderBy(F.desc("n"), "word")).withColumnRenamed("number", "place"), "words")
    near = materialize(
        ordered.join(near_words(ordered), "place", "left").select("place", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best"),
        "near-words",
    )
    other = ordered.select(F.col("place").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    variants = materialize(
        near.filter("best is not null").join(other, "best").filter(F.col("form_n") >= times * F.col("n")).select("place", "best", "form", "form_n"),
        "variants",
    )
    # Counts grow at least so many times at each step, which bounds the steps; each pass doubles those taken.
    most = ordered.agg(F.max("n")).first()[0] or 1
    ends = variants.select("place", F.col("best").alias("end"))
    for _ in range(math.ceil(math.log2(max(1, math.log(most, times)))) if most > 1 else 0):
        further = ends.select(F.col("place").alias("end"), F.col("end").alias("beyond"))
        ends = materialize(ends.join(further, "end", "left").select("place", F.coalesce("beyond", "end").alias("end")), "roots")
    roots = ends.join(ordered.select(F.col("place").alias("end"), F.col("word").alias("root")), "end").select("place", "root")
    return (
        near.drop("best").join(variants.drop("best"), "place", "left").join(roots, "place", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
    )
