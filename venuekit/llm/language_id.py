"""Language identification by rank-order profiles.

A profile lists the most frequent character n-grams of a language, most frequent first. A document
gets such a list too; its distance to a language is the sum, over its n-grams, of how many places
each one is away from its place in the language's list, or the list's length if it is not there.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField

from venuekit.llm.arrow_steps import with_columns

UNDETERMINED = "und"
PROFILE_LENGTH = 300
LONGEST_GRAM = 3


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The character n-grams of one whole text, as numbers, and their counts; none without a letter.

    Case is ignored and every run of other characters counts as one blank between words.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    points = np.where(letters()[points], points, 0)
    if not points.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    points = np.concatenate([[0], points, [0]])
    points = points[(points > 0) | np.append(True, points[:-1] > 0)]
    grams, parts = points, [points[points > 0]]
    for n in range(1, LONGEST_GRAM):
        grams = (grams[:-1] << 21) | points[n:]
        parts.append(grams)
    return np.unique(np.concatenate(parts), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, length: int = PROFILE_LENGTH) -> np.ndarray:
    """The ``length`` most frequent n-grams, most frequent first; ties by n-gram."""
    return grams[np.argsort(-counts, kind="stable")[:length]]


def learn_profiles(
    labelled: DataFrame, text: str = "text", language: str = "lang", id: str = "doc_id", sample_per_language: int = 1000
) -> dict[str, list[int]]:
    """The profile of every language, from about ``sample_per_language`` of its documents.

    The sample is drawn by a hash of ``id``, so it is the same on every run; rows without text or
    language are left out. Only the profiles reach the driver, not the counts behind them.
    """
    known = labelled.filter(F.col(text).isNotNull() & F.col(language).isNotNull()).select(id, text, language)
    sizes = known.groupBy(language).agg(F.count(F.lit(1)).alias("size"))
    place = F.pmod(F.xxhash64(F.col(id)), F.lit(1 << 30)) / float(1 << 30)
    # One row for each language, so the texts stay where they are.
    sample = known.join(F.broadcast(sizes), language).filter(place * F.col("size") < sample_per_language).select(language, text)

    def compute(texts: pa.Array) -> list[pa.Array]:
        counted = [gram_counts(t) for t in texts.to_pylist()]
        return [pa.array([c[k] for c in counted], pa.list_(pa.int64())) for k in (0, 1)]

    fields = [StructField(n, ArrayType(LongType())) for n in ("grams", "counts")]
    counted = with_columns(sample, text, fields, compute).select(language, F.inline(F.arrays_zip("grams", "counts")))
    totals = counted.groupBy(language, "grams").agg(F.sum("counts").alias("total"))
    order = Window.partitionBy(language).orderBy(F.desc("total"), "grams")
    ranked = totals.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= PROFILE_LENGTH)
    profiles: dict[str, list[int]] = {}
    for row in sorted(ranked.collect(), key=lambda r: (r[language], r.place)):
        profiles.setdefault(row[language], []).append(row.grams)
    return profiles


class Profiles:
    """Language profiles laid out for looking up the places of many n-grams at once."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.languages = sorted(profiles)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.places = np.full((len(self.languages), len(self.grams) + 1), -1, np.int64)
        for row, language in enumerate(self.languages):
            own = np.array(profiles[language], np.int64)
            self.places[row, np.searchsorted(self.grams, own)] = np.arange(len(own))

    def identify(self, text: str) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 to 1; ties go to the first by name."""
        own = most_frequent(*gram_counts(text))
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        places = np.where(self.grams[at] == own, self.places[:, at], -1)
        away = np.where(places < 0, PROFILE_LENGTH, np.abs(places - np.arange(len(own))))
        distances = away.sum(1)
        best = int(distances.argmin())
        return self.languages[best], 1 - float(distances[best]) / (PROFILE_LENGTH * len(own))


def identify(df: DataFrame, profiles: dict[str, list[int]], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` for each whole text.

    Texts that are null or have no letter get ``und`` and 0, as do all texts if there is no profile.
    Existing columns of these names are replaced.
    """
    shared = Profiles(profiles)

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [shared.identify(t or "") for t in texts.to_pylist()]
        return [pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]

    return with_columns(df, text, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], compute)


def remainder(id: Column, divisor: int) -> Column:
    """crc32 of the id's decimal text modulo ``divisor``: a fixed split of documents into folds."""
    return F.crc32(id.cast("string").cast("binary")) % divisor
