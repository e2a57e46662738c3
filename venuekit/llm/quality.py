"""Quality rules: word statistics, and how far a text's distributions are from those of real languages.

Each document gets two histograms: of character classes and of common function words. They are
compared with the average histograms of every language in the corpus by Jensen-Shannon distance.
Running prose in a known language is close to one of them; tables, shouting, symbol noise and
machine output are far from all. Short texts scatter more: the allowed distance of common words widens
as texts get shorter, and a minimum length guards the comparison of characters.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField

from venuekit.llm.arrow_steps import with_columns
from venuekit.session import materialize

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"

#: The most frequent function words of common web languages.
COMMON_WORDS = {
    "en": "the of and to in a is that it for on was be with as by this from or are".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur ce".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo".split(),
}
WORD_BINS = {w: i for i, w in enumerate(dict.fromkeys(w for words in COMMON_WORDS.values() for w in words))}
CHAR_CLASSES = ("lower", "upper", "digit", "blank", "line end", "sentence mark", "symbol", "control", "two-byte", "longer")


def _byte_classes() -> np.ndarray:
    """The character class of each UTF-8 byte; bytes inside a character count with its first one."""
    table = np.full(256, len(CHAR_CLASSES), np.uint8)
    table[:128] = CHAR_CLASSES.index("control")
    table[0x21:0x7F] = CHAR_CLASSES.index("symbol")
    for name, members in (
        ("lower", range(ord("a"), ord("z") + 1)),
        ("upper", range(ord("A"), ord("Z") + 1)),
        ("digit", range(ord("0"), ord("9") + 1)),
        ("blank", b" \t"),
        ("line end", b"\n\r"),
        ("sentence mark", b".,;:!?'\"()-"),
        ("two-byte", range(0xC0, 0xE0)),
        ("longer", range(0xE0, 0x100)),
    ):
        table[list(members)] = CHAR_CLASSES.index(name)
    return table


BYTE_CLASSES = _byte_classes()
BINS = len(CHAR_CLASSES) + len(WORD_BINS) + 1


@dataclass(frozen=True)
class Rules:
    """Limits of the verdict; distances are Jensen-Shannon distances with base 2, from 0 to 1."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_char_distance: float = 0.25
    max_word_distance: float = 0.305
    min_chars_to_compare: int = 500
    #: Languages are learned from texts of this many words; shorter ones may be farther from them.
    min_words_to_compare: int = 150
    #: How fast the square of the allowed word distance grows with 1 / words in shorter texts. Of prose cut
    #: to 50 words, about one text in 200 lies beyond.
    word_scatter: float = 1.4


def repeated_words(words: list[str]) -> int:
    """How many words lie in a three-word window that occurs at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def repeated_lines(text: str) -> int:
    """How many lines with a word are equal to an earlier line."""
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return len(lines) - len(set(lines))


def measure(text: str) -> tuple[list[int], np.ndarray]:
    """(words, characters in words, symbols, repeated lines, repeated words) and the histogram of one text."""
    words = WORDS.findall(text)
    stats = [len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), repeated_lines(text), repeated_words(words)]
    histogram = np.zeros(BINS, np.int32)
    octets = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    classes = np.bincount(BYTE_CLASSES[octets], minlength=len(CHAR_CLASSES) + 1)
    histogram[: len(CHAR_CLASSES)] = classes[: len(CHAR_CLASSES)]
    found = np.fromiter((WORD_BINS.get(w, len(WORD_BINS)) for w in text.lower().split()), np.int64)
    histogram[len(CHAR_CLASSES) :] = np.bincount(found, minlength=len(WORD_BINS) + 1)
    return stats, histogram


STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def add_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the word statistics and the histogram of every whole text; null counts as empty."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        measured = [measure(t or "") for t in texts.to_pylist()]
        stats = np.array([s for s, _ in measured], np.int64).reshape(-1, len(STATS))
        flat = np.concatenate([h for _, h in measured]) if measured else np.zeros(0, np.int32)
        ends = np.arange(len(measured) + 1, dtype=np.int32) * BINS
        return [*map(pa.array, stats.T.copy()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))]

    fields = [StructField(n, LongType()) for n in STATS] + [StructField("histogram", ArrayType(IntegerType(), False))]
    return with_columns(df, text, fields, compute)


def shares(histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's character classes and common words as two distributions."""
    chars, words = np.split(histograms.astype(float), [len(CHAR_CLASSES)], axis=1)
    return tuple(x / np.maximum(x.sum(1, keepdims=True), 1e-300) for x in (chars, words))


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, base 2, over the last axis."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.clip(terms.sum(-1) / 2, 0, 1))


def language_references(measured: DataFrame, language: str, rules: Rules) -> np.ndarray:
    """The average distributions of each language, over all its documents long enough to compare.

    Every document weighs the same. Only one row of sums per language reaches the driver.
    """
    counted = measured.filter(F.col(language).isNotNull() & (F.col("n_words") >= rules.min_words_to_compare))
    chars = F.slice("histogram", 1, len(CHAR_CLASSES))
    words = F.slice("histogram", len(CHAR_CLASSES) + 1, BINS)
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, x: a + x)
    share = lambda part: F.transform(part, lambda x: x / total(part))
    bins = counted.select(language, F.posexplode(F.concat(share(chars), share(words))).alias("bin", "share"))
    sums = bins.groupBy(language, "bin").agg(F.avg("share").alias("share"))
    rows = sums.groupBy(language).agg(F.array_sort(F.collect_list(F.struct("bin", "share"))).alias("bins")).collect()
    return np.array([[b.share for b in r.bins] for r in sorted(rows, key=lambda r: r[language])]).reshape(-1, BINS)


def judge(
    docs: DataFrame, text: str = "text", language: str = "lang", rules: Rules = Rules(), keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """The ``keep`` columns, the statistics, ``base_failed``, ``kept`` and both distances for each document.

    ``base_failed``: too few words, or too many of them in repeated windows. ``kept``: neither that
    nor farther than allowed for its length from every language. Without
    any language to compare with, distances are 0. Null texts have no words and fail; repeated rows each give a row.
    """
    columns = list(dict.fromkeys([*keep, language, text]))
    measured = materialize(add_measures(docs.select(*columns), text).drop(text), "quality")
    references = language_references(measured, language, rules)

    def compute(column: pa.Array) -> list[pa.Array]:
        rows = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, BINS)
        result = []
        for own, known in zip(shares(rows), shares(references)):
            distances = [jensen_shannon(own, reference) for reference in known]
            result.append(pa.array(np.min(distances, axis=0) if distances else np.zeros(len(rows))))
        return result

    fields = [StructField("char_distance", DoubleType()), StructField("word_distance", DoubleType())]
    compared = with_columns(measured, "histogram", fields, compute)
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col("n_words")
    )
    odd_chars = (F.col("word_chars") >= rules.min_chars_to_compare) & (F.col("char_distance") > rules.max_char_distance)
    shortness = 1 / F.least(F.greatest("n_words", F.lit(1)), F.lit(rules.min_words_to_compare)) - 1 / rules.min_words_to_compare
    odd_words = F.col("word_distance") > F.sqrt(rules.max_word_distance**2 + rules.word_scatter * shortness)
    return compared.select(
        *keep, *STATS, failed.alias("base_failed"), (~(failed | odd_chars | odd_words)).alias("kept"), "char_distance", "word_distance"
    )
