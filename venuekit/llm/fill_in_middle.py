"""Fill-in-the-middle texts: cut a text in three and move its middle to the end.

Cuts fall between words or code points, while texts are bytes in UTF-8. An index of the
exceptions converts between both: it records only the characters of several bytes and how many bytes they have in
excess, so a binary search gives the shift at any place and plain ASCII text needs no index at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from venuekit.llm.arrow_steps import slices
from venuekit.session import ship_package

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
PLAIN, SUFFIX_FIRST, PREFIX_FIRST = "plain", "spm", "psm"
INFO = StructType([
    StructField("units", LongType()), StructField("form", StringType()),
    StructField("prefix_chars", LongType()), StructField("middle_chars", LongType()),
])

#: For each byte whether it is ASCII white space, and how many bytes its character has beyond one.
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
EXCESS = np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), side="right")


class MultibyteIndex:
    """Places of the characters with several bytes, and the excess bytes up to each."""

    def __init__(self, octets: np.ndarray):
        self.starts = np.flatnonzero(octets >= 0xC0)
        self.excess = np.concatenate([[0], np.cumsum(EXCESS[octets[self.starts]])])

    def chars(self, offset: int) -> int:
        """How many code points end at or before a byte offset between two of them."""
        return int(offset - self.excess[np.searchsorted(self.starts, offset)])

    def offset(self, chars: int) -> int:
        """The byte offset after so many code points."""
        return int(chars + self.excess[np.searchsorted(self.starts - self.excess[:-1], chars)])


def word_ends(octets: np.ndarray) -> np.ndarray:
    """Byte offsets after each word with the white space before it; white space at the end is a unit too."""
    space = IS_SPACE[octets]
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.append(ends, len(octets)) if len(octets) and space[-1] else ends


def three_parts(text: str, draws: tuple[int, int], by_word: bool) -> tuple[int, list[str], int, int]:
    """The number of units, the three parts of the text, and the code points of the first two.

    Each draw modulo the units plus one gives a cut.
    """
    data = text.encode()
    octets = np.frombuffer(data, np.uint8)
    index = MultibyteIndex(octets)
    ends = word_ends(octets) if by_word else None
    units = len(ends) if by_word else index.chars(len(data))
    cuts = sorted(draw % (units + 1) for draw in draws)
    if by_word:
        offsets = [int(ends[cut - 1]) if cut else 0 for cut in cuts]
        chars = [index.chars(offset) for offset in offsets]
    else:
        offsets, chars = [index.offset(cut) for cut in cuts], cuts
    first, second = offsets
    parts = [part.decode() for part in (data[:first], data[first:second], data[second:])]
    return units, parts, chars[0], chars[1] - chars[0]


def rearranged(text: str, draws: list[int | None], percent: int, suffix_first: int, by_word: bool) -> tuple[str, tuple]:
    """The text in its new order with markers, and a row of ``INFO``."""
    known = draws[0] is not None
    units, (prefix, middle, suffix), *chars = three_parts(text, tuple(draws[:2]) if known else (0, 0), by_word)
    if not text or not known or draws[2] % 100 >= percent or any(marker in text for marker in MARKERS):
        return text, (units, PLAIN, None, None)
    if draws[3] % 100 < suffix_first:
        return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", (units, SUFFIX_FIRST, *chars)
    return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", (units, PREFIX_FIRST, *chars)


def seeded_draws(id: Column, seed: int) -> Column:
    """Four numbers below 2^32 that depend on nothing but the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), id.cast("string")).cast("binary"), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])


def fill_in_middle(
    docs: DataFrame, id: str = "doc_id", text: str = "text", seed: int = 42, percent: int = 50, suffix_first: int = 80,
    by_word: bool = True, info: str = "fim",
) -> DataFrame:
    """Rearrange ``percent`` of the texts as prefix, suffix and middle, each after its marker.

    ``suffix_first`` percent of those begin with the suffix. Cuts fall after words, or after any code
    point if not ``by_word``. The column ``info`` (replaced if there is one) tells the units of the text,
    its form and the code points of prefix and middle. Empty texts, texts that contain a marker and rows without
    an id stay plain; null texts become empty. Rows with one id and text get one result. All rows
    and other columns stay.
    """
    ship_package(docs.sparkSession)
    draws = "__fill_in_middle_draws"
    kept = [f for f in docs.schema.fields if f.name not in (text, info)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                rows = zip(part.column(text).to_pylist(), part.column(draws).to_pylist())
                done = [rearranged(t or "", d, percent, suffix_first, by_word) for t, d in rows]
                columns = [pa.array(c, pa.int64() if isinstance(f.dataType, LongType) else pa.string())
                           for c, f in zip(zip(*(row for _, row in done)), INFO.fields)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in kept), pa.array([t for t, _ in done], pa.string()),
                     pa.StructArray.from_arrays(columns, names=INFO.names)],
                    names=[*(f.name for f in kept), text, info],
                )

    schema = StructType([*kept, StructField(text, StringType()), StructField(info, INFO)])
    changed = docs.withColumn(draws, seeded_draws(F.col(id), seed)).mapInArrow(run, schema)
    return changed.select(*docs.columns, *([] if info in docs.columns else [info]))


def restored(text: Column, form: Column) -> Column:
    """The text as it was before ``fill_in_middle``, from its present order and form."""
    parts = F.split(text, "|".join(MARKERS))

    def joined(*places: int) -> Column:
        return F.concat(*[F.get(parts, F.lit(place)) for place in places])

    return F.when(form == PREFIX_FIRST, joined(1, 3, 2)).when(form == SUFFIX_FIRST, joined(2, 3, 1)).otherwise(text)
