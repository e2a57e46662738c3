"""Near-duplicate texts by SimHash fingerprints and Golay-code keys.

A 64-bit fingerprint is cut into three segments. If two fingerprints differ in at most four bits,
two of the three segments hold at most two of them together. Each segment is decoded with the
perfect binary Golay code (every 23-bit word lies within three bits of exactly one codeword), as it
is and with each one bit changed. Segments that differ in up to two bits have a word half-way
between them, so they share a codeword. Two fingerprints within four bits therefore share the key
made of two segments' codewords; joining on these keys and counting the differing bits finds all links.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from venuekit.llm.arrow_steps import with_columns
from venuekit.operators.components import connected_components
from venuekit.session import materialize

MAX_BITS = 4
#: First bit and length of the segments; shorter ones than 23 bits are padded with zeros.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b101011100011


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash over all word shingles of one text, repeats included; 0 without a word.

    A-Z count as a-z; words are split at ASCII white space. A text with fewer words than a shingle
    has one shingle. A bit is set if it is set in over half of the shingles' hashes.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        stop = min(count, start + (1 << 16))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42) for i in range(start, stop)]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def add_fingerprints(df: DataFrame, text: str = "text", shingle_words: int = 4, name: str = "fingerprint") -> DataFrame:
    """Add each whole text's fingerprint as a long; null texts count as empty."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([fingerprint(t or "", shingle_words) for t in texts.to_pylist()], pa.int64())]

    return with_columns(df, text, [StructField(name, LongType())], compute)


@cache
def nearest_codeword() -> np.ndarray:
    """For every 23-bit word the number of the one codeword within three bits of it."""
    codewords = np.zeros(1, np.int64)
    for shift in range(12):
        codewords = np.concatenate([codewords, codewords ^ (GENERATOR << shift)])
    table = np.zeros(1 << 23, np.int16)
    for errors in range(4):
        for bits in combinations(range(23), errors):
            table[codewords ^ sum(1 << b for b in bits)] = np.arange(len(codewords))
    return table


def segment_keys(segments: np.ndarray, length: int) -> np.ndarray:
    """Codeword numbers of each segment and of its neighbours at one bit, a row per segment."""
    around = np.concatenate([[0], 1 << np.arange(length)])
    return nearest_codeword()[segments[:, None] ^ around[None, :]].astype(np.int64)


def golay_keys(fingerprints: np.ndarray) -> list[np.ndarray]:
    """The join keys of each fingerprint: for every two segments all pairs of their codewords."""
    bits = fingerprints.view(np.uint64)
    parts = []
    for first, length in SEGMENTS:
        segment = (bits >> np.uint64(first)).astype(np.int64) & ((1 << length) - 1)
        parts.append([np.unique(row) for row in segment_keys(segment, length)])
    keys = []
    for row in zip(*parts):
        pairs = enumerate(combinations(row, 2))
        keys.append(np.concatenate([((k << 24) + (a[:, None] << 12) + b[None, :]).ravel() for k, (a, b) in pairs]))
    return keys


def add_keys(fingerprints: DataFrame) -> DataFrame:
    """One row per fingerprint and join key, with the fingerprint's other columns.

    A fingerprint has up to some hundred keys, which the optimizer's estimate of the size leaves out. It would take the
    result for a small table and send it through the driver, so joins with it are sort-merge joins.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        keys = golay_keys(column.to_numpy(zero_copy_only=False).astype(np.int64))
        ends = np.cumsum([0, *map(len, keys)])
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys)))]

    keyed = with_columns(fingerprints, "fingerprint", [StructField("keys", ArrayType(LongType(), False))], compute)
    return keyed.withColumn("key", F.explode("keys")).drop("keys").hint("merge")


def _near(a: str, b: str, max_bits: int):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits


def fingerprint_components(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(node, component) for each of the distinct fingerprints that has a link.

    Fingerprints that share a key are first linked to the smallest one with it, if near enough.
    That joins up large groups of near copies with one link each. Only then are fingerprints with
    a common key compared with each other, and only those that are not yet in the same component
    give a link; no pairs within a group are written.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find all links up to {MAX_BITS} bits")
    keyed = add_keys(fingerprints.select("fingerprint"))
    smallest = keyed.groupBy("key").agg(F.min("fingerprint").alias("least"))
    stars = (
        keyed.join(smallest, "key")
        .filter((F.col("fingerprint") != F.col("least")) & _near("fingerprint", "least", max_bits))
        .select("fingerprint", "least")
        .distinct()
    )
    joined = connected_components(stars)
    grouped = materialize(
        fingerprints.select("fingerprint")
        .join(joined, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", F.coalesce("component", "fingerprint").alias("component")),
        "fingerprints",
    )
    left = add_keys(grouped)
    right = left.select("key", F.col("fingerprint").alias("other"), F.col("component").alias("other_component"))
    rest = left.join(
        right,
        (left.key == right.key) & (F.col("component") < F.col("other_component")) & _near("fingerprint", "other", max_bits),
    ).select("component", "other_component")
    merged = connected_components(rest.distinct()).withColumnRenamed("component", "merged")
    return (
        grouped.join(merged, F.col("component") == F.col("node"), "left")
        .select(F.col("fingerprint").alias("node"), F.coalesce("merged", "component").alias("component"))
    )


def near_duplicate_groups(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = MAX_BITS
) -> DataFrame:
    """(id, fingerprint, component_id): documents tied by chains of near fingerprints.

    ``component_id`` is the smallest id in the group. Texts without a word share fingerprint 0 and
    are linked like any other; an id that occurs more than once gives a row each time. Equal
    fingerprints are collapsed before any search, so exact copies cost nothing further.
    """
    marked = materialize(add_fingerprints(docs.select(id, text), text, shingle_words).select(id, "fingerprint"), "simhash")
    first = materialize(marked.groupBy("fingerprint").agg(F.min(id).alias("first_id")), "fingerprints")
    components = fingerprint_components(first, max_bits).withColumnRenamed("node", "fingerprint")
    members = components.join(first, "fingerprint")
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = members.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(id, "fingerprint", "component_id")
