"""Remove text that repeats anywhere in the corpus, byte by byte.

A byte goes if a string of 200 bytes that covers it also starts somewhere else. Prefix polynomial
hashes give the hash of any stretch of a text in one step. Every string of 200 bytes is filed under
its mark, the smallest hash among the 64-byte stretches in it; neighbouring strings mostly share one,
so a text has one block of strings for every 70 bytes or so. Equal strings have equal marks. Blocks
whose mark and whole hash both occur twice repeat entirely. Where blocks with one mark differ, their
bytes are sorted as suffixes on both sides of the mark, which shows what single strings they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from venuekit.llm.arrow_steps import with_columns
from venuekit.llm.suffix_sort import sort_suffixes
from venuekit.session import materialize

LENGTH = 200
STRETCH = 64
SPAN = LENGTH - STRETCH + 1
#: Strings that are filed at a time; a longer text takes several steps.
STEP = 1 << 19
LOW = np.uint64((1 << 20) - 1)
BASE = 0x9E3779B97F4A7C15
VALUES = np.random.default_rng(5).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int) -> np.ndarray:
    powers = np.full(STEP + LENGTH, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


POWERS, INVERSE = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


def prefix_hashes(octets: np.ndarray) -> np.ndarray:
    result = np.zeros(len(octets) + 1, np.uint64)
    np.cumsum(VALUES[octets] * POWERS[: len(octets)], out=result[1:])
    return result


def stretch_hashes(prefixes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every stretch of ``length`` bytes, well mixed."""
    hashes = (prefixes[length:] - prefixes[:-length]) * INVERSE[: len(prefixes) - length]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def blocks(octets: np.ndarray) -> list[np.ndarray]:
    """(mark, hash, first, last) of each run of string starts with one mark at one place."""
    parts = []
    for start in range(0, len(octets) - LENGTH + 1, STEP):
        own = octets[start : start + STEP + LENGTH - 1]
        prefixes = prefix_hashes(own)
        hashes = stretch_hashes(prefixes, STRETCH)
        starts = len(own) - LENGTH + 1
        # The least hash in each window, by the least up to and from the borders of fixed pieces.
        keyed = np.full(-(-len(hashes) // SPAN) * SPAN, ~np.uint64(0))
        keyed[: len(hashes)] = (hashes & ~LOW) | np.arange(len(hashes), dtype=np.uint64)
        pieces = keyed.reshape(-1, SPAN)
        upto = np.minimum.accumulate(pieces, 1).ravel()
        since = np.minimum.accumulate(pieces[:, ::-1], 1)[:, ::-1].ravel()
        place = (np.minimum(since[:starts], upto[SPAN - 1 :][:starts]) & LOW).astype(np.int64)
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        last = np.append(first[1:], starts) - 1
        whole = (prefixes[last + LENGTH] - prefixes[first]) * INVERSE[first] + (last - first).astype(np.uint64)
        parts.append([hashes[place[first]].view(np.int64), whole.view(np.int64), first + start, last + start])
    return [np.concatenate(p).astype(np.int64) for p in zip(*parts)] or [np.zeros(0, np.int64)] * 4


BLOCK = StructType([StructField(n, LongType()) for n in ("mark", "hash", "first", "last")])
CONTEXT = StructType([StructField("mark", LongType()), StructField("hash", LongType()), StructField("bytes", BinaryType())])
RANGE = StructType([StructField("start", LongType()), StructField("stop", LongType())])


def _lists(rows: list[list[np.ndarray]], names: list[str]) -> pa.Array:
    """Rows of equally long columns as an array of lists of structs."""
    ends = np.cumsum([0, *(len(r[0]) for r in rows)])
    columns = [pa.array(np.concatenate(c)) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * len(names)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, names))


def _octets(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of true values start and stop."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2].astype(np.int64), edges[1::2].astype(np.int64)


def anchor(mark: int, octets: np.ndarray) -> int:
    """Where in the bytes of a block the stretch lies that gives it its mark."""
    hashes = stretch_hashes(prefix_hashes(octets), STRETCH)
    return int(np.argmax((hashes | LOW) == (np.int64(mark).view(np.uint64) | LOW)))


def repeated_starts(marks: np.ndarray, bodies: list[bytes]) -> np.ndarray:
    """Which strings of each block also occur in another one of its mark: a row of flags for each block.

    Equal strings have the stretch of their mark at the same place. So the bytes from there on are
    sorted as suffixes, and those before it, read backwards, as well. Strings are equal if they share
    enough bytes in both directions, and those that do so stand together in either order.
    """
    count = len(bodies)
    anchors = np.array([anchor(m, np.frombuffer(b, np.uint8)) for m, b in zip(marks.tolist(), bodies)])
    starts = np.array([len(b) - LENGTH + 1 for b in bodies])
    onward = sort_suffixes([b[a:] for a, b in zip(anchors, bodies)], LENGTH, marks)
    backward = sort_suffixes([b[:a][::-1] for a, b in zip(anchors, bodies)], SPAN - 1, marks)
    flags = np.zeros((count, SPAN), bool)
    for before in range(SPAN):
        key = np.zeros(count, np.int64)
        for (order, shared), needed in ((onward, LENGTH - before), (backward, before)):
            alike = np.empty(count, np.int64)
            alike[order] = np.cumsum(shared < needed)
            key = key * (count + 1) + alike
        own = np.flatnonzero((anchors >= before) & (anchors - before < starts))
        _, where, times = np.unique(key[own], return_inverse=True, return_counts=True)
        flags[own, anchors[own] - before] = times[where] > 1
    return flags


def shared_strings(contexts: DataFrame) -> DataFrame:
    """(mark, hash, start, stop): the string starts of each block that also occur in another one of its mark."""
    ordered = contexts.repartition("mark").sortWithinPartitions("mark", "hash")
    schema = StructType([*CONTEXT.fields[:2], *RANGE.fields])

    def compare(blocks: pa.Table) -> pa.RecordBatch:
        marks, hashes = (blocks.column(c).to_numpy() for c in ("mark", "hash"))
        flags = np.pad(repeated_starts(marks, blocks.column("bytes").to_pylist()), ((0, 0), (1, 1)))
        edges = np.diff(flags.astype(np.int8), axis=1)
        (row, start), (_, stop) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (marks[row], hashes[row], start, stop)], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            marks = batch.column("mark").to_numpy()
            # The last mark may go on in the next batch.
            whole = int(np.searchsorted(marks, marks[-1])) if len(marks) else 0
            if whole or (held and len(marks) and held[-1].column("mark")[-1].as_py() != marks[-1]):
                yield compare(pa.Table.from_batches([*held, batch.slice(0, whole)]))
                held = []
            held.append(batch.slice(whole))
        if held:
            yield compare(pa.Table.from_batches(held))

    return ordered.mapInArrow(run, schema)


#: Columns that travel with the caller's own, under names that no table has.
ROW, RANGES = "_repeated_text_row", "_repeated_text_ranges"


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``removed``, the maximal removed byte ranges, and ``kept``, the other bytes of each whole text.

    Strings are judged on the input, overlaps count, and none reaches over the end of a text. A row
    that occurs twice repeats itself, so all its strings go. Null texts count as empty; texts under
    200 bytes stay whole. What is kept may start or end inside a character, so it is binary.
    """
    keyed = docs.withColumn(ROW, F.xxhash64(id, text))
    texts = keyed.select(F.col(ROW).alias("row"), text)

    def file(column: pa.Array) -> list[pa.Array]:
        return [_lists([blocks(_octets(t)) for t in column.to_pylist()], BLOCK.names)]

    # Filing is cheaper than keeping its result, so it runs for the counts and again for the rows.
    filed = with_columns(texts, text, [StructField("blocks", ArrayType(BLOCK))], file).select("row", F.inline("blocks"))
    marks = filed.groupBy("mark").agg(F.count(F.lit(1)).alias("times")).filter("times > 1").select("mark")
    # Written first: a join with the table can split a frequent mark among tasks.
    shared = materialize(filed.join(materialize(marks, "marks"), "mark"), "blocks")
    sample = F.min(F.struct("row", "first", "last")).alias("sample")
    bodies = materialize(shared.groupBy("mark", "hash").agg(F.count(F.lit(1)).alias("times"), sample), "blocks")
    mixed = bodies.groupBy("mark").agg(F.count(F.lit(1)).alias("bodies")).filter("bodies > 1").select("mark")
    wanted = bodies.join(mixed, "mark").groupBy("sample.row").agg(F.collect_list(F.struct("mark", "hash", "sample.first", "sample.last")).alias("wanted"))

    # The text and what is wanted of it travel as one column.
    together = texts.join(wanted, "row").select(F.struct("wanted", F.col(text).alias("text")).alias("both"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                both = batch.column("both")[i].as_py()
                octets = both["text"].encode("utf-8", "replace")
                rows = [(b["mark"], b["hash"], octets[b["first"] : b["last"] + LENGTH]) for b in both["wanted"]]
                kinds = (pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=CONTEXT.names)

    strings = shared_strings(together.mapInArrow(cut, CONTEXT))
    whole = shared.join(bodies.filter("times > 1").select("mark", "hash"), ["mark", "hash"]).select("row", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("stop"))
    some = shared.join(strings, ["mark", "hash"]).select("row", (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("stop") + LENGTH - 1).alias("stop"))
    ranges = whole.union(some).groupBy("row").agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))

    def clear(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for content, found in zip(batch.column(text).to_pylist(), batch.column(RANGES).to_pylist()):
                octets = _octets(content)
                depth = np.zeros(len(octets) + 1, np.int64)
                if found:
                    np.add.at(depth, [r["start"] for r in found], 1)
                    np.add.at(depth, [r["stop"] for r in found], -1)
                covered = np.cumsum(depth[:-1]) > 0
                removed.append(list(runs(covered)))
                kept.append(octets[~covered].tobytes())
            columns = [batch.column(c) for c in others] + [_lists(removed, RANGE.names), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[*others, "removed", "kept"])

    others = [c for c in docs.columns if c not in ("removed", "kept")]
    joined = keyed.join(ranges.toDF(ROW, RANGES), ROW, "left").select(*others, RANGES)
    schema = StructType([*[docs.schema[c] for c in others], StructField("removed", ArrayType(RANGE)), StructField("kept", BinaryType())])
    return joined.mapInArrow(clear, schema)
