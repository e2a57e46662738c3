"""Removal of lines that many documents share, by compressed bitmaps of the lines to keep.

Only hashes of the lines travel. They are partitioned by range over (hash, document), so that a line
found in a third of all documents spreads over many tasks, and sorted by hash, document and position.
Each task streams through its range: the first document of a hash keeps the line, later ones lose
it once enough documents are seen. The first and last hash of a range may go on in the next one;
they are settled afterwards from one row of counts each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, compress, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from venuekit.llm.arrow_steps import slices, with_columns
from venuekit.session import materialize, ship_package

WHITE_SPACE = b" \t\n\v\f\r"
BATCH_ROWS = 50_000


def count_lines(text: Column) -> Column:
    """How many lines a text has; null and empty ones have one."""
    present = F.coalesce(text, F.lit(""))
    return F.length(present).cast("long") - F.length(F.replace(present, F.lit("\n"))) + 1


def line_hashes(text: str, least_chars: int) -> Iterator[tuple[int, bytes]]:
    """Position and hash of each line that has ``least_chars`` code points or more.

    White space at both ends and the case of A-Z don't count.
    """
    for position, line in enumerate(text.encode("utf-8", "replace").lower().split(b"\n")):
        line = line.strip(WHITE_SPACE)
        if len(line) >= least_chars and (line.isascii() or len(line.decode()) >= least_chars):
            yield position, xxhash.xxh3_128_digest(line)


def record_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded size."""
    rows = iter(rows)
    while part := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)


def hashed_lines(docs: DataFrame, id: str, text: str, least_chars: int) -> DataFrame:
    """(doc, version, line, hash) of every long enough line; ``version`` tells texts under one id apart."""
    ship_package(docs.sparkSession)
    rows = docs.filter(F.col(id).isNotNull()).select(F.col(id).alias("doc"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([batch.schema.field("doc"), ("version", pa.int64()), ("line", pa.int32()), ("hash", pa.binary())])
            for part in slices(batch, "text"):
                texts = zip(*(part.column(name).to_pylist() for name in ("doc", "version", "text")))
                lines = ((doc, version, *line) for doc, version, t in texts for line in line_hashes(t or "", least_chars))
                yield from record_batches(lines, schema)

    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, version bigint, line int, hash binary")


def later_copies(lines: Iterable[tuple], least_documents: int) -> Iterator[tuple]:
    """Stream through (doc, version, line, hash), sorted by hash and falling doc, and give the lines to drop.

    A row with a hash is open, as its hash may go on beyond these lines. It is either a line that may
    have to go, or (with ``documents``) the largest document of such a hash and how many hold it here.
    No more is held back than the lines of ``least_documents`` documents.
    """
    current = None
    for doc, version, line, hash in lines:
        if hash != current:
            if current is not None and first:
                yield largest, None, None, current, documents
            first = current is None
            current, largest, previous, documents, held = hash, doc, None, 0, []
        if doc != previous:
            previous, documents = doc, documents + 1
        if first:
            yield doc, version, line, hash, None
        elif documents > 1:
            held.append((doc, version, line))
            if documents >= least_documents:
                yield from ((*row, None, None) for row in held)
                held = []
    if current is not None:
        yield largest, None, None, current, documents
        yield from ((*row, current, None) for row in held)


def lines_to_drop(lines: DataFrame, least_documents: int) -> DataFrame:
    """(doc, version, line) of all lines held by ``least_documents`` documents, but for the largest one."""
    ranges = lines.repartitionByRange("hash", F.desc("doc")).sortWithinPartitions("hash", F.desc("doc"), "line")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in chain([first], batches))
            yield from record_batches(later_copies(rows, least_documents), first.schema.append(pa.field("documents", pa.int64())))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lines.schema.fields)
    copies = materialize(ranges.mapInArrow(run, fields + ", documents bigint"), "line-copies")
    # At most two rows for each range.
    counts = copies.filter("documents is not null").groupBy("hash").agg(F.sum("documents").alias("total"), F.max("doc").alias("largest"))
    still_open = copies.filter("hash is not null and documents is null").join(F.broadcast(counts), "hash")
    settled = still_open.filter((F.col("total") >= least_documents) & (F.col("doc") < F.col("largest")))
    return copies.filter("hash is null").select("doc", "version", "line").union(settled.select("doc", "version", "line"))


def keep_bitmap(dropped: Iterable[int]) -> bytes:
    """One bit a line, set if it stays, deflated; lines after the last dropped one have none."""
    positions = np.fromiter(dropped, np.int64)
    keep = np.ones((positions.max() // 8 + 1) * 8, bool)
    keep[positions] = False
    return zlib.compress(np.packbits(keep).tobytes())


def kept_text(text: str, bitmap: bytes) -> str:
    """The lines of ``text`` whose bit is set or missing."""
    lines = text.split("\n")
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[: len(lines)]
    return "\n".join(chain(compress(lines, keep), lines[len(keep) :]))


def keep_bitmaps(
    docs: DataFrame, id: str = "doc_id", text: str = "text", least_chars: int = 40, least_documents: int = 5
) -> DataFrame:
    """(doc, version, n_dropped, bitmap): for each document that loses lines, which ones stay.

    Lines count as equal if they differ only in white space at both ends and in the case of A-Z. One with
    ``least_chars`` code points, found in ``least_documents`` documents, stays only in the one with
    the largest id, there as often as it stands. Rows with one id are one document; ``version`` is the
    xxhash64 of the text and tells them apart. Documents that lose nothing have no row, nor have those without
    an id, which don't count as holders either. Null texts count as empty.
    """
    lines = materialize(hashed_lines(docs, id, text, least_chars), "lines")
    dropped = lines_to_drop(lines, least_documents).groupBy("doc", "version").agg(F.collect_set("line").alias("dropped"))

    def compute(positions: pa.Array) -> list[pa.Array]:
        return [pa.array(map(keep_bitmap, positions.to_pylist()), pa.binary())]

    bitmaps = with_columns(dropped, "dropped", [StructField("bitmap", BinaryType())], compute)
    return bitmaps.select("doc", "version", F.size("dropped").cast("long").alias("n_dropped"), "bitmap")


def drop_shared_lines(
    docs: DataFrame, id: str = "doc_id", text: str = "text", least_chars: int = 40, least_documents: int = 5,
    dropped: str = "n_dropped",
) -> DataFrame:
    """The documents without the lines that ``keep_bitmaps`` gives up, and in ``dropped`` how many those are.

    All rows and other columns stay; one named like ``dropped`` is replaced. Texts that lose nothing
    stay as they are, null included. Only texts that lose a line are read in Python.
    """
    bitmaps = materialize(keep_bitmaps(docs, id, text, least_chars, least_documents), "bitmaps")

    @F.pandas_udf("string")
    def shortened(texts: pd.Series, bitmap: pd.Series) -> pd.Series:
        return pd.Series([None if b is None else kept_text(t, b) for t, b in zip(texts, bitmap)], dtype=object)

    losing = F.col("lost.bitmap").isNotNull()
    same = (F.col(f"whole.{id}") == F.col("lost.doc")) & (F.xxhash64(f"whole.{text}") == F.col("lost.version"))
    joined = docs.alias("whole").join(bitmaps.alias("lost"), same, "left")
    short = shortened(F.when(losing, F.col(f"whole.{text}")), F.col("lost.bitmap"))
    columns = {name: F.col(f"whole.`{name}`") for name in docs.columns}
    columns[text] = F.coalesce(short, f"whole.{text}")
    columns[dropped] = F.coalesce("lost.n_dropped", F.lit(0).cast("long"))
    return joined.select(*[column.alias(name) for name, column in columns.items()])
