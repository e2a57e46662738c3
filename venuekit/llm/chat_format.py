"""Chat formatting into windows with a token budget.

A conversation becomes one or more windows. Prefix sums of the turns' token counts choose where a
window ends and how much of the turns before it repeats as context; windows start and end at turns.
The system turn opens every window. Each assistant text is a target of learning exactly once: where
a turn is repeated it is masked.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from venuekit.session import ship_package

START, LINE, END = "<|im_start|>", "<|line|>", "<|im_end|>"
WINDOW_TOKENS = 2048
HISTORY_TOKENS = 512

_OPEN = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.S)


def escape(text: str) -> str:
    r"""Make a text free of control strings: every ``<|``, ``<\|`` and so on gets one more backslash."""
    return _OPEN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The marked turn, and where in it the escaped text starts and ends."""
    head = START + escape(role).replace("\n", LINE) + "\n"
    body = escape(text)
    return head + body + END + "\n", len(head), len(head) + len(body)


def read_turns(window: str) -> Iterator[tuple[str, str, int, int]]:
    """(role, text, start, end) of each turn of a window; start and end enclose the escaped text."""
    for turn in _TURN.finditer(window):
        yield unescape(turn[1].replace(LINE, "\n")), unescape(turn[2]), turn.start(2), turn.end(2)


def estimated_tokens(text: Column) -> Column:
    """About the tokens of a turn: a quarter of its bytes, and five for the marks."""
    return F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4).cast("long") + 5


def windows(turns: Iterator[tuple[str, str, int]], budget: int, history: int) -> Iterator[tuple[str, list[dict], int]]:
    """(text, loss spans, repeated turns) of each window of one conversation, read turn by turn.

    Only the current window's turns are held. A turn larger than the budget gets a window that
    exceeds it, as turns are never cut.
    """
    system: list[tuple[str, str, int]] = []
    kept: list[tuple[str, str, int]] = []
    sums = [0]
    repeated = 0
    fixed = 0

    def build() -> tuple[str, list[dict], int]:
        parts, spans, at = [], [], 0
        opening = system if kept[:1] != system else []
        for k, (role, text, _) in enumerate([*opening, *kept]):
            turn, start, end = format_turn(role, text)
            if role == "assistant" and k >= len(opening) + repeated:
                spans.append({"start": at + start, "end": at + end})
            parts.append(turn)
            at += len(turn)
        return "".join(parts), spans, len(opening) + repeated

    for turn in turns:
        if len(kept) > repeated and fixed + sums[-1] + turn[2] > budget:
            yield build()
            # The longest run of last turns that fits into the history and leaves room for this one.
            room = min(history, max(0, budget - (system[0][2] if system else 0) - turn[2]))
            first = bisect_left(sums, sums[-1] - room)
            if system and not fixed:
                first = max(first, 1)
            kept = kept[first:]
            sums = [s - sums[first] for s in sums[first:]]
            repeated, fixed = len(kept), system[0][2] if system else 0
        if not kept and not system and not fixed and turn[0] == "system" and len(sums) == 1:
            system = [turn]
        kept.append(turn)
        sums.append(sums[-1] + turn[2])
    if len(kept) > repeated:
        yield build()


SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))
ROWS_PER_BATCH = 500


def format_conversations(
    turns: DataFrame, tokens: Column | None = None, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS
) -> DataFrame:
    """(conv_id, window, text, loss, repeated) for conversations given as (conv_id, turn, role, text).

    ``loss`` holds the spans of ``text`` to learn from, ``repeated`` how many of its first turns were
    in an earlier window. ``tokens`` gives the size of each turn, estimated by default. Rows are
    taken in the order of turn (null last), role and text, repeated rows included; null roles and texts count as
    empty. Windows of a conversation follow each other in one partition. A conversation is streamed
    turn by turn, so a very long one needs time but not memory.
    """
    ship_package(turns.sparkSession)
    size = (estimated_tokens(F.col("text")) if tokens is None else tokens).cast("long")
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), size.alias("size")
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
    schema = StructType([
        turns.schema["conv_id"], StructField("window", LongType()), StructField("text", StringType()),
        StructField("loss", SPANS), StructField("repeated", IntegerType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        kinds = to_arrow_schema(schema)
        read = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "size"))))
        made: list[tuple] = []
        for conversation, own in groupby(read, key=lambda r: r[0]):
            for number, window in enumerate(windows((r[1:] for r in own), budget, history)):
                made.append((conversation, number, *window))
                if len(made) == ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), kinds)], schema=kinds)
                    made.clear()
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), kinds)], schema=kinds)

    return ordered.mapInArrow(run, schema)


def digest_windows(formatted: DataFrame) -> DataFrame:
    """Read conversations back from their windows, and digest the turns and what is learned from them.

    ``formatted`` is what ``format_conversations`` returns. ``turns_sha256`` covers each turn once as
    role, line end, text, line end; ``loss_sha256`` covers the text under the loss mask. Sizes count
    characters.
    """
    schema = StructType([
        formatted.schema["conv_id"], StructField("n_turns", LongType()), StructField("turns_sha256", StringType()),
        StructField("loss_chars", LongType()), StructField("loss_sha256", StringType()), StructField("formatted_chars", LongType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        kinds = to_arrow_schema(schema)
        read = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss", "repeated"))))
        made: list[tuple] = []
        for conversation, own in groupby(read, key=lambda r: r[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, window, spans, repeated in own:
                formatted_chars += len(window)
                for role, text, _, _ in islice(read_turns(window), repeated, None):
                    turns.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in spans:
                    learned = unescape(window[span["start"] : span["end"]])
                    loss.update(learned.encode())
                    loss_chars += len(learned)
            made.append((conversation, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars))
            if len(made) == ROWS_PER_BATCH:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), kinds)], schema=kinds)
                made.clear()
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), kinds)], schema=kinds)

    return formatted.mapInArrow(run, schema)
