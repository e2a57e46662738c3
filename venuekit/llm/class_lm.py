"""Language-model scores from word classes.

Words are assigned to classes by exchange clustering. A text's probability is that of its classes,
each given the one before, times that of each word within its class. Counts come from all training
texts. Clustering goes from frequent to rare words:

1. The most frequent words are exchanged one by one.
2. The other words of the dictionary join the class that suits their neighbours in the dictionary best, and
   half of them may move in each sweep until the likelihood hardly grows.
3. All words outside the dictionary do the same with all of their neighbours.

So words are placed by their own neighbours, however rare they are. A word that training never saw, or one of the
dictionary that only stands between words outside it, takes the class most common for its ending.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType, StructField, StructType

from venuekit.llm.arrow_steps import slices, with_columns
from venuekit.session import materialize, ship_package

#: Stands for the end of a text; no word is empty.
END = b""
ADDED = 0.1
#: Words exchanged one by one, as a start for the sweeps over all others.
CLUSTERED_WORDS = 1000
CLASSES = 64
SWEEPS = 8
#: The most frequent words, whose counts each Python worker keeps at hand; others are looked up by a join.
DICTIONARY_WORDS = 200_000
#: Bytes of text that a task gathers before it counts words or neighbours and passes them on.
GATHERED_BYTES = 4 << 20
#: Sweeps end when one gains less log-likelihood a token.
LEAST_GAIN = 0.001
#: Codes of a word's neighbours: the class after it, the class before it, the word itself.
SELF = 2 * CLASSES
CODES = SELF + 1
#: A packed neighbour has its number in the lower bits and how often it occurs in the others.
BITS = 20


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(tokens of all texts, where each text starts among them).

    Words are split at ASCII white space, with A-Z in lower case; the end follows the last one. Null texts are empty.
    """
    # The space after a text leaves one empty string behind its last word: the end.
    spaced = pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(pc.fill_null(texts, ""), "", " "))
    split = pc.ascii_split_whitespace(pc.ascii_lower(spaced))
    return split.flatten().cast(pa.binary()), np.cumsum(np.append(0, pc.list_value_length(split).to_numpy()))


def places(words: pa.Array, dictionary: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The place of each word in the dictionary, or behind it among the distinct other words, which come second."""
    found = pc.index_in(words, value_set=dictionary)
    others = words.filter(found.is_null()).dictionary_encode()
    place = found.fill_null(-1).to_numpy().astype(np.int64)
    place[place < 0] = others.indices.to_numpy() + len(dictionary)
    return place, others.dictionary


def gathered(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.Array]:
    """All texts, in arrays of about ``GATHERED_BYTES``."""
    held: list[pa.Array] = []
    for batch in batches:
        for part in slices(batch, text):
            held.append(part.column(text))
            if sum(texts.nbytes for texts in held) > GATHERED_BYTES:
                yield pa.concat_arrays(held)
                held = []
                # Else a worker would keep this memory for all steps that follow.
                pa.default_memory_pool().release_unused()
    if held:
        yield pa.concat_arrays(held)


def word_counts(texts: DataFrame, text: str) -> DataFrame:
    """(word, count) over all texts, summed up within each task first."""
    ship_package(texts.sparkSession)
    schema = StructType([StructField("word", BinaryType()), StructField("count", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in gathered(batches, text):
            yield pa.RecordBatch.from_arrays(tokens(values)[0].value_counts().flatten(), names=schema.names)

    return texts.select(text).mapInArrow(run, schema).groupBy("word").agg(F.sum("count").alias("count"))


def most_frequent(counts: DataFrame, size: int) -> dict[bytes, int]:
    """The words above the lowest count that leaves at most ``size`` of them."""
    steps = counts.filter(F.col("word") != F.lit(END)).groupBy("count").agg(F.count(F.lit(1)).alias("words"))
    # Each count has a word at least, so the first ``size`` counts are enough.
    taken, least = 0, None
    for row in steps.orderBy(F.desc("count")).limit(size + 1).collect():
        taken += row.words
        if taken > size:
            break
        least = row["count"]
    if least is None:
        return {}
    chosen = counts.filter((F.col("count") >= least) & (F.col("word") != F.lit(END)))
    found = chosen.select("word", "count").toArrow()
    return dict(zip(found["word"].to_pylist(), found["count"].to_pylist()))


def _weight(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def exchange_clusters(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Assign each symbol to a class so that classes predict each other well.

    Each symbol in turn moves to the class where the likelihood of the class sequence is highest;
    ties go to the first class. Stops when a sweep moves none. The last symbol, the end of a text,
    has a class of its own.
    """
    size = len(pairs)
    own = np.arange(size) % (classes - 1)
    own[-1] = classes - 1
    member = np.eye(classes)[own]
    between = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for w in np.argsort(-pairs.sum(0), kind="stable"):
            if w == size - 1 or not (pairs[w].any() or pairs[:, w].any()):
                continue
            after, before, self_pairs = pairs[w] @ member, pairs[:, w] @ member, pairs[w, w]
            old = own[w]
            after[old] -= self_pairs
            before[old] -= self_pairs
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= self_pairs
            rows, columns = between.sum(1), between.sum(0)
            with_row, with_column = between + after, between + before[:, None]
            gain = (_weight(with_row) - _weight(between)).sum(1) + (_weight(with_column) - _weight(between)).sum(0)
            corner = np.diag(between)
            gain += _weight(corner + after + before + self_pairs) - _weight(corner + after) - _weight(corner + before) + _weight(corner)
            gain -= _weight(rows + after.sum() + self_pairs) - _weight(rows)
            gain -= _weight(columns + before.sum() + self_pairs) - _weight(columns)
            new = int(gain[:-1].argmax())
            between[new] += after
            between[:, new] += before
            between[new, new] += self_pairs
            member[w, old], member[w, new], own[w] = 0, 1, new
            moved += new != old
        if not moved:
            break
    return own


def rare_number(word: bytes) -> int:
    """The number of a word outside the dictionary: even, below zero, from a 62-bit hash."""
    return (int.from_bytes(blake2b(word, digest_size=8).digest(), "little", signed=True) | -(1 << 63)) & -2


def last_bytes(word: bytes) -> int:
    """A number for the last two bytes of a word, or for its only one."""
    return int.from_bytes(word[-2:], "big") + (len(word) < 2) * 65536


ENDS = 65536 + 256


def _lists(values: np.ndarray, rows: np.ndarray, count: int) -> pa.Array:
    """Values as lists, given the ascending row of each."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(count + 1)), pa.int32()), pa.array(values, pa.int64()))


LINKS = StructType([StructField("word", LongType()), StructField("near", BinaryType()), StructField("far", ArrayType(LongType()))])


def _links(words: np.ndarray, keys: np.ndarray, times: np.ndarray, far: pa.Array) -> pa.RecordBatch:
    """Rows of ``LINKS``; keys hold the row of a word above the code of its neighbour, in ascending order."""
    packed = times.astype(np.int64) << BITS | keys & (1 << BITS) - 1
    ends = np.searchsorted(keys >> BITS, np.arange(len(words) + 1)) * 8
    near = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(packed)])
    return pa.RecordBatch.from_arrays([pa.array(words), near, far], names=LINKS.names)


def neighbours(texts: DataFrame, text: str, dictionary: list[bytes], frequent: int) -> DataFrame:
    """(word, near, far): the neighbours of every word in all texts, one row for each word.

    ``near`` packs neighbours in the dictionary, by twice their number, plus one if they come after the
    word and two if before, or zero for the word itself. ``far`` has the number of each word next to it, as often as it
    occurs, plus one if that word comes before, where both are outside the dictionary. Of two words with numbers on both sides of ``frequent`` or of zero, only the
    rarer one lists the other. So no word with more than a small share of all tokens has a long row.
    """
    shared = texts.sparkSession.sparkContext.broadcast(pa.array(dictionary, pa.binary()))

    def packed(values: pa.Array) -> Iterator[pa.RecordBatch]:
        place, rare = places(tokens(values)[0], shared.value)
        number = np.append(np.arange(len(shared.value)), np.array([rare_number(w) for w in rare.to_pylist()], np.int64))
        # The last token is an end, and an end comes before each text.
        steps, times = np.unique(np.append(place[-1], place[:-1]) * len(number) + place, return_counts=True)
        first, second = np.divmod(steps, len(number))
        left, right = number[first], number[second]
        top_left, top_right = ((side >= 0) & (side < frequent) for side in (left, right))
        alone = left == right
        after = ((right >= 0) | alone) & (~top_left | top_right)
        before = (left >= 0) & ~top_right & ~alone
        codes = np.concatenate([np.where(alone & ~top_left, 0, 2 * right + 1)[after], 2 * left[before] + 2])
        near_rows, times_near = np.concatenate([first[after], second[before]]), np.concatenate([times[after], times[before]])
        distant = np.flatnonzero((left < 0) & (right < 0) & ~alone)
        distant = np.repeat(distant, times[distant])
        far_rows, far = np.concatenate([first[distant], second[distant]]), np.concatenate([right[distant], left[distant] + 1])
        used = np.zeros(len(number), bool)
        used[near_rows] = used[far_rows] = True
        row = np.cumsum(used) - 1
        keys = row[near_rows] << BITS | codes
        order, far_order = np.argsort(keys), np.argsort(far_rows, kind="stable")
        lists = _lists(far[far_order], row[far_rows][far_order], int(used.sum()))
        batch = _links(number[used], keys[order], times_near[order], lists)
        yield from (batch.slice(i, 10_000) for i in range(0, batch.num_rows, 10_000))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in gathered(batches, text):
            yield from packed(values)

    def merged(part: pa.Table) -> pa.RecordBatch:
        words, near, far = part.column("word").to_numpy(), part.column("near").combine_chunks(), part.column("far").combine_chunks()
        starts = np.append(True, words[1:] != words[:-1])
        own = np.cumsum(starts) - 1
        row, values = unpacked(near)
        keys, at = np.unique(own[row] << BITS | values & (1 << BITS) - 1, return_inverse=True)
        far_rows = np.repeat(own, pc.list_value_length(far).to_numpy())
        lists = _lists(far.flatten().to_numpy(zero_copy_only=False), far_rows, own[-1] + 1)
        return _links(words[starts], keys, np.bincount(at, values >> BITS, len(keys)), lists)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            words = batch.column("word").to_numpy()
            if not len(words):
                continue
            # The last word may go on in the next batch.
            whole = int(np.searchsorted(words, words[-1]))
            if whole or (held and held[-1].column("word")[-1].as_py() != words[-1]):
                yield merged(pa.Table.from_batches([*held, batch.slice(0, whole)]))
                held = []
            held.append(batch.slice(whole))
        if held:
            yield merged(pa.Table.from_batches(held))

    found = texts.select(text).mapInArrow(run, LINKS)
    return found.repartition("word").sortWithinPartitions("word").mapInArrow(merge, LINKS)


def unpacked(near: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row of each packed neighbour, and the neighbours."""
    sizes = pc.binary_length(near).to_numpy(zero_copy_only=False) // 8
    return np.repeat(np.arange(len(near)), sizes), np.frombuffer(b"".join(near.to_pylist()), np.int64)


def class_table(near: pa.Array, class_of: np.ndarray) -> np.ndarray:
    """How often each class stands after and before each word; neighbours without a class are left out."""
    row, values = unpacked(near)
    code = (values & (1 << BITS) - 1) - 1
    found = np.where(code < 0, SELF, class_of[code >> 1] + CLASSES * (code & 1))
    known = (code < 0) | (class_of[code >> 1] >= 0)
    return np.bincount(row[known] * CODES + found[known], values[known] >> BITS, len(near) * CODES).reshape(-1, CODES)


def class_pairs(near: pa.Array, own: np.ndarray, class_of: np.ndarray, twice: int) -> np.ndarray:
    """How often each class follows each other one in the rows of words with the classes ``own``.

    Neighbours from the number ``twice`` on list the words as well, so only those after a word count.
    """
    row, values = unpacked(near)
    code = (values & (1 << BITS) - 1) - 1
    number, before = code >> 1, (code >= 0) & (code & 1 == 1)
    first = own[row].astype(np.int64)
    other = np.where(code < 0, first, class_of[number])
    once = ~(before & (number >= twice))
    pairs = np.where(before, other * CLASSES + first, first * CLASSES + other)[once]
    return np.bincount(pairs, values[once] >> BITS, CLASSES * CLASSES)


def best_classes(table: np.ndarray, own: np.ndarray, between: np.ndarray) -> np.ndarray:
    """The class where each word makes the class sequence likeliest while all other words stay.

    ``table`` has a row of neighbour counts for each word, ``own`` its class, -1 for none so far. The
    last class is kept for the end of a text.
    """
    size, every = len(own), np.arange(len(own))
    after, before, alone = table[:, :CLASSES], table[:, CLASSES:SELF], table[:, SELF]
    gain = np.zeros((size, CLASSES))
    for counts, others, pairs in ((after, before, between.T), (before, after, between)):
        word, near = np.nonzero(counts)
        if not len(word):
            continue
        n, old = counts[word, near], own[word]
        # Classes next to a word as often as to many others are summed up for all of these words at once.
        outer, many = near != old, np.zeros(len(word), bool)
        for common in np.flatnonzero(np.bincount(np.minimum(n, 99).astype(np.int64))[:99] > size / 2):
            hits = outer & (n == common)
            chosen = np.zeros((size, CLASSES))
            chosen[word[hits], near[hits]] = 1
            gain += chosen @ (_weight(pairs + common) - _weight(pairs))
            many |= hits
        rest = np.flatnonzero(outer & ~many)
        if len(rest):
            # The others share few different counts, so each step is worked out once for all of them.
            kinds, at = np.unique(n[rest].astype(np.int64) * CLASSES + near[rest], return_inverse=True)
            base, more = pairs[kinds % CLASSES], (kinds // CLASSES)[:, None]
            first = np.flatnonzero(np.append(True, np.diff(word[rest]) != 0))
            gain[word[rest][first]] += np.add.reduceat((_weight(base + more) - _weight(base))[at], first)
        # Without the word itself, its own class has fewer pairs.
        total = pairs[near, old]
        own_steps = np.where(outer, 2 * _weight(total) - _weight(total - n) - _weight(total + n), 0)
        gain[every, own] += np.bincount(word, own_steps, size)
        inner = np.flatnonzero(~outer)
        base = pairs[old[inner]] - others[word[inner]]
        base[np.arange(len(inner)), old[inner]] -= n[inner] + alone[word[inner]]
        gain[word[inner]] += _weight(base + n[inner, None]) - _weight(base)
    # Pairs within a class only change for classes next to the word, or for all if it stands next to itself.
    word, near = np.nonzero((after > 0) | (before > 0) | (alone > 0)[:, None])
    n, m, twice = after[word, near], before[word, near], alone[word]
    corner = between[near, near] - (near == own[word]) * (n + m + twice)
    gain[word, near] += _weight(corner + n + m + twice) - _weight(corner + n) - _weight(corner + m) + _weight(corner)
    for counts, totals in ((after, between.sum(1)), (before, between.sum(0))):
        n = counts.sum(1) + alone
        kinds, at = np.unique(n, return_inverse=True)
        gain -= (_weight(totals + kinds[:, None]) - _weight(totals))[at]
        # Its own class has fewer words without it.
        total = totals[own]
        gain[every, own] += _weight(total + n) - 2 * _weight(total) + _weight(total - n)
    return gain[:, :-1].argmax(1)


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Numbers that look random, equal for equal ones."""
    numbers = numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (numbers ^ (numbers >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def takes_turn(words: np.ndarray, turn: int) -> np.ndarray:
    """Which words may move in a sweep: another half each time."""
    return mixed(words.view(np.uint64) + np.uint64(turn << 32)) >> np.uint64(63) == 1


def likelihood(between: np.ndarray) -> float:
    """Log-likelihood of all words under their classes, up to a constant."""
    return float(_weight(between).sum() - _weight(between.sum(0)).sum() - _weight(between.sum(1)).sum())


def moved(words: np.ndarray, own: np.ndarray, between: np.ndarray, turn: int, table: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The classes after a sweep that moves every second word, and each that has no class so far.

    ``table`` gives the neighbour counts of the rows that move. If all words moved at once, those that attract each other
    would keep changing places.
    """
    new, moving = own.copy(), np.flatnonzero((own < 0) | takes_turn(words, turn))
    new[moving] = best_classes(table(moving), own[moving], between)
    return new


PAIRS = StructType([StructField("pair", LongType()), StructField("times", LongType())])


def summed_pairs(pairs: DataFrame) -> np.ndarray:
    """(pair, times) as a matrix that tells how often each class follows each other one."""
    between = np.zeros(CLASSES * CLASSES)
    for row in pairs.groupBy("pair").agg(F.sum("times").alias("times")).collect():
        between[row.pair] = row.times
    return between.reshape(CLASSES, CLASSES)


def until_settled(step: Callable[[object, np.ndarray, int], tuple[object, np.ndarray]], between: np.ndarray) -> tuple[object, np.ndarray]:
    """Repeat a sweep until it gains little; the likeliest classes and how often each follows each other one."""
    classes, best, turn = None, None, 0
    while True:
        classes, between = step(classes, between, turn)
        reached = likelihood(between)
        gain = reached - best[0] if best else np.inf
        if gain > 0:
            best = reached, classes, between
        if gain <= LEAST_GAIN * between.sum():
            return best[1:]
        turn += 1


def cluster_dictionary(links: DataFrame, size: int, frequent: int) -> tuple[np.ndarray, np.ndarray]:
    """The classes of all words in the dictionary, and how often each class follows each other one there."""
    pairs = np.zeros((frequent, frequent))
    for row in links.filter((F.col("word") >= 0) & (F.col("word") < frequent)).select("word", "near").toLocalIterator():
        values = np.frombuffer(row.near, np.int64)
        pairs[row.word, (values & (1 << BITS) - 1) - 1 >> 1] = values >> BITS
    # The end of a text has the first number, and comes last where words are exchanged.
    start = np.full(size, -1, np.int16)
    start[:frequent] = np.roll(exchange_clusters(np.roll(pairs, (-1, -1), (0, 1))), 1)
    member = np.eye(CLASSES)[start[:frequent]]
    fixed = member.T @ pairs @ member
    others = links.filter(F.col("word") >= frequent).select("word", "near")
    if size == frequent:
        return start, fixed

    def sweep(class_of: np.ndarray | None, between: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
        old = start if class_of is None else class_of

        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                    words, near = part.column("word").to_numpy(), part.column("near")
                    new = moved(words, old[words], between, turn, lambda rows: class_table(near.take(pa.array(rows)), old))
                    yield pa.RecordBatch.from_arrays([part.column("word"), pa.array(new, pa.int64())], names=["word", "class"])

        found, new = others.mapInArrow(move, "word long, class long").toPandas(), old.copy()
        new[found["word"].to_numpy(np.int64)] = found["class"].to_numpy(np.int16)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(CLASSES * CLASSES)
            for batch in batches:
                for part in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                    total += class_pairs(part.column("near"), new[part.column("word").to_numpy()], new, frequent)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.astype(np.int64))], names=PAIRS.names)

        return new, fixed + summed_pairs(others.mapInArrow(count, PAIRS))

    return until_settled(sweep, fixed)


def cluster_rare(links: DataFrame, class_of: np.ndarray, fixed: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """(word, class) of all words outside the dictionary, and how often each class follows each other one in all texts."""
    codes = ArrayType(LongType())
    # Codes of neighbours have how often they occur above the lowest byte. Those in the dictionary keep theirs.
    state = StructType([StructField("word", LongType()), StructField("codes", codes), StructField("far", codes), StructField("class", LongType())])
    schema = StructType([*state.fields, *PAIRS.fields])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, values = unpacked(batch.column("near"))
            number = (values & (1 << BITS) - 1) - 1
            found = np.where(number < 0, SELF, class_of[number >> 1] + CLASSES * (number & 1))
            lists = _lists((values >> BITS) * 256 + found, row, batch.num_rows)
            unplaced, none = pa.array(np.full(batch.num_rows, -1)), _lists(values[:0], row[:0], batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("word"), lists, batch.column("far"), unplaced, none], names=[*state.names, "distant"])

    def sweep(placed: DataFrame | None, between: np.ndarray, turn: int) -> tuple[DataFrame, np.ndarray]:
        def table(part: pa.RecordBatch) -> np.ndarray:
            counts = np.zeros(part.num_rows * CODES)
            for name in ("codes", "distant"):
                row, values = listed(part.column(name))
                counts += np.bincount(row * CODES + values % 256, values // 256, len(counts))
            return counts.reshape(-1, CODES)

        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(CLASSES * CLASSES)
            for batch in batches:
                new = batch.column("class").to_numpy().copy()
                moving = np.flatnonzero((new < 0) | takes_turn(batch.column("word").to_numpy(), turn))
                # Many rare words have the same class and neighbours, so they move to the same class.
                _, alike, at = np.unique(marks(batch)[moving], return_index=True, return_inverse=True)
                chosen = [moving[alike[i : i + 2000]] for i in range(0, len(alike), 2000)]
                if chosen:
                    new[moving] = np.concatenate([best_classes(table(batch.take(pa.array(rows))), new[rows], between) for rows in chosen])[at]
                row, values = listed(batch.column("codes"))
                first, other = new[row], values % 256
                pairs = np.where(other < CLASSES, first * CLASSES + other, (other - CLASSES) * CLASSES + first)
                total += np.bincount(np.where(other == SELF, first * CLASSES + first, pairs), values // 256, len(total))
                nothing = pa.nulls(len(new), pa.int64())
                columns = [batch.column("word"), batch.column("codes"), batch.column("far"), pa.array(new, pa.int64()), nothing, nothing]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
            pairs = np.flatnonzero(total)
            nothing = [pa.nulls(len(pairs), kind) for kind in (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64())]
            yield pa.RecordBatch.from_arrays([*nothing, pa.array(pairs), pa.array(total[pairs].astype(np.int64))], names=schema.names)

        if placed is None:
            # One function does both, as each Python step has workers of its own.
            moves = links.filter("word < 0").mapInArrow(lambda batches: move(code(batches)), schema)
        else:
            none = F.array().cast(codes).alias("distant")
            # Only words next to others outside the dictionary have to learn the classes of these.
            distant = told(placed).groupBy("word").agg(F.collect_list(F.col("code") + 256).alias("distant"))
            rows = placed.filter(F.size("far") > 0).select(*state.names).join(distant, "word")
            rows = placed.filter(F.size("far") == 0).select(*state.names, none).union(rows)
            moves = rows.mapInArrow(move, schema)
        placed = materialize(moves, "classes")
        before = told(placed).filter(F.col("code") >= CLASSES)
        both = before.join(placed.filter(F.size("far") > 0).select("word", "class"), "word")
        both = both.select(((F.col("code") - CLASSES) * CLASSES + F.col("class")).alias("pair"), F.lit(1).cast("long").alias("times"))
        return placed, fixed + summed_pairs(placed.filter("pair is not null").select("pair", "times").union(both))

    placed, between = until_settled(sweep, fixed)
    return placed.filter("word is not null").select("word", "class"), between


def listed(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row of each value in lists, and the values."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()), lists.flatten().to_numpy()


def marks(rows: pa.RecordBatch) -> np.ndarray:
    """A number for each word, equal for words with the same class and the same neighbours."""
    found = mixed(rows.column("class").to_numpy() + (1 << 62))
    for name in ("codes", "distant"):
        row, values = listed(rows.column(name))
        sums = np.append(np.uint64(0), np.cumsum(mixed(mixed(values + 1)), dtype=np.uint64))
        ends = np.searchsorted(row, np.arange(len(found) + 1))
        found += sums[ends[1:]] - sums[ends[:-1]]
    return found


def told(placed: DataFrame) -> DataFrame:
    """(word, code): every word outside the dictionary tells its class to each such word next to it."""
    far = placed.select(F.explode("far").alias("far"), "class")
    before = (F.col("far").bitwiseAND(F.lit(1)) == 0).cast("long")
    return far.select(F.col("far").bitwiseAND(F.lit(-2).cast("long")).alias("word"), (F.col("class") + before * CLASSES).alias("code"))


def fill_by_ending(words: list[bytes], classes: np.ndarray) -> np.ndarray:
    """Give words without a class the one most common for their ending, or else the most common of all."""
    counts = Counter((last_bytes(w), c) for w, c in zip(words, classes.tolist()) if c >= 0)
    common = {end: c for (end, c), _ in sorted(counts.items(), key=lambda x: (x[1], x[0]))}
    other = int(np.bincount(classes[classes >= 0], minlength=1).argmax())
    return np.array([common.get(last_bytes(w), other) if c < 0 else c for w, c in zip(words, classes.tolist())], np.int16)


@dataclass
class Model:
    """What scoring needs besides the counts and classes of rare words."""

    class_of: np.ndarray
    ending_class: np.ndarray
    transition: np.ndarray
    class_total: np.ndarray
    dictionary: dict[bytes, int]
    train_tokens: int
    train_words: int
    counts: DataFrame | None = None
    key: str = field(default_factory=lambda: uuid.uuid4().hex)


def train(texts: DataFrame, text: str = "text") -> Model:
    """Learn counts and classes from all rows of ``texts``; null texts count as empty."""
    counts = materialize(word_counts(texts, text), "words")
    dictionary = most_frequent(counts, DICTIONARY_WORDS)
    ranked = sorted(dictionary, key=lambda w: (-dictionary[w], w))
    numbers = {w: i for i, w in enumerate([END, *ranked])}
    frequent = min(CLUSTERED_WORDS + 1, len(numbers))
    links = materialize(neighbours(texts, text, [END, *ranked], frequent), "neighbours")
    class_of, between = cluster_dictionary(links, len(numbers), frequent)
    # Those that only ever stand between rare words have no neighbour in the dictionary.
    class_of[1:] = fill_by_ending(ranked, class_of[1:])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            columns = [pa.array([f(w) for w in words], pa.int64()) for f in (rare_number, last_bytes)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("word"), batch.column("count")], names=["number", "ending", "word", "count"])

    # The dictionary has all words from its lowest count on.
    rare = counts.filter((F.col("word") != F.lit(END)) & (F.col("count") < min(dictionary.values(), default=2**63 - 1)))
    rare = rare.mapInArrow(number, "number long, ending long, word binary, count long")
    if int(counts.count()) > len(numbers):
        classes, between = cluster_rare(links, class_of, between)
    else:
        classes = texts.sparkSession.createDataFrame([], "word long, class long")
    # Words with equal numbers share a class.
    rare = rare.join(classes.withColumnRenamed("word", "number"), "number").select("word", "count", F.col("class").cast("int").alias("class"), "ending")
    rare = materialize(rare, "words")
    transition = np.log10((between + ADDED) / (between.sum(1, keepdims=True) + ADDED * CLASSES))
    # Each class leaves room for the words that it has and for one unseen word.
    by_ending = Counter((last_bytes(w), int(c)) for w, c in zip(ranked, class_of[1:]))
    known = texts.sparkSession.createDataFrame([(*k, n) for k, n in by_ending.items()], "ending long, class int, words long")
    by_ending = rare.groupBy("ending", "class").agg(F.count(F.lit(1)).alias("words")).union(known)
    by_ending = by_ending.groupBy("ending", "class").agg(F.sum("words").alias("words"))
    words = np.ones(CLASSES)
    words[-1] += 1
    for row in by_ending.groupBy("class").agg(F.sum("words").alias("words")).collect():
        words[row["class"]] += row.words
    ending_class = np.full(ENDS + 1, words[:-1].argmax())
    for row in by_ending.groupBy("ending").agg(F.max(F.struct("words", "class")).alias("most")).collect():
        ending_class[row.ending] = row.most["class"]
    class_total = np.log10(between.sum(0) + ADDED * words)
    total = counts.agg(F.sum("count").alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    ends = int(between[:, -1].sum())
    known = dictionary | ({END: ends} if ends else {})
    order = [numbers[w] for w in known]
    return Model(class_of[order].astype(np.int64), ending_class, transition, class_total, known, int(total.tokens or 0), int(total.words), rare.drop("ending"))


class Scorer:
    """Scores texts within a Python worker as far as the dictionary goes."""

    def __init__(self, model: Model):
        self.model = model
        self.words = pa.array(list(model.dictionary), pa.binary())
        self.logs = np.log10(np.array(list(model.dictionary.values()), float) + ADDED)

    def score(self, texts: pa.Array) -> list[pa.Array]:
        """Tokens, known tokens, log counts, log of the class part, rare words, their numbers, classes if unseen, open steps.

        Steps from class to class that involve a rare word stay open. They are listed by both sides, a rare word as
        ``CLASSES`` plus its place among those of the text.
        """
        model, (words, starts) = self.model, tokens(texts)
        codes, others = places(words, self.words)
        size, begins = len(self.words), starts[:-1]
        class_of = np.append(model.class_of, np.full(len(others), -1))
        known, logs = class_of >= 0, np.append(self.logs, np.zeros(len(others)))
        after, text = class_of[codes], np.repeat(np.arange(len(texts)), np.diff(starts))
        rare = np.flatnonzero(after < 0)
        kinds, at, numbers = np.unique(text[rare] * len(class_of) + codes[rare], return_inverse=True, return_counts=True)
        firsts = np.searchsorted(kinds, np.arange(len(texts) + 1) * len(class_of))
        after[rare] = CLASSES + at - firsts[text[rare]]
        before = np.append(0, after[:-1])
        before[begins] = CLASSES - 1
        closed, inner = (before < CLASSES) & (after < CLASSES), after < CLASSES
        path = np.zeros(len(codes))
        path[closed] = model.transition[before[closed], after[closed]]
        path[inner] -= model.class_total[after[inner]]
        ending = np.array([model.ending_class[last_bytes(w)] for w in others.to_pylist()], np.int32)
        steps = np.stack([before, after], 1)[~closed].ravel().astype(np.int32)
        step_ends = 2 * np.append(0, np.cumsum(~closed))[starts]
        offsets, kinds = pa.array(firsts, pa.int32()), kinds % len(class_of) - size
        return [
            pa.array(np.diff(starts)),
            *(pa.array(np.add.reduceat(values, begins)) for values in (known[codes].astype(np.int64), logs[codes], path)),
            *(pa.ListArray.from_arrays(offsets, values) for values in (others.take(pa.array(kinds)), pa.array(numbers), pa.array(ending[kinds]))),
            pa.ListArray.from_arrays(pa.array(step_ends, pa.int32()), pa.array(steps)),
        ]


def open_steps(found: np.ndarray, steps: np.ndarray, transition: np.ndarray, class_total: np.ndarray) -> float:
    """The log of the steps that scoring left open, with the (place * CLASSES + class) found for rare words."""
    rare = steps[0]
    classes = np.concatenate([np.arange(CLASSES), steps[1 : rare + 1]])
    classes[CLASSES + found // CLASSES] = found % CLASSES
    sides = steps[rare + 1 :].reshape(-1, 2)
    before, after = classes[sides].T
    return float(transition[before, after].sum() - class_total[after[sides[:, 1] >= CLASSES]].sum())


_SCORERS: dict[str, Scorer] = {}


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add to every row n_tokens, n_known, train_tokens, base_score and score of its whole text.

    ``base_score`` is the log10 probability under plain word frequencies, ``score`` under the class
    model. Perplexity is 10 ** (-score / n_tokens). Null and empty texts consist of the end alone.
    Existing columns of these names are replaced. Counts and classes of words outside the dictionary
    are looked up by a join, so every count is exact however large the vocabulary.
    """
    spark = docs.sparkSession
    counts, model.counts = model.counts, None
    shared = spark.sparkContext.broadcast(model)
    model.counts = counts

    def compute(texts: pa.Array) -> list[pa.Array]:
        key = shared.value.key
        if key not in _SCORERS:
            _SCORERS.clear()
            _SCORERS[key] = Scorer(shared.value)
        return _SCORERS[key].score(texts)

    fields = [StructField(n, LongType()) for n in ("n_tokens", "n_known")] + [StructField(n, DoubleType()) for n in ("logs", "path")]
    fields += [StructField("rare", ArrayType(BinaryType())), StructField("numbers", ArrayType(LongType()))]
    fields += [StructField(n, ArrayType(IntegerType())) for n in ("unseen", "steps")]
    own = [c for c in docs.columns if c not in {text, "n_tokens", "n_known", "train_tokens", "base_score", "score"}]
    # The caller's columns travel as one, so that none of their names can clash.
    given = F.struct(*(F.col(f"`{c}`") for c in own)) if own else F.lit(0)
    texts = docs.select(given.alias("given"), F.col(f"`{text}`").alias("text"))
    scored = with_columns(texts, "text", fields, compute, GATHERED_BYTES).drop("text").withColumn("row", F.monotonically_increasing_id())
    scored = materialize(scored, "scores")
    rare = scored.select("row", F.posexplode(F.arrays_zip(F.col("rare").alias("word"), F.col("numbers").alias("number"))).alias("place", "rare"))
    rare = rare.select("row", "place", "rare.*")
    found = rare.join(counts, "word").groupBy("row").agg(
        F.sum("number").alias("found"),
        F.sum(F.col("number") * F.log10(F.col("count") + ADDED)).alias("found_logs"),
        F.collect_list(F.col("place") * CLASSES + F.col("class")).alias("classes"),
    )
    joined = scored.drop("rare", "numbers").join(found, "row", "left").fillna(0, ["found", "found_logs"])
    classes = F.coalesce("classes", F.array().cast("array<int>"))
    joined = joined.withColumn("steps", F.concat(F.array(F.size(classes)), classes, F.array(F.size("unseen")), "unseen", "steps")).drop("classes", "unseen")
    transition, class_total = model.transition, model.class_total

    def close(column: pa.Array) -> list[pa.Array]:
        rows = np.split(column.flatten().to_numpy(), np.cumsum(np.diff(column.offsets.to_numpy()))[:-1])
        return [pa.array([open_steps(r[1 : r[0] + 1], r[r[0] + 1 :], transition, class_total) for r in rows], pa.float64())]

    joined = with_columns(joined, "steps", [StructField("rest", DoubleType())], close)
    n_known = F.col("n_known") + F.col("found")
    logs = F.col("logs") + F.col("found_logs") + (F.col("n_tokens") - n_known) * float(np.log10(ADDED))
    denominator = float(np.log10(model.train_tokens + ADDED * (model.train_words + 1)))
    return joined.select(
        *(F.col("given")[c].alias(c) for c in own),
        "n_tokens",
        n_known.alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * denominator).alias("base_score"),
        (logs + F.col("path") + F.col("rest")).alias("score"),
    )
