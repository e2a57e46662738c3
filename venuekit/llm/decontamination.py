"""Benchmark decontamination: find training texts that contain test items.

The test items form a BM25 inverted index. Every training text is cut into overlapping passages and
each passage is a query: block-max WAND returns all items of which it has enough, weighed by how
rare the words are. Candidates are then verified word by word, question and answer together.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from venuekit.llm.arrow_steps import with_columns
from venuekit.session import materialize, ship_package

WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.?!])\s+")
SHINGLE_WORDS = 5
K1, B = 1.2, 0.75
#: Postings that share one stored maximum.
BLOCK = 64
#: Items whose maxima are kept together for ruling passages out.
GROUP = 8
#: Items in one index; a larger benchmark is searched in several rounds.
ITEMS_PER_INDEX = 50_000


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """All runs of five words, or the whole sequence if it is shorter."""
    if not words:
        return set()
    return {tuple(words[i : i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))}


@dataclass(frozen=True)
class Totals:
    """What BM25 needs to know about all items together."""

    items: int
    words: int
    longest: int
    #: How many items contain each word.
    frequency: dict[str, int]


class Postings:
    """The items that contain one word, with the share of each item's own BM25 score that it brings."""

    def __init__(self, entries: list[tuple[int, float]]):
        self.items = [i for i, _ in entries]
        self.shares = [s for _, s in entries]
        self.most = max(self.shares)
        self.block_most = [max(self.shares[i : i + BLOCK]) for i in range(0, len(entries), BLOCK)]

    def seek(self, at: int, item: int) -> int:
        """The first place from ``at`` on with an item not below ``item``, skipping whole blocks."""
        while at + BLOCK < len(self.items) and self.items[at + BLOCK] < item:
            at += BLOCK
        while at < len(self.items) and self.items[at] < item:
            at += 1
        return at


class ItemIndex:
    """Inverted index of test items given as (id, text), for finding ``threshold`` of an item's score.

    If these are only some of the items, ``totals`` describes all of them.
    """

    def __init__(self, items: list[tuple[int, str]], threshold: float, totals: Totals | None = None):
        self.threshold = threshold
        self.ids, self.whole, self.answers, counts = [], [], [], []
        for id, text in items:
            words = WORD.findall((text or "").lower())
            if words:
                self.ids.append(id)
                self.whole.append(shingles(words))
                self.answers.append(set(WORD.findall(SENTENCE_END.split(text.strip())[-1].lower())))
                counts.append(Counter(words))
        lengths = [sum(c.values()) for c in counts]
        totals = totals or Totals(len(counts), sum(lengths), max(lengths, default=1), Counter(w for c in counts for w in c))
        self.span = totals.longest
        average = totals.words / max(1, totals.items)
        frequency = totals.frequency
        entries = defaultdict(list)
        for i, (words, length) in enumerate(zip(counts, lengths)):
            weights = {
                w: math.log(1 + (totals.items - frequency[w] + 0.5) / (frequency[w] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * length / average))
                for w, n in words.items()
            }
            own = sum(weights.values())
            for w, weight in weights.items():
                entries[w].append((i, weight / own))
        self.number = {w: k for k, w in enumerate(entries)}
        self.postings = [Postings(e) for e in entries.values()]
        common, self.common_most = self.set_common_aside(len(counts))
        # For the other words: the most that each brings to any item of each small group of items.
        self.groups = len(counts) // GROUP + 1
        most = [defaultdict(float) for _ in self.postings]
        for k, p in enumerate(self.postings):
            for i, share in zip(p.items, p.shares) if k not in common else ():
                most[k][i // GROUP] = max(share, most[k][i // GROUP])
        self.first = np.cumsum([0, *map(len, most)])
        self.group = np.array([g for m in most for g in m], np.int64)
        self.group_most = np.array([x for m in most for x in m.values()], float)

    def set_common_aside(self, items: int) -> tuple[set[int], float]:
        """The most widespread words, taken as long as no item owes them over half the threshold.

        Also returns the most that any item owes to them together. They are left out of the first
        bound, which counts them with that sum.
        """
        owed, common = np.zeros(items), set()
        for k in sorted(range(len(self.postings)), key=lambda k: -len(self.postings[k].items)):
            postings = self.postings[k]
            after = owed[postings.items] + postings.shares
            if after.max() <= self.threshold / 2:
                owed[postings.items] = after
                common.add(k)
        return common, float(owed.max(initial=0.0))

    def search(self, terms: list[int]) -> list[int]:
        """All items of which the terms bring at least the threshold (block-max WAND)."""
        threshold = self.threshold
        cursors = [[p.items[0], 0, p] for p in (self.postings[t] for t in terms)]
        found = []
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, None
            for k, (_, _, postings) in enumerate(cursors):
                bound += postings.most
                if bound >= threshold:
                    pivot = k
                    break
            if pivot is None:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            near = cursors[: pivot + 1]
            for c in near:
                c[1] = c[2].seek(c[1], item)
            here = [c for c in near if c[1] < len(c[2].items)]
            target = item
            if sum(c[2].block_most[c[1] // BLOCK] for c in here) >= threshold:
                if sum(c[2].shares[c[1]] for c in here if c[2].items[c[1]] == item) >= threshold:
                    found.append(item)
            else:
                # No item can reach the threshold before one of these blocks ends or another word joins in.
                ends = [c[2].items[min((c[1] // BLOCK + 1) * BLOCK, len(c[2].items)) - 1] for c in here]
                others = [cursors[pivot + 1][0] - 1] if pivot + 1 < len(cursors) else []
                target = max(item, min(ends + others, default=item))
            for c in near:
                c[1] = c[2].seek(c[1], target + 1)
                c[0] = c[2].items[c[1]] if c[1] < len(c[2].items) else -1
            cursors = [c for c in cursors if c[0] >= 0]
        return found

    def passages(self, words: list[str]) -> Iterator[tuple[list[str], list[int]]]:
        """Each passage that could reach the threshold, with the numbers of its known words.

        A passage is two neighbouring stretches as long as the longest item, so every place where an
        item could stand lies inside one. The best that its words could bring to any item of each group
        rules most passages out.
        """
        find = self.number.get
        terms = np.fromiter((find(w, -1) for w in words), np.int64, len(words))
        known = np.flatnonzero(terms >= 0)
        if not len(known):
            return
        pairs = np.unique(known // self.span * len(self.postings) + terms[known])
        stretch, term = np.divmod(pairs, len(self.postings))
        stretches = (len(words) - 1) // self.span + 1
        sizes = self.first[term + 1] - self.first[term]
        at = np.repeat(self.first[term] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        cells = np.repeat(stretch, sizes) * self.groups + self.group[at]
        bounds = np.bincount(cells, self.group_most[at], minlength=(stretches + 1) * self.groups).reshape(-1, self.groups)
        bounds = (bounds[:-1] + bounds[1:]).max(1)
        first = np.searchsorted(stretch, np.arange(stretches + 3))
        for k in np.flatnonzero(bounds >= self.threshold - self.common_most).tolist():
            if k and k == stretches - 1:
                continue  # the last stretch is part of the passage before
            own = np.unique(term[first[k] : first[k + 2]]).tolist()
            yield words[k * self.span : (k + 2) * self.span], own

    def contained(self, text: str, min_overlap: float) -> dict[int, float]:
        """The items that a text contains, with the share of each item's shingles in it."""
        result: dict[int, float] = {}
        for passage, terms in self.passages(WORD.findall(text.lower())):
            candidates = self.search(terms)
            if candidates:
                own, words = shingles(passage), set(passage)
                for i in candidates:
                    overlap = len(self.whole[i] & own) / len(self.whole[i])
                    answered = 2 * len(self.answers[i] & words) >= len(self.answers[i])
                    if overlap >= min_overlap and answered:
                        result[i] = max(overlap, result.get(i, 0.0))
        return {self.ids[i]: overlap for i, overlap in result.items()}


def item_words(items: DataFrame, text: str, part: str) -> DataFrame:
    """(part, word, length): each different word of every item; a null word has the item's length."""
    ship_package(items.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, value in zip(batch.column(part).to_pylist(), batch.column(text).to_pylist()):
                words = WORD.findall((value or "").lower())
                if words:
                    own = [None, *set(words)]
                    columns = [pa.array([i] * len(own), pa.int64()), pa.array(own, pa.string()), pa.array([len(words)] * len(own), pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, names=["part", "word", "length"])

    return items.select(part, text).mapInArrow(run, "part long, word string, length long")


def mark_leaks(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    min_score: float = 0.6,
    min_overlap: float = 0.8,
) -> DataFrame:
    """Add ``leaked``: a (item_id, overlap) for each test item that a row's whole text contains.

    An item counts as contained if one passage has at least ``min_overlap`` of its five-word
    shingles and at least half of the words of its last sentence, the answer. ``min_score`` is the
    share of the item's BM25 score that makes a passage a candidate. Case and punctuation are
    ignored. Null and empty texts and items match nothing. An existing column ``leaked`` is replaced.
    """
    spark = docs.sparkSession
    kind = StructType([StructField(item_id, items.schema[item_id].dataType), StructField("overlap", DoubleType())])
    field = StructField("leaked", ArrayType(kind))

    def searcher(shared):
        def compute(texts: pa.Array) -> list[pa.Array]:
            found = [shared.value.contained(t or "", min_overlap) for t in texts.to_pylist()]
            return [pa.array([[{item_id: i, "overlap": o} for i, o in f.items()] for f in found], to_arrow_type(field.dataType))]

        return compute

    rounds = math.ceil(items.count() / ITEMS_PER_INDEX)
    marked = docs.withColumn("leaked", F.array().cast(field.dataType))
    parts = items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text"), F.pmod(F.xxhash64(item_text), F.lit(max(1, rounds))).alias("part"))
    if rounds > 1:
        words = materialize(item_words(parts, "text", "part"), "items")
        whole = words.filter("word IS NULL").agg(F.count(F.lit(1)), F.sum("length"), F.max("length")).first()
        frequency = materialize(words.filter("word IS NOT NULL").groupBy("word").agg(F.count(F.lit(1)).alias("items")), "items")
    for k in range(rounds):
        totals = None
        if rounds > 1:
            own = frequency.join(words.filter(F.col("part") == k), "word", "left_semi")
            totals = Totals(whole[0], whole[1] or 0, whole[2] or 1, {r.word: r["items"] for r in own.collect()})
        index = ItemIndex([tuple(r) for r in parts.filter(F.col("part") == k).select("id", "text").collect()], min_score, totals)
        before = marked.withColumnRenamed("leaked", "leaked_before")
        found = with_columns(before, text, [field], searcher(spark.sparkContext.broadcast(index)))
        marked = found.withColumn("leaked", F.concat("leaked_before", "leaked")).drop("leaked_before")
    return marked
