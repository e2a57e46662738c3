"""Byte-pair encoding and decoding by speculation and verification.

A greedy longest match proposes the tokens of a word. A sequence of tokens is what byte-pair
merging would give exactly if each two neighbours are compatible, that is, if merging their joined
text gives the same two tokens back. All pairs of a batch are checked at once with numpy; only words
with an incompatible pair are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import re
from itertools import chain, islice, repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField
from tokenizers import pre_tokenizers

from venuekit.llm.arrow_steps import with_columns

NEVER = 1 << 40
#: Up to this many bytes a word is merged by scanning, beyond with a queue.
SHORT_WORD = 100
#: Pieces whose tokens a Python worker remembers; further ones are encoded each time they occur.
REMEMBERED = 500_000
#: A space before a visible character always starts a new word.
PIECES = re.compile(r"(?= \S)")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies, as letter -> byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encoder for one byte-level vocabulary file (its JSON text)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*self.ids.values(), *self.special.values()])
        self.size = size
        # How each token was made: the rank of its merge (-1 for single bytes) and its two halves.
        self.rank = np.full(size, -1, np.int64)
        self.left = np.arange(size)
        self.right = np.arange(size)
        self.merges: dict[tuple[int, int], int] = {}
        self.made: list[int] = []
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            first, second, made = self.ids[a], self.ids[b], self.ids[a + b]
            self.merges[first, second] = rank
            self.made.append(made)
            self.rank[made], self.left[made], self.right[made] = rank, first, second
        keys = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array(list(self.merges.values()), np.int64)[order]

        self.longest = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.longest.add_word(token, i)
        self.longest.make_automaton()
        longest_first = sorted(self.special, key=len, reverse=True)
        self.specials = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None
        self.words = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        # Remembered pieces: their number, and the tokens of all of them one after the other.
        self.known: dict[str, int] = {}
        self.tokens = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def pair_rank(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first * self.size + second
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def compatible(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between each ``first`` and ``second`` in place.

        Goes back through the merges that made both tokens, latest first. At each moment the two
        symbols beside the border could have merged with each other; the border falls if that merge
        came before the ones that really took them.
        """
        result = np.ones(len(first), bool)
        rows = np.arange(len(first))
        a, b = first.astype(np.int64), second.astype(np.int64)
        a_taken = np.full(len(first), NEVER)
        b_taken = a_taken.copy()
        while len(rows):
            across = self.pair_rank(a, b)
            falls = (across < a_taken) & (across <= b_taken)
            result[rows[falls]] = False
            more = ~falls & (np.maximum(self.rank[a], self.rank[b]) >= 0)
            rows, a, b, a_taken, b_taken = (x[more] for x in (rows, a, b, a_taken, b_taken))
            undo_a = self.rank[a] > self.rank[b]
            a_taken = np.where(undo_a, self.rank[a], a_taken)
            b_taken = np.where(undo_a, b_taken, self.rank[b])
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return result

    def merge(self, word: str) -> list[int]:
        """Exact merging, lowest rank first and leftmost among equals."""
        ids = [self.ids[c] for c in word]
        if len(ids) > SHORT_WORD:
            return self.merge_long(ids)
        find, made = self.merges.get, self.made
        ranks = [find(pair, NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) < NEVER:
            i = ranks.index(rank)
            ids[i : i + 2] = [made[rank]]
            del ranks[i]
            if i:
                ranks[i - 1] = find((ids[i - 1], ids[i]), NEVER)
            if i < len(ranks):
                ranks[i] = find((ids[i], ids[i + 1]), NEVER)
        return ids

    def merge_long(self, ids: list[int]) -> list[int]:
        """The same with a queue, in n log n steps."""
        end = len(ids)
        after = list(range(1, end + 1))
        before = list(range(-1, end - 1))
        find = self.merges.get
        queue = [(rank, i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if (rank := find(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= end or ids[j] != b:
                continue
            ids[i], ids[j] = self.made[rank], -1
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < end and (rank := find((ids[x], ids[y]))) is not None:
                    heapq.heappush(queue, (rank, x, ids[x], ids[y]))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The tokens of each word, proposed by longest match and merged exactly where that fails."""
        proposed = [[i for _, i in self.longest.iter_long(w)] for w in words]
        counts = np.fromiter(map(len, proposed), np.int64, len(proposed))
        tokens = np.fromiter(chain.from_iterable(proposed), np.int64, int(counts.sum()))
        word_of = np.repeat(np.arange(len(words)), counts)
        inside = np.flatnonzero(word_of[1:] == word_of[:-1])
        pairs, where = np.unique(tokens[inside] * self.size + tokens[inside + 1], return_inverse=True)
        right = self.compatible(pairs // self.size, pairs % self.size)[where]
        for k in np.unique(word_of[inside[~right]]).tolist():
            proposed[k] = self.merge(words[k])
        return proposed

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """The tokens of each piece.

        Pieces that begin with a space and a visible character are split into words in one go, since
        no word reaches over such a start. Others, as at the start of a text, are split alone.
        """
        joined = [p for p in pieces if PIECES.match(p)]
        split = self.words.pre_tokenize_str("".join(joined))
        starts = np.fromiter((start for _, (start, _) in split), np.int64, len(split))
        ends = np.searchsorted(starts, np.cumsum([0, *map(len, joined)])).tolist()
        words = {p: [w for w, _ in split[a:b]] for p, a, b in zip(joined, ends, ends[1:])}
        for p in pieces:
            if p not in words:
                words[p] = [w for w, _ in self.words.pre_tokenize_str(p)]
        distinct = list(dict.fromkeys(chain.from_iterable(words.values())))
        tokens = dict(zip(distinct, self.encode_words(distinct)))
        return [list(chain.from_iterable(tokens[w] for w in words[p])) for p in pieces]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts one after the other, and where each text's ids end, after a 0.

        A special token's string counts as that token.
        """
        pieces: list[str] = []
        text_ends = [0]
        for text in texts:
            for k, part in enumerate(self.specials.split(text) if self.specials else [text]):
                if k % 2:
                    pieces.append(part)
                elif part:
                    pieces += PIECES.split(part)
            text_ends.append(len(pieces))
        places = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(places < 0).tolist()
        new: dict[str, int] = {}
        places[missing] = [new.setdefault(pieces[i], len(self.known) + len(new)) for i in missing]
        plain = [p for p in new if p not in self.special]
        encoded = dict(zip(plain, self.encode_pieces(plain))) | {p: [i] for p, i in self.special.items()}
        lists = [encoded[p] for p in new]
        tokens = np.concatenate([self.tokens, np.fromiter(chain.from_iterable(lists), np.int32)])
        ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, lists), np.int64))])
        room = max(0, REMEMBERED - len(self.known))
        if room and new:
            self.known.update(islice(new.items(), room))
            self.ends = ends[: len(self.known) + 1]
            self.tokens = tokens[: self.ends[-1]]
        sizes = ends[places + 1] - ends[places]
        done = np.concatenate([[0], np.cumsum(sizes)])
        ids = tokens[np.repeat(ends[places] - done[:-1], sizes) + np.arange(done[-1])]
        return ids, done[text_ends]


def vocabulary_bytes(vocabulary: str) -> pa.Array:
    """The bytes that each token id stands for."""
    spec = json.loads(vocabulary)
    letters = byte_letters()
    texts = {i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items()}
    texts |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return pa.array([texts.get(i, b"") for i in range(max(texts) + 1)], pa.large_binary())


def decode_ids(ids: pa.Array, ends: np.ndarray, vocabulary: pa.Array) -> pa.Array:
    """The texts of token ids laid out one after the other; bytes that are no UTF-8 are replaced."""
    tokens = vocabulary.take(ids)
    offsets = np.frombuffer(tokens.buffers()[1], np.int64)[tokens.offset :][ends]
    texts = pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(offsets), tokens.buffers()[2]])
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array([t.decode("utf-8", "replace") for t in texts.cast(pa.large_binary()).to_pylist()], pa.string())
    return texts.cast(pa.string())


_LOADED: dict[tuple, object] = {}


def _loaded(make, shared):
    """``make`` of the shared vocabulary, once per Python worker."""
    key = (make.__name__, hash(shared.value))
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = make(shared.value)
    return _LOADED[key]


def _share(df: DataFrame, vocabulary_file: str):
    """The vocabulary file's text, a few MB whatever the data, for all workers."""
    with open(vocabulary_file, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(df: DataFrame, vocabulary_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of ``text``; null and empty texts get an empty list.

    Whole texts are encoded, however long. An existing column named ``ids`` is replaced.
    """
    shared = _share(df, vocabulary_file)

    def compute(texts: pa.Array) -> list[pa.Array]:
        found, ends = _loaded(Encoder, shared).encode([t or "" for t in texts.to_pylist()])
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found))]

    return with_columns(df, text, [StructField(ids, ArrayType(IntegerType(), False))], compute)


def decode(df: DataFrame, vocabulary_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that the token ids stand for; null and empty lists give an empty text."""
    shared = _share(df, vocabulary_file)

    def compute(lists: pa.Array) -> list[pa.Array]:
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        return [decode_ids(lists.flatten(), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), _loaded(vocabulary_bytes, shared))]

    return with_columns(df, ids, [StructField(text, StringType())], compute)
