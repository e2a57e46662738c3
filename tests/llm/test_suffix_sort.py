import random

import numpy as np
import pytest

from venuekit.llm import suffix_sort


def common(a: bytes, b: bytes) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


@pytest.mark.parametrize("colliding", [False, True])
def test_equals_plain_sorting(colliding, monkeypatch):
    if colliding:
        # All prefixes of one length get the same hash.
        monkeypatch.setattr(suffix_sort, "prefix_hashes", lambda w: np.zeros((len(w), w.shape[1] + 1), np.uint64))
    rng = random.Random(3)
    texts, groups = [], []
    for group, count in enumerate([1, 700, 2, 3, 1, 64, 65]):
        stem = bytes(rng.choices(b"ab\0", k=40))
        texts += [stem[: rng.randint(0, 40)] + bytes(rng.choices(b"ab\0\xff", k=rng.randint(0, 24))) for _ in range(count)]
        groups += [group] * count
    order, shared = suffix_sort.sort_suffixes(texts, 64, np.array(groups))
    assert sorted(order) == list(range(len(texts)))
    assert [groups[i] for i in order] == groups
    # Texts that differ only in zero bytes at their ends go by size.
    wanted = sorted(range(len(texts)), key=lambda i: (groups[i], texts[i].ljust(64, b"\0"), len(texts[i])))
    assert [texts[i] for i in order] == [texts[i] for i in wanted]
    for place, (a, b) in enumerate(zip(order, order[1:]), 1):
        assert shared[place] == (common(texts[a], texts[b]) if groups[a] == groups[b] else -1)


def test_nothing_to_sort():
    order, shared = suffix_sort.sort_suffixes([], 64, np.zeros(0, np.int64))
    assert len(order) == len(shared) == 0
