"""Spelling variants against all pairs of words. All words are made up for the tests."""

import random

from venuekit.llm import spelling_variants as variants


def near(a, b):
    """True if one inserted, deleted or replaced character makes two different words equal."""
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def plain_result(counts, times):
    forms, found = {}, {}
    for word, n in counts.items():
        others = [other for other in counts if near(word, other)]
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best is not None and counts[best] >= times * n else None
        found[word] = len(others)

    def root(word):
        return word if forms[word] is None else root(forms[word])

    return {(w, forms[w], root(w), n, found[w], counts.get(forms[w])) for w, n in counts.items()}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(3)
    counts = {"".join(rng.choices("abé", k=rng.randint(0, 6))): rng.choice([1, 1, 2, 4, 8, 8, 40, 300]) for _ in range(400)}
    long = "ab" * 40
    counts |= {long: 90, long[1:]: 3, "b" + long[1:]: 5, long[:64]: 2, long[:65]: 7, long[:63] + "x": 30, long[:33] + "é" + long[33:]: 1}
    rows = [*counts.items(), (None, 4), ("unknown", None), ("never", 0)]
    words = spark.createDataFrame([(*row, "x") for row in rows], "word string, n long, place string")
    for times in (2, 10):
        got = variants.spelling_variants(words, times)
        assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        assert {tuple(r) for r in got.collect()} == plain_result(counts, times)
    assert variants.spelling_variants(words.limit(0)).count() == 0


def test_words_are_counted_over_all_texts(spark):
    texts = [None, "", "Bäckerei BÄCKEREI backers", "bäckerei-Bäckerei", "ÉCLAIRS éclairs " * 2, "y" * 100_000, "y" * 100_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: r.n for r in variants.count_words(docs).collect()}
    assert got == {"bäckerei": 3, "éclairs": 2, "Éclairs": 2, "y" * 100_000: 2}


def test_very_long_words_are_compared(spark):
    long = "abcdefghij" * 5_000
    words = spark.createDataFrame([(long, 50), (long[:-1], 2), (long[:777] + "x" + long[778:], 3)], "word string, n long")
    got = {(r.n, r.form_n, r.n_near) for r in variants.spelling_variants(words).collect()}
    assert got == {(50, None, 2), (2, 50, 1), (3, 50, 1)}
