import random
from collections import Counter

from venuekit.llm.repeated_text import LENGTH, remove_repeats


def test_equals_comparing_all_strings(spark):
    rng = random.Random(12)
    make = lambda n: "".join(rng.choices("abcé \n", k=n))
    shared = [make(rng.randint(150, 900)) for _ in range(6)]
    texts = [make(rng.randint(0, 500)) + rng.choice(shared)[rng.randint(0, 99) :] + make(rng.randint(0, 300)) for _ in range(60)]
    texts += [shared[0], shared[0], "a" * 1000, "ab" * 300, "x" * 199, "y" * 200, "z" * 201, "", None, make(3000), make(250) * 3]
    octets = [(t or "").encode() for t in texts]
    counts = Counter(o[i : i + LENGTH] for o in octets for i in range(len(o) - LENGTH + 1))
    wanted = {}
    for k, o in enumerate(octets):
        gone = set()
        for i in range(len(o) - LENGTH + 1):
            if counts[o[i : i + LENGTH]] > 1:
                gone.update(range(i, i + LENGTH))
        wanted[k] = (bytes(b for i, b in enumerate(o) if i not in gone), sum(i - 1 not in gone for i in gone))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: (bytes(r.kept), len(r.removed)) for r in remove_repeats(rows).collect()} == wanted


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, "a b " * 100, "x"), (1, "c" * 150, None), (1, None, None)], "doc_id long, text string, kept string")
    assert {len(r.kept) for r in remove_repeats(rows).collect()} == {0, 150}
    assert remove_repeats(rows.limit(0)).count() == 0


def test_columns_of_any_name_are_kept(spark):
    docs = spark.createDataFrame([(1, "short", "a", "b")], "doc_id long, text string, row string, ranges string")
    (found,) = remove_repeats(docs).collect()
    assert (found.row, found.ranges, bytes(found.kept)) == ("a", "b", b"short")
