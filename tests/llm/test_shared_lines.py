"""Removal of shared lines against a plain computation. All texts are made up for the tests."""

import random

import pytest

from venuekit.llm import line_dedup

LONG = "This line is long enough to count as shared text."


def plain_result(rows, least_chars, least_documents):
    """Every row's text without the lines held by enough documents, but for the largest of those."""

    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line).strip(" \t\n\v\f\r")

    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None:
                holders.setdefault(key(line), set()).add(doc)

    def stays(doc, line):
        found = holders.get(key(line), ())
        return doc is None or len(key(line)) < least_chars or len(found) < least_documents or doc == max(found)

    return [(doc, None if text is None else "\n".join(x for x in text.split("\n") if stays(doc, x))) for doc, text in rows]


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_lines_stay_in_the_largest_document_only(spark, partitions):
    rng = random.Random(5)
    pool = [f"{'é' if n % 3 else 'x'}{n} shared" * (n % 4 + 1) for n in range(12)] + ["", " ", LONG]
    dressed = [lambda s: s, str.upper, lambda s: f" \t{s}\r", lambda s: f"\x85{s}"]
    rows = [(n, "\n".join(rng.choice(dressed)(rng.choice(pool)) for _ in range(rng.randint(0, 25)))) for n in range(150)]
    rows += [(n, LONG) for n in range(200, 500)]
    rows += [(7, LONG), (7, LONG), (8, None), (None, LONG), (None, None), (900, f"{LONG}\n" * 3000)]
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = spark.createDataFrame([(*row, "kept") for row in rows], "doc_id long, text string, bitmap string")
        got = line_dedup.drop_shared_lines(docs, least_chars=20, least_documents=4).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    order = lambda pair: (pair[0] is None, pair[0] or 0, pair[1] is None, pair[1] or "")
    assert sorted(((r.doc_id, r.text) for r in got), key=order) == sorted(plain_result(rows, 20, 4), key=order)
    assert {r.bitmap for r in got} == {"kept"}
    assert [r.n_dropped for r in got if r.doc_id == 900] == [0]


def test_no_documents_lose_no_lines(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.drop_shared_lines(empty).count() == 0


def test_a_hash_that_goes_on_in_other_ranges_stays_open():
    lines = [(doc, 0, 0, b"a") for doc in (9, 8, 7)] + [(doc, 0, 0, b"b") for doc in (5, 4, 3, 2)] + [(6, 0, 0, b"c"), (5, 0, 1, b"c")]
    found = list(line_dedup.later_copies(lines, 3))
    assert [row for row in found if row[3] is None] == [(4, 0, 0, None, None), (3, 0, 0, None, None), (2, 0, 0, None, None)]
    assert [row for row in found if row[4]] == [(9, None, None, b"a", 3), (6, None, None, b"c", 2)]
    assert [row[0] for row in found if row[3] and not row[4]] == [9, 8, 7, 5]


def test_bitmaps_are_small_and_keep_all_other_lines():
    text = "\n".join(map(str, range(100_000)))
    bitmap = line_dedup.keep_bitmap([0, 99_000])
    assert len(bitmap) < 200
    assert line_dedup.kept_text(text, bitmap).split("\n") == [str(n) for n in range(100_000) if n not in (0, 99_000)]
