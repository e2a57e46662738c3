"""Fill-in-the-middle texts: exact round trips and cuts. All texts are made up for the tests."""

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from venuekit.llm import fill_in_middle as fim

TEXTS = st.text(st.sampled_from(" \t\nab.é日😀<P>S\x85"), max_size=40)
UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@given(TEXTS)
def test_index_converts_every_cut_both_ways(text):
    index = fim.MultibyteIndex(np.frombuffer(text.encode(), np.uint8))
    for chars in range(len(text) + 1):
        offset = len(text[:chars].encode())
        assert (index.chars(offset), index.offset(chars)) == (chars, offset)


@given(TEXTS, st.integers(0, 2**32), st.integers(0, 2**32), st.booleans())
def test_parts_end_after_whole_units(text, a, b, by_word):
    units = UNITS.findall(text) if by_word else list(text)
    first, second = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    parts = ["".join(units[:first]), "".join(units[first:second]), "".join(units[second:])]
    assert fim.three_parts(text, (a, b), by_word) == (len(units), parts, len(parts[0]), len(parts[1]))


@pytest.mark.parametrize("by_word", [True, False])
def test_every_text_can_be_restored(spark, by_word):
    texts = [None, "", " ", "\n\n", "é日😀", "has <S> inside", "word " * 50_000, "x" * 200_000, "a < b > c"] + [f"text é{n} of {n} words" for n in range(200)]
    rows = [(n, text, "other") for n, text in enumerate(texts)] + [(3, "\n\n", "other"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    changed = fim.fill_in_middle(docs, percent=90, by_word=by_word)
    got = changed.select("doc_id", "form", "fim", "text", fim.restored(F.col("text"), F.col("fim.form")).alias("back")).collect()
    assert sorted((r.doc_id or -1, r.back, r.form or "") for r in got) == sorted((i or -1, t or "", f or "") for i, t, f in rows)
    forms = {r.fim.form for r in got}
    assert forms == {"plain", "spm", "psm"}
    assert {r.fim.form for r in got if r.doc_id in (None, 0, 1, 5)} == {"plain"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
