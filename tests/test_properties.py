"""Number reading and cell cleaning agree with plain Python on generated text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.functions import clean_cell, to_number

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
PLACEHOLDERS = {"", "-", "DNF", "DNS", "DSQ", "pres only", "RFP", "N/A"}
# Characters the extracted cells hold, white space of several kinds included.
ALPHABET = "0123456789.+-eE $,HTt \t\n\xa0DNFSQRPAN/"


def python_number(v):
    if v is None or not NUMBER.fullmatch(v):
        return None
    return float(v)


def python_clean(v):
    if v is None:
        return None
    s = v.strip()
    return None if s in PLACEHOLDERS else s


cells = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=8), st.sampled_from(sorted(PLACEHOLDERS)))


@settings(max_examples=5, deadline=None)
@given(st.lists(cells, min_size=50, max_size=200))
def test_to_number_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(to_number(F.col("v"))).collect()]
    want = [python_number(v) for v in values]
    for g, w, v in zip(got, want, values):
        assert (g is None and w is None) or (g is not None and w is not None and abs(g - w) <= 1e-12 * max(1, abs(w))), v


@settings(max_examples=5, deadline=None)
@given(st.lists(cells, min_size=50, max_size=200))
def test_clean_cell_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(clean_cell(F.col("v"))).collect()]
    assert got == [python_clean(v) for v in values]
