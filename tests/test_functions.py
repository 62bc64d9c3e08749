"""Column rules against their definitions: Python's strip/title, NumPy rounding, the date layouts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.functions import parse_date, reader_null, round2, scrub_text, standard_label, strip_space, title_case
from millwright.operators.headers import HeaderCollision, header_map, normalize_name

SPACES = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0 　"


def _eval(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn("v")).collect()]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZüÜß019_-' .", min_size=0, max_size=12), min_size=1, max_size=20))
def test_title_case_matches_python(spark, values):
    assert _eval(spark, title_case, values) == [v.title() for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab" + SPACES, min_size=0, max_size=8), min_size=1, max_size=20))
def test_strip_matches_python(spark, values):
    assert _eval(spark, strip_space, values) == [v.strip() for v in values]


def test_standard_label_cases(spark):
    raw = ["AI_Server_v1", "fuse_5a", "o'neil", "\tday", " nan ", "NAN", " p07 line 3", "PRÜFSTAND_a5", "   ", None]
    assert _eval(spark, standard_label, raw) == [
        "Ai_Server_V1", "Fuse_5A", "O'Neil", "Day", None, None, "P07 Line 3", "Prüfstand_A5", "", None]


def test_reader_tokens_and_load_scrub(spark):
    assert _eval(spark, reader_null, ["", "N/A", "NaN", "None", " None ", "x"]) == [None, None, None, None, " None ", "x"]
    assert _eval(spark, scrub_text, [" None ", "NaT", "", "   ", "nan", " x ", "0"]) == [None, None, None, None, None, " x ", "0"]


def test_parse_date_layouts(spark):
    raw = ["2025-03-07", "3/7/2025", "7-Mar-2025", "2025/3/7", "Mar 7, 2025", "2025-03-07 14:05:00", "07/03/2025",
           "01/06/2025", "7-Jan-2025", "2025-01-10 13:00:00", "2025-02-30", "13/01/2025", "junk", "", "TBD", "45678",
           "2025-13-01", "2025-001-01", " 2025-03-07"]
    d = dt.date
    assert _eval(spark, parse_date, raw) == [
        d(2025, 3, 7), d(2025, 3, 7), d(2025, 3, 7), d(2025, 3, 7), d(2025, 3, 7), d(2025, 3, 7), d(2025, 7, 3),
        d(2025, 1, 6), d(2025, 1, 7), d(2025, 1, 10), None, None, None, None, None, None, None, None, None]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=4000), min_size=1, max_size=30))
def test_round2_matches_numpy(spark, ns):
    values = [n / 4000 * 100 for n in ns]
    assert _eval(spark, round2, values, "double") == [float(np.round(v, 2)) for v in values]


def test_header_rule():
    assert normalize_name(" Cost (USD) ") == "COST_USD"
    assert normalize_name("WO-ID") == "WOID"
    assert normalize_name("a  b") == "A__B"
    with pytest.raises(HeaderCollision):
        header_map(["a b", "A_B"])
    with pytest.raises(HeaderCollision):
        header_map(["()"])
