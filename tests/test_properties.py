"""Property checks: splitting and number text against plain-Python models."""

import math
import struct

from hypothesis import given, settings
from hypothesis import strategies as st

from kelvin.functions.strings import number_text, split_keep_leading, split_tokens_py


def java_like_split(s: str, sep: str) -> list[str]:
    """Model: split keeping every field, then drop trailing empty fields
    (an empty input keeps its single empty field)."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


texts = st.text(alphabet=st.sampled_from(list("ab_ ,\t\né中")), max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20), st.sampled_from(["_", ",", " "]))
def test_split_matches_model(spark, values, sep):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(split_keep_leading("s", sep)).collect()]
    assert got == [java_like_split(v, sep) for v in values]
    assert [split_tokens_py(v, sep) for v in values] == got


finite = st.floats(allow_nan=False, allow_infinity=False, width=64)


@settings(max_examples=40, deadline=None)
@given(st.lists(finite, min_size=1, max_size=30))
def test_number_text_reads_back(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for v, text in zip(values, [r[0] for r in df.select(number_text("x")).collect()]):
        assert "E" not in text and "." in text
        back = float(text)
        assert struct.pack(">d", back) == struct.pack(">d", v) or (back == v == 0.0)
        assert not math.isnan(back)
