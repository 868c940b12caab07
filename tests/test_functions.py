"""String splitting, message parsing, hashing and number text."""

import math

import pytest

from kelvin.functions.parse import with_parsed
from kelvin.functions.strings import (number_text, register_string_hash, split_keep_leading,
                                      split_tokens_py, string_hash_py)


@pytest.mark.parametrize("text,sep,expected", [
    ("a__b__", "_", ["a", "", "b"]),
    ("_a", "_", ["", "a"]),
    ("__", "_", []),
    ("", "_", [""]),
    ("a,,\n", ",", ["a", "", "\n"]),
    ("  x  y  ", " ", ["", "", "x", "", "y"]),
    ("a.b", ".", ["a", "b"]),
])
def test_split_keeps_leading_drops_trailing(spark, text, sep, expected):
    got = spark.createDataFrame([(text,)], "s string").select(split_keep_leading("s", sep)).first()[0]
    assert got == expected
    assert split_tokens_py(text, sep) == expected


def test_split_of_null_is_null(spark):
    assert spark.createDataFrame([(None,)], "s string").select(split_keep_leading("s", "_")).first()[0] is None


@pytest.mark.parametrize("line,exact,finite,expected", [
    ("a,1", False, False, None),
    ("a,x,1.5", False, False, None),
    ("a,1,1.5,9", False, False, ("a", 1, 1.5)),
    ("a,1,1.5,9", True, False, None),
    ("a,1,1.5,,", False, False, ("a", 1, 1.5)),
    ("a,1,1.5,", True, False, None),
    ("a,1, 1.5 ", True, False, ("a", 1, 1.5)),
    ("a, 1,1.5", False, False, None),
    ("a,+7,-2e1", False, False, ("a", 7, -20.0)),
    ("a,1769904268x,1.0", False, False, None),
    ("a,99999999999999999999,1.0", False, False, None),
    ("a,1,NaN", False, False, ("a", 1, float("nan"))),
    ("a,1,NaN", False, True, None),
    ("a,1,1e999", False, True, None),
    ("a,1,1e999", False, False, ("a", 1, float("inf"))),
    ("a,1,", False, False, None),
    ("a;1;2.0", False, False, None),
    ("﻿sensor_1,5,2.5", False, False, ("﻿sensor_1", 5, 2.5)),
    ("SensorReading{id='a', timestamp=1, temperature=2.0}", False, False, None),
    ("", False, False, None),
    (None, False, False, None),
])
def test_parse_rules(spark, line, exact, finite, expected):
    # Made-up messages covering the malformed shapes a topic can carry.
    row = with_parsed(spark.createDataFrame([(line,)], "value string"), exact_fields=exact, finite_only=finite).first()
    if expected is None:
        assert not row._valid
    else:
        assert row._valid
        assert (row._id, row._timestamp) == expected[:2]
        if math.isnan(expected[2]):
            assert math.isnan(row._temperature)
        else:
            assert row._temperature == expected[2]


@pytest.mark.parametrize("text,factor,expected", [
    ("sensor_1", 23, -1036124876),
    ("sensor_6", 23, -1036124761),
    ("sensor_10", 23, -2055098980),
    ("", 23, 0),
    ("\U0001F600", 23, 40776677),
    (" Sensor_1\t", 1, None),
    ("é" * 300, 23, None),
])
def test_string_hash(spark, text, factor, expected):
    fn = register_string_hash(spark)
    got = spark.sql(f"SELECT {fn}(s, {factor}) FROM VALUES (:s) AS t(s)", args={"s": text}).first()[0]
    assert got == string_hash_py(text, factor)
    if expected is not None:
        assert got == expected


def test_string_hash_of_null(spark):
    fn = register_string_hash(spark)
    assert spark.sql(f"SELECT {fn}(CAST(NULL AS STRING), 23)").first()[0] is None


@pytest.mark.parametrize("value,text", [
    (15.4, "15.4"), (30.0, "30.0"), (-273.1, "-273.1"), (0.1 + 0.2, "0.30000000000000004"),
    (1e7, "10000000.0"), (1.5e-5, "0.000015"), (-0.0, "-0.0"), (1.25e22, None),
    (float("nan"), "NaN"), (float("inf"), "Infinity"), (123456789.125, "123456789.125"),
])
def test_number_text(spark, value, text):
    got = spark.createDataFrame([(value,)], "x double").select(number_text("x")).first()[0]
    if text is not None:
        assert got == text
    if not math.isnan(value) and not math.isinf(value):
        assert float(got) == value
