"""Validation and parsing of raw ``id,timestamp,temperature`` messages.

Two field rules exist. A *record* line is split the way line tools split
(trailing empty fields dropped) and needs at least three fields; extra fields
are ignored. A *CSV table* line is split keeping every field and needs exactly
three, as a typed CSV table with three declared columns does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Temperature: optional sign, decimal digits with optional point and exponent,
# or NaN / Infinity; characters up to U+0020 around it are allowed.
PAD = r"[\x00-\x20]*"
NUMBER_TEXT = PAD + r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)" + PAD
FINITE_TEXT = PAD + r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?" + PAD


def _number(text: Column) -> Column:
    trimmed = F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    return trimmed.try_cast("double")


def message_pattern(exact_fields: bool, finite_only: bool) -> str:
    """One anchored pattern that validates a message and captures its fields.

    Under the record rule a trailing empty field is dropped before counting,
    but such a field is empty and an empty third field never validates, so
    "at least three fields" is "three fields, then optionally a comma and
    anything". The CSV rule allows exactly three fields.
    """
    number = FINITE_TEXT if finite_only else NUMBER_TEXT
    rest = "" if exact_fields else "(?:,.*)?"
    return f"(?s)^([^,]*),([+-]?[0-9]+),({number}){rest}\\z"


def with_parsed(df: DataFrame, *, exact_fields: bool = False, finite_only: bool = False,
                value: str = "value") -> DataFrame:
    """Add ``_id, _timestamp, _temperature, _valid`` to ``df``.

    One pattern test decides validity, besides the 64-bit range of the time and,
    with ``finite_only``, of the temperature (``1e999`` is infinite); fields
    are extracted from the same pattern.
    """
    pattern = message_pattern(exact_fields, finite_only)
    v = F.col(value)
    ts = F.regexp_extract(v, pattern, 2).try_cast("bigint")
    temp = _number(F.regexp_extract(v, pattern, 3))
    fits = F.abs(F.col("_number")) < float("inf") if finite_only else F.lit(True)
    matched = v.rlike(pattern)
    return (df.withColumn("_m", F.coalesce(matched, F.lit(False)))
            .withColumn("_timestamp", F.when(F.col("_m"), ts))
            .withColumn("_number", F.when(F.col("_m"), temp))
            .withColumn("_valid", F.col("_m") & F.col("_timestamp").isNotNull() & F.coalesce(fits, F.lit(False)))
            .withColumn("_id", F.when(F.col("_valid"), F.regexp_extract(v, pattern, 1)))
            .withColumn("_temperature", F.when(F.col("_valid"), F.col("_number")))
            .drop("_m", "_number"))


def split_messages(df: DataFrame, *, exact_fields: bool = False, finite_only: bool = False,
                   value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split messages into (parsed, rejects), keeping every other column.

    Parsed rows gain ``id, timestamp, temperature`` and lose ``value``; rejects
    keep the raw ``value``. Both come from one projection, so a caller that
    writes both outputs from one job scans the input once.
    """
    parsed = with_parsed(df, exact_fields=exact_fields, finite_only=finite_only, value=value)
    keep = [c for c in df.columns if c != value]
    good = parsed.where(F.col("_valid")).select(
        *keep, F.col("_id").alias("id"), F.col("_timestamp").alias("timestamp"),
        F.col("_temperature").alias("temperature"))
    bad = parsed.where(~F.col("_valid")).select(*df.columns)
    return good, bad
