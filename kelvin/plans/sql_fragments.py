"""Shared pieces of the SQL statements (DuckDB dialect) that state the jobs' results."""

from __future__ import annotations


def split_tokens(expr: str, sep: str) -> str:
    """Tokens of ``expr`` split on ``sep``: leading/inner empties kept, trailing dropped."""
    stripped = f"regexp_replace({expr}, '({sep})+$', '')"
    return (f"(CASE WHEN {expr} IS NULL THEN NULL WHEN {expr} = '' THEN [''] "
            f"WHEN {stripped} = '' THEN []::VARCHAR[] ELSE string_split({stripped}, '{sep}') END)")


def is_nan(expr: str) -> str:
    """NaN test by text, which DuckDB keeps correct under any filter placement."""
    return f"(CAST({expr} AS VARCHAR) IN ('nan', '-nan'))"


def number_text(expr: str) -> str:
    """Shortest round-trip decimal text with at least one fractional digit."""
    return (f"(CASE WHEN {is_nan(expr)} THEN 'NaN' WHEN {expr} = 'inf'::DOUBLE THEN 'Infinity' "
            f"WHEN {expr} = '-inf'::DOUBLE THEN '-Infinity' ELSE CAST({expr} AS VARCHAR) END)")


PAD = r"[\x00-\x20]*"
INTEGER_RE = r"[+-]?[0-9]+"
NUMBER_RE = PAD + r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)" + PAD
FINITE_RE = PAD + r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?" + PAD


def parsed_lines(exact_fields: bool, finite_only: bool) -> str:
    """Messages of ``sensor_lines`` (one per partition and offset) with parse results."""
    fields = ("string_split(value, ',')" if exact_fields else split_tokens("value", ","))
    enough = "len(f) = 3" if exact_fields else "len(f) >= 3"
    num = FINITE_RE if finite_only else NUMBER_RE
    trimmed = r"regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    return f"""
    (SELECT topic_part, "offset", value, f,
            value IS NOT NULL AND {enough}
              AND regexp_full_match(f[2], '{INTEGER_RE}') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
              AND regexp_full_match(f[3], '{num}') AS valid,
            f[1] AS id,
            TRY_CAST(f[2] AS BIGINT) AS timestamp,
            CASE WHEN regexp_matches({trimmed}, 'NaN') THEN 'nan'::DOUBLE
                 WHEN {trimmed} IN ('Infinity', '+Infinity') THEN 'inf'::DOUBLE
                 WHEN {trimmed} = '-Infinity' THEN '-inf'::DOUBLE
                 ELSE TRY_CAST({trimmed} AS DOUBLE) END AS temperature
     FROM (SELECT topic_part, "offset", value, {fields} AS f
           FROM (SELECT DISTINCT topic_part, "offset", value FROM sensor_lines)))"""


DISTINCT_READINGS = "(SELECT DISTINCT seq, id, ts, temp FROM sensor_readings)"
CLEAN_READINGS = (f"(SELECT * FROM {DISTINCT_READINGS} WHERE id IS NOT NULL AND ts IS NOT NULL "
                  f"AND temp IS NOT NULL AND NOT {is_nan('temp')})")
ACCEPTED_READINGS = (f"(SELECT * FROM {DISTINCT_READINGS} WHERE id IS NOT NULL AND ts IS NOT NULL "
                     "AND temp IS NOT NULL)")
