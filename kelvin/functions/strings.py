"""String functions with the semantics the sensor jobs need, as JVM-side columns."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(sep: str) -> str:
    return "\\Q" + sep + "\\E"


def split_keep_leading(c: Column | str, sep: str) -> Column:
    """Split on a literal separator the way line-oriented tools split records.

    Leading and inner empty tokens are kept, trailing empty tokens are dropped,
    a string made only of separators gives no token and the empty string gives
    one empty token. Null gives null.
    """
    s = _col(c)
    q = _quoted(sep)
    stripped = F.regexp_replace(s, f"(?:{q})+\\z", "")
    return (F.when(s.isNull(), F.lit(None).cast("array<string>"))
            .when(s == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, q, -1)))


def split_all(c: Column | str, sep: str) -> Column:
    """Split on a literal separator keeping every field, trailing empty ones too."""
    return F.split(_col(c), _quoted(sep), -1)


def split_tokens_py(s: str | None, sep: str) -> list[str]:
    """Python form of :func:`split_keep_leading`, for per-row helpers."""
    if s is None:
        return []
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


# 32-bit string hash: h = 31 * h + c over the UTF-16 code units of s, wrapping
# to a signed 32-bit integer, then multiplied by a factor with the same wrap.
# The body folds the 4-hex-digit groups of the UTF-16BE bytes (one group per
# code unit, split once) in BIGINT modulo 2^32.
STRING_HASH_BODY = """
CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN 0 ELSE CAST(
  (pmod(
     aggregate(
       regexp_extract_all(hex(encode(s, 'UTF-16BE')), '[0-9A-F]{4}', 0),
       CAST(0 AS BIGINT),
       (h, unit) -> pmod(h * 31 + CAST(conv(unit, 16, 10) AS BIGINT), 4294967296)
     ) * pmod(CAST(factor AS BIGINT), 4294967296),
     4294967296) + 2147483648) % 4294967296 - 2147483648 AS INT) END
"""


def register_string_hash(spark: SparkSession, name: str = "hash_code") -> str:
    """Register ``name(s STRING, factor INT) -> INT`` as a SQL function.

    The function is a SQL expression, so it runs inside the JVM and is usable
    from SQL text and, through ``F.call_function``, from DataFrame code.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, factor INT) "
              f"RETURNS INT RETURN {STRING_HASH_BODY}")
    return name


def string_hash_py(s: str | None, factor: int = 1) -> int | None:
    """Python form of the registered hash, for checks."""
    if s is None:
        return None
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + (data[i] << 8 | data[i + 1])) & 0xFFFFFFFF
    h = (h * factor) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def number_text(c: Column | str) -> Column:
    """Shortest decimal text that reads back to the same double.

    Always has at least one digit after the point (``30.0``, ``15.4``) and
    never an exponent; ``NaN``, ``Infinity`` and ``-Infinity`` are spelled out.
    Spark's own double-to-string gives the shortest digits but switches to an
    exponent outside [1e-3, 1e7); those cases are rewritten in plain form.
    On Java 17 a few values of 16-17 significant digits get one digit more
    than the shortest form; the text still reads back to the same double.
    """
    s = _col(c).cast("string")
    pat = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, pat, 1)
    frac = F.regexp_replace(F.regexp_extract(s, pat, 3), "0+$", "")
    digits = F.concat(F.regexp_extract(s, pat, 2), frac)
    point = F.regexp_extract(s, pat, 4).cast("int") + 1
    nd = F.length(digits)
    plain = (F.when(point <= 0, F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -point), digits))
             .when(point >= nd, F.concat(sign, digits, F.repeat(F.lit("0"), point - nd), F.lit(".0")))
             .otherwise(F.concat(sign, F.substring(digits, 1, point), F.lit("."),
                                 F.substr(digits, point + 1))))
    return F.when(s.rlike("E"), plain).otherwise(s)


def reading_text(id_col: Column | str, ts_col: Column | str, temp_col: Column | str) -> Column:
    """Record text ``SensorReading{id='x', timestamp=1, temperature=2.0}``."""
    return F.concat(F.lit("SensorReading{id='"), _col(id_col), F.lit("', timestamp="),
                    _col(ts_col).cast("string"), F.lit(", temperature="),
                    number_text(temp_col), F.lit("}"))
