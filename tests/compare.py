"""Compare a Spark result with the DuckDB result of a SQL statement, as multisets.

Rows are fetched as plain Python values (null stays None, NaN stays NaN);
timestamps become epoch microseconds and dates epoch days on each side.
"""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("sensor_readings", "sensor_lines", "text_lines", "sensor_temp", "sensor_commands")


def data_dir(name: str) -> str:
    """Folder of one data set (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    cols = []
    for name, typ in zip(rel.columns, rel.types):
        q = '"' + name.replace('"', '""') + '"'
        t = str(typ).upper()
        if t.startswith("TIMESTAMP"):
            cols.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            cols.append(f"CAST({q} - DATE '1970-01-01' AS BIGINT) AS {q}")
        else:
            cols.append(q)
    con.execute(f"CREATE TEMP VIEW _result AS {sql}")
    out = con.execute(f"SELECT {', '.join(cols)} FROM _result").fetchall()
    return list(rel.columns), out


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.unix_date(F.col(f.name)).cast("bigint").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.columns, [tuple(r) for r in df.select(*cols).collect()]


def _cell(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        r = round(float(f"{v:.{digits}g}"), 6)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x, digits) for x in v)
    return v


def _key(row: tuple):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def normalize(rows: list[tuple], digits: int = 9) -> list[tuple]:
    return sorted((tuple(_cell(x, digits) for x in r) for r in rows), key=_key)


def assert_same(actual: DataFrame, root: str, sql: str, digits: int = 9) -> int:
    """Assert the Spark result equals the SQL result; returns the row count."""
    acols, arows = spark_rows(actual)
    ecols, erows = duck_rows(root, sql)
    assert acols == ecols, (acols, ecols)
    ra, re_ = normalize(arows, digits), normalize(erows, digits)
    assert len(ra) == len(re_), f"row count {len(ra)} != {len(re_)}"
    bad = [(x, y) for x, y in zip(ra, re_) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(ra)
