"""Plan checks: no Python where a built-in form exists, filters and column
pruning reach the Parquet scan, and ordered scans shuffle the rows once."""

import contextlib
import io
import re

import pytest

from cases import ORACLE_CASES
from compare import data_dir
from kelvin.plans import messages, readings, state, windows

PYTHON_NODES = re.compile(r"(ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|"
                          r"AggregateInPandas|PythonUDTF|ArrowEvalPythonUDTF|BatchEvalPythonUDTF)")
NEEDS_PYTHON = {"rising_alert", "udtf_split"}


def plan_text(df, mode="formatted"):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.mark.parametrize("job", [f for f, _ in ORACLE_CASES if f.__name__ not in NEEDS_PYTHON],
                         ids=[f.__name__ for f, _ in ORACLE_CASES if f.__name__ not in NEEDS_PYTHON])
def test_no_python_in_native_jobs(spark, job):
    assert not PYTHON_NODES.search(plan_text(job(spark, data_dir("sf0.001"))))


def test_selection_filter_reaches_scan(spark):
    for job in (readings.table_select_where, readings.sql_select_where, readings.append_stream):
        text = plan_text(job(spark, data_dir("sf0.001")))
        assert "EqualTo(id,sensor_1)" in text
    assert "StringStartsWith(value,sensor_1)" in plan_text(messages.filter_prefix(spark, data_dir("sf0.001")))


def test_scans_read_only_needed_columns(spark):
    text = plan_text(readings.map_id_length(spark, data_dir("sf0.001")))
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", text) == ["struct<seq:bigint,id:string>"]
    text = plan_text(windows.approx_distinct_sensors_hourly(spark, data_dir("sf0.001")))
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", text) == ["struct<id:string,ts:bigint>"]


def test_ordered_scan_shuffles_rows_once(spark):
    df = state.keyed_running_count(spark, data_dir("sf0.001"))
    df.collect()
    final = plan_text(df, "simple").split("== Initial Plan ==")[0]
    row_shuffles = [line for line in final.splitlines()
                    if "Exchange hashpartitioning(id" in line and "_bucket" in line and "Reused" not in line]
    assert len(row_shuffles) == 1
