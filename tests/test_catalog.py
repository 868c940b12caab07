"""The job catalog and the command line."""

import os

from cases import ORACLE_CASES
from compare import data_dir
from kelvin.__main__ import main
from kelvin.plans.catalog import JOBS


def test_catalog_holds_every_job():
    names = {f.__name__ for f, _ in ORACLE_CASES}
    assert names <= set(JOBS)
    assert {"rich_map", "approx_daily_temp_quantiles", "processing_timer", "partition_by_key"} <= set(JOBS)


def test_command_line_runs_a_job(spark, scratch):
    out = os.path.join(scratch, "out")
    assert main(["no_such_job", data_dir("sf0.001"), out]) == 2
    assert main(["tumble_min_by", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == JOBS["tumble_min_by"](spark, data_dir("sf0.001")).count()


def test_command_line_explains_a_job(capsys):
    assert main(["--explain", "table_select_where", data_dir("sf0.001")]) == 0
    assert "PushedFilters" in capsys.readouterr().out
