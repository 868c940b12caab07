"""Each job equals the SQL statement of its result, on clean and on dirty tables."""

import pytest

from cases import ORACLE_CASES, SCAN_CASES
from compare import assert_same, data_dir


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[f.__name__ for f, _ in ORACLE_CASES])
@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_job_matches_sql(spark, job, sql, data):
    root = data_dir(data)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("job,sql", SCAN_CASES, ids=[f.__name__ for f, _ in SCAN_CASES])
def test_scan_jobs_with_many_buckets(spark, job, sql):
    root = data_dir("sf0.001")
    spark.conf.set("kelvin.scan.bucketRows", "97")
    try:
        assert_same(job(spark, root), root, sql)
    finally:
        spark.conf.unset("kelvin.scan.bucketRows")
