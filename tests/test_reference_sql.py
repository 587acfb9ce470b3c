"""Every query that has reference SQL must return exactly the rows the SQL returns."""

import os
from importlib import resources

import pytest

from storelens import jobs
from tests.oracle import assert_same

SQL_DIR = resources.files("storelens.plans").joinpath("sql")
NAMES = sorted(os.path.splitext(p.name)[0] for p in SQL_DIR.iterdir() if p.name.endswith(".sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    assert_same(getattr(jobs, name)(spark, base), base, SQL_DIR.joinpath(f"{name}.sql").read_text())
