"""Jobs over the stored tables against DuckDB SQL stating the same result."""

import os

import pytest

from regionspark.plans import cohorts, heatmaps, matrices, sites, sql

from .compare import assert_same_rows, duck_rows


def job(name):
    for module in (sites, matrices, heatmaps, cohorts):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sql.available())
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_dir, folder, name):
    base = f"{data_dir}/{folder}"
    if not os.path.isdir(base):
        pytest.skip(f"{base} is absent")
    assert_same_rows(job(name)(spark, base), duck_rows(base, sql.load(name)))
