"""Plan checks: no cross products, no row-at-a-time Python, pruning and pushdown reach the scan."""

from __future__ import annotations

import inspect

import pytest

from almanac.plans import books, charts, climate, datasets, labor, models, sheets
from tests.conftest import data_dir

SF = data_dir("sf0.001")
MODULES = [climate, sheets, labor, books, datasets, charts, models]
JOBS = sorted((f"{m.__name__.rsplit('.', 1)[-1]}.{name}", fn)
              for m in MODULES for name, fn in inspect.getmembers(m, inspect.isfunction)
              if name.endswith("_at") and fn.__module__ == m.__name__)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_no_cross_product_or_row_python(spark, name, job):
    plan = _plan(job(spark, SF))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan
    assert "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_station_mean_prunes_and_pushes_down(spark):
    plan = _plan(climate.station_mean_temperature_at(spark, SF))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "obs_day" in line]
    assert scans, plan
    scan = scans[0]
    assert "PushedFilters: [" in scan and "element" in scan.split("PushedFilters: [")[1]
    schema = scan.split("ReadSchema: ")[1]
    for unused in ("m_flag", "q_flag", "s_flag", "obs_time", "received_at"):
        assert unused not in schema


def test_containment_join_has_an_equality_key(spark):
    plan = _plan(labor.county_unemployment_map_at(spark, SF))
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
