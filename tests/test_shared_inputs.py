"""Jobs that read their input once, and small cases worked out by hand."""

import math

import pytest

from almanac.operators.charts import bin_extents, stacked_bar_extents
from almanac.plans import books, charts, climate, datasets, models, sheets
from almanac.sources.labor import read_tab_file
from tests.conftest import data_dir


@pytest.mark.parametrize("job", [climate.daily_temperature_anomalies_at, sheets.extreme_days_at,
                                 models.missing_tmin_imputation_at, books.approx_frequent_words_at,
                                 charts.scatter_facets_at, charts.rescale_linear_at])
def test_the_table_is_read_once(spark, job):
    found = job(spark, data_dir("sf0.001"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan parquet") <= 1


def _elements(spark, rows):
    return spark.createDataFrame([(1, i, x, []) for i, x in enumerate(rows)], "set_id long, row_idx long, x array<double>, s array<string>")


def test_math_columns_by_hand(spark):
    first, zero = datasets.math_columns(_elements(spark, [[2.0, 0.25], [0.0, 0.5], [1.0]])).orderBy("row_idx").collect()
    assert (first.sq, first.inv) == (4.0, 0.5)
    assert (first.sin_a, first.cos_a) == pytest.approx((math.sin(2), math.cos(2)))
    assert (first.px, first.py) == pytest.approx((0.0, 2.0), abs=1e-12)
    assert (zero.sq, zero.inv, zero.sin_a, zero.cos_a, zero.px, zero.py) == (0.0, None, 0.0, 1.0, 0.0, 0.0)


def test_bins_from_edges(spark):
    found = datasets.bin_bounds_from_edges(_elements(spark, [[0.0], [1.0], [4.0]])).orderBy("row_idx").collect()
    assert [(r.lo, r.hi) for r in found] == [(0.0, 1.0), (1.0, 4.0)]


def test_extents_of_bars_and_bins(spark):
    bars = spark.createDataFrame([("a", 1.0), ("a", 2.5), ("b", -1.0), ("b", math.nan)], "c string, v double")
    assert tuple(stacked_bar_extents(bars, "c", "v").first()) == (2, -1.0, 3.5)
    bins = spark.createDataFrame([(0.0, 1.0, 3), (1.0, 4.0, 7)], "lo double, hi double, n long")
    assert tuple(bin_extents(bins).first()) == (0.0, 4.0, 0.0, 7.0)


def test_header_by_position_keeps_lines_with_its_words(spark, scratch_dir):
    spark.createDataFrame([("name\tyear",), ("leap year\t2000",), ("short",)], "value string").coalesce(1).write.text(f"{scratch_dir}/tab")
    found = read_tab_file(spark, f"{scratch_dir}/tab", ["name", "year"], None)
    assert sorted((r.name, r.year and int(r.year)) for r in found.select("name", "year").collect()) == [("leap year", 2000), ("short", None)]


def test_saved_model_is_read_back(spark, scratch_dir):
    model = {"intercept": 1.5, "tmax": 0.5, "cos_doy": -2.0, "sin_doy": 0.0, "rmse": 3.0, "n": 10.0}
    models.save_tmin_model(models.coefficient_table(spark, model), f"{scratch_dir}/model")
    assert models.load_tmin_model(spark, f"{scratch_dir}/model") == model
