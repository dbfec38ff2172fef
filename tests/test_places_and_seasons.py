"""Nearest stations, the temperature index, seasonal adjustment, the model's test year, and tables side by side.

All rows are made up for the tests; the expected values were worked out by hand or by brute force.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import almanac.operators.sphere as sphere
from almanac.operators.sphere import nearest_places
from almanac.plans import climate, datasets, labor, models, regions
from almanac.plans.books import book_search_index, find_word, write_search_index
from almanac.sinks.tables import read_current, write_station_days
from almanac.sources.books import book_tokens

VALID = "station_id string, day date, element string, value double, received_at timestamp"
SEEN = dt.datetime(2020, 1, 1)


def files_read(found):
    """Files that a scan opened when its rows were collected."""
    found = found.select("*")  # a plan of its own, as it counts files only once
    found.collect()
    return found._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numFiles").value()


def day(text):
    return dt.date.fromisoformat(text)


def rows(found):
    return sorted((tuple(r) for r in found.collect()), key=str)


def by_brute_force(places, count):
    """id to the ids of its nearest others, by the same chord length."""
    points = {i: (math.cos(math.radians(a)) * math.cos(math.radians(b)), math.cos(math.radians(a)) * math.sin(math.radians(b)), math.sin(math.radians(a)))
              for i, a, b in places}
    return {i: [o for _, o in sorted((round(math.dist(p, q), 12), o) for o, q in points.items() if o != i)[:count]] for i, p in points.items()}


@pytest.mark.parametrize("fullest", [200, 3])
def test_nearest_places_over_date_line_poles_and_crowds(spark, monkeypatch, fullest):
    monkeypatch.setattr(sphere, "FULLEST_CUBE", fullest)
    draw = random.Random(8)
    places = [("W", 10.0, 179.9), ("E", 10.0, -179.9), ("N1", 89.9, 0.0), ("N2", 89.9, 180.0), ("S", -90.0, 17.0)]
    places += [(f"crowd{i:02}", 47.5, 8.5) for i in range(12)]  # more at one spot than anyone has neighbours
    places += [(f"p{i:03}", draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(150)]
    places += [(f"q{i:03}", 40 + draw.random() / 50, 9 + draw.random() / 50) for i in range(80)]
    found = {}
    for r in nearest_places(spark.createDataFrame(places, "id string, lat double, lon double"), 4).orderBy("id", "km", "neighbour").collect():
        found.setdefault(r.id, []).append((r.neighbour, r.km))
    assert {i: [n for n, _ in own] for i, own in found.items()} == by_brute_force(places, 4)
    assert found["W"][0][0] == "E" and abs(found["W"][0][1] - 21.9) < 0.1 and found["N1"][0][0] == "N2"


def test_few_places_have_all_others_as_neighbours(spark):
    schema = "id string, lat double, lon double"
    assert rows(nearest_places(spark.createDataFrame([("A", 0.0, 0.0), ("B", 0.0, 180.0)], schema), 5).select("id", "neighbour")) == [("A", "B"), ("B", "A")]
    assert rows(nearest_places(spark.createDataFrame([("A", 0.0, 0.0)], schema), 5)) == []
    assert rows(nearest_places(spark.createDataFrame([], schema), 5)) == []


ANOMALIES = "station_id string, day date, anomaly double"


def test_silent_neighbours_are_not_replaced(spark):
    places = spark.createDataFrame([("A", 0.0, 0.0), ("B", 0.0, 1.0), ("C", 0.0, 2.5), ("D", 50.0, 0.0), ("X", 0.0, 0.1)], "sid string, lat double, lon double")
    first, second = day("2019-01-01"), day("2019-01-02")
    anomalies = spark.createDataFrame([("A", first, 5.0), ("B", first, 1.0), ("B", second, 2.0), ("C", first, 3.0), ("D", second, -4.0), ("gone", first, 9.0)], ANOMALIES)
    found = rows(regions.neighbour_temperature_check(anomalies, places, neighbours=2))
    assert found == [("A", first, 5.0, 2, 2.0, 3.0), ("B", first, 1.0, 2, 4.0, -3.0), ("B", second, 2.0, 0, None, None),
                     ("C", first, 3.0, 2, 3.0, 0.0), ("D", second, -4.0, 1, 2.0, -6.0)]


def test_index_weighs_cells_by_area(spark):
    lines = [("A", 1.0, 1.0), ("A", 1.0, 1.0), ("B", 4.9, 4.9), ("C", 90.0, 180.0), ("M", 1.0, 1.0), ("M", 2.0, 1.0), ("F", 95.0, 0.0)]
    located = regions.located_stations(spark.createDataFrame(lines, "sid string, lat double, lon double"))
    assert {r.sid for r in located.collect()} == {"A", "B", "C"}
    days = [("A", day("2019-03-01"), 1.0), ("A", day("2019-03-02"), 3.0), ("B", day("2019-03-01"), 4.0), ("C", day("2019-03-09"), -2.0), ("M", day("2019-03-09"), 99.0)]
    low, high = math.cos(math.radians(2.5)), math.cos(math.radians(87.5))
    (found,) = regions.global_temperature_index(spark.createDataFrame(days, ANOMALIES), located).collect()
    assert found[:4] == (2019, 3, 3, 2) and abs(found.anomaly - (3.0 * low - 2.0 * high) / (low + high)) < 1e-12


def rates(months):
    return [("S03", y, f"M{m:02}", v) for (y, m), v in months.items()]


def test_seasonal_parts_are_removed(spark):
    pattern = [3.0, 1.0, 0.0, -1.0, -2.0, -1.0, 0.0, 1.0, 0.0, -1.0, -1.0, 1.0]  # adds up to 0
    months = {(y, m): 10 + 0.5 * (12 * (y - 2000) + m) + pattern[m - 1] for y in (2000, 2001, 2002) for m in range(1, 13)}
    schema = "id string, year int, period string, value double"
    found = labor.seasonally_adjusted_rates(spark.createDataFrame([*rates(months), ("S03", 2000, "M13", 1.0), ("T03", 2000, "M01", 4.0)], schema)).collect()
    own = {(r.year, r.month): r for r in found if r.id == "S03"}
    level = sum(pattern) / 12
    for (y, m), r in own.items():
        line = 10 + 0.5 * (12 * (y - 2000) + m)
        assert abs(r.seasonal - (pattern[m - 1] - level)) < 1e-9 and abs(r.adjusted - line) < 1e-9
        assert (r.trend is None) == ((y, m) < (2000, 7) or (y, m) > (2002, 6)) and (r.trend is None or abs(r.trend - line) < 1e-9)
    assert [(r.trend, r.seasonal, r.adjusted) for r in found if r.id == "T03"] == [(None, None, None)]
    del months[2001, 3]  # one gap takes the trend from the six months on either side
    found = labor.seasonally_adjusted_rates(spark.createDataFrame(rates(months), schema)).collect()
    assert {(r.year, r.month) for r in found if r.trend is not None} == {(2000, 7), (2000, 8), *((2001, m) for m in (10, 11, 12)), *((2002, m) for m in range(1, 7))}
    assert {r.seasonal for r in found} == {None}


def test_values_stay_whole_beside_their_series(spark):
    values = spark.createDataFrame([("A03", 2000, "M01", None), ("A03", 2000, "M01", 2.0), ("A04", 2000, "M01", 1.0), ("B03", 2000, "M01", 1.0)],
                                   "id string, year int, period string, value double")
    series = spark.createDataFrame([("A03", "a", "03", "T", "x"), ("A04", "a", "04", "U", "x")], "sid string, area string, measure_code string, title string, place string")
    found = labor.labor_values_with_series(values, series).collect()
    assert sorted((r.data.value or 0, r.data.id, r.series.sid, r.series.title) for r in found) == [(0, "A03", "A03", "T"), (2.0, "A03", "A03", "T")]


def test_files_are_read_by_position(spark, tmp_path):
    (tmp_path / "one.txt").write_text('a\tb\tc\td\te\nXyear03 \t2001\tM01\t  4.5\tnote\n"Q"03\t2002\t\t-\t\nseries_id03\t2003\tM"02\t7\n')
    (tmp_path / "two.txt").write_text("first line\nZ03\t2004\tM03\t1e1\tx\ty\nZ04\t2004\tM03\t1\n")
    (tmp_path / "three.txt").write_text("only a header\n")
    assert rows(labor.rates_from_files(spark, str(tmp_path))) == [
        ('"Q"03', 2002, None, None), ("Xyear03", 2001, "M01", 4.5), ("Z03", 2004, "M03", 10.0), ("series_id03", 2003, 'M"02', 7.0)]


def days(first, count, stations=("A",)):
    """Days of made-up highs and lows around a known model, with a little noise."""
    draw = random.Random(count)
    for i in range(count):
        at = day(first) + dt.timedelta(days=i)
        angle = 2 * math.pi * at.timetuple().tm_yday / 365.25
        for s in stations:
            high = draw.uniform(-50, 300)
            yield s, at, high, 12 + 0.6 * high - 40 * math.cos(angle) + 7 * math.sin(angle) + draw.gauss(0, 5)


def test_model_is_tested_on_the_year_it_has_not_seen(spark, scratch_dir):
    earlier, later = list(days("2017-01-01", 700, "AB")), [("NEW", day("2019-05-01"), 100.0, 500.0), *days("2019-01-01", 300, "A")]
    table = spark.createDataFrame([*earlier, *later, ("A", day("2020-01-01"), 5.0, None)], "station_id string, day date, tmax double, tmin double")
    terms = lambda d: [1.0, d[2], math.cos(2 * math.pi * d[1].timetuple().tm_yday / 365.25), math.sin(2 * math.pi * d[1].timetuple().tm_yday / 365.25)]
    fitted = np.linalg.lstsq(np.array([terms(d) for d in earlier]), np.array([d[3] for d in earlier]), rcond=None)[0]
    found = {r.station_id: r for r in models.tmin_model_backtest(table, f"{scratch_dir}/model").collect()}
    assert set(found) == {"A", "NEW"}
    for station, r in found.items():
        errors = np.array([d[3] - np.dot(terms(d), fitted) for d in later if d[0] == station])
        assert r.n_days == len(errors)
        assert np.allclose([r.mean_error, r.mean_abs_error, r.rmse], [errors.mean(), np.abs(errors).mean(), math.sqrt((errors**2).mean())], atol=1e-6)
    assert read_current(spark, f"{scratch_dir}/model").count() == 6


@pytest.mark.parametrize("earlier, unique", [([], False), (list(days("2017-03-01", 3)), False), (list(days("2017-03-01", 4)), True),
                                             ([("A", d, 7.0, 1.0) for _, d, _, _ in days("2017-01-01", 200)], False),
                                             (list(days("2017-03-01", 2, "ABCDEFGHIJ")), False)])
def test_a_model_that_is_not_unique_gives_no_rows(spark, scratch_dir, earlier, unique):
    table = spark.createDataFrame([*earlier, ("A", day("2019-01-01"), 1.0, 1.0)], "station_id string, day date, tmax double, tmin double")
    assert models.tmin_model_backtest(table, f"{scratch_dir}/model").count() == unique


def test_elements_side_by_side_and_a_rewrite_that_replaces(spark, scratch_dir):
    raw = spark.createDataFrame([("S", "20180101", "TMAX", "55", 1), ("S", "20180101", "TMAX", "-5", 2), ("S", "20180101", "PRCP", "0", 1), ("S", "20190102", "SNWD", "30", 1),
                                 ("S", "20190103", "tmax", "30", 1), ("S", "2019", "TMAX", "30", 1)], "station_id string, obs_day string, element string, value string, n int")
    raw = raw.select("*", *[F.lit(None).cast("string").alias(c) for c in ("m_flag", "q_flag", "s_flag", "obs_time")], F.timestamp_seconds("n").alias("received_at"))
    path = f"{scratch_dir}/days"
    for _ in range(2):
        write_station_days(raw, path)
        found = read_current(spark, path)
        assert rows(found) == [("S", day("2018-01-01"), -0.5, None, 0.0, None, None, 2018), ("S", day("2019-01-02"), None, None, None, None, 30.0, 2019)]
    assert files_read(found) == 2 and files_read(found.where("year = 2018")) == 1


def test_heat_index_at_known_points(spark):
    # Dew points chosen so that the air is saturated or dry; 32.2 °C is 89.96 °F.
    points = spark.createDataFrame([(32.2, 32.2), (40.0, -20.0), (26.0, 26.0)], "high double, dew double")
    saturated, dry, cool = [r[0] for r in points.select(climate.heat_index(F.col("high"), F.col("dew"))).collect()]
    assert 131 < saturated < 133 and 95 < dry < 101 and cool is None


def test_dry_spells_end_with_rain_and_gaps(spark):
    values = [("2018-12-30", 0), ("2018-12-31", 0), ("2019-01-01", 0), ("2019-01-02", 3), ("2019-01-03", 0), ("2019-01-05", 0)]
    current = spark.createDataFrame([("S", day(d), "PRCP", float(v), SEEN) for d, v in values] + [("S", day("2019-01-04"), "TMAX", 0.0, SEEN)], VALID)
    assert rows(climate.station_dry_spells(current)) == [("S", day("2018-12-30"), day("2019-01-01"), 3), ("S", day("2019-01-03"), day("2019-01-03"), 1),
                                                         ("S", day("2019-01-05"), day("2019-01-05"), 1)]


def elements(spark, sets):
    return spark.createDataFrame([(s, i, x) for s, own in sets.items() for i, x in enumerate(own)], "set_id long, row_idx long, x array<double>")


def test_extents_of_bars_and_bins(spark):
    nan = float("nan")
    table = elements(spark, {1: [[1.0, 5.0, 2.0], [3.0, -9.0, nan], [7.0, 4.0, 4.0]], 2: [[]], 3: [[4.0]], 4: [[1.0, None], [nan, 2.0]]})
    found = {(r.set_id, r.kind): tuple(r)[2:] for r in datasets.bar_and_bin_extents(table).collect()}
    assert found[1, "grouped"] == (None, None, -9.0, 7.0) and found[1, "stacked"] == (None, None, 8.0, 15.0)
    assert found[1, "bins"] == (0.0, 9.0, 7.0, 8.0)
    assert {found[2, k] for k in ("grouped", "stacked", "bins")} == {(None,) * 4}
    assert found[3, "stacked"] == (None, None, 4.0, 4.0) and found[3, "bins"] == (None,) * 4
    assert found[4, "grouped"] == (None, None, 1.0, 2.0) and found[4, "stacked"] == (None,) * 4 and found[4, "bins"][2:] == (2.0, 2.0)


def test_two_edges_are_no_histogram(spark):
    table = elements(spark, {1: [[0.0], [1.0]], 2: [[5.0], [3.0], [4.0, 9.0]], 3: [[1.0]]})
    assert rows(datasets.bin_bounds_from_edges(table)) == [(2, 0, 5.0, 3.0), (2, 1, 3.0, 4.0)]


def test_a_word_is_looked_up_in_one_folder_of_the_index(spark, scratch_dir):
    lines = [("b1", 1, "The cat. The dog!"), ("b1", 2, "a cat"), ("b1", 9, "the"), ("b2", 4, "THE end"), ("b2", 5, None)]
    lines += [("b3", i, f"word{i} the") for i in range(300)]
    path = f"{scratch_dir}/index"
    write_search_index(book_search_index(book_tokens(spark.createDataFrame(lines, "book string, line_no int, text string"))), path)
    found = find_word(spark, path, "The")
    assert rows(found.where("book <> 'b3'")) == [("b1", 2, [1, 9]), ("b2", 1, [4])]
    assert rows(find_word(spark, path, "word7")) == [("b3", 1, [7])] and rows(find_word(spark, path, "nowhere")) == []
    # Only files of the word's folder are opened, and rows of other words are skipped by their order.
    assert files_read(found) == 1 and files_read(read_current(spark, path)) > 30
    assert "PushedFilters: [IsNotNull(word), EqualTo(word,the)]" in found._jdf.queryExecution().toString()
