"""Jobs without an exact SQL statement, checked against brute force or their error bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from almanac.plans import books, charts, climate, labor, models, sheets
from almanac.sources.books import book_tokens
from almanac.sources.labor import parse_labor_values, rate_rows
from almanac.sources.readings import valid_readings
from almanac.sources.sheets import sheet_days
from almanac.sources.tables import read_table
from tests.conftest import data_dir

@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    """Each check runs on a regular scale and on the tables with NULLs and repeats."""
    return data_dir(request.param)


@pytest.fixture(scope="module")
def current(spark, base):
    return climate.readings_upsert_latest(read_table(spark, base, "readings")).toPandas()


@pytest.fixture(scope="module")
def token_frame(spark, base):
    return book_tokens(read_table(spark, base, "book_lines")).toPandas()


def test_approx_distinct_stations_per_day(spark, base):
    valid = valid_readings(read_table(spark, base, "readings"))
    exact = {r.day: r.n for r in valid.groupBy("day").agg(
        F.count_distinct("station_id").alias("n")).collect()}
    est = {r.day: r.n_stations_est for r in climate.approx_distinct_stations_per_day(valid).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= (1 if n < 20 else 0.05 * n)


def test_approx_tmax_quantiles_ranks(spark, base, current):
    got = climate.approx_tmax_quantiles_at(spark, base).toPandas().set_index("station_id")
    tmax = current[current.element == "TMAX"]
    for sid, vals in tmax.groupby("station_id")["value"]:
        v = np.sort(vals.to_numpy())
        n = len(v)
        row = got.loc[sid]
        assert row.n == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            ranks = np.nonzero(v == row[col])[0] + 1
            assert len(ranks) > 0
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (sid, col)


def test_approx_frequent_words_guarantees(spark, base, token_frame):
    counts = token_frame.word.value_counts()
    total = int(counts.sum())
    got = books.approx_frequent_words_at(spark, base).toPandas().set_index("word")["n_est"]
    must = set(counts[counts >= 0.001 * total].index)
    assert must <= set(got.index)
    for w, est in got.items():
        assert counts[w] >= 0.0005 * total
        assert abs(est - counts[w]) <= 0.0005 * total


def test_frequent_words_are_exact(spark, base, token_frame):
    tokens = book_tokens(read_table(spark, base, "book_lines")).repartition(6)
    counts = token_frame.word.value_counts()
    got = books.approx_frequent_words(tokens, support=0.01).toPandas()
    assert dict(zip(got.word, got.n_est)) == counts[counts >= 0.01 * counts.sum()].to_dict()


def test_approx_vocabulary_size(spark, base, token_frame):
    got = books.approx_vocabulary_size_at(spark, base).toPandas()
    exact = token_frame.groupby("book").word.agg(["size", "nunique"])
    for _, r in got.iterrows():
        if r.book is None:
            n, d = len(token_frame), token_frame.word.nunique()
        else:
            n, d = exact.loc[r.book, "size"], exact.loc[r.book, "nunique"]
        assert r.n_words == n
        assert abs(r.n_distinct_est - d) <= (1 if d < 20 else 0.05 * d)
    assert got.book.isna().sum() == 1


def test_sample_labor_rows(spark, base):
    rates = rate_rows(parse_labor_values(read_table(spark, base, "labor_values")))
    n = rates.count()
    a = labor.sample_labor_rows_at(spark, base)
    b = labor.sample_labor_rows_at(spark, base)
    k = a.count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert a.exceptAll(rates).count() == 0


def test_station_climate_clusters_fixed_point(spark, base):
    got = models.station_climate_clusters_at(spark, base).toPandas()
    normals = climate.station_monthly_normals_at(spark, base).toPandas()
    wide = normals.pivot(index="station_id", columns="month", values="mean_tmax").dropna()
    assert set(got.station_id) == set(wide.index)
    k = got.cluster.nunique()
    assert k == min(6, len(wide.drop_duplicates()))
    centres = {c: np.array(v) for c, v in zip(got.cluster, got.centre)}
    for c, centre in centres.items():
        members = wide.loc[got[got.cluster == c].station_id].to_numpy()
        assert len(members) > 0
        assert np.allclose(members.mean(axis=0), centre, rtol=1e-9, atol=1e-9)
    for sid, c in zip(got.station_id, got.cluster):
        p = wide.loc[sid].to_numpy()
        d_own = np.sum((p - centres[c]) ** 2)
        assert all(d_own <= np.sum((p - other) ** 2) * (1 + 1e-9) + 1e-9 for other in centres.values())


def daily_pairs(current):
    t = current[current.element.isin(["TMAX", "TMIN"])]
    w = t.pivot_table(index=["station_id", "day"], columns="element", values="value")
    return w.dropna().reset_index()


def test_tmin_fit_matches_least_squares(spark, base, current):
    got = dict(models.tmin_from_tmax_fit_at(spark, base).toPandas().values)
    pairs = daily_pairs(current)
    doy = pd.to_datetime(pairs.day).dt.dayofyear.to_numpy()
    ang = 2 * math.pi * doy / 365.25
    X = np.column_stack([np.ones(len(pairs)), pairs.TMAX, np.cos(ang), np.sin(ang)])
    beta, *_ = np.linalg.lstsq(X, pairs.TMIN.to_numpy(), rcond=None)
    for term, b in zip(["intercept", "tmax", "cos_doy", "sin_doy"], beta):
        assert got[term] == pytest.approx(b, rel=1e-6, abs=1e-6)
    resid = pairs.TMIN.to_numpy() - X @ beta
    assert got["rmse"] == pytest.approx(math.sqrt(np.mean(resid ** 2)), rel=1e-6)
    assert got["n"] == len(pairs)


def test_missing_tmin_imputation_rows(spark, base, current):
    got = models.missing_tmin_imputation_at(spark, base).toPandas()
    tmax = current[current.element == "TMAX"].set_index(["station_id", "day"])
    tmin = current[current.element == "TMIN"].set_index(["station_id", "day"])
    want = set(tmax.index) - set(tmin.index)
    assert set(zip(got.station_id, got.day)) == want
    coefs = dict(models.tmin_from_tmax_fit_at(spark, base).toPandas().values)
    r = got.iloc[0]
    ang = 2 * math.pi * pd.Timestamp(r.day).dayofyear / 365.25
    pred = coefs["intercept"] + coefs["tmax"] * r.tmax + coefs["cos_doy"] * math.cos(ang) \
        + coefs["sin_doy"] * math.sin(ang)
    assert r.tmin_pred == pytest.approx(pred)


def test_station_temperature_trend(spark, base, current):
    got = climate.station_temperature_trend_at(spark, base).toPandas().set_index("station_id")
    t = current[current.element == "TMAX"].copy()
    t["year"] = pd.to_datetime(t.day).dt.year
    yearly = t.groupby(["station_id", "year"]).value.mean().div(10).reset_index()
    expected = {}
    for sid, g in yearly.groupby("station_id"):
        if len(g) >= 3:
            expected[sid] = (len(g), np.polyfit(g.year, g.value, 1)[0], g.value.mean())
    assert set(got.index) == set(expected)
    for sid, (n, slope, mean) in expected.items():
        assert got.loc[sid, "n_years"] == n
        assert got.loc[sid, "slope"] == pytest.approx(slope, rel=1e-6, abs=1e-9)
        assert got.loc[sid, "intercept_mean"] == pytest.approx(mean)


def test_rolling_mean_brute_force(spark, base, current):
    got = climate.rolling_7day_mean_tmax_at(spark, base).toPandas()
    t = current[current.element == "TMAX"].copy()
    t["d"] = pd.to_datetime(t.day)
    by_station = {sid: g for sid, g in t.groupby("station_id")}
    for _, r in got.sample(n=min(200, len(got)), random_state=1).iterrows():
        g = by_station[r.station_id]
        d = pd.Timestamp(r.day)
        w = g[(g.d > d - pd.Timedelta(days=7)) & (g.d <= d)]
        assert r.n_days == len(w)
        assert r.mean7 == pytest.approx(w.value.mean())


def test_sheet_lists_and_error_bars(spark, base):
    days = sheet_days(read_table(spark, base, "weather_sheets")).toPandas()
    recs = sheets.month_records_at(spark, base).toPandas()
    for _, r in recs.iterrows():
        g = days[(days.sheet == r.sheet) & (days.month == r.month)].sort_values("line_no")
        assert r.n == len(g)
        assert [x["line_no"] for x in r.records] == list(g.line_no)
    bars = sheets.error_bars_at(spark, base).toPandas()
    for _, r in bars.iterrows():
        g = days[(days.sheet == r.sheet) & (days.month == r.x)].tmax
        assert r.y == pytest.approx(g.mean())
        if len(g) > 1:
            assert r.sd == pytest.approx(g.std(ddof=1))
            assert r.y_hi - r.y_lo == pytest.approx(2 * r.sd)


def test_rescale_linear_round_trip(spark, base):
    points = climate.station_temperature_map_at(spark, base)
    ranges = charts.shared_extents_at(spark, base)
    r = {row.axis: (row.lo, row.hi) for row in ranges.collect()}
    scaled = charts.rescale_linear(points, ranges).toPandas().set_index("sid")
    pts = points.toPandas().drop_duplicates("sid").set_index("sid")
    lo, hi = r["longitude"]
    for sid, row in pts.iterrows():
        if row.x is None or np.isnan(row.x):
            continue
        px = scaled.loc[[sid], "px"].iloc[0]
        assert lo + px * (hi - lo) / 800 == pytest.approx(row.x, abs=1e-9)
    ylo, yhi = r["latitude"]
    one = pts.dropna().iloc[0]
    py = scaled.loc[[one.name], "py"].iloc[0]
    assert py == pytest.approx(600 + (one.y - ylo) * -600 / (yhi - ylo))


def test_scatter_facets_ranges(spark, base):
    got = charts.scatter_facets_at(spark, base).toPandas()
    assert len(got) > 0
    assert got.x_min.nunique() == 1 and got.x_min.iloc[0] == got.x.min()
    assert got.y_max.iloc[0] == got.y.max()
    assert set(got.facet_row) <= {0, 1, 2} and set(got.facet_col) <= {0, 1}


def test_yearly_trend_line_brute_force(spark, base):
    days = sheet_days(read_table(spark, base, "weather_sheets")).toPandas()
    trend = sheets.yearly_trend_at(spark, base).toPandas()
    got = sheets.yearly_trend_line_at(spark, base).toPandas()
    want = []
    for sheet, g in trend.sort_values("year").groupby("sheet"):
        g = g.reset_index(drop=True)
        run = 0
        for i in range(1, len(g)):
            if i >= 2 and g.argb[i] != g.argb[i - 1]:
                run += 1
            want.append((sheet, g.year[i - 1], g.year[i], g.argb[i], run))
    assert sorted(zip(got.sheet, got.year0, got.year1, got.argb, got.run_id)) == sorted(want)
    assert len(days) > 0


def test_state_rate_trend_matches_polyfit(spark, base):
    from almanac.sources.labor import parse_labor_values
    got = labor.state_rate_trend_at(spark, base).toPandas().set_index("id")
    cur = labor.labor_values_latest(parse_labor_values(read_table(spark, base, "labor_values")))
    series = read_table(spark, base, "labor_series").toPandas()
    series["sid"] = series.series_id.str.strip()
    states = set(series[series.area_type_code == "A"].sid)
    annual = cur.where("period = 'M13' AND value IS NOT NULL").toPandas()
    annual = annual[annual.id.isin(states) & annual.id.str.endswith("03")]
    for sid, g in annual.groupby("id"):
        if len(g) >= 3:
            assert got.loc[sid, "n_years"] == len(g)
            assert got.loc[sid, "slope"] == pytest.approx(np.polyfit(g.year, g.value, 1)[0],
                                                          rel=1e-6, abs=1e-9)
            assert got.loc[sid, "mean_rate"] == pytest.approx(g.value.mean())


def test_county_rate_seasonality_matches_pandas(spark, base):
    from almanac.sources.labor import parse_labor_values
    got = labor.county_rate_seasonality_at(spark, base).toPandas().set_index(["id", "month"])
    cur = labor.labor_values_latest(parse_labor_values(read_table(spark, base, "labor_values")))
    series = read_table(spark, base, "labor_series").toPandas()
    counties = set(series[series.area_type_code == "F"].series_id.str.strip())
    m = cur.where("value IS NOT NULL AND period <> 'M13'").toPandas()
    m = m[m.id.isin(counties) & m.id.str.endswith("03") & m.period.str.match(r"^M(0[1-9]|1[0-2])$")]
    m["month"] = m.period.str[1:].astype(int)
    assert len(got) == m.groupby(["id", "month"]).ngroups
    for (sid, month), g in m.groupby(["id", "month"]):
        overall = m[m.id == sid].value.mean()
        row = got.loc[(sid, month)]
        assert row.mean_rate == pytest.approx(g.value.mean())
        assert row.seasonal == pytest.approx(g.value.mean() - overall)
