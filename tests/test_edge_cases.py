"""Small hand-built inputs for the parsing rules, tie rules and chart arithmetic."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from almanac.functions.colour import BLUE_GREEN_RED_0_100, colour_scale
from almanac.functions.parsing import fixed_number, strict_day, strict_integer
from almanac.operators.containment import containment_join
from almanac.operators.histogram import histogram
from almanac.plans import climate, datasets, labor, sheets
from almanac.sources.books import book_tokens
from almanac.sources.labor import parse_labor_series, parse_labor_values
from almanac.sources.readings import RAW_SCHEMA, quarantined_readings, valid_readings
from almanac.sources.sheets import quarantined_sheet_lines, sheet_days
from almanac.sources.stations import parse_station_lines

T0 = dt.datetime(2017, 1, 2, 6, 0, 0)


def readings(spark, rows):
    """Raw readings from (station, obs_day, element, value[, received_at]) tuples."""
    full = []
    for r in rows:
        sid, day, element, value = r[:4]
        received = r[4] if len(r) > 4 else T0
        full.append((sid, day, element, value, None, None, "7", "0700", received))
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_strict_day_and_value(spark):
    # Made-up day and value texts, deliberately malformed, for the parsing rules.
    df = spark.createDataFrame(
        [("20170101", " 35"), ("2017xx01", "12a"), ("20170231", "NaN"), ("", ""),
         (None, None), ("2016-03-04", "1e3"), ("2019063", "-7"), ("20200229", "--")],
        "d string, v string")
    got = df.select(strict_day("d").alias("d"), strict_integer("v").alias("v")).collect()
    assert [r.d for r in got] == [dt.date(2017, 1, 1), None, None, None, None, None, None,
                                  dt.date(2020, 2, 29)]
    assert [r.v for r in got] == [35.0, None, None, None, None, None, -7.0, None]


def test_bad_day_checked_before_bad_value(spark):
    # Made-up readings with deliberately broken days and values.
    raw = readings(spark, [("A", "20170101", "TMAX", "100"), ("B", "2017xx01", "TMAX", "5"),
                           ("C", "2017xx01", "TMAX", "x"), ("D", "20170101", "TMAX", "x")])
    assert valid_readings(raw).count() == 1
    reasons = {r.station_id: r.reason for r in quarantined_readings(raw).collect()}
    assert reasons == {"B": "bad_day", "C": "bad_day", "D": "bad_value"}


def test_station_lines_cut_short(spark):
    # A made-up station line, then copies of it cut short on purpose.
    full = "QXC00000080  29.8652  -56.4503  509.9 PL MARCASEL 5 SW" + " " * 20
    lines = [full, full[:30], full[:41], "ABC00000001" + " " * 10 + " -12.5000", full[:50]]
    st = parse_station_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert st[0].sid == "QXC00000080" and st[0].lat == 29.8652 and st[0].lon == -56.4503
    assert st[0].elevation == 509.9 and st[0].state == "PL"
    assert st[0].name == full[41:71]
    assert st[1].lon == -56.4503 and st[1].elevation is None and st[1].name is None
    assert st[2].name is None and st[2].state == "PL"
    assert st[3].lat is None and st[3].lon == -12.5
    assert st[4].name == full[41:50]


def test_fixed_number_needs_the_whole_slice(spark):
    df = spark.createDataFrame([("0123456789",), ("01234",)], "line string")
    got = [r[0] for r in df.select(fixed_number("line", 2, 8)).collect()]
    assert got == [234567.0, None]


def sheet_lines(spark, lines):
    return spark.createDataFrame([("s.csv", i + 1, x) for i, x in enumerate(lines)],
                                 "sheet string, line_no int, line string")


HEADER = "Day,DOY,Month,State_id,Year,PRCP,SNOW,TAVE,TMAX,TMIN"


def test_sheet_parsing_rules(spark):
    # Made-up sheet lines: headers, an empty line, missing and unreadable fields.
    lines = sheet_lines(spark, [
        HEADER, "1,1,1,'212142',1895,T,2,12,26,-2", "", HEADER,
        "2,2,1,'212142',1895,0,0,12,.,-2", "3,3,1,'212142',1895,0.5,M,10,20,0",
        "4,4,1,'212142',1895,0,0,10,20", "x,5,1,'212142',1895,0,0,10,20,1"])
    days = sheet_days(lines).orderBy("line_no").collect()
    assert [(d.line_no, d.precip, d.snow) for d in days] == [(2, -1.0, 2.0), (6, 0.5, -1.0)]
    assert days[0].tave == 12.0 and days[0].tmax == 26.0 and days[0].tmin == -2.0
    q = quarantined_sheet_lines(lines).collect()
    assert [r.line_no for r in q] == [8]


def test_literal_sheet_line(spark):
    d = sheet_days(sheet_lines(spark, ["1,335,12,'212142',1895,0,0,12,26,-2"])).first()
    assert (d.day, d.doy, d.month, d.year, d.precip, d.snow, d.tave, d.tmax, d.tmin) == \
        (1, 335, 12, 1895, 0.0, 0.0, 12.0, 26.0, -2.0)


def test_place_of_title(spark):
    series = spark.createDataFrame(
        [(" S1 ", "A1", "03", "a: b: c"), ("S2", "A1", "03", "a")],
        "series_id string, area_code string, measure_code string, series_title string")
    areas = spark.createDataFrame([("A1", "Place  ")], "area_code string, area_text string")
    got = {r.sid: (r.place, r.area_text) for r in parse_labor_series(series, areas).collect()}
    assert got == {"S1": (" b", "Place"), "S2": (None, "Place")}


def test_pairs_multiply_and_average(spark):
    raw = readings(spark, [("S", "20170101", "TMAX", "100"), ("S", "20170101", "TMAX", "200"),
                           ("S", "20170101", "TMIN", "0"), ("S", "20170102", "TMAX", "300"),
                           ("E", "20170101", "TMAX", "x"), ("E", "20170101", "TMIN", "5")])
    means = {r.station_id: r.tavg for r in climate.station_pair_means(raw).collect()}
    assert means["S"] == pytest.approx(45.5)
    assert "E" in means and means["E"] is None


def test_station_mean_api_equals_sql(spark):
    raw = readings(spark, [("QXC00000080", "20170101", "TMAX", "100"),
                           ("QXC00000080", "20170101", "TMIN", "-30"),
                           ("QXC00000080", "20170101", "TMIN", "-10"),
                           ("ZZZ00000001", "20170101", "TMAX", "1")])
    line = "QXC00000080  29.8652  -56.4503  509.9 PL MARCASEL"
    lines = spark.createDataFrame([(line,), (line,)], "line string")
    api = climate.station_mean_temperature(raw, lines).collect()
    sql = climate.station_mean_temperature_sql(spark, raw, lines).collect()
    assert len(api) == 2
    assert sorted((r.sid, r.tavg, r.lat, r.lon, r.name) for r in api) == \
        sorted((r.sid, r.tavg, r.lat, r.lon, r.name) for r in sql)


def test_describe_matches_explicit_pairs(spark):
    raw = readings(spark, [("S", "20170101", "TMAX", "100"), ("S", "20170101", "TMAX", "200"),
                           ("S", "20170101", "TMIN", "0"), ("S", "20170101", "TMIN", "x"),
                           ("S", "20170102", "TMAX", "50"), ("S", "20170102", "TMIN", "-20"),
                           ("T", "20170102", "TMAX", "7")])
    pairs = [(100, 0), (100, None), (200, 0), (200, None), (50, -20)]
    got = {r.column: r for r in climate.describe_daily_means(raw).collect()}
    tmax = [a for a, _ in pairs]
    assert got["tmax"].n == 5 and got["tmax"].mean == pytest.approx(sum(tmax) / 5)
    mean = sum(tmax) / 5
    sd = math.sqrt(sum((x - mean) ** 2 for x in tmax) / 4)
    assert got["tmax"].stddev == pytest.approx(sd)
    assert got["tmin"].n == 3 and got["tmin"].min == -20 and got["tmin"].max == 0
    tavg = [(a + b) / 20 * 1.8 + 32 for a, b in pairs if b is not None]
    assert got["tavg"].n == 3 and got["tavg"].mean == pytest.approx(sum(tavg) / 3)
    m = sum(tavg) / 3
    assert got["tavg"].stddev == pytest.approx(math.sqrt(sum((x - m) ** 2 for x in tavg) / 2))
    assert got["tavg"].min == pytest.approx(min(tavg)) and got["tavg"].max == pytest.approx(max(tavg))


def test_upsert_newest_then_larger(spark):
    t1, t2 = dt.datetime(2017, 1, 2), dt.datetime(2017, 1, 9)
    raw = readings(spark, [("S", "20170101", "TMAX", "10", t1), ("S", "20170101", "TMAX", "30", t2),
                           ("S", "20170101", "TMAX", "20", t2), ("S", "20170101", "tmax", "5", t1)])
    got = {r.element: r.value for r in climate.readings_upsert_latest(raw).collect()}
    assert got == {"TMAX": 30.0, "tmax": 5.0}


def test_sheet_ties_and_percentages(spark):
    rows = []
    for i, (tmax, tmin, precip, snow) in enumerate(
            [(10, 0, 1.0, 0.5), (30, -5, 2.0, 1.0), (20, -5, -1.0, 0.0), (30, 1, 0.0, 0.0)]):
        rows.append(f"{i + 1},{i + 1},1,'1',2000,{precip},{snow},0,{tmax},{tmin}")
    days = sheet_days(sheet_lines(spark, rows))
    ext = {r.kind: r.line_no for r in sheets.extreme_days(days).collect()}
    assert ext == {"hottest": 2, "coldest": 3}
    ties = sorted(r.line_no for r in sheets.hottest_days_all_ties(days).collect())
    assert ties == [2, 4]
    s = sheets.weather_summary(days).first()
    assert (s.n_days, s.rain_days, s.rain_pct) == (4, 2, 50)
    assert s.snow05_days == 2 and s.snow05_tmin_mean == pytest.approx(-2.5)
    assert s.snow10_days == 1 and s.snow10_tmax_mean == 30.0


def test_percentage_truncates_and_empty_mean_is_null(spark):
    rows = [f"{i},{i},1,'1',2000,{p},0,0,10,0" for i, p in enumerate([1.0, 2.0, -1], start=1)]
    s = sheets.weather_summary(sheet_days(sheet_lines(spark, rows))).first()
    assert s.rain_pct == 66
    dry = sheets.weather_summary(sheet_days(sheet_lines(spark, ["1,1,1,'1',2000,0,0,0,10,0"])))
    assert dry.first().rain_tmax_mean is None


def test_decade_ties_pick_earliest(spark):
    values = spark.createDataFrame(
        [("S03", 1990, "M01", "4", None), ("S03", 1999, "M13", "6", None),
         ("S03", 2000, "M01", "5", None)],
        "series_id string, year int, period string, value string, footnote_codes string")
    series = spark.createDataFrame([("S03", "A1", "03", "Rate: Somewhere")],
                                   "series_id string, area_code string, measure_code string, "
                                   "series_title string")
    areas = spark.createDataFrame([("A1", "Area one")], "area_code string, area_text string")
    r = labor.peak_unemployment_decade(parse_labor_values(values),
                                       parse_labor_series(series, areas), areas).first()
    assert (r.decade, r.avg_rate, r.place) == ("1990s", 5.0, " Somewhere")


def test_histogram_edges_and_nan(spark):
    df = spark.createDataFrame([(v,) for v in [-1.0, 0.0, 1.0, 2.0, 3.0, float("nan")]], "v double")
    got = [(r.bin, r.lo, r.hi, r.n) for r in histogram(df, "v", 0.0, 1.0, 2).orderBy("bin").collect()]
    assert got == [(0, 0.0, 1.0, 1), (1, 1.0, 2.0, 2)]


def test_histogram_decimal_edges(spark):
    df = spark.createDataFrame([(0.3,), (0.29999999999999993,), (1.0,)], "v double")
    got = {r.bin: r.n for r in histogram(df, "v", 0.0, 0.1, 10).collect()}
    assert got[3] == 1 and got[2] == 1 and got[9] == 1


def test_tokens(spark):
    # Made-up line with apostrophes, accents and an underscore.
    lines = spark.createDataFrame([("b", 1, "Don't café_1 naïve"), ("b", 2, "")],
                                  "book string, line_no int, text string")
    got = [(r.pos, r.word) for r in book_tokens(lines).orderBy("line_no", "pos").collect()]
    assert got == [(0, "don"), (1, "t"), (2, "caf"), (3, "_1"), (4, "na"), (5, "ve")]


def test_colour_scale(spark):
    df = spark.createDataFrame([(v,) for v in [-5.0, 25.0, 50.0, 75.0, 100.0, float("nan"), None]],
                               "t double")
    got = [r[0] for r in df.select(colour_scale("t", BLUE_GREEN_RED_0_100)).collect()]
    assert got == [0xFF0000FF, 0xFF007F7F, 0xFF00FF00, 0xFF7F7F00, 0xFFFF0000, 0xFFFF0000, None]


def elements(spark, rows):
    return spark.createDataFrame(
        [(s, i, x, c, k) for s, i, x, c, k in rows],
        "set_id bigint, row_idx bigint, x array<double>, s array<string>, k array<int>")


def test_lookup_and_formula_out_of_range(spark):
    rows = [(0, i, [float(i), float(10 * i)], [], []) for i in range(30)]
    rows += [(5, i, [float(100 + i)], [], []) for i in range(3)]
    df = elements(spark, rows)
    look = {(r.set_id, r.row_idx): r.value for r in datasets.lookup_by_index(df).collect()}
    assert look[(0, 10)] == 230.0 and look[(0, 14)] is None and look[(5, 0)] == 30.0
    f = {(r.set_id, r.i): r.f for r in datasets.indexed_formula(df).collect()}
    assert f[(0, 10)] == 11.0 * 230.0
    assert f[(0, 29)] is None and f[(5, 2)] is None and f[(5, 0)] == 101.0 * 30.0


def test_align_series_shorter_wins(spark):
    rows = [(0, i, [float(i)], [], []) for i in range(5)] + \
           [(1, i, [float(-i)], [], []) for i in range(8)] + [(2, 0, [9.0], [], [])]
    got = sorted((r.set_id, r.i, r.a, r.b) for r in datasets.align_series(elements(spark, rows)).collect())
    assert [g for g in got if g[0] == 1] == [(1, i, float(-i), float(i)) for i in range(5)]
    assert [g for g in got if g[0] == 2] == [(2, 0, 9.0, 0.0)]


def test_line_segments_runs(spark):
    rows = [(1, 0, [0.0, 0.0], ["A"], []), (1, 1, [1.0, 1.0], ["A"], []),
            (1, 2, [2.0, 4.0], ["B"], []), (1, 3, [3.0, 9.0], ["B"], []),
            (2, 7, [0.0, 0.0], [], []), (3, 0, [1.0, 1.0], [], []), (3, 4, [2.0, 2.0], [], []),
            (3, 9, [3.0, 3.0], ["C"], [])]
    got = sorted((r.set_id, r.seg, r.x0, r.x1, r.colour, r.run_id)
                 for r in datasets.line_segments(elements(spark, rows)).collect())
    assert got == [(1, 1, 0.0, 1.0, "A", 0), (1, 2, 1.0, 2.0, "B", 1), (1, 3, 2.0, 3.0, "B", 1),
                   (3, 4, 1.0, 2.0, None, 0), (3, 9, 2.0, 3.0, "C", 1)]


def test_line_segments_nine_in_one_run(spark):
    rows = [(0, i, [float(i + 1), float((i + 1) ** 2)], [], []) for i in range(10)]
    got = datasets.line_segments(elements(spark, rows)).collect()
    assert len(got) == 9 and {r.run_id for r in got} == {0}


def test_bin_bounds_from_centres(spark):
    rows = [(0, i, [float(i + 1)], [], []) for i in range(10)] + [(1, 0, [5.0], [], [])]
    got = sorted((r.row_idx, r.lo, r.hi)
                 for r in datasets.bin_bounds_from_centres(elements(spark, rows)).collect())
    assert len(got) == 10 and got[0] == (0, 0.5, 1.5) and got[-1] == (9, 9.5, 10.5)


def test_series_extents_errors_and_nan(spark):
    rows = [(0, 0, [1.0, 2.0, 0.2, 0.3], [], []), (0, 1, [10.0, 100.0, 2.0, 30.0], [], []),
            (0, 2, [float("nan"), 5.0], [], []), (1, 0, [1.0], [], [])]
    got = {r.set_id: r for r in datasets.series_extents(elements(spark, rows)).collect()}
    assert got[0].x_min == pytest.approx(0.8) and got[0].x_max == 12.0
    assert got[0].y_min == pytest.approx(1.7) and got[0].y_max == 130.0
    assert got[1].n_points == 1 and got[1].y_min is None and got[1].x_min == 1.0


def test_containment_join(spark):
    texts = spark.createDataFrame([("s1", "Rate: Red Lake County, MN"), ("s2", "Rate: Lakeside, MN"),
                                   ("s3", "Rate: Red Lake County, VR")], "sid string, t string")
    needles = spark.createDataFrame([("Lake", "MN"), ("Red Lake", "MN"), ("lake", "MN"),
                                     (None, "MN"), ("", "VR")], "county string, state string")
    found = containment_join(texts, "t", needles, ["county", "state"])
    assert sorted((r.sid, r.county) for r in found.collect()) == [("s1", "Lake"), ("s1", "Red Lake"), ("s2", "Lake"), ("s3", "")]
    assert containment_join(texts, "t", needles.limit(0), ["county", "state"]).isEmpty()


def test_labor_force_bars_stacked_and_side_by_side(spark):
    areas = spark.createDataFrame([("A", "ST1", "One ", 2), ("A", "ST2", "Two", 1)],
                                  "area_type_code string, area_code string, area_text string, "
                                  "sort_sequence bigint")
    series = spark.createDataFrame(
        [("U1", "A", "ST1", "04"), ("E1", "A", "ST1", "05"), ("U2", "A", "ST2", "04")],
        "series_id string, area_type_code string, area_code string, measure_code string")
    values = parse_labor_values(spark.createDataFrame(
        [("U1", 2019, "M13", "5", None), ("E1", 2019, "M13", "3", None),
         ("U2", 2019, "M13", "7", None), ("U2", 2019, "M13", "8", None),
         ("U1", 2018, "M13", "9", None)],
        "series_id string, year int, period string, value string, footnote_codes string"))
    st = sorted(tuple(r) for r in labor.labor_force_bars(values, series, areas).collect())
    want = [("One", "04", 1.1, 1.9, 0.0, 5.0), ("One", "05", 1.1, 1.9, 5.0, 8.0),
            ("Two", "04", 0.1, 0.9, 0.0, 8.0)]
    assert [r[:2] for r in st] == [w[:2] for w in want]
    for r, w in zip(st, want):
        assert r[2:] == pytest.approx(w[2:])
    side = sorted(tuple(r) for r in labor.labor_force_bars(values, series, areas,
                                                           stacked=False).collect())
    assert side[0][2:] == pytest.approx((1.1, 1.5, 0.0, 5.0))
    assert side[1][2:] == pytest.approx((1.5, 1.9, 0.0, 3.0))


def test_labor_values_latest_prefers_revised(spark):
    values = parse_labor_values(spark.createDataFrame(
        [("S03", 2000, "M01", "5", "R"), ("S03", 2000, "M01", "9", None),
         ("S03", 2000, "M02", "-", None), ("S03", 2000, "M02", "4", "P")],
        "series_id string, year int, period string, value string, footnote_codes string"))
    got = {r.period: (r.value, r.revised) for r in labor.labor_values_latest(values).collect()}
    assert got == {"M01": (5.0, True), "M02": (4.0, False)}


def test_warm_spells_and_rolling_mean(spark):
    days = ["20170701", "20170702", "20170703", "20170705", "20170706", "20170707", "20170708"]
    values = ["300", "310", "305", "400", "299", "320", "330"]
    raw = readings(spark, [("S", d, "TMAX", v) for d, v in zip(days, values)])
    current = climate.readings_upsert_latest(raw)
    runs = [(r.start_day.day, r.end_day.day, r.n_days, r.max_value)
            for r in climate.warm_spell_runs(current).collect()]
    assert runs == [(1, 3, 3, 310.0)]
    roll = {r.day.day: (r.n_days, r.mean7) for r in climate.rolling_7day_mean_tmax(current).collect()}
    assert roll[7] == (6, pytest.approx((310 + 305 + 400 + 299 + 320 + 300) / 6))
    assert roll[8] == (6, pytest.approx((310 + 305 + 400 + 299 + 320 + 330) / 6))


def test_bar_table_stacked_and_side_by_side(spark):
    from almanac.operators.charts import bar_table
    cats = spark.createDataFrame([("red", 0), ("green", 1), ("blue", 2)], "c string, o int")
    vals = spark.createDataFrame(
        [(c, s, j, float(v)) for j, (s, vs) in enumerate([("a", (3, 7, 4)), ("b", (2, 1, 3))])
         for c, v in zip(["red", "green", "blue"], vs)], "c string, s string, j int, v double")
    stacked = {(r.c, r.s): r for r in bar_table(vals, cats, "c", "o", "s", "j", "v").collect()}
    assert [stacked[(c, "b")].y1 for c in ("red", "green", "blue")] == [5.0, 8.0, 7.0]
    assert stacked[("red", "a")].x0 == pytest.approx(0.1)
    assert stacked[("red", "a")].x1 == pytest.approx(0.9)
    four = spark.createDataFrame([(f"c{i}", i) for i in range(4)], "c string, o int")
    vals4 = spark.createDataFrame([(f"c{i}", f"s{j}", j, float(10 * i + j)) for i in range(4)
                                   for j in range(4)], "c string, s string, j int, v double")
    side = bar_table(vals4, four, "c", "o", "s", "j", "v", stacked=False).collect()
    assert len(side) == 16 and all(r.x1 - r.x0 == pytest.approx(0.2) for r in side)
    assert max(r.y1 for r in side) == 33.0


def test_bar_table_negative_values_stack_down(spark):
    from almanac.operators.charts import bar_table
    cats = spark.createDataFrame([("k", 0)], "c string, o int")
    vals = spark.createDataFrame([("k", "a", 0, 5.0), ("k", "b", 1, -2.0)],
                                 "c string, s string, j int, v double")
    got = sorted((r.y0, r.y1) for r in bar_table(vals, cats, "c", "o", "s", "j", "v").collect())
    assert got == [(0.0, 5.0), (5.0, 3.0)]


def test_scatter_table_and_error_intervals(spark):
    from almanac.operators.charts import error_intervals, scatter_table
    # Made-up points with errors 0.2x and 0.3y.
    pts = spark.createDataFrame([(float(x), float(x * x)) for x in range(1, 11)], "a double, b double")
    t = scatter_table(pts, "a", "b").collect()
    assert t[0].size == 10.0 and t[0].argb == 0xFF000000
    e = error_intervals(pts, "a", "b", x_error=F.col("a") * 0.2, y_error=F.col("b") * 0.3)
    lo = e.agg(F.min("x_lo"), F.max("x_hi"), F.min("y_lo"), F.max("y_hi")).first()
    assert tuple(lo) == pytest.approx((0.8, 12.0, 0.7, 130.0))


def test_facet_histogram_grid_and_row_ranges(spark):
    from almanac.operators.charts import facet_histogram
    df = spark.createDataFrame([("a", "x", 0.5), ("a", "x", 0.7), ("a", "y", 1.5), ("b", "x", 9.0)],
                               "r string, c string, v double")
    got = facet_histogram(df, "r", ["a", "b"], "c", ["x", "y"], "v", 0.0, 1.0, 2,
                          shared_y="row").collect()
    assert len(got) == 8
    counts = {(g.r, g.c, g.bin): (g.n, g.y_max) for g in got}
    assert counts[("a", "x", 0)] == (2, 2) and counts[("a", "y", 1)] == (1, 2)
    assert counts[("b", "x", 0)] == (0, 0)


def test_extreme_row_tie_rules(spark):
    from almanac.operators.extremes import extreme_row, rows_at_extreme
    df = spark.createDataFrame([("s", i, None if v is None else float(v)) for i, v in
                                enumerate([5, 9, 1, 9, None, 1], start=1)], "g string, i int, v double")
    first_hi = extreme_row(df, ["g"], "v", "i", ["i"], highest=True, ties="first").first()
    last_hi = extreme_row(df, ["g"], "v", "i", ["i"], highest=True, ties="last").first()
    last_lo = extreme_row(df, ["g"], "v", "i", ["i"], highest=False, ties="last").first()
    assert (first_hi.i, last_hi.i, last_lo.i) == (2, 4, 6)
    assert sorted(r.i for r in rows_at_extreme(df, ["g"], "v").collect()) == [2, 4]


def test_unknown_amount_can_stay_null(spark):
    lines = sheet_lines(spark, ["1,1,1,'1',2000,T,M,10,20,0"])
    assert sheet_days(lines).first().precip == -1.0
    assert sheet_days(lines, unknown_amount=None).first().snow is None


def test_data_set_and_evenly_spaced(spark):
    from almanac.sources.datasets import data_set, evenly_spaced
    ds = data_set(spark, [[1.0, 2.0], [3.0]], set_id=4).orderBy("row_idx").collect()
    assert [(r.set_id, r.row_idx, r.x) for r in ds] == [(4, 0, [1.0, 2.0]), (4, 1, [3.0])]
    xs = [r.x for r in evenly_spaced(spark, 0.0, 1.0, 101).orderBy("i").collect()]
    assert xs[0] == 0.0 and xs[-1] == 1.0 and xs[7] == 7 / 100 and len(xs) == 101
