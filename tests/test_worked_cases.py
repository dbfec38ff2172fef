"""Small cases whose rows were worked out by hand."""

import datetime as dt

import pytest

from almanac.plans import climate, labor

JAN = [dt.date(2017, 1, d) for d in range(1, 11)]
CURRENT = "station_id string, day date, element string, value double"


def _rows(found):
    return sorted((tuple(r) for r in found.collect()), key=str)


def test_change_since_the_previous_reported_day(spark):
    current = spark.createDataFrame([("S", JAN[0], "TMAX", 10.0), ("S", JAN[3], "TMAX", 4.0), ("S", JAN[4], "TMIN", 1.0)], CURRENT)
    assert _rows(climate.day_over_day_change(current)) == [
        ("S", "TMAX", JAN[0], 10.0, None, None, None, None), ("S", "TMAX", JAN[3], 4.0, JAN[0], 10.0, -6.0, 3),
        ("S", "TMIN", JAN[4], 1.0, None, None, None, None)]


def test_coverage_counts_repeats_and_missing_days(spark):
    valid = spark.createDataFrame([("S", JAN[0], "PRCP", 0.0), ("S", JAN[0], "PRCP", 2.0), ("S", JAN[4], "PRCP", 0.0)], CURRENT)
    assert _rows(climate.station_coverage(valid)) == [("S", "PRCP", 3, 2, 1, JAN[0], JAN[4], 5, 3)]


def test_quality_report_takes_the_first_fault(spark):
    # Made-up readings, some deliberately malformed.
    raw = spark.createDataFrame([("S", "2017", "TMAX", "x", "Q"), ("S", "20170101", "TMAX", "x", "Q"), ("S", "20170101", "TMAX", "5", "Q"),
                                 ("S", "20170101", "TMAX", "5", None), ("T", "20170102", "TMAX", "6", None)],
                                "station_id string, obs_day string, element string, value string, q_flag string")
    assert _rows(climate.readings_quality_report(raw)) == [
        ("TMAX", "bad_day", 1, 1), ("TMAX", "bad_value", 1, 1), ("TMAX", "flagged", 1, 1), ("TMAX", "ok", 2, 2)]


def test_snow_days_and_depth(spark):
    current = spark.createDataFrame([("S", JAN[0], "SNOW", 12.0), ("S", JAN[1], "SNOW", 0.0), ("S", JAN[1], "SNWD", 30.0),
                                     ("T", JAN[0], "SNWD", 5.0), ("U", JAN[0], "TMAX", 5.0)], CURRENT)
    assert _rows(climate.snow_day_counts(current)) == [("S", 2017, 1, 12.0, 30.0), ("T", 2017, 0, 0.0, 5.0)]


def test_yearly_extremes_name_the_earliest_day(spark):
    current = spark.createDataFrame([("S", JAN[2], "TMAX", 55.0), ("S", JAN[1], "TMAX", 55.0), ("S", JAN[0], "TMAX", 10.0),
                                     ("S", JAN[5], "TMIN", -30.0), ("S", JAN[6], "TMIN", -20.0)], CURRENT)
    assert _rows(climate.station_yearly_extremes(current)) == [("S", 2017, 5.5, JAN[1], -3.0, JAN[5])]


@pytest.fixture
def series(spark):
    rows = [(f"{area}{code}", "A", area, code) for area in ("X", "Y", "Z") for code in ("03", "04", "06")]
    return spark.createDataFrame(rows, "series_id string, area_type_code string, area_code string, measure_code string")


VALUES = "id string, year int, period string, value double"


def test_published_rates_that_do_not_follow_from_the_counts(spark, series):
    months = [("X", 5.0, 50.0, 1000.0), ("Y", 7.0, 50.0, 1000.0), ("Z", 7.0, 50.0, 0.0)]
    current = spark.createDataFrame([(area + code, 2000, "M01", v) for area, *values in months
                                     for code, v in zip(("03", "04", "06"), values, strict=True)], VALUES)
    assert _rows(labor.labor_consistency_check(current, series)) == [("Y", 2000, "M01", 7.0, 5.0)]


def test_equal_rates_share_a_rank(spark, series):
    rates = spark.createDataFrame([("X03", 2000, "M13", 5.0), ("Y03", 2000, "M13", 6.0), ("Z03", 2000, "M13", 6.0), ("X03", 2000, "M01", 9.0)], VALUES)
    areas = spark.createDataFrame([("X", " One "), ("Y", "Two"), ("Z", "Three")], "area_code string, area_text string")
    assert _rows(labor.state_rate_ranking(rates, series, areas)) == [(2000, "One", 5.0, 3), (2000, "Three", 6.0, 1), (2000, "Two", 6.0, 1)]


def test_change_needs_the_same_month_a_year_earlier(spark):
    rates = spark.createDataFrame([("X03", 2000, "M01", 5.0), ("X03", 2001, "M01", 7.5), ("X03", 2002, "M02", 1.0),
                                   ("X03", 2003, "M01", 1.0), ("X03", 2000, "M13", 5.0), ("X03", 2001, "M13", 6.0)], VALUES)
    assert _rows(labor.rate_year_over_year_change(rates)) == [("X03", 2001, "M01", 7.5, 5.0, 2.5)]


def test_index_join_equals_a_plain_join(spark):
    from pyspark.sql import functions as F

    from almanac.operators.row_lookup import join_by_index
    rows = spark.range(40).select("id", F.explode(F.sequence(F.lit(0), F.col("id") * 20)).alias("at"))
    reference = spark.range(600).select(F.col("id").alias("r"), (F.col("id") * 7).alias("v"))
    found = join_by_index(rows, F.col("at"), "id", reference, "r")
    want = rows.join(reference, rows["at"] == reference["r"], "left").drop("r")
    assert found.columns == want.columns and found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()
