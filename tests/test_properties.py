"""Properties that must hold whatever the partitioning or block size."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from almanac.operators.ordering import dense_position, running_sum
from almanac.plans import books, climate, datasets, labor, sheets
from almanac.sources.books import book_tokens
from almanac.sources.readings import valid_readings
from almanac.sources.sheets import sheet_days
from almanac.sources.tables import read_table
from tests.conftest import data_dir

SF = data_dir("sf0.001")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("parts", [1, 13])
def test_results_do_not_depend_on_partitioning(spark, parts):
    raw = read_table(spark, SF, "readings").repartition(parts)
    lines = read_table(spark, SF, "station_lines")
    base = read_table(spark, SF, "readings")
    assert _rows(climate.station_mean_temperature(raw, lines)) == \
        _rows(climate.station_mean_temperature(base, lines))
    assert _rows(climate.readings_upsert_latest(raw)) == _rows(climate.readings_upsert_latest(base))
    tok = book_tokens(read_table(spark, SF, "book_lines").repartition(parts))
    assert _rows(books.top_words(tok)) == _rows(books.top_words(book_tokens(
        read_table(spark, SF, "book_lines"))))


def test_blocked_position_and_sum_equal_plain_windows(spark):
    df = read_table(spark, SF, "data_elements").select(
        "set_id", "row_idx", F.get("x", 0).alias("v"))
    small = dense_position(df, ["set_id"], "row_idx", block_size=7)
    small = running_sum(small, ["set_id"], "row_idx", "v", "run", block_size=5)
    w = Window.partitionBy("set_id").orderBy("row_idx")
    plain = df.select("set_id", "row_idx", "v", (F.row_number().over(w) - 1).alias("pos"),
                      F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    a = {(r.set_id, r.row_idx): (r.pos, r.run) for r in small.collect()}
    b = {(r.set_id, r.row_idx): (r.pos, r.run) for r in plain.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0]
        assert a[k][1] == pytest.approx(b[k][1], nan_ok=True)


def test_global_row_index_is_dense(spark):
    idx = datasets.row_index_at(spark, SF)
    n = idx.count()
    assert sorted(r.pos for r in idx.select("pos").collect()) == list(range(n))


def test_histogram_counts_add_up(spark):
    days = sheet_days(read_table(spark, SF, "weather_sheets"))
    hist = sheets.temperature_distribution(days)
    in_range = days.where((F.col("tmax") >= -40) & (F.col("tmax") <= 110)).count()
    assert hist.count() == 150
    assert hist.agg(F.sum("n")).first()[0] == in_range
    stack = sheets.stacked_histogram(days).collect()
    tops = {r.bin: r.y1 for r in stack if r.series == "tmax"}
    totals = {}
    for r in stack:
        totals[r.bin] = totals.get(r.bin, 0) + r.n
    assert tops == {b: float(t) for b, t in totals.items()}


def test_grouped_histogram_keeps_years_without_values(spark):
    got = labor.county_rate_histogram_at(spark, SF)
    per_year = {r.year: r.c for r in got.groupBy("year").agg(F.count("*").alias("c")).collect()}
    assert set(per_year.values()) == {30}


def test_word_count_total_equals_tokens(spark):
    tok = book_tokens(read_table(spark, SF, "book_lines"))
    counts = books.word_counts(tok)
    assert counts.agg(F.sum("n")).first()[0] == tok.count()


def test_quarantine_plus_valid_is_input(spark):
    from almanac.sources.readings import quarantined_readings
    raw = read_table(spark, SF, "readings")
    assert valid_readings(raw).count() + quarantined_readings(raw).count() == raw.count()


def test_containment_join_equals_testing_all_pairs(spark):
    from almanac.operators.containment import containment_join
    series = read_table(spark, data_dir("sf0.01"), "labor_series").select("series_id", "series_title")
    cents = labor.county_centroids(read_table(spark, data_dir("sf0.01"), "zip_places"))
    title = series["series_title"]
    small = series.join(cents, title.contains(cents["county"]) & title.contains(cents["state"]))
    keyed = containment_join(series, "series_title", cents, ["county", "state"])
    assert "BroadcastNestedLoopJoin" not in keyed._jdf.queryExecution().executedPlan().toString()
    assert _rows(small.select("series_id", "county", "state")) == \
        _rows(keyed.select("series_id", "county", "state"))
    assert small.count() > 0
