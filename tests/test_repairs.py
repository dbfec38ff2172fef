"""Tables stored as folders, strict numbers, repeatable samples, equal means and logs after a snapshot."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from almanac.functions.parsing import number_or_null, strict_day, strict_integer
from almanac.plans.datasets import row_index
from almanac.plans.labor import peak_unemployment_decade, sample_labor_rows
from almanac.sinks.keyed import KeyedLog
from almanac.sources.readings import RAW_SCHEMA
from almanac.streaming import jobs
from tests.conftest import data_dir


def test_streams_read_tables_stored_as_folders(spark, scratch_dir):
    for name in ("readings", "book_lines"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (jobs.stream_word_counts_at, jobs.stream_station_daily_midpoints_at):
        one, many = job(spark, data_dir("sf0.001")), job(spark, scratch_dir)
        assert many.count() > 0 and one.exceptAll(many).count() == many.exceptAll(one).count() == 0


@pytest.mark.parametrize(("text", "value"), [("12d", None), ("1.5f", None), ("NaN", None), ("Infinity", None), ("3\n", None),
                                             (" 4.5 ", 4.5), ("-.5", -0.5), ("1e2", 100.0), ("", None)])
def test_numbers_are_strict(spark, text, value):
    assert spark.range(1).select(number_or_null(F.lit(text))).first()[0] == value


def test_line_breaks_end_no_field(spark):
    assert list(spark.range(1).select(strict_day(F.lit("20170101\n")), strict_integer(F.lit("35\n"))).first()) == [None, None]


def test_samples_do_not_depend_on_the_split(spark):
    rows = spark.range(3000).select(F.concat(F.lit("LAU"), F.col("id") % 1500, F.lit("03")).alias("id"), F.lit(2000).alias("year"))
    one, two = (sample_labor_rows(rows.repartition(n)) for n in (1, 7))
    assert 200 < one.count() < 400 and one.exceptAll(two).count() == two.exceptAll(one).count() == 0


def test_equal_means_give_the_earliest_decade(spark):
    values = [(1990, 0.3), (1991, 0.2), (1992, 0.1), (2000, 0.1), (2001, 0.2), (2002, 0.3)]
    rows = spark.createDataFrame([("S03", y, "M01", 1, v, None) for y, v in values],
                                 "id string, year int, period string, period_num int, value double, footnote_codes string").coalesce(1)
    series = spark.createDataFrame([("S03", "A1", "Place")], "sid string, area string, place string")
    areas = spark.createDataFrame([("A1", "Place")], "area_code string, area_text string")
    assert peak_unemployment_decade(rows, series, areas).first()["decade"] == "1990s"


def test_rows_after_a_snapshot_are_read(spark, scratch_dir):
    log = KeyedLog(spark, f"{scratch_dir}/log", ["k"], lambda rows: rows.groupBy("k").agg(F.max("v").alias("v")))
    log.append(spark.createDataFrame([(1, 1), (2, 5)], "k int, v int"))
    log.compact()
    log.append(spark.createDataFrame([(1, 3)], "k int, v int"))
    assert {r.k: r.v for r in log.current().collect()} == {1: 3, 2: 5}


def test_compaction_beside_a_half_committed_batch_loses_no_keys(spark, scratch_dir):
    log = KeyedLog(spark, f"{scratch_dir}/log", ["k"], lambda rows: rows.groupBy("k").agg(F.max("v").alias("v")))
    log.append(spark.range(5).select(F.col("id").alias("k"), F.lit(1).alias("v")))
    log.append(spark.range(5, 10).select(F.col("id").alias("k"), F.lit(2).alias("v")).repartition(2))
    # Put the second batch back to where its write stood before committing: one file in place, no marker.
    late = max(glob.glob(f"{scratch_dir}/log/log/*"))
    os.makedirs(f"{scratch_dir}/aside")
    moved = [f"{late}/_SUCCESS", sorted(glob.glob(f"{late}/part-*"))[0]]
    for path in moved:
        os.rename(path, f"{scratch_dir}/aside/{os.path.basename(path)}")
    log.append(spark.createDataFrame([(20, 3)], "k long, v int"))
    log.compact()
    assert {r.k for r in log.current().collect()} == {0, 1, 2, 3, 4, 20}
    for path in moved:
        os.rename(f"{scratch_dir}/aside/{os.path.basename(path)}", path)
    assert {r.k: r.v for r in log.current().collect()} == {**dict.fromkeys(range(5), 1), **dict.fromkeys(range(5, 10), 2), 20: 3}
    log.compact()
    assert log.current().count() == 11


@pytest.mark.parametrize("rows", [[], [("S", "20170101", "PRCP", "5", None, None, None, None, dt.datetime(2017, 1, 2))]])
def test_streams_over_tables_without_matching_rows(spark, scratch_dir, rows):
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{scratch_dir}/readings.parquet")
    spark.createDataFrame([], jobs.BOOK_LINES_SCHEMA).write.parquet(f"{scratch_dir}/book_lines.parquet")
    assert jobs.stream_late_split_at(spark, scratch_dir).count() == len(rows)
    assert jobs.stream_readings_dedup_at(spark, scratch_dir).count() == len(rows)
    assert jobs.stream_station_daily_midpoints_at(spark, scratch_dir).collect() == []
    assert jobs.stream_word_counts_at(spark, scratch_dir).collect() == []


def test_peak_decade_of_any_rate_and_of_equal_means(spark):
    values = [("H03", 1995, 1e13), ("H03", 2005, 3.0), *[("E03", 1990 + i, v) for i, v in enumerate((0.1, 0.2, 0.3))],
              *[("E03", 2000 + i, v) for i, v in enumerate((0.3, 0.2, 0.1))], ("S03", 1991, 1e-9), ("S03", 2001, 2e-9), ("Z03", 1991, 0.0)]
    rows = spark.createDataFrame(values, "id string, year int, value double")
    series = spark.createDataFrame([(i, "a", None) for i in ("H03", "E03", "S03", "Z03")], "sid string, area string, place string")
    found = peak_unemployment_decade(rows, series, spark.createDataFrame([("a", "A")], "area_code string, area_text string"))
    assert {r.id: r.decade for r in found.collect()} == {"H03": "1990s", "E03": "1990s", "S03": "2000s", "Z03": "1990s"}


def test_rows_of_sets_with_scattered_ids_are_numbered_in_order(spark):
    sets = [(s * 10**14 - 5 * 10**17, i) for s in range(3000) for i in range(s % 3 + 1)]
    found = row_index(spark.createDataFrame(sets, "set_id long, row_idx long").repartition(5)).collect()
    assert sorted((r.set_id, r.row_idx, r.pos) for r in found) == [(*row, n) for n, row in enumerate(sorted(sets))]
    assert row_index(spark.createDataFrame([], "set_id long, row_idx long")).count() == 0
