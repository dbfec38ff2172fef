"""Writers, the keyed merge table, and the raw-file readers (round trips through text files)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from almanac.plans import labor
from almanac.sinks.keyed import (KeyedLog, labor_latest_log, merge_labor_values, merge_readings,
                                 readings_latest_log)
from almanac.sinks.tables import (SnapshotTable, ingest_readings, ingest_weather_sheets,
                                  read_current, write_table)
from almanac.sources.books import book_tokens, read_book_files
from almanac.sources.labor import (AREA_FILE_COLUMNS, AREA_HEADER, SERIES_FILE_COLUMNS,
                                   SERIES_HEADER, VALUE_FILE_COLUMNS, VALUE_HEADER,
                                   parse_labor_series, parse_labor_values, read_tab_file,
                                   read_zip_file)
from almanac.sources.readings import RAW_COLUMNS, read_readings_csv, valid_readings
from almanac.sources.sheets import read_sheet_files, sheet_days
from almanac.sources.stations import parse_station_lines, read_station_file
from almanac.sources.tables import read_table
from tests.conftest import data_dir

SF = data_dir("sf0.001")


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _latest_reduce(df):
    return labor.labor_values_latest(df.select(
        "id", "year", "period", "value",
        F.when(F.col("revised"), F.lit("R")).alias("footnote_codes")))


def test_keyed_table_merges_in_any_order(spark, scratch_dir):
    rows = parse_labor_values(read_table(spark, SF, "labor_values"))
    want = _sorted(labor.labor_values_latest(rows))
    parts = [rows.where(F.abs(F.xxhash64("id", "year", "period", "value")) % 3 == i)
             for i in range(3)]
    for order in ([0, 1, 2], [2, 0, 1]):
        table = KeyedLog(spark, f"{scratch_dir}/t{order[0]}", ["id", "year", "period"],
                         _latest_reduce)
        for i in order:
            table.merge(labor.labor_values_latest(parts[i]))
        assert _sorted(table.current()) == want
    before = _sorted(table.current())
    assert table.merge(labor.labor_values_latest(parts[0])) == 3
    assert _sorted(table.current()) == before


def test_ingest_readings_is_repeatable(spark, scratch_dir):
    raw = read_table(spark, SF, "readings")
    out, bad = f"{scratch_dir}/valid", f"{scratch_dir}/quarantine"
    ingest_readings(spark, raw, out, bad)
    first = _sorted(read_current(spark, out))
    ingest_readings(spark, raw, out, bad)
    again = read_current(spark, out)
    assert _sorted(again) == first
    assert again.count() + read_current(spark, bad).count() == raw.count()
    assert {r.year for r in again.select("year").distinct().collect()} == \
        {r.y for r in valid_readings(raw).select(F.year("day").alias("y")).distinct().collect()}
    assert set(read_current(spark, bad).columns) == set(RAW_COLUMNS) | {"reason"}


def test_snapshots_commit_and_never_reuse_a_folder(spark, scratch_dir):
    path = scratch_dir + "/t"
    assert read_current(spark, path) is None
    write_table(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), path, ["k"])
    # A folder left by a write that stopped before committing: no _SUCCESS marker.
    os.makedirs(f"{path}/snapshot=00000002/k=9")
    n = write_table(spark.createDataFrame([(2, "c")], "k int, v string"), path, ["k"])
    assert n == 3
    assert sorted((r.k, r.v) for r in read_current(spark, path).collect()) == [(2, "c")]
    assert SnapshotTable(spark, path).committed_snapshots() == [1, 3]
    assert os.path.isdir(f"{path}/snapshot=00000002")


def test_station_file_round_trip(spark, scratch_dir):
    lines = read_table(spark, SF, "station_lines")
    path = f"{scratch_dir}/stations.txt"
    lines.coalesce(1).write.text(path)
    assert _sorted(parse_station_lines(read_station_file(spark, path))) == \
        _sorted(parse_station_lines(lines))


def _write_tsv(df, columns, path, pad_id=False):
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    header = "\t".join(columns)
    body = df.select(F.concat_ws("\t", *cols).alias("value"))
    spark = df.sparkSession
    spark.createDataFrame([(header,)], "value string").unionByName(body) \
        .coalesce(1).write.text(path)


def test_labor_tsv_round_trip(spark, scratch_dir):
    values = read_table(spark, SF, "labor_values")
    series = read_table(spark, SF, "labor_series")
    areas = read_table(spark, SF, "area_codes")
    _write_tsv(values, VALUE_FILE_COLUMNS, f"{scratch_dir}/data")
    _write_tsv(series, SERIES_FILE_COLUMNS, f"{scratch_dir}/series")
    _write_tsv(areas, AREA_FILE_COLUMNS, f"{scratch_dir}/area")
    v2 = read_tab_file(spark, f"{scratch_dir}/data", VALUE_FILE_COLUMNS, VALUE_HEADER)
    s2 = read_tab_file(spark, f"{scratch_dir}/series", SERIES_FILE_COLUMNS, SERIES_HEADER)
    a2 = read_tab_file(spark, f"{scratch_dir}/area", AREA_FILE_COLUMNS, AREA_HEADER)
    from_files = labor.peak_unemployment_decade(parse_labor_values(v2), parse_labor_series(s2, a2), a2)
    from_tables = labor.peak_unemployment_decade(parse_labor_values(values),
                                                 parse_labor_series(series, areas), areas)
    assert _sorted(from_files) == _sorted(from_tables)
    assert from_files.count() > 0


def test_zip_csv_round_trip(spark, scratch_dir):
    places = read_table(spark, SF, "zip_places")
    places.coalesce(1).write.option("header", True).csv(f"{scratch_dir}/zip")
    back = read_zip_file(spark, f"{scratch_dir}/zip")
    assert _sorted(labor.county_centroids(back)) == _sorted(labor.county_centroids(places))


def _write_files(df, name_col, no_col, text_col, folder):
    os.makedirs(folder, exist_ok=True)
    pdf = df.toPandas().sort_values([name_col, no_col])
    for name, g in pdf.groupby(name_col):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(g[text_col]) + "\n")


def test_sheet_files_round_trip(spark, scratch_dir):
    lines = read_table(spark, SF, "weather_sheets")
    _write_files(lines, "sheet", "line_no", "line", f"{scratch_dir}/sheets")
    back = read_sheet_files(spark, f"{scratch_dir}/sheets")
    assert _sorted(sheet_days(back)) == _sorted(sheet_days(lines))
    ingest_weather_sheets(spark, back, f"{scratch_dir}/days", f"{scratch_dir}/bad")
    assert read_current(spark, f"{scratch_dir}/days").count() == sheet_days(lines).count()


def test_book_files_round_trip(spark, scratch_dir):
    lines = read_table(spark, SF, "book_lines")
    _write_files(lines, "book", "line_no", "text", f"{scratch_dir}/books")
    back = read_book_files(spark, f"{scratch_dir}/books")
    assert _sorted(book_tokens(back)) == _sorted(book_tokens(lines))


def test_readings_csv_round_trip(spark, scratch_dir):
    raw = read_table(spark, SF, "readings")
    (raw.drop("received_at").coalesce(1).write
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(f"{scratch_dir}/csv", header=False))
    back = read_readings_csv(spark, f"{scratch_dir}/csv")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in raw.schema]
    assert back.where(F.col("received_at").isNull()).count() == 0
    strip = [c for c in RAW_COLUMNS if c != "received_at"]
    fix = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in strip]
    assert _sorted(valid_readings(back).select("station_id", "day", "element", "value")) == \
        _sorted(valid_readings(raw).select("station_id", "day", "element", "value"))
    assert _sorted(back.select(*fix)) == _sorted(raw.select(*fix))


def test_readings_merge_in_batches_equals_upsert(spark, scratch_dir):
    from almanac.plans.climate import readings_upsert_latest
    raw = read_table(spark, SF, "readings")
    parts = [raw.where(F.abs(F.xxhash64(*raw.columns)) % 3 == i) for i in range(3)]
    table = readings_latest_log(spark, f"{scratch_dir}/latest")
    for i in (2, 0, 1, 0):
        merge_readings(table, parts[i])
    got = table.current().select("station_id", "day", "element", "value", "received_at")
    assert _sorted(got) == _sorted(readings_upsert_latest(raw))


def test_labor_merge_in_batches_equals_latest(spark, scratch_dir):
    rows = parse_labor_values(read_table(spark, SF, "labor_values"))
    parts = [rows.where(F.abs(F.xxhash64("id", "year", "period", "value")) % 2 == i)
             for i in range(2)]
    table = labor_latest_log(spark, f"{scratch_dir}/labor")
    for i in (1, 0, 1):
        merge_labor_values(table, parts[i])
    got = table.current().select("id", "year", "period", "value", "revised")
    assert _sorted(got) == _sorted(labor.labor_values_latest(rows))


def test_dimension_and_value_writers(spark, scratch_dir):
    from almanac.sinks.tables import ingest_labor_series, ingest_labor_values, ingest_station_lines
    values = read_table(spark, SF, "labor_values")
    ingest_labor_values(spark, values, f"{scratch_dir}/values")
    written = read_current(spark, f"{scratch_dir}/values")
    assert written.count() == values.count()
    assert os.path.isdir(f"{scratch_dir}/values/snapshot=00000001/year={written.first().year}")
    ingest_labor_series(spark, read_table(spark, SF, "labor_series"),
                        read_table(spark, SF, "area_codes"), f"{scratch_dir}/series")
    assert read_current(spark, f"{scratch_dir}/series").count() == \
        read_table(spark, SF, "labor_series").count()
    ingest_station_lines(spark, read_table(spark, SF, "station_lines"), f"{scratch_dir}/st")
    assert set(read_current(spark, f"{scratch_dir}/st").columns) == \
        {"sid", "lat", "lon", "elevation", "state", "name"}


def test_readings_log_merges_equal_upsert_and_compact(spark, scratch_dir):
    from almanac.plans.climate import readings_upsert_latest
    raw = read_table(spark, SF, "readings")
    parts = [raw.where(F.abs(F.xxhash64(*raw.columns)) % 3 == i) for i in range(3)]
    log = readings_latest_log(spark, f"{scratch_dir}/log")
    assert [merge_readings(log, parts[i]) for i in (1, 2, 0, 1)] == [0, 1, 2, 3]
    want = _sorted(readings_upsert_latest(raw))
    cols = ["station_id", "day", "element", "value", "received_at"]
    assert _sorted(log.current().select(*cols)) == want
    log.compact()
    merge_readings(log, parts[2])
    assert _sorted(log.current().select(*cols)) == want
