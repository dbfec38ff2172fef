"""Every job with reference SQL returns the same rows as DuckDB running that SQL.

Runs on the smallest scale and on the folder of odd rows (NULLs, repeated
rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from almanac.plans import books, charts, climate, datasets, labor, regions, sheets
from almanac.streaming import jobs as streams
from tests.conftest import data_dir
from tests.oracle import duck, rows_match

CASES = {
    "ingest_readings": (climate.ingest_readings_at, climate.INGEST_READINGS_SQL),
    "ingest_station_lines": (climate.ingest_station_lines_at, climate.INGEST_STATION_LINES_SQL),
    "station_mean_temperature": (climate.station_mean_temperature_at,
                                 climate.STATION_MEAN_TEMPERATURE_SQL),
    "station_mean_temperature_sql": (climate.station_mean_temperature_sql_at,
                                     climate.STATION_MEAN_TEMPERATURE_SQL_SQL),
    "station_temperature_map": (climate.station_temperature_map_at,
                                climate.STATION_TEMPERATURE_MAP_SQL),
    "readings_upsert_latest": (climate.readings_upsert_latest_at,
                               climate.READINGS_UPSERT_LATEST_SQL),
    "readings_quality_report": (climate.readings_quality_report_at,
                                climate.READINGS_QUALITY_REPORT_SQL),
    "station_coverage": (climate.station_coverage_at, climate.STATION_COVERAGE_SQL),
    "late_readings_report": (climate.late_readings_report_at, climate.LATE_READINGS_REPORT_SQL),
    "orphan_station_readings": (climate.orphan_station_readings_at,
                                climate.ORPHAN_STATION_READINGS_SQL),
    "day_over_day_change": (climate.day_over_day_change_at, climate.DAY_OVER_DAY_CHANGE_SQL),
    "warm_spell_runs": (climate.warm_spell_runs_at, climate.WARM_SPELL_RUNS_SQL),
    "station_monthly_normals": (climate.station_monthly_normals_at,
                                climate.STATION_MONTHLY_NORMALS_SQL),
    "daily_temperature_anomalies": (climate.daily_temperature_anomalies_at,
                                    climate.DAILY_TEMPERATURE_ANOMALIES_SQL),
    "record_high_by_calendar_day": (climate.record_high_by_calendar_day_at,
                                    climate.RECORD_HIGH_BY_CALENDAR_DAY_SQL),
    "monthly_precipitation_totals": (climate.monthly_precipitation_totals_at,
                                     climate.MONTHLY_PRECIPITATION_TOTALS_SQL),
    "station_yearly_extremes": (climate.station_yearly_extremes_at,
                                climate.STATION_YEARLY_EXTREMES_SQL),
    "snow_day_counts": (climate.snow_day_counts_at, climate.SNOW_DAY_COUNTS_SQL),
    "diurnal_range_by_station": (climate.diurnal_range_by_station_at,
                                 climate.DIURNAL_RANGE_BY_STATION_SQL),
    "approx_distinct_stations_per_day": (climate.approx_distinct_stations_per_day_at,
                                         climate.APPROX_DISTINCT_STATIONS_PER_DAY_SQL),
    "ingest_weather_sheets": (sheets.ingest_weather_sheets_at, sheets.INGEST_WEATHER_SHEETS_SQL),
    "weather_summary": (sheets.weather_summary_at, sheets.WEATHER_SUMMARY_SQL),
    "monthly_climate": (sheets.monthly_climate_at, sheets.MONTHLY_CLIMATE_SQL),
    "yearly_trend": (sheets.yearly_trend_at, sheets.YEARLY_TREND_SQL),
    "temperature_distribution": (sheets.temperature_distribution_at,
                                 sheets.TEMPERATURE_DISTRIBUTION_SQL),
    "precipitation_scatter": (sheets.precipitation_scatter_at, sheets.PRECIPITATION_SCATTER_SQL),
    "extreme_days": (sheets.extreme_days_at, sheets.EXTREME_DAYS_SQL),
    "hottest_days_all_ties": (sheets.hottest_days_all_ties_at, sheets.HOTTEST_DAYS_ALL_TIES_SQL),
    "stacked_histogram": (sheets.stacked_histogram_at, sheets.STACKED_HISTOGRAM_SQL),
    "monthly_climate_layers": (sheets.monthly_climate_layers_at,
                               sheets.MONTHLY_CLIMATE_LAYERS_SQL),
    "ingest_labor_series": (labor.ingest_labor_series_at, labor.INGEST_LABOR_SERIES_SQL),
    "ingest_labor_values": (labor.ingest_labor_values_at, labor.INGEST_LABOR_VALUES_SQL),
    "ingest_zip_places": (labor.ingest_zip_places_at, labor.INGEST_ZIP_PLACES_SQL),
    "decade_mean_rates": (labor.decade_mean_rates_at, labor.DECADE_MEAN_RATES_SQL),
    "peak_unemployment_decade": (labor.peak_unemployment_decade_at,
                                 labor.PEAK_UNEMPLOYMENT_DECADE_SQL),
    "county_centroids": (labor.county_centroids_at, labor.COUNTY_CENTROIDS_SQL),
    "county_series_matches": (labor.county_series_matches_at, labor.COUNTY_SERIES_MATCHES_SQL),
    "county_unemployment_map": (labor.county_unemployment_map_at,
                                labor.COUNTY_UNEMPLOYMENT_MAP_SQL),
    "labor_values_latest": (labor.labor_values_latest_at, labor.LABOR_VALUES_LATEST_SQL),
    "annual_rates": (labor.annual_rates_at, labor.ANNUAL_RATES_SQL),
    "rate_year_over_year_change": (labor.rate_year_over_year_change_at,
                                   labor.RATE_YEAR_OVER_YEAR_CHANGE_SQL),
    "county_rate_histogram": (labor.county_rate_histogram_at, labor.COUNTY_RATE_HISTOGRAM_SQL),
    "labor_consistency_check": (labor.labor_consistency_check_at,
                                labor.LABOR_CONSISTENCY_CHECK_SQL),
    "state_rate_ranking": (labor.state_rate_ranking_at, labor.STATE_RATE_RANKING_SQL),
    "first_series": (labor.first_series_at, labor.FIRST_SERIES_SQL),
    "county_rate_extremes": (labor.county_rate_extremes_at, labor.COUNTY_RATE_EXTREMES_SQL),
    "precipitation_records_by_station": (climate.precipitation_records_by_station_at,
                                         climate.PRECIPITATION_RECORDS_BY_STATION_SQL),
    "station_gap_report": (climate.station_gap_report_at, climate.STATION_GAP_REPORT_SQL),
    "station_snow_season": (climate.station_snow_season_at, climate.STATION_SNOW_SEASON_SQL),
    "station_frost_days": (climate.station_frost_days_at, climate.STATION_FROST_DAYS_SQL),
    "station_precipitation_percentiles": (climate.station_precipitation_percentiles_at,
                                          climate.STATION_PRECIPITATION_PERCENTILES_SQL),
    "county_labor_force_share": (labor.county_labor_force_share_at,
                                 labor.COUNTY_LABOR_FORCE_SHARE_SQL),
    "county_rate_vs_state": (labor.county_rate_vs_state_at, labor.COUNTY_RATE_VS_STATE_SQL),
    "labor_force_bars": (labor.labor_force_bars_at, labor.LABOR_FORCE_BARS_SQL),
    "rolling_7day_mean_tmax": (climate.rolling_7day_mean_tmax_at,
                               climate.ROLLING_7DAY_MEAN_TMAX_SQL),
    "month_records": (sheets.month_records_at, sheets.MONTH_RECORDS_SQL),
    "scatter_facets": (charts.scatter_facets_at, charts.SCATTER_FACETS_SQL),
    "rescale_linear": (charts.rescale_linear_at, charts.RESCALE_LINEAR_SQL),
    "book_tokens": (books.book_tokens_at, books.BOOK_TOKENS_SQL),
    "word_counts": (books.word_counts_at, books.WORD_COUNTS_SQL),
    "word_counts_by_book": (books.word_counts_by_book_at, books.WORD_COUNTS_BY_BOOK_SQL),
    "top_words": (books.top_words_at, books.TOP_WORDS_SQL),
    "top_words_per_book": (books.top_words_per_book_at, books.TOP_WORDS_PER_BOOK_SQL),
    "repeated_lines": (books.repeated_lines_at, books.REPEATED_LINES_SQL),
    "array_element": (datasets.array_element_at, datasets.ARRAY_ELEMENT_SQL),
    "row_index": (datasets.row_index_at, datasets.ROW_INDEX_SQL),
    "lookup_by_index": (datasets.lookup_by_index_at, datasets.LOOKUP_BY_INDEX_SQL),
    "indexed_formula": (datasets.indexed_formula_at, datasets.INDEXED_FORMULA_SQL),
    "align_series": (datasets.align_series_at, datasets.ALIGN_SERIES_SQL),
    "line_segments": (datasets.line_segments_at, datasets.LINE_SEGMENTS_SQL),
    "bin_bounds_from_centres": (datasets.bin_bounds_from_centres_at,
                                datasets.BIN_BOUNDS_FROM_CENTRES_SQL),
    "series_extents": (datasets.series_extents_at, datasets.SERIES_EXTENTS_SQL),
    "scatter_with_marginal": (datasets.scatter_with_marginal_at,
                              datasets.SCATTER_WITH_MARGINAL_SQL),
    "shared_extents": (charts.shared_extents_at, charts.SHARED_EXTENTS_SQL),
    "histogram_facets": (charts.histogram_facets_at, charts.HISTOGRAM_FACETS_SQL),
    "book_search_index": (books.book_search_index_at, books.BOOK_SEARCH_INDEX_SQL),
    "global_temperature_index": (regions.global_temperature_index_at, regions.GLOBAL_TEMPERATURE_INDEX_SQL),
    "neighbour_temperature_check": (regions.neighbour_temperature_check_at, regions.NEIGHBOUR_TEMPERATURE_CHECK_SQL),
    "station_day_table": (climate.station_day_table_at, climate.STATION_DAY_TABLE_SQL),
    "station_heat_index_days": (climate.station_heat_index_days_at, climate.STATION_HEAT_INDEX_DAYS_SQL),
    "station_dry_spells": (climate.station_dry_spells_at, climate.STATION_DRY_SPELLS_SQL),
    "seasonally_adjusted_rates": (labor.seasonally_adjusted_rates_at, labor.SEASONALLY_ADJUSTED_RATES_SQL),
    "labor_values_with_series": (labor.labor_values_with_series_at, labor.LABOR_VALUES_WITH_SERIES_SQL),
    "bin_bounds_from_edges": (datasets.bin_bounds_from_edges_at, datasets.BIN_BOUNDS_FROM_EDGES_SQL),
    "bar_and_bin_extents": (datasets.bar_and_bin_extents_at, datasets.BAR_AND_BIN_EXTENTS_SQL),
    "stream_late_split": (streams.stream_late_split_at, streams.STREAM_LATE_SPLIT_SQL),
    "stream_readings_dedup": (streams.stream_readings_dedup_at,
                              streams.STREAM_READINGS_DEDUP_SQL),
    "stream_station_daily_midpoints": (streams.stream_station_daily_midpoints_at,
                                       streams.STREAM_STATION_DAILY_MIDPOINTS_SQL),
    "stream_word_counts": (streams.stream_word_counts_at, streams.STREAM_WORD_COUNTS_SQL),
}

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(data_dir(f))]
_connections = {}


def _con(folder):
    if folder not in _connections:
        _connections[folder] = duck(data_dir(folder))
    return _connections[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    got = job(spark, data_dir(folder)).collect()
    want = _con(folder).execute(sql).fetchall()
    ok, why = rows_match(got, want)
    assert ok, f"{name} on {folder}: {why}"
