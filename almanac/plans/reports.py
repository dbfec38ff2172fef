"""Nightly station reports from one materialised table of current readings.

Every report over current readings starts with the same newest-arrival
aggregate over all raw readings, the most expensive step. Run one by one,
each report would repeat it. ``write_station_reports`` computes it once,
commits it as a table, and builds every report from that table, so the raw
readings are scanned and shuffled once per run however many reports there
are; a lost executor re-reads the committed table instead of recomputing it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from almanac.plans import climate
from almanac.sinks.tables import read_current, write_table
from almanac.sources.readings import valid_readings
from almanac.sources.tables import read_table

# Reports computed from the current readings (one value per station, day, element).
CURRENT_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "day_over_day_change": climate.day_over_day_change,
    "rolling_7day_mean_tmax": climate.rolling_7day_mean_tmax,
    "warm_spell_runs": climate.warm_spell_runs,
    "station_monthly_normals": climate.station_monthly_normals,
    "record_high_by_calendar_day": climate.record_high_by_calendar_day,
    "precipitation_records_by_station": climate.precipitation_records_by_station,
    "station_gap_report": climate.station_gap_report,
    "monthly_precipitation_totals": climate.monthly_precipitation_totals,
    "station_yearly_extremes": climate.station_yearly_extremes,
    "snow_day_counts": climate.snow_day_counts,
    "station_snow_season": climate.station_snow_season,
    "station_frost_days": climate.station_frost_days,
    "station_precipitation_percentiles": climate.station_precipitation_percentiles,
    "diurnal_range_by_station": climate.diurnal_range_by_station,
    "station_temperature_trend": climate.station_temperature_trend,
    "approx_tmax_quantiles": climate.approx_tmax_quantiles,
}


def write_station_reports(spark: SparkSession, base_dir: str, out_dir: str,
                          reports: dict[str, Callable[[DataFrame], DataFrame]] | None = None
                          ) -> dict[str, int]:
    """Commit ``<out_dir>/current_readings`` and one table per report; returns snapshot numbers."""
    reports = CURRENT_REPORTS if reports is None else reports
    raw = read_table(spark, base_dir, "readings")
    out = out_dir.rstrip("/")
    committed = {"current_readings": write_table(climate.readings_upsert_latest(raw),
                                                 f"{out}/current_readings")}
    current = read_current(spark, f"{out}/current_readings")
    for name, report in reports.items():
        committed[name] = write_table(report(current), f"{out}/{name}")
    normals = (read_current(spark, f"{out}/station_monthly_normals")
               if "station_monthly_normals" in reports
               else climate.station_monthly_normals(current))
    committed["daily_temperature_anomalies"] = write_table(
        climate.daily_temperature_anomalies(current, normals), f"{out}/daily_temperature_anomalies")
    committed["late_readings_report"] = write_table(
        climate.late_readings_report(valid_readings(raw)), f"{out}/late_readings_report")
    return committed
