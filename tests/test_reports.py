"""The nightly reports equal the same jobs run one by one from the raw tables."""

from __future__ import annotations

from almanac.plans import climate
from almanac.plans.reports import CURRENT_REPORTS, write_station_reports
from almanac.sinks.tables import read_current
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_reports_from_the_materialised_table(spark, scratch_dir):
    base = data_dir("sf0.001")
    committed = write_station_reports(spark, base, scratch_dir)
    assert set(committed) == set(CURRENT_REPORTS) | {
        "current_readings", "daily_temperature_anomalies", "late_readings_report"}
    for name in ("warm_spell_runs", "station_gap_report", "daily_temperature_anomalies",
                 "late_readings_report"):
        direct = getattr(climate, f"{name}_at")(spark, base)
        assert _rows(read_current(spark, f"{scratch_dir}/{name}")) == _rows(direct), name
