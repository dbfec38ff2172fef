"""The command-line entry: job listing and a run that commits a snapshot."""

from __future__ import annotations

from almanac import cli
from almanac.sinks.tables import read_current
from tests.conftest import data_dir


def test_lists_every_job():
    names = cli.jobs()
    assert "station_mean_temperature" in names and "stream_word_counts" in names
    assert len(names) >= 80


def test_run_commits_a_snapshot(spark, scratch_dir, capsys):
    assert cli.main(["run", "top_words", "--data", data_dir("sf0.001"),
                     "--out", f"{scratch_dir}/top"]) == 0
    assert "committed snapshot 1" in capsys.readouterr().out
    assert read_current(spark, f"{scratch_dir}/top").count() == 10
