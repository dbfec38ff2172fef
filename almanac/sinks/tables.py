"""Writing result tables so that a re-run or a resumed run gives the same table.

Writers here never delete anything. Each write of a table goes to a fresh
snapshot folder ``<path>/snapshot=<n>``; Spark's file commit protocol writes
``_SUCCESS`` only when the job commits, and readers take the newest committed
snapshot. So:

* a stopped write leaves no partial table behind (its folder has no marker
  and is skipped; an operator may remove it later);
* running a job again on the same input commits a new snapshot with the same
  rows, which is then the table;
* readers of an older snapshot are never disturbed by a new write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.plans.climate import station_day_table
from almanac.sources.labor import parse_labor_series, parse_labor_values
from almanac.sources.readings import quarantined_readings, valid_readings
from almanac.sources.sheets import quarantined_sheet_lines, sheet_days
from almanac.sources.stations import parse_station_lines

SNAPSHOT_PREFIX = "snapshot="


class SnapshotTable:
    """A table stored as numbered, committed snapshots under one folder."""

    def __init__(self, spark: SparkSession, path: str, partition_by: Sequence[str] = (),
                 fmt: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)
        self.fmt = fmt

    # File system access through Hadoop, so any cluster file system works.
    def _fs(self):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), jvm

    def _snapshots(self, committed: bool) -> list[int]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith(SNAPSHOT_PREFIX)):
                continue
            n = name[len(SNAPSHOT_PREFIX):]
            if not n.isdigit():
                continue
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if not committed or fs.exists(marker):
                found.append(int(n))
        return sorted(found)

    def committed_snapshots(self) -> list[int]:
        return self._snapshots(committed=True)

    def snapshot_path(self, n: int) -> str:
        return f"{self.path}/{SNAPSHOT_PREFIX}{n:08d}"

    def current(self) -> DataFrame | None:
        """The newest committed snapshot, or None before the first write."""
        snaps = self.committed_snapshots()
        if not snaps:
            return None
        return self.spark.read.format(self.fmt).load(self.snapshot_path(snaps[-1]))

    def write(self, df: DataFrame) -> int:
        """Commit ``df`` as a new snapshot (never reusing a folder); returns its number."""
        existing = self._snapshots(committed=False)
        n = (existing[-1] + 1) if existing else 1
        writer = df.write.mode("errorifexists").format(self.fmt)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.save(self.snapshot_path(n))
        return n


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                fmt: str = "parquet") -> int:
    """Commit ``df`` as the new current snapshot of the table at ``path``."""
    return SnapshotTable(df.sparkSession, path, partition_by, fmt).write(df)


def read_current(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The current (newest committed) snapshot of a table written with ``write_table``."""
    return SnapshotTable(spark, path, fmt=fmt).current()


def ingest_readings(spark: SparkSession, raw: DataFrame, out_path: str,
                    quarantine_path: str) -> None:
    """Validate raw readings; write valid rows partitioned by year, invalid rows with their reason.

    Both outputs derive from the same deterministic expressions, so together
    they hold every input row exactly once, and running the job again on
    the same input commits tables with the same rows.
    """
    valid = valid_readings(raw).withColumn("year", F.year("day"))
    write_table(valid, out_path, ["year"])
    write_table(quarantined_readings(raw), quarantine_path)


def ingest_weather_sheets(spark: SparkSession, lines: DataFrame, out_path: str,
                          quarantine_path: str) -> None:
    """Write parsed sheet days (partitioned by year) and the quarantined data lines."""
    write_table(sheet_days(lines), out_path, ["year"])
    write_table(quarantined_sheet_lines(lines), quarantine_path)


def ingest_labor_values(spark: SparkSession, values: DataFrame, out_path: str) -> int:
    """Write parsed labor values (trimmed ids, numeric values) partitioned by year."""
    return write_table(parse_labor_values(values), out_path, ["year"])


def ingest_labor_series(spark: SparkSession, series: DataFrame, areas: DataFrame,
                        out_path: str) -> int:
    """Write the series dimension with area text and place."""
    return write_table(parse_labor_series(series, areas), out_path)


def ingest_station_lines(spark: SparkSession, lines: DataFrame, out_path: str) -> int:
    """Write the parsed fixed-width station file."""
    return write_table(parse_station_lines(lines), out_path)


def write_station_days(readings: DataFrame, out_path: str) -> int:
    """Write the station-day table for other tools, partitioned by year; a new write replaces the last."""
    days = station_day_table(valid_readings(readings))
    return write_table(days.withColumn("year", F.year("day")), out_path, ["year"])
