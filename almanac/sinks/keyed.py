"""A keyed table updated by merging batches, without a table-format library.

A merge appends the batch to a log, so it costs the batch and not the table;
reading reduces the log to one row per key. ``KeyedLog.compact`` folds the log
into a snapshot from time to time, so that reads stay short.

The reduce rule must be commutative and idempotent (for instance "keep the
newest arrival" or "keep the larger running count"). Then merging batches
in any split and any order gives the same table, and re-running a batch
changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.latest import keep_latest
from almanac.plans.labor import labor_values_latest
from almanac.sinks.tables import SnapshotTable
from almanac.sources.readings import latest_readings, valid_readings


def readings_latest_log(spark: SparkSession, path: str) -> KeyedLog:
    """Current readings keyed by (station_id, day, element): newest arrival, then larger value."""
    return KeyedLog(spark, path, ["station_id", "day", "element"], latest_readings)


def merge_readings(table: KeyedLog, raw_batch: DataFrame) -> int:
    """Validate a batch of raw readings and merge its current values into ``table``."""
    return table.merge(latest_readings(valid_readings(raw_batch)))


def labor_latest_log(spark: SparkSession, path: str) -> KeyedLog:
    """Current labor values keyed by (id, year, period): revised rows first, then larger value."""
    keys = ["id", "year", "period"]
    return KeyedLog(spark, path, keys, lambda rows: keep_latest(rows, keys, ["revised", "value"], ["value", "revised"]))


def merge_labor_values(table: KeyedLog, labor_rows: DataFrame) -> int:
    """Merge a release of parsed labor rows into the current-values table."""
    return table.merge(labor_values_latest(labor_rows))


class KeyedLog:
    """A keyed table kept as an append-only log of updates plus compacted snapshots.

    For reduce rules that are commutative and idempotent (maxima, newest
    arrival), a stream does not need to rewrite the table per micro-batch:
    each batch is written to a folder of its own under ``<path>/log`` and the
    table is the reduce over all of them. A replayed batch only adds rows the
    reduce already absorbs, so appends stay exactly-once in effect. Append cost
    is the batch size, not the table size.

    Only batches whose write has committed are read. ``compact`` folds them into
    a snapshot and stores their names, so that a batch which commits later, in
    whatever order, is still read from the log. Nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 reduce: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.reduce = reduce
        self.log_path = f"{self.path}/log"
        self.compacted = SnapshotTable(spark, f"{self.path}/compacted")
        self.covered = SnapshotTable(spark, f"{self.path}/covered")

    def _batches(self, committed: bool = True) -> list[str]:
        """Names of the log's folders, which start with the batch's number."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        root = path(self.log_path)
        fs = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        names = sorted(status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory())
        return [n for n in names if not committed or fs.exists(path(f"{self.log_path}/{n}/_SUCCESS"))]

    def append(self, batch: DataFrame) -> int:
        """Add updated rows to the log (safe to repeat for the same batch); returns the batch's number."""
        names = self._batches(committed=False)
        number = int(names[-1].split("-")[0]) + 1 if names else 0
        batch.write.parquet(f"{self.log_path}/{number:010d}-{uuid.uuid4().hex}")
        return number

    def merge(self, batch: DataFrame) -> int:
        """Append a batch of a scheduled job. Running the same batch again doesn't change the table."""
        return self.append(batch)

    def _reduced(self, batches: list[str]) -> DataFrame | None:
        parts, known = [], set()
        snapshot = self.compacted.current()
        if snapshot is not None and (first := snapshot.first()) is not None:
            names = self.spark.read.parquet(self.covered.snapshot_path(first["covered"]))
            known = {r["name"] for r in names.collect()}
            parts.append(snapshot.drop("covered"))
        if new := [f"{self.log_path}/{name}" for name in batches if name not in known]:
            parts.append(self.spark.read.parquet(*new))
        return self.reduce(reduce(DataFrame.unionByName, parts)) if parts else None

    def current(self) -> DataFrame | None:
        """The table: the reduce over the compacted snapshot and the batches committed since; None before the first."""
        return self._reduced(self._batches())

    def compact(self) -> int | None:
        """Commit the current table as a snapshot of every batch committed so far."""
        batches = self._batches()
        if not batches:
            return None
        covered = self.covered.write(self.spark.createDataFrame([(name,) for name in batches], "name string"))
        return self.compacted.write(self._reduced(batches).withColumn("covered", F.lit(covered)))
