"""Reading the text tables, and intermediate tables in the shared work folder."""

from __future__ import annotations

import ctypes
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands for a null doc_id inside Python code, whose integer columns can't hold nulls.
NO_ID = -2**63


def shared_dir(spark: SparkSession) -> str:
    """Folder that the driver and all executors see.

    ``spark.checkpoint.dir`` names it; where that is unset, a folder beside the
    warehouse's tables serves.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    return (path or spark.conf.get("spark.sql.warehouse.dir") + "/_work").rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def expect_long_rows(spark: SparkSession) -> None:
    """Hand Python at most 2000 rows at a time, as whole texts are long; a lower setting stays."""
    name, most = "spark.sql.execution.arrow.maxRecordsPerBatch", 2000
    if not 0 < int(spark.conf.get(name)) <= most:
        spark.conf.set(name, most)


_kept: list = [None, None]
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it


def make_room() -> None:
    """Give memory that earlier tasks of this worker process used back to the system.

    Workers outlive a job, and what each job's largest task freed would otherwise add up.
    """
    _kept[:] = None, None
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def kept(key, make):
    """What ``make`` gives, kept by this worker process for its later tasks until something else is asked for."""
    if _kept[0] != key:
        make_room()  # the old object goes before the new one is made
        _kept[:] = key, make()
    return _kept[1]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The result no longer depends on the plan that made it, so a lost executor
    costs one re-read instead of a recomputation, and several later steps can
    read the rows.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and ``text`` of the documents table."""
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def plain_text(name: str = "text"):
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def range_of(value: Column, borders: list[int]) -> Column:
    """Number of the range that ``value`` lies in: how many of the ascending ``borders`` are not above it."""
    if not borders:
        return F.lit(0)
    steps = [1 << b for b in range(len(borders).bit_length() - 1, -1, -1)]
    held = F.lit(borders).cast("array<bigint>")
    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), lambda at, step: F.when(
        (at + step <= len(borders)) & (F.get(held, at + step - 1) <= value), at + step).otherwise(at))
