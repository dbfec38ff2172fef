"""Streams stopped and restarted on a growing landing folder end with the batch answer."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from almanac.plans import books, climate
from almanac.sources.readings import RAW_SCHEMA, valid_readings
from almanac.sources.tables import read_table
from almanac.streaming import jobs
from tests.conftest import data_dir

SF = data_dir("sf0.001")


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _two_drops(spark, scratch, table):
    """Split a table in two by a hash of its rows and land the halves one after the other."""
    df = read_table(spark, SF, table)
    h = F.abs(F.xxhash64(*df.columns)) % 2
    landing = os.path.join(scratch, "landing")
    return df, df.where(h == 0), df.where(h == 1), landing


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_midpoints_survive_restart(spark, scratch_dir):
    raw, first, second, landing = _two_drops(spark, scratch_dir, "readings")
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _land(first, landing, "part-a")
    for q in jobs.station_daily_midpoints_stream(
            spark, jobs.file_stream(spark, f"{landing}/*", RAW_SCHEMA), out, ck):
        q.awaitTermination()
    _land(second, landing, "part-b")
    for q in jobs.station_daily_midpoints_stream(
            spark, jobs.file_stream(spark, f"{landing}/*", RAW_SCHEMA), out, ck):
        q.awaitTermination()
    got = jobs.read_station_daily_midpoints(spark, out)
    cur = climate.readings_upsert_latest(raw)
    pairs = climate.daily_pairs(cur).select(
        "station_id", "day", "tmax", "tmin", ((F.col("tmax") + F.col("tmin")) / 20 * 1.8 + 32))
    assert _sorted(got) == _sorted(pairs)
    quarantine = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantine == raw.count() - valid_readings(raw).count()


def test_dedup_and_late_split_survive_restart(spark, scratch_dir):
    raw, first, second, landing = _two_drops(spark, scratch_dir, "readings")
    _land(first.unionByName(first.limit(50)), landing, "part-a")
    src = f"{landing}/*"
    jobs.dedup_stream(spark, jobs.file_stream(spark, src, RAW_SCHEMA), f"{scratch_dir}/d",
                      f"{scratch_dir}/dck").awaitTermination()
    for q in jobs.late_split_stream(spark, jobs.file_stream(spark, src, RAW_SCHEMA),
                                    f"{scratch_dir}/l", f"{scratch_dir}/lck"):
        q.awaitTermination()
    _land(second.unionByName(first.limit(20)), landing, "part-b")
    jobs.dedup_stream(spark, jobs.file_stream(spark, src, RAW_SCHEMA), f"{scratch_dir}/d",
                      f"{scratch_dir}/dck").awaitTermination()
    for q in jobs.late_split_stream(spark, jobs.file_stream(spark, src, RAW_SCHEMA),
                                    f"{scratch_dir}/l", f"{scratch_dir}/lck"):
        q.awaitTermination()
    deduped = spark.read.schema(RAW_SCHEMA).parquet(f"{scratch_dir}/d")
    assert _sorted(deduped) == _sorted(raw.distinct())
    split = jobs.read_late_split(spark, f"{scratch_dir}/l")
    everything = first.unionByName(first.limit(50)).unionByName(second) \
        .unionByName(first.limit(20))
    assert split.count() == valid_readings(everything).count()
    late = jobs.read_late_split(spark, f"{scratch_dir}/l", late=True)
    assert late.where(~F.col("is_late")).count() == 0


def test_word_counts_survive_restart(spark, scratch_dir):
    lines, first, second, landing = _two_drops(spark, scratch_dir, "book_lines")
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    for part in (first, second):
        _land(part, landing, f"part-{id(part)}")
        jobs.word_counts_stream(spark, jobs.file_stream(spark, f"{landing}/*",
                                                        jobs.BOOK_LINES_SCHEMA),
                                out, ck).awaitTermination()
    got = jobs.read_word_counts(spark, out)
    from almanac.sources.books import book_tokens
    want = books.word_counts(book_tokens(lines)).select("word", "n")
    assert _sorted(got) == _sorted(want)


def test_ingest_stream_resumes_without_loss_or_doubles(spark, scratch_dir):
    raw, first, second, landing = _two_drops(spark, scratch_dir, "readings")
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    for i, part in enumerate((first, second)):
        _land(part, landing, f"part-{i}")
        for q in jobs.ingest_readings_stream(spark, jobs.file_stream(spark, f"{landing}/*",
                                                                     RAW_SCHEMA), out, ck):
            q.awaitTermination()
    valid = spark.read.parquet(f"{out}/valid")
    assert _sorted(valid.drop("year")) == _sorted(valid_readings(raw))
    assert valid.count() + spark.read.parquet(f"{out}/quarantine").count() == raw.count()


def test_keyed_log_compaction_keeps_the_table(spark, scratch_dir):
    lines, first, second, landing = _two_drops(spark, scratch_dir, "book_lines")
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _land(first, landing, "part-a")
    jobs.word_counts_stream(spark, jobs.file_stream(spark, f"{landing}/*", jobs.BOOK_LINES_SCHEMA),
                            out, ck).awaitTermination()
    table = jobs.word_count_table(spark, out)
    before = _sorted(table.current())
    assert table.compact() == 1
    assert _sorted(table.current()) == before
    _land(second, landing, "part-b")
    jobs.word_counts_stream(spark, jobs.file_stream(spark, f"{landing}/*", jobs.BOOK_LINES_SCHEMA),
                            out, ck).awaitTermination()
    from almanac.sources.books import book_tokens
    want = books.word_counts(book_tokens(lines)).select("word", "n")
    assert _sorted(jobs.read_word_counts(spark, out)) == _sorted(want)


def test_dedup_with_a_generous_watermark_keeps_every_distinct_row(spark, scratch_dir):
    raw, first, second, landing = _two_drops(spark, scratch_dir, "readings")
    _land(raw.unionByName(first), landing, "part-a")
    jobs.dedup_stream(spark, jobs.file_stream(spark, f"{landing}/*", RAW_SCHEMA),
                      f"{scratch_dir}/d", f"{scratch_dir}/ck", watermark="36500 days").awaitTermination()
    got = spark.read.schema(RAW_SCHEMA).parquet(f"{scratch_dir}/d")
    assert _sorted(got) == _sorted(raw.distinct())
