"""Session helpers: the shared work folder, partition sizing and lineage cutting."""

from __future__ import annotations

from almanac.session import materialize, shuffle_partitions_for, work_dir


def test_work_dir_comes_from_the_session(spark):
    path = work_dir(spark)
    assert path and not path.endswith("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    assert conf is None or conf.rstrip("/") == path


def test_shuffle_partitions_scale_with_input():
    assert shuffle_partitions_for(1 << 20) == 200
    assert shuffle_partitions_for(100 << 40) == (100 << 40) // (256 << 20) + 1


def test_materialize_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(1000).selectExpr("id", "id * 2 AS twice")
    m = materialize(df.where("id % 3 = 0"))
    assert m.count() == 334
    plan = m._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" not in plan
