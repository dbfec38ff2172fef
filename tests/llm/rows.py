"""Small document tables built by the tests, and a brute-force reader of the given ones."""

from __future__ import annotations

from tests.conftest import data_dir


def table(spark, texts, first_id=0):
    """Documents numbered from ``first_id``, with extra columns whose names operators also use inside."""
    rows = [(first_id + i, t, f"n{i}", i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, blob string, n long, start string")


def given(spark, name="sf0.001"):
    """doc_id to text of a given documents table, null as empty."""
    rows = spark.read.parquet(f"{data_dir(name)}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}
