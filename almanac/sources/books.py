"""Plain-text books, one line per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.text import NON_WORD_RUN, word_array


def book_tokens(lines: DataFrame, pattern: str = NON_WORD_RUN) -> DataFrame:
    """One row per word token: ``book, line_no, pos, word``.

    Lines are lower-cased, split on runs of non-word characters, and empty
    tokens dropped before numbering, so ``pos`` is 0-based among the line's
    real tokens. Runs entirely in the JVM (split, filter, posexplode).
    """
    return (lines.select("book", "line_no", F.posexplode(word_array("text", pattern))
                         .alias("pos", "word"))
            .select("book", "line_no", F.col("pos").cast("int").alias("pos"), "word"))


def read_book_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw book files as ``(book, line_no, text)`` with exact 1-based line numbers."""
    files = spark.read.text(path, wholetext=True)
    return (files.select(F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("book"),
                         F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n"))
                         .alias("pos", "text"))
            .select("book", (F.col("pos") + 1).cast("int").alias("line_no"), "text"))
