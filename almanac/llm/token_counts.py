"""Token counts of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.storage import documents, plain_text
from almanac.llm.tokens import encoder, read_definition


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """``docs`` with n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    ``tokenizer`` is the path of a ``tokenizers`` JSON file. Null counts as the
    empty text, which has no tokens. Columns of those three names are replaced.
    """
    definition = read_definition(docs.sparkSession, tokenizer)

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = encoder(definition.value).count
        for texts in batches:
            yield pd.Series([count(t) for t in texts], dtype="int64")

    return (docs.withColumns({"n_bytes": F.octet_length(plain_text()).cast("long"), "n_tokens": counted(plain_text())})
            .withColumn("over_limit", F.col("n_tokens") > limit))


def token_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return count_tokens(documents(spark, folder)).select("doc_id", "n_bytes", "n_tokens", "over_limit")
