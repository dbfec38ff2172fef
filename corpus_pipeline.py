"""From raw documents to packed token sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
to the shared folder and read again as the next stage's ``docs``. All but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm import language, near_copies, packing, repeats, secrets
from almanac.llm.storage import new_folder, plain_text, stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Below this share of the pooled probability a text is in none of the languages.
LEAST_SCORE = 0.4


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and those that no language fits; fill in missing languages.

    The languages are learned from the documents that name theirs. If none
    does, every text with letters stays.
    """
    network = language.fit(docs)
    if network is None:
        return docs.filter(plain_text().rlike(r"\p{L}")).select(*COLUMNS)
    found = language.identify(docs, network)
    return (found.filter((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_SCORE))
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest doc_id of each group of documents with similar five-word shingles.

    Different texts under one doc_id, or without one, are documents of their own
    and come after those with an id to themselves. Of rows that repeat both, one stays.
    """
    shared = docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").select("doc_id", F.lit(True).alias("_shared"))
    if not shared.isEmpty():
        own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
        docs = docs.join(shared.filter("doc_id is not null"), "doc_id", "left").withColumn(
            "_key", F.when(F.col("doc_id").isNull() | F.col("_shared"), own).otherwise(F.col("doc_id")))
        docs = stored(docs.dropDuplicates(["_key"]).select("_key", *COLUMNS), "keyed")
    else:
        docs = docs.withColumn("_key", F.col("doc_id"))
    groups = stored(near_copies.near_copies(docs.select(F.col("_key").alias("doc_id"), "text")), "near-copies")
    copies = groups.filter("not kept").select(F.col("doc_id").alias("_key"))
    if copies.count() <= near_copies.BROADCAST_IDS:
        copies = F.broadcast(copies)
    return docs.join(copies, "_key", "left_anti").select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages of 100 bytes and more that an earlier document has; drop texts of which nothing is left."""
    left = repeats.remove_repeats(docs)
    return _measured(left.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials by a mask."""
    return _measured(secrets.redact(secrets.scan(docs, new_folder(spark, "secret-ledger"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids, in sequences of 4096."""
    return packing.pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("repeats", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
