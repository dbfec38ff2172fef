"""Word statistics over the lines of books.

Tokens come from ``sources.books.book_tokens`` (JVM-side split and explode).
Counting is a hash aggregate whose partial step runs before the shuffle, so
a word as common as "the" costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.session import new_folder
from almanac.sinks.tables import read_current, write_table
from almanac.sources.books import book_tokens
from almanac.sources.tables import read_table

# DuckDB form of the tokenizer, shared by the reference SQL below.
TOKENS_SQL = """
split_lines AS (
  SELECT book, line_no,
         list_filter(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS w
  FROM book_lines),
tokens AS (
  SELECT book, line_no, CAST(p - 1 AS INTEGER) AS pos, w[p] AS word
  FROM split_lines, LATERAL (SELECT unnest(range(1, len(w) + 1)) AS p))"""


def _tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return book_tokens(read_table(spark, base_dir, "book_lines"))


def book_tokens_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tokens(spark, base_dir)


BOOK_TOKENS_SQL = "WITH " + TOKENS_SQL + " SELECT book, line_no, pos, word FROM tokens"


def word_counts_by_book(tokens: DataFrame) -> DataFrame:
    """Occurrences of every word in every book and its share of the book's tokens."""
    per = tokens.groupBy("book", "word").agg(F.count(F.lit(1)).alias("n"))
    totals = per.groupBy("book").agg(F.sum("n").alias("_total")).withColumnRenamed("book", "_b")
    return (per.join(totals, per["book"] == totals["_b"], "inner")
            .select("book", "word", "n", (F.col("n") / F.col("_total")).alias("share")))


def word_counts_by_book_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_counts_by_book(_tokens(spark, base_dir))


WORD_COUNTS_BY_BOOK_SQL = "WITH " + TOKENS_SQL + """,
per AS (SELECT book, word, count(*) AS n FROM tokens GROUP BY book, word)
SELECT book, word, n, n / sum(n) OVER (PARTITION BY book) AS share FROM per"""


def word_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences of every word over all books, and how many books use it.

    Two aggregation levels: (book, word) first, then word. The first level
    also collapses a hot word inside each book before the second shuffle.
    """
    per = tokens.groupBy("word", "book").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_books"))


def word_counts_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_counts(_tokens(spark, base_dir))


WORD_COUNTS_SQL = "WITH " + TOKENS_SQL + """
SELECT word, count(*) AS n, count(DISTINCT book) AS n_books FROM tokens GROUP BY word"""


def top_words(tokens: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, ties by word (code point); ranks 1..k."""
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("word")).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("word"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


def top_words_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_words(_tokens(spark, base_dir))


TOP_WORDS_SQL = "WITH " + TOKENS_SQL + """,
c AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word LIMIT 10"""


def top_words_per_book(tokens: DataFrame, k: int = 10) -> DataFrame:
    """Each book's ``k`` most frequent words (ties by word); planned as a per-group top-k."""
    per = tokens.groupBy("book", "word").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("book").orderBy(F.col("n").desc(), F.col("word"))
    return (per.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("book", "rank", "word", "n"))


def top_words_per_book_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_words_per_book(_tokens(spark, base_dir))


TOP_WORDS_PER_BOOK_SQL = "WITH " + TOKENS_SQL + """,
per AS (SELECT book, word, count(*) AS n FROM tokens GROUP BY book, word),
r AS (SELECT book, CAST(row_number() OVER (PARTITION BY book ORDER BY n DESC, word) AS INTEGER) AS rank,
             word, n FROM per)
SELECT book, rank, word, n FROM r WHERE rank <= 10"""


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Lines (trimmed of spaces and tabs, non-empty) occurring twice or more within a book."""
    t = F.regexp_replace("text", r"^[ \t]+|[ \t]+$", "")
    return (lines.select("book", "line_no", t.alias("text")).where(F.col("text") != "")
            .groupBy("book", "text")
            .agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line"),
                 F.max("line_no").alias("last_line"))
            .where(F.col("n") >= 2))


def repeated_lines_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeated_lines(read_table(spark, base_dir, "book_lines"))


REPEATED_LINES_SQL = r"""
WITH t AS (SELECT book, line_no, regexp_replace(text, '^[ \t]+|[ \t]+$', '', 'g') AS text
           FROM book_lines)
SELECT book, text, count(*) AS n, min(line_no) AS first_line, max(line_no) AS last_line
FROM t WHERE text <> '' GROUP BY book, text HAVING count(*) >= 2"""


def approx_vocabulary_size(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact token count and HyperLogLog++ distinct-word estimate per book and overall (book NULL).

    Tokens are first reduced to one row per book and word, so the total over
    all books repeats those rows and not every token.
    """
    words = tokens.groupBy("book", "word").agg(F.count(F.lit(1)).alias("n"))
    return words.rollup("book").agg(
        F.sum("n").alias("n_words"),
        F.approx_count_distinct("word", rsd).alias("n_distinct_est"))


def approx_vocabulary_size_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_vocabulary_size(_tokens(spark, base_dir))


def approx_frequent_words(tokens: DataFrame, support: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all tokens, with their counts.

    The counts are exact: each task sends one partial count per word, and the
    total is summed from the same counts.
    """
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n_est"))
    total = counts.agg(F.sum("n_est")).scalar()
    return counts.where(F.col("n_est") >= F.lit(support) * total)


def approx_frequent_words_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_frequent_words(_tokens(spark, base_dir))


# ---------------------------------------------------------------------------
# Search index
# ---------------------------------------------------------------------------

#: Folders of a stored index; a word lies in the one that its hash names.
INDEX_PARTS = 64


def _index_part(word) -> F.Column:
    return F.pmod(F.xxhash64(word), F.lit(INDEX_PARTS)).cast("int")


def book_search_index(tokens: DataFrame) -> DataFrame:
    """For every word and book, the numbers of the lines that hold the word, ascending and each once."""
    lines = tokens.groupBy("word", "book").agg(F.sort_array(F.collect_set("line_no")).alias("lines"))
    return lines.select("word", "book", F.size("lines").cast("bigint").alias("n_lines"), "lines")


def write_search_index(index: DataFrame, path: str) -> int:
    """Store an index so that one word can be looked up alone.

    Folders are named by the word's hash, and inside them rows lie in the order of
    words. A lookup opens one folder and skips the row groups of other words. A
    frequent word's books may spread over several files.
    """
    ranged = index.withColumn("part", _index_part("word")).repartitionByRange("part", "word", "book")
    return write_table(ranged.sortWithinPartitions("part", "word", "book"), path, ["part"])


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """``book, n_lines, lines`` of a word, in any case, from a stored index."""
    wanted = F.lower(F.lit(word))
    part = spark.range(1).select(_index_part(wanted)).first()[0]
    return read_current(spark, path).where((F.col("part") == part) & (F.col("word") == wanted)).select("book", "n_lines", "lines")


def book_search_index_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The index of all books, written to the shared work folder and read from there."""
    path = new_folder(spark, "search-index")
    write_search_index(book_search_index(_tokens(spark, base_dir)), path)
    return read_current(spark, path).select("word", "book", "n_lines", "lines")


BOOK_SEARCH_INDEX_SQL = "WITH " + TOKENS_SQL + """
SELECT word, book, count(DISTINCT line_no) AS n_lines, list_sort(list(DISTINCT line_no)) AS lines FROM tokens GROUP BY word, book"""
