"""Secret scans over many versions of many files, through a ledger of blobs.

Equal texts are one blob, named by its SHA-256. The ledger holds one row per
blob and scan: the rules that were applied and the spans they found. A scan
reads only blobs that some rule version has not seen yet, appends its findings
and joins the ledger back to every path that holds the blob.

Everything runs as DataFrame expressions, without Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from almanac.llm.storage import documents, new_folder, plain_text


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    ``version`` is part of the rule's key in the ledger: raise it when the
    pattern changes, and only this rule is applied again to known blobs.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGN = Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              group=2, least=6)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", least=20)
# A maximal run of at least 24 digits is the same match as a run of any length
# that is dropped when shorter, without a match for every "a" in a text.
HEX = Rule("hex", r"[0-9a-f]{24,}", least=24)
# A key goes through its END line or, where that is missing, to the end of the header
# and base64 lines. Line breaks may be escaped. Possessive loops need no stack.
PEM = Rule("pem", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
                  r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
                  r"|(?:(?:\s|\\[nr])++(?:[A-Za-z-]++:[^\r\n]*+|[A-Za-z0-9+/=]{20,}+|[A-Za-z0-9+/=]++(?=\s*+\z|[ \t]*+[\r\n])))*+)",
           version=2)
BASE_RULES = (ASSIGN, ACCESS, HEX)
ALL_RULES = (*BASE_RULES, PEM)

LEDGER_SCHEMA = ("blob string, rules array<string>, "
                 "spans array<struct<start:long, rank:int, kind:string, stop:long>>")
#: Findings up to this size are sent to every executor; larger ones are joined by a shuffle.
BROADCAST_BYTES = 32 << 20


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's rows; empty if nothing has been scanned yet."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        fields = StructType.fromDDL(LEDGER_SCHEMA)
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


def _matches(rules: tuple[Rule, ...]) -> Column:
    """Per applicable rule that matches at all: its matches and the texts between them."""
    text = F.col("text")
    return F.array_compact(F.array(*[
        F.when(~F.array_contains("seen", rule.key) & text.rlike(rule.pattern), F.struct(
            F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
            F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("found"),
            F.split(text, rule.pattern, -1).alias("between")))
        for rank, rule in enumerate(rules)]))


def _long_enough(rules: tuple[Rule, ...]) -> Column:
    test = F.lit(False)
    for rule in rules:
        part = F.regexp_extract("match", rule.pattern, rule.group)
        test = F.when(F.col("kind") == rule.kind, F.char_length(part) >= rule.least).otherwise(test)
    return test


def scan_new_blobs(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = ALL_RULES) -> None:
    """Apply the rules to blobs they have not seen and append the findings to the ledger.

    ``versions`` has a ``text`` column; null counts as the empty text. Positions
    are code points, end exclusive. A match's place follows from the lengths of
    all matches and gaps before it.
    """
    spark = versions.sparkSession
    keys = F.array(*[F.lit(r.key) for r in rules])
    blobs = (versions.select(plain_text().alias("text")).withColumn("blob", F.sha2("text", 256))
             .groupBy("blob").agg(F.first("text").alias("text")))
    known = (read_ledger(spark, ledger).groupBy("blob")
             .agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen")))
    todo = (blobs.join(known, "blob", "left")
            .withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
            .filter(F.size(F.array_except(keys, "seen")) > 0))
    pieces = (todo.select("blob", F.array_except(keys, "seen").alias("rules"), _matches(rules).alias("hits"))
              .select("blob", "rules", F.explode_outer("hits").alias("hit"))
              .select("blob", "rules", "hit.rank", "hit.kind",
                      F.posexplode_outer(F.arrays_zip("hit.found", "hit.between")).alias("n", "piece"))
              .select("blob", "rules", "rank", "kind", "n", F.col("piece.found").alias("match"),
                      F.char_length("piece.between").cast("long").alias("gap")))
    # The text after the last match is a piece without a match.
    placed = pieces.withColumn("stop", F.expr(
        "sum(gap + char_length(match)) over (partition by blob, rank order by n)"))
    start = F.col("stop") - F.char_length("match")
    span = F.when(F.col("match").isNotNull() & _long_enough(rules),
                  F.struct(start.alias("start"), "rank", "kind", "stop"))
    (placed.groupBy("blob").agg(F.first("rules").alias("rules"), F.array_sort(F.collect_list(span)).alias("spans"))
     .write.mode("append").parquet(ledger))


def findings(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = ALL_RULES) -> DataFrame:
    """``versions`` with ``secret_spans``: what the ledger holds for each row's text.

    Each span has start, rank, kind and stop, in order of start, then rule. All
    other columns stay as they are; a text without findings has an empty array.
    """
    spark = versions.sparkSession
    kinds = [r.kind for r in rules]
    found = (read_ledger(spark, ledger).filter(F.size("spans") > 0)
             .select(F.col("blob").alias("_blob"), F.explode("spans").alias("span"))
             .filter(F.col("span.kind").isin(kinds))
             .groupBy("_blob").agg(F.array_sort(F.collect_set("span")).alias("secret_spans")))
    size = found.agg(F.sum(F.size("secret_spans") * 40 + 100)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        found = F.broadcast(found)
    return (versions.drop("secret_spans").withColumn("_blob", F.sha2(plain_text(), 256))
            .join(found, "_blob", "left").drop("_blob")
            .withColumn("secret_spans", F.coalesce("secret_spans", F.array().cast(found.schema["secret_spans"].dataType))))


def scan(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = ALL_RULES) -> DataFrame:
    """Scan what is new and return every version with its ``secret_spans``."""
    scan_new_blobs(versions, ledger, rules)
    return findings(versions, ledger, rules)


def redact(found: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace each span of ``secret_spans`` in ``text`` by ``mask``; overlapping spans get one mask."""
    done = F.aggregate(
        "secret_spans", F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["stop"]).alias("at"),
            F.when(s["start"] < acc["at"], acc["out"]).otherwise(F.concat(
                acc["out"], F.substring(F.col("text"), (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int")),
                F.lit(mask))).alias("out")),
        lambda acc: F.concat(acc["out"], F.substring(F.col("text"), (acc["at"] + 1).cast("int"), F.lit(2**31 - 1))))
    return found.withColumn("text", F.when(F.size("secret_spans") > 0, done).otherwise(F.col("text")))


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])))


def secret_spans_at(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per basic kind, a digest of the basic spans, and all spans."""
    found = scan(documents(spark, folder), new_folder(spark, "secret-ledger"))
    base = F.filter("secret_spans", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    count = lambda rule: F.size(F.filter("secret_spans", lambda s: s["kind"] == rule.kind)).cast("long")
    return found.select(
        "doc_id", count(ASSIGN).alias("n_assign"), count(ACCESS).alias("n_access"), count(HEX).alias("n_hex"),
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("secret_spans")).alias("spans"))
