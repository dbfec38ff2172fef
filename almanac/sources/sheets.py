"""Single-station daily weather sheets.

Each line is ``Day,DOY,Month,State_id,Year,PRCP,SNOW,TAVE,TMAX,TMIN`` with
temperatures in °F and amounts in inches. Headers and empty lines recur
inside a sheet. Parsing rules:

* drop every line containing the header marker ``Day`` and every line with
  fewer than ten comma-separated fields;
* drop a line whose TAVE, TMAX or TMIN is exactly ``.`` (missing);
* field 3, the quoted station number, is ignored;
* PRCP and SNOW that are not numbers (``T`` trace, ``M`` missing, empty)
  become -1.0;
* a remaining line whose day, doy, month, year or temperature is not a number
  is quarantined, not output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.parsing import int_or_null, number_or_default, number_or_null

HEADER_MARKER = "Day"
MISSING = "."

SHEET_DAY_COLUMNS = ["sheet", "line_no", "day", "doy", "month", "year", "precip", "snow",
                     "tave", "tmax", "tmin"]


def _candidates(lines: DataFrame, marker: str) -> DataFrame:
    f = F.split(F.col("line"), ",")
    kept = (lines.where(~F.col("line").contains(marker))
            .withColumn("_f", f)
            .where(F.size("_f") >= 10))
    missing = (F.col("_f")[7] == MISSING) | (F.col("_f")[8] == MISSING) | (F.col("_f")[9] == MISSING)
    return kept.where(~missing)


def _amount(c, unknown_amount: float | None):
    return number_or_null(c) if unknown_amount is None else number_or_default(c, unknown_amount)


def _typed(c: DataFrame, unknown_amount: float | None = -1.0) -> DataFrame:
    f = F.col("_f")
    return c.select(
        "sheet", "line_no", "line",
        int_or_null(f[0]).alias("day"), int_or_null(f[1]).alias("doy"),
        int_or_null(f[2]).alias("month"), int_or_null(f[4]).alias("year"),
        _amount(f[5], unknown_amount).alias("precip"), _amount(f[6], unknown_amount).alias("snow"),
        number_or_null(f[7]).alias("tave"), number_or_null(f[8]).alias("tmax"),
        number_or_null(f[9]).alias("tmin"),
    )


def _complete() -> F.Column:
    cols = ["day", "doy", "month", "year", "tave", "tmax", "tmin"]
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def sheet_days(lines: DataFrame, marker: str = HEADER_MARKER,
               unknown_amount: float | None = -1.0) -> DataFrame:
    """Typed daily records, one per data line (key ``sheet, line_no``).

    Precipitation or snow that is not a number becomes ``unknown_amount``
    (-1.0 by default, so that "precip >= 0" selects known amounts; None
    keeps it NULL).
    """
    return (_typed(_candidates(lines, marker), unknown_amount).where(_complete())
            .select(*SHEET_DAY_COLUMNS))


def quarantined_sheet_lines(lines: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """Data lines that passed the header and missing-value filters but hold unreadable numbers."""
    return (_typed(_candidates(lines, marker)).where(~_complete())
            .select("sheet", "line_no", "line", F.lit("unreadable_number").alias("reason")))


def read_sheet_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw sheet files as ``(sheet, line_no, line)``.

    Each file is read whole so that line numbers are exact; a single sheet is
    one station's daily record and stays far below a task's memory.
    """
    files = spark.read.text(path, wholetext=True)
    return (files.select(F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("sheet"),
                         F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n"))
                         .alias("pos", "line"))
            .select("sheet", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))
