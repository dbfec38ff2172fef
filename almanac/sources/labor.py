"""Labor-statistics tables: areas, series and monthly values.

The published files are tab-separated with padded fields; ``read_tab_file``
parses them into the same columns the stored tables carry, so every job can
start from either form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.parsing import digits_as_int, field, number_or_null, strip_whitespace

# Column layouts of the three published tab-separated files, in file order.
AREA_FILE_COLUMNS = ["area_type_code", "area_code", "area_text", "display_level", "selectable",
                     "sort_sequence"]
SERIES_FILE_COLUMNS = ["series_id", "area_type_code", "area_code", "measure_code", "seasonal",
                       "srd_code", "series_title", "footnote_codes", "begin_year", "begin_period",
                       "end_year", "end_period"]
VALUE_FILE_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes"]

# Header markers: any line containing one is a header (it names a column).
AREA_HEADER = "area_type_code"
SERIES_HEADER = "series_id"
VALUE_HEADER = "year"

_INT_COLUMNS = {"display_level": "int", "sort_sequence": "bigint", "begin_year": "int",
                "end_year": "int", "year": "int"}

RATE_MEASURE = "03"
UNEMPLOYED_MEASURE = "04"
EMPLOYED_MEASURE = "05"
LABOR_FORCE_MEASURE = "06"


def java_trim(c) -> F.Column:
    """Strip every character up to U+0020 from both ends, as record parsers do."""
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def read_tab_file(spark: SparkSession, path: str, columns: Sequence[str],
                  header_marker: str | None, trim_fields: bool = True) -> DataFrame:
    """A tab-separated file as named string columns (ints cast), header lines dropped.

    Fields are picked by position; a missing field is NULL. Lines containing
    ``header_marker`` are dropped wherever they occur. Without a marker the
    first line of each file is the header, and an empty field is NULL.
    """
    if header_marker is None:
        lines = spark.read.csv(path, sep="\t", header=True, quote="", schema=", ".join(f"`{c}` string" for c in columns))
    else:
        lines = spark.read.text(path).where(~F.col("value").contains(header_marker))
    cols = []
    for i, name in enumerate(columns):
        v = F.col(name) if header_marker is None else field(F.col("value"), "\t", i)
        if trim_fields and name not in ("series_id", "value"):
            v = java_trim(v)
        if name in _INT_COLUMNS:
            v = F.trim(v).try_cast(_INT_COLUMNS[name])
        cols.append(v.alias(name))
    return lines.select(*cols)


def parse_labor_values(values: DataFrame) -> DataFrame:
    """Typed labor rows: trimmed id, the period's digits, numeric value (NULL for '-')."""
    return values.select(
        strip_whitespace("series_id").alias("id"),
        F.col("year").cast("int").alias("year"),
        F.col("period"),
        digits_as_int("period").alias("period_num"),
        number_or_null("value").alias("value"),
        F.col("footnote_codes"),
    )


def rate_rows(labor_rows: DataFrame) -> DataFrame:
    """Labor rows of unemployment-rate series (id ends in the rate measure code)."""
    return labor_rows.where(F.col("id").endswith(RATE_MEASURE))


def place_of_title(title) -> F.Column:
    """Second colon field of a series title, leading space kept; NULL without ':'."""
    return F.get(F.split(title, ":"), 1)


def parse_labor_series(series: DataFrame, areas: DataFrame) -> DataFrame:
    """The series dimension with its area's text attached (NULL when no area matches)."""
    s = series.select(
        strip_whitespace("series_id").alias("sid"),
        F.col("area_code").alias("area"),
        "measure_code",
        strip_whitespace("series_title").alias("title"),
    )
    a = areas.select(F.col("area_code").alias("_area"),
                     strip_whitespace("area_text").alias("area_text"))
    return (s.join(a, s["area"] == a["_area"], "left")
            .select("sid", "area", "measure_code", "title", "area_text",
                    place_of_title(F.col("title")).alias("place")))


def postal_places(places: DataFrame) -> DataFrame:
    """Postal places with a known latitude; longitude is not tested and may be NULL."""
    return (places.where(F.col("latitude").isNotNull())
            .select("zip_code", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                    "city", "state", "county"))


def read_zip_file(spark: SparkSession, path: str) -> DataFrame:
    """A postal-code CSV with a header, fields bound by position to a declared schema."""
    schema = ("zip_code STRING, latitude DOUBLE, longitude DOUBLE, city STRING, "
              "state STRING, county STRING")
    return spark.read.csv(path, schema=schema, header=True, mode="PERMISSIVE")
