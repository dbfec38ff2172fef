"""The fixed-width station file.

Layout (0-based, end excluded): id [0,11), latitude [12,20), longitude [21,30),
elevation [31,37), state [38,40), name [41,71). Lines may be cut short; a
number is NULL when its slice is blank, not a number, or not fully inside the
line, and no line fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.parsing import fixed_number, fixed_slice

STATION_COLUMNS = ["sid", "lat", "lon", "elevation", "state", "name"]


def parse_station_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One typed station row per line; a line present twice gives two rows."""
    line = F.col(line_col)
    return lines.select(
        fixed_slice(line, 0, 11).alias("sid"),
        fixed_number(line, 12, 20).alias("lat"),
        fixed_number(line, 21, 30).alias("lon"),
        fixed_number(line, 31, 37).alias("elevation"),
        F.nullif(F.trim(fixed_slice(line, 38, 40)), F.lit("")).alias("state"),
        F.when(F.length(line) > 41, fixed_slice(line, 41, 71)).alias("name"),
    )


def read_station_file(spark: SparkSession, path: str) -> DataFrame:
    """A raw station text file (one station per line) as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def station_ids(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Just the 11-character ids of the station lines (may repeat)."""
    return lines.select(fixed_slice(F.col(line_col), 0, 11).alias("sid"))
