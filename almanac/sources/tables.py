"""Reading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw tables a data folder holds, one Parquet file (or folder) each.
RAW_TABLES = ("readings", "dew_points", "station_lines", "weather_sheets", "area_codes", "labor_series",
              "labor_values", "zip_places", "book_lines", "data_elements")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet`` as a DataFrame (schema from the Parquet footer)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
