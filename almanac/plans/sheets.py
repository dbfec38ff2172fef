"""Jobs over single-station daily weather sheets.

All start from *sheet days* (``sources.sheets.sheet_days``): one typed row per
data line, keyed by ``(sheet, line_no)``. Statistics per sheet or per sheet
and month are aggregates with a partial step, so every sheet's rows are reduced map-side
before the shuffle; per-sheet extremes use ordered-struct ``min``/``max``
instead of a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.colour import (BLACK_GREEN_BLUE_0_6, BLACK_GREEN_BLUE_0_60,
                                      colour_scale)
from almanac.operators.charts import error_intervals, scatter_table, stacked_histogram_table
from almanac.operators.extremes import extreme_record, rows_at_extreme
from almanac.operators.histogram import histogram
from almanac.operators.ordering import running_sum, sequence_neighbours
from almanac.sources.sheets import sheet_days
from almanac.sources.tables import read_table

# DuckDB form of the sheet-day parser, shared by the reference SQL below.
SHEET_DAYS_SQL = """
split_lines AS (
  SELECT sheet, line_no, string_split(line, ',') AS f FROM weather_sheets
  WHERE NOT contains(line, 'Day')),
candidates AS (
  SELECT sheet, line_no,
         TRY_CAST(trim(f[1]) AS INTEGER) AS day, TRY_CAST(trim(f[2]) AS INTEGER) AS doy,
         TRY_CAST(trim(f[3]) AS INTEGER) AS month, TRY_CAST(trim(f[5]) AS INTEGER) AS year,
         coalesce(TRY_CAST(trim(f[6]) AS DOUBLE), -1.0) AS precip,
         coalesce(TRY_CAST(trim(f[7]) AS DOUBLE), -1.0) AS snow,
         TRY_CAST(trim(f[8]) AS DOUBLE) AS tave, TRY_CAST(trim(f[9]) AS DOUBLE) AS tmax,
         TRY_CAST(trim(f[10]) AS DOUBLE) AS tmin
  FROM split_lines
  WHERE len(f) >= 10 AND f[8] <> '.' AND f[9] <> '.' AND f[10] <> '.'),
days AS (
  SELECT * FROM candidates
  WHERE day IS NOT NULL AND doy IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL
    AND tave IS NOT NULL AND tmax IS NOT NULL AND tmin IS NOT NULL)"""


def _days(spark: SparkSession, base_dir: str) -> DataFrame:
    return sheet_days(read_table(spark, base_dir, "weather_sheets"))


def ingest_weather_sheets_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheet lines typed into daily records, headers and days missing a temperature dropped."""
    return _days(spark, base_dir)


INGEST_WEATHER_SHEETS_SQL = "WITH " + SHEET_DAYS_SQL + """
SELECT sheet, line_no, day, doy, month, year, precip, snow, tave, tmax, tmin FROM days"""


def weather_summary(days: DataFrame) -> DataFrame:
    """Per sheet: day count, extremes, truncated rainy-day percentage, rain and snow means.

    Rainy means precip >= 1.0; snowy means snow >= 0.5 or snow >= 1.0 (both
    inclusive). The percentage's denominator includes days with unknown
    precipitation (-1).
    """
    rain = F.col("precip") >= 1.0
    snow05 = F.col("snow") >= 0.5
    snow10 = F.col("snow") >= 1.0
    agg = days.groupBy("sheet").agg(
        F.count(F.lit(1)).alias("n_days"), F.max("tmax").alias("max_tmax"),
        F.min("tmin").alias("min_tmin"), F.count_if(rain).alias("rain_days"),
        F.avg(F.when(rain, F.col("tmax"))).alias("rain_tmax_mean"),
        F.count_if(snow05).alias("snow05_days"),
        F.avg(F.when(snow05, F.col("tmin"))).alias("snow05_tmin_mean"),
        F.count_if(snow10).alias("snow10_days"),
        F.avg(F.when(snow10, F.col("tmax"))).alias("snow10_tmax_mean"))
    pct = F.expr("(rain_days * 100) div n_days").cast("int")
    return agg.select("sheet", "n_days", "max_tmax", "min_tmin", "rain_days",
                      pct.alias("rain_pct"), "rain_tmax_mean", "snow05_days",
                      "snow05_tmin_mean", "snow10_days", "snow10_tmax_mean")


def weather_summary_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather_summary(_days(spark, base_dir))


WEATHER_SUMMARY_SQL = "WITH " + SHEET_DAYS_SQL + """
SELECT sheet, count(*) AS n_days, max(tmax) AS max_tmax, min(tmin) AS min_tmin,
       count(*) FILTER (WHERE precip >= 1.0) AS rain_days,
       CAST((count(*) FILTER (WHERE precip >= 1.0) * 100) // count(*) AS INTEGER) AS rain_pct,
       avg(tmax) FILTER (WHERE precip >= 1.0) AS rain_tmax_mean,
       count(*) FILTER (WHERE snow >= 0.5) AS snow05_days,
       avg(tmin) FILTER (WHERE snow >= 0.5) AS snow05_tmin_mean,
       count(*) FILTER (WHERE snow >= 1.0) AS snow10_days,
       avg(tmax) FILTER (WHERE snow >= 1.0) AS snow10_tmax_mean
FROM days GROUP BY sheet"""


def monthly_climate(days: DataFrame) -> DataFrame:
    """Per sheet and calendar month (all years pooled): mean high, low and average."""
    return (days.groupBy("sheet", "month")
            .agg(F.avg("tmax").alias("avg_tmax"), F.avg("tmin").alias("avg_tmin"),
                 F.avg("tave").alias("avg_tave"))
            .orderBy("sheet", "month"))


def monthly_climate_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_climate(_days(spark, base_dir))


MONTHLY_CLIMATE_SQL = "WITH " + SHEET_DAYS_SQL + """
SELECT sheet, month, avg(tmax) AS avg_tmax, avg(tmin) AS avg_tmin, avg(tave) AS avg_tave
FROM days GROUP BY sheet, month ORDER BY sheet, month"""


def _yearly_means(days: DataFrame) -> DataFrame:
    return (days.groupBy("sheet", "year").agg(F.avg("tmax").alias("avg_tmax"))
            .select("sheet", "year", "avg_tmax",
                    colour_scale("avg_tmax", BLACK_GREEN_BLUE_0_60).alias("argb")))


def yearly_trend(days: DataFrame) -> DataFrame:
    """Per sheet and year: mean daily high, coloured black-green-blue (0/50/60 °F)."""
    return _yearly_means(days).orderBy("sheet", "year")


def yearly_trend_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return yearly_trend(_days(spark, base_dir))


YEARLY_TREND_SQL = "WITH " + SHEET_DAYS_SQL + """,
y AS (SELECT sheet, year, avg(tmax) AS t FROM days GROUP BY sheet, year)
SELECT sheet, year, t AS avg_tmax, CASE
  WHEN t IS NULL THEN NULL
  WHEN isnan(t) OR t >= 60 THEN 4278190335
  WHEN t < 0 THEN 4278190080
  WHEN t < 50 THEN 4278190080
       + CAST(floor(0.0 + (255.0 - 0.0) * ((t - 0.0) / 50.0)) AS BIGINT) * 256
  ELSE 4278190080
       + CAST(floor(255.0 + (0.0 - 255.0) * ((t - 50.0) / 10.0)) AS BIGINT) * 256
       + CAST(floor(0.0 + (255.0 - 0.0) * ((t - 50.0) / 10.0)) AS BIGINT)
END AS argb
FROM y ORDER BY sheet, year"""


def temperature_distribution(days: DataFrame, lo: float = -40.0, width: float = 1.0,
                             n_bins: int = 150) -> DataFrame:
    """Histogram of daily highs over all sheets; empty bins included."""
    return histogram(days, "tmax", lo, width, n_bins)


def temperature_distribution_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return temperature_distribution(_days(spark, base_dir))


TEMPERATURE_DISTRIBUTION_SQL = "WITH " + SHEET_DAYS_SQL + """,
bins AS (SELECT CAST(b AS INTEGER) AS bin, -40.0 + b * 1.0 AS lo, -40.0 + (b + 1) * 1.0 AS hi
         FROM range(150) t(b))
SELECT bin, lo, hi,
       (SELECT count(*) FROM days
        WHERE tmax >= lo AND (tmax < hi OR (bin = 149 AND tmax <= hi)) AND NOT isnan(tmax)) AS n
FROM bins"""


def precipitation_scatter(days: DataFrame) -> DataFrame:
    """Day of year against daily high on days with known precipitation, wettest last."""
    known = days.where(F.col("precip") >= 0)
    return (scatter_table(known, "doy", "tmax", 3.0, colour_scale("precip", BLACK_GREEN_BLUE_0_6),
                          keep=["sheet", "line_no", "precip"])
            .orderBy("precip", "sheet", "line_no"))


def precipitation_scatter_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return precipitation_scatter(_days(spark, base_dir))


PRECIPITATION_SCATTER_SQL = "WITH " + SHEET_DAYS_SQL + """
SELECT sheet, line_no, precip, CAST(doy AS DOUBLE) AS x, tmax AS y, 3.0::DOUBLE AS size, CASE
  WHEN precip IS NULL THEN NULL
  WHEN isnan(precip) OR precip >= 6 THEN 4278190335
  WHEN precip < 0 THEN 4278190080
  WHEN precip < 1 THEN 4278190080
       + CAST(floor(0.0 + (255.0 - 0.0) * ((precip - 0.0) / 1.0)) AS BIGINT) * 256
  ELSE 4278190080
       + CAST(floor(255.0 + (0.0 - 255.0) * ((precip - 1.0) / 5.0)) AS BIGINT) * 256
       + CAST(floor(0.0 + (255.0 - 0.0) * ((precip - 1.0) / 5.0)) AS BIGINT)
END AS argb
FROM days WHERE precip >= 0 ORDER BY precip, sheet, line_no"""


def extreme_days(days: DataFrame) -> DataFrame:
    """Per sheet: the hottest day (first line on ties) and the coldest (last line on ties)."""
    rec = ["line_no", "year", "month", "day"]
    both = days.groupBy("sheet").agg(
        extreme_record("tmax", "line_no", [*rec, F.col("tmax").alias("temp")]).alias("hottest"),
        extreme_record("tmin", "line_no", [*rec, F.col("tmin").alias("temp")], highest=False, ties="last").alias("coldest"))
    return both.select("sheet", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), *[F.col(kind)[c].alias(c) for c in (*rec, "temp")])
        for kind in ("hottest", "coldest")])))


def extreme_days_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return extreme_days(_days(spark, base_dir))


EXTREME_DAYS_SQL = "WITH " + SHEET_DAYS_SQL + """,
h AS (SELECT sheet, arg_min(line_no, (-tmax, line_no)) AS line_no FROM days GROUP BY sheet),
c AS (SELECT sheet, arg_max(line_no, (-tmin, line_no)) AS line_no FROM days GROUP BY sheet)
SELECT d.sheet, 'hottest' AS kind, d.line_no, d.year, d.month, d.day, d.tmax AS temp
FROM days d JOIN h USING (sheet, line_no)
UNION ALL
SELECT d.sheet, 'coldest' AS kind, d.line_no, d.year, d.month, d.day, d.tmin AS temp
FROM days d JOIN c USING (sheet, line_no)"""


def hottest_days_all_ties(days: DataFrame) -> DataFrame:
    """Every day whose high equals its sheet's highest high.

    The per-sheet maximum is a small aggregate joined back on (sheet, tmax),
    so no sheet is ever gathered into a single window partition.
    """
    return rows_at_extreme(days, ["sheet"], "tmax", highest=True).select(
        "sheet", "line_no", "year", "month", "day", "tmax")


def hottest_days_all_ties_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return hottest_days_all_ties(_days(spark, base_dir))


HOTTEST_DAYS_ALL_TIES_SQL = "WITH " + SHEET_DAYS_SQL + """
SELECT sheet, line_no, year, month, day, tmax FROM days d
WHERE tmax = (SELECT max(tmax) FROM days d2 WHERE d2.sheet = d.sheet)"""


def month_records(days: DataFrame) -> DataFrame:
    """Per sheet and calendar month: all its daily records as one list ordered by line.

    A list holds one sheet's days of one calendar month (at most 31 per year
    of the sheet), so it stays small however many sheets there are.
    """
    rec = F.struct(F.col("line_no"), F.col("year"), F.col("day"), F.col("tmax"), F.col("tmin"))
    return days.groupBy("sheet", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(rec)).alias("records"))


def month_records_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return month_records(_days(spark, base_dir))


MONTH_RECORDS_SQL = "WITH " + SHEET_DAYS_SQL + """
SELECT sheet, month, count(*) AS n,
       list({'line_no': line_no, 'year': year, 'day': day, 'tmax': tmax, 'tmin': tmin}
            ORDER BY line_no) AS records
FROM days GROUP BY sheet, month"""


def error_bars(days: DataFrame) -> DataFrame:
    """Monthly mean daily high per sheet with a one-standard-deviation bar."""
    agg = days.groupBy("sheet", F.col("month").alias("x")).agg(
        F.avg("tmax").alias("y"), F.stddev_samp("tmax").alias("sd"))
    return error_intervals(agg, "x", "y", y_error="sd")


def error_bars_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return error_bars(_days(spark, base_dir))


def stacked_histogram(days: DataFrame, lo: float = -40.0, width: float = 10.0,
                      n_bins: int = 15) -> DataFrame:
    """Daily lows (first) and highs (second) stacked on shared bins; empty bins included.

    The top of each bin's stack is the bin's total count.
    """
    return stacked_histogram_table(days, ["tmin", "tmax"], lo, width, n_bins)


def stacked_histogram_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return stacked_histogram(_days(spark, base_dir))


STACKED_HISTOGRAM_SQL = "WITH " + SHEET_DAYS_SQL + """,
bins AS (SELECT CAST(b AS INTEGER) AS bin, -40.0 + b * 10.0 AS lo, -40.0 + (b + 1) * 10.0 AS hi
         FROM range(15) t(b)),
c AS (SELECT bin, lo, hi,
        (SELECT count(*) FROM days WHERE tmin >= lo AND (tmin < hi OR (bin = 14 AND tmin <= hi))
           AND NOT isnan(tmin)) AS n_min,
        (SELECT count(*) FROM days WHERE tmax >= lo AND (tmax < hi OR (bin = 14 AND tmax <= hi))
           AND NOT isnan(tmax)) AS n_max
      FROM bins)
SELECT bin, lo, hi, 'tmin' AS series, n_min AS n, 0.0::DOUBLE AS y0, CAST(n_min AS DOUBLE) AS y1 FROM c
UNION ALL
SELECT bin, lo, hi, 'tmax', n_max, CAST(n_min AS DOUBLE), CAST(n_min + n_max AS DOUBLE) FROM c"""


def monthly_climate_layers(days: DataFrame) -> DataFrame:
    """The monthly climate as one tagged long table for charting: a row per sheet, month and series.

    ``series`` is ``tmax``, ``tmin`` or ``tave``; three chart layers share one
    table instead of three scans (the means come from a single aggregate).
    """
    wide = monthly_climate(days)
    return wide.select("sheet", "month", F.inline(F.array(
        F.struct(F.lit("tmax").alias("series"), F.col("avg_tmax").alias("value")),
        F.struct(F.lit("tmin").alias("series"), F.col("avg_tmin").alias("value")),
        F.struct(F.lit("tave").alias("series"), F.col("avg_tave").alias("value")))))


def monthly_climate_layers_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_climate_layers(_days(spark, base_dir))


MONTHLY_CLIMATE_LAYERS_SQL = "WITH " + SHEET_DAYS_SQL + """,
m AS (SELECT sheet, month, avg(tmax) AS t1, avg(tmin) AS t2, avg(tave) AS t3
      FROM days GROUP BY sheet, month)
SELECT sheet, month, 'tmax' AS series, t1 AS value FROM m
UNION ALL SELECT sheet, month, 'tmin', t2 FROM m
UNION ALL SELECT sheet, month, 'tave', t3 FROM m"""


def yearly_trend_line(days: DataFrame) -> DataFrame:
    """The yearly mean highs of each sheet joined in year order into coloured line segments.

    A segment runs from one reported year to the next and takes the end
    year's colour (black-green-blue at 0/50/60 °F); ``run_id`` counts colour
    changes along the sheet, so a plotting tool can draw each run as one
    polyline.
    """
    pts = _yearly_means(days)
    seq = sequence_neighbours(pts, ["sheet"], "year", lag_cols=["year", "avg_tmax", "argb"],
                              position="pos")
    seg = seq.where(F.col("pos") >= 1)
    changed = (F.col("pos") >= 2) & ~F.col("argb").eqNullSafe(F.col("prev_argb"))
    seg = running_sum(seg.withColumn("_chg", changed.cast("int")), ["sheet"], "year", "_chg",
                      "run_id")
    return seg.select("sheet", F.col("prev_year").alias("year0"), F.col("year").alias("year1"),
                      F.col("prev_avg_tmax").alias("y0"), F.col("avg_tmax").alias("y1"), "argb",
                      F.col("run_id").cast("int").alias("run_id"))


def yearly_trend_line_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return yearly_trend_line(_days(spark, base_dir))
