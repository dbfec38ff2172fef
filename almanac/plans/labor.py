"""Jobs over labor-statistics series, their monthly values, areas and postal places.

Inputs: ``labor_values`` (large, grows with history), and the dimensions
``labor_series``, ``area_codes`` and ``zip_places``. Values are reduced
(per id and decade, per key, per area month) before any join, and joins
against the dimensions are plain equi-joins that adaptive execution turns
into broadcasts once the dimension's real size is known.

The one join without an equality key, "series title contains county and
state", runs between the two dimensions (series x county centroids) before
the facts are attached by series id, so fact rows never enter a nested loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.colour import BLUE_GREEN_RED_0_8, colour_scale
from almanac.functions.parsing import digits_as_int, strip_whitespace
from almanac.operators.charts import bar_table, scatter_table
from almanac.operators.containment import containment_join
from almanac.operators.histogram import grouped_histogram
from almanac.operators.latest import keep_latest
from almanac.operators.trends import linear_trend
from almanac.sources.labor import (EMPLOYED_MEASURE, LABOR_FORCE_MEASURE, RATE_MEASURE, UNEMPLOYED_MEASURE, VALUE_FILE_COLUMNS,
                                   parse_labor_series, parse_labor_values, postal_places, rate_rows, read_tab_file)
from almanac.sources.tables import read_table

MONTHS = [f"M{m:02d}" for m in range(1, 13)]
ANNUAL = "M13"

# DuckDB fragments shared by the reference SQL below.
LABOR_ROWS_SQL = r"""
labor_rows AS (
  SELECT regexp_replace(series_id, '^\s+|\s+$', '', 'g') AS id, year, period,
         TRY_CAST(regexp_replace(period, '[^0-9]', '', 'g') AS INTEGER) AS period_num,
         TRY_CAST(trim(value) AS DOUBLE) AS value, footnote_codes
  FROM labor_values)"""

SERIES_SQL = r"""
series AS (
  SELECT regexp_replace(series_id, '^\s+|\s+$', '', 'g') AS sid, area_code AS area,
         measure_code, area_type_code, series_title,
         regexp_replace(series_title, '^\s+|\s+$', '', 'g') AS title
  FROM labor_series)"""

CURRENT_VALUES_SQL = LABOR_ROWS_SQL + """,
current_values AS (
  SELECT id, year, period,
         arg_max(value, (coalesce(contains(footnote_codes, 'R'), false), value)) AS value,
         max(coalesce(contains(footnote_codes, 'R'), false)) AS revised
  FROM labor_rows GROUP BY id, year, period)"""

CENTROIDS_SQL = """
centroids AS (
  SELECT county, state, avg(latitude) AS lat, avg(longitude) AS lon, count(*) AS n_places
  FROM zip_places WHERE latitude IS NOT NULL GROUP BY county, state)"""


def _values(spark, base_dir):
    return parse_labor_values(read_table(spark, base_dir, "labor_values"))


def _series(spark, base_dir):
    return parse_labor_series(read_table(spark, base_dir, "labor_series"),
                              read_table(spark, base_dir, "area_codes"))


# ---------------------------------------------------------------------------
# Ingest forms
# ---------------------------------------------------------------------------

def ingest_labor_series_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The series dimension: trimmed id, area, measure, title, the area's text and the place."""
    return _series(spark, base_dir)


INGEST_LABOR_SERIES_SQL = "WITH " + SERIES_SQL + r"""
SELECT s.sid, s.area, s.measure_code, s.title,
       regexp_replace(a.area_text, '^\s+|\s+$', '', 'g') AS area_text,
       CASE WHEN contains(s.title, ':') THEN string_split(s.title, ':')[2] END AS place
FROM series s LEFT JOIN area_codes a ON s.area = a.area_code"""


def ingest_labor_values_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly labor values typed: trimmed id, period number, numeric value (NULL for '-')."""
    return _values(spark, base_dir)


INGEST_LABOR_VALUES_SQL = "WITH " + LABOR_ROWS_SQL + """
SELECT id, year, period, period_num, value, footnote_codes FROM labor_rows"""


def ingest_zip_places_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postal places with a known latitude, as inputs of the county centroids."""
    return postal_places(read_table(spark, base_dir, "zip_places"))


INGEST_ZIP_PLACES_SQL = """
SELECT zip_code, latitude AS lat, longitude AS lon, city, state, county
FROM zip_places WHERE latitude IS NOT NULL"""


# ---------------------------------------------------------------------------
# Rates by decade
# ---------------------------------------------------------------------------

def _known_rates(labor_rows: DataFrame) -> DataFrame:
    return rate_rows(labor_rows).where(F.col("value").isNotNull())


def decade_mean_rates(labor_rows: DataFrame) -> DataFrame:
    """Sum, count and mean of rate values per series id and decade (1990, 2000, ...)."""
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    return (_known_rates(labor_rows).groupBy("id", decade.alias("decade"))
            .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n"))
            .select("id", "decade", "total", "n", (F.col("total") / F.col("n")).alias("mean"))
            .orderBy("id", "decade"))


def decade_mean_rates_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return decade_mean_rates(_values(spark, base_dir))


DECADE_MEAN_RATES_SQL = "WITH " + LABOR_ROWS_SQL + """
SELECT id, CAST(floor(year / 10) * 10 AS INTEGER) AS decade, sum(value) AS total, count(*) AS n,
       sum(value) / count(*) AS mean
FROM labor_rows WHERE ends_with(id, '03') AND value IS NOT NULL
GROUP BY ALL ORDER BY id, decade"""


def peak_unemployment_decade(labor_rows: DataFrame, series: DataFrame,
                             areas: DataFrame) -> DataFrame:
    """Per rate series, the decade with the highest mean rate (earliest on ties), with its place.

    ``series`` is the parsed series dimension (``parse_labor_series``).
    """
    decade = F.floor(F.col("year") / 10).cast("int")
    means = (_known_rates(labor_rows).groupBy("id", decade.alias("d"))
             .agg(F.avg("value").alias("avg_rate")))
    # Twelve digits, so that the order in which values were added up can't part equal means.
    unit = F.pow(F.lit(10.0), F.floor(F.log10(F.abs("avg_rate"))) - 11)
    means = means.withColumn("even", F.when(F.col("avg_rate") == 0, 0.0).otherwise(F.rint(F.col("avg_rate") / unit) * unit))
    best = (means.groupBy("id").agg(F.max(F.struct("even", (-F.col("d")).alias("nd"), "avg_rate"))
                                    .alias("b"))
            .select("id", F.col("b.avg_rate").alias("avg_rate"),
                    (-F.col("b.nd")).alias("d")))
    s = series.select(F.col("sid"), F.col("area"), F.col("place"))
    a = areas.select(F.col("area_code"), strip_whitespace("area_text").alias("area_text"))
    j = (best.join(s, best["id"] == s["sid"], "inner")
         .join(a, F.col("area") == a["area_code"], "inner"))
    return j.select("id", "area", "place", "area_text",
                    F.concat((F.col("d") * 10).cast("string"), F.lit("s")).alias("decade"),
                    "avg_rate")


def peak_unemployment_decade_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return peak_unemployment_decade(_values(spark, base_dir), _series(spark, base_dir),
                                    read_table(spark, base_dir, "area_codes"))


PEAK_UNEMPLOYMENT_DECADE_SQL = "WITH " + LABOR_ROWS_SQL + "," + SERIES_SQL + r""",
means AS (SELECT id, CAST(floor(year / 10) AS INTEGER) AS d, avg(value) AS avg_rate
          FROM labor_rows WHERE ends_with(id, '03') AND value IS NOT NULL GROUP BY ALL),
best AS (SELECT id, arg_max(d, (avg_rate, -d)) AS d, max(avg_rate) AS avg_rate
         FROM means GROUP BY id)
SELECT b.id, s.area, CASE WHEN contains(s.title, ':') THEN string_split(s.title, ':')[2] END AS place,
       regexp_replace(a.area_text, '^\s+|\s+$', '', 'g') AS area_text,
       CAST(b.d * 10 AS VARCHAR) || 's' AS decade, b.avg_rate
FROM best b JOIN series s ON b.id = s.sid JOIN area_codes a ON s.area = a.area_code"""


# ---------------------------------------------------------------------------
# Counties: centroids, title matching and the rate map
# ---------------------------------------------------------------------------

def county_centroids(places: DataFrame) -> DataFrame:
    """Unweighted mean position of each (county, state)'s postal places with a latitude."""
    return (postal_places(places).groupBy("county", "state")
            .agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
                 F.count(F.lit(1)).alias("n_places")))


def county_centroids_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return county_centroids(read_table(spark, base_dir, "zip_places"))


COUNTY_CENTROIDS_SQL = "WITH " + CENTROIDS_SQL + " SELECT * FROM centroids"


def county_series_matches(series_raw: DataFrame, centroids: DataFrame) -> DataFrame:
    """Series whose raw title contains a centroid's county and state (case-sensitive substrings)."""
    s = series_raw.select(strip_whitespace("series_id").alias("sid"), "series_title")
    c = centroids.select("county", "state", "lat", "lon")
    return containment_join(s, "series_title", c, ["county", "state"]).select(
        "sid", "county", "state", "lat", "lon")


def county_series_matches_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return county_series_matches(read_table(spark, base_dir, "labor_series"),
                                 county_centroids(read_table(spark, base_dir, "zip_places")))


COUNTY_SERIES_MATCHES_SQL = "WITH " + SERIES_SQL + "," + CENTROIDS_SQL + """
SELECT s.sid, c.county, c.state, c.lat, c.lon
FROM series s JOIN centroids c
  ON contains(s.series_title, c.county) AND contains(s.series_title, c.state)"""


def county_unemployment_map(labor_rows: DataFrame, series_raw: DataFrame,
                            places: DataFrame) -> DataFrame:
    """Every county rate observation at its county's centroid, coloured 0/4/8 blue-green-red."""
    matches = county_series_matches(series_raw, county_centroids(places))
    rates = rate_rows(labor_rows).select("id", "year", "period", "value")
    j = rates.join(matches, rates["id"] == matches["sid"], "inner")
    return scatter_table(j, "lon", "lat", 7.0, colour_scale("value", BLUE_GREEN_RED_0_8),
                         keep=["id", "year", "period", "county", "state", "value"])


def county_map_places(labor_rows: DataFrame, series_raw: DataFrame, places: DataFrame) -> DataFrame:
    """Where the points of ``county_unemployment_map`` lie: one ``x, y`` per county series with rates."""
    matches = county_series_matches(series_raw, county_centroids(places))
    rated = rate_rows(labor_rows).select(F.col("id").alias("sid")).distinct()
    return matches.join(rated, "sid", "left_semi").select(F.col("lon").alias("x"), F.col("lat").alias("y"))


def county_unemployment_map_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return county_unemployment_map(_values(spark, base_dir),
                                   read_table(spark, base_dir, "labor_series"),
                                   read_table(spark, base_dir, "zip_places"))


def county_map_places_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return county_map_places(_values(spark, base_dir), read_table(spark, base_dir, "labor_series"),
                             read_table(spark, base_dir, "zip_places"))


COUNTY_UNEMPLOYMENT_MAP_SQL = "WITH " + LABOR_ROWS_SQL + "," + SERIES_SQL + "," + CENTROIDS_SQL + """,
m AS (SELECT r.id, r.year, r.period, c.county, c.state, r.value AS t, c.lon, c.lat
      FROM labor_rows r JOIN series s ON r.id = s.sid
      JOIN centroids c ON contains(s.series_title, c.county) AND contains(s.series_title, c.state)
      WHERE ends_with(r.id, '03'))
SELECT id, year, period, county, state, t AS value, lon AS x, lat AS y, 7.0::DOUBLE AS size, CASE
  WHEN t IS NULL THEN NULL
  WHEN isnan(t) OR t >= 8 THEN 4294901760
  WHEN t < 0 THEN 4278190335
  WHEN t < 4 THEN 4278190080
       + CAST(floor(0.0 + (255.0 - 0.0) * ((t - 0.0) / 4.0)) AS BIGINT) * 256
       + CAST(floor(255.0 + (0.0 - 255.0) * ((t - 0.0) / 4.0)) AS BIGINT)
  ELSE 4278190080
       + CAST(floor(0.0 + (255.0 - 0.0) * ((t - 4.0) / 4.0)) AS BIGINT) * 65536
       + CAST(floor(255.0 + (0.0 - 255.0) * ((t - 4.0) / 4.0)) AS BIGINT) * 256
END AS argb FROM m"""


# ---------------------------------------------------------------------------
# Current values and the reports built on them
# ---------------------------------------------------------------------------

def labor_values_latest(labor_rows: DataFrame) -> DataFrame:
    """One current value per (id, year, period): a revised row first, then the larger value.

    The rule is commutative and idempotent, so merging releases in any order
    or batching gives the same table (see ``sinks.keyed.KeyedLog``).
    """
    revised = F.coalesce(F.col("footnote_codes").contains("R"), F.lit(False))
    rows = labor_rows.withColumn("revised", revised)
    return keep_latest(rows, ["id", "year", "period"], ["revised", "value"], ["value", "revised"])


def labor_values_latest_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return labor_values_latest(_values(spark, base_dir))


LABOR_VALUES_LATEST_SQL = "WITH " + CURRENT_VALUES_SQL + """
SELECT id, year, period, value, revised FROM current_values"""


def _current_rates(spark, base_dir):
    return rate_rows(labor_values_latest(_values(spark, base_dir)))


def annual_rates(current_rates: DataFrame) -> DataFrame:
    """Per rate series and year: mean of monthly rates beside the published annual value."""
    monthly = F.when(F.col("period").isin(MONTHS), F.col("value"))
    agg = current_rates.groupBy("id", "year").agg(
        F.count(monthly).alias("n_months"), F.avg(monthly).alias("monthly_mean"),
        F.max(F.when(F.col("period") == ANNUAL, F.col("value"))).alias("published"))
    return agg.withColumn("diff", F.col("published") - F.col("monthly_mean"))


def annual_rates_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return annual_rates(_current_rates(spark, base_dir))


# Means of non-integer rates: equal to the job up to summation order (last bits).
ANNUAL_RATES_SQL = "WITH " + CURRENT_VALUES_SQL + """
SELECT id, year, count(value) FILTER (WHERE period BETWEEN 'M01' AND 'M12' AND length(period) = 3) AS n_months,
       avg(value) FILTER (WHERE period BETWEEN 'M01' AND 'M12' AND length(period) = 3) AS monthly_mean,
       max(value) FILTER (WHERE period = 'M13') AS published,
       max(value) FILTER (WHERE period = 'M13')
         - avg(value) FILTER (WHERE period BETWEEN 'M01' AND 'M12' AND length(period) = 3) AS diff
FROM current_values WHERE ends_with(id, '03') GROUP BY id, year"""


def rate_year_over_year_change(current_rates: DataFrame) -> DataFrame:
    """Per rate series and month, the change from the same month a year earlier."""
    m = current_rates.where(F.col("period").isin(MONTHS) & F.col("value").isNotNull()).select(
        "id", "year", "period", F.col("value").alias("rate"))
    prev = m.select(F.col("id").alias("_id"), (F.col("year") + 1).alias("_y"),
                    F.col("period").alias("_p"), F.col("rate").alias("prev_rate"))
    j = m.join(prev, (m["id"] == prev["_id"]) & (m["year"] == prev["_y"])
               & (m["period"] == prev["_p"]), "inner")
    return j.select("id", "year", "period", "rate", "prev_rate",
                    (F.col("rate") - F.col("prev_rate")).alias("change"))


def rate_year_over_year_change_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return rate_year_over_year_change(_current_rates(spark, base_dir))


RATE_YEAR_OVER_YEAR_CHANGE_SQL = "WITH " + CURRENT_VALUES_SQL + """,
m AS (SELECT id, year, period, value AS rate FROM current_values
      WHERE ends_with(id, '03') AND period IN ('M01','M02','M03','M04','M05','M06','M07','M08',
                                                'M09','M10','M11','M12') AND value IS NOT NULL)
SELECT a.id, a.year, a.period, a.rate, b.rate AS prev_rate, a.rate - b.rate AS change
FROM m a JOIN m b ON a.id = b.id AND a.period = b.period AND a.year = b.year + 1"""


def _series_keys(series_raw: DataFrame) -> DataFrame:
    return series_raw.select(strip_whitespace("series_id").alias("sid"), "area_type_code",
                             "area_code", "measure_code")


def county_rate_histogram(current_rates: DataFrame, series_raw: DataFrame) -> DataFrame:
    """Per year, county annual rates in one-point bins 0..29 (the last also holds 30)."""
    county_ids = _series_keys(series_raw).where(F.col("area_type_code") == "F").select("sid")
    annual = current_rates.where(F.col("period") == ANNUAL)
    counties = annual.join(county_ids, annual["id"] == county_ids["sid"], "left_semi")
    return grouped_histogram(counties, ["year"], "value", 0.0, 1.0, 30)


def county_rate_histogram_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return county_rate_histogram(_current_rates(spark, base_dir),
                                 read_table(spark, base_dir, "labor_series"))


COUNTY_RATE_HISTOGRAM_SQL = "WITH " + CURRENT_VALUES_SQL + "," + SERIES_SQL + """,
c AS (SELECT v.year, v.value FROM current_values v
      WHERE ends_with(v.id, '03') AND v.period = 'M13'
        AND v.id IN (SELECT sid FROM series WHERE area_type_code = 'F')),
grid AS (SELECT y.year, CAST(b AS INTEGER) AS bin, 0.0 + b * 1.0 AS lo, 0.0 + (b + 1) * 1.0 AS hi
         FROM (SELECT DISTINCT year FROM c) y, range(30) t(b))
SELECT g.year, g.bin, g.lo, g.hi,
       (SELECT count(*) FROM c WHERE c.year = g.year AND c.value >= g.lo
          AND (c.value < g.hi OR (g.bin = 29 AND c.value <= g.hi)) AND NOT isnan(c.value)) AS n
FROM grid g"""


def labor_consistency_check(current: DataFrame, series_raw: DataFrame,
                            tolerance: float = 0.1) -> DataFrame:
    """Area months whose published rate differs from 100 x unemployed / labor force by > tolerance."""
    s = _series_keys(series_raw).where(F.col("measure_code").isin("03", "04", "06"))
    j = current.join(s, current["id"] == s["sid"], "inner")

    def measure(code):
        return F.max(F.when(F.col("measure_code") == code, F.col("value")))

    agg = (j.groupBy("area_code", "year", "period")
           .agg(measure("03").alias("rate"), measure("04").alias("unemp"),
                measure("06").alias("lf")))
    ok = F.col("rate").isNotNull() & F.col("unemp").isNotNull() & (F.col("lf") > 0)
    computed = F.lit(100.0) * F.col("unemp") / F.col("lf")
    return (agg.where(ok).select("area_code", "year", "period", "rate", computed.alias("computed"))
            .where(F.abs(F.col("rate") - F.col("computed")) > tolerance))


def labor_consistency_check_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return labor_consistency_check(labor_values_latest(_values(spark, base_dir)),
                                   read_table(spark, base_dir, "labor_series"))


LABOR_CONSISTENCY_CHECK_SQL = "WITH " + CURRENT_VALUES_SQL + "," + SERIES_SQL + """,
a AS (SELECT s.area AS area_code, v.year, v.period,
             max(v.value) FILTER (WHERE s.measure_code = '03') AS rate,
             max(v.value) FILTER (WHERE s.measure_code = '04') AS unemp,
             max(v.value) FILTER (WHERE s.measure_code = '06') AS lf
      FROM current_values v JOIN series s ON v.id = s.sid
      WHERE s.measure_code IN ('03', '04', '06') GROUP BY ALL)
SELECT area_code, year, period, rate, 100.0 * unemp / lf AS computed FROM a
WHERE rate IS NOT NULL AND unemp IS NOT NULL AND lf > 0 AND abs(rate - 100.0 * unemp / lf) > 0.1"""


def state_rate_ranking(current_rates: DataFrame, series_raw: DataFrame,
                       areas: DataFrame) -> DataFrame:
    """Per year, states ranked by published annual rate (1 = highest; ties share a rank)."""
    st = _series_keys(series_raw).where(F.col("area_type_code") == "A")
    a = areas.select(F.col("area_code").alias("_ac"), strip_whitespace("area_text").alias("state"))
    annual = current_rates.where((F.col("period") == ANNUAL) & F.col("value").isNotNull())
    j = (annual.join(st, annual["id"] == st["sid"], "inner")
         .join(a, F.col("area_code") == a["_ac"], "inner"))
    w = Window.partitionBy("year").orderBy(F.col("value").desc())
    return j.select("year", "state", F.col("value").alias("rate"),
                    F.rank().over(w).cast("int").alias("rank"))


def state_rate_ranking_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return state_rate_ranking(_current_rates(spark, base_dir),
                              read_table(spark, base_dir, "labor_series"),
                              read_table(spark, base_dir, "area_codes"))


STATE_RATE_RANKING_SQL = "WITH " + CURRENT_VALUES_SQL + "," + SERIES_SQL + r""",
j AS (SELECT v.year, regexp_replace(a.area_text, '^\s+|\s+$', '', 'g') AS state, v.value AS rate
      FROM current_values v JOIN series s ON v.id = s.sid JOIN area_codes a ON s.area = a.area_code
      WHERE ends_with(v.id, '03') AND v.period = 'M13' AND v.value IS NOT NULL
        AND s.area_type_code = 'A')
SELECT year, state, rate, CAST(rank() OVER (PARTITION BY year ORDER BY rate DESC) AS INTEGER) AS rank
FROM j"""


def first_series(series: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` parsed series in sid order, numbered from 1 (a top-k, not a full sort)."""
    top = series.orderBy("sid").limit(n)
    w = Window.orderBy("sid")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sid", "area",
                      "measure_code", "title")


def first_series_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_series(_series(spark, base_dir))


FIRST_SERIES_SQL = "WITH " + SERIES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY sid) AS INTEGER) AS rank, sid, area, measure_code, title
FROM series ORDER BY sid LIMIT 5"""


def sample_labor_rows(labor_rows: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """About ``fraction`` of the rate rows, each kept independently.

    A hash of the row, the seed and the row's number among exact repeats
    decides, so the same rows are drawn however the input is split into files.
    """
    rows = rate_rows(labor_rows)
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).cast("int").alias("_copies"))
    copies = counted.select(*rows.columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_n"))
    draw = F.pmod(F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in rows.columns],
                             "_n", F.lit(seed)), F.lit(1 << 40))
    return copies.where(draw < F.lit(int(fraction * (1 << 40)))).drop("_n")


def sample_labor_rows_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return sample_labor_rows(_values(spark, base_dir))


def labor_force_bars(labor_rows: DataFrame, series_raw: DataFrame, areas: DataFrame,
                     year: int = 2019, stacked: bool = True, frac: float = 0.8) -> DataFrame:
    """Bar table of unemployed (slot 0, measure 04) and employed (slot 1, 05) people per state.

    Categories are the state areas in ``sort_sequence`` order; category i
    spans [i, i+1) and its bars fill the middle ``frac``, stacked or side by
    side (see ``operators.charts.bar_table``).
    """
    cats = (areas.where(F.col("area_type_code") == "A")
            .select("area_code", strip_whitespace("area_text").alias("category"),
                    "sort_sequence"))
    s = _series_keys(series_raw).where(
        F.col("measure_code").isin(UNEMPLOYED_MEASURE, EMPLOYED_MEASURE))
    vals = (labor_rows.where((F.col("period") == ANNUAL) & (F.col("year") == year))
            .groupBy("id").agg(F.max("value").alias("value"))
            .where(F.col("value").isNotNull()))
    bars = (vals.join(s, vals["id"] == s["sid"], "inner")
            .join(cats, "area_code", "inner")
            .select("category", F.col("measure_code").alias("series"),
                    F.when(F.col("measure_code") == UNEMPLOYED_MEASURE, 0).otherwise(1)
                    .alias("slot"), "value"))
    return bar_table(bars, cats.select("category", "sort_sequence"), "category", "sort_sequence",
                     "series", "slot", "value", stacked=stacked, frac=frac, slots=2)


def labor_force_bars_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return labor_force_bars(_values(spark, base_dir), read_table(spark, base_dir, "labor_series"),
                            read_table(spark, base_dir, "area_codes"))


LABOR_FORCE_BARS_SQL = "WITH " + LABOR_ROWS_SQL + "," + SERIES_SQL + r""",
cats AS (SELECT area_code, regexp_replace(area_text, '^\s+|\s+$', '', 'g') AS category,
                row_number() OVER (ORDER BY sort_sequence, area_code) - 1 AS i
         FROM area_codes WHERE area_type_code = 'A'),
vals AS (SELECT id, max(value) AS value FROM labor_rows WHERE period = 'M13' AND year = 2019
         GROUP BY id HAVING max(value) IS NOT NULL),
p AS (SELECT c.category, c.i,
             max(v.value) FILTER (WHERE s.measure_code = '04') AS v0,
             max(v.value) FILTER (WHERE s.measure_code = '05') AS v1
      FROM vals v JOIN series s ON v.id = s.sid JOIN cats c ON s.area = c.area_code
      WHERE s.measure_code IN ('04', '05') GROUP BY c.category, c.i),
b AS (SELECT *, CAST(i AS DOUBLE) + (1.0::DOUBLE - 0.8::DOUBLE) / 2 AS x0 FROM p)
SELECT category, '04' AS series, x0, x0 + 0.8::DOUBLE AS x1, 0.0::DOUBLE AS y0, v0 AS y1
FROM b WHERE v0 IS NOT NULL
UNION ALL
SELECT category, '05', x0, x0 + 0.8::DOUBLE, coalesce(v0, 0.0), coalesce(v0, 0.0) + v1
FROM b WHERE v1 IS NOT NULL"""


def county_rate_extremes(current_rates: DataFrame, series_raw: DataFrame) -> DataFrame:
    """Per county rate series: its highest and lowest monthly rate and when each first occurred.

    Months are M01..M12 with a value; ties go to the earliest (year, period).
    Both extremes come from one aggregate with ordered structs, no sort of
    any series.
    """
    county_ids = _series_keys(series_raw).where(F.col("area_type_code") == "F").select("sid")
    m = (current_rates.where(F.col("period").isin(MONTHS) & F.col("value").isNotNull())
         .join(county_ids, F.col("id") == county_ids["sid"], "left_semi"))
    hi = F.min(F.struct((-F.col("value")).alias("k"), "year", "period"))
    lo = F.min(F.struct(F.col("value").alias("k"), "year", "period"))
    return (m.groupBy("id").agg(hi.alias("h"), lo.alias("l"), F.count(F.lit(1)).alias("n_months"))
            .select("id", "n_months", (-F.col("h.k")).alias("max_rate"),
                    F.col("h.year").alias("max_year"), F.col("h.period").alias("max_period"),
                    F.col("l.k").alias("min_rate"), F.col("l.year").alias("min_year"),
                    F.col("l.period").alias("min_period")))


def county_rate_extremes_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return county_rate_extremes(_current_rates(spark, base_dir),
                                read_table(spark, base_dir, "labor_series"))


COUNTY_RATE_EXTREMES_SQL = "WITH " + CURRENT_VALUES_SQL + "," + SERIES_SQL + """,
m AS (SELECT id, year, period, value FROM current_values
      WHERE ends_with(id, '03') AND value IS NOT NULL
        AND period IN ('M01','M02','M03','M04','M05','M06','M07','M08','M09','M10','M11','M12')
        AND id IN (SELECT sid FROM series WHERE area_type_code = 'F'))
SELECT id, count(*) AS n_months, max(value) AS max_rate,
       arg_min(year, (-value, year, period)) AS max_year,
       arg_min(period, (-value, year, period)) AS max_period,
       min(value) AS min_rate,
       arg_min(year, (value, year, period)) AS min_year,
       arg_min(period, (value, year, period)) AS min_period
FROM m GROUP BY id"""


def state_rate_trend(current_rates: DataFrame, series_raw: DataFrame, areas: DataFrame,
                     min_years: int = 3) -> DataFrame:
    """Per state, the least-squares trend of its published annual unemployment rate.

    Annual rates are the current M13 values of state rate series; a state
    needs ``min_years`` years with a value. ``slope`` is in rate points per
    year; ``mean_rate`` is the mean of the annual rates.
    """
    st = _series_keys(series_raw).where(F.col("area_type_code") == "A")
    a = areas.select(F.col("area_code").alias("_ac"), strip_whitespace("area_text").alias("state"))
    annual = current_rates.where((F.col("period") == ANNUAL) & F.col("value").isNotNull())
    j = (annual.join(st, annual["id"] == st["sid"], "inner")
         .join(a, F.col("area_code") == a["_ac"], "inner")
         .select("id", "state", "year", "value"))
    t = linear_trend(j, ["id", "state"], "year", "value", min_years)
    return t.select("id", "state", F.col("n").alias("n_years"), "slope",
                    F.col("mean_y").alias("mean_rate"))


def state_rate_trend_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return state_rate_trend(_current_rates(spark, base_dir),
                            read_table(spark, base_dir, "labor_series"),
                            read_table(spark, base_dir, "area_codes"))


def county_labor_force_share(current: DataFrame, series_raw: DataFrame) -> DataFrame:
    """Per county and year: its annual labor force and its share of its state's labor force.

    Annual labor force is the current M13 value of measure 06. A county
    belongs to the state with the same state code (``srd_code``); the state
    total is the state series' own value, not a sum of counties.
    """
    keys = series_raw.select(strip_whitespace("series_id").alias("sid"), "area_type_code",
                             "area_code", "srd_code", "measure_code")
    lf = (current.where((F.col("period") == ANNUAL) & F.col("value").isNotNull())
          .join(keys.where(F.col("measure_code") == LABOR_FORCE_MEASURE),
                F.col("id") == F.col("sid"), "inner"))
    counties = lf.where(F.col("area_type_code") == "F").select(
        "area_code", "srd_code", "year", F.col("value").alias("labor_force"))
    states = lf.where(F.col("area_type_code") == "A").select(
        F.col("srd_code").alias("_srd"), F.col("year").alias("_y"),
        F.col("value").alias("state_labor_force"))
    j = counties.join(states, (counties["srd_code"] == states["_srd"])
                      & (counties["year"] == states["_y"]), "inner")
    return j.select("area_code", F.col("srd_code").alias("state_code"), "year", "labor_force",
                    "state_labor_force",
                    F.when(F.col("state_labor_force") > 0,
                           F.col("labor_force") / F.col("state_labor_force")).alias("share"))


def county_labor_force_share_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return county_labor_force_share(labor_values_latest(_values(spark, base_dir)),
                                    read_table(spark, base_dir, "labor_series"))


COUNTY_LABOR_FORCE_SHARE_SQL = "WITH " + CURRENT_VALUES_SQL + r""",
k AS (SELECT regexp_replace(series_id, '^\s+|\s+$', '', 'g') AS sid, area_type_code, area_code,
             srd_code FROM labor_series WHERE measure_code = '06'),
lf AS (SELECT k.area_type_code, k.area_code, k.srd_code, v.year, v.value
       FROM current_values v JOIN k ON v.id = k.sid
       WHERE v.period = 'M13' AND v.value IS NOT NULL)
SELECT c.area_code, c.srd_code AS state_code, c.year, c.value AS labor_force,
       s.value AS state_labor_force,
       CASE WHEN s.value > 0 THEN c.value / s.value END AS share
FROM lf c JOIN lf s ON c.srd_code = s.srd_code AND c.year = s.year
WHERE c.area_type_code = 'F' AND s.area_type_code = 'A'"""


def county_rate_vs_state(current: DataFrame, series_raw: DataFrame) -> DataFrame:
    """Per county and month: its unemployment rate, its state's rate and the difference.

    Monthly (M01..M12) current rate values; a county's state is the state
    series with the same state code (``srd_code``). Months without both rates
    are left out.
    """
    keys = series_raw.select(strip_whitespace("series_id").alias("sid"), "area_type_code",
                             "area_code", "srd_code", "measure_code")
    rates = (current.where(F.col("period").isin(MONTHS) & F.col("value").isNotNull())
             .join(keys.where(F.col("measure_code") == RATE_MEASURE),
                   F.col("id") == F.col("sid"), "inner"))
    counties = rates.where(F.col("area_type_code") == "F").select(
        "area_code", "srd_code", "year", "period", F.col("value").alias("rate"))
    states = rates.where(F.col("area_type_code") == "A").select(
        F.col("srd_code").alias("_srd"), F.col("year").alias("_y"), F.col("period").alias("_p"),
        F.col("value").alias("state_rate"))
    j = counties.join(states, (counties["srd_code"] == states["_srd"])
                      & (counties["year"] == states["_y"]) & (counties["period"] == states["_p"]),
                      "inner")
    return j.select("area_code", F.col("srd_code").alias("state_code"), "year", "period", "rate",
                    "state_rate", (F.col("rate") - F.col("state_rate")).alias("diff"))


def county_rate_vs_state_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return county_rate_vs_state(labor_values_latest(_values(spark, base_dir)),
                                read_table(spark, base_dir, "labor_series"))


COUNTY_RATE_VS_STATE_SQL = "WITH " + CURRENT_VALUES_SQL + r""",
k AS (SELECT regexp_replace(series_id, '^\s+|\s+$', '', 'g') AS sid, area_type_code, area_code,
             srd_code FROM labor_series WHERE measure_code = '03'),
r AS (SELECT k.area_type_code, k.area_code, k.srd_code, v.year, v.period, v.value
      FROM current_values v JOIN k ON v.id = k.sid
      WHERE v.value IS NOT NULL AND v.period IN ('M01','M02','M03','M04','M05','M06','M07',
                                                 'M08','M09','M10','M11','M12'))
SELECT c.area_code, c.srd_code AS state_code, c.year, c.period, c.value AS rate,
       s.value AS state_rate, c.value - s.value AS diff
FROM r c JOIN r s ON c.srd_code = s.srd_code AND c.year = s.year AND c.period = s.period
WHERE c.area_type_code = 'F' AND s.area_type_code = 'A'"""


def county_rate_seasonality(current_rates: DataFrame, series_raw: DataFrame) -> DataFrame:
    """Per county rate series and calendar month: the month's mean rate over all years,
    the series' overall monthly mean, and their difference (the seasonal component).

    Monthly (M01..M12) current values with a rate; both means are aggregates
    (per series and month, then per series), joined on the series id.
    """
    county_ids = _series_keys(series_raw).where(F.col("area_type_code") == "F").select("sid")
    m = (current_rates.where(F.col("period").isin(MONTHS) & F.col("value").isNotNull())
         .join(county_ids, F.col("id") == county_ids["sid"], "left_semi")
         .select("id", digits_as_int("period").alias("month"), "value"))
    by_month = m.groupBy("id", "month").agg(F.avg("value").alias("mean_rate"))
    overall = m.groupBy(F.col("id").alias("_id")).agg(F.avg("value").alias("overall_mean"))
    j = by_month.join(overall, by_month["id"] == overall["_id"], "inner")
    return j.select("id", "month", "mean_rate", "overall_mean",
                    (F.col("mean_rate") - F.col("overall_mean")).alias("seasonal"))


def county_rate_seasonality_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return county_rate_seasonality(_current_rates(spark, base_dir),
                                   read_table(spark, base_dir, "labor_series"))


# ---------------------------------------------------------------------------
# Seasonal adjustment, and values beside their series
# ---------------------------------------------------------------------------

def seasonally_adjusted_rates(current_rates: DataFrame) -> DataFrame:
    """Monthly rates with their trend and without the pattern that repeats every year.

    The trend is the mean of the thirteen months around a month, the two outer ones
    counting half; it needs all of them. What a calendar month departs from the
    trend on average is its seasonal part, shifted so that a year's parts add up to 0.
    Every step looks at one series only, which has twelve rows a year.
    """
    months = current_rates.where(F.col("period").isin(MONTHS) & F.col("value").isNotNull()).select(
        "id", "year", F.substring("period", 2, 2).cast("int").alias("month"), F.col("value").alias("rate"))
    around = Window.partitionBy("id").orderBy(F.col("year").cast("bigint") * 12 + F.col("month")).rangeBetween(-6, 6)
    ends = F.first("rate").over(around) + F.last("rate").over(around)
    trend = F.when(F.count("rate").over(around) == 13, (F.sum("rate").over(around) - ends / 2) / 12)
    months = months.withColumn("trend", trend)
    same = Window.partitionBy("id", "month")
    months = months.withColumns({"_part": F.avg(F.col("rate") - F.col("trend")).over(same),
                                 "_nth": F.row_number().over(same.orderBy("year"))})
    series, once = Window.partitionBy("id"), F.when(F.col("_nth") == 1, F.col("_part"))
    level = F.when(F.count(once).over(series) == 12, F.avg(once).over(series))
    return (months.withColumn("seasonal", F.col("_part") - level)
            .select("id", "year", "month", "rate", "trend", "seasonal", (F.col("rate") - F.col("seasonal")).alias("adjusted")))


def seasonally_adjusted_rates_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonally_adjusted_rates(_current_rates(spark, base_dir))


SEASONALLY_ADJUSTED_RATES_SQL = "WITH " + CURRENT_VALUES_SQL + """,
m AS (SELECT id, year, CAST(substr(period, 2) AS INTEGER) AS month, year * 12 + CAST(substr(period, 2) AS INTEGER) AS at, value AS rate
      FROM current_values WHERE ends_with(id, '03') AND value IS NOT NULL AND regexp_full_match(period, 'M(0[1-9]|1[0-2])')),
t AS (SELECT a.id, a.year, a.month, a.rate,
             CASE WHEN count(b.rate) = 13 THEN sum(b.rate * CASE WHEN abs(b.at - a.at) = 6 THEN 0.5 ELSE 1 END) / 12 END AS trend
      FROM m a JOIN m b ON a.id = b.id AND b.at BETWEEN a.at - 6 AND a.at + 6 GROUP BY ALL),
p AS (SELECT id, month, avg(rate - trend) AS part FROM t WHERE trend IS NOT NULL GROUP BY id, month),
l AS (SELECT id, avg(part) AS level FROM p GROUP BY id HAVING count(*) = 12)
SELECT t.id, t.year, t.month, t.rate, t.trend, part - level AS seasonal, t.rate - (part - level) AS adjusted
FROM t LEFT JOIN l ON t.id = l.id LEFT JOIN p ON p.id = l.id AND p.month = t.month"""


def labor_values_with_series(labor_rows: DataFrame, series: DataFrame) -> DataFrame:
    """Every rate value beside its series, each kept whole as a nested record: ``data`` and ``series``."""
    values = rate_rows(labor_rows).select(F.struct("id", "year", "period", "value").alias("data"))
    named = series.select(F.struct("sid", "area", "measure_code", "title").alias("series"))
    return values.join(named, F.col("data.id") == F.col("series.sid"))


def labor_values_with_series_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return labor_values_with_series(_values(spark, base_dir), _series(spark, base_dir))


LABOR_VALUES_WITH_SERIES_SQL = "WITH " + LABOR_ROWS_SQL + "," + SERIES_SQL + """
SELECT {'id': id, 'year': year, 'period': period, 'value': value} AS data,
       {'sid': sid, 'area': area, 'measure_code': measure_code, 'title': title} AS series
FROM labor_rows JOIN series ON id = sid WHERE ends_with(id, '03')"""


def rates_from_files(spark: SparkSession, path: str) -> DataFrame:
    """``id, year, period, value`` of the rate series in tab-separated value files.

    Fields are taken by position and the first line of each file is its header,
    whatever it says. Quotes are ordinary characters and an empty field is null.
    """
    rows = read_tab_file(spark, path, VALUE_FILE_COLUMNS[:4], header_marker=None, trim_fields=False)
    return rate_rows(parse_labor_values(rows.withColumn("footnote_codes", F.lit(None).cast("string")))).select("id", "year", "period", "value")
