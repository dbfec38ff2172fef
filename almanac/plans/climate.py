"""Jobs over daily station readings and the station file.

Inputs are the raw ``readings`` rows (text days and values) and the raw
fixed-width ``station_lines``. Most jobs start from one of two derived forms:

* *valid readings* (``sources.readings.valid_readings``): typed rows that
  passed validation, repeats kept;
* *current readings* (``sources.readings.latest_readings``): one value per
  station, day and element, the newest arrival winning.

Design notes for large inputs:

* every per-station statistic is an aggregate with a map-side partial step
  (hash-based; sort-based where the ordering key is a struct), so a station
  holding a large share of all rows never lands in one task before it has
  been reduced;
* TMAX x TMIN pairing is done with moments per (station, day) instead of a
  self-join: m TMAX and n TMIN rows give m*n pairs, and their sums follow
  from the per-day counts and sums without materialising a single pair;
* windows are only used over one station's *current* series, which holds at
  most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.colour import BLUE_GREEN_RED_0_100, colour_scale
from almanac.functions.parsing import day_number, strict_day, strict_integer
from almanac.operators.charts import scatter_table
from almanac.operators.filtering import keep_parsed
from almanac.operators.trends import linear_trend
from almanac.session import materialize
from almanac.sources.readings import latest_readings, valid_readings
from almanac.sources.stations import parse_station_lines, station_ids
from almanac.sources.tables import read_table

MICROS_PER_DAY = 86_400_000_000

# DuckDB fragments shared by the reference SQL below: the typed day and value
# of a raw reading, and the current value per station, day and element.
TYPED_READINGS_SQL = """
typed AS (
  SELECT station_id, element, m_flag, q_flag, s_flag, obs_time, received_at,
         CASE WHEN regexp_full_match(obs_day, '[0-9]{8}')
              THEN CAST(try_strptime(obs_day, '%Y%m%d') AS DATE) END AS day,
         CASE WHEN regexp_full_match(trim(value), '-?[0-9]+')
              THEN CAST(trim(value) AS DOUBLE) END AS v
  FROM readings)"""

LATEST_READINGS_SQL = TYPED_READINGS_SQL + """,
valid AS (SELECT * FROM typed WHERE day IS NOT NULL AND v IS NOT NULL),
latest AS (
  SELECT station_id, day, element, arg_max(v, (received_at, v)) AS value,
         max(received_at) AS received_at
  FROM valid GROUP BY station_id, day, element)"""

STATIONS_SQL = """
stations AS (
  SELECT substr(line, 1, 11) AS sid,
         CASE WHEN length(line) >= 20 THEN TRY_CAST(trim(substr(line, 13, 8)) AS DOUBLE) END AS lat,
         CASE WHEN length(line) >= 30 THEN TRY_CAST(trim(substr(line, 22, 9)) AS DOUBLE) END AS lon,
         CASE WHEN length(line) >= 37 THEN TRY_CAST(trim(substr(line, 32, 6)) AS DOUBLE) END AS elevation,
         CASE WHEN length(line) > 41 THEN substr(line, 42, 30) END AS name
  FROM station_lines)"""


# ---------------------------------------------------------------------------
# Ingest forms
# ---------------------------------------------------------------------------

def ingest_readings_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid readings, typed (see ``sinks.tables.ingest_readings`` for the written form)."""
    return valid_readings(read_table(spark, base_dir, "readings"))


INGEST_READINGS_SQL = "WITH " + TYPED_READINGS_SQL + """
SELECT station_id, day, element, v AS value, m_flag, q_flag, s_flag, obs_time, received_at
FROM typed WHERE day IS NOT NULL AND v IS NOT NULL"""


def ingest_station_lines_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fixed-width station file typed: id, position, elevation, state and padded name."""
    return parse_station_lines(read_table(spark, base_dir, "station_lines"))


INGEST_STATION_LINES_SQL = """
SELECT substr(line, 1, 11) AS sid,
       CASE WHEN length(line) >= 20 THEN TRY_CAST(trim(substr(line, 13, 8)) AS DOUBLE) END AS lat,
       CASE WHEN length(line) >= 30 THEN TRY_CAST(trim(substr(line, 22, 9)) AS DOUBLE) END AS lon,
       CASE WHEN length(line) >= 37 THEN TRY_CAST(trim(substr(line, 32, 6)) AS DOUBLE) END AS elevation,
       nullif(trim(substr(line, 39, 2)), '') AS state,
       CASE WHEN length(line) > 41 THEN substr(line, 42, 30) END AS name
FROM station_lines"""


# ---------------------------------------------------------------------------
# Station mean temperature and its chart forms
# ---------------------------------------------------------------------------

def _day_moments(readings: DataFrame) -> DataFrame:
    """Per (station, valid day): counts, sums and extremes of TMAX and TMIN rows.

    ``m``/``n`` count all TMAX/TMIN rows of the day (a row with an unreadable
    value still forms pairs), ``m1``/``n1`` the rows with a number.
    """
    typed = (readings.where(F.col("element").isin("TMAX", "TMIN"))
             .select("station_id", "element", strict_day("obs_day").alias("day"),
                     strict_integer("value").alias("v")))
    r = keep_parsed(typed, ["station_id", "element"], ["day", "v"], F.col("day").isNotNull())
    is_max = F.col("element") == "TMAX"
    is_min = F.col("element") == "TMIN"
    vmax = F.when(is_max, F.col("v"))
    vmin = F.when(is_min, F.col("v"))
    return r.groupBy("station_id", "day").agg(
        F.count_if(is_max).alias("m"), F.count(vmax).alias("m1"),
        F.sum(vmax).alias("sx"), F.sum(vmax * vmax).alias("sxx"),
        F.min(vmax).alias("minx"), F.max(vmax).alias("maxx"),
        F.count_if(is_min).alias("n"), F.count(vmin).alias("n1"),
        F.sum(vmin).alias("sn"), F.sum(vmin * vmin).alias("snn"),
        F.min(vmin).alias("minn"), F.max(vmin).alias("maxn"),
    ).where((F.col("m") > 0) & (F.col("n") > 0))


def fahrenheit_of_tenths_sum(s) -> F.Column:
    """Midpoint of a (tmax + tmin) sum in tenths of °C, as °F."""
    return s / F.lit(20) * F.lit(1.8) + F.lit(32)


def station_pair_means(readings: DataFrame) -> DataFrame:
    """``station_id, tavg``: mean °F midpoint over all TMAX x TMIN pairs of each station.

    Equivalent to pairing every TMAX row with every TMIN row of the same
    station and valid day and averaging ``(tmax + tmin) / 20 * 1.8 + 32``
    over pairs with both numbers; a station whose pairs all lack a number
    gets NULL.
    """
    d = _day_moments(readings)
    s = F.coalesce(F.col("n1") * F.col("sx"), F.lit(0.0)) + \
        F.coalesce(F.col("m1") * F.col("sn"), F.lit(0.0))
    agg = d.groupBy("station_id").agg(F.sum(s).alias("_s"),
                                      F.sum(F.col("m1") * F.col("n1")).alias("_c"))
    return agg.select("station_id", F.when(F.col("_c") > 0, fahrenheit_of_tenths_sum(
        F.col("_s") / F.col("_c"))).alias("tavg"))


def _station_means_with_lines(readings: DataFrame, station_lines: DataFrame) -> DataFrame:
    means = station_pair_means(readings)
    stations = parse_station_lines(station_lines)
    return stations.join(means, stations["sid"] == means["station_id"], "inner").drop("station_id")


def station_mean_temperature(readings: DataFrame, station_lines: DataFrame) -> DataFrame:
    """Mean daily midpoint temperature (°F) per station line with at least one pair.

    Columns ``sid, lat, lon, name, tavg``. A station line present twice gives
    two rows; readings of stations without a line are left out.
    """
    return _station_means_with_lines(readings, station_lines).select(
        "sid", "lat", "lon", "name", "tavg")


def station_mean_temperature_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_mean_temperature(read_table(spark, base_dir, "readings"),
                                    read_table(spark, base_dir, "station_lines"))


STATION_MEAN_TEMPERATURE_SQL = "WITH " + TYPED_READINGS_SQL + "," + STATIONS_SQL + """,
r AS (SELECT station_id, element, day, v FROM typed
      WHERE day IS NOT NULL AND element IN ('TMAX', 'TMIN')),
pairs AS (SELECT a.station_id AS sid, a.v AS tmax, b.v AS tmin
          FROM r a JOIN r b ON a.station_id = b.station_id AND a.day = b.day
          WHERE a.element = 'TMAX' AND b.element = 'TMIN'),
means AS (SELECT sid, avg(tmax + tmin) / 20 * 1.8 + 32 AS tavg FROM pairs GROUP BY sid)
SELECT s.sid, s.lat, s.lon, s.name, m.tavg FROM stations s JOIN means m ON s.sid = m.sid
"""

# The same job as Spark SQL over two registered views: ``parsed_readings``
# (station_id, day, element, v with NULL for unreadable text) and
# ``parsed_stations`` (the typed station lines).
STATION_MEANS_SPARK_SQL = """
WITH day_moments AS (
  SELECT station_id, day,
         count_if(element = 'TMAX') AS m, count(CASE WHEN element = 'TMAX' THEN v END) AS m1,
         sum(CASE WHEN element = 'TMAX' THEN v END) AS sx,
         count_if(element = 'TMIN') AS n, count(CASE WHEN element = 'TMIN' THEN v END) AS n1,
         sum(CASE WHEN element = 'TMIN' THEN v END) AS sn
  FROM parsed_readings
  WHERE day IS NOT NULL AND element IN ('TMAX', 'TMIN')
  GROUP BY station_id, day
  HAVING m > 0 AND n > 0),
means AS (
  SELECT station_id,
         sum(coalesce(n1 * sx, 0D) + coalesce(m1 * sn, 0D)) AS s, sum(m1 * n1) AS c
  FROM day_moments GROUP BY station_id)
SELECT st.sid, CASE WHEN c > 0 THEN s / c / 20 * 1.8 + 32 END AS tavg, st.lat, st.lon, st.name
FROM parsed_stations st JOIN means ON st.sid = means.station_id
"""


def station_mean_temperature_sql(spark: SparkSession, readings: DataFrame,
                                 station_lines: DataFrame) -> DataFrame:
    """The station mean job as SQL text over named views; columns ``sid, tavg, lat, lon, name``."""
    (readings.select("station_id", "element", strict_day("obs_day").alias("day"),
                     strict_integer("value").alias("v"))
     .createOrReplaceTempView("parsed_readings"))
    parse_station_lines(station_lines).createOrReplaceTempView("parsed_stations")
    return spark.sql(STATION_MEANS_SPARK_SQL)


def station_mean_temperature_sql_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_mean_temperature_sql(spark, read_table(spark, base_dir, "readings"),
                                        read_table(spark, base_dir, "station_lines"))


STATION_MEAN_TEMPERATURE_SQL_SQL = (
    "SELECT sid, tavg, lat, lon, name FROM (" + STATION_MEAN_TEMPERATURE_SQL + ")")


def station_temperature_map(station_means: DataFrame) -> DataFrame:
    """Chart points: x = lon, y = lat, size 4, blue-green-red colour of tavg (0/50/100 °F)."""
    return scatter_table(station_means, "lon", "lat", 4.0,
                         colour_scale("tavg", BLUE_GREEN_RED_0_100), keep=["sid"])


def station_temperature_map_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_temperature_map(station_mean_temperature_at(spark, base_dir))


BLUE_GREEN_RED_0_100_SQL = """CASE
  WHEN t IS NULL THEN NULL
  WHEN isnan(t) OR t >= 100 THEN 4294901760
  WHEN t < 0 THEN 4278190335
  WHEN t < 50 THEN 4278190080
       + CAST(floor(0.0 + (0.0 - 0.0) * ((t - 0.0) / 50.0)) AS BIGINT) * 65536
       + CAST(floor(0.0 + (255.0 - 0.0) * ((t - 0.0) / 50.0)) AS BIGINT) * 256
       + CAST(floor(255.0 + (0.0 - 255.0) * ((t - 0.0) / 50.0)) AS BIGINT)
  ELSE 4278190080
       + CAST(floor(0.0 + (255.0 - 0.0) * ((t - 50.0) / 50.0)) AS BIGINT) * 65536
       + CAST(floor(255.0 + (0.0 - 255.0) * ((t - 50.0) / 50.0)) AS BIGINT) * 256
       + CAST(floor(0.0 + (0.0 - 0.0) * ((t - 50.0) / 50.0)) AS BIGINT)
END"""

STATION_TEMPERATURE_MAP_SQL = (
    "SELECT sid, x, y, size, " + BLUE_GREEN_RED_0_100_SQL + " AS argb FROM ("
    "SELECT sid, lon AS x, lat AS y, 4.0::DOUBLE AS size, tavg AS t FROM ("
    + STATION_MEAN_TEMPERATURE_SQL + "))")


# ---------------------------------------------------------------------------
# Quality, coverage and de-duplication of readings
# ---------------------------------------------------------------------------

def readings_upsert_latest(readings: DataFrame) -> DataFrame:
    """One current value per (station_id, day, element); newest arrival, then larger value."""
    return latest_readings(valid_readings(readings))


def readings_upsert_latest_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings_upsert_latest(read_table(spark, base_dir, "readings"))


READINGS_UPSERT_LATEST_SQL = "WITH " + LATEST_READINGS_SQL + """
SELECT station_id, day, element, value, received_at FROM latest"""


def readings_quality_report(readings: DataFrame) -> DataFrame:
    """Rows and distinct stations per element and outcome (bad_day, bad_value, flagged, ok)."""
    day = strict_day("obs_day")
    num = strict_integer("value")
    outcome = (F.when(day.isNull(), "bad_day").when(num.isNull(), "bad_value")
               .when(F.col("q_flag").isNotNull(), "flagged").otherwise("ok"))
    return (readings.select("element", "station_id", outcome.alias("outcome"))
            .groupBy("element", "outcome")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("station_id").alias("n_stations")))


def readings_quality_report_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings_quality_report(read_table(spark, base_dir, "readings"))


READINGS_QUALITY_REPORT_SQL = "WITH " + TYPED_READINGS_SQL + """
SELECT element,
       CASE WHEN day IS NULL THEN 'bad_day' WHEN v IS NULL THEN 'bad_value'
            WHEN q_flag IS NOT NULL THEN 'flagged' ELSE 'ok' END AS outcome,
       count(*) AS n_rows, count(DISTINCT station_id) AS n_stations
FROM typed GROUP BY ALL"""


def station_coverage(valid: DataFrame) -> DataFrame:
    """Per station and element: rows, distinct days, repeats, period and missing days."""
    agg = valid.groupBy("station_id", "element").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("day").alias("n_days"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    span = (F.datediff("last_day", "first_day") + 1).cast("int")
    return agg.select("station_id", "element", "n_rows", "n_days",
                      (F.col("n_rows") - F.col("n_days")).alias("n_repeat"),
                      "first_day", "last_day", span.alias("span_days"),
                      (span - F.col("n_days")).cast("bigint").alias("missing_days"))


def station_coverage_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_coverage(valid_readings(read_table(spark, base_dir, "readings")))


STATION_COVERAGE_SQL = "WITH " + TYPED_READINGS_SQL + """
SELECT station_id, element, count(*) AS n_rows, count(DISTINCT day) AS n_days,
       count(*) - count(DISTINCT day) AS n_repeat, min(day) AS first_day, max(day) AS last_day,
       CAST(max(day) - min(day) + 1 AS INTEGER) AS span_days,
       CAST(max(day) - min(day) + 1 - count(DISTINCT day) AS BIGINT) AS missing_days
FROM typed WHERE day IS NOT NULL AND v IS NOT NULL GROUP BY station_id, element"""


def late_readings_report(valid: DataFrame, late_hours: int = 72) -> DataFrame:
    """Per station: rows, rows arriving more than ``late_hours`` after their day began, longest delay."""
    delay = F.unix_micros("received_at") - day_number("day").cast("bigint") * F.lit(MICROS_PER_DAY)
    return (valid.select("station_id", delay.alias("delay"))
            .groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("delay") > F.lit(late_hours * 3_600_000_000)).alias("n_late"),
                 F.max("delay").alias("_max"))
            .select("station_id", "n_rows", "n_late",
                    F.floor(F.col("_max") / F.lit(MICROS_PER_DAY)).cast("bigint")
                    .alias("max_delay_days")))


def late_readings_report_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_readings_report(valid_readings(read_table(spark, base_dir, "readings")))


LATE_READINGS_REPORT_SQL = "WITH " + TYPED_READINGS_SQL + """,
d AS (SELECT station_id, epoch_us(received_at) - CAST(date_diff('day', DATE '1970-01-01', day) AS BIGINT) * 86400000000 AS delay
      FROM typed WHERE day IS NOT NULL AND v IS NOT NULL)
SELECT station_id, count(*) AS n_rows, count(*) FILTER (WHERE delay > 259200000000) AS n_late,
       CAST(floor(max(delay) / 86400000000) AS BIGINT) AS max_delay_days
FROM d GROUP BY station_id"""


def orphan_station_readings(readings: DataFrame, station_lines: DataFrame) -> DataFrame:
    """Readings of station ids absent from the station file, per id.

    Readings are reduced to one row per station first, so the anti-join only
    sees as many rows as there are stations.
    """
    per_station = (readings.select("station_id", strict_day("obs_day").alias("day"))
                   .groupBy("station_id")
                   .agg(F.count(F.lit(1)).alias("n_rows"), F.min("day").alias("first_day"),
                        F.max("day").alias("last_day")))
    known = station_ids(station_lines).distinct()
    return per_station.join(known, per_station["station_id"] == known["sid"], "left_anti")


def orphan_station_readings_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return orphan_station_readings(read_table(spark, base_dir, "readings"),
                                   read_table(spark, base_dir, "station_lines"))


ORPHAN_STATION_READINGS_SQL = "WITH " + TYPED_READINGS_SQL + """
SELECT station_id, count(*) AS n_rows, min(day) AS first_day, max(day) AS last_day
FROM typed
WHERE station_id NOT IN (SELECT substr(line, 1, 11) FROM station_lines)
GROUP BY station_id"""


# ---------------------------------------------------------------------------
# Series over current readings
# ---------------------------------------------------------------------------

def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings_upsert_latest(read_table(spark, base_dir, "readings"))


def day_over_day_change(current: DataFrame) -> DataFrame:
    """Per station and element, each current value against the previous reported day.

    The window spans one station-element series, which holds at most one row
    per calendar day.
    """
    w = Window.partitionBy("station_id", "element").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_value = F.lag("value").over(w)
    return current.select(
        "station_id", "element", "day", "value", prev_day.alias("prev_day"),
        prev_value.alias("prev_value")).select(
        "*", (F.col("value") - F.col("prev_value")).alias("delta"),
        F.datediff("day", "prev_day").cast("int").alias("gap_days"))


def day_over_day_change_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return day_over_day_change(_current(spark, base_dir))


DAY_OVER_DAY_CHANGE_SQL = "WITH " + LATEST_READINGS_SQL + """,
w AS (SELECT station_id, element, day, value,
             lag(day) OVER (PARTITION BY station_id, element ORDER BY day) AS prev_day,
             lag(value) OVER (PARTITION BY station_id, element ORDER BY day) AS prev_value
      FROM latest)
SELECT station_id, element, day, value, prev_day, prev_value, value - prev_value AS delta,
       CAST(day - prev_day AS INTEGER) AS gap_days FROM w"""


def rolling_7day_mean_tmax(current: DataFrame, days: int = 7) -> DataFrame:
    """Per station and TMAX day d: count and mean of that station's TMAX values in [d-6, d]."""
    t = current.where(F.col("element") == "TMAX").withColumn("_d", day_number("day"))
    w = Window.partitionBy("station_id").orderBy("_d").rangeBetween(-(days - 1), 0)
    return t.select("station_id", "day", F.count("value").over(w).alias("n_days"),
                    F.avg("value").over(w).alias("mean7"))


def rolling_7day_mean_tmax_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling_7day_mean_tmax(_current(spark, base_dir))


ROLLING_7DAY_MEAN_TMAX_SQL = "WITH " + LATEST_READINGS_SQL + """
SELECT station_id, day, count(value) OVER w AS n_days, avg(value) OVER w AS mean7
FROM latest WHERE element = 'TMAX'
WINDOW w AS (PARTITION BY station_id ORDER BY day
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""


def warm_spell_runs(current: DataFrame, threshold: float = 300.0, min_days: int = 3) -> DataFrame:
    """Runs of ``min_days``+ consecutive days with TMAX >= ``threshold`` (tenths of °C) per station.

    Gaps-and-islands: consecutive days share ``day_number - row_number``.
    """
    hot = current.where((F.col("element") == "TMAX") & (F.col("value") >= threshold))
    w = Window.partitionBy("station_id").orderBy("day")
    island = day_number("day") - F.row_number().over(w)
    return (hot.withColumn("_g", island)
            .groupBy("station_id", "_g")
            .agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"),
                 F.count(F.lit(1)).cast("int").alias("n_days"), F.max("value").alias("max_value"))
            .where(F.col("n_days") >= min_days)
            .drop("_g"))


def warm_spell_runs_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return warm_spell_runs(_current(spark, base_dir))


WARM_SPELL_RUNS_SQL = "WITH " + LATEST_READINGS_SQL + """,
hot AS (SELECT station_id, day, value,
               date_diff('day', DATE '1970-01-01', day)
               - row_number() OVER (PARTITION BY station_id ORDER BY day) AS g
        FROM latest WHERE element = 'TMAX' AND value >= 300)
SELECT station_id, min(day) AS start_day, max(day) AS end_day, CAST(count(*) AS INTEGER) AS n_days,
       max(value) AS max_value
FROM hot GROUP BY station_id, g HAVING count(*) >= 3"""


def describe_daily_means(readings: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of tmax, tmin and the °F midpoint over all pairs.

    Computed from per-day moments: a TMAX value appears in as many pairs as
    its day has TMIN rows, and the sum and sum of squares of ``tmax + tmin``
    over a day's pairs follow from the two sides' counts and sums.
    """
    d = _day_moments(readings)

    def z(c):
        return F.coalesce(c, F.lit(0.0))

    agg = d.agg(
        F.sum(F.col("m1") * F.col("n")).alias("c_x"), F.sum(F.col("n") * z(F.col("sx"))).alias("s_x"),
        F.sum(F.col("n") * z(F.col("sxx"))).alias("q_x"),
        F.min("minx").alias("lo_x"), F.max("maxx").alias("hi_x"),
        F.sum(F.col("n1") * F.col("m")).alias("c_n"), F.sum(F.col("m") * z(F.col("sn"))).alias("s_n"),
        F.sum(F.col("m") * z(F.col("snn"))).alias("q_n"),
        F.min("minn").alias("lo_n"), F.max("maxn").alias("hi_n"),
        F.sum(F.col("m1") * F.col("n1")).alias("c_s"),
        F.sum(F.col("n1") * z(F.col("sx")) + F.col("m1") * z(F.col("sn"))).alias("s_s"),
        F.sum(F.col("n1") * z(F.col("sxx")) + F.lit(2.0) * z(F.col("sx")) * z(F.col("sn"))
              + F.col("m1") * z(F.col("snn"))).alias("q_s"),
        F.min(F.col("minx") + F.col("minn")).alias("lo_s"),
        F.max(F.col("maxx") + F.col("maxn")).alias("hi_s"),
    )

    def stats(name, c, s, q, lo, hi, scale=None):
        c, s, q, lo, hi = (F.col(x) for x in (c, s, q, lo, hi))
        n = F.coalesce(c, F.lit(0)).cast("bigint")
        mean = F.when(n > 0, s / n)
        var = F.when(n > 1, F.greatest(F.lit(0.0), (q - s * s / n) / (n - 1)))
        sd = F.sqrt(var)
        if scale:
            mean, sd, lo, hi = scale(mean), sd * F.lit(1.8 / 20), scale(lo), scale(hi)
        return F.struct(F.lit(name).alias("column"), n.alias("n"), mean.alias("mean"),
                        sd.alias("stddev"), F.when(n > 0, lo).alias("min"),
                        F.when(n > 0, hi).alias("max"))

    rows = F.array(stats("tmax", "c_x", "s_x", "q_x", "lo_x", "hi_x"),
                   stats("tmin", "c_n", "s_n", "q_n", "lo_n", "hi_n"),
                   stats("tavg", "c_s", "s_s", "q_s", "lo_s", "hi_s", fahrenheit_of_tenths_sum))
    return agg.select(F.inline(rows))


def describe_daily_means_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe_daily_means(read_table(spark, base_dir, "readings"))


def station_monthly_normals(current: DataFrame) -> DataFrame:
    """Per station and calendar month: day counts and mean daily high and low in °C."""
    t = current.where(F.col("element").isin("TMAX", "TMIN"))
    is_max = F.col("element") == "TMAX"
    is_min = F.col("element") == "TMIN"
    return (t.groupBy("station_id", F.month("day").alias("month"))
            .agg(F.count_if(is_max).alias("n_tmax"),
                 (F.avg(F.when(is_max, F.col("value"))) / 10).alias("mean_tmax"),
                 F.count_if(is_min).alias("n_tmin"),
                 (F.avg(F.when(is_min, F.col("value"))) / 10).alias("mean_tmin")))


def station_monthly_normals_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_monthly_normals(_current(spark, base_dir))


STATION_MONTHLY_NORMALS_SQL = "WITH " + LATEST_READINGS_SQL + """
SELECT station_id, CAST(month(day) AS INTEGER) AS month,
       count(*) FILTER (WHERE element = 'TMAX') AS n_tmax,
       avg(CASE WHEN element = 'TMAX' THEN value END) / 10 AS mean_tmax,
       count(*) FILTER (WHERE element = 'TMIN') AS n_tmin,
       avg(CASE WHEN element = 'TMIN' THEN value END) / 10 AS mean_tmin
FROM latest WHERE element IN ('TMAX', 'TMIN') GROUP BY station_id, month(day)"""


def daily_temperature_anomalies(current: DataFrame, normals: DataFrame) -> DataFrame:
    """Each current TMAX (°C) against its station's normal for that calendar month."""
    t = current.where(F.col("element") == "TMAX").select(
        "station_id", "day", (F.col("value") / 10).alias("tmax"),
        F.month("day").alias("month"))
    n = normals.select(F.col("station_id").alias("_sid"), F.col("month").alias("_m"),
                       F.col("mean_tmax").alias("normal"))
    j = t.join(n, (t["station_id"] == n["_sid"]) & (t["month"] == n["_m"]), "left")
    return j.select("station_id", "day", "tmax", "normal",
                    (F.col("tmax") - F.col("normal")).alias("anomaly"))


def daily_temperature_anomalies_at(spark: SparkSession, base_dir: str) -> DataFrame:
    # The normals come from the same rows: they are stored, so the upsert runs once.
    highs = materialize(_current(spark, base_dir).where(F.col("element") == "TMAX"))
    normals = highs.groupBy("station_id", F.month("day").alias("month")).agg((F.avg("value") / 10).alias("mean_tmax"))
    return daily_temperature_anomalies(highs, normals)


DAILY_TEMPERATURE_ANOMALIES_SQL = "WITH " + LATEST_READINGS_SQL + """,
normals AS (SELECT station_id, month(day) AS month,
                   avg(CASE WHEN element = 'TMAX' THEN value END) / 10 AS mean_tmax
            FROM latest WHERE element IN ('TMAX', 'TMIN') GROUP BY station_id, month(day))
SELECT l.station_id, l.day, l.value / 10 AS tmax, n.mean_tmax AS normal,
       l.value / 10 - n.mean_tmax AS anomaly
FROM latest l LEFT JOIN normals n ON l.station_id = n.station_id AND month(l.day) = n.month
WHERE l.element = 'TMAX'"""


def calendar_day_records(current: DataFrame, element: str) -> DataFrame:
    """Per station and calendar day (29 February its own): the highest value of ``element``
    divided by 10, the earliest year it was reached, and the number of years with a value."""
    t = current.where(F.col("element") == element)
    best = F.max(F.struct(F.col("value"), (-F.year("day")).alias("neg_year")))
    return (t.groupBy("station_id", F.month("day").alias("month"),
                      F.dayofmonth("day").alias("dom"))
            .agg(best.alias("_b"), F.count(F.lit(1)).alias("n_years"))
            .select("station_id", "month", "dom", (F.col("_b.value") / 10).alias("record"),
                    (-F.col("_b.neg_year")).cast("int").alias("record_year"), "n_years"))


def record_high_by_calendar_day(current: DataFrame) -> DataFrame:
    """Per station and calendar day: record TMAX (°C), first year reached, years with a value."""
    return calendar_day_records(current, "TMAX")


def record_high_by_calendar_day_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return record_high_by_calendar_day(_current(spark, base_dir))


RECORD_HIGH_BY_CALENDAR_DAY_SQL = "WITH " + LATEST_READINGS_SQL + """,
t AS (SELECT station_id, CAST(month(day) AS INTEGER) AS month, CAST(day(day) AS INTEGER) AS dom,
             CAST(year(day) AS INTEGER) AS yr, value FROM latest WHERE element = 'TMAX')
SELECT station_id, month, dom, max(value) / 10 AS record,
       arg_min(yr, (-value, yr)) AS record_year,
       count(*) AS n_years
FROM t GROUP BY station_id, month, dom"""


def precipitation_records_by_station(current: DataFrame) -> DataFrame:
    """Per station and calendar day: the wettest day on record (mm) and the first year of it."""
    return calendar_day_records(current, "PRCP")


def precipitation_records_by_station_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return precipitation_records_by_station(_current(spark, base_dir))


PRECIPITATION_RECORDS_BY_STATION_SQL = RECORD_HIGH_BY_CALENDAR_DAY_SQL.replace(
    "element = 'TMAX'", "element = 'PRCP'")


def station_gap_report(current: DataFrame) -> DataFrame:
    """Per station and element: reported days, gaps between reports and the longest gap.

    A gap is a pair of consecutive reported days more than one day apart;
    ``longest_gap_days`` counts the missing days inside the longest one (0
    when the series has none). The window spans one station-element series,
    at most one row per calendar day.
    """
    w = Window.partitionBy("station_id", "element").orderBy("day")
    step = F.datediff("day", F.lag("day").over(w))
    steps = current.select("station_id", "element", "day", step.alias("step"))
    return (steps.groupBy("station_id", "element")
            .agg(F.count(F.lit(1)).alias("n_days"), F.count_if(F.col("step") > 1).alias("n_gaps"),
                 F.coalesce(F.max(F.col("step") - 1), F.lit(0)).cast("int")
                 .alias("longest_gap_days"),
                 F.min("day").alias("first_day"), F.max("day").alias("last_day")))


def station_gap_report_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_gap_report(_current(spark, base_dir))


STATION_GAP_REPORT_SQL = "WITH " + LATEST_READINGS_SQL + """,
s AS (SELECT station_id, element, day,
             day - lag(day) OVER (PARTITION BY station_id, element ORDER BY day) AS step
      FROM latest)
SELECT station_id, element, count(*) AS n_days, count(*) FILTER (WHERE step > 1) AS n_gaps,
       CAST(coalesce(max(step - 1), 0) AS INTEGER) AS longest_gap_days,
       min(day) AS first_day, max(day) AS last_day
FROM s GROUP BY station_id, element"""


def monthly_precipitation_totals(current: DataFrame, wet_tenths: float = 10.0) -> DataFrame:
    """Per station, year and month of PRCP: days, total mm, wet days (>= 1 mm), wettest day mm."""
    t = current.where(F.col("element") == "PRCP")
    return (t.groupBy("station_id", F.year("day").alias("year"), F.month("day").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_days"), (F.sum("value") / 10).alias("total_mm"),
                 F.count_if(F.col("value") >= wet_tenths).alias("wet_days"),
                 (F.max("value") / 10).alias("max_mm")))


def monthly_precipitation_totals_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_precipitation_totals(_current(spark, base_dir))


MONTHLY_PRECIPITATION_TOTALS_SQL = "WITH " + LATEST_READINGS_SQL + """
SELECT station_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       count(*) AS n_days, sum(value) / 10 AS total_mm,
       count(*) FILTER (WHERE value >= 10) AS wet_days, max(value) / 10 AS max_mm
FROM latest WHERE element = 'PRCP' GROUP BY ALL"""


def station_yearly_extremes(current: DataFrame) -> DataFrame:
    """Per station and year: highest TMAX and lowest TMIN (°C), each with its earliest day."""
    t = current.where(F.col("element").isin("TMAX", "TMIN"))
    hi = F.min(F.when(F.col("element") == "TMAX",
                      F.struct((-F.col("value")).alias("v"), F.col("day").alias("d"))))
    lo = F.min(F.when(F.col("element") == "TMIN",
                      F.struct(F.col("value").alias("v"), F.col("day").alias("d"))))
    return (t.groupBy("station_id", F.year("day").alias("year"))
            .agg(hi.alias("_hi"), lo.alias("_lo"))
            .select("station_id", "year", (-F.col("_hi.v") / 10).alias("max_tmax"),
                    F.col("_hi.d").alias("max_day"), (F.col("_lo.v") / 10).alias("min_tmin"),
                    F.col("_lo.d").alias("min_day")))


def station_yearly_extremes_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_yearly_extremes(_current(spark, base_dir))


STATION_YEARLY_EXTREMES_SQL = "WITH " + LATEST_READINGS_SQL + """
SELECT station_id, CAST(year(day) AS INTEGER) AS year,
       max(value) FILTER (WHERE element = 'TMAX') / 10 AS max_tmax,
       arg_min(day, (-value, day)) FILTER (WHERE element = 'TMAX') AS max_day,
       min(value) FILTER (WHERE element = 'TMIN') / 10 AS min_tmin,
       arg_min(day, (value, day)) FILTER (WHERE element = 'TMIN') AS min_day
FROM latest WHERE element IN ('TMAX', 'TMIN') GROUP BY ALL"""


def snow_day_counts(current: DataFrame) -> DataFrame:
    """Per station and year: snowfall days, total snowfall (mm) and deepest snow cover (mm)."""
    t = current.where(F.col("element").isin("SNOW", "SNWD"))
    snow = F.col("element") == "SNOW"
    return (t.groupBy("station_id", F.year("day").alias("year"))
            .agg(F.count_if(snow & (F.col("value") > 0)).alias("snow_days"),
                 F.coalesce(F.sum(F.when(snow, F.col("value"))), F.lit(0.0)).alias("snow_mm"),
                 F.max(F.when(F.col("element") == "SNWD", F.col("value"))).alias("max_depth_mm")))


def snow_day_counts_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return snow_day_counts(_current(spark, base_dir))


SNOW_DAY_COUNTS_SQL = "WITH " + LATEST_READINGS_SQL + """
SELECT station_id, CAST(year(day) AS INTEGER) AS year,
       count(*) FILTER (WHERE element = 'SNOW' AND value > 0) AS snow_days,
       coalesce(sum(value) FILTER (WHERE element = 'SNOW'), 0) AS snow_mm,
       max(value) FILTER (WHERE element = 'SNWD') AS max_depth_mm
FROM latest WHERE element IN ('SNOW', 'SNWD') GROUP BY ALL"""


def station_snow_season(current: DataFrame) -> DataFrame:
    """Per station and winter, the first and last day with snow cover and the season's length.

    A winter runs from July to June and is named by the year it starts in.
    Snow cover is a current SNWD value above 0. ``season_days`` counts the
    calendar days from the first to the last covered day; ``cover_days`` the
    days with cover among them.
    """
    snwd = current.where((F.col("element") == "SNWD") & (F.col("value") > 0))
    winter = (F.year("day") - F.when(F.month("day") < 7, 1).otherwise(0)).cast("int")
    agg = (snwd.groupBy("station_id", winter.alias("winter"))
           .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                F.count(F.lit(1)).alias("cover_days")))
    return agg.select("station_id", "winter", "first_day", "last_day",
                      (F.datediff("last_day", "first_day") + 1).cast("int").alias("season_days"),
                      "cover_days")


def station_snow_season_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_snow_season(_current(spark, base_dir))


STATION_SNOW_SEASON_SQL = "WITH " + LATEST_READINGS_SQL + """,
s AS (SELECT station_id, day,
             CAST(year(day) - CASE WHEN month(day) < 7 THEN 1 ELSE 0 END AS INTEGER) AS winter
      FROM latest WHERE element = 'SNWD' AND value > 0)
SELECT station_id, winter, min(day) AS first_day, max(day) AS last_day,
       CAST(max(day) - min(day) + 1 AS INTEGER) AS season_days, count(*) AS cover_days
FROM s GROUP BY station_id, winter"""


def station_frost_days(current: DataFrame) -> DataFrame:
    """Per station and year: days with a daily low below 0 °C, the last spring frost
    (January to June) and the first autumn frost (July to December); NULL when none."""
    frost = current.where((F.col("element") == "TMIN") & (F.col("value") < 0))
    spring = F.month("day") <= 6
    return (frost.groupBy("station_id", F.year("day").alias("year"))
            .agg(F.count(F.lit(1)).alias("frost_days"),
                 F.max(F.when(spring, F.col("day"))).alias("last_spring_frost"),
                 F.min(F.when(~spring, F.col("day"))).alias("first_autumn_frost")))


def station_frost_days_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_frost_days(_current(spark, base_dir))


STATION_FROST_DAYS_SQL = "WITH " + LATEST_READINGS_SQL + """
SELECT station_id, CAST(year(day) AS INTEGER) AS year, count(*) AS frost_days,
       max(day) FILTER (WHERE month(day) <= 6) AS last_spring_frost,
       min(day) FILTER (WHERE month(day) > 6) AS first_autumn_frost
FROM latest WHERE element = 'TMIN' AND value < 0 GROUP BY ALL"""


def station_precipitation_percentiles(current: DataFrame, wet_tenths: float = 10.0) -> DataFrame:
    """Per station and calendar month: wet days (PRCP >= 1 mm) and the median and 90th
    percentile of their amounts in mm (exact, linear interpolation between ranks).

    A group holds one station's wet days of one calendar month over all
    years, so the exact percentile's value buffer stays small.
    """
    wet = current.where((F.col("element") == "PRCP") & (F.col("value") >= wet_tenths))
    q = F.percentile(F.col("value") / 10, F.array(F.lit(0.5), F.lit(0.9)))
    return (wet.groupBy("station_id", F.month("day").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_wet"), q.alias("_q"))
            .select("station_id", "month", "n_wet", F.col("_q")[0].alias("p50_mm"),
                    F.col("_q")[1].alias("p90_mm")))


def station_precipitation_percentiles_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_precipitation_percentiles(_current(spark, base_dir))


# Equal to the job up to the last bits of the interpolated percentiles.
STATION_PRECIPITATION_PERCENTILES_SQL = "WITH " + LATEST_READINGS_SQL + """
SELECT station_id, CAST(month(day) AS INTEGER) AS month, count(*) AS n_wet,
       quantile_cont(value / 10, 0.5) AS p50_mm, quantile_cont(value / 10, 0.9) AS p90_mm
FROM latest WHERE element = 'PRCP' AND value >= 10 GROUP BY ALL"""


def daily_highs_and_lows(current: DataFrame) -> DataFrame:
    """Current TMAX and TMIN side by side per station and day; one of them may be NULL.

    One aggregate keyed by (station, day); after the upsert each key holds at
    most one value per element, so ``max`` just picks it.
    """
    t = current.where(F.col("element").isin("TMAX", "TMIN"))
    return (t.groupBy("station_id", "day")
            .agg(F.max(F.when(F.col("element") == "TMAX", F.col("value"))).alias("tmax"),
                 F.max(F.when(F.col("element") == "TMIN", F.col("value"))).alias("tmin")))


def daily_pairs(current: DataFrame) -> DataFrame:
    """Current TMAX and TMIN of the days that have both."""
    return daily_highs_and_lows(current).where("tmax is not null and tmin is not null")


def diurnal_range_by_station(current: DataFrame) -> DataFrame:
    """Per station: days with both TMAX and TMIN, mean (TMAX - TMIN) in °C, inverted days."""
    return (daily_pairs(current).groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("n_days"),
                 (F.avg(F.col("tmax") - F.col("tmin")) / 10).alias("mean_range"),
                 F.count_if(F.col("tmin") > F.col("tmax")).alias("n_inverted")))


def diurnal_range_by_station_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return diurnal_range_by_station(_current(spark, base_dir))


DAILY_PAIRS_SQL = """,
pairs AS (SELECT station_id, day,
                 max(value) FILTER (WHERE element = 'TMAX') AS tmax,
                 max(value) FILTER (WHERE element = 'TMIN') AS tmin
          FROM latest WHERE element IN ('TMAX', 'TMIN') GROUP BY station_id, day
          HAVING tmax IS NOT NULL AND tmin IS NOT NULL)"""

DIURNAL_RANGE_BY_STATION_SQL = "WITH " + LATEST_READINGS_SQL + DAILY_PAIRS_SQL + """
SELECT station_id, count(*) AS n_days, avg(tmax - tmin) / 10 AS mean_range,
       count(*) FILTER (WHERE tmin > tmax) AS n_inverted
FROM pairs GROUP BY station_id"""


def station_temperature_trend(current: DataFrame, min_years: int = 3) -> DataFrame:
    """Per station with ``min_years``+ years: OLS slope of yearly mean TMAX (°C) on year.

    Yearly means are one row per station and year, so each station's series
    is bounded by its number of years (``operators.trends.linear_trend``).
    """
    yearly = (current.where(F.col("element") == "TMAX")
              .groupBy("station_id", F.year("day").alias("year"))
              .agg((F.avg("value") / 10).alias("m")))
    t = linear_trend(yearly, ["station_id"], "year", "m", min_years)
    return t.select("station_id", F.col("n").alias("n_years"), "slope",
                    F.col("mean_y").alias("intercept_mean"))


def station_temperature_trend_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_temperature_trend(_current(spark, base_dir))


# ---------------------------------------------------------------------------
# Approximate summaries (mergeable partial states; no full sort of any group)
# ---------------------------------------------------------------------------

def approx_distinct_stations_per_day(valid: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct reporting stations per day, within the allowed estimation error.

    By default the count is exact: distinct (day, station) pairs, then a
    count per day. Both levels are hash aggregates with map-side partial
    steps, and the shuffle is bounded by the number of station-days. A
    per-day HyperLogLog++ sketch at the precision a 5% bound needs carries a
    ~16 KB buffer per day per task, which outweighs that once the input is
    not clustered by day. Pass ``rsd`` to use the sketch instead.
    """
    if rsd is not None:
        return valid.groupBy("day").agg(
            F.approx_count_distinct("station_id", rsd).alias("n_stations_est"))
    pairs = valid.select("day", "station_id").distinct()
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("n_stations_est"))


def approx_distinct_stations_per_day_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_stations_per_day(valid_readings(read_table(spark, base_dir, "readings")))


APPROX_DISTINCT_STATIONS_PER_DAY_SQL = "WITH " + TYPED_READINGS_SQL + """
SELECT day, count(DISTINCT station_id) AS n_stations_est
FROM typed WHERE day IS NOT NULL AND v IS NOT NULL GROUP BY day"""


def approx_tmax_quantiles(current: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per station: exact TMAX count and approximate 10th, 50th and 90th percentiles.

    Each percentile is a value of the station whose rank is within
    ``n / accuracy`` of the exact rank (Greenwald-Khanna summaries merged
    map-side); 1 000 keeps that ten times inside a one-percent rank bound
    while keeping each station's summary small.
    """
    t = current.where(F.col("element") == "TMAX")
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    return (t.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("station_id", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def approx_tmax_quantiles_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_tmax_quantiles(_current(spark, base_dir))


# ---------------------------------------------------------------------------
# Elements side by side, humid heat and dry spells
# ---------------------------------------------------------------------------

def newest_by_day(valid: DataFrame, elements: dict[str, str]) -> DataFrame:
    """``station_id, day`` and one column per element with its current value, null where there is none.

    ``elements`` maps element codes to column names. The rule is that of
    ``latest_readings``, but all elements of a day are picked in one aggregate, so
    re-sent rows and the turn to columns cost a single shuffle.
    """
    newest = F.struct("received_at", "value")
    picked = (valid.where(F.col("element").isin(*elements)).groupBy("station_id", "day")
              .agg(*[F.max(F.when(F.col("element") == code, newest)).alias(name) for code, name in elements.items()]))
    return picked.select("station_id", "day", *[F.col(f"{name}.value").alias(name) for name in elements.values()])


DAY_TABLE_ELEMENTS = {"TMAX": "tmax_c", "TMIN": "tmin_c", "PRCP": "prcp_mm", "SNOW": "snow_mm", "SNWD": "depth_mm"}
TENTHS = ("tmax_c", "tmin_c", "prcp_mm")


def station_day_table(valid: DataFrame) -> DataFrame:
    """Per station and day: high and low (°C), rain, new snow and snow depth (mm); null where not reported."""
    days = newest_by_day(valid, DAY_TABLE_ELEMENTS)
    return days.withColumns({c: F.col(c) / 10 for c in TENTHS})


def station_day_table_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """See ``sinks.tables.write_station_days`` for the written form."""
    return station_day_table(valid_readings(read_table(spark, base_dir, "readings")))


STATION_DAY_TABLE_SQL = "WITH " + LATEST_READINGS_SQL + """
SELECT station_id, day, max(value) FILTER (WHERE element = 'TMAX') / 10 AS tmax_c, max(value) FILTER (WHERE element = 'TMIN') / 10 AS tmin_c,
       max(value) FILTER (WHERE element = 'PRCP') / 10 AS prcp_mm, max(value) FILTER (WHERE element = 'SNOW') AS snow_mm,
       max(value) FILTER (WHERE element = 'SNWD') AS depth_mm
FROM latest WHERE element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD') GROUP BY station_id, day"""


def heat_index(high, dew_point):
    """Apparent temperature (°F) by the Rothfusz regression, from °C; null below 80 °F, where it isn't defined."""
    t = high * 1.8 + 32
    vapour = lambda c: F.exp(c * 17.625 / (c + 243.04))
    r = F.least(vapour(dew_point) / vapour(high) * 100, F.lit(100.0))
    # Coefficients of 1, T, R, TR, T^2, R^2, T^2 R, T R^2 and T^2 R^2.
    return F.when(t >= 80, t * 2.04901523 - 42.379 + r * 10.14333127 - t * r * 0.22475541 - t * t * 0.00683783 - r * r * 0.05481717
                  + t * t * r * 0.00122874 + t * r * r * 0.00085282 - t * t * r * r * 0.00000199)


def station_heat_index_days(readings: DataFrame, dew_points: DataFrame, hot: float = 90.0) -> DataFrame:
    """Per station and year: days with a high and a dew point, and those with a heat index of ``hot`` °F or more.

    Dew points arrive as a feed of their own in the form of readings and pass the
    same validation and newest-arrival rule. Both feeds meet in one aggregate by
    station and day instead of a join.
    """
    feeds = (readings.where(F.col("element") == "TMAX")).unionByName(dew_points.where(F.col("element") == "ADPT"))
    days = newest_by_day(valid_readings(feeds), {"TMAX": "high", "ADPT": "dew"}).where("high is not null and dew is not null")
    return (days.groupBy("station_id", F.year("day").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.count_if(heat_index(F.col("high") / 10, F.col("dew") / 10) >= hot).alias("heat_days")))


def station_heat_index_days_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_heat_index_days(read_table(spark, base_dir, "readings"), read_table(spark, base_dir, "dew_points"))


STATION_HEAT_INDEX_DAYS_SQL = "WITH highs AS (WITH " + LATEST_READINGS_SQL + """ SELECT * FROM latest WHERE element = 'TMAX'),
dews AS (WITH """ + LATEST_READINGS_SQL.replace("FROM readings", "FROM dew_points") + """ SELECT * FROM latest WHERE element = 'ADPT'),
days AS (SELECT h.station_id, h.day, 1.8 * (h.value / 10) + 32 AS t, least(100, 100 * exp(17.625 * (d.value / 10) / (243.04 + d.value / 10))
                / exp(17.625 * (h.value / 10) / (243.04 + h.value / 10))) AS r
         FROM highs h JOIN dews d ON h.station_id = d.station_id AND h.day = d.day)
SELECT station_id, CAST(year(day) AS INTEGER) AS year, count(*) AS n_days,
       count(*) FILTER (WHERE t >= 80 AND -42.379 + 2.04901523 * t + 10.14333127 * r - 0.22475541 * t * r - 0.00683783 * t * t
         - 0.05481717 * r * r + 0.00122874 * t * t * r + 0.00085282 * t * r * r - 0.00000199 * t * t * r * r >= 90) AS heat_days
FROM days GROUP BY station_id, year(day)"""


def station_dry_spells(current: DataFrame) -> DataFrame:
    """Per station, runs of consecutive days reported without measurable precipitation.

    A day without a report ends a run like a wet day, as it may have been one.
    Consecutive days share the difference between their date and their place among
    the station's dry days.
    """
    dry = current.where((F.col("element") == "PRCP") & (F.col("value") <= 0))
    place = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    return (dry.select("station_id", "day", (day_number("day") - place).alias("_run")).groupBy("station_id", "_run")
            .agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.count(F.lit(1)).cast("int").alias("n_days")).drop("_run"))


def station_dry_spells_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_dry_spells(_current(spark, base_dir))


STATION_DRY_SPELLS_SQL = "WITH " + LATEST_READINGS_SQL + """,
dry AS (SELECT station_id, day, date_diff('day', DATE '1970-01-01', day) - row_number() OVER (PARTITION BY station_id ORDER BY day) AS run
        FROM latest WHERE element = 'PRCP' AND value <= 0)
SELECT station_id, min(day) AS start_day, max(day) AS end_day, CAST(count(*) AS INTEGER) AS n_days FROM dry GROUP BY station_id, run"""
