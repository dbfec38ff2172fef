"""Chart-ready tables that combine several jobs: shared axis ranges, pixel scaling, facets.

Ranges over whole layers are one-row aggregates (partial min/max per task);
where a range must be applied to every row it is read back as a handful of
numbers and applied as literals, so no layer is ever funnelled through a
single task or cross-joined.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.charts import facet_histogram
from almanac.operators.histogram import bin_index
from almanac.plans import climate, labor
from almanac.session import materialize
from almanac.sources.readings import valid_readings
from almanac.sources.stations import parse_station_lines
from almanac.sources.tables import read_table

SEASONS = ["DJF", "MAM", "JJA", "SON"]
HEMISPHERES = ["N", "S"]


def _finite(c):
    return F.when(~F.isnan(c), c)


def _layer_ranges(layer: DataFrame) -> DataFrame:
    return layer.agg(F.min(_finite(F.col("x"))).alias("x_lo"), F.max(_finite(F.col("x"))).alias("x_hi"),
                     F.min(_finite(F.col("y"))).alias("y_lo"), F.max(_finite(F.col("y"))).alias("y_hi"))


def shared_extents(layers: list[DataFrame], x_axis: str = "longitude", y_axis: str = "latitude",
                   limits: Mapping[str, tuple[float | None, float | None]] | None = None
                   ) -> DataFrame:
    """One ``(axis, lo, hi)`` row per axis over all layers' ``x`` and ``y``.

    An explicit limit in ``limits[axis] = (lo, hi)`` wins over the data; an
    axis with no finite value and no limit gets NULL.
    """
    limits = dict(limits or {})
    per_layer = [_layer_ranges(layer) for layer in layers]
    union = per_layer[0]
    for other in per_layer[1:]:
        union = union.unionByName(other)
    total = union.agg(F.min("x_lo").alias("x_lo"), F.max("x_hi").alias("x_hi"),
                      F.min("y_lo").alias("y_lo"), F.max("y_hi").alias("y_hi"))

    def row(axis, lo_col, hi_col):
        lo_lim, hi_lim = limits.get(axis, (None, None))
        lo = F.lit(float(lo_lim)) if lo_lim is not None else F.col(lo_col)
        hi = F.lit(float(hi_lim)) if hi_lim is not None else F.col(hi_col)
        return F.struct(F.lit(axis).alias("axis"), lo.cast("double").alias("lo"),
                        hi.cast("double").alias("hi"))

    return total.select(F.inline(F.array(row(x_axis, "x_lo", "x_hi"),
                                         row(y_axis, "y_lo", "y_hi"))))


def shared_extents_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared ranges of the station map and the county map."""
    return shared_extents([climate.station_temperature_map_at(spark, base_dir),
                           labor.county_map_places_at(spark, base_dir)])


SHARED_EXTENTS_SQL = (
    "WITH layers AS (SELECT x, y FROM (" + climate.STATION_TEMPERATURE_MAP_SQL + ") "
    "UNION ALL SELECT x, y FROM (" + labor.COUNTY_UNEMPLOYMENT_MAP_SQL + ")) "
    "SELECT 'longitude' AS axis, min(x) FILTER (WHERE NOT isnan(x)) AS lo, "
    "max(x) FILTER (WHERE NOT isnan(x)) AS hi FROM layers "
    "UNION ALL SELECT 'latitude', min(y) FILTER (WHERE NOT isnan(y)), "
    "max(y) FILTER (WHERE NOT isnan(y)) FROM layers")


def rescale_linear(points: DataFrame, ranges: DataFrame, x_axis: str = "longitude",
                   y_axis: str = "latitude", x_pixels: tuple[float, float] = (0.0, 800.0),
                   y_pixels: tuple[float, float] = (600.0, 0.0)) -> DataFrame:
    """Min-max scale each point's x and y onto pixel ranges (unclamped).

    ``ranges`` is a small ``(axis, lo, hi)`` table such as ``shared_extents``;
    it is read back (two rows) and applied as literals. A NULL value or range,
    or a zero-width range, gives NULL.
    """
    r = {row["axis"]: (row["lo"], row["hi"]) for row in ranges.collect()}

    def scale(c, axis, pix):
        lo, hi = r.get(axis, (None, None))
        if lo is None or hi is None or hi == lo:
            return F.lit(None).cast("double")
        p0, p1 = pix
        return F.lit(p0) + (c - F.lit(lo)) * F.lit(p1 - p0) / F.lit(hi - lo)

    return points.select("sid", scale(F.col("x"), x_axis, x_pixels).alias("px"),
                         scale(F.col("y"), y_axis, y_pixels).alias("py"))


def rescale_linear_at(spark: SparkSession, base_dir: str) -> DataFrame:
    stations = materialize(climate.station_temperature_map_at(spark, base_dir))
    return rescale_linear(stations, shared_extents([stations, labor.county_map_places_at(spark, base_dir)]))


def inverse_rescale(pixels, lo: float, hi: float, p0: float, p1: float):
    """Pixel back to data value: ``lo + (p - p0) * (hi - lo) / (p1 - p0)``."""
    return F.lit(lo) + (pixels - F.lit(p0)) * F.lit(hi - lo) / F.lit(p1 - p0)


def _season(month):
    return (F.when(month.isin(12, 1, 2), "DJF").when(month.isin(3, 4, 5), "MAM")
            .when(month.isin(6, 7, 8), "JJA").otherwise("SON"))


def histogram_facets(valid: DataFrame, station_lines: DataFrame, lo: float = -50.0,
                     width: float = 5.0, n_bins: int = 20) -> DataFrame:
    """Daily-high histograms per hemisphere (N/S) and season on shared bins and count range.

    Readings are counted per station, season and bin before they meet the
    stations, so a station with very many readings joins with a few rows.
    """
    lat = (parse_station_lines(station_lines).where(F.col("lat").isNotNull())
           .groupBy("sid").agg(F.min("lat").alias("lat")))
    celsius = F.col("value") / 10
    t = (valid.where(F.col("element") == "TMAX")
         .groupBy("station_id", _season(F.month("day")).alias("facet_col"), bin_index(celsius, lo, width, n_bins).alias("_bin"))
         .agg(F.min(celsius).alias("t"), F.count(F.lit(1)).alias("n_days")))
    j = t.join(lat, t["station_id"] == lat["sid"], "inner")
    tagged = j.select(F.when(F.col("lat") >= 0, "N").otherwise("S").alias("facet_row"), "facet_col", "t", "n_days")
    return facet_histogram(tagged, "facet_row", HEMISPHERES, "facet_col", SEASONS, "t",
                           lo, width, n_bins, weight="n_days")


def histogram_facets_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return histogram_facets(valid_readings(read_table(spark, base_dir, "readings")),
                            read_table(spark, base_dir, "station_lines"))


HISTOGRAM_FACETS_SQL = "WITH " + climate.TYPED_READINGS_SQL + "," + climate.STATIONS_SQL + """,
lat AS (SELECT sid, min(lat) AS lat FROM stations WHERE lat IS NOT NULL GROUP BY sid),
t AS (SELECT CASE WHEN l.lat >= 0 THEN 'N' ELSE 'S' END AS facet_row,
             CASE WHEN month(r.day) IN (12, 1, 2) THEN 'DJF' WHEN month(r.day) IN (3, 4, 5) THEN 'MAM'
                  WHEN month(r.day) IN (6, 7, 8) THEN 'JJA' ELSE 'SON' END AS facet_col,
             r.v / 10 AS t
      FROM typed r JOIN lat l ON r.station_id = l.sid
      WHERE r.element = 'TMAX' AND r.day IS NOT NULL AND r.v IS NOT NULL),
grid AS (SELECT h.h AS facet_row, s.s AS facet_col, CAST(b AS INTEGER) AS bin,
                -50.0 + b * 5.0 AS lo, -50.0 + (b + 1) * 5.0 AS hi
         FROM (VALUES ('N'), ('S')) h(h), (VALUES ('DJF'), ('MAM'), ('JJA'), ('SON')) s(s),
              range(20) r(b)),
c AS (SELECT g.*, (SELECT count(*) FROM t WHERE t.facet_row = g.facet_row AND t.facet_col = g.facet_col
                     AND t.t >= g.lo AND (t.t < g.hi OR (g.bin = 19 AND t.t <= g.hi))) AS n
      FROM grid g)
SELECT facet_row, facet_col, bin, lo, hi, n, max(n) OVER () AS y_max FROM c"""


def scatter_facets(station_means: DataFrame) -> DataFrame:
    """Station mean temperature against latitude, by elevation band and longitude half.

    ``station_means`` carries ``sid, lat, lon, elevation, tavg`` per station line.
    The shared ranges are one aggregate row read back as four numbers.
    """
    kept = station_means.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                               & F.col("elevation").isNotNull() & F.col("tavg").isNotNull())
    pts = materialize(kept.select(
        "sid",
        F.when(F.col("elevation") < 500, 0).when(F.col("elevation") < 1500, 1).otherwise(2)
        .cast("int").alias("facet_row"),
        F.when(F.col("lon") < 0, 0).otherwise(1).cast("int").alias("facet_col"),
        F.col("lat").alias("x"), F.col("tavg").alias("y")))
    e = pts.agg(F.min("x").alias("x_min"), F.max("x").alias("x_max"),
                F.min("y").alias("y_min"), F.max("y").alias("y_max")).first()
    return pts.select("*", *[F.lit(e[c]).cast("double").alias(c)
                             for c in ("x_min", "x_max", "y_min", "y_max")])


def scatter_facets_at(spark: SparkSession, base_dir: str) -> DataFrame:
    means = climate.station_pair_means(read_table(spark, base_dir, "readings"))
    stations = parse_station_lines(read_table(spark, base_dir, "station_lines"))
    return scatter_facets(stations.join(means, stations["sid"] == means["station_id"], "inner"))


SCATTER_FACETS_SQL = "WITH " + climate.TYPED_READINGS_SQL + "," + climate.STATIONS_SQL + """,
r AS (SELECT station_id, element, day, v FROM typed
      WHERE day IS NOT NULL AND element IN ('TMAX', 'TMIN')),
pairs AS (SELECT a.station_id AS sid, a.v AS tmax, b.v AS tmin
          FROM r a JOIN r b ON a.station_id = b.station_id AND a.day = b.day
          WHERE a.element = 'TMAX' AND b.element = 'TMIN'),
means AS (SELECT sid, avg(tmax + tmin) / 20 * 1.8 + 32 AS tavg FROM pairs GROUP BY sid),
k AS (SELECT s.sid, CASE WHEN s.elevation < 500 THEN 0 WHEN s.elevation < 1500 THEN 1 ELSE 2 END AS facet_row,
             CASE WHEN s.lon < 0 THEN 0 ELSE 1 END AS facet_col, s.lat AS x, m.tavg AS y
      FROM stations s JOIN means m ON s.sid = m.sid
      WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL AND s.elevation IS NOT NULL
        AND m.tavg IS NOT NULL)
SELECT sid, facet_row, facet_col, x, y, min(x) OVER () AS x_min, max(x) OVER () AS x_max,
       min(y) OVER () AS y_min, max(y) OVER () AS y_max FROM k"""

RESCALE_LINEAR_SQL = (
    "WITH pts AS (SELECT sid, x, y FROM (" + climate.STATION_TEMPERATURE_MAP_SQL + ")), "
    "layers AS (SELECT x, y FROM pts UNION ALL SELECT x, y FROM ("
    + labor.COUNTY_UNEMPLOYMENT_MAP_SQL + ")), "
    "r AS (SELECT min(x) FILTER (WHERE NOT isnan(x)) AS xlo, max(x) FILTER (WHERE NOT isnan(x)) AS xhi, "
    "min(y) FILTER (WHERE NOT isnan(y)) AS ylo, max(y) FILTER (WHERE NOT isnan(y)) AS yhi FROM layers) "
    "SELECT sid, CASE WHEN xhi <> xlo THEN 0.0::DOUBLE + (x - xlo) * 800.0::DOUBLE / (xhi - xlo) END AS px, "
    "CASE WHEN yhi <> ylo THEN 600.0::DOUBLE + (y - ylo) * (-600.0)::DOUBLE / (yhi - ylo) END AS py "
    "FROM pts, r")
