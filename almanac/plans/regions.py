"""Station temperatures over space: a worldwide index, and a check against neighbouring stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.sphere import nearest_places
from almanac.plans.climate import DAILY_TEMPERATURE_ANOMALIES_SQL, STATIONS_SQL, daily_temperature_anomalies_at
from almanac.session import materialize
from almanac.sources.stations import parse_station_lines
from almanac.sources.tables import read_table

CELL_DEGREES = 5

LOCATED_ANOMALIES_SQL = "WITH anomalies AS (" + DAILY_TEMPERATURE_ANOMALIES_SQL + ")," + STATIONS_SQL + """,
located AS (
  SELECT sid, min(lat) AS lat, min(lon) AS lon FROM stations
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  GROUP BY sid HAVING min(lat) = max(lat) AND min(lon) = max(lon))"""


def located_stations(stations: DataFrame) -> DataFrame:
    """``sid, lat, lon`` of stations whose lines with a possible position all give the same one."""
    possible = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    return (stations.where(possible & F.col("sid").isNotNull()).groupBy("sid")
            .agg(F.min("lat").alias("lat"), F.max("lat").alias("_lat"), F.min("lon").alias("lon"), F.max("lon").alias("_lon"))
            .where("lat = _lat and lon = _lon").select("sid", "lat", "lon"))


def global_temperature_index(anomalies: DataFrame, located: DataFrame) -> DataFrame:
    """Per month, the mean temperature anomaly (°C) over the earth's surface.

    A station counts with its monthly mean and a cell of five by five degrees with
    the mean of its stations, so that neither busy stations nor crowded regions
    weigh more. Cells are weighted by the cosine of their centre's latitude, as
    they narrow towards the poles.
    """
    monthly = (anomalies.groupBy("station_id", F.year("day").alias("year"), F.month("day").alias("month"))
               .agg(F.avg("anomaly").alias("value")))
    cell = lambda c, last: F.least(F.floor(F.col(c) / CELL_DEGREES), F.lit(last))
    cells = (monthly.join(located, monthly["station_id"] == located["sid"])
             .groupBy("year", "month", cell("lat", 90 // CELL_DEGREES - 1).alias("row"), cell("lon", 180 // CELL_DEGREES - 1).alias("column"))
             .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n")))
    weight = F.cos(F.radians((F.col("row") + 0.5) * CELL_DEGREES))
    return cells.groupBy("year", "month").agg(
        F.sum("n").alias("n_stations"), F.count(F.lit(1)).alias("n_cells"), (F.sum(F.col("value") * weight) / F.sum(weight)).alias("anomaly"))


def global_temperature_index_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return global_temperature_index(daily_temperature_anomalies_at(spark, base_dir),
                                    located_stations(parse_station_lines(read_table(spark, base_dir, "station_lines"))))


GLOBAL_TEMPERATURE_INDEX_SQL = LOCATED_ANOMALIES_SQL + """,
monthly AS (SELECT station_id, year(day) AS year, month(day) AS month, avg(anomaly) AS value FROM anomalies GROUP BY ALL),
cells AS (SELECT year, month, least(floor(lat / 5), 17) AS row, least(floor(lon / 5), 35) AS col, avg(value) AS value, count(*) AS n
          FROM monthly JOIN located ON sid = station_id GROUP BY ALL)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(sum(n) AS BIGINT) AS n_stations, count(*) AS n_cells,
       sum(value * cos(radians(row * 5 + 2.5))) / sum(cos(radians(row * 5 + 2.5))) AS anomaly
FROM cells GROUP BY year, month"""


def neighbour_temperature_check(anomalies: DataFrame, located: DataFrame, neighbours: int = 5) -> DataFrame:
    """Each station day's anomaly beside the mean of its nearest stations' anomalies (°C).

    A sensor that drifts departs from its neighbours, whereas warm weather doesn't.
    Neighbours are the nearest located stations with any anomaly; one that is silent
    on a day isn't replaced. Every anomaly is sent to the stations it is a neighbour
    of, and one aggregate per station and day brings all together.
    """
    stations = anomalies.select("station_id").distinct()
    places = located.join(stations, located["sid"] == stations["station_id"], "left_semi").withColumnRenamed("sid", "id")
    near = nearest_places(places, neighbours)
    own = places.select("id", F.col("id").alias("neighbour"))
    sent = near.select("id", "neighbour").unionByName(own)
    rows = anomalies.join(sent, anomalies["station_id"] == sent["neighbour"])
    is_own = F.col("id") == F.col("station_id")
    other = F.when(~is_own, F.col("anomaly"))
    found = rows.groupBy("id", "day").agg(F.max(F.when(is_own, F.col("anomaly"))).alias("anomaly"), F.count(other).alias("n_neighbours"),
                                          F.avg(other).alias("neighbour_anomaly"))
    return (found.where(F.col("anomaly").isNotNull())
            .select(F.col("id").alias("station_id"), "day", "anomaly", "n_neighbours", "neighbour_anomaly",
                    (F.col("anomaly") - F.col("neighbour_anomaly")).alias("difference")))


def neighbour_temperature_check_at(spark: SparkSession, base_dir: str) -> DataFrame:
    anomalies = materialize(daily_temperature_anomalies_at(spark, base_dir).select("station_id", "day", "anomaly"))
    return neighbour_temperature_check(anomalies, located_stations(parse_station_lines(read_table(spark, base_dir, "station_lines"))))


NEIGHBOUR_TEMPERATURE_CHECK_SQL = LOCATED_ANOMALIES_SQL + """,
places AS (SELECT sid, cos(radians(lat)) * cos(radians(lon)) AS x, cos(radians(lat)) * sin(radians(lon)) AS y, sin(radians(lat)) AS z
           FROM located WHERE sid IN (SELECT station_id FROM anomalies)),
near AS (SELECT a.sid, b.sid AS other FROM places a JOIN places b ON a.sid <> b.sid
         QUALIFY row_number() OVER (PARTITION BY a.sid ORDER BY
           round(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z)), 12), b.sid) <= 5)
SELECT a.station_id, a.day, a.anomaly, count(o.anomaly) AS n_neighbours, avg(o.anomaly) AS neighbour_anomaly,
       a.anomaly - avg(o.anomaly) AS difference
FROM anomalies a JOIN places p ON p.sid = a.station_id
LEFT JOIN near n ON n.sid = a.station_id LEFT JOIN anomalies o ON o.station_id = n.other AND o.day = a.day
GROUP BY a.station_id, a.day, a.anomaly"""
