"""Exact nearest places on a sphere, without comparing all pairs.

Places are points of the unit sphere in space, cut into cubes. Whatever lies
within one cube's width of a place is in its cube or the 26 around it. Places
that find too few others within that width search again with wider cubes, until
everything is in reach. In space there is neither a date line nor a pole where
neighbours would lie on different sides of a map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.session import materialize

EARTH_RADIUS_KM = 6371.0088
#: Places that the fullest cube of the first search may hold.
FULLEST_CUBE = 200
#: Widths a search may start with, in earth radii; the last reaches every place from every other.
WIDTHS = [2.0 / 4**i for i in range(12, -1, -1)]
AXES = ("x", "y", "z")


def _cube(width: Column | float) -> list[Column]:
    return [F.floor(F.col(a) / width).alias(f"c{a}") for a in AXES]


def _first_width(spots: DataFrame) -> int:
    """Number of the widest cubes that hold at most FULLEST_CUBE places."""
    sizes = (spots.select(*AXES, F.posexplode(F.lit(WIDTHS)).alias("number", "width"))
             .groupBy("number", *_cube(F.col("width"))).count().groupBy("number").agg(F.max("count").alias("most")))
    return sizes.where(F.col("most") <= FULLEST_CUBE).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]


def nearest_places(places: DataFrame, count: int) -> DataFrame:
    """``id, neighbour, km`` of the ``count`` other places nearest to each place.

    ``places`` has one row per ``id`` with ``lat`` and ``lon`` in degrees. At equal
    distance (to a hundredth of a millimetre) the lower id comes first; with fewer
    other places, all of them are given.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    points = places.select("id", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    # Of the places at one spot only the lowest ids can be neighbours, so a crowded spot costs no more than others.
    in_spot = Window.partitionBy(*AXES).orderBy("id")
    ranked = materialize(points.select("*", F.row_number().over(in_spot).alias("nth"), F.first("id").over(in_spot).alias("spot")))
    spots = materialize(ranked.where(F.col("nth") <= count + 1).groupBy("spot", *AXES).agg(F.collect_list("id").alias("ids")))
    waiting, found = spots.select("spot", *AXES), None
    nearest = Window.partitionBy("spot").orderBy("away", "id")
    for width in WIDTHS[_first_width(spots):]:
        around = [F.explode(F.array(*[F.lit(d) for d in (-1, 0, 1)])).alias(f"d{a}") for a in AXES]
        asked = waiting.select("*", *_cube(width))
        for a, step in zip(AXES, around, strict=True):
            asked = asked.select("*", step).withColumn(f"c{a}", F.col(f"c{a}") + F.col(f"d{a}")).drop(f"d{a}")
        held = spots.select("ids", *[F.col(a).alias(f"o{a}") for a in AXES], *_cube(width))
        away = F.round(F.sqrt(sum(((F.col(a) - F.col(f"o{a}")) * (F.col(a) - F.col(f"o{a}")) for a in AXES), F.lit(0.0))), 12)
        near = (asked.join(held, [f"c{a}" for a in AXES]).select("spot", "ids", away.alias("away"))
                .where(F.col("away") <= width).select("spot", "away", F.explode("ids").alias("id"))
                .withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= count + 1)
                .groupBy("spot").agg(F.array_sort(F.collect_list(F.struct("away", "id"))).alias("near")))
        if width < WIDTHS[-1]:
            near = near.where(F.size("near") > count)
        near = materialize(near)
        found = near if found is None else found.unionByName(near)
        waiting = materialize(waiting.join(near, "spot", "left_anti"))
        if waiting.isEmpty():
            break
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("own")), 1, count)
    return (ranked.select(F.col("id").alias("own"), "spot").join(found, "spot").select("own", F.explode(others).alias("n"))
            .select(F.col("own").alias("id"), F.col("n.id").alias("neighbour"),
                    (2 * EARTH_RADIUS_KM * F.asin(F.least(F.col("n.away") / 2, F.lit(1.0)))).alias("km")))
