"""Connected components of links between ids, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id of ``links`` (one, other) but the smallest ones.

    Each round points every id's neighbours to the smallest of them, first the
    larger neighbours and then the smaller. The number of rounds grows with the
    logarithm of the longest chain; links stay in the shared folder.
    """
    star = stored(links.filter("one <> other")
                  .select(F.greatest("one", "other").alias("id"), F.least("one", "other").alias("to")).distinct(), "links")
    before = None
    while (now := tuple(star.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "to"))).first())) != before:
        before = now
        both = star.unionByName(star.select(F.col("to").alias("id"), F.col("id").alias("to")))
        smallest = both.groupBy("id").agg(F.least(F.min("to"), "id").alias("least"))
        large = both.join(smallest, "id").filter("to > id").select(F.col("to").alias("id"), F.col("least").alias("to")).distinct()
        smallest = large.groupBy("id").agg(F.min("to").alias("least"))
        small = (large.join(smallest, "id").filter("to <> least").select(F.col("to").alias("id"), F.col("least").alias("to"))
                 .unionByName(smallest.select("id", F.col("least").alias("to"))))
        star = stored(small.distinct(), "links")
    return star.select("id", F.col("to").alias("component"))
