"""Jobs over row-addressed numeric data sets (``data_elements``).

A data set is the rows of one ``set_id``, addressed by ``row_idx``; each row
carries numbers ``x``, strings ``s`` and ints ``k`` by position. Reading
"the row i + 1" or "row 2i + 3 of another set" is an equi-join on a computed
index, and order-dependent work (positions, previous/next rows, running run
counts) uses the blocked operators of ``operators.ordering``, so a data set
holding a third of all rows is still spread over many tasks.

Out-of-range rows or positions give NULL rather than failing.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.histogram import histogram
from almanac.operators.ordering import dense_position, running_sum, sequence_neighbours, sum_of_earlier_rows
from almanac.operators.row_lookup import join_by_index
from almanac.sources.datasets import evenly_spaced
from almanac.sources.tables import read_table


def _elements(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "data_elements")


def _reference_set_rows(elements: DataFrame) -> DataFrame:
    """Rows of the reference set B: the set with the smallest ``set_id``.

    The minimum is a one-row aggregate; joining on it keeps the plan lazy and
    lets Spark broadcast that single row.
    """
    b = elements.agg(F.min("set_id").alias("_b"))
    return elements.join(b, elements["set_id"] == b["_b"], "inner").drop("_b")


def array_element(elements: DataFrame, x_pos: int = 2, s_pos: int = 0,
                  k_pos: int = 1) -> DataFrame:
    """Positional fields of each row's arrays (0-based); NULL past the end."""
    return elements.select("set_id", "row_idx", F.get("x", x_pos).alias(f"x{x_pos}"),
                           F.get("s", s_pos).alias(f"s{s_pos}"),
                           F.get("k", k_pos).alias(f"k{k_pos}"))


def array_element_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return array_element(_elements(spark, base_dir))


ARRAY_ELEMENT_SQL = """
SELECT set_id, row_idx, x[3] AS x2, s[1] AS s0, k[2] AS k1 FROM data_elements"""


def math_columns(elements: DataFrame) -> DataFrame:
    """Square, reciprocal, sine, cosine and polar point (radius x[0], angle 2*pi*x[1])."""
    a = F.get("x", 0)
    b = F.get("x", 1)
    angle = F.lit(2 * math.pi) * b
    return (elements.where(F.size("x") >= 2)
            .select("set_id", "row_idx", a.alias("a"), angle.alias("t"))
            .select("set_id", "row_idx", (F.col("a") * F.col("a")).alias("sq"),
                    F.when(F.col("a") != 0, F.lit(1.0) / F.col("a")).alias("inv"),
                    F.sin("a").alias("sin_a"), F.cos("a").alias("cos_a"),
                    (F.col("a") * F.cos("t")).alias("px"), (F.col("a") * F.sin("t")).alias("py")))


def math_columns_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return math_columns(_elements(spark, base_dir))


def row_index(elements: DataFrame) -> DataFrame:
    """Dense 0-based global position in (set_id, row_idx) order.

    Position = rows in earlier sets (summed over ranges of sets, so that many
    sets never pass through one task, however their ids are spread) + position
    within the set (blocked numbering, never one task per set).
    """
    keyed = elements.select("set_id", "row_idx")
    within = dense_position(keyed, ["set_id"], "row_idx", out="pos_in_set")
    sizes = keyed.groupBy("set_id").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sum_of_earlier_rows(sizes, "set_id", "_n", "_off").withColumnRenamed("set_id", "_s")
    return (within.join(offsets, within["set_id"] == offsets["_s"], "inner")
            .select("set_id", "row_idx", (F.col("_off") + F.col("pos_in_set")).cast("bigint").alias("pos")))


def row_index_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return row_index(_elements(spark, base_dir))


ROW_INDEX_SQL = """
SELECT set_id, row_idx, row_number() OVER (ORDER BY set_id, row_idx) - 1 AS pos FROM data_elements"""


def lookup_by_index(elements: DataFrame, scale: int = 2, shift: int = 3,
                    column: int = 1) -> DataFrame:
    """For every row, x[column] of the reference set's row ``scale*row_idx + shift``."""
    b = _reference_set_rows(elements).select(F.col("row_idx").alias("_r"),
                                             F.get("x", column).alias("value"))
    rows = elements.select("set_id", "row_idx",
                           (F.col("row_idx") * scale + shift).alias("target"))
    return (join_by_index(rows, F.col("target"), "set_id", b, "_r")
            .select("set_id", "row_idx", "target", "value"))


def lookup_by_index_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup_by_index(_elements(spark, base_dir))


LOOKUP_BY_INDEX_SQL = """
WITH b AS (SELECT row_idx, x[2] AS value FROM data_elements
           WHERE set_id = (SELECT min(set_id) FROM data_elements))
SELECT d.set_id, d.row_idx, d.row_idx * 2 + 3 AS target, b.value
FROM data_elements d LEFT JOIN b ON b.row_idx = d.row_idx * 2 + 3"""


def indexed_formula(elements: DataFrame) -> DataFrame:
    """``x(i+1, 0) * d(1).x(2i+3, 1)`` for every row i of every set.

    Data set 1 is the reference set (smallest set_id); each set in turn is
    data set 0. Both cells are fetched with left equi-joins on computed row
    indexes; a missing row or position gives NULL.
    """
    nxt = elements.select(F.col("set_id").alias("_s"), (F.col("row_idx") - 1).alias("_i"),
                          F.get("x", 0).alias("a"))
    b = _reference_set_rows(elements).select(F.col("row_idx").alias("_r"),
                                             F.get("x", 1).alias("b"))
    rows = elements.select("set_id", F.col("row_idx").alias("i"))
    j = rows.join(nxt, (rows["set_id"] == nxt["_s"]) & (rows["i"] == nxt["_i"]), "left")
    return join_by_index(j, F.col("i") * 2 + 3, "set_id", b, "_r").select("set_id", "i", (F.col("a") * F.col("b")).alias("f"))


def indexed_formula_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return indexed_formula(_elements(spark, base_dir))


INDEXED_FORMULA_SQL = """
WITH b AS (SELECT row_idx, x[2] AS v FROM data_elements
           WHERE set_id = (SELECT min(set_id) FROM data_elements))
SELECT d.set_id, d.row_idx AS i, n.x[1] * b.v AS f
FROM data_elements d
LEFT JOIN data_elements n ON n.set_id = d.set_id AND n.row_idx = d.row_idx + 1
LEFT JOIN b ON b.row_idx = d.row_idx * 2 + 3"""


def align_series(elements: DataFrame) -> DataFrame:
    """Each non-reference set's x[0] beside the reference set's x[0], over their common length."""
    sizes = elements.groupBy("set_id").agg(F.count(F.lit(1)).alias("_n"))
    ref = sizes.agg(F.min("set_id").alias("_b"), F.min_by("_n", "set_id").alias("_nb"))
    b = _reference_set_rows(elements).select(F.col("row_idx").alias("_r"),
                                             F.get("x", 0).alias("b"))
    limits = (sizes.join(ref, sizes["set_id"] != ref["_b"], "inner")
              .select(F.col("set_id").alias("_s"), F.least("_n", "_nb").alias("_len")))
    s = elements.join(limits, elements["set_id"] == limits["_s"], "inner") \
        .where(F.col("row_idx") < F.col("_len"))
    return (join_by_index(s, F.col("row_idx"), "set_id", b, "_r")
            .select("set_id", F.col("row_idx").alias("i"), F.get("x", 0).alias("a"), "b"))


def align_series_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return align_series(_elements(spark, base_dir))


ALIGN_SERIES_SQL = """
WITH sizes AS (SELECT set_id, count(*) AS n FROM data_elements GROUP BY set_id),
ref AS (SELECT set_id, n FROM sizes WHERE set_id = (SELECT min(set_id) FROM sizes)),
b AS (SELECT row_idx, x[1] AS b FROM data_elements WHERE set_id = (SELECT set_id FROM ref))
SELECT d.set_id, d.row_idx AS i, d.x[1] AS a, b.b
FROM data_elements d JOIN sizes s ON d.set_id = s.set_id
LEFT JOIN b ON b.row_idx = d.row_idx
WHERE d.set_id <> (SELECT set_id FROM ref) AND d.row_idx < least(s.n, (SELECT n FROM ref))"""


def line_segments(elements: DataFrame) -> DataFrame:
    """Each set's points joined in row order into segments; a colour change starts a new run.

    A segment ends at each point after the set's first and takes that point's
    colour; ``run_id`` counts earlier colour changes (NULL equals NULL). The
    previous point and the running count come from blocked windows that share
    one shuffle by (set, block of rows).
    """
    pts = (elements.where(F.size("x") >= 2)
           .select("set_id", "row_idx", F.get("x", 0).alias("x"), F.get("x", 1).alias("y"),
                   F.get("s", 0).alias("colour")))
    seq = sequence_neighbours(pts, ["set_id"], "row_idx", lag_cols=["x", "y", "colour"],
                              position="pos")
    seg = seq.where(F.col("pos") >= 1)
    changed = (F.col("pos") >= 2) & ~F.col("colour").eqNullSafe(F.col("prev_colour"))
    seg = running_sum(seg.withColumn("_chg", changed.cast("int")), ["set_id"], "row_idx", "_chg",
                      "run_id")
    return seg.select("set_id", F.col("row_idx").alias("seg"), F.col("prev_x").alias("x0"),
                      F.col("prev_y").alias("y0"), F.col("x").alias("x1"), F.col("y").alias("y1"),
                      "colour", F.col("run_id").cast("int").alias("run_id"))


def line_segments_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_segments(_elements(spark, base_dir))


LINE_SEGMENTS_SQL = """
WITH p AS (SELECT set_id, row_idx, x[1] AS x, x[2] AS y, s[1] AS colour
           FROM data_elements WHERE len(x) >= 2),
q AS (SELECT *, lag(x) OVER w AS x0, lag(y) OVER w AS y0, lag(colour) OVER w AS pc,
             row_number() OVER w - 1 AS pos
      FROM p WINDOW w AS (PARTITION BY set_id ORDER BY row_idx)),
r AS (SELECT *, CASE WHEN pos >= 2 AND colour IS DISTINCT FROM pc THEN 1 ELSE 0 END AS chg
      FROM q WHERE pos >= 1)
SELECT set_id, row_idx AS seg, x0, y0, x AS x1, y AS y1, colour,
       CAST(sum(chg) OVER (PARTITION BY set_id ORDER BY row_idx) AS INTEGER) AS run_id
FROM r"""


def bin_bounds_from_centres(elements: DataFrame) -> DataFrame:
    """Bin bounds from each set's ordered centres x[0]; the ends extend by half their gap."""
    c = elements.select("set_id", "row_idx", F.get("x", 0).alias("c"))
    c = sequence_neighbours(c, ["set_id"], "row_idx", lag_cols=["c", "row_idx"],
                            lead_cols=["c", "row_idx"])
    has_prev = F.col("prev_row_idx").isNotNull()
    has_next = F.col("next_row_idx").isNotNull()
    lo = F.when(has_prev, (F.col("prev_c") + F.col("c")) / 2) \
        .otherwise(F.col("c") - (F.col("next_c") - F.col("c")) / 2)
    hi = F.when(has_next, (F.col("c") + F.col("next_c")) / 2) \
        .otherwise(F.col("c") + (F.col("c") - F.col("prev_c")) / 2)
    return (c.where(has_prev | has_next)
            .select("set_id", "row_idx", lo.alias("lo"), hi.alias("hi")))


def bin_bounds_from_edges(elements: DataFrame) -> DataFrame:
    """Bin bounds from each set's edges x[0] in row order: n edges bound n - 1 bins, and at least two bins make a set."""
    edges = elements.select("set_id", "row_idx", F.get("x", 0).alias("lo"))
    edges = sequence_neighbours(edges, ["set_id"], "row_idx", lead_cols=["lo", "row_idx"])
    bins = edges.where(F.col("next_row_idx").isNotNull())
    several = bins.groupBy(F.col("set_id").alias("_s")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return (bins.join(several, bins["set_id"] == several["_s"], "left_semi")
            .select("set_id", "row_idx", "lo", F.col("next_lo").alias("hi")))


def bin_bounds_from_edges_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return bin_bounds_from_edges(_elements(spark, base_dir))


BIN_BOUNDS_FROM_EDGES_SQL = """
WITH e AS (SELECT set_id, row_idx, x[1] AS lo, lead(x[1]) OVER w AS hi, row_number() OVER w AS nth, count(*) OVER (PARTITION BY set_id) AS n
           FROM data_elements WINDOW w AS (PARTITION BY set_id ORDER BY row_idx))
SELECT set_id, row_idx, lo, hi FROM e WHERE nth < n AND n >= 3"""


def bin_bounds_from_centres_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return bin_bounds_from_centres(_elements(spark, base_dir))


BIN_BOUNDS_FROM_CENTRES_SQL = """
WITH c AS (SELECT set_id, row_idx, x[1] AS c,
                  lag(x[1]) OVER w AS pc, lead(x[1]) OVER w AS nc,
                  row_number() OVER w AS rn, count(*) OVER (PARTITION BY set_id) AS n
           FROM data_elements WINDOW w AS (PARTITION BY set_id ORDER BY row_idx))
SELECT set_id, row_idx,
       CASE WHEN rn > 1 THEN (pc + c) / 2 ELSE c - (nc - c) / 2 END AS lo,
       CASE WHEN rn < n THEN (c + nc) / 2 ELSE c + (c - pc) / 2 END AS hi
FROM c WHERE n >= 2"""


def series_extents(elements: DataFrame) -> DataFrame:
    """Data range per set of points x[0], y=x[1] widened by errors ex=x[2], ey=x[3]."""
    x, y = F.get("x", 0), F.get("x", 1)
    ex = F.coalesce(F.get("x", 2), F.lit(0.0))
    ey = F.coalesce(F.get("x", 3), F.lit(0.0))
    x_ok = ~F.isnan(x) & ~F.isnan(ex)
    y_ok = y.isNotNull() & ~F.isnan(y) & ~F.isnan(ey)
    return elements.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min(F.when(x_ok, x - ex)).alias("x_min"), F.max(F.when(x_ok, x + ex)).alias("x_max"),
        F.min(F.when(y_ok, y - ey)).alias("y_min"), F.max(F.when(y_ok, y + ey)).alias("y_max"))


def series_extents_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_extents(_elements(spark, base_dir))


SERIES_EXTENTS_SQL = """
WITH p AS (SELECT set_id, x[1] AS x, x[2] AS y, coalesce(x[3], 0) AS ex, coalesce(x[4], 0) AS ey
           FROM data_elements)
SELECT set_id, count(*) AS n_points,
       min(x - ex) FILTER (WHERE NOT isnan(x) AND NOT isnan(ex)) AS x_min,
       max(x + ex) FILTER (WHERE NOT isnan(x) AND NOT isnan(ex)) AS x_max,
       min(y - ey) FILTER (WHERE y IS NOT NULL AND NOT isnan(y) AND NOT isnan(ey)) AS y_min,
       max(y + ey) FILTER (WHERE y IS NOT NULL AND NOT isnan(y) AND NOT isnan(ey)) AS y_max
FROM p GROUP BY set_id"""


def scatter_with_marginal(elements: DataFrame, n_curve: int = 100, n_bins: int = 10) -> DataFrame:
    """Points, the curve y = x^2 on [0, 1], and a histogram of point x, on one shared x range.

    The shared range is a one-row aggregate over the points (the curve and
    bins always span [0, 1]); it is read back as two numbers and applied as
    literals, so the point rows are never gathered into a single task.
    """
    spark = elements.sparkSession
    pts = (elements.where(F.size("x") >= 2)
           .select(F.get("x", 0).alias("x"), F.get("x", 1).alias("y"))
           .where(~F.isnan("x") & ~F.isnan("y")))
    point_rows = pts.select(F.lit("points").alias("layer"), F.col("x").alias("x0"),
                            F.col("x").alias("x1"), F.col("y").alias("y0"), F.col("y").alias("y1"))
    cx = F.col("x")
    curve_rows = evenly_spaced(spark, 0.0, 1.0, n_curve + 1).select(
        F.lit("curve").alias("layer"), cx.alias("x0"), cx.alias("x1"), (cx * cx).alias("y0"),
        (cx * cx).alias("y1"))
    hist = histogram(pts, "x", 0.0, 1.0 / n_bins, n_bins)
    bin_rows = hist.select(F.lit("bins").alias("layer"), F.col("lo").alias("x0"),
                           F.col("hi").alias("x1"), F.lit(0.0).alias("y0"),
                           F.col("n").cast("double").alias("y1"))
    ext = pts.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    x_min = min(0.0, ext["lo"]) if ext["lo"] is not None else 0.0
    x_max = max(1.0, ext["hi"]) if ext["hi"] is not None else 1.0
    return (point_rows.unionByName(curve_rows).unionByName(bin_rows)
            .withColumn("x_min", F.lit(x_min)).withColumn("x_max", F.lit(x_max)))


def scatter_with_marginal_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return scatter_with_marginal(_elements(spark, base_dir))


SCATTER_WITH_MARGINAL_SQL = """
WITH pts AS (SELECT x[1] AS x, x[2] AS y FROM data_elements
             WHERE len(x) >= 2 AND NOT isnan(x[1]) AND NOT isnan(x[2])),
bins AS (SELECT b, b * 1.0 / 10 AS lo, (b + 1) * 1.0 / 10 AS hi FROM range(10) t(b)),
rows AS (
  SELECT 'points' AS layer, x AS x0, x AS x1, y AS y0, y AS y1 FROM pts
  UNION ALL
  SELECT 'curve', i / 100.0, i / 100.0, (i / 100.0) * (i / 100.0), (i / 100.0) * (i / 100.0)
  FROM range(101) t(i)
  UNION ALL
  SELECT 'bins', lo, hi, 0.0,
         CAST((SELECT count(*) FROM pts WHERE x >= lo AND (x < hi OR (b = 9 AND x <= hi))) AS DOUBLE)
  FROM bins)
SELECT layer, x0, x1, y0, y1, min(x0) OVER () AS x_min, max(x1) OVER () AS x_max FROM rows"""


def bar_and_bin_extents(elements: DataFrame) -> DataFrame:
    """Data range of each set drawn as grouped bars, as stacked bars and as a stacked histogram.

    Grouped bars reach to their single values, stacked ones to the row's total. In a
    histogram x[0] is the bin's centre and the later positions are its heights. Null
    and NaN values don't count, nor do totals that contain one. Ranges are the
    data's own and don't start at 0.
    """
    total = lambda values: F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda a, v: a + v))
    number = lambda c: F.when(~F.isnan(c), F.col(c))
    single = F.filter("x", lambda v: ~F.isnan(v))
    rows = elements.select("set_id", F.array_min(single).alias("least"), F.array_max(single).alias("most"), total(F.col("x")).alias("all"),
                           total(F.slice("x", 2, F.greatest(F.size("x") - 1, F.lit(0)))).alias("heights"))
    ranges = rows.groupBy("set_id").agg(F.min("least").alias("g0"), F.max("most").alias("g1"), F.min(number("all")).alias("s0"), F.max(number("all")).alias("s1"),
                                        F.min(number("heights")).alias("b0"), F.max(number("heights")).alias("b1"))
    sides = bin_bounds_from_centres(elements).groupBy(F.col("set_id").alias("_s")).agg(
        F.min_by("lo", "row_idx").alias("x0"), F.max_by("hi", "row_idx").alias("x1"))
    none = F.lit(None).cast("double")
    kind = lambda name, *c: F.struct(F.lit(name).alias("kind"), *[v.alias(n) for n, v in zip(("x_min", "x_max", "y_min", "y_max"), c, strict=True)])
    kinds = F.array(kind("grouped", none, none, F.col("g0"), F.col("g1")), kind("stacked", none, none, F.col("s0"), F.col("s1")),
                    kind("bins", F.col("x0"), F.col("x1"), F.col("b0"), F.col("b1")))
    return ranges.join(sides, ranges["set_id"] == sides["_s"], "left").select("set_id", F.inline(kinds))


def bar_and_bin_extents_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return bar_and_bin_extents(_elements(spark, base_dir))


BAR_AND_BIN_EXTENTS_SQL = "WITH bounds AS (" + BIN_BOUNDS_FROM_CENTRES_SQL + """),
sides AS (SELECT set_id, arg_min_null(lo, row_idx) AS x_min, arg_max_null(hi, row_idx) AS x_max FROM bounds GROUP BY set_id),
single AS (SELECT set_id, unnest(x) AS v FROM data_elements),
totals AS (SELECT set_id, CASE WHEN len(x) > 0 AND len(list_filter(x, lambda v: v IS NULL)) = 0 THEN list_sum(x) END AS t,
                  CASE WHEN len(x) > 1 AND len(list_filter(x[2:], lambda v: v IS NULL)) = 0 THEN list_sum(x[2:]) END AS h FROM data_elements),
s AS (SELECT set_id, min(t) FILTER (WHERE NOT isnan(t)) AS t0, max(t) FILTER (WHERE NOT isnan(t)) AS t1,
             min(h) FILTER (WHERE NOT isnan(h)) AS h0, max(h) FILTER (WHERE NOT isnan(h)) AS h1 FROM totals GROUP BY set_id),
g AS (SELECT set_id, min(v) AS v0, max(v) AS v1 FROM single WHERE NOT isnan(v) GROUP BY set_id)
SELECT set_id, 'grouped' AS kind, NULL::DOUBLE AS x_min, NULL::DOUBLE AS x_max, v0 AS y_min, v1 AS y_max FROM s LEFT JOIN g USING (set_id)
UNION ALL SELECT set_id, 'stacked', NULL, NULL, t0, t1 FROM s
UNION ALL SELECT set_id, 'bins', x_min, x_max, h0, h1 FROM s LEFT JOIN sides USING (set_id)"""
