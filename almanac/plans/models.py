"""Models fitted over current readings: climate clusters and a TMIN-from-TMAX regression.

Both fits are distributed aggregations over the data with only model-sized
state on the driver (k centres of 12 numbers; 4 regression coefficients).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.plans.climate import daily_highs_and_lows, newest_by_day, readings_upsert_latest, station_monthly_normals
from almanac.session import materialize, new_folder
from almanac.sinks.tables import read_current, write_table
from almanac.sources.readings import valid_readings
from almanac.sources.tables import read_table

MONTHS = list(range(1, 13))


# ---------------------------------------------------------------------------
# k-means over the twelve monthly normals
# ---------------------------------------------------------------------------

def station_profiles(normals: DataFrame) -> DataFrame:
    """``station_id, p``: the 12 monthly mean highs of stations that have all twelve."""
    wide = (normals.groupBy("station_id").pivot("month", MONTHS)
            .agg(F.first("mean_tmax")))
    cols = [F.col(str(m)) for m in MONTHS]
    complete = cols[0].isNotNull()
    for c in cols[1:]:
        complete = complete & c.isNotNull()
    return wide.where(complete).select("station_id", F.array(*cols).alias("p"))


def _nearest(centres: list[list[float]]) -> F.Column:
    """``struct(d, j)``: squared distance to, and index of, the nearest centre (lowest j on ties)."""
    def sq_dist(c):
        terms = [(F.col("p")[i] - F.lit(v)) * (F.col("p")[i] - F.lit(v)) for i, v in enumerate(c)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        return total

    options = [F.struct(sq_dist(c).alias("d"), F.lit(j).alias("j")) for j, c in enumerate(centres)]
    return F.least(*options) if len(options) > 1 else options[0]


def _centres(assigned: DataFrame, dims: int, before: list[list[float]] | None = None) -> tuple[dict[int, list[float]], bool]:
    """Mean of each cluster's members, and whether none of them was in another cluster under the centres ``before``."""
    moved = F.lit(1) if before is None else F.count_if(F.col("cluster") != _nearest(before)["j"])
    rows = (assigned.groupBy("cluster")
            .agg(moved.alias("moved"), *[F.avg(F.col("p")[i]).alias(f"c{i}") for i in range(dims)])
            .collect())
    return {r["cluster"]: [r[f"c{i}"] for i in range(dims)] for r in rows}, not any(r["moved"] for r in rows)


def _assign(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    near = _nearest(centres)
    return points.withColumn("_near", near).select(
        "*", F.col("_near.j").alias("cluster"), F.col("_near.d").alias("_dist")).drop("_near")


def kmeans_fixed_point(points: DataFrame, k: int = 6, seed: int = 7,
                       max_iter: int = 200) -> tuple[DataFrame, list[list[float]]]:
    """Lloyd's algorithm run to an exact fixed point over ``station_id, p`` rows.

    Seeds come from MLlib's k-means|| on the same points; Lloyd steps then
    repeat until no point changes its cluster, so every centre is the mean of
    its members and every point sits in its nearest cluster. Clusters that
    still change after ``max_iter`` rounds are an error. An emptied
    cluster is re-seeded with the point farthest from its own centre.
    ``k`` is capped by the number of distinct points. Only the k centres
    travel to the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    pts = materialize(points)
    k = min(k, pts.select("p").distinct().count())
    if k == 0:
        return pts.select("station_id", F.lit(None).cast("int").alias("cluster")), []
    dims = len(pts.first()["p"])
    if k == 1:
        centres = [[float(v) for v in _centres(pts.withColumn("cluster", F.lit(0)), dims)[0][0]]]
    else:
        model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="v").fit(
            pts.select(array_to_vector("p").alias("v")))
        centres = [[float(v) for v in c] for c in model.clusterCenters()]
    while len(centres) < k:
        far = _assign(pts, centres).orderBy(F.col("_dist").desc(), "station_id").first()
        centres.append([float(v) for v in far["p"]])
    before = None
    for _ in range(max_iter):
        assigned = _assign(pts, centres)
        means, settled = _centres(assigned, dims, before)
        if settled:
            break  # the centres are the means of exactly these clusters
        before = centres
        new = [means.get(j) for j in range(len(centres))]
        empty = [j for j, c in enumerate(new) if c is None]
        if empty:
            far = (assigned.orderBy(F.col("_dist").desc(), "station_id")
                   .select("p").limit(len(empty)).collect())
            for j, row in zip(empty, far):
                new[j] = [float(v) for v in row["p"]]
            before = None
        centres = new
    else:
        raise RuntimeError(f"the clusters still change after {max_iter} rounds; raise max_iter")
    return _assign(pts, centres).drop("_dist"), centres


def station_climate_clusters(normals: DataFrame, k: int = 6) -> DataFrame:
    """Stations with all twelve monthly normals, grouped into ``k`` climate clusters."""
    assigned, centres = kmeans_fixed_point(station_profiles(normals), k)
    spark = normals.sparkSession
    if not centres:
        return assigned.select("station_id", "cluster",
                               F.lit(None).cast("array<double>").alias("centre"))
    table = spark.createDataFrame([(j, [float(v) for v in c]) for j, c in enumerate(centres)],
                                  "cluster int, centre array<double>")
    return assigned.join(F.broadcast(table), "cluster").select("station_id", "cluster", "centre")


def station_climate_clusters_at(spark: SparkSession, base_dir: str) -> DataFrame:
    current = readings_upsert_latest(read_table(spark, base_dir, "readings"))
    return station_climate_clusters(station_monthly_normals(current))


# ---------------------------------------------------------------------------
# TMIN from TMAX and season
# ---------------------------------------------------------------------------

TERMS = ["intercept", "tmax", "cos_doy", "sin_doy"]
YEAR_DAYS = 365.25


def season_features(day_col="day") -> list[F.Column]:
    doy = F.dayofyear(day_col).cast("double")
    angle = F.lit(2 * math.pi) * doy / F.lit(YEAR_DAYS)
    return [F.cos(angle).alias("cos_doy"), F.sin(angle).alias("sin_doy")]


def _design(days: DataFrame) -> DataFrame:
    """One row per station day with both elements: the four features and the target."""
    return days.where("tmax is not null and tmin is not null").select(F.lit(1.0).alias("intercept"), "tmax",
                                        *season_features(), F.col("tmin").alias("y"))


def fit_tmin_model(current: DataFrame) -> dict[str, float]:
    """The model of ``fit_highs_and_lows`` for current readings."""
    return fit_highs_and_lows(daily_highs_and_lows(current))


def fit_highs_and_lows(days: DataFrame) -> dict[str, float]:
    """Ordinary least squares of TMIN on TMAX and the seasonal cycle, in one pass.

    A single aggregate sums the cross products ``X'X`` (4 x 4), ``X'y`` and
    ``y'y`` over all station days (map-side partial sums, one row per task
    shuffled); the 4 x 4 system is then solved on the driver. The residual
    sum of squares follows from the same sums, so no second pass is needed.
    """
    d = _design(days)
    cols = TERMS
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}")
            for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    sums += [F.sum(F.col(a) * F.col("y")).alias(f"xy_{i}") for i, a in enumerate(cols)]
    sums += [F.sum(F.col("y") * F.col("y")).alias("yy"), F.count(F.lit(1)).alias("n")]
    row = d.agg(*sums).first()
    n = int(row["n"])
    if n == 0:
        return {**{t: None for t in TERMS}, "rmse": None, "n": 0.0, "unique": False}
    k = len(cols)
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
    xty = np.array([row[f"xy_{i}"] for i in range(k)])
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    sse = max(0.0, float(row["yy"] - 2 * beta @ xty + beta @ xtx @ beta))
    return {**dict(zip(TERMS, map(float, beta))), "rmse": math.sqrt(sse / n), "n": float(n), "unique": is_unique(xtx)}


def is_unique(products: np.ndarray) -> bool:
    """Whether sums of products ``X'X`` determine all coefficients: no term follows from the others.

    Terms are scaled to equal length first. What then remains along the weakest
    direction lies near 1e-16 if a term is redundant, and above 1e-10 for the few
    days in a row that just suffice.
    """
    lengths = np.sqrt(np.diag(products))
    return bool(lengths.all() and np.linalg.eigvalsh(products / np.outer(lengths, lengths))[0] > 1e-13)


def coefficient_table(spark: SparkSession, model: dict[str, float]) -> DataFrame:
    """The fitted model as ``term, coef`` rows, plus its RMSE and the number of days."""
    return spark.createDataFrame([(t, model[t]) for t in TERMS + ["rmse", "n"]],
                                 "term string, coef double")


def save_tmin_model(coefficients: DataFrame, path: str) -> int:
    """Commit the fitted coefficients as the new snapshot of a small model table."""
    return write_table(coefficients.coalesce(1), path)


def load_tmin_model(spark: SparkSession, path: str) -> dict[str, float]:
    """The coefficients of the newest saved model."""
    return {r["term"]: r["coef"] for r in read_current(spark, path).collect()}


def tmin_from_tmax_fit(current: DataFrame) -> DataFrame:
    """Least-squares model of the daily low from the daily high and season, as ``term, coef``."""
    return coefficient_table(current.sparkSession, fit_tmin_model(current))


def tmin_from_tmax_fit_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return tmin_from_tmax_fit(readings_upsert_latest(read_table(spark, base_dir, "readings")))


def predicted_low(coefficients: dict[str, float]) -> F.Column:
    """The model's TMIN (tenths of °C) for rows with ``day`` and ``tmax``."""
    cos_doy, sin_doy = season_features()
    return (F.lit(coefficients["intercept"]) + F.lit(coefficients["tmax"]) * F.col("tmax")
            + F.lit(coefficients["cos_doy"]) * cos_doy + F.lit(coefficients["sin_doy"]) * sin_doy)


def missing_tmin_imputation(current: DataFrame, coefficients: dict[str, float]) -> DataFrame:
    """Station days with a TMAX but no TMIN, with the model's TMIN prediction (tenths of °C)."""
    return predict_missing_lows(daily_highs_and_lows(current), coefficients)


def predict_missing_lows(days: DataFrame, coefficients: dict[str, float]) -> DataFrame:
    """``missing_tmin_imputation`` for days with ``tmax`` and ``tmin`` side by side."""
    return (days.where("tmax is not null and tmin is null")
            .select("station_id", "day", "tmax", predicted_low(coefficients).alias("tmin_pred")))


def missing_tmin_imputation_at(spark: SparkSession, base_dir: str) -> DataFrame:
    days = materialize(daily_highs_and_lows(readings_upsert_latest(read_table(spark, base_dir, "readings"))))
    return predict_missing_lows(days, fit_highs_and_lows(days))


BACKTEST_SCHEMA = "station_id string, n_days bigint, mean_error double, mean_abs_error double, rmse double"


def tmin_model_backtest(days: DataFrame, model_path: str) -> DataFrame:
    """Errors per station (tenths of °C) of a model that hasn't seen the latest year.

    ``days`` has ``station_id, day, tmax, tmin``. The model is fitted on the earlier
    years and saved at ``model_path``; the saved one predicts every day of the latest
    year, also of stations that are new then. Without a unique model there are no rows.
    """
    spark = days.sparkSession
    pairs = days.where("tmax is not null and tmin is not null")
    last = pairs.agg(F.max(F.year("day"))).first()[0]
    fitted = fit_highs_and_lows(pairs.where(F.year("day") < F.lit(last)))
    if not fitted["unique"]:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    save_tmin_model(coefficient_table(spark, fitted), model_path)
    error = F.col("tmin") - predicted_low(load_tmin_model(spark, model_path))
    return (pairs.where(F.year("day") == F.lit(last)).select("station_id", error.alias("e")).groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("n_days"), F.avg("e").alias("mean_error"), F.avg(F.abs("e")).alias("mean_abs_error"),
                 F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse")))


def tmin_model_backtest_at(spark: SparkSession, base_dir: str) -> DataFrame:
    days = materialize(newest_by_day(valid_readings(read_table(spark, base_dir, "readings")), {"TMAX": "tmax", "TMIN": "tmin"}))
    return tmin_model_backtest(days, new_folder(spark, "tmin-model"))
