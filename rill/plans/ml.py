"""Training jobs over ``points`` and ``ratings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.operators import ml
from rill.tables import read_table

DIMS = 10


def _points(spark: SparkSession, root: str) -> DataFrame:
    return ml.well_formed_points(read_table(spark, root, "points"), DIMS)


def ml_logistic_regression(spark: SparkSession, root: str, iterations: int = 10) -> DataFrame:
    """Weights after full-batch gradient steps from zero (one row per dim)."""
    w = ml.gradient_descent_logistic(_points(spark, root), DIMS, iterations)
    return spark.createDataFrame(list(enumerate(w)), "dim int, weight double")


def _logistic_sql(iterations: int = 10, dims: int = DIMS) -> str:
    cols = [f"d{i}" for i in range(dims)]
    parts = ["WITH p AS (SELECT label AS y, features AS f FROM points WHERE len(features) = 10 "
             "AND label IN (1.0, -1.0) AND list_count(features) = 10),\n",
             "w0 AS (SELECT " + ", ".join(f"0.0::DOUBLE AS {c}" for c in cols) + ")"]
    for k in range(1, iterations + 1):
        dot = " + ".join(f"w.{c} * p.f[{i + 1}]" for i, c in enumerate(cols))
        coef = f"((1.0 / (1.0 + exp(-p.y * ({dot}))) - 1.0) * p.y)"
        sel = ", ".join(f"any_value(w.{c}) - sum({coef} * p.f[{i + 1}]) AS {c}" for i, c in enumerate(cols))
        parts.append(f",\nw{k} AS (SELECT {sel} FROM p CROSS JOIN w{k - 1} w)")
    unpivot = " UNION ALL ".join(f"SELECT {i} AS dim, {c} AS weight FROM w{iterations}" for i, c in enumerate(cols))
    parts.append(f"\nSELECT dim::INT AS dim, weight::DOUBLE AS weight FROM ({unpivot})\n")
    return "".join(parts)


ML_LOGISTIC_REGRESSION_SQL = _logistic_sql()


def ml_logistic_predict(spark: SparkSession, root: str) -> DataFrame:
    """Fit logistic regression (MLlib) and score every well-formed point."""
    pts = _points(spark, root)
    model = ml.fit_logistic(pts)
    return ml.predict_logistic(model, pts).select("point_id", "probability", "predicted")


def rated_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating of every rated (user, item) pair."""
    r = read_table(spark, root, "ratings").where(F.col("rating").isNotNull())
    return r.groupBy("user_id", "item_id").agg(F.avg("rating").alias("rating"))


def ml_als(spark: SparkSession, root: str, rank: int = 10, iterations: int = 5, reg: float = 0.01) -> DataFrame:
    """Factorise the (user, item) mean-rating matrix with ALS and predict
    every rated pair."""
    pairs = ml.with_int_ids(rated_pairs(spark, root), "user_id", "item_id")
    scored = ml.fit_als(pairs, "rating", rank, iterations, reg).transform(pairs)
    return scored.select("user_id", "item_id", "rating", F.col("prediction").cast("double"))


def ml_factor_rmse(spark: SparkSession, root: str, rank: int = 10, iterations: int = 5, reg: float = 0.01) -> DataFrame:
    """Factors of every user and item, and how well they reproduce the ratings."""
    pairs = ml.with_int_ids(rated_pairs(spark, root), "user_id", "item_id")
    model = ml.fit_als(pairs, "rating", rank, iterations, reg)
    return ml.factor_errors(pairs, model, "user_id", "item_id", "rating")
