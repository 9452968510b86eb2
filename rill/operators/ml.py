"""Model training jobs: full-batch logistic regression by the plain
gradient formula, MLlib logistic regression and alternating least squares,
and factor-model error.

The gradient job runs one aggregate per iteration over the persisted points;
only the weight vector (one number per dimension) travels to the driver and
back as a literal in the next round's plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.operators.ranking import with_global_position

INTS = 2**31


def well_formed_points(points: DataFrame, dims: int, features: str = "features", label: str = "label") -> DataFrame:
    """Points with exactly ``dims`` non-null features and a label of +1 or -1."""
    ok = ((F.size(features) == dims) & F.col(label).isin(1.0, -1.0)
          & F.forall(features, lambda x: x.isNotNull()))
    return points.where(F.col(features).isNotNull() & ok)


def _dot(features: str, w: list[float]):
    return F.aggregate(F.zip_with(F.col(features), F.array(*[F.lit(float(x)) for x in w]), lambda a, b: a * b),
                       F.lit(0.0), lambda acc, x: acc + x)


def gradient_descent_logistic(points: DataFrame, dims: int, iterations: int = 10, step: float = 1.0,
                              initial: list[float] | None = None, features: str = "features",
                              label: str = "label") -> list[float]:
    """Weights after ``iterations`` full-batch steps of
    ``w -= step * sum((1 / (1 + exp(-y w.x)) - 1) * y * x)`` (labels +-1,
    no intercept, no penalty, no averaging), starting from ``initial``
    (zeros by default)."""
    w = list(initial) if initial is not None else [0.0] * dims
    pts = points.select(features, label).persist()
    try:
        for _ in range(iterations):
            y = F.col(label)
            coef = (F.lit(1.0) / (F.lit(1.0) + F.exp(-y * _dot(features, w))) - F.lit(1.0)) * y
            row = pts.agg(*[F.sum(coef * F.col(features)[i]).alias(f"g{i}") for i in range(dims)]).first()
            w = [w[i] - step * (row[f"g{i}"] or 0.0) for i in range(dims)]
    finally:
        pts.unpersist()
    return w


def logistic_scores(points: DataFrame, w: list[float], features: str = "features") -> DataFrame:
    """``probability`` of label +1 under weights ``w`` for every point."""
    return points.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-_dot(features, w))))


def fit_logistic(points: DataFrame, features: str = "features", label: str = "label", max_iter: int = 100):
    """MLlib logistic regression on an array feature column with +-1 labels."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    train = points.select(array_to_vector(features).alias("_v"),
                          F.when(F.col(label) > 0, 1.0).otherwise(0.0).alias("_y"))
    return LogisticRegression(featuresCol="_v", labelCol="_y", maxIter=max_iter).fit(train)


def predict_logistic(model, points: DataFrame, features: str = "features") -> DataFrame:
    """Adds ``probability`` (of +1) and ``predicted`` (+1.0 at 0.5 or above, else -1.0)."""
    from pyspark.ml.functions import array_to_vector, vector_to_array

    # Filters on the output may be merged with the caller's filters and run
    # before them, so every row gets a vector of the model's width; rows
    # that were not well formed are dropped by those filters anyway.
    n = model.numFeatures
    padded = F.transform(F.slice(F.concat(F.col(features), F.array_repeat(F.lit(0.0), n)), 1, n),
                         lambda x: F.coalesce(x, F.lit(0.0)))
    scored = model.transform(points.withColumn("_v", array_to_vector(F.coalesce(padded, F.array_repeat(F.lit(0.0), n)))))
    p = vector_to_array("probability")[1]
    return (scored.withColumn("probability", p)
            .withColumn("predicted", F.when(F.col("probability") >= 0.5, 1.0).otherwise(-1.0))
            .drop("_v", "rawPrediction", "prediction"))


def with_int_ids(ratings: DataFrame, user: str, item: str) -> DataFrame:
    """Adds ``_u`` and ``_i``, the ints by which ALS knows users and items: the
    ids themselves, or their places in order if any id of that column is too
    large for an int."""
    low_u, high_u, low_i, high_i = ratings.agg(F.min(user), F.max(user), F.min(item), F.max(item)).first()
    for column, number, low, high in ((user, "_u", low_u, high_u), (item, "_i", low_i, high_i)):
        if low is None or -INTS <= low and high < INTS:
            ratings = ratings.withColumn(number, F.col(column).cast("int"))
        else:
            ids = with_global_position(ratings.sparkSession, ratings.select(column).distinct(), [column], number)
            ratings = ratings.join(ids.withColumn(number, F.col(number).cast("int")), column, "left")
    return ratings


def fit_als(ratings: DataFrame, rating: str, rank: int = 10, iterations: int = 5, reg: float = 0.01, seed: int = 42):
    """MLlib ALS over ``with_int_ids`` (explicit ratings; the regularisation is
    scaled by each row's rating count)."""
    from pyspark.ml.recommendation import ALS

    als = ALS(rank=rank, maxIter=iterations, regParam=reg, userCol="_u", itemCol="_i", ratingCol=rating,
              seed=seed, coldStartStrategy="nan")
    return als.fit(ratings.select("_u", "_i", rating))


def factor_rmse(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame, user: str = "user",
                item: str = "item", rating: str = "rating", factors: str = "features") -> DataFrame:
    """Root mean squared error of ``dot(user factors, item factors)`` against
    every rating; factor tables are ``(id, features array)``."""
    uf = user_factors.select(F.col("id").alias(user), F.col(factors).alias("_uf"))
    itf = item_factors.select(F.col("id").alias(item), F.col(factors).alias("_if"))
    pred = F.aggregate(F.zip_with("_uf", "_if", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    joined = ratings.join(uf, user).join(itf, item)
    return joined.agg(F.sqrt(F.avg(F.pow(F.col(rating) - pred, 2))).alias("rmse"))


def factor_errors(ratings: DataFrame, model, user: str, item: str, rating: str) -> DataFrame:
    """How well an ALS model reproduces the ratings (``with_int_ids``) of each user and each
    item: ``(side, id, factors, pairs, rmse)``. One pass over the ratings serves both sides."""
    users = model.userFactors.select(F.col("id").alias("_u"), F.col("features").cast("array<double>").alias("_uf"))
    items = model.itemFactors.select(F.col("id").alias("_i"), F.col("features").cast("array<double>").alias("_if"))
    product = F.aggregate(F.zip_with("_uf", "_if", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    sides = F.inline(F.array(
        F.struct(F.lit("user").alias("side"), F.col(user).alias("id"), F.col("_uf").alias("factors")),
        F.struct(F.lit("item").alias("side"), F.col(item).alias("id"), F.col("_if").alias("factors"))))
    errors = ratings.join(users, "_u").join(items, "_i").withColumn("_squared", F.pow(F.col(rating) - product, 2))
    return errors.select("_squared", sides).groupBy("side", "id").agg(
        F.any_value("factors").alias("factors"), F.count("*").alias("pairs"), F.sqrt(F.avg("_squared")).alias("rmse"))
