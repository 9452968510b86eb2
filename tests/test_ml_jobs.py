from pyspark.sql import functions as F

from rill.plans import ml
from tests.oracle import compare, duck


def test_gradient_steps_match_unrolled_sql(spark, root):
    assert compare(ml.ml_logistic_regression(spark, root), duck(root), ml.ML_LOGISTIC_REGRESSION_SQL, 4) is None


def test_one_step_from_zero_is_half_the_label_weighted_sum(spark, root):
    pts = ml._points(spark, root)
    w = ml.ml_logistic_regression(spark, root, iterations=1).orderBy("dim").collect()
    sums = pts.agg(*[F.sum(F.col("label") * F.col("features")[i]) for i in range(10)]).first()
    assert all(abs(w[i]["weight"] - 0.5 * sums[i]) < 1e-6 for i in range(10))


def test_predictions_are_accurate(spark, root):
    out = ml.ml_logistic_predict(spark, root).join(ml._points(spark, root), "point_id")
    acc = out.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    assert acc >= 0.8
    assert out.where("probability < 0 OR probability > 1").count() == 0


def test_als_beats_the_global_mean(spark, root):
    out = ml.ml_als(spark, root)
    pairs = ml.rated_pairs(spark, root)
    assert out.count() == pairs.count()
    mean = pairs.agg(F.avg("rating")).first()[0]
    rmse = out.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2)))).first()[0]
    base = pairs.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean), 2)))).first()[0]
    assert rmse <= 0.8 * base


def test_factor_models_take_ids_beyond_an_int(spark, small_root, tmp_dir):
    shifted = spark.read.parquet(f"{small_root}/ratings.parquet").withColumns(
        {"user_id": F.col("user_id") + 10**12, "item_id": F.col("item_id") * 10**9})
    shifted.write.parquet(f"{tmp_dir}/ratings.parquet")
    pairs = ml.rated_pairs(spark, tmp_dir)
    out = ml.ml_als(spark, tmp_dir)
    assert sorted(out.select(*pairs.columns[:2]).collect()) == sorted(pairs.select(*pairs.columns[:2]).collect())
    mean = pairs.agg(F.avg("rating")).first()[0]
    error, base = out.agg(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2)), F.avg(F.pow(F.col("rating") - mean, 2))).first()
    assert error <= 0.64 * base
    found = ml.ml_factor_rmse(spark, tmp_dir)
    assert {r["id"] for r in found.where("side = 'user'").collect()} == {r["user_id"] for r in pairs.collect()}
    assert {r["id"] for r in found.where("side = 'item'").collect()} == {r["item_id"] for r in pairs.collect()}


def test_held_out_accuracy(spark, root):
    from rill.operators import ml as mlops

    pts = ml._points(spark, root).withColumn("_fold", F.pmod(F.xxhash64("point_id"), F.lit(5)))
    train, test = pts.where("_fold <> 0"), pts.where("_fold = 0")
    model = mlops.fit_logistic(train)
    scored = mlops.predict_logistic(model, test)
    acc = scored.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    assert test.count() > 50 and acc >= 0.8
