"""Seeded sampling that does not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _seeded_hash(df: DataFrame, seed: int):
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


def sample_fraction(df: DataFrame, fraction: float, seed: int, with_replacement: bool = False) -> DataFrame:
    """Bernoulli (or Poisson, with replacement) sample of about ``fraction``
    of the rows."""
    return df.sample(withReplacement=with_replacement, fraction=fraction, seed=seed)


def sample_exact(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` rows (all of them when there are fewer), chosen by a
    seeded hash of each row: the same seed gives the same rows whatever the
    layout. Each task keeps only its ``n`` best candidates."""
    cols = df.columns
    return (df.withColumn("_h", _seeded_hash(df, seed))
            .orderBy("_h", *cols).limit(n).drop("_h"))


def sample_with_replacement(df: DataFrame, n: int, seed: int, id_col: str) -> DataFrame:
    """``n`` draws with replacement: draw ``k`` gets the row whose rank by
    seeded hash is ``hash(seed, k) mod N``. ``id_col`` must be unique."""
    from rill.operators.ranking import with_global_position

    spark = df.sparkSession
    total = df.count()
    if total == 0:
        return df.limit(0)
    ranked = with_global_position(spark, df.withColumn("_h", _seeded_hash(df, seed)), ["_h", id_col], "_pos")
    draws = spark.range(n).select(
        (F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(total)) + 1).alias("_pos"), F.col("id").alias("draw"))
    return draws.join(ranked, "_pos").drop("_pos", "_h")
