"""Fitting the explicit-feedback factor model and using it.

The model is Spark ML's alternating least squares with the original job's
settings: rank 8, 10 iterations, regularisation 0.01 scaled by each id's
number of ratings, no non-negativity, and a fixed seed.  It is represented
as two factor tables, (id, features), so fitted, saved and fixed models all
go through the same scoring code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom import defaults
from tagloom.functions.parsing import INT32_MAX, INT32_MIN
from tagloom.operators.scoring import flag_scored, holdout_mse
from tagloom.operators.split import split_ratings
from tagloom.session import ensure_checkpoint_dir


# The session setting that fixes the number of blocks of every fit.
BLOCKS_SETTING = "spark.tagloom.als.blocks"


@dataclass
class FactorModel:
    user_factors: DataFrame
    tag_factors: DataFrame
    rank: int
    reg_param: float


def _checked_int(col: str) -> F.Column:
    c = F.col(col)
    return F.when(
        c.between(INT32_MIN, INT32_MAX), c.cast("int")
    ).otherwise(F.raise_error(F.concat(F.lit(f"{col} outside the 32-bit id range: "), c.cast("string"))))


def blocks_for(n_ratings: int) -> int:
    return max(defaults.ALS_BLOCKS, -(-n_ratings // defaults.RATINGS_PER_ALS_BLOCK))


def fit_factor_model(
    spark: SparkSession,
    training: DataFrame,
    rank: int = defaults.RANK,
    max_iter: int = defaults.MAX_ITER,
    reg_param: float = defaults.REG_PARAM,
    seed: int = defaults.MODEL_SEED,
    num_blocks: int | None = None,
) -> FactorModel:
    """Fit ALS on (user_id, tag_id, rating) rows; repeated rows each count.

    Ids must fit in 32 bits (the model's id type); an id outside that range
    fails the job instead of being silently merged with another.  Each of
    the ``num_blocks`` user and item blocks must fit in one task's memory.  The
    number comes from the argument, else from ``spark.tagloom.als.blocks``, else
    from the number of ratings.  It does not follow the cluster: the starting
    factors are drawn per block, so the same ratings give the same model
    everywhere.  A checkpoint folder is set so long iteration lineages are cut.
    """
    ensure_checkpoint_dir(spark)
    blocks = num_blocks or int(spark.conf.get(BLOCKS_SETTING, "0")) or blocks_for(training.count())
    data = training.select(
        _checked_int("user_id").alias("user"),
        _checked_int("tag_id").alias("item"),
        F.col("rating").cast("float").alias("rating"),
    )
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        implicitPrefs=False,
        nonnegative=False,
        seed=seed,
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        coldStartStrategy="drop",
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        checkpointInterval=5,
    )
    model = als.fit(data)
    return FactorModel(
        user_factors=model.userFactors.select(F.col("id").cast("bigint").alias("id"), "features"),
        tag_factors=model.itemFactors.select(F.col("id").cast("bigint").alias("id"), "features"),
        rank=rank,
        reg_param=reg_param,
    )


def factor_table(model: FactorModel) -> DataFrame:
    """Both factor tables as (side, id, features)."""
    return model.user_factors.select(F.lit("user").alias("side"), "id", "features").unionByName(
        model.tag_factors.select(F.lit("tag").alias("side"), "id", "features")
    )


def evaluate_model(model: FactorModel, test: DataFrame) -> DataFrame:
    """(mse, n_scored, n_dropped) of a model on held-out rows."""
    return holdout_mse(flag_scored(test, model.user_factors, model.tag_factors, model.rank))


def evaluate_holdout(
    spark: SparkSession,
    ratings: DataFrame,
    rank: int = defaults.RANK,
    max_iter: int = defaults.MAX_ITER,
    reg_param: float = defaults.REG_PARAM,
    seed: int = defaults.MODEL_SEED,
    num_blocks: int | None = None,
) -> DataFrame:
    """Split valid ratings 80/20 by the seeded hash, fit on the 80% and report
    the error on the 20%, each test row counted once."""
    split = split_ratings(ratings)
    train = split.where("is_train").select("user_id", "tag_id", "rating")
    test = split.where(~F.col("is_train")).select("user_id", "tag_id", "rating")
    model = fit_factor_model(spark, train, rank, max_iter, reg_param, seed, num_blocks)
    return evaluate_model(model, test)
