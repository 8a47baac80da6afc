"""Replacing the published model only by a better one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators.scoring import flag_scored
from tagloom.operators.split import split_ratings
from tagloom.plans import jobs
from tagloom.plans.model import FactorModel, fit_factor_model


def compare_models(test: DataFrame, saved: FactorModel, new: FactorModel) -> DataFrame:
    """One row with the errors of both models on the test rows that both can
    score: (mse_saved, mse_new, n_compared, n_dropped, publish).

    ``publish`` says that the new model predicts better; without rows to
    compare the errors are null and it is false.
    """
    by_saved = flag_scored(test, saved.user_factors, saved.tag_factors, saved.rank).withColumnRenamed("prediction", "saved")
    by_both = flag_scored(by_saved, new.user_factors, new.tag_factors, new.rank).withColumnRenamed("prediction", "new")
    compared = F.col("saved").isNotNull() & F.col("new").isNotNull()
    error = lambda model: F.avg(F.when(compared, F.pow(F.col("rating") - F.col(model), 2))).alias(f"mse_{model}")
    errors = by_both.agg(error("saved"), error("new"), F.count_if(compared).alias("n_compared"), F.count_if(~compared).alias("n_dropped"))
    return errors.withColumn("publish", F.coalesce(F.col("mse_new") < F.col("mse_saved"), F.lit(False)))


def challenge_saved_model(spark: SparkSession, ratings: DataFrame, saved: FactorModel, models_path: str,
                          num_blocks: int | None = None) -> DataFrame:
    """Retrain, compare with the saved model on held-out ratings, and publish
    the new factors at ``models_path`` if they predict better.

    Returns the comparison.  User and tag factors become visible together (see
    :func:`tagloom.plans.jobs.save_factor_model`); if the saved model wins, or
    the job stops half-way, the published factors stay as they are.
    """
    split = split_ratings(ratings)
    new = fit_factor_model(spark, split.where("is_train").select("user_id", "tag_id", "rating"), num_blocks=num_blocks)
    result = compare_models(split.where(~F.col("is_train")).select("user_id", "tag_id", "rating"), saved, new)
    row = result.first()
    if row["publish"]:
        jobs.save_factor_model(spark, new, models_path)
    return spark.createDataFrame([row], result.schema)
