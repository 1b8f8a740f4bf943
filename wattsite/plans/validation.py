"""Validate the revenue model, save it, and score new prices with a saved model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode

from wattsite.errors import TooFewPointsError
from wattsite.market import POINT
from wattsite.operators import model
from wattsite.operators.features import modelled_points
from wattsite.operators.ranking import best_row
from wattsite.operators.staging import attach_study_columns, size_of, stage
from wattsite.sources.store import publish, published

RIDGE_GRID = (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)
ELASTIC_NET_GRID = (0.1, 0.3, 1.0, 3.0, 10.0, 30.0, 100.0)

_GRID_KEYS = ("grid_position", "reg_alpha")


def ridge_cross_validation(
    training: DataFrame, grid: Sequence[float] = RIDGE_GRID
) -> DataFrame:
    """Compute the training and leave-one-out RMSE for each ridge penalty.

    ``is_best`` flags the lowest holdout error, with ties going to the strongest penalty.
    """
    training = stage(training)
    if (num_points := size_of(training).rows) < 2:
        raise TooFewPointsError(
            f"Cross-validation needs at least 2 modelled points, but there are {num_points}."
        )
    grid_training = _explode_penalty_grid(training, grid)
    fitted = model.fit_model(grid_training, "ridge", col("reg_alpha"), by=_GRID_KEYS)
    errors = stage(
        model.with_predictions(
            model.attractiveness_score(grid_training, fitted, by=_GRID_KEYS)
        )
        .groupBy(*_GRID_KEYS)
        .agg(
            expr("sqrt(avg(pow(y - fitted_y, 2))) AS train_rmse"),
            expr("sqrt(avg(pow(y - holdout_y, 2))) AS holdout_rmse"),
        )
    )
    best = best_row(
        errors.withColumn("skill", -col("holdout_rmse")), "skill", [-col("reg_alpha")]
    )
    errors_with_best = attach_study_columns(
        errors, best.selectExpr("grid_position AS best_position")
    )
    return errors_with_best.selectExpr(
        *errors.columns, "grid_position = best_position AS is_best"
    )


def elastic_net_path(
    training: DataFrame, grid: Sequence[float] = ELASTIC_NET_GRID, l1_ratio: float = 0.2
) -> DataFrame:
    """Compute the regularization path: feature weights per penalty, showing the order in which features drop out."""
    fitted = model.fit_model(
        _explode_penalty_grid(training, grid),
        "elasticnet",
        col("reg_alpha"),
        l1_ratio,
        by=_GRID_KEYS,
    )
    return model.model_weights(fitted, _GRID_KEYS)


def ridge_predictions(training: DataFrame, reg_alpha: float = 1.0) -> DataFrame:
    """Return each point's ``actual_y`` with its in-sample and leave-one-out ridge predictions."""
    training = stage(training)
    scored = model.attractiveness_score(
        training, model.fit_model(training, "ridge", reg_alpha)
    )
    return model.with_predictions(scored).selectExpr(
        POINT, "y AS actual_y", "fitted_y", "holdout_y"
    )


def save_model(fitted: DataFrame, training: DataFrame, output: str) -> None:
    """Publish a single model under ``output``, with the names of the points it was fitted on."""
    if fitted.isEmpty():
        raise TooFewPointsError(
            "There is no model to save, because no point has all features."
        )
    with publish(fitted.sparkSession, output) as folder:
        fitted.coalesce(1).write.parquet(f"{folder}/model")
        training.select(POINT).write.parquet(f"{folder}/points")


def score_with_saved_model(
    spark: SparkSession, model_path: str, points: DataFrame
) -> DataFrame:
    """Compute ``v_i`` for new points on the training data's scale, and flag those that were ``in_training``."""
    folder = published(spark, model_path)
    fitted = spark.read.parquet(f"{folder}/model")
    training_points = spark.read.parquet(f"{folder}/points").withColumn(
        "known", lit(True)
    )
    feature_names = fitted.first().features
    scored = model.attractiveness_score(
        modelled_points(points, feature_names), fitted, feature_names
    )
    return scored.join(training_points, POINT, "left").selectExpr(
        POINT, "v_i", "known IS NOT NULL AS in_training"
    )


def _explode_penalty_grid(training: DataFrame, grid: Sequence[float]) -> DataFrame:
    penalties = posexplode(lit([float(penalty) for penalty in grid])).alias(*_GRID_KEYS)
    return training.select("*", penalties).withColumn(
        "grid_position", expr("grid_position + 1L")
    )
