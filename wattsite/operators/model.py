"""Ridge and elastic-net models of expected revenue, fitted for multiple studies at once.

Spark aggregates each study's settlement points into means and covariances. The weights depend only
on that 13-by-13 matrix, so fitting takes one aggregation regardless of the number of points and studies.

A *model DataFrame* has one row per study: ``points``, the arrays ``features``, ``means``,
``deviations`` and ``weights``, ``intercept``, ``converged`` and, for ridge, ``inverse``.
"""

import logging
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    lit,
    pandas_udf,
    posexplode,
    try_divide,
    when,
)

from wattsite.functions.vectors import dot, quadratic_form
from wattsite.market import FEATURES, TOLERANCE
from wattsite.operators.staging import attach_study_columns, stage

log = logging.getLogger(__name__)

MAX_ITERATIONS = 10_000

# Keeps the Newton step solvable when features are collinear. It does not change the optimum.
_DAMPING = 1e-10
_FIT_SCHEMA = "weights array<double>, converged boolean, inverse array<array<double>>"


def feature_moments(
    df: DataFrame, columns: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``means``, population standard ``deviations`` and flattened ``covariances`` per study."""
    covariances = ", ".join(f"covar_pop(value, {name})" for name in columns)
    column_stats = (
        df.select(*by, *columns, posexplode(array(*columns)).alias("index", "value"))
        .groupBy(*by, "index")
        .agg(
            expr("count(*) AS points"),
            expr("avg(value) AS mean"),
            expr(f"array({covariances}) AS row"),
        )
    )
    moments = column_stats.groupBy(*by, "points").agg(
        expr(
            "sort_array(collect_list(struct(index, mean, sqrt(row[index]) AS deviation, row))) AS moments"
        )
    )
    return moments.selectExpr(
        *by,
        "points",
        "moments.mean AS means",
        "moments.deviation AS deviations",
        "flatten(moments.row) AS covariances",
    )


def z_scores(features: Sequence[str] = FEATURES) -> Column:
    """Return an array of z-scores using the ``means`` and ``deviations`` columns; constant features get 0."""
    z = f"IF(deviations[k] < {TOLERANCE}, 0D, (value - means[k]) / deviations[k])"
    return expr(f"transform(array({', '.join(features)}), (value, k) -> {z})")


def standardize_features(
    df: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Replace each feature with its z-score within the study."""
    scaled_df = attach_study_columns(
        df, feature_moments(df, features, by), by
    ).withColumn("z", z_scores(features))
    return scaled_df.withColumns(
        {name: col("z")[k] for k, name in enumerate(features)}
    ).select(df.columns)


def fit_model(
    training_df: DataFrame,
    model_name: str | Column = "ridge",
    reg_alpha: float | Column = 1.0,
    l1_ratio: float | Column = 0.2,
    features: Sequence[str] = FEATURES,
    by: Sequence[str] = (),
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Regress ``y`` on the z-scores with an unpenalised intercept and return the staged model DataFrame.

    With ``a = reg_alpha`` and ``r = l1_ratio``, ridge minimises ``SSE + a * sum(w^2)`` and elastic
    net minimises ``SSE / (2 * points) + a * r * sum(|w|) + a * (1 - r) / 2 * sum(w^2)``.
    Hyperparameters may be expressions over the ``by`` columns.
    """
    is_ridge = lit(model_name).isin("ridge")
    alpha_col = lit(reg_alpha)
    l1_ratio_col = lit(l1_ratio)
    l1 = when(is_ridge, 0.0).otherwise(alpha_col * l1_ratio_col)
    l2 = when(is_ridge, alpha_col / col("points")).otherwise(
        alpha_col * (1 - l1_ratio_col)
    )
    fit = pandas_udf(_fit_batch, _FIT_SCHEMA)(
        "covariances", l1, l2, lit(max_iterations)
    )
    num_features = len(features)
    models = stage(
        feature_moments(training_df, [*features, "y"], by)
        .withColumn("fit", fit)
        .select(
            *by,
            "points",
            lit(list(features)).alias("features"),
            F.slice("means", 1, num_features).alias("means"),
            F.slice("deviations", 1, num_features).alias("deviations"),
            get("means", num_features).alias("intercept"),
            "fit.*",
        )
    )
    if num_unconverged := models.where("NOT converged").count():
        log.warning(
            "%d model(s) did not converge within %d iterations.",
            num_unconverged,
            max_iterations,
        )
    return models


def model_weights(models: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per study and feature, with its 1-based ``feature_position`` and ``weight``."""
    return models.selectExpr(
        *by, "features", "posexplode(weights) AS (k, weight)"
    ).selectExpr(
        *by,
        "features[k] AS feature",
        "CAST(k + 1 AS BIGINT) AS feature_position",
        "weight",
    )


def attractiveness_score(
    df: DataFrame,
    models: DataFrame,
    features: Sequence[str] = FEATURES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the study's model columns, the z-score array ``z`` and its weighted sum ``v_i`` (no intercept)."""
    scaled_df = attach_study_columns(df, models, by).withColumn("z", z_scores(features))
    return scaled_df.withColumn("v_i", dot(col("z"), col("weights")))


def score_contributions(
    scored_df: DataFrame, keys: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Decompose each ``attractiveness_score`` into one ``contribution`` per feature."""
    exploded_df = scored_df.select(
        "*", posexplode(array(*features)).alias("k", "feature_value")
    )
    return exploded_df.selectExpr(
        *keys,
        "features[k] AS feature",
        "feature_value",
        "z[k] AS z_score",
        "weights[k] AS weight",
        "z[k] * weights[k] AS contribution",
        "v_i",
    )


def with_predictions(scored_df: DataFrame) -> DataFrame:
    """Add ``fitted_y`` and ``holdout_y`` to the ``attractiveness_score`` output for ridge training data.

    ``holdout_y`` is the leave-one-out prediction. Ridge is linear in ``y``, so it can be computed
    exactly from the point's leverage without refitting.
    """
    leverage = (1 + quadratic_form(col("inverse"), col("z"))) / col("points")
    holdout = col("y") - try_divide(expr("y - fitted_y"), 1 - leverage)
    return scored_df.withColumn("fitted_y", expr("intercept + v_i")).withColumn(
        "holdout_y", when(col("points") > 1, holdout)
    )


def _fit_batch(
    covariances: pd.Series, l1: pd.Series, l2: pd.Series, max_iterations: pd.Series
) -> pd.DataFrame:
    return pd.DataFrame(
        map(_fit, covariances, l1, l2, max_iterations),
        columns=["weights", "converged", "inverse"],
    )


def _fit(
    covariances: np.ndarray, l1: float, l2: float, max_iterations: int
) -> tuple[np.ndarray, bool, list | None]:
    """Solve for the standardized weights from a flattened covariance matrix with the target last."""
    cov_matrix = covariances.reshape(int(np.sqrt(covariances.size)), -1)
    stddevs = np.sqrt(cov_matrix.diagonal()[:-1])
    scale = np.divide(
        1, stddevs, out=np.zeros_like(stddevs), where=stddevs >= TOLERANCE
    )
    gram = cov_matrix[:-1, :-1] * np.outer(scale, scale)
    np.fill_diagonal(gram, 1 + l2)
    target = cov_matrix[:-1, -1] * scale
    if l1 == 0:
        return np.linalg.solve(gram, target) + 0.0, True, np.linalg.inv(gram).tolist()
    return *_coordinate_descent(gram, target, l1, max_iterations), None


def _coordinate_descent(
    gram: np.ndarray, target: np.ndarray, l1: float, max_iterations: int
) -> tuple[np.ndarray, bool]:
    """Minimise ``w'Gw / 2 - target'w + l1 * sum(|w|)`` and return ``(weights, converged)``."""
    weights = np.zeros_like(target)
    tol = 1e-12 * max(1.0, np.abs(target).max())
    for _ in range(max_iterations):
        for k, row in enumerate(gram):
            residual_cov = target[k] - row @ weights + row[k] * weights[k]
            weights[k] = (residual_cov - np.clip(residual_cov, -l1, l1)) / row[k]
        _solve_active_set(weights, gram, target, l1)
        neg_grad = target - gram @ weights
        if (
            np.where(
                weights != 0,
                np.abs(neg_grad - l1 * np.sign(weights)),
                np.abs(neg_grad) - l1,
            ).max()
            <= tol
        ):
            return weights, True
    return weights, False


def _solve_active_set(
    weights: np.ndarray, gram: np.ndarray, target: np.ndarray, l1: float
) -> None:
    """Optimise the nonzero weights in place with signs fixed, dropping any that reach zero from the active set.

    Coordinate descent alone converges slowly on nearly collinear features such as the spread percentiles.
    """
    while (active := np.flatnonzero(weights)).size:
        neg_grad = target - gram @ weights - l1 * np.sign(weights)
        step = np.linalg.solve(
            gram[np.ix_(active, active)] + _DAMPING * np.eye(active.size),
            neg_grad[active],
        )
        overshoot = -step / weights[active]
        weights[active] += step / max(1, overshoot.max())
        if overshoot.max() < 1:
            return
        weights[active[overshoot.argmax()]] = 0
