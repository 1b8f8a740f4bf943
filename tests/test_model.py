import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, explode, lit

from tests.brute_force import z_scores
from tests.helpers import assert_same, make_df, rows
from wattsite import SelectionOptions
from wattsite.errors import InvalidOptionsError, TooFewPointsError
from wattsite.market import FEATURES
from wattsite.operators import model
from wattsite.plans import validation

SCHEMA = "settlement_point string, " + ", ".join(
    f"{name} double" for name in (*FEATURES, "y")
)


@pytest.fixture(scope="module")
def points():
    """Return features and target, including a constant feature, two identical ones and one with a large offset."""
    rng = np.random.default_rng(8)
    x = rng.normal(size=(80, 12))
    x[:, 1], x[:, 2], x[:, 3], x[:, 4] = (
        x[:, 0] + 0.01 * x[:, 1],
        0.1,
        x[:, 5],
        1e6 + x[:, 4],
    )
    return x, 40 + 9 * x[:, 0] - 4 * x[:, 5] + rng.normal(size=80)


def make_training_df(spark, x, y):
    return make_df(
        spark,
        [(str(n), *row) for n, row in enumerate(np.column_stack([x, y]).tolist())],
        SCHEMA,
    )


@pytest.mark.parametrize(("name", "weight"), [("ridge", 10 / 3), ("elasticnet", 8 / 3)])
def test_two_point_fit_matches_hand_computed_weights(spark, name, weight):
    df = make_df(
        spark, [(1.0, 7.0, 10.0), (3.0, 7.0, 20.0)], "x double, flat double, y double"
    )
    features = ["x", "flat"]
    fitted = model.fit_model(df, name, features=features)
    assert_same(model.model_weights(fitted), [("x", 1, weight), ("flat", 2, 0.0)])
    assert_same(
        model.attractiveness_score(df, fitted, features).select("v_i"),
        [(-weight,), (weight,)],
    )


def test_ridge_matches_mllib(spark, points):
    x, y = points
    input_cols = [name for name in FEATURES if name != FEATURES[2]]
    assembled = VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        make_training_df(spark, z_scores(x), y)
    )
    regression = LinearRegression(
        labelCol="y",
        solver="normal",
        standardization=False,
        regParam=3 * y.std() / len(y),
    )
    weights = (
        model.fit_model(make_training_df(spark, x, y), reg_alpha=3.0).first().weights
    )
    assert np.delete(weights, 2) == pytest.approx(
        regression.fit(assembled).coefficients.toArray(), abs=1e-8
    )


def test_elastic_net_satisfies_kkt_conditions(spark, points):
    x, y = points
    trials = make_training_df(spark, x, y).withColumn(
        "mix", explode(lit([0.0, 0.2, 0.999, 1.0]))
    )
    trials = trials.withColumn("strength", explode(lit([1e-4, 0.05, 2.0, 500.0])))
    z = z_scores(x)
    for fit in model.fit_model(
        trials, "elasticnet", col("strength"), col("mix"), by=["mix", "strength"]
    ).collect():
        weights = np.array(fit.weights)
        l1 = fit.strength * fit.mix
        neg_gradient = (
            z.T @ (y - y.mean() - z @ weights) / len(y) - (fit.strength - l1) * weights
        )
        assert fit.converged
        assert neg_gradient[weights != 0] == pytest.approx(
            l1 * np.sign(weights[weights != 0]), abs=1e-8
        )
        assert np.all(np.abs(neg_gradient[weights == 0]) <= l1 + 1e-8)


def test_non_convergence_is_reported(spark, points, caplog):
    assert (
        not model.fit_model(
            make_training_df(spark, *points), "elasticnet", max_iterations=0
        )
        .first()
        .converged
    )
    assert "did not converge" in caplog.text


def test_single_point_cannot_be_held_out(spark, points):
    single_point_df = make_training_df(spark, points[0][:1], np.array([5.0]))
    assert rows(validation.ridge_predictions(single_point_df)) == [
        ("0", 5.0, 5.0, None)
    ]
    assert validation.ridge_predictions(single_point_df.limit(0)).isEmpty()
    with pytest.raises(TooFewPointsError):
        validation.ridge_cross_validation(single_point_df)


@pytest.mark.parametrize(
    "bad",
    [
        {"model_name": "forest"},
        {"reg_alpha": 0},
        {"l1_ratio": 1.1},
        {"hurdle": math.inf},
        {"top_m": -1},
        {"features": ("height",)},
        {"interval_minutes": 0},
    ],
)
def test_invalid_options_are_rejected(bad):
    with pytest.raises(InvalidOptionsError):
        SelectionOptions(**bad)
