"""Reports for feature engineering, revenue model training and scoring."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wattsite.market import DEFAULT_HUB, FEATURES, POINT
from wattsite.operators import features, model
from wattsite.operators.basis import require_hub
from wattsite.operators.normalize import scan_price_report
from wattsite.operators.panel import price_panel, report_panel
from wattsite.operators.staging import run_in_parallel, stage
from wattsite.options import SelectionOptions
from wattsite.plans import study, validation
from wattsite.queries import inputs
from wattsite.sources import formats
from wattsite.sources.store import publish


def node_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve spread, negative price, spike and basis features for each settlement point."""
    return inputs.measures(spark, data_dir).features


def approx_node_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features with approximate basis percentiles, for screening very long price histories."""
    with inputs.panel(spark, data_dir).cached() as panel:
        require_hub(panel.rows, DEFAULT_HUB)
        return features.approx_node_features(panel)


def monthly_node_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features per point and month to show seasonality and stability over time."""
    with inputs.panel(spark, data_dir).cached() as panel:
        require_hub(panel.rows, DEFAULT_HUB)
        return features.monthly_node_features(panel).select(
            POINT, "year_month", *FEATURES
        )


def modelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set: features and target for each point with no missing features."""
    measures = inputs.measures(spark, data_dir)
    return study.training_set(measures.features, measures.monthly).select(
        POINT, *FEATURES, "y"
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the modelled points' features to the z-scores used as model input."""
    return model.standardize_features(
        features.modelled_points(node_features(spark, data_dir))
    )


def ridge_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a ridge model of expected revenue, write its feature weights to CSV and return them."""
    output = output or inputs.default_output(spark, data_dir, "ridge_weights")
    return _fit_and_save_weights(spark, data_dir, "ridge", output)


def elastic_net_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit an elastic-net model, write its sparse feature weights to CSV and return them."""
    output = output or inputs.default_output(spark, data_dir, "elastic_net_weights")
    return _fit_and_save_weights(spark, data_dir, "elasticnet", output)


def node_scorecard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each modelled point's attractiveness score, downside risk and features to CSV and return them."""
    output = output or inputs.default_output(spark, data_dir, "node_scorecard")
    with publish(spark, output) as output_dir:
        measures = inputs.measures(spark, data_dir, output_dir)
        scorecard_df = study.score_points(
            measures.features, measures.monthly
        ).scorecard.drop("hurdle")
        formats.write_scorecard(scorecard_df, f"{output_dir}/scorecard")
    return scorecard_df


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each point's attractiveness score into additive feature contributions."""
    training_df = stage(modelled_points(spark, data_dir))
    return model.score_contributions(
        model.attractiveness_score(training_df, model.fit_model(training_df)), [POINT]
    )


def ridge_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate ridge penalties to find the one that best predicts held-out points."""
    return validation.ridge_cross_validation(modelled_points(spark, data_dir))


def elastic_net_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elastic-net regularization path, showing which weights stay nonzero as the penalty grows."""
    path_df = validation.elastic_net_path(modelled_points(spark, data_dir))
    return path_df.select("grid_position", "feature", "reg_alpha", "weight")


def forward_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether features from before ``STUDY_START`` predict revenue from that date onward."""
    reports_df = inputs.reports(spark, data_dir)
    feature_panel = report_panel(
        scan_price_report(reports_df, end=inputs.STUDY_START - timedelta(days=1))
    )
    target_panel = report_panel(scan_price_report(reports_df, start=inputs.STUDY_START))
    measures, monthly_df = run_in_parallel(
        spark,
        lambda: study.measure_study(feature_panel),
        lambda: study.monthly_proxies(target_panel),
    )
    return validation.ridge_predictions(
        study.training_set(measures.features, monthly_df)
    )


def score_new_pull(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model on the historical report, then use it to score the points in the stored payloads."""
    output = output or inputs.default_output(spark, data_dir, "score_new_pull")
    training_df, payload_measures = run_in_parallel(
        spark,
        lambda: stage(modelled_points(spark, data_dir)),
        lambda: study.measure_study(
            price_panel(stage(inputs.payload_prices(spark, data_dir)))
        ),
    )
    validation.save_model(model.fit_model(training_df), training_df, output)
    return validation.score_with_saved_model(spark, output, payload_measures.features)


def _fit_and_save_weights(
    spark: SparkSession, data_dir: str, model_name: str, output: str
) -> DataFrame:
    with publish(spark, output) as output_dir:
        measures = inputs.measures(spark, data_dir, output_dir)
        studies = study.Studies(SelectionOptions(model_name=model_name))
        weights_df = model.model_weights(
            study.fit_models(measures.features, measures.monthly, studies)
        )
        formats.write_weights(weights_df, f"{output_dir}/weights")
    return weights_df
