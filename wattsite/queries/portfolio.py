"""Reports on candidate rankings, portfolio selection and alternative portfolios."""

from pyspark.sql import DataFrame, SparkSession

from wattsite.market import DEFAULT_HUB, POINT
from wattsite.operators import portfolio
from wattsite.operators.staging import size_of
from wattsite.plans import scenarios, study
from wattsite.queries import inputs


def risk_adjusted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attractiveness minus downside risk for every modelled point, including non-candidates."""
    return portfolio.risk_adjusted_score(
        _build_scorecard(inputs.measures(spark, data_dir)).select(POINT, "v_i", "d_i")
    )


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 150 points by risk-adjusted score."""
    candidates_df = study.rank_candidates(
        _build_scorecard(inputs.measures(spark, data_dir))
    )
    portfolio.require_enough_candidates(size_of(candidates_df).rows)
    return candidates_df.select(POINT, "candidate_rank", "v_i", "d_i", "base")


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation used to penalize each candidate pair in the portfolio search."""
    _, pairs_df = _build_candidates_and_pairs(spark, data_dir)
    return pairs_df.select(
        "point_a", "point_b", "rank_a", "rank_b", "rho", "rho_defined"
    )


def portfolio_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every three-candidate portfolio so that alternatives can be compared with the optimum."""
    return _score_candidate_triples(spark, data_dir).select(
        "point_a", "point_b", "point_c", "base_sum", "rho_sum", "objective"
    )


def best_portfolio_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best three-site portfolio containing each candidate and its regret against the optimum."""
    return portfolio.best_portfolio_per_site(_score_candidate_triples(spark, data_dir))


def greedy_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ten-site portfolio by greedy forward selection."""
    return portfolio.greedy_portfolio(*_build_candidates_and_pairs(spark, data_dir))


def portfolio_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the selected sites change with the revenue hurdle and the risk and correlation weights."""
    return scenarios.portfolio_sensitivity(inputs.panel(spark, data_dir))


def select_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best three-site portfolio. Unlike a full selection, this correlates only shortlisted candidates."""
    with inputs.panel(spark, data_dir).cached() as panel:
        scorecard_df = _build_scorecard(study.measure_study(panel))
        portfolio.require_enough_candidates(size_of(scorecard_df).rows)
        return study.choose_sites(
            scorecard_df, study.rho_from_prices(panel.rows, DEFAULT_HUB)
        )


def _build_scorecard(measures: study.Measures) -> DataFrame:
    return study.score_points(measures.features, measures.monthly).scorecard


def _build_candidates_and_pairs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    with inputs.panel(spark, data_dir).cached() as panel:
        candidates_df = study.rank_candidates(
            _build_scorecard(study.measure_study(panel))
        )
        return candidates_df, study.rho_from_prices(panel.rows, DEFAULT_HUB)(
            portfolio.candidate_pairs(candidates_df)
        )


def _score_candidate_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    candidates_df, pairs_df = _build_candidates_and_pairs(spark, data_dir)
    portfolio.require_enough_candidates(size_of(candidates_df).rows)
    return portfolio.portfolio_scores(pairs_df)
