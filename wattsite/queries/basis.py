"""Reports on basis against the hub and on basis correlation between points."""

from pyspark.sql import DataFrame, SparkSession

from wattsite.market import DEFAULT_HUB, POINT
from wattsite.operators import basis, correlation, similarity
from wattsite.operators.staging import stage
from wattsite.queries import inputs


def hub_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hub's prices, the benchmark for all other points."""
    hub_prices = basis.hub_series(inputs.prices_with_hub(spark, data_dir))
    return hub_prices.selectExpr("hub_seq AS hub_row_id", "ts", "hub_price")


def hub_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between each price and every hub price with the same timestamp."""
    return basis.hub_basis(inputs.prices(spark, data_dir)).selectExpr(
        "seq AS row_id",
        "hub_seq AS hub_row_id",
        POINT,
        "ts",
        "price",
        "hub_price",
        "basis",
    )


def basis_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's basis tail quantiles against the default hub."""
    tails = basis.basis_tails(inputs.prices_with_hub(spark, data_dir), [DEFAULT_HUB])
    return tails.select(POINT, "basis_rows", *basis.TAIL_LEVELS)


def basis_tail_by_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's basis tail against every trading hub and identify the best-tracking hub."""
    return basis.basis_tails(inputs.prices(spark, data_dir))


def approx_basis_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate basis tails per point and month, with rollups per point, per month and overall."""
    return basis.approx_basis_tail(inputs.prices_with_hub(spark, data_dir))


def basis_sign_flip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each point switches between trading above and below the hub."""
    panel = inputs.panel(spark, data_dir)
    basis.require_hub(panel.rows, DEFAULT_HUB)
    return basis.basis_sign_flip_rate(basis.basis_series(panel))


def basis_extreme_run_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average run length of extreme basis for each point."""
    with inputs.panel(spark, data_dir).cached() as panel:
        basis.require_hub(panel.rows, DEFAULT_HUB)
        basis_features = basis.basis_features(basis.basis_series(panel))
        return stage(
            basis_features.select(
                POINT,
                "basis_abs_p90",
                "extreme_rows",
                "run_count",
                "basis_extreme_avg_runlen",
            )
        )


def basis_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot basis into a time-by-point matrix, with points in Unicode code point order."""
    return correlation.basis_pivot(inputs.prices_with_hub(spark, data_dir))


def basis_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the basis correlation of every pair of points to identify redundant sites."""
    return correlation.basis_correlation(inputs.prices_with_hub(spark, data_dir))


def most_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most correlated peers for each point."""
    peers = similarity.most_correlated_peers(
        correlation.basis_chunks(inputs.prices_with_hub(spark, data_dir))
    )
    return peers.select(POINT, "peer_rank", "peer", "shared_times", "rho")


def redundant_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of points that a study should treat as one location."""
    return similarity.redundant_site_groups(
        correlation.basis_chunks(inputs.prices(spark, data_dir))
    )


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate site pairs without computing the full correlation matrix."""
    return similarity.near_duplicate_pairs(
        correlation.basis_chunks(inputs.prices_with_hub(spark, data_dir))
    )
