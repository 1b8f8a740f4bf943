"""Select site portfolios with high expected revenue, low downside risk and low correlation.

A portfolio's objective is the sum of its sites' ``base`` scores minus ``corr_lambda`` times the
sum of their pairwise basis correlations. Only the ``top_m`` candidates of each study are
considered, so the search space does not grow with the data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from wattsite.errors import TooFewPointsError
from wattsite.market import POINT, TOLERANCE
from wattsite.operators.correlation import PAIR_KEYS, symmetrize_pairs
from wattsite.operators.ranking import best_row, top_ranked
from wattsite.operators.staging import (
    attach_study_columns,
    broadcast_if_small,
    parameter_table,
    size_of,
    stage,
)
from wattsite.session import get_shuffle_parallelism

PORTFOLIO_SIZE = 3

_RANK_COLUMNS = ("rank_a", "rank_b", "rank_c")
_PAIRS_PER_TASK = 1000


def risk_adjusted_score(
    scores: DataFrame, risk_alpha: float | Column = 1.0
) -> DataFrame:
    """Add ``base``: attractiveness ``v_i`` minus ``risk_alpha`` times the downside risk ``d_i``."""
    return scores.withColumn("base", col("v_i") - col("d_i") * risk_alpha)


def top_candidates(
    scores: DataFrame, top_m: int = 150, by: Sequence[str] = ()
) -> DataFrame:
    """Return each study's ``top_m`` points by ``base``, with ``candidate_rank``. Ties are broken by name."""
    return top_ranked(scores, top_m, "base", [POINT], "candidate_rank", by)


def require_enough_candidates(num_candidates: int) -> None:
    """Raise ``TooFewPointsError`` if there are too few candidates to fill a portfolio."""
    if num_candidates < PORTFOLIO_SIZE:
        raise TooFewPointsError(
            f"A portfolio needs at least {PORTFOLIO_SIZE} candidates, but there are {num_candidates}. "
            "Widen the dates, the point list or top_m."
        )


def prune_candidates(
    candidates: DataFrame, corr_lambda: float | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Drop candidates that cannot be in the optimal portfolio, and studies with fewer than three candidates.

    Swapping a member for an unused top-three candidate changes two correlations by at most 2
    each, so a point scoring more than ``4 * |corr_lambda|`` below the third best is never optimal.
    """
    third_best_df = candidates.groupBy(*by).agg(
        F.max(when(col("candidate_rank") == PORTFOLIO_SIZE, col("base"))).alias(
            "third_base"
        )
    )
    margin = 4 * F.abs(lit(corr_lambda)) + 1000 * TOLERANCE
    return (
        attach_study_columns(candidates, third_best_df, by)
        .filter(col("base") >= col("third_base") - margin)
        .drop("third_base")
    )


def candidate_pairs(candidates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pair each candidate (side ``b``) with every better-ranked candidate (side ``a``)."""

    def select_with_suffix(suffix: str) -> DataFrame:
        return candidates.selectExpr(
            *by,
            f"{POINT} AS point_{suffix}",
            f"candidate_rank AS rank_{suffix}",
            f"base AS base_{suffix}",
        )

    # Each candidate explodes into many pairs, so repartition explicitly instead of relying on the small shuffle size.
    side_b_df = (
        select_with_suffix("b")
        .filter("rank_b > 1")
        .repartition(get_shuffle_parallelism(candidates.sparkSession), *by, "rank_b")
    )
    return side_b_df.withColumn(
        "rank_a", expr("explode(sequence(1, rank_b - 1))")
    ).join(select_with_suffix("a"), [*by, "rank_a"])


def with_correlation(
    pairs: DataFrame, correlations: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each pair's correlation ``rho``. Missing values default to 0, with ``rho_defined`` set to false."""
    symmetric_df = symmetrize_pairs(correlations.select(*by, *PAIR_KEYS, "rho"))
    return pairs.join(symmetric_df, [*by, *PAIR_KEYS], "left").withColumns(
        {"rho_defined": isnotnull("rho"), "rho": coalesce("rho", lit(0.0))}
    )


def portfolio_scores(
    pairs: DataFrame, corr_lambda: float | Column = 0.5, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``objective`` of every candidate triple (members in rank order) with a triangle join."""
    pairs = stage(pairs)
    edges = broadcast_if_small(pairs)
    bc_edges = edges.selectExpr(
        *by,
        "rank_a AS rank_b",
        "rank_b AS rank_c",
        "point_b AS point_c",
        "base_b AS base_c",
        "rho AS rho_bc",
    )
    ac_edges = edges.selectExpr(*by, "rank_a", "rank_b AS rank_c", "rho AS rho_ac")
    # Pairs are small but fan out to many triples, so size the partitions by row count rather than bytes.
    num_partitions = min(
        get_shuffle_parallelism(pairs.sparkSession),
        size_of(pairs).rows // _PAIRS_PER_TASK,
    )
    ab_edges = (
        pairs.repartition(num_partitions, *by, "rank_a", "rank_b")
        if num_partitions > 1
        else pairs
    )
    return (
        ab_edges.join(bc_edges, [*by, "rank_b"])
        .join(ac_edges, [*by, "rank_a", "rank_c"])
        .selectExpr(
            *by,
            *_RANK_COLUMNS,
            *PAIR_KEYS,
            "point_c",
            "base_a + base_b + base_c AS base_sum",
            "rho + rho_ac + rho_bc AS rho_sum",
        )
        .withColumn("objective", col("base_sum") - col("rho_sum") * corr_lambda)
    )


def select_portfolio(triples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each study's best triple as ``top3`` and ``objective``. Ties are broken by candidate rank."""
    portfolios = triples.select(
        *by, *_RANK_COLUMNS, array(*PAIR_KEYS, "point_c").alias("top3"), "objective"
    )
    return best_row(portfolios, "objective", _RANK_COLUMNS, by).drop(*_RANK_COLUMNS)


def best_portfolio_per_site(triples: DataFrame) -> DataFrame:
    """Return the best triple containing each candidate, with its ``regret`` relative to the overall best."""
    memberships = triples.withColumn(POINT, explode(array(*PAIR_KEYS, "point_c")))
    best_df = stage(select_portfolio(memberships, [POINT]))
    regret = expr(f"IF(overall - objective > {TOLERANCE}, overall - objective, 0D)")
    return (
        attach_study_columns(best_df, best_df.agg(F.max("objective").alias("overall")))
        .withColumn("regret", regret)
        .drop("overall")
    )


def greedy_portfolio(
    candidates: DataFrame, pairs: DataFrame, size: int = 10, corr_lambda: float = 0.5
) -> DataFrame:
    """Build a portfolio by repeatedly adding the site with the highest marginal ``gain``.

    Intended for portfolios too large for exhaustive search. Each iteration runs one small job
    over the candidates and collects only the selected row to the driver.
    """
    correlations = symmetrize_pairs(pairs.select(*PAIR_KEYS, "rho")).groupBy(
        col("point_a").alias(POINT)
    )
    correlations = correlations.agg(
        map_from_entries(collect_list(struct("point_b", "rho"))).alias("rho_with")
    )
    remaining_df = stage(
        candidates.select(POINT, "candidate_rank", "base").join(
            correlations, POINT, "left"
        )
    )

    picks, penalty, objective = [], lit(0.0), 0.0
    for pick_no in range(1, size + 1):
        gains = remaining_df.withColumn("gain", col("base") - penalty * corr_lambda)
        tied_df = gains.filter(
            col("gain") + TOLERANCE >= gains.agg(F.max("gain")).scalar()
        )
        selected = tied_df.orderBy("candidate_rank").select(POINT, "gain").first()
        if selected is None:
            break
        objective += selected.gain
        picks.append({"pick_no": pick_no, "objective": objective, **selected.asDict()})
        remaining_df = remaining_df.filter(col(POINT) != selected[POINT])
        penalty += try_element_at("rho_with", lit(selected[POINT]))
    schema = f"pick_no bigint, {POINT} string, gain double, objective double"
    return parameter_table(candidates.sparkSession, picks, schema)
