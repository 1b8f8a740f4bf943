"""Top-k selection that treats scores within floating-point tolerance as ties.

Rows are reduced map-side before the shuffle, so groups can be arbitrarily large.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    min_by,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
)

from wattsite.market import TOLERANCE
from wattsite.operators.staging import attach_study_columns


def first_rows(
    df: DataFrame,
    k: int,
    order_by: Sequence[Column | str],
    rank_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``k`` rows per group by ascending ``order_by``, with a 1-based rank in ``rank_col``."""
    if by:
        ranked_df = df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
        return ranked_df.filter(col(rank_col) <= k).withColumn(
            rank_col, col(rank_col).cast("long")
        )
    entry = struct(struct(*order_by).alias("place"), struct(*df.columns).alias("row"))
    top_k_df = (
        df.orderBy(*order_by)
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    ranked_df = top_k_df.select(posexplode("entries"))
    return ranked_df.select("col.row.*", (col("pos") + 1).cast("long").alias(rank_col))


def top_ranked(
    df: DataFrame,
    k: int,
    score_col: str,
    tie_breakers: Sequence[str],
    rank_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``k`` highest-scoring rows per group, ordering ties by ``tie_breakers``.

    A row is ranked by how many top-k scores exceed its own by more than the tolerance. ``df`` is
    scanned twice, so it should be staged.
    """
    top_scores = first_rows(
        df.select(*by, score_col), k, [-col(score_col)], rank_col, by
    )
    top_scores = top_scores.groupBy(*by).agg(
        collect_list(score_col).alias("leaders"), F.min(score_col).alias("cutoff")
    )
    candidates = attach_study_columns(df, top_scores, by).filter(
        col(score_col) + TOLERANCE >= col("cutoff")
    )
    num_higher_scores = size(
        F.filter("leaders", lambda score: score > col(score_col) + TOLERANCE)
    )
    ranked_df = candidates.select(*df.columns, num_higher_scores.alias("beaten_by"))
    return first_rows(ranked_df, k, ["beaten_by", *tie_breakers], rank_col, by).drop(
        "beaten_by"
    )


def best_row(
    df: DataFrame,
    score_col: str,
    tie_breakers: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the highest-scoring row per group, resolving ties by ascending ``tie_breakers``."""
    max_scores = df.groupBy(*by).agg(F.max(score_col).alias("highest"))
    tied_df = attach_study_columns(df, max_scores, by).filter(
        col(score_col) + TOLERANCE >= col("highest")
    )
    best_df = tied_df.groupBy(*by).agg(
        min_by(struct(*df.columns), struct(*tie_breakers)).alias("best")
    )
    return best_df.filter("best IS NOT NULL").select("best.*")
