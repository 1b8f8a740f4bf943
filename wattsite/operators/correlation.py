"""Pairwise Pearson correlation of basis, over the timestamps shared by each pair of points.

A self-join on timestamp would produce one row per pair and timestamp. Instead, points are
hash-partitioned into tiles of bounded size. One task per tile pair reads both tiles' basis one time
chunk at a time, multiplies the matrices, and returns the final correlations. The task can also
filter pairs, so those a job does not need are never materialized as rows.

Large basis data is staged once, with one partition per tile, and each task reads its two tiles from
there. Shuffle volume therefore scales with the price data rather than the number of tile pairs.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from wattsite.functions.vectors import dense_vector
from wattsite.market import DEFAULT_HUB, POINT, TOLERANCE
from wattsite.operators.basis import mean_basis, mean_hub_prices
from wattsite.operators.series import number_rows
from wattsite.operators.staging import (
    attach_study_columns,
    broadcast_if_small,
    fits_broadcast,
    size_of,
    stage,
)
from wattsite.operators.tile_blocks import (
    BLOCK_COLUMN_TYPES,
    PIECE_DTYPES,
    pack_block,
    pack_pieces,
    unpack_block,
)
from wattsite.operators.tile_moments import MOMENTS, Block, TileMoments, TilePairs
from wattsite.session import (
    TILE_BYTES,
    TILE_POINTS,
    TILE_TIMES,
    limit_arrow_batch_size,
    get_shuffle_parallelism,
    get_setting,
)

PAIR_KEYS = ("point_a", "point_b")

# Unique ID for the unordered pair of ``tile`` and ``partner_tile``.
_TILE_PAIR_ID_SQL = "greatest(tile, partner_tile) * (greatest(tile, partner_tile) + 1) DIV 2 + least(tile, partner_tile)"

# Returns a boolean mask of pairs to keep. A pair is kept if it is selected in either direction.
PairSelector = Callable[[TilePairs], np.ndarray]

# Minimum points per tile when splitting only to increase parallelism.
_MIN_TILE_POINTS = 16
# Number of block-packing tasks per ``tileBytes`` of pieces.
_PACK_TASKS_PER_TILE = 4


@dataclass(frozen=True)
class BasisChunks:
    """Each point's basis, packed into pieces by ``chunk`` of ``width`` consecutive hub timestamps.

    ``studies`` is the number of studies, and ``tiles`` is the number of point partitions per study.
    """

    rows: DataFrame
    by: tuple[str, ...]
    studies: int
    tiles: int
    width: int


def basis_chunks(
    prices: DataFrame, hub: str | Column = DEFAULT_HUB, by: Sequence[str] = ()
) -> BasisChunks:
    """Pack the basis within each partition and stage it. Chunks are evenly sized regardless of timestamp spacing."""
    spark = prices.sparkSession
    width = get_setting(prices.sparkSession, TILE_TIMES)
    limit_arrow_batch_size(spark)
    hub_means = number_rows(
        mean_hub_prices(prices, hub, by), "time_no", ["ts"], [*by, "hub_point"]
    )
    joined = prices.select(*by, POINT, "ts", "price").join(
        broadcast_if_small(hub_means), [*by, "ts"]
    )
    cells = joined.selectExpr(
        *by,
        POINT,
        f"(time_no - 1) DIV {width} AS chunk",
        f"int((time_no - 1) % {width}) AS slot",
        f"IF({POINT} = hub_point, 0D, price - hub_price) AS basis",
    )
    schema = _build_schema(
        cells.select(*by, POINT, "chunk"), dict.fromkeys(PIECE_DTYPES, "BINARY")
    )
    rows = stage(cells.mapInArrow(pack_pieces, schema))
    point_counts = rows.select(*by, POINT).distinct().groupBy(*by).count()
    num_studies, max_points = (
        value or 1 for value in point_counts.agg(count("*"), F.max("count")).first()
    )
    tiles_for_cores = min(
        math.isqrt(2 * spark.sparkContext.defaultParallelism // num_studies),
        max_points // _MIN_TILE_POINTS,
    )
    tiles_for_bytes = min(
        max_points, size_of(rows).bytes / get_setting(spark, TILE_BYTES)
    )
    tiles_for_memory = max(
        max_points / get_setting(spark, TILE_POINTS), tiles_for_bytes
    )
    return BasisChunks(
        rows,
        tuple(by),
        num_studies,
        max(math.ceil(tiles_for_memory), tiles_for_cores),
        width,
    )


def correlate(
    basis: BasisChunks,
    pairs: DataFrame | None = None,
    choose: PairSelector | None = None,
    with_moments: bool = False,
) -> DataFrame:
    """Compute ``shared_times`` and ``rho`` for points that share a timestamp, with ``point_a <= point_b``.

    ``rho`` is null if either series is constant over the shared timestamps. If staged ``pairs`` are
    given, only those are returned, and each point is compared only with tiles containing its
    partners. If ``pairs`` lacks a study column, the pairs apply to every value of that column.
    ``with_moments`` adds the moments required by ``pool_correlation``.
    """
    by = basis.by
    width = basis.width
    blocks = _blocks(basis)
    shared_by = [name for name in by if pairs is not None and name in pairs.columns]
    if pairs is not None and basis.tiles > 1:
        blocks = blocks.join(
            broadcast_if_small(_build_tile_routes(pairs, shared_by, basis.tiles)),
            [*shared_by, "tile"],
        )
    pair_blocks = (
        _pair_blocks_by_shuffle
        if basis.tiles == 1 or fits_broadcast(basis.rows)
        else _pair_blocks_by_cross_join
    )
    routed = pair_blocks(blocks, basis)
    points_sql = (
        "try_element_at(routes, partner_tile)"
        if "routes" in routed.columns
        else "points"
    )
    sides_sql = "array(tile <= partner_tile, tile >= partner_tile) AS sides"
    sorted_blocks = routed.selectExpr(
        *by,
        f"{_TILE_PAIR_ID_SQL} AS tile_pair",
        "chunk",
        *BLOCK_COLUMN_TYPES,
        sides_sql,
        f"{points_sql} AS wanted",
    )

    metric_types = {"shared_times": "BIGINT", "rho": "DOUBLE"} | dict.fromkeys(
        MOMENTS if with_moments else (), "DOUBLE"
    )
    schema = _build_schema(
        basis.rows.selectExpr(*by, *(f"{POINT} AS {name}" for name in PAIR_KEYS)),
        metric_types,
    )
    result = sorted_blocks.where("size(wanted) > 0").mapInArrow(
        lambda batches: _correlate_tile_pairs(batches, by, width, choose, schema.names),
        schema,
    )
    return (
        result
        if pairs is None
        else result.join(
            broadcast_if_small(pairs), [*shared_by, *PAIR_KEYS], "left_semi"
        )
    )


def pool_correlation(
    parts: DataFrame, multiplicity: str, by: Sequence[str] = ()
) -> DataFrame:
    """Pool per-period moments into ``shared_times`` and ``rho``, counting each period ``multiplicity`` times."""
    keys = [*by, *PAIR_KEYS]

    def weighted_sum(term: str) -> str:
        return f"sum({multiplicity} * ({term}))"

    pooled_means = [
        expr(
            f"{weighted_sum(f'times * mean_{side}')} / {weighted_sum('times')} AS centre_{side}"
        )
        for side in "ab"
    ]
    delta_a, delta_b = (f"(mean_{side} - centre_{side})" for side in "ab")
    sums_of_squares = weighted_sum(
        f"squares_a + times * pow({delta_a}, 2)"
    ), weighted_sum(f"squares_b + times * pow({delta_b}, 2)")
    rho = f"{weighted_sum(f'products + times * {delta_a} * {delta_b}')} / sqrt({' * '.join(sums_of_squares)})"
    both_vary = (
        f"least(max(high_a) - min(low_a), max(high_b) - min(low_b)) > {TOLERANCE}"
    )
    return (
        attach_study_columns(parts, parts.groupBy(*keys).agg(*pooled_means), keys)
        .groupBy(*keys)
        .agg(
            expr(f"{weighted_sum('shared_times')} AS shared_times"),
            expr(f"IF({both_vary}, greatest(-1D, least(1D, {rho})), NULL) AS rho"),
        )
    )


def basis_correlation(prices: DataFrame, hub: str = DEFAULT_HUB) -> DataFrame:
    """Compute the basis correlation for every pair of distinct points."""
    return correlate(basis_chunks(prices, hub)).where("point_a < point_b")


def correlation_matrix(
    prices: DataFrame, hub: str = DEFAULT_HUB, points: DataFrame | None = None
) -> DataFrame:
    """Compute and stage correlations, including the diagonal, for all points or for ``points`` plus the hub."""
    if points is not None:
        required_points = points.select(explode(array(POINT, lit(hub))).alias(POINT))
        prices = prices.join(broadcast_if_small(required_points), POINT, "left_semi")
    return stage(correlate(basis_chunks(prices, hub)))


def correlate_pairs(
    pairs: DataFrame,
    prices: DataFrame,
    hub: str | Column = DEFAULT_HUB,
    by: Sequence[str] = (),
    parts: Sequence[str] = (),
) -> DataFrame:
    """Compute correlations for the given pairs only. The points in a pair may be in either order.

    If ``parts`` names columns of ``prices``, such as the date, return a row with moments for each of their values.
    """
    unique_pairs = stage(canonicalize_pairs(pairs).select(*by, *PAIR_KEYS).distinct())
    required_points = unique_pairs.select(
        *by, explode(array(*PAIR_KEYS, lit(hub))).alias(POINT)
    ).distinct()
    if by:
        # Join on the point alone so Spark can push the filter below the step that replicates prices per study.
        prices = prices.join(
            broadcast_if_small(required_points.select(POINT).distinct()),
            POINT,
            "left_semi",
        )
    filtered_prices = prices.join(
        broadcast_if_small(required_points), [*by, POINT], "left_semi"
    )
    return correlate(
        basis_chunks(filtered_prices, hub, [*by, *parts]),
        unique_pairs,
        with_moments=bool(parts),
    )


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Order each pair so that ``point_a <= point_b``."""
    return pairs.withColumns(
        {"point_a": least(*PAIR_KEYS), "point_b": greatest(*PAIR_KEYS)}
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions, without duplicating self-pairs."""
    directions = "array(struct(point_a, point_b), struct(point_b AS point_a, point_a AS point_b))"
    other_columns = [name for name in pairs.columns if name not in PAIR_KEYS]
    return pairs.selectExpr(f"inline(array_distinct({directions}))", *other_columns)


def pivot_points(
    cells: DataFrame, row_key: str, value: str, axis: DataFrame
) -> DataFrame:
    """Pivot to one ``values`` array per ``row_key``, with an element for each point in a ``point_axis``."""
    entries = sort_array(collect_list(struct("position", col(value).alias("value"))))
    return (
        cells.join(broadcast_if_small(axis), POINT)
        .groupBy(row_key)
        .agg(count(value).alias("filled_points"), entries.alias("entries"))
        .select(
            row_key,
            "filled_points",
            dense_vector(col("entries"), size_of(axis).rows).alias("values"),
        )
    )


def point_axis(points: DataFrame) -> DataFrame:
    """Build a matrix column index: a zero-based ``position`` for each distinct point, in code-point order."""
    names = stage(points.select(POINT, lit(0).alias("axis")).distinct())
    return stage(
        number_rows(names, "number", [POINT], ["axis"]).selectExpr(
            "int(number - 1) AS position", POINT
        )
    )


def basis_pivot(prices: DataFrame, hub: str = DEFAULT_HUB) -> DataFrame:
    """Return the time-by-point matrix of mean basis, with null where a point has no price."""
    hub_means = mean_hub_prices(prices, hub)
    axis = point_axis(prices.join(broadcast_if_small(hub_means), "ts", "left_semi"))
    cells = mean_basis(prices, hub_means).withColumn(
        "basis", expr(f"IF(abs(basis) <= {TOLERANCE}, 0D, basis)")
    )
    return pivot_points(cells, "ts", "basis", axis).withColumnRenamed(
        "values", "basis_values"
    )


def _hash_bucket(column: str, parts: int) -> Column:
    return pmod(xxhash64(column), lit(parts))


def _build_schema(keys_df: DataFrame, column_types: dict[str, str]) -> StructType:
    return keys_df.selectExpr(
        "*",
        *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in column_types.items()),
    ).schema


def _explode_tiles(num_tiles: int) -> Column:
    return expr(f"explode(sequence(0L, {num_tiles - 1}L))")


def _blocks(basis: BasisChunks) -> DataFrame:
    """Build one block per study, ``tile`` and ``chunk``. Empty blocks are kept so every block can be paired."""
    spark = basis.rows.sparkSession
    by = basis.by
    width = basis.width
    block_keys = (
        basis.rows.select(*by, "chunk")
        .distinct()
        .withColumn("tile", _explode_tiles(basis.tiles))
    )
    pieces = basis.rows.withColumn(
        "tile", _hash_bucket(POINT, basis.tiles)
    ).unionByName(block_keys, allowMissingColumns=True)
    # The session's shuffle partition count is fixed, so using it would let partition size grow with the input.
    num_partitions = math.ceil(
        _PACK_TASKS_PER_TILE
        * size_of(basis.rows).bytes
        / get_setting(spark, TILE_BYTES)
    )
    if num_partitions > spark.sparkContext.defaultParallelism:
        pieces = pieces.repartition(num_partitions, *block_keys.columns)
    schema = _build_schema(pieces.select(block_keys.columns), BLOCK_COLUMN_TYPES)
    return pieces.groupBy(block_keys.columns).applyInArrow(
        lambda group: pack_block(group, width), schema
    )


def _build_tile_routes(
    pairs: DataFrame, by: Sequence[str], num_tiles: int
) -> DataFrame:
    """Build a ``routes`` map per ``tile``, from each partner tile to this tile's points that have a partner in it."""
    partners = pairs.selectExpr(
        *by, f"stack(2, point_a, point_b, point_b, point_a) AS ({POINT}, partner)"
    )
    return (
        partners.groupBy(
            *by,
            _hash_bucket(POINT, num_tiles).alias("tile"),
            _hash_bucket("partner", num_tiles).alias("partner_tile"),
        )
        .agg(collect_set(POINT).alias("wanted"))
        .groupBy(*by, "tile")
        .agg(
            map_from_entries(collect_list(struct("partner_tile", "wanted"))).alias(
                "routes"
            )
        )
    )


def _pair_blocks_by_shuffle(blocks: DataFrame, basis: BasisChunks) -> DataFrame:
    """Replicate each block per ``partner_tile``, repartition, and sort each partition by study, tile pair and chunk."""
    by = basis.by
    num_tiles = basis.tiles
    tile_pair = expr(_TILE_PAIR_ID_SQL)
    # A small input can produce many pairs, so set the partition count explicitly rather than by shuffle size.
    num_partitions = min(
        get_shuffle_parallelism(blocks.sparkSession),
        basis.studies * num_tiles * (num_tiles + 1) // 2,
    )
    partition_id = pmod(
        tile_pair + (F.hash(*by) if by else 0), lit(num_partitions)
    ).cast("int")
    replicated = stage(blocks).withColumn("partner_tile", _explode_tiles(num_tiles))
    return replicated.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions(*by, tile_pair, "chunk")


def _pair_blocks_by_cross_join(blocks: DataFrame, basis: BasisChunks) -> DataFrame:
    """Cross join single-tile partitions to get the rows of ``_pair_blocks_by_shuffle`` without shuffling replicas."""
    keys = [*basis.by, "chunk"]
    block = struct(*(name for name in blocks.columns if name not in keys))
    staged = stage(
        blocks.repartitionById(
            basis.tiles, col("tile").cast("int")
        ).sortWithinPartitions(*keys)
    )
    left, right = (staged.select(*keys, block.alias(side)) for side in "ab")
    joined = left.join(right.hint("shuffle_replicate_nl"), keys).where(
        "a.tile <= b.tile"
    )
    stacked = joined.selectExpr(
        *keys, "stack(2, a, b.tile, b, nullif(a.tile, b.tile)) AS (block, partner_tile)"
    )
    return stacked.where("partner_tile IS NOT NULL").select(
        *keys, "block.*", "partner_tile"
    )


def _correlate_tile_pairs(
    batches: Iterable[pa.RecordBatch],
    by: Sequence[str],
    width: int,
    choose: PairSelector | None,
    column_names: list[str],
) -> Iterator[pa.RecordBatch]:
    """Yield correlations for each tile pair in a sorted partition, as record batches with ``column_names``."""
    for (*study, _), rows in groupby(
        _unpack_blocks(batches, by, width), key=itemgetter(0)
    ):
        moments = TileMoments()
        for _, chunk in groupby(rows, key=itemgetter(1)):
            moments.add([block for *_, block in chunk])
        pairs = moments.pairs()
        mask = (pairs.shared_times > 0) & (choose(pairs) if choose else True)
        idx_a, idx_b = indices = np.nonzero(np.triu(mask | mask.T))
        if len(idx_a):
            points = pa.array(pairs.points)
            rho = pa.array(pairs.rho[indices], from_pandas=True)
            columns = [
                *(pa.repeat(key, len(idx_a)) for key in study),
                points.take(idx_a),
                points.take(idx_b),
            ]
            columns += [
                pairs.shared_times[indices],
                rho,
                *(moments.of(*indices) if MOMENTS[0] in column_names else ()),
            ]
            yield pa.record_batch(columns, names=column_names)


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch], by: Sequence[str], width: int
) -> Iterator[tuple[tuple, int, Block]]:
    """Yield each row's (study, tile pair) key, chunk and block filtered to ``wanted`` points. Skip empty blocks."""
    for batch in batches:
        keys = zip(*(batch[name] for name in (*by, "tile_pair")))
        columns = (
            batch[name].to_pylist()
            for name in ("chunk", "sides", "wanted", *BLOCK_COLUMN_TYPES)
        )
        for key, chunk, sides, requested_points, points, present, basis in zip(
            keys, *columns
        ):
            if selected_points := set(requested_points).intersection(points):
                row_indices = [
                    i for i, point in enumerate(points) if point in selected_points
                ]
                matrix = unpack_block(present, basis, (len(points), width))[row_indices]
                yield key, chunk, Block(
                    [points[i] for i in row_indices], tuple(sides), matrix
                )
