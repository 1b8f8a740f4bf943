"""Check that per-task shuffle reads in correlation jobs stay bounded as the input grows."""

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import max_task_shuffle_read_bytes, rows, spark_conf
from wattsite import session
from wattsite.operators import correlation, similarity
from wattsite.operators.tile_blocks import pack_block, pack_pieces, unpack_block

POINTS, TIMES, TILE_BYTES = 192, 1000, 500_000

JOBS = [
    similarity.near_duplicate_pairs,
    correlation.correlate,
    similarity.most_correlated_peers,
    similarity.redundant_site_groups,
]


@pytest.mark.parametrize("job", JOBS)
def test_task_reads_stay_below_tile_size_with_few_shuffle_partitions(
    spark, monkeypatch, job
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    prices = spark.range(POINTS * TIMES, numPartitions=8).selectExpr(
        f"IF(id < {TIMES}, 'HB_NORTH', string(id DIV {TIMES})) AS settlement_point",
        f"timestampadd(HOUR, id % {TIMES}, TIMESTAMP_NTZ '2025-01-01 00:00:00') AS ts",
        "hash(id) / 1e7 AS price",
    )
    conf = {
        session.TILE_BYTES: TILE_BYTES,
        session.BROADCAST_BYTES: TILE_BYTES,
        "spark.sql.shuffle.partitions": 2,
    }
    with spark_conf(spark, conf):
        assert (
            0
            < max_task_shuffle_read_bytes(
                spark, lambda: rows(job(correlation.basis_chunks(prices)))
            )
            < TILE_BYTES
        )


def pack_grid(grid):
    points, slots = np.nonzero(~np.isnan(grid))
    columns = {
        "settlement_point": [f"{point:03}" for point in points],
        "chunk": np.zeros_like(slots),
    }
    return pa.Table.from_batches(
        pack_pieces(
            [pa.record_batch(columns | {"slot": slots, "basis": grid[points, slots]})]
        )
    )


def test_cent_precision_block_compresses_losslessly():
    rng = np.random.default_rng(6)
    grid = np.where(
        rng.random((100, 1024)) < 0.02, np.nan, rng.normal(0, 3, (100, 1024)).round(2)
    )
    (block,) = pack_block(pack_grid(grid), 1024).to_pylist()
    assert len(block["basis"]) < grid.nbytes / 2
    assert np.array_equal(
        unpack_block(block["present"], block["basis"], grid.shape), grid, equal_nan=True
    )


def test_packed_time_slots_add_minimal_shuffle_overhead():
    grid = np.where(np.arange(1024) % 100 == 0, np.nan, np.ones((1, 1024)))
    (piece,) = pack_grid(grid).drop_columns(["settlement_point", "chunk"]).to_pylist()
    assert len(pa.compress(b"".join(piece.values()), "lz4")) < grid.size / 2


def test_pack_block_averages_overlapping_slots_and_preserves_gaps():
    first = np.array([[np.nan, 1, 2, np.nan, 3], [4, np.nan, np.nan, np.nan, np.nan]])
    second = np.array([[7, np.nan, 4, np.nan, np.nan], [np.nan, np.nan, np.nan, 5, 6]])
    (block,) = pack_block(
        pa.concat_tables([pack_grid(first), pack_grid(second)]), 5
    ).to_pylist()
    expected = [[7, 1, 3, np.nan, 3], [4, np.nan, np.nan, 5, 6]]
    assert np.array_equal(
        unpack_block(block["present"], block["basis"], first.shape),
        expected,
        equal_nan=True,
    )
