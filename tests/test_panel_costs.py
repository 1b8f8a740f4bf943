"""Disk usage and partition sizes of a large cached panel."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.helpers import rows, spark_conf
from wattsite import price_panel, session


def make_hourly_prices(spark, points, times=500):
    return spark.range(points * times).selectExpr(
        f"string(id DIV {times}) AS settlement_point",
        f"timestampadd(HOUR, id % {times}, TIMESTAMP_NTZ '2025-01-01 00:00:00') AS ts",
        "id AS seq",
        "hash(id) / 1e7 AS price",
    )


def get_cached_rdd(panel):
    return (
        panel.rows.select("*")
        ._jdf.queryExecution()
        .optimizedPlan()
        .cacheBuilder()
        .cachedColumnBuffers()
    )


def list_shuffle_files(spark, rdd):
    while (
        dependency := rdd.dependencies().head()
    ).getClass().getSimpleName() != "ShuffleDependency":
        rdd = dependency.rdd()
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return [
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob(f"*/shuffle_{dependency.shuffleId()}_*")
    ]


def test_large_panel_drops_shuffle_files_and_recovers_from_cache_loss(spark):
    prices = make_hourly_prices(spark, 20)
    with price_panel(prices).cached() as small_panel:
        assert list_shuffle_files(spark, get_cached_rdd(small_panel))
    with spark_conf(spark, {session.PARTITION_ROWS: 5000}), price_panel(
        prices
    ).cached() as large_panel:
        assert not list_shuffle_files(spark, get_cached_rdd(large_panel))
        spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
            get_cached_rdd(large_panel).id(), True
        )
        assert sorted(rows(large_panel.rows)) == sorted(rows(prices))


@pytest.mark.parametrize("points", [400, 1600])
def test_partition_size_stays_bounded_as_input_grows(spark, points):
    skewed_key = expr("IF(seq % 10 = 0, 'LZ_WEST', settlement_point)")
    prices = make_hourly_prices(spark, points, times=100).withColumn(
        "settlement_point", skewed_key
    )
    limits = {session.PARTITION_ROWS: 4000, session.TASK_ROWS: 400}
    with spark_conf(spark, limits), price_panel(prices).cached() as panel:
        partition_sizes = [
            size for _, size in rows(panel.rows.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == points * 100 and max(partition_sizes) < 2 * 4000
