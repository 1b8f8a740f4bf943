from itertools import pairwise

import pyarrow as pa

from tests.helpers import assert_same, rows
from wattsite.llm.batches import BATCH_BYTES, map_batches, map_groups


def wide_rows(spark):
    return spark.range(3000, numPartitions=1).selectExpr(
        "id % 7 AS key", "repeat('x', 10000) AS text"
    )


def test_batch_size_is_bounded_in_arrow_transfer_and_in_python(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    df = wide_rows(spark.newSession())
    assert max(rows(map_batches(df, lambda batch: [[batch.nbytes]], "size long"))) <= (
        BATCH_BYTES,
    )
    assert max(rows(df.mapInArrow(get_batch_sizes, "size long"))) <= (3 * BATCH_BYTES,)


def test_groups_are_not_split_across_batches(spark):
    def count_group_rows(batch, bounds):
        return [
            batch["key"].take(bounds[:-1]),
            [end - start for start, end in pairwise(bounds)],
        ]

    counts_df = map_groups(
        wide_rows(spark), "key", count_group_rows, "key long, count long"
    )
    assert_same(counts_df, rows(wide_rows(spark).groupBy("key").count()))
