"""Sum counts by key across many count tables and return to each table the totals for its keys.

Each table is built from one row and has sorted 64-bit keys. Tables are partitioned by key range,
and each range's task sums the counts it receives and responds with totals in request order. A key
is therefore shuffled once per table regardless of its frequency, takes about six bytes, and is
omitted from the response.

With more than ``fan_out`` tables, aggregation is hierarchical: groups of tables (the ``team``
column) first merge their ranges, and the merged tables are aggregated recursively. At any scale,
messages stay large and no task holds more than about one table's worth of data.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from wattsite.llm.batches import (
    arrow_schema,
    rows_to_columns,
    map_batches,
    lengths_to_offsets,
    record_batch,
    run_start_mask,
)
from wattsite.operators.staging import stage

_REQUEST_SCHEMA = "scope long, member long, keys binary, counts binary"
_RESPONSE_SCHEMA = "scope long, member long, totals binary"


class CountTable(NamedTuple):
    """Distinct 64-bit keys in ascending order, and a count for each."""

    keys: np.ndarray
    counts: np.ndarray


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers, splitting them into byte planes so that small values compress well."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    value_bytes[:, : len(planes)] = planes.T
    return value_bytes.view("<u8").ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed))


def compute_total_counts(
    df: DataFrame,
    build_table: Callable[[dict], CountTable],
    n_members: int,
    fan_out: int = 1024,
    used_bits: int = 0,
) -> DataFrame:
    """Return each row's ``scope``, ``member`` and the packed scope-wide ``totals`` for its table's keys.

    ``n_members`` is the approximate number of rows per scope. Keys must be uniformly distributed
    hashes whose leading ``used_bits`` bits are constant within a scope. ``fan_out`` must be a power of two.
    """
    bits = (min(max(n_members, 2), fan_out) - 1).bit_length()
    n_groups = -(-n_members // fan_out)

    def build_requests(batch: pa.RecordBatch) -> list:
        return rows_to_columns(
            part
            for row in batch.to_pylist()
            for part in _partition_by_key_range(row, build_table(row), bits, used_bits)
        )

    requests = map_batches(df, build_requests, _REQUEST_SCHEMA)
    if n_groups <= 1:
        schema = arrow_schema(_RESPONSE_SCHEMA)
        responses = requests.groupBy("scope").applyInArrow(
            lambda scope_requests: _build_responses(scope_requests, None, schema),
            _RESPONSE_SCHEMA,
        )
    else:
        responses = _aggregate_across_groups(
            requests, n_groups, fan_out, used_bits + bits
        )

    by_table = responses.groupBy(shiftright("scope", bits).alias("scope"), "member")
    ordered = by_table.agg(
        sort_array(collect_list(struct("scope", "totals")))["totals"].alias("parts")
    )
    return map_batches(ordered, _concatenate_totals, _RESPONSE_SCHEMA)


def _aggregate_across_groups(
    requests: DataFrame, n_groups: int, fan_out: int, used_bits: int
) -> DataFrame:
    request_schema = arrow_schema(_REQUEST_SCHEMA)
    response_schema = arrow_schema(_RESPONSE_SCHEMA)

    def merge_requests(group_requests: pa.Table) -> pa.Table:
        keys, counts, _ = _sum_counts(group_requests)
        row = (
            group_requests["scope"][0].as_py(),
            group_requests["team"][0].as_py(),
            pack_sorted(keys),
            pack(counts),
        )
        return pa.Table.from_batches(
            [record_batch(rows_to_columns([row]), request_schema)]
        )

    by_group = stage(
        requests.withColumn("team", pmod(xxhash64("member"), lit(n_groups)))
    ).groupBy("scope", "team")
    totals = compute_total_counts(
        by_group.applyInArrow(merge_requests, _REQUEST_SCHEMA),
        _unpack_count_table,
        n_groups,
        fan_out,
        used_bits,
    )
    return by_group.cogroup(
        totals.withColumnRenamed("member", "team").groupBy("scope", "team")
    ).applyInArrow(
        lambda group_requests, response: _build_responses(
            group_requests, unpack(response["totals"][0].as_py()), response_schema
        ),
        _RESPONSE_SCHEMA,
    )


def _unpack_count_table(row: dict) -> CountTable:
    return CountTable(unpack_sorted(row["keys"]), unpack(row["counts"]))


def _partition_by_key_range(
    row: dict, table: CountTable, bits: int, used_bits: int
) -> Iterator[tuple]:
    bounds = (table.keys << used_bits >> (64 - bits)).searchsorted(
        np.arange(2**bits + 1, dtype=np.uint64)
    )
    for partition_id, (start, end) in enumerate(pairwise(bounds)):
        if start < end:
            keys = pack_sorted(table.keys[start:end])
            counts = pack(table.counts[start:end])
            yield row["scope"] << bits | partition_id, row["member"], keys, counts


def _sum_counts(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sum counts by key. Return the distinct keys, their sums, and each request's indices into those keys."""
    key_arrays = [unpack_sorted(keys) for keys in requests["keys"].to_pylist()]
    keys, counts = np.concatenate(key_arrays), np.concatenate(
        [unpack(part) for part in requests["counts"].to_pylist()]
    )
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    is_new_key = run_start_mask(keys)
    inverse_indices = np.empty(len(keys), np.int32)
    inverse_indices[order] = np.cumsum(is_new_key) - 1
    sums = np.add.reduceat(counts[order], np.flatnonzero(is_new_key))
    return (
        keys[is_new_key],
        sums,
        np.split(
            inverse_indices,
            lengths_to_offsets([len(key_array) for key_array in key_arrays])[1:-1],
        ),
    )


def _build_responses(
    requests: pa.Table, totals: np.ndarray | None, schema: pa.Schema
) -> pa.Table:
    _, sums, indices_by_request = _sum_counts(requests)
    packed_totals = [
        pack((sums if totals is None else totals)[indices])
        for indices in indices_by_request
    ]
    id_columns = requests["scope"].to_numpy(), requests["member"].to_numpy()
    return pa.Table.from_batches([record_batch([*id_columns, packed_totals], schema)])


def _concatenate_totals(batch: pa.RecordBatch) -> list:
    packed_totals = [
        pack(np.concatenate([unpack(part) for part in parts]))
        for parts in batch["parts"].to_pylist()
    ]
    return [batch["scope"], batch["member"], packed_totals]
