"""Near-duplicate detection using MinHash LSH, odd sketches and exact verification of every edge.

1. Documents with identical shingle sets are collapsed into a single representative.
2. Representatives that share a band go into the same bucket. Large buckets are split into blocks,
   and a task compares the odd sketches in one *tile* (a pair of blocks) at a time.
3. The first pass searches only within two blocks per document. This connects most of each group
   of near duplicates, with work linear in the group's size.
4. The second pass exhaustively searches the buckets that still span multiple components for
   cross-component pairs. A bucket's largest component is never compared with itself.

Candidate pairs are never materialized as rows. Each document is assigned a ``home`` block, and its
text is shuffled once per home block in which it has a candidate match. Candidates are verified on
the full shingle sets, and only edges that merge two components are returned. Bucket sizes are not
capped, and no edge is accepted on an estimate alone.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    sort_array,
    struct,
    xxhash64,
)

from wattsite.errors import InvalidOptionsError
from wattsite.llm.batches import (
    rows_to_columns,
    map_batches,
    map_groups,
    lengths_to_offsets,
    batch_to_rows,
)
from wattsite.llm.corpus import (
    deduplicate_by_id,
    select_unique_texts,
    exclude_documents,
)
from wattsite.llm.odd_sketch import SketchPlan, hamming_distances
from wattsite.llm.shingles import hashed_shingles, numbered_shingles
from wattsite.operators.components import connected_components
from wattsite.operators.joins import skew_aware_join
from wattsite.operators.staging import (
    broadcast_if_small,
    shuffles_released,
    size_of,
    stage,
)
from wattsite.session import TASK_ROWS, get_shuffle_parallelism, get_setting

# A document occupies one slot in a block, plus one more per this many bytes of text.
_SLOT_BYTES = 8192
_MEMBER_COLUMNS = ["doc_id", "home", "component", "n_shingles", "sketch"]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    plan: SketchPlan = SketchPlan(),
    block_places: int = 512,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Shingles are a document's distinct sequences of ``shingle_words`` ASCII-lowercased words; a
    shorter text is a single shingle. Documents are connected if their shingle sets have a Jaccard
    similarity of at least ``plan.percent``. ``component_id`` is the smallest id in the connected
    component, and that document is kept. A block holds about ``block_places`` documents, or fewer
    if they are long.

    Texts are never truncated. A text that is null or has no words matches nothing. Rows that share
    an id are deduplicated, keeping the text that sorts last. A row without an id has no component
    and is kept. Empty input returns no rows, and other columns are ignored.
    """
    if min(shingle_words, block_places) < 1:
        raise InvalidOptionsError(
            "A shingle needs at least one word, and a block at least one place."
        )
    texts = select_unique_texts(docs)

    def find_edges(tiles: DataFrame) -> DataFrame:
        candidates = texts.join(
            broadcast_if_small(_find_candidate_partitions(tiles, plan)), "doc_id"
        )
        candidate_tiles = _assign_tiles(
            candidates.withColumn("other", explode("partner_homes")),
            "0",
            "home",
            "text",
        )
        verify_pairs = partial(_verify_candidate_pairs, plan=plan, width=shingle_words)
        return map_groups(candidate_tiles, "tile", verify_pairs, "node long, root long")

    with shuffles_released(docs.sparkSession):
        schema = "doc_id long, places int, n_shingles long, set_hash binary, bands array<long>, sketch binary"
        signatures = stage(
            map_batches(
                texts,
                partial(_compute_signatures, plan=plan, width=shingle_words),
                schema,
            )
        )
        equal_sets = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0").groupBy(
            "set_hash"
        )
        equal_sets = equal_sets.agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        ).filter("copies > 1")
        doc_nodes = skew_aware_join(
            signatures, equal_sets, ["set_hash"], "left", "copies"
        ).withColumn("node", expr("IF(first_id < doc_id, first_id, doc_id)"))
        members = _find_bucket_members(
            doc_nodes.filter("node = doc_id AND n_shingles > 0"), block_places
        )
        roots = _find_connected_components(find_edges(_build_initial_tiles(members)))
        roots = _find_connected_components(
            roots.union(
                find_edges(_build_cross_component_tiles(members, roots, block_places))
            )
        )

    doc_components = skew_aware_join(
        doc_nodes.select("doc_id", "n_shingles", "node"), roots, ["node"], "left"
    )
    return doc_components.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, node) AS component_id",
        "doc_id <=> coalesce(root, node) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, plan: SketchPlan = SketchPlan()
) -> DataFrame:
    """Return one row, with all its columns, for each document that ``find_near_duplicate_groups`` keeps."""
    return exclude_documents(
        deduplicate_by_id(docs),
        find_near_duplicate_groups(docs, shingle_words, plan).filter("NOT kept"),
    )


def _compute_signatures(batch: pa.RecordBatch, plan: SketchPlan, width: int) -> list:
    shingle_sets = hashed_shingles(batch["text"], width)
    signatures = plan.minhash(shingle_sets)
    bands = plan.band_keys(signatures)
    return [
        batch["doc_id"],
        1 + pc.binary_length(batch["text"]).to_numpy() // _SLOT_BYTES,
        [len(shingles) for shingles in shingle_sets],
        [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        pa.FixedSizeListArray.from_arrays(bands.ravel(), bands.shape[1]),
        [sketch.tobytes() for sketch in plan.sketches(signatures)],
    ]


def _find_bucket_members(representatives: DataFrame, block_places: int) -> DataFrame:
    """Return the documents that share a bucket, with their ``buckets`` sorted largest first.

    Buckets with identical members are deduplicated.
    """
    banded = representatives.select(
        "doc_id", "places", explode("bands").alias("bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        count("*").alias("size"),
        F.sum("places").alias("load"),
        bit_xor(xxhash64("doc_id")).alias("members"),
    )
    unique_buckets = (
        buckets.filter("size > 1")
        .groupBy("size", "load", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    bucket_info = struct(
        "size", "bucket", ceil(col("load") / block_places).alias("blocks")
    )
    doc_buckets = skew_aware_join(
        banded, unique_buckets.drop("members"), ["bucket"], frequency="size"
    ).groupBy("doc_id")
    doc_buckets = doc_buckets.agg(
        sort_array(collect_list(bucket_info), asc=False).alias("buckets")
    )
    return stage(
        representatives.select("doc_id", "n_shingles", "sketch").join(
            broadcast_if_small(doc_buckets), "doc_id"
        )
    )


def _random_block_sql(bucket: str, seed: int) -> str:
    """Build the SQL for a document's block id in a bucket. Each seed splits a multi-block bucket differently."""
    salt = f"IF({bucket}.blocks > 1, 2 * pmod(xxhash64(doc_id, {seed}), {bucket}.blocks) + {seed}, 0)"
    return f"xxhash64({bucket}.bucket, {salt})"


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign each document to one block in each of its two largest buckets, and pair each block with itself."""
    block_exprs = _random_block_sql("buckets[0]", 0), _random_block_sql(
        "buckets[least(1, size(buckets) - 1)]", 1
    )
    doc_blocks = members.withColumn(
        "home", expr(f"explode(array_distinct(array({', '.join(block_exprs)})))")
    )
    return _assign_tiles(
        doc_blocks.withColumns({"component": col("doc_id"), "other": col("home")}),
        "0",
        "home",
    )


def _build_cross_component_tiles(
    members: DataFrame, roots: DataFrame, block_places: int
) -> DataFrame:
    """Build tiles that cover every cross-component pair within each bucket.

    Documents outside the bucket's largest component are assigned to the first blocks, and only
    tiles that include one of those blocks are generated.
    """
    assignments = members.join(
        broadcast_if_small(roots), expr("doc_id = node"), "left"
    ).withColumns(
        {
            "home": expr(_random_block_sql("buckets[0]", 0)),
            "component": coalesce("root", "doc_id"),
        }
    )
    assignments = assignments.select(
        *_MEMBER_COLUMNS, explode("buckets.bucket").alias("bucket")
    )
    component_sizes = (
        assignments.groupBy("bucket", "component").count().groupBy("bucket")
    )
    bucket_stats = component_sizes.agg(
        F.sum("count").alias("size"), F.max(struct("count", "component")).alias("main")
    )
    multi_component_buckets = bucket_stats.filter("main.count < size").selectExpr(
        "bucket",
        "size",
        "main.component AS main",
        f"ceil((size - main.count) / {block_places}) AS outer_blocks",
        f"ceil(main.count / {block_places}) AS main_blocks",
    )
    doc_hash = "xxhash64(doc_id)"
    block_pairs = skew_aware_join(
        assignments, multi_component_buckets, ["bucket"], frequency="size"
    ).selectExpr(
        "*",
        f"IF(component = main, outer_blocks + pmod({doc_hash}, main_blocks), pmod({doc_hash}, outer_blocks)) AS block",
        "explode(sequence(0, outer_blocks + IF(component = main, 0, main_blocks) - 1)) AS other",
    )
    return _assign_tiles(block_pairs, "bucket", "block")


def _assign_tiles(
    df: DataFrame, scope: str, block_col: str, *extra_cols: str
) -> DataFrame:
    """Assign each row the ``tile`` key for its (``block_col``, ``other``) block pair, and flag its sides of the tile."""
    tile_expr = (
        f"xxhash64({scope}, least({block_col}, other), greatest({block_col}, other))"
    )
    side_exprs = f"{block_col} <= other AS is_left", f"{block_col} >= other AS is_right"
    return df.selectExpr(
        f"{tile_expr} AS tile", *side_exprs, *_MEMBER_COLUMNS, *extra_cols
    )


def _find_candidate_pairs(
    batch: pa.RecordBatch, bounds: np.ndarray, plan: SketchPlan
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each tile's left and right row indices and a mask of its cross-component candidate pairs."""
    is_left, is_right, components, sizes = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("is_left", "is_right", "component", "n_shingles")
    )
    sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint64).reshape(
        len(batch), -1
    )
    threshold = plan.max_distance()
    for start, end in pairwise(bounds):
        left = start + np.flatnonzero(is_left[start:end])
        right = start + np.flatnonzero(is_right[start:end])
        is_candidate = (
            hamming_distances(sketches[left], sketches[right]) <= threshold
        ) & (components[left, None] != components[right])
        # Length filter: the ratio of the set sizes is an upper bound on their Jaccard similarity.
        min_sizes = np.minimum.outer(sizes[left], sizes[right])
        max_sizes = np.maximum.outer(sizes[left], sizes[right])
        yield left, right, is_candidate & (100 * min_sizes >= plan.percent * max_sizes)


def _find_candidate_partitions(tiles: DataFrame, plan: SketchPlan) -> DataFrame:
    """Return the members that have a candidate match in any tile, with the distinct home blocks of those matches."""

    def find_partner_blocks(batch: pa.RecordBatch, bounds: np.ndarray) -> list:
        home_blocks = batch["home"].to_numpy()
        matches = {}
        for left, right, is_candidate in _find_candidate_pairs(batch, bounds, plan):
            for rows, partner_rows, mask in (
                (left, right, is_candidate),
                (right, left, is_candidate.T),
            ):
                for i in np.flatnonzero(mask.any(axis=1)):
                    matches.setdefault(int(rows[i]), set()).update(
                        home_blocks[partner_rows[mask[i]]].tolist()
                    )
        return (
            [
                *batch.select(_MEMBER_COLUMNS).take(list(matches)).columns,
                list(map(list, matches.values())),
            ]
            if matches
            else []
        )

    schema = "doc_id long, home long, component long, n_shingles long, sketch binary, homes array<long>"
    partners = map_groups(tiles, "tile", find_partner_blocks, schema).groupBy(
        _MEMBER_COLUMNS
    )
    return partners.agg(
        array_distinct(flatten(collect_set("homes"))).alias("partner_homes")
    )


def _verify_candidate_pairs(
    batch: pa.RecordBatch, bounds: np.ndarray, plan: SketchPlan, width: int
) -> list:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs already in the same component."""
    doc_ids = batch["doc_id"].to_pylist()
    components = batch["component"].to_numpy().copy()
    shingle_sets = numbered_shingles(batch["text"], width)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    in_current_doc = np.zeros(max(shingles[-1] for shingles in shingle_sets) + 1, bool)
    edges = []
    for (start, end), (left, right, is_candidate) in zip(
        pairwise(bounds), _find_candidate_pairs(batch, bounds, plan)
    ):
        tile_components = components[start:end]
        for row, mask in zip(left, is_candidate):
            candidates = right[mask & (components[right] != components[row])]
            if not len(candidates):
                continue
            in_current_doc[shingle_sets[row]] = True
            is_shared = in_current_doc[
                np.concatenate([shingle_sets[other] for other in candidates])
            ]
            in_current_doc[shingle_sets[row]] = False
            overlap = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            for other in candidates[
                100 * overlap
                >= plan.percent * (sizes[row] + sizes[candidates] - overlap)
            ]:
                if components[other] != components[row]:
                    tile_components[tile_components == components[other]] = components[
                        row
                    ]
                    edges.append((doc_ids[row], doc_ids[other]))
    return rows_to_columns(edges)


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component ``root``. Contracting each partition first saves most global passes."""
    spark, edges = edges.sparkSession, stage(edges)
    num_tasks = max(1, math.ceil(size_of(edges).rows / get_setting(spark, TASK_ROWS)))
    partitioned_edges = edges.repartition(
        min(num_tasks, get_shuffle_parallelism(spark))
    )
    return connected_components(
        partitioned_edges.mapInArrow(_contract_edges, "node long, root long")
    )


def _contract_edges(
    batches: Iterable[pa.RecordBatch], max_nodes: int = 1_000_000
) -> Iterator[pa.RecordBatch]:
    """Yield node-to-root edges with the same components, using union-find on up to about ``max_nodes`` at a time."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    def flush_edges() -> pa.RecordBatch:
        nodes = list(parents)
        columns = [
            pa.array(nodes, pa.int64()),
            pa.array(map(find_root, nodes), pa.int64()),
        ]
        parents.clear()
        return pa.record_batch(columns, names=["node", "root"])

    for batch in batches:
        for edge in batch_to_rows(batch):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
        if len(parents) > max_nodes:
            yield flush_edges()
    yield flush_edges()
