from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same, rows, spark_conf
from tests.llm.documents import (
    TextGenerator,
    get_texts_by_id,
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    get_null_id_texts,
    split_on_whitespace,
)
from wattsite.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from wattsite.llm.odd_sketch import SketchPlan, hamming_distances
from wattsite.llm.shingles import hashed_shingles, numbered_shingles


def shingles(text, width):
    words = split_on_whitespace(lower_ascii(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_groups(data, width):
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in get_texts_by_id(data).items()
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for id_a, id_b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[id_a] & shingle_sets[id_b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[id_a]) + len(shingle_sets[id_b]) - overlap
        ):
            groups |= dict.fromkeys(merged := groups[id_a] | groups[id_b], merged)
    non_null_id_rows = [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]
    return non_null_id_rows + [
        (None, len(shingles(text, width)), None, True)
        for text in get_null_id_texts(data)
    ]


def make_duplicate_clusters():
    """Build a deduplication test corpus with randomly assigned ids, plus the edge-case rows.

    Includes exact duplicates, edited variants of one text, a long chain of overlapping texts,
    pairs at the similarity threshold and very short texts.
    """
    generator = TextGenerator(15)
    base_words = generator.words(150)
    chain_words = generator.words(500)
    texts = [generator.words(30)] * 40 + [
        generator.edited(base_words, n % 7) for n in range(90)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 400, 8)]
    for n in range(30):
        unique_words = [f"{n}-{i}" for i in range(53)]
        texts += [unique_words, unique_words[: 42 + n % 2]]
    texts = [" ".join(words) for words in texts]
    texts += [
        "Two Words",
        "two\twords ",
        "two words two",
        "É",
        "é",
        "a a a a",
        "a a a a a a",
        "a a a",
    ]
    return list(
        zip(generator.random.sample(range(10_000), len(texts)), texts)
    ) + make_edge_case_rows(500)


@pytest.mark.parametrize("sets_of", [hashed_shingles, numbered_shingles])
@pytest.mark.parametrize("width", [1, 3, 4])
def test_shingle_intersection_sizes_match_reference(sets_of, width):
    rng = np.random.default_rng(16)
    texts = [
        " ".join(rng.choice(["a", "A", "b", "c"], rng.integers(0, 9)))
        for _ in range(60)
    ]
    for (text_a, shingles_a), (text_b, shingles_b) in combinations(
        zip(texts, sets_of(pa.array(texts), width)), 2
    ):
        assert len(np.intersect1d(shingles_a, shingles_b)) == len(
            shingles(text_a, width) & shingles(text_b, width)
        )


@pytest.mark.parametrize(("shared", "passes"), [(950, True), (800, True), (500, False)])
def test_sketches_estimate_high_jaccard_similarity(shared, passes):
    plan = SketchPlan()
    n_exclusive = (1000 - shared) // 2
    unions = np.random.default_rng(shared).integers(0, 2**64, (100, 1000), np.uint64)
    paired_sets = unions[:, n_exclusive:], unions[:, :-n_exclusive]
    sketches_a, sketches_b = (
        plan.sketches(plan.minhash(list(sets))).view(np.uint64) for sets in paired_sets
    )
    distances = hamming_distances(sketches_a, sketches_b).diagonal()
    estimates = 1 + plan.sketch_bits / (4 * plan.samples) * np.log(
        1 - 2 * distances / plan.sketch_bits
    )
    assert np.abs(estimates - shared / 1000).mean() < 0.01 + 0.06 * (1 - shared / 1000)
    assert ((distances <= plan.max_distance()) == passes).all()


def test_groups_match_brute_force(spark):
    assert_same(
        find_near_duplicate_groups(
            make_documents_df(spark, make_duplicate_clusters()), shingle_words=4
        ),
        reference_groups(make_duplicate_clusters(), 4),
    )


def test_groups_match_brute_force_with_small_blocks_and_batches(spark, strained):
    with spark_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        assert_same(
            find_near_duplicate_groups(
                make_documents_df(spark, make_duplicate_clusters()), block_places=6
            ),
            reference_groups(make_duplicate_clusters(), 5),
        )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = TextGenerator(17).text(30)
    docs = make_documents_df(
        spark,
        [
            (5, text),
            (3, text + " more"),
            (3, text + " more"),
            (4, None),
            (6, None),
            (None, text),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same(
        deduplicated_df.select("doc_id", "text"),
        [(3, text + " more"), (4, None), (6, None), (None, text)],
    )


def test_empty_table(spark):
    assert rows(find_near_duplicate_groups(make_documents_df(spark, []))) == []
