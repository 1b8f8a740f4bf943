import numpy as np
import pytest

from tests.helpers import assert_same, make_df, rows
from tests.llm.documents import (
    TextGenerator,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from wattsite.llm.cgk import WindowHasher
from wattsite.llm.decontamination import (
    find_closest_passage,
    contamination_report,
    drop_contaminated,
    find_leaks,
)


def make_benchmark_df(spark, items):
    return with_conflicting_columns(make_df(spark, items, "item_id long, text string"))


def reference_edit_distance(item, words, anywhere=True):
    """Return the edit distance from ``item`` to ``words``, or to their closest contiguous span if ``anywhere``."""
    row = [0 if anywhere else i for i in range(len(words) + 1)]
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(prev_row[i] + (word != item_word), prev_row[i + 1] + 1, row[-1] + 1)
            )
    return min(row) if anywhere else row[-1]


def test_closest_passage_matches_reference_edit_distance():
    rng = np.random.default_rng(11)
    for _ in range(300):
        item = rng.integers(0, 3, rng.integers(1, 9))
        words = rng.integers(0, 3, rng.integers(0, 25))
        edits, start, end = find_closest_passage(item, words)
        assert (
            edits
            == reference_edit_distance(item, words)
            == reference_edit_distance(item, words[start:end], anywhere=False)
        )


def test_embedding_is_robust_to_one_word_shift():
    words = np.random.default_rng(12).integers(1, 2**64, 121, np.uint64)
    embeddings = WindowHasher(60, range(50)).embed(
        np.array([words[:60], words[1:61], words[61:]])
    )
    shifted_distance, unrelated_distance = (
        np.median((embeddings[:, :, 0] != embeddings[:, :, i]).mean(axis=0))
        for i in (1, 2)
    )
    assert shifted_distance < 0.2 and unrelated_distance > 0.9


@pytest.mark.parametrize("block_bytes", [2**26, 400_000])
def test_recall_against_brute_force(spark, block_bytes):
    generator = TextGenerator(13)
    items = [generator.words(generator.random.randint(8, 45)) for _ in range(25)]
    texts = [
        generator.words(generator.random.randint(0, 9))
        + generator.edited(item, len(item) * edit_pct // 100)
        + generator.words(item_id % 3)
        for item_id, item in enumerate(items)
        for edit_pct in (0, 10, 20, 20, 35)
    ]
    pairs = (
        (doc_id, item_id, reference_edit_distance(item, words))
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
    )
    expected = {pair for pair in pairs if pair[2] <= len(items[pair[1]]) // 5}

    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    actual = {
        row[:3]
        for row in rows(find_leaks(docs, benchmark_df, block_bytes=block_bytes // 4))
    }
    assert actual <= expected and len(actual) >= 0.97 * len(expected) >= 97
    assert {pair for pair in expected if pair[2] == 0} <= actual


def test_long_item_is_matched_without_truncation(spark):
    generator = TextGenerator(22)
    item = generator.words(3000)
    texts = [["before"] * 70 + item, ["changed"] * 600 + item[600:], item[:2399]]
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    leaks_df = find_leaks(docs, make_benchmark_df(spark, [(1, " ".join(item))])).select(
        "doc_id", "edits", "last_word"
    )
    assert_same(leaks_df, [(0, 0, 3069), (1, 600, 2999)])


def test_handles_edge_case_rows_and_ignores_case_and_punctuation(spark):
    generator = TextGenerator(14)
    item = generator.words(20)
    filler = generator.words(50_000)
    uppercase_text = ", ".join(item).upper()
    data = [
        (1, uppercase_text),
        (1, uppercase_text),
        (2, " ".join(filler + item + item)),
    ]
    data += [(3, " ".join(item[:10])), (4, " ".join(item[10:]))]
    docs = make_documents_df(spark, data + make_edge_case_rows())
    benchmark_df = make_benchmark_df(
        spark,
        [(7, " ".join(item))] * 2
        + [(None, generator.text(4)), (8, None), (9, ""), (10, "x")],
    )

    report_rows = rows(contamination_report(docs, benchmark_df))
    leak = {"item_id": 7, "edits": 0, "first_word": 0, "last_word": 19}
    offset_leak = leak | {"first_word": 50_000, "last_word": 50_019}
    assert len(report_rows) == len(data + make_edge_case_rows())
    assert_same(
        [row for row in report_rows if row[1]],
        [(1, True, 1, [leak])] * 2 + [(2, True, 1, [offset_leak])],
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert_same(clean_df.select("doc_id", "text"), data[3:] + make_edge_case_rows())


@pytest.mark.parametrize(
    ("data", "items"),
    [([], [(1, "a " * 9)]), ([(1, None)], [(1, "a " * 9)]), ([(1, "a")], [])],
)
def test_reports_no_contamination_for_empty_or_null_input(spark, data, items):
    report_df = contamination_report(
        make_documents_df(spark, data), make_benchmark_df(spark, items)
    )
    assert rows(report_df) == [(1, False, 0, [])] * len(data)
