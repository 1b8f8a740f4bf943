import os
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same, rows
from tests.llm.documents import (
    TextGenerator,
    get_texts_by_id,
    make_documents_df,
    make_edge_case_rows,
    get_null_id_texts,
    split_on_whitespace,
)
from wattsite.llm import queries
from wattsite.llm.induced_sort import sort_suffixes
from wattsite.llm.spilling import MemoryBudget
from wattsite.llm.suffix_dedup import find_repeated_passages, remove_repeated_bytes


def assert_suffixes_sorted(symbols, max_lcp, memory):
    text = bytes([*symbols, 0])
    expected_order = sorted(range(len(text)), key=lambda i: text[i:])
    expected_lcp = [
        len(os.path.commonprefix([text[a : a + max_lcp], text[b : b + max_lcp]]))
        for a, b in pairwise(expected_order)
    ]
    suffix_array, lcp_array = sort_suffixes(
        np.array(list(text), np.uint16), 256, max_lcp, memory
    )
    assert (
        suffix_array.tolist() == expected_order
        and lcp_array[1:].tolist() == expected_lcp
    )


def reference_removal(texts, window):
    texts = {doc_id: text.encode() for doc_id, text in texts.items()}
    ngram_counts = Counter(
        data[i : i + window]
        for data in texts.values()
        for i in range(len(data) - window + 1)
    )
    for doc_id, data in texts.items():
        duplicate_mask = np.zeros(len(data), bool)
        for i in range(len(data) - window + 1):
            duplicate_mask[i : i + window] |= ngram_counts[data[i : i + window]] > 1
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def reference_passages(texts, window):
    texts = {doc_id: tuple(split_on_whitespace(text)) for doc_id, text in texts.items()}
    ngram_counts = Counter(
        words[i : i + window]
        for words in texts.values()
        for i in range(len(words) - window + 1)
    )
    for doc_id, words in texts.items():
        duplicate_mask = np.zeros(len(words), bool)
        for i in range(len(words) - window + 1):
            duplicate_mask[i : i + window] |= ngram_counts[words[i : i + window]] > 1
        if runs := [
            list(run)
            for is_duplicate, run in groupby(
                range(len(words)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]:
            yield doc_id, [{"start": run[0], "end": run[-1] + 1} for run in runs]


def assert_passages_found(spark, data, window, **options):
    assert_same(
        find_repeated_passages(make_documents_df(spark, data), window, **options),
        reference_passages(get_texts_by_id(data), window),
    )


def assert_repeats_removed(spark, data, window, **options):
    null_id_rows = [
        (None, len(text.encode()), [], text.encode())
        for text in get_null_id_texts(data)
    ]
    result = remove_repeated_bytes(make_documents_df(spark, data), window, **options)
    assert_same(
        result, [*reference_removal(get_texts_by_id(data), window), *null_id_rows]
    )


@settings(deadline=None, max_examples=150, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 5),
    st.integers(1, 30),
    st.sampled_from([3, 16, 4096]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(pattern, repeats, max_lcp, block_size):
    assert_suffixes_sorted(pattern * repeats, max_lcp, MemoryBudget(block=block_size))


def test_suffix_sort_spills_to_disk_when_over_memory_budget(monkeypatch, tmp_path):
    spill_files = []
    open_spill_file = MemoryBudget.spill_file
    monkeypatch.setattr(
        MemoryBudget,
        "spill_file",
        lambda memory: spill_files.append(open_spill_file(memory)) or spill_files[-1],
    )
    symbols = np.random.default_rng(8).integers(1, 5, 4000).tolist()
    assert_suffixes_sorted(
        symbols + [1] * 700 + symbols,
        400,
        MemoryBudget(block=128, resident_bytes=512, folder=str(tmp_path)),
    )
    assert len(spill_files) > 10 and all(file.closed for file in spill_files)


@pytest.mark.parametrize("window", [1, 9, 400])
def test_byte_dedup_matches_brute_force_reference(spark, window):
    generator = TextGenerator(9)
    source = generator.text(60)
    repeated_text = generator.text(9)
    starts = [generator.random.randrange(len(source)) for _ in range(30)]
    texts = [
        generator.text(2)
        + source[start : start + generator.random.randint(350, 700)]
        + generator.text(1)
        for start in starts
    ]
    ascii_text = "".join(generator.random.choices("abcdefgh", k=1200))
    texts += [
        repeated_text + "|" + repeated_text,
        "é" * 200,
        "ö" * 201,
        "ab" * 201,
        f"1{ascii_text[:400]}1",
        f"2{ascii_text[:400]}2",
    ]
    texts += [
        f"3{ascii_text[400:799]}3",
        f"4{ascii_text[400:799]}4",
        ascii_text[800:1000],
        ascii_text[1000:],
        ascii_text[800:],
    ]
    assert_repeats_removed(
        spark, [*enumerate(texts), *make_edge_case_rows(1200)], window
    )


def test_sharded_byte_dedup_is_exact_on_skewed_data(spark, strained):
    generator = TextGenerator(10)
    passage = generator.text(5)[:70]
    suffixes = [generator.sentence() for _ in range(150)]
    texts = [
        generator.sentence() + passage + generator.random.choice(suffixes)
        for _ in range(300)
    ]
    data = list(enumerate(texts + texts[:1] * 200))
    assert_repeats_removed(
        spark,
        data,
        100,
        shard_bytes=8000,
        memory=MemoryBudget(block=2048, resident_bytes=4096),
    )


def test_does_not_spill_when_checkpoint_dir_is_not_mounted(spark, monkeypatch):
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: "hdfs://cluster/checkpoints"
    )
    assert_repeats_removed(
        spark, make_edge_case_rows(50), 9, memory=MemoryBudget(resident_bytes=0)
    )


def test_empty_table(spark):
    assert rows(remove_repeated_bytes(make_documents_df(spark, []))) == []


@pytest.mark.parametrize("window", [2, 51])
def test_passage_detection_matches_brute_force_reference(spark, window):
    generator = TextGenerator(11)
    source = generator.words(600)
    repeated_text = generator.text(9)
    starts = [generator.random.randrange(len(source)) for _ in range(30)]
    excerpts = [
        generator.random.choice([" ", "\n", " \t"]).join(
            source[start : start + 45 + start % 40]
        )
        for start in starts
    ]
    texts = [
        f"{generator.text(2)} {excerpt} {generator.text(1)}" for excerpt in excerpts
    ]
    texts += [
        f"{repeated_text} | {repeated_text}",
        "é " * 51,
        "ö " * 52,
        *(f"{n} " + "a\xa0b\x1c🔋\x00 c " * 26 for n in range(2)),
    ]
    assert_passages_found(
        spark, [*enumerate(texts), *make_edge_case_rows(1200)], window
    )


def test_sharded_passage_detection_is_exact_on_skewed_data(spark, strained):
    generator = TextGenerator(12)
    passage = " ".join(generator.words(6))
    suffixes = [generator.sentence() for _ in range(150)]
    texts = [
        f"{generator.sentence()} {passage} {generator.random.choice(suffixes)}"
        for _ in range(300)
    ]
    data = list(enumerate(texts + texts[:1] * 200))
    assert_passages_found(
        spark,
        data,
        9,
        shard_words=800,
        memory=MemoryBudget(block=256, resident_bytes=512),
    )


def test_texts_with_fewer_words_than_window_have_no_passages(spark):
    assert_passages_found(spark, [(1, "y" * 500), (2, "y" * 500), (3, " " * 500)], 51)


def test_reports_passages_over_fifty_words_even_below_byte_removal_threshold(
    spark, tmp_path
):
    above_threshold, at_threshold = (
        " ".join(f"{letter}{n}" for n in range(count))
        for letter, count in (("a", 51), ("b", 50))
    )
    long_passage = " ".join(f"lengthy{n}" for n in range(60))
    texts = [
        f"one {above_threshold} two",
        f"three {above_threshold}",
        f"four {at_threshold} five",
        f"six {at_threshold}",
        long_passage,
        long_passage,
        None,
    ]
    make_documents_df(
        spark, [*enumerate(texts), (None, above_threshold)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    report = queries.repeated_bytes_and_words(spark, str(tmp_path))
    assert report.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "n_repeated_words",
    ]
    expected = [
        (0, 0, 51),
        (1, 0, 51),
        (2, 0, 0),
        (3, 0, 0),
        (4, len(long_passage), 60),
        (5, len(long_passage), 60),
        (6, 0, 0),
    ]
    assert_same(
        report.select("doc_id", "n_removed", "n_repeated_words"),
        [*expected, (None, 0, 0)],
    )
