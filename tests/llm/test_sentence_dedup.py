from itertools import combinations, pairwise

import pytest

from tests.helpers import assert_same, rows
from tests.llm.documents import (
    TextGenerator,
    get_texts_by_id,
    make_documents_df,
    make_edge_case_rows,
    get_null_id_texts,
)
from wattsite.llm.sentence_dedup import (
    SpanRule,
    remove_repeated_sentences,
    sentence_bounds,
)


def split_sentences(text):
    return [text[start:end] for start, end in pairwise(sentence_bounds(text))]


def reference_dedup(texts, rule):
    """Deduplicate by brute force, checking every span of up to 25 sentences."""
    seen_spans = set()
    for doc_id, text in texts.items():
        sentences, duplicate_indices = split_sentences(text), set()
        words = [tuple(sentence.casefold().split()) for sentence in sentences]
        for start, end in combinations(range(len(words) + 1), 2):
            span = tuple(words[start:end]) if end - start <= 25 else ()
            n_words = sum(map(len, span))
            if n_words >= rule.long_words or (
                n_words >= rule.min_words and len(span) >= rule.sentences
            ):
                duplicate_indices.update(
                    range(start, end) if span in seen_spans else ()
                )
                seen_spans.add(span)
        deduplicated_text = "".join(
            sentence
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indices
        )
        yield doc_id, text[: sentence_bounds(text)[0]] + deduplicated_text, len(
            sentences
        ), len(duplicate_indices)


def test_detects_sentence_boundaries():
    text = '  Costs 3.5 units. "Really?" Yes!\n\nNo stop\n你好。再见'
    assert split_sentences(text) == [
        "Costs 3.5 units. ",
        '"Really?" ',
        "Yes!\n\n",
        "No stop\n",
        "你好。",
        "再见",
    ]
    assert split_sentences("") == split_sentences(" \n") == []


@pytest.mark.parametrize(
    "rule", [SpanRule(), SpanRule(sentences=2, min_words=1, long_words=12)]
)
def test_matches_brute_force_reference(spark, either_path, rule):
    generator = TextGenerator(1)
    passages = [generator.text(size) for size in (1, 2, 3, 3, 4, 8)] + [
        generator.sentence(60),
        "No. " * 30,
    ]
    passages += [passages[5].upper().replace(" ", "  ")]
    texts = (
        " ".join(
            generator.random.choice([*passages, *map(generator.text, [2] * 9)])
            for _ in range(5)
        )
        for _ in range(80)
    )
    data = [*enumerate(texts), *make_edge_case_rows(300)]
    null_id_rows = [
        (None, text, len(split_sentences(text)), 0) for text in get_null_id_texts(data)
    ]
    result = remove_repeated_sentences(make_documents_df(spark, data), rule)
    assert_same(
        result.drop("removed"),
        [*reference_dedup(get_texts_by_id(data), rule), *null_id_rows],
    )


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    generator = TextGenerator(2)
    passage = generator.text(6) + " "
    data = [
        (doc_id, f"Opening {doc_id}. {passage}Closing {doc_id}.")
        for doc_id in range(3000, 0, -1)
    ]
    result = {
        row[0]: row[1:]
        for row in rows(remove_repeated_sentences(make_documents_df(spark, data)))
    }
    assert result.pop(1) == (data[-1][1], 8, 0, [])
    assert result[25][3] == [{"start": 12, "end": 12 + len(passage)}]
    assert all(
        text == f"Opening {doc_id}. Closing {doc_id}."
        for doc_id, (text, *_) in result.items()
    )


def test_removes_duplicate_span_at_end_of_long_document(spark):
    text = TextGenerator(3).text(30_000) + " "
    docs = make_documents_df(spark, [(1, text + "".join(split_sentences(text)[:9]))])
    ((_, deduplicated_text, *counts, _),) = rows(remove_repeated_sentences(docs))
    assert deduplicated_text == text and counts == [30_009, 9]


def test_empty_table(spark):
    assert rows(remove_repeated_sentences(make_documents_df(spark, []))) == []
