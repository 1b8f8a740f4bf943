from collections import Counter

import numpy as np
import pandas as pd

from tests.helpers import assert_same, make_df, rows
from tests.llm.documents import (
    TextGenerator,
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    with_conflicting_columns,
    split_on_whitespace,
)
from wattsite.llm.decision_list import Condition, Rule, first_matching_rule, learn_rules
from wattsite.llm.quality import (
    evaluate_quality,
    filter_by_quality,
    learn_quality_rules,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

# Synthetic corruptions used to generate low-quality documents.
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", "### "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " ".join(word * 6 for word in text.split()),
]


def reference_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_labels_df(spark, labels):
    return with_conflicting_columns(make_df(spark, labels, "doc_id long, quality int"))


def test_counts_match_python_reference(spark):
    generator = TextGenerator(5)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "\n",
        "a\r\n",
        " \n",
        "#<",
        "🔋",
        "\xa0",
        "\x0b",
        "1 2 3 4 5 6 7 8 ",
    ]
    texts = [
        "".join(generator.random.choices(fragments, k=generator.random.randint(0, 90)))
        for _ in range(400)
    ]
    distinct_words = [f"w{n}" for n in range(60)]
    texts += [
        " ".join(distinct_words[:size] + distinct_words[:9])
        for size in (10, 11, 50, 51)
    ]
    texts += ["a " * size for size in (7, 8, 9)]
    data = [*enumerate(texts), *make_edge_case_rows()]
    quality_df = evaluate_quality(make_documents_df(spark, data), [])
    assert_same(
        quality_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *reference_counts(text)) for doc_id, text in data],
    )


def test_sequential_covering_learns_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(6)
    examples = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = examples.eval("(a > 0.7 and b <= 0.4) or c > 0.9").to_numpy()
    noisy_labels = true_labels ^ (rng.random(len(true_labels)) < 0.03)
    rules = learn_rules(
        {name: examples[name].to_numpy()[:3000] for name in examples},
        noisy_labels[:3000],
    )

    predictions = examples.eval(
        " or ".join(f"({rule.sql().lower()})" for rule in rules)
    ).to_numpy()
    assert (predictions == true_labels)[3000:].mean() >= 0.98
    assert {
        frozenset(condition.feature for condition in rule.conditions)
        for rule in rules[:2]
    } == {
        frozenset("ab"),
        frozenset("c"),
    }
    assert learn_rules({"a": np.ones(50)}, np.arange(50) % 2 == 0) == []


def test_reports_first_matching_rule(spark):
    above_threshold = (Condition("id", True, 2.5),)
    within_range = (Condition("id", True, 0.5), Condition("id", False, 9.0))
    rules = [
        Rule(conditions, support=1, precision=1.0)
        for conditions in (above_threshold, within_range)
    ]
    assert rows(spark.range(0, 5, 2).select(first_matching_rule(rules))) == [
        (None,),
        ("id > 0.5 AND id <= 9.0",),
        ("id > 2.5",),
    ]


def test_learned_rules_drop_unseen_low_quality_documents_and_keep_clean_ones(spark):
    generator = TextGenerator(7)
    texts = [generator.text(generator.random.randint(6, 20)) for _ in range(720)]
    data = [
        (n, TEXT_CORRUPTIONS[n % 3](text) if n % 4 == 0 else text)
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(360)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (9999, 0),
    ]
    docs = make_documents_df(spark, data + make_edge_case_rows())
    filtered_df = filter_by_quality(
        docs, learn_quality_rules(docs, make_labels_df(spark, labels))
    )

    assert filtered_df.columns == docs.columns and not any(
        operator in get_physical_plan(filtered_df)
        for operator in ("Python", "Arrow", "Pandas")
    )
    expected = [row for row in data if row[0] % 4] + [
        row for row in make_edge_case_rows() if not reference_counts(row[1])[-1]
    ]
    assert_same(filtered_df.select("doc_id", "text"), expected)


def test_long_document_is_not_rejected_for_low_lexical_diversity(spark):
    generator = TextGenerator(23)
    repetitive_texts = [
        " ".join(generator.random.choices(generator.words(12), k=120))
        for _ in range(60)
    ]
    texts = (
        repetitive_texts
        + [" ".join(generator.words(120)) for _ in range(60)]
        + [" ".join(generator.words(60_000))]
    )
    docs = make_documents_df(spark, enumerate(texts))
    rules = learn_quality_rules(
        docs, make_labels_df(spark, [(n, int(n >= 60)) for n in range(120)])
    )
    assert_same(filter_by_quality(docs, rules).select("doc_id"), zip(range(60, 121)))


def test_empty_documents_or_labels_produce_no_rules(spark):
    assert (
        learn_quality_rules(
            make_documents_df(spark, make_edge_case_rows(5)), make_labels_df(spark, [])
        )
        == []
    )
    assert (
        learn_quality_rules(
            make_documents_df(spark, []), make_labels_df(spark, [(1, 0)])
        )
        == []
    )
    assert rows(evaluate_quality(make_documents_df(spark, []), [])) == []
