import math
from bisect import bisect_right
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.helpers import assert_same, collect_dicts, rows
from tests.llm.documents import (
    TextGenerator,
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    split_on_whitespace,
)
from wattsite.llm.language_model import CONTEXT_COUNT_BOUNDS, fit_weights, score_texts

HELD_OUT = "doc_id % 5 = 0"


def extract_ngrams(text, order):
    """Return each token's ``(context, token)`` n-grams, from unigrams up to ``order``."""
    tokens = [0] * (order - 1) + split_on_whitespace(lower_ascii(text)) + [1]
    return [
        [(tuple(tokens[i - n : i]), tokens[i]) for n in range(order)]
        for i in range(order - 1, len(tokens))
    ]


def count_ngrams(texts, order):
    ngrams = [
        ngram
        for text in texts
        for token_ngrams in extract_ngrams(text, order)
        for ngram in token_ngrams
    ]
    return Counter(ngrams) + Counter((context,) for context, _ in ngrams)


def reference_scores(data, order, weights):
    def is_held_out(doc_id):
        return doc_id is not None and doc_id % 5 == 0

    counts = count_ngrams(
        [text for doc_id, text in data if not is_held_out(doc_id)], order
    )
    total_tokens = counts[(),]
    vocab_size = sum(len(key) == 2 and key[0] == () for key in counts)

    def score_tokens(text, excluded_counts):
        for unigram, *higher_ngrams in extract_ngrams(text, order):
            context_counts = [
                counts[context,] - excluded_counts[context,]
                for context, _ in higher_ngrams
            ]
            bucket = sum(
                bisect_right(CONTEXT_COUNT_BOUNDS, n)
                * (len(CONTEXT_COUNT_BOUNDS) + 1) ** k
                for k, n in enumerate(context_counts)
            )
            higher_probs = [
                (counts[ngram] - excluded_counts[ngram]) / max(n, 1)
                for ngram, n in zip(higher_ngrams, context_counts)
            ]
            yield math.log10(
                weights[bucket]
                @ [
                    1 / (vocab_size + 1),
                    (counts[unigram] - excluded_counts[unigram]) / total_tokens,
                    *higher_probs,
                ]
            )

    for doc_id, text in data:
        unigram_counts = [
            counts[unigram] for unigram, *_ in extract_ngrams(text, order)
        ]
        base_score = sum(
            math.log10((count + 1) / (total_tokens + vocab_size + 1))
            for count in unigram_counts
        )
        doc_counts = count_ngrams([] if is_held_out(doc_id) else [text], order)
        scores = sum(score_tokens(text, Counter())), sum(score_tokens(text, doc_counts))
        yield doc_id, is_held_out(doc_id), len(unigram_counts), sum(
            map(bool, unigram_counts)
        ), base_score, *scores


def make_phrase_corpus(n_docs):
    generator = TextGenerator(18, vocabulary=400)
    phrases = [" ".join(generator.words(4)) for _ in range(150)]
    return [
        (doc_id, " ".join(generator.random.choices(phrases, k=8) + generator.words(2)))
        for doc_id in range(n_docs)
    ]


@pytest.mark.parametrize(
    ("order", "options"), [(3, {}), (2, {"block_bytes": 2000, "fan_out": 4})]
)
def test_scores_match_reference_implementation(spark, order, options):
    data = make_phrase_corpus(120) + make_edge_case_rows(300)
    scores_df, mixture = score_texts(
        make_documents_df(spark, data), expr(HELD_OUT), order, **options
    )
    assert mixture.weights.sum(axis=1) == pytest.approx(1)
    assert_same(
        scores_df.drop("perplexity"),
        list(reference_scores(data, order, mixture.weights)),
    )


def test_fit_weights_recovers_mixture_per_bucket():
    components = np.random.default_rng(19).dirichlet(np.full(40, 0.2), 3).T
    mixtures = np.array([[0.1, 0.7, 0.2], [0.2, 0.1, 0.7]])
    counts = 1e6 * (components @ mixtures.T).T.ravel()
    weights = fit_weights(
        np.repeat([1, 5], 40), np.vstack([components] * 2), counts, order=2
    )
    assert weights[[1, 5]] == pytest.approx(mixtures, abs=0.005) and weights[0, 2] == 0


def test_held_out_text_scores_above_unigram_baseline_and_reversed_text(spark):
    data = make_phrase_corpus(500)
    reversed_data = [
        (1000 + doc_id, " ".join(text.split()[::-1])) for doc_id, text in data[::5]
    ]
    scores_df, _ = score_texts(
        make_documents_df(spark, data + reversed_data), expr(HELD_OUT)
    )
    scores_by_id = {row["doc_id"]: row for row in collect_dicts(scores_df)}
    for doc_id, _ in data[::5]:
        assert (
            scores_by_id[doc_id]["score"]
            > max(
                scores_by_id[doc_id]["base_score"], scores_by_id[1000 + doc_id]["score"]
            )
            + 10
        )


@pytest.mark.parametrize("data", [[], [(5, "only held out")]])
def test_empty_training_set(spark, data):
    scores_df, mixture = score_texts(make_documents_df(spark, data), expr(HELD_OUT))
    assert mixture.train_tokens == 0 and rows(scores_df) == [
        (5, True, 4, 0, 0.0, 0.0, 0.0, 1.0)
    ] * len(data)
