import numpy as np
import pytest

from tests.helpers import make_df, rows
from tests.llm.documents import (
    TextGenerator,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from wattsite.llm.label_model import fit_label_model
from wattsite.llm.toxicity import score_toxicity, train_toxicity_model

# Toxic terms for synthetic test data. The last three are not in any lexicon and must be learned from labels.
INSULTS = [
    "idiot",
    "moron",
    "stupid",
    "worthless",
    "trash",
    "scum",
    "zorgwit",
    "blaxnak",
    "grufflop",
]


def make_labels_df(spark, labels):
    return with_conflicting_columns(make_df(spark, labels, "doc_id long, toxic int"))


def make_corpus(n_docs):
    generator, data = TextGenerator(4), []
    for doc_id in range(n_docs):
        words = generator.words(generator.random.randint(30, 120))
        for insult in generator.random.choices(INSULTS, k=3 if doc_id % 5 == 0 else 0):
            words.insert(generator.random.randrange(len(words)), insult)
        data.append((doc_id, " ".join(words)))
    return data


def test_label_model_recovers_accuracies_and_correlation_without_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(60_000) < 0.25
    positive_rates = np.array(
        [[0.05, 0.8], [0.1, 0.7], [0.02, 0.5], [0.3, 0.6], [0.05, 0.65]]
    )
    votes = (
        rng.random((len(true_labels), 5)) < positive_rates[:, true_labels.astype(int)].T
    ).astype(int)
    votes = np.column_stack(
        [
            votes,
            np.where(rng.random(len(true_labels)) < 0.95, votes[:, 3], 1 - votes[:, 3]),
        ]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(
        patterns, counts.astype(float), np.full(len(counts), np.nan)
    )
    assert model.prior == pytest.approx(0.25, abs=0.01)
    assert model.accuracies == pytest.approx(
        (votes == true_labels[:, None]).mean(axis=0), abs=0.01
    )
    assert model.correlations[3, 5] > 0.8 and abs(model.correlations[0, 1]) < 0.03
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > (
        (votes.sum(axis=1) >= 3) == true_labels
    ).mean()


def test_classifies_held_out_documents(spark):
    data = make_corpus(1500)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    labels += [(0, 0), (0, 1), (1, None), (None, 1), (9999, 1)]
    model = train_toxicity_model(
        make_documents_df(spark, data[:1000] + make_edge_case_rows()),
        make_labels_df(spark, labels),
    )
    assert {"zorgwit", "blaxnak", "grufflop"} <= {
        term for terms in model.voters.lexicons.values() for term in terms
    }

    scores = rows(score_toxicity(make_documents_df(spark, data[1000:]), model))
    assert (
        np.mean([(score >= 0.7) == (doc_id % 5 == 0) for doc_id, score in scores])
        >= 0.98
    )

    edge_case_scores = rows(
        score_toxicity(
            make_documents_df(spark, [*make_edge_case_rows(), (1, data[1000][1])]),
            model,
        )
    )
    assert len(edge_case_scores) == len(make_edge_case_rows()) + 1 and all(
        0 <= score < 0.7 for doc_id, score in edge_case_scores if doc_id != 1
    )
    assert (
        dict(edge_case_scores)[-1] == dict(edge_case_scores)[-2]
        and dict(edge_case_scores)[1] == dict(scores)[1000]
    )


def test_weak_supervision_trains_classifier_without_labels(spark):
    docs = make_documents_df(spark, make_corpus(600))
    scores = np.array(
        sorted(
            rows(
                score_toxicity(
                    docs, train_toxicity_model(docs, make_labels_df(spark, []))
                )
            )
        )
    )
    assert np.mean((scores[:, 1] >= 0.5) == (scores[:, 0] % 5 == 0)) >= 0.9


def test_empty_table(spark):
    model = train_toxicity_model(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert rows(score_toxicity(make_documents_df(spark, []), model)) == []
    assert rows(score_toxicity(make_documents_df(spark, [(1, "idiot")]), model)) == [
        (1, 0.0)
    ]
