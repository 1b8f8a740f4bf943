"""Toxicity scoring with weak supervision.

1. Lexicons are mined from a small labelled set and added to the hand-written voters (labelling functions).
2. Every voter is applied to every training document. Only the count of each vote pattern is collected.
3. A generative label model estimates the voters' accuracies and correlations from those counts.
4. A logistic regression on words and lexicon hits is fitted to the label model's posteriors, so
   it also learns from unlabelled documents.

Scoring uses only the text and runs in a single pass without a shuffle.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from wattsite.llm.batches import (
    hash_strings,
    map_batches,
    lengths_to_offsets,
    run_start_mask,
)
from wattsite.llm.corpus import sample_labelled_documents, sample_by_id, select_texts
from wattsite.llm.label_model import LabelModel, fit_label_model
from wattsite.llm.toxicity_voters import LEXICONS, TokenizedBatch, Voters, mine_lexicons
from wattsite.operators.staging import broadcast_if_small, size_of, stage

_NUM_WORD_FEATURES = 2**15
# Target number of examples per task when fitting the classifier.
_EXAMPLES_PER_TASK = 8000


@dataclass(frozen=True)
class ToxicityModel:
    """The classifier's ``weights`` and ``bias``, with the voters and label model used to train it."""

    voters: Voters
    label_model: LabelModel
    weights: np.ndarray | None
    bias: float


class _SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text and entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    reg_param: float = 0.002,
) -> ToxicityModel:
    """Train a toxicity model on ``docs``. ``labels`` (``doc_id``, ``toxic``) may cover few or none of them.

    The label model is fitted on the votes for all documents. Lexicons are mined from at most
    ``max_examples`` labelled documents. The classifier is fitted on up to that many documents with
    posterior labels, using elastic net (mostly L1) regularization of strength ``reg_param``.
    Null labels are ignored, and conflicting labels for an id resolve to 1.
    """
    texts = select_texts(docs)
    voters = Voters(
        LEXICONS
        | mine_lexicons(sample_labelled_documents(texts, labels, "toxic", max_examples))
    )
    known_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).cast("double").alias("known")
    )
    known_labels = broadcast_if_small(known_labels)

    def compute_votes(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            [
                doc_votes.tobytes()
                for doc_votes in voters.votes(voters.read(batch["text"]))
            ],
        ]

    votes = map_batches(texts, compute_votes, "doc_id long, votes binary").join(
        known_labels, "doc_id", "left"
    )
    label_model = _fit_on_vote_patterns(votes, len(voters.names))

    def build_examples(batch: pa.RecordBatch) -> list:
        tokenized = voters.read(batch["text"])
        posterior = pa.array(label_model.posterior(voters.votes(tokenized)))
        return [
            _to_sparse_vectors(_extract_features(tokenized), len(batch)),
            batch["known"].fill_null(posterior),
        ]

    sampled_ids = broadcast_if_small(sample_by_id(texts.select("doc_id"), max_examples))
    sampled_docs = (
        texts.join(sampled_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    schema = StructType().add("features", VectorUDT()).add("belief", "double")
    training_examples = stage(
        map_batches(
            sampled_docs.join(known_labels, "doc_id", "left"), build_examples, schema
        )
    )
    return ToxicityModel(
        voters, label_model, *_fit_classifier(training_examples, reg_param)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1, computed over each document's full text.

    Each input row produces one output row, including duplicates, very long texts and null ids. Identical
    texts get the same score, and null text is treated as empty. Empty input returns no rows, and other
    columns are ignored. A model trained on no documents scores every row 0.
    """
    if model.weights is None:
        return select_texts(docs).select("doc_id", lit(0.0).alias("score"))

    def score_batch(batch: pa.RecordBatch) -> list:
        rows, columns, values, _ = _extract_features(model.voters.read(batch["text"]))
        log_odds = model.bias + np.bincount(
            rows, model.weights[columns] * values, len(batch)
        )
        return [batch["doc_id"], (1 + np.tanh(log_odds / 2)) / 2]

    return map_batches(select_texts(docs), score_batch, "doc_id long, score double")


def _fit_on_vote_patterns(votes: DataFrame, num_voters: int) -> LabelModel:
    """Fit the label model on vote pattern counts. The rows collected are bounded by the voter count, not the corpus size."""
    patterns = sorted(
        votes.groupBy("votes", coalesce("known", lit(-1.0)).alias("known"))
        .count()
        .collect()
    )
    vote_matrix = np.array([list(row.votes) for row in patterns], np.int64).reshape(
        -1, num_voters
    )
    labels = np.array([row.known if row.known >= 0 else np.nan for row in patterns])
    return fit_label_model(
        vote_matrix, np.array([row["count"] for row in patterns], float), labels
    )


def _extract_features(tokenized: TokenizedBatch) -> _SparseFeatures:
    """Build L2-normalized hashed word-presence features, followed by hit counts and densities per lexicon and pattern."""
    word_buckets = (hash_strings(tokenized.spellings) % _NUM_WORD_FEATURES).astype(
        np.int64
    )
    flat_indices = np.sort(
        tokenized.owners * _NUM_WORD_FEATURES + word_buckets[tokenized.words]
    )
    rows, columns = np.divmod(
        flat_indices[run_start_mask(flat_indices)], _NUM_WORD_FEATURES
    )
    values = 1 / np.sqrt(np.bincount(rows)[rows])

    counts = np.column_stack(
        [
            tokenized.lexicon_hits,
            tokenized.pattern_hits,
            tokenized.lexicon_hits.sum(axis=1),
        ]
    )
    density = 100 * counts / np.maximum(tokenized.lengths, 1)[:, None]
    hit_features = np.hstack(
        [*(np.minimum(counts, cap) for cap in (1, 2, 4)), np.minimum(density, 1)]
    )
    hit_rows, hit_columns = hits = np.nonzero(hit_features)
    insert_positions = rows.searchsorted(hit_rows, "right")
    array_pairs = zip(
        (rows, columns, values),
        (hit_rows, _NUM_WORD_FEATURES + hit_columns, hit_features[hits]),
    )
    return _SparseFeatures(
        *(np.insert(base, insert_positions, extra) for base, extra in array_pairs),
        _NUM_WORD_FEATURES + hit_features.shape[1],
    )


def _to_sparse_vectors(features: _SparseFeatures, num_rows: int) -> pa.StructArray:
    """Convert the feature rows to Arrow structs in MLlib's sparse vector layout."""
    offsets = lengths_to_offsets(np.bincount(features.rows, minlength=num_rows)).astype(
        np.int32
    )
    list_arrays = (
        pa.ListArray.from_arrays(offsets, entries)
        for entries in (features.columns, features.values)
    )
    fields = [
        np.zeros(num_rows, np.int8),
        np.full(num_rows, features.width),
        *list_arrays,
    ]
    return pa.StructArray.from_arrays(fields, VectorUDT.sqlType().names)


def _fit_classifier(
    examples: DataFrame, reg_param: float
) -> tuple[np.ndarray | None, float]:
    """Fit a logistic regression on soft labels and return its coefficients and intercept.

    Each example appears once per class, weighted by ``belief``, which gives the expected loss under the label model.
    """
    if not (num_examples := size_of(examples).rows):
        return None, 0.0
    weighted_examples = examples.selectExpr(
        "features", "stack(2, 1D, belief, 0D, 1 - belief) AS (label, weight)"
    )
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=reg_param,
        elasticNetParam=0.9,
        standardization=False,
        maxIter=60,
    )
    model = estimator.fit(
        weighted_examples.coalesce(num_examples // _EXAMPLES_PER_TASK + 1)
    )
    return model.coefficients.toArray(), model.intercept
