"""Document quality filtering using fixed thresholds and a decision list learned from labels.

Evaluation is a single pass of built-in functions, with no Python UDFs and no shuffle. Each input
row is evaluated independently and in full, including very long texts, duplicates and rows with a
null id. Null or empty text has no words and so fails the fixed thresholds. Empty input returns no
rows, and other columns have no effect, regardless of their names.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline_outer, struct, xxhash64

from wattsite.llm.corpus import sample_labelled_documents
from wattsite.llm.decision_list import Rule, first_matching_rule, learn_rules
from wattsite.llm.text_statistics import FEATURES, text_counts

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn ordered rules that match documents that pass the fixed thresholds but have a ``quality`` label of 0.

    Training uses features of at most ``max_examples`` labelled documents, computed in Spark over
    the full texts. Null labels are ignored, and the maximum is used if an id has several labels.
    Returns no rules if there are no labelled documents.
    """
    sample = sample_labelled_documents(docs, labels, "quality", max_examples)
    within_thresholds = _apply_quality_rules(
        sample, struct(xxhash64("doc_id"), "label"), []
    ).filter("kept")
    examples = sorted(within_thresholds.select("row", *FEATURES).collect())
    features = {
        name: np.array([example[name] for example in examples], float)
        for name in FEATURES
    }
    return learn_rules(
        features, np.array([example.row.label == 0 for example in examples], bool)
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, text counts, features and the quality check result for each row.

    ``base_failed`` flags texts with fewer than 20 words, or with over 30% of their words in repeated
    windows. ``rule`` is the first matching learned rule. A document is ``kept`` if neither applies.
    """
    return _apply_quality_rules(docs, col("doc_id"), rules).withColumnRenamed(
        "row", "doc_id"
    )


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns."""
    return _apply_quality_rules(docs, struct("*"), rules).filter("kept").select("row.*")


def _compute_features(docs: DataFrame, row: Column) -> DataFrame:
    # Wrap the counts in a generator so they are computed once. Otherwise a filter would inline them at every reference.
    with_counts = docs.select(row.alias("row"), "text").select(
        "row", inline_outer(array(text_counts(col("text"))))
    )
    return with_counts.withColumns(
        {name: expr(formula) for name, formula in FEATURES.items()}
    )


def _apply_quality_rules(
    docs: DataFrame, row: Column, rules: Sequence[Rule]
) -> DataFrame:
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    evaluated = _compute_features(docs, row).withColumns(
        {"base_failed": base_failed, "rule": first_matching_rule(rules)}
    )
    return evaluated.withColumn("kept", expr("NOT base_failed AND rule IS NULL"))
