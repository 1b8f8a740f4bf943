"""Lexicon and regex voters (labelling functions) for toxicity, and lexicon mining from labelled data.

Voters are assumed to be noisy: the label model estimates the accuracy of each. A term ending in
``*`` is a stem, and matches every word with that prefix.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr

from wattsite.llm.batches import (
    extend_hashes,
    map_batches,
    mix,
    run_start_mask,
    split_alphanumeric,
)
from wattsite.operators.staging import broadcast_if_small, stage

# Abusive English terms, by category.
LEXICONS = {
    "name_calling": "bigot clown coward creep dumbass fool freak idiot* imbecile* jerk loser* moron* scum*".split(),
    "belittling": "brainless dumb ignorant incompetent pathetic stupid* ugly useless worthless".split(),
    "disgust": "disgusting filth filthy garbage parasite repulsive subhuman trash vermin vile".split(),
    "profanity": "asshole* bastard* bitch* bullshit crap fuck* motherfuck* prick shit shitty".split(),
}

# Regexes for abusive language, in RE2 syntax.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a complete|an utter|a total)\b",
    "threat": r"(?i)\b(?:(?:kill|hurt|beat|punch) you|kill yourself|hope you die|go die)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you|i hate you)\b",
    "masked_word": r"(?i)\b[a-z][*#@$]{1,3}[a-z]{1,4}\b",
    "shouting": r"\b[A-Z]{3,}(?: [A-Z]{2,})+!{2}",
}

_STEM_LENGTHS = range(3, 9)
# A lexicon casts extra votes when it has at least two hits, and when its hits exceed this fraction of the words.
_HIT_DENSITY_THRESHOLD = 0.004
# Thresholds per tier of mined terms: minimum likelihood ratio (G statistic) and minimum fraction of toxic documents.
_CONFIDENCE_TIERS = {"sure": (36, 0.85), "likely": (24, 0.7)}
_NUM_MINHASHES = 4


class TokenizedBatch(NamedTuple):
    """A batch of dictionary-encoded texts, with word and hit counts per text.

    For each word, ``words`` holds its index in the ``spellings`` vocabulary and ``owners`` holds the index of its text.
    """

    spellings: pa.StringArray
    words: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray
    lexicon_hits: np.ndarray
    pattern_hits: np.ndarray


@dataclass(frozen=True)
class Voters:
    """Labelling functions: three per lexicon (at least one hit, at least two, high hit density) and one per pattern."""

    lexicons: Mapping[str, Collection[str]]

    @property
    def names(self) -> list[str]:
        return [
            *(
                name + suffix
                for suffix in ("", "_twice", "_dense")
                for name in self.lexicons
            ),
            *PATTERNS,
        ]

    def read(self, texts: pa.Array) -> TokenizedBatch:
        """Tokenize the texts and compute their lexicon and pattern hits. Texts must not be null."""
        words = split_alphanumeric(texts)
        encoded = pc.dictionary_encode(words.flat)
        doc_indices = words.owners()
        vocab = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        hit_masks = (
            _matches_lexicon(vocab, terms)[word_ids] for terms in self.lexicons.values()
        )
        lexicon_hits = np.column_stack(
            [
                np.bincount(doc_indices[is_hit], minlength=len(texts))
                for is_hit in hit_masks
            ]
        )
        pattern_hits = np.column_stack(
            [pc.match_substring_regex(texts, pattern) for pattern in PATTERNS.values()]
        )
        return TokenizedBatch(
            vocab,
            word_ids,
            doc_indices,
            np.diff(words.offsets),
            lexicon_hits,
            pattern_hits,
        )

    def votes(self, tokenized: TokenizedBatch) -> np.ndarray:
        """Return a 0/1 vote matrix with one row per text and columns in the order of ``names``."""
        hits = tokenized.lexicon_hits
        lengths = tokenized.lengths[:, None]
        return np.hstack(
            [
                hits >= 1,
                hits >= 2,
                hits > _HIT_DENSITY_THRESHOLD * lengths,
                tokenized.pattern_hits,
            ]
        ).astype(np.int8)


def _matches_lexicon(words: pa.Array, terms: Collection[str]) -> np.ndarray:
    is_match = pc.is_in(
        words, pa.array([term for term in terms if not term.endswith("*")], pa.string())
    )
    stems = [term[:-1].encode() for term in terms if term.endswith("*")]
    for length in {len(stem) for stem in stems}:
        prefixes = pc.binary_slice(words.cast(pa.binary()), 0, length)
        is_match = pc.or_(
            is_match,
            pc.is_in(
                prefixes, pa.array([stem for stem in stems if len(stem) == length])
            ),
        )
    return is_match.to_numpy(zero_copy_only=False)


def mine_lexicons(examples: DataFrame, max_terms: int = 5000) -> dict[str, list[str]]:
    """Mine lexicons of words and stems, in any language, that are associated with toxic examples.

    ``examples`` has ``doc_id``, ``text`` and a 0/1 ``label``. Near-duplicates count once, or every word
    of a heavily duplicated text would appear significant. The ``max_terms`` most significant terms are kept.
    """
    examples = stage(examples)
    deduplicated = examples.join(
        broadcast_if_small(_find_near_duplicates(examples)), "doc_id", "anti"
    )
    partial_counts = map_batches(
        deduplicated,
        _count_terms,
        "term string, label int, uses long, docs long",
        8 * 1024 * 1024,
    )
    term_counts = stage(
        partial_counts.groupBy("term")
        .agg(*(F.sum(column).alias(name) for name, column in _term_totals().items()))
        .filter("term = '*' OR toxic_docs >= 3")
    )
    totals = term_counts.filter("term = '*'").first()
    if not totals or totals.toxic_uses in (0, totals.uses):
        return {}

    # G-test of each term's rate of use in toxic documents against the base rate over all words.
    base_rate = totals.toxic_uses / totals.uses
    classes = [("toxic_uses", base_rate), ("(uses - toxic_uses)", 1 - base_rate)]
    g_statistic_expr = " + ".join(
        f"2 * {observed} * ln(greatest({observed}, 1) / (uses * {rate}D))"
        for observed, rate in classes
    )
    tier_clauses = " ".join(
        f"WHEN surprise >= {min_g_statistic} AND toxic_docs >= {rate} * docs THEN '{name}'"
        for name, (min_g_statistic, rate) in _CONFIDENCE_TIERS.items()
    )
    scored_terms = term_counts.filter(f"toxic_uses > uses * {base_rate}D").withColumn(
        "surprise", expr(g_statistic_expr)
    )
    significant_terms = scored_terms.withColumn(
        "tier", expr(f"CASE {tier_clauses} END")
    ).filter("tier IS NOT NULL")

    lexicons = defaultdict(list)
    for row in (
        significant_terms.orderBy(desc("surprise"), "term").limit(max_terms).collect()
    ):
        lexicons[f"{row.tier}_{'stems' if row.term.endswith('*') else 'words'}"].append(
            row.term
        )
    return dict(sorted(lexicons.items()))


def _term_totals() -> dict[str, Column]:
    totals = {name: col(name) for name in ("uses", "docs")}
    return totals | {
        f"toxic_{name}": column * col("label") for name, column in totals.items()
    }


def _find_near_duplicates(examples: DataFrame) -> DataFrame:
    """Return the ids of documents that share a word 4-gram MinHash value with a lower-id document of the same label."""

    def compute_minhashes(batch: pa.RecordBatch) -> list:
        words = split_alphanumeric(batch["text"])
        word_hashes = ngram_hashes = words.hashes()
        for offset in range(1, 4):
            ngram_hashes = extend_hashes(ngram_hashes[:-1], word_hashes[offset:])
        permuted = mix(
            ngram_hashes[:, None] + np.arange(_NUM_MINHASHES, dtype=np.uint64)
        ).view(np.int64)
        spans = zip(words.offsets, words.offsets[1:] - 3)
        return [
            batch["doc_id"],
            batch["label"],
            [permuted[a:b].min(axis=0) if a < b else [] for a, b in spans],
        ]

    signatures = map_batches(
        examples, compute_minhashes, "doc_id long, label int, keys array<long>"
    )
    minhashes = stage(
        signatures.select("doc_id", "label", explode("keys").alias("key"))
    )
    first_ids = minhashes.groupBy("key", "label").agg(F.min("doc_id").alias("first_id"))
    return (
        minhashes.join(broadcast_if_small(first_ids), ["key", "label"])
        .filter("doc_id > first_id")
        .select("doc_id")
    )


def _count_terms(batch: pa.RecordBatch) -> list:
    """Count uses and documents per term and label. Each distinct word counts once per document; ``*`` matches all words."""
    words = split_alphanumeric(batch["text"])
    encoded = pc.dictionary_encode(words.flat)
    labels = batch["label"].to_numpy()
    doc_word_keys = np.sort(words.owners() << 32 | encoded.indices.to_numpy())
    doc_word_keys = doc_word_keys[run_start_mask(doc_word_keys)]
    doc_indices = doc_word_keys >> 32
    word_ids = doc_word_keys & 0xFFFFFFFF
    word_lengths = pc.utf8_length(encoded.dictionary).to_numpy()[word_ids]

    term_variants = [(encoded.dictionary, 0)]
    for length in (0, *_STEM_LENGTHS):
        stems = pc.utf8_slice_codeunits(encoded.dictionary, 0, length)
        term_variants.append((pc.binary_join_element_wise(stems, "*", ""), length))

    partial_counts = []
    for term_strings, min_length in term_variants:
        terms = pc.dictionary_encode(term_strings)
        length_mask = word_lengths >= min_length
        term_label_keys = (
            2 * terms.indices.to_numpy()[word_ids[length_mask]]
            + labels[doc_indices[length_mask]]
        )
        doc_term_keys = np.sort(doc_indices[length_mask] << 32 | term_label_keys)
        use_counts = np.bincount(term_label_keys)
        doc_counts = np.bincount(
            doc_term_keys[run_start_mask(doc_term_keys)] & 0xFFFFFFFF
        )
        nonzero_keys = np.flatnonzero(use_counts)
        partial_counts.append(
            [
                terms.dictionary.take(nonzero_keys // 2),
                *map(
                    pa.array,
                    (
                        nonzero_keys % 2,
                        use_counts[nonzero_keys],
                        doc_counts[nonzero_keys],
                    ),
                ),
            ]
        )
    return [pa.concat_arrays(column) for column in zip(*partial_counts)]
