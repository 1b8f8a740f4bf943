"""Predefined reports that run each operator with its production settings on the tables in a data directory."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, sha2, size

from wattsite.llm.bpe import encode_and_decode
from wattsite.llm.corpus import in_fold, read_corpus_table
from wattsite.llm.decontamination import contamination_report
from wattsite.llm.language_model import score_texts
from wattsite.llm.near_dedup import find_near_duplicate_groups
from wattsite.llm.pii import pseudonymize
from wattsite.llm.quality import evaluate_quality, learn_quality_rules
from wattsite.llm.sentence_dedup import remove_repeated_sentences
from wattsite.llm.suffix_dedup import find_repeated_passages, remove_repeated_bytes
from wattsite.llm.tokenizer_file import BpeTokenizer, load_tokenizer
from wattsite.llm.toxicity import score_toxicity, train_toxicity_model
from wattsite.llm.url_filter import ALLOW, BLOCK, classify_urls
from wattsite.operators.staging import broadcast_if_small, parameter_table

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_SECRET = "spark.wattsite.pseudonymSecret"
TOKENIZER_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.7

URL_RULES = [
    {"verdict": ALLOW, "host": "org", "path": "/"},
    {"verdict": BLOCK, "host": "example.org", "path": "/es/"},
    {"verdict": BLOCK, "host": "example.org", "path": "/en/1"},
    {"verdict": ALLOW, "host": "com", "path": "/fr/"},
    {"verdict": BLOCK, "host": "com", "path": "/de/"},
]


def load_word_tokenizer(tokenizer_dir: str | None = None) -> BpeTokenizer:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return load_tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key. If unset, log a warning and fall back to a publicly known key."""
    if secret := spark.conf.get(PSEUDONYM_SECRET, None):
        return secret.encode()
    logging.getLogger(__name__).warning(
        "%s is not set, so anyone can undo these pseudonyms.", PSEUDONYM_SECRET
    )
    return b"public key for trial runs"


def deduplicated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sentence spans across all documents, keeping the first occurrence."""
    return remove_repeated_sentences(read_corpus_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), load_word_tokenizer()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A third of the documents are held out of training for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(3, 1)
    scores = score_toxicity(
        docs, train_toxicity_model(docs.filter(~held_out), labels.filter(~held_out))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is kept, and the learned rule that rejects it, if any."""
    docs = read_corpus_table(spark, data_dir, "documents")
    evaluated = evaluate_quality(
        docs, learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of bytes in duplicated 400-byte windows and a digest of the remainder for each document."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), window=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_bytes_and_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend ``repeated_bytes`` with each document's number of words in duplicated passages of over 50 words.

    A passage is counted even if it is too short to be removed.
    """
    byte_stats = repeated_bytes(spark, data_dir)
    word_stats = find_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=51
    ).selectExpr(
        "doc_id",
        "aggregate(passages, 0L, (total, passage) -> total + passage.end - passage.start) AS n_repeated_words",
    )
    return byte_stats.join(broadcast_if_small(word_stats), "doc_id", "left").fillna(
        {"n_repeated_words": 0}
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items each document contains, verbatim or with up to 20% of the words edited."""
    return contamination_report(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on six sevenths of the documents."""
    scores, mixture = score_texts(
        read_corpus_table(spark, data_dir, "documents"), held_out=in_fold(7, 2)
    )
    train_tokens = lit(mixture.train_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "deleted_score",
        "perplexity",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict."""
    rules = parameter_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII pseudonymized, along with the positions of the replacements."""
    pseudonymized = pseudonymize(
        read_corpus_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymized.select(
        "doc_id", "text", size("findings").cast("long").alias("n_findings"), "findings"
    )
