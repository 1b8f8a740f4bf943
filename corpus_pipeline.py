"""Convert raw documents to training tokens with a five-stage pipeline built on ``wattsite.llm``.

Each stage consumes the full output of the previous one. That output is written to Parquet and read
back, so losing an executor does not trigger recomputation of earlier stages.

Every stage processes texts without truncation and returns empty output for empty input. All but the
last preserve every input column, regardless of name, including nulls. Null and empty texts are
filtered out by the first stage; the others would accept them. The second stage merges rows with the
same id and keeps the smallest id among duplicates. Only the first stage can drop rows with a null id.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wattsite.llm.bpe import encode_and_decode
from wattsite.llm.corpus import read_corpus_table
from wattsite.llm.decontamination import drop_contaminated
from wattsite.llm.near_dedup import drop_near_duplicates
from wattsite.llm.pii import with_pseudonyms
from wattsite.llm.quality import filter_by_quality, learn_quality_rules
from wattsite.llm.queries import get_pseudonym_key, load_word_tokenizer
from wattsite.session import make_scratch_path, session_builder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed thresholds or learned rules, including null and empty texts."""
    return filter_by_quality(
        docs, learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms, keeping all rows and recomputing ``n_chars`` if present."""
    pseudonymized_df = with_pseudonyms(docs, get_pseudonym_key(spark))
    return (
        pseudonymized_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else pseudonymized_df
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and the SHA-256 of the decoded text for each row."""
    return encode_and_decode(docs, load_word_tokenizer()).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", pseudonymize),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the tokens.

    Each stage writes to a subdirectory of ``output_dir`` named after the stage. ``output_dir`` must
    not contain a previous run and defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or make_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        stage_df = transform(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_dir}/{stage_name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{stage_name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--input", required=True, help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the table of each stage"
    )
    args = parser.parse_args()
    tokens_df = run(
        session_builder("corpus-pipeline").getOrCreate(), args.input, args.output
    )
    tokens_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
