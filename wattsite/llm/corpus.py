"""Shared helpers for corpus operators: documents, words, folds and labelled samples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    xxhash64,
)

from wattsite.operators.joins import skew_aware_join
from wattsite.operators.staging import broadcast_if_small, size_of, stage
from wattsite.sources.tables import get_table_path

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    text = make_valid_utf8(coalesce("text", lit("")))
    return docs_df.select(col("doc_id").cast("long"), text.alias("text"))


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping all columns of the row whose text sorts last.

    Rows with a null id pass through unchanged. Only rows with duplicate ids are shuffled.
    """
    duplicate_ids_df = stage(
        docs_df.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    if not size_of(duplicate_ids_df).rows:
        return docs_df
    rows_df = docs_df.select("doc_id", struct("*").alias("row"))
    max_text_row = max_by(
        "row", struct("row.text", xxhash64(col("row").cast("string")))
    ).alias("row")
    deduplicated_df = (
        skew_aware_join(rows_df, duplicate_ids_df, ["doc_id"], "semi", "count")
        .groupBy("doc_id")
        .agg(max_text_row)
    )
    return (
        skew_aware_join(rows_df, duplicate_ids_df, ["doc_id"], "anti", "count")
        .union(deduplicated_df)
        .select("row.*")
    )


def select_unique_texts(docs_df: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and ``deduplicate_by_id``, for operators that compare documents with each other."""
    return deduplicate_by_id(select_texts(docs_df))


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose ``doc_id`` is not in ``excluded_df``, preserving all columns."""
    excluded_ids_df = broadcast_if_small(excluded_df.select("doc_id"))
    return docs_df.alias("docs").join(
        excluded_ids_df.alias("unwanted"), expr("docs.doc_id = unwanted.doc_id"), "anti"
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_by_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by hashing ``doc_id``. Intended for narrow rows."""
    return df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents and return ``doc_id``, the full ``text`` and a 0/1 ``label``.

    Null labels and labels without a matching document are ignored. If an id has multiple labels
    or texts, the maximum is used.
    """
    texts_df = select_texts(docs_df)
    labels_by_id = labels_df.filter(col(label_col).isNotNull()).groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    labels_by_id = labels_by_id.agg(
        F.max(col(label_col).cast("boolean")).cast("int").alias("label")
    )
    sample_df = sample_by_id(
        labels_by_id.join(texts_df.select("doc_id"), "doc_id", "semi"), max_rows
    )
    return (
        texts_df.join(broadcast_if_small(sample_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
