"""Reports that decode, audit and ingest stored response payloads from the report service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull

from wattsite.functions.parsing import prevent_pushdown
from wattsite.operators import payloads
from wattsite.operators.staging import attach_study_columns
from wattsite.plans import ingest
from wattsite.queries import inputs
from wattsite.session import make_scratch_path
from wattsite.sources.store import TableStore, publish_table
from wattsite.sources.tables import read_table


def decode_payload_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-null cells from each payload, regardless of its shape or schema."""
    return payloads.payload_cells(inputs.decoded_payloads(spark, data_dir))


def payload_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payload's shape to identify requests that returned no table and must be retried."""
    return inputs.decoded_payloads(spark, data_dir).selectExpr(
        "payload_id",
        "requested_point",
        "copies",
        "shape",
        "coalesce(array_size(table), 0L) AS table_rows",
    )


def resolve_payload_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source column mapped to each price field, for each payload that contains a table."""
    decoded_df = inputs.decoded_payloads(spark, data_dir).withColumn(
        "has_table", prevent_pushdown(isnotnull("table"))
    )
    return decoded_df.filter("has_table").select(
        "payload_id", *payloads.ROLE_COLUMNS, "usable"
    )


def union_payload_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all payload rows to one raw table and report the completeness of each column."""
    output = output or inputs.default_output(spark, data_dir, "union_payload_batches")
    raw_df = payloads.raw_rows(inputs.decoded_payloads(spark, data_dir))
    published_df = publish_table(raw_df, output)
    return attach_study_columns(
        payloads.column_fill(published_df),
        published_df.agg(count("*").alias("total_rows")),
    )


def ingest_report_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the payloads into a price table, quarantining invalid data."""
    store = TableStore(spark, make_scratch_path(spark, "payload-prices"))
    with store.transaction():
        ingest.ingest_payloads(store, read_table(spark, data_dir, "report_payloads"))
    return store.read(ingest.PRICES)
