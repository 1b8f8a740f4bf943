"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from wattsite.sources.files import HadoopPath
from wattsite.sources.formats import read_csv

SCHEMAS = {
    "price_reports": """
        row_id bigint, landed_at timestamp_ntz, deliverydate date, deliveryhour int, deliveryinterval int,
        settlementpoint string, settlementpointtype string, settlementpointprice string, dstflag boolean""",
    "report_payloads": "payload_id bigint, fetched_at timestamp_ntz, requested_point string, payload string",
    "price_feed": """
        message_id bigint, received_at timestamp_ntz, delivery_datetime string, settlement_point_name string,
        spp double""",
    "point_lists": "line_id bigint, list_name string, line_text string",
    "run_options": """
        run_id bigint, start_date date, end_date date, hub string, list_name string, model_name string,
        reg_alpha double, l1_ratio double, risk_alpha double, corr_lambda double, top_m int, hurdle double""",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, applying the declared name and type to each column found in its schema.

    The column list comes from the files. Otherwise Spark would fill a missing column with nulls, and
    a job would find no prices instead of falling back to an alias or reporting the missing column.
    """
    path = get_table_path(data_dir, table_name)
    declared_fields = {
        field.name: field for field in StructType.fromDDL(SCHEMAS[table_name])
    }
    fields = [
        declared_fields.get(field.name.lower(), field)
        for field in spark.read.parquet(path).schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def stream_table(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if HadoopPath(spark, path).is_file():
        # The file source accepts only directories and globs, so match a single file with a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)


def read_report(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet, ORC, JSON Lines or CSV report files, keeping their source column names."""
    if file_format == "csv":
        return read_csv(spark, path)
    return spark.read.format(file_format).option("mergeSchema", True).load(path)


def read_point_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a UTF-8 point list from a text file or a directory of part files ordered by name."""
    line_id = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return spark.read.text(path).select(
        line_id.alias("line_id"),
        lit(path).alias("list_name"),
        col("value").alias("line_text"),
    )
