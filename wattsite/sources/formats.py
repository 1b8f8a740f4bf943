"""Lossless CSV, JSON and text I/O. All writers require an output path that does not exist yet."""

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
)
from pyspark.sql.types import StructType

from wattsite.functions.parsing import prevent_pushdown
from wattsite.market import POINT
from wattsite.operators.correlation import (
    PAIR_KEYS,
    symmetrize_pairs,
    pivot_points,
    point_axis,
)
from wattsite.operators.staging import size_of
from wattsite.session import PLAIN_ARCHIVE_ROWS, get_setting
from wattsite.sources.files import HadoopPath

# RFC 4180 quoting, with whitespace preserved. Null is written as an empty field and an empty string as "".
_CSV_DIALECT = {
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
# Multiline CSV files are not splittable on read, so cap the rows per file.
_CSV_ROWS_PER_FILE = 2_000_000
_MATRIX_CELLS_PER_FILE = 1_000_000
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'
_CSV_RECORD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^"\n]++)++'


def write_csv(rows: DataFrame, path: str, **options) -> None:
    """Write CSV with a header, preserving whitespace, quotes, line breaks and null versus empty strings."""
    defaults = {
        "header": True,
        "lineSep": "\n",
        "maxRecordsPerFile": _CSV_ROWS_PER_FILE,
        **_CSV_DIALECT,
    }
    rows.write.options(**(defaults | options)).csv(path)


def write_archive(rows: DataFrame, path: str) -> None:
    """Archive a full input with ``write_csv``, compressing large inputs to ``.csv.gz`` to save disk space."""
    is_large = rows.count() > get_setting(rows.sparkSession, PLAIN_ARCHIVE_ROWS)
    write_csv(rows, path, **(_GZIP if is_large else {}))


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None, **options
) -> DataFrame:
    """Read CSV written by ``write_csv``. Without a schema, all columns are strings."""
    # Spark reads "" as null by default, so set nullValue to a sentinel that never occurs in the data.
    defaults = {
        "header": True,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        **_CSV_DIALECT,
    }
    return spark.read.options(**(defaults | options)).csv(path, schema=schema)


def write_scorecard(scorecard: DataFrame, path: str) -> None:
    """Write the scorecard as CSV, ordered by point."""
    write_csv(scorecard.orderBy(POINT), path)


def write_weights(weights: DataFrame, path: str) -> None:
    """Write one model's weights as a single CSV file, in feature order."""
    write_csv(weights.coalesce(1).sortWithinPartitions("feature_position"), path)


def write_json(rows: DataFrame, path: str) -> None:
    """Write one JSON object per row, including null fields."""
    rows.write.option("ignoreNullFields", False).json(path)


def write_point_list(universe: DataFrame, path: str) -> None:
    """Write candidate points to a single text file, one name per line. The caller bounds the list size."""
    universe.repartition(1).sortWithinPartitions("list_position").select(
        POINT
    ).write.text(path)


def write_corr_matrix(correlations: DataFrame, points: DataFrame, path: str) -> None:
    """Write the square correlation matrix as CSV in code-point order, leaving undefined cells empty.

    Lines are built as strings because point names are unsuitable as Spark column names: they may
    differ only in case, and there may be too many. Each file holds a band of rows with the full header.
    """
    axis = point_axis(points)
    num_points = max(1, size_of(axis).rows)
    rows_per_band = max(1, _MATRIX_CELLS_PER_FILE // num_points)
    num_bands = math.ceil(num_points / rows_per_band)

    cells = symmetrize_pairs(correlations).selectExpr(
        "point_a AS row_point", f"point_b AS {POINT}", "rho"
    )
    rows = (
        pivot_points(cells, "row_point", "rho", axis)
        .withColumnRenamed("row_point", POINT)
        .join(axis, POINT)
    )
    values_csv = array_join(
        col("values").cast("array<string>"), ",", null_replacement=""
    )
    body = rows.select(
        expr(f"position DIV {rows_per_band} AS band"),
        "position",
        concat_ws(",", _quote_csv_field(col(POINT)), values_csv).alias("line"),
    )
    quoted_names = transform(sort_array(collect_list(POINT)), _quote_csv_field)
    headers = axis.agg(
        concat_ws(",", lit(POINT), quoted_names).alias("line")
    ).selectExpr(
        f"explode(sequence(0L, {num_bands - 1})) AS band", "-1 AS position", "line"
    )
    lines = headers.unionByName(body).repartitionById(
        num_bands, col("band").cast("int")
    )
    lines.sortWithinPartitions("position").select("line").write.text(path)

    output_dir = HadoopPath(points.sparkSession, path)
    for name in output_dir.names():
        if name.endswith(".txt"):
            output_dir.rename(name, name.removesuffix(".txt") + ".csv")


def read_corr_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read a correlation matrix CSV into long format: ``point_a``, ``point_b`` and ``rho``.

    Each file has a bounded number of cells, so it is read whole and each record is parsed into an array.
    """
    records = regexp_extract_all("value", lit(_CSV_RECORD_PATTERN), 0)
    files = spark.read.text(path, wholetext=True).select(records.alias("records"))
    header_names = transform(
        regexp_extract_all(get("records", 0), lit(_QUOTED_FIELD_PATTERN), 1),
        _unescape_csv_quotes,
    )
    bands = files.select(prevent_pushdown(header_names).alias("names"), "records")
    rows = bands.select(
        "names", posexplode("records").alias("number", "record")
    ).filter("number > 0")
    rho_values = split(
        regexp_replace("record", rf"\A{_QUOTED_FIELD_PATTERN},", ""), ","
    )
    row_label = _unescape_csv_quotes(regexp_extract("record", _QUOTED_FIELD_PATTERN, 1))
    parsed_rows = rows.select(
        row_label.alias("point_a"), "names", rho_values.alias("numbers")
    )
    cells = parsed_rows.selectExpr(
        "point_a", "inline(arrays_zip(names, numbers)) AS (point_b, rho)"
    )
    return cells.select(*PAIR_KEYS, nullif("rho", lit("")).cast("double").alias("rho"))


def _unescape_csv_quotes(content: Column) -> Column:
    return replace(content, lit('""'), lit('"'))


def _quote_csv_field(text: Column) -> Column:
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
