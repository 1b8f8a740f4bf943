"""Reports on settlement point lists and the candidate universe."""

from pyspark.sql import DataFrame, SparkSession

from wattsite.market import POINT
from wattsite.operators import point_lists, universe
from wattsite.plans.universe import checked_catalog, run_universe, saved_list
from wattsite.queries import inputs
from wattsite.sources.tables import read_table


def read_point_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned point names from each manually maintained list, in list order."""
    return point_lists.ordered_points(read_table(spark, data_dir, "point_lists"))


def validate_point_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each list for duplicate names, points without prices and a missing hub before a run."""
    return point_lists.validate_point_lists(
        read_table(spark, data_dir, "point_lists"), inputs.prices(spark, data_dir)
    )


def point_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point in the report with its row count, date range and core or candidate status."""
    return universe.point_catalog(inputs.reports(spark, data_dir))


def candidate_universe(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save the candidate list: core points followed by a seeded sample of resource nodes."""
    output = output or inputs.default_output(spark, data_dir, "candidate_universe")
    return run_universe(inputs.reports(spark, data_dir), output)


def write_point_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the candidate list as text and return the point names read back from it."""
    output = output or inputs.default_output(spark, data_dir, "write_point_list")
    run_universe(inputs.reports(spark, data_dir), output)
    return point_lists.ordered_points(saved_list(spark, output)).select(
        "list_position", POINT
    )


def universe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the points available and those selected for the candidate list, by category."""
    return universe.universe_summary(checked_catalog(inputs.reports(spark, data_dir)))
