"""Test shuffle volume and correctness of daily spreads computed from corrected prices."""

from tests import odd_market
from tests.helpers import (
    assert_same,
    make_full_report,
    rows,
    run_sql,
    count_shuffled_rows,
)
from wattsite.queries import spreads_sql
from wattsite.queries.spreads import settled_daily_spread


def test_unskewed_points_are_shuffled_once(spark, tmp_path):
    report_rows = make_full_report("ABCDEF", days=5)
    tables = odd_market.write_tables(tmp_path, price_reports=report_rows)
    assert count_shuffled_rows(
        spark, lambda: rows(settled_daily_spread(spark, tables))
    ) < 1.1 * len(report_rows)


def test_spreads_match_sql_for_mixed_skewed_and_unskewed_points(
    spark, odd_tables, strained
):
    assert_same(
        settled_daily_spread(spark, odd_tables),
        rows(run_sql(odd_tables, spreads_sql.SETTLED_DAILY_SPREAD)),
    )
