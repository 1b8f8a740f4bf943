import math
from datetime import date, datetime

import pytest

from tests.helpers import assert_same, make_df, make_price_df, rows
from wattsite.errors import MissingColumnError
from wattsite.operators import normalize
from wattsite.operators.normalize import ReportFormat, normalize_prices
from wattsite.sources.tables import read_table

DAY = date(2026, 1, 31)
TIME_PARTS_SCHEMA = (
    "DATE date, Hour int, deliveryInterval int, Settlement_Point string, SPP double"
)


def collect_column(df, name):
    return [row[0] for row in rows(df.select(name))]


def test_aliases_resolve_case_insensitively_in_priority_order():
    resolved = normalize.resolve_columns(
        ["spp", "PRICE", "ts", "Date", "settlementPoint", " hour"]
    )
    assert resolved == {"point": "settlementPoint", "price": "PRICE", "date": "Date"}


@pytest.mark.parametrize(
    ("schema", "role"),
    [
        ("price double, date date", "point"),
        ("settlementPoint string, date date", "price"),
        ("settlementPoint string, price double, ts string, hour int", "ts or date"),
    ],
)
def test_missing_column_error_includes_role(spark, schema, role):
    with pytest.raises(MissingColumnError, match=f"No {role} column"):
        normalize_prices(make_df(spark, [], schema))


def test_declared_schema_does_not_mask_aliases_or_missing_columns(
    spark, odd_tables, tmp_path
):
    reports = read_table(spark, odd_tables, "price_reports").withColumnRenamed(
        "settlementpoint", "Settlement_Point"
    )
    reports.drop("settlementpointprice").write.parquet(
        f"{tmp_path}/price_reports.parquet"
    )
    with pytest.raises(MissingColumnError, match="No price column"):
        normalize_prices(read_table(spark, str(tmp_path), "price_reports"))


def test_hour_24_rolls_over_to_next_date_unless_hour_ending(spark):
    out_of_range_row = (DAY, 2**31 - 1, 2**31 - 1, "A", 3.0)
    raw = make_df(
        spark,
        [(DAY, 1, 1, "A", 1.0), (DAY, 24, 4, "A", 2.0), out_of_range_row],
        TIME_PARTS_SCHEMA,
    )
    assert collect_column(normalize_prices(raw), "ts") == [
        datetime(2026, 1, 31, 1),
        datetime(2026, 2, 1, 0, 45),
    ]
    hour_ending_prices = normalize_prices(raw, ReportFormat(hour_ending=True))
    assert collect_column(hour_ending_prices, "ts") == [
        datetime(2026, 1, 31),
        datetime(2026, 1, 31, 23, 45),
    ]
    assert set(
        collect_column(normalize_prices(raw.drop("Hour", "deliveryInterval")), "ts")
    ) == {datetime(2026, 1, 31)}


def test_string_prices_must_be_finite_decimals(spark):
    valid = {" 1.5 ": 1.5, "2e1": 20.0, "-.5": -0.5, "+3.": 3.0, "\x0b7\n": 7.0}
    invalid = [
        "x",
        "NaN",
        "1d",
        "1.5f",
        "0x1p3",
        "1e999",
        "9" * 400 + ".0",
        "1 2",
        "\xa01",
        "1\x00",
        ".",
        "",
        None,
    ]
    raw = make_df(
        spark,
        [(DAY, "A", text) for text in [*valid, *invalid]],
        "date date, settlementPoint string, price string",
    )
    assert collect_column(normalize_prices(raw), "price") == list(valid.values())
    assert collect_column(normalize.rejected_rows(raw), "reason") == ["bad_price"] * (
        len(invalid) - 1
    ) + ["no_price"]


def test_numeric_prices_must_be_finite(spark):
    raw = make_df(
        spark,
        [(DAY, 1, 1, "A", price) for price in (math.nan, math.inf, None, -2.0)],
        TIME_PARTS_SCHEMA,
    )
    assert collect_column(normalize_prices(raw), "price") == [-2.0]


def test_timestamp_column_takes_precedence_and_supports_custom_format(spark):
    schema = "Timestamp string, date date, settlementPoint string, price int"
    raw = make_df(
        spark,
        [(text, DAY, "A", 1) for text in ("03/09/2025 02:30", "soon", "3/9/25 2:30 x")],
        schema,
    )
    prices = normalize_prices(raw, ReportFormat(time_format="MM/dd/yyyy HH:mm"))
    assert collect_column(prices, "ts") == [datetime(2025, 3, 9, 2, 30)]


def test_scan_pushes_down_date_filter_and_prunes_columns(spark, odd_tables, capsys):
    raw = normalize.scan_price_report(
        read_table(spark, odd_tables, "price_reports"), date(2025, 1, 1), DAY
    )
    normalize_prices(raw).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(deliverydate,2025-01-01)" in plan
    assert "dstflag" not in plan and "Exchange" not in plan


def test_empty_point_list_selects_all_points(spark):
    raw = make_df(
        spark,
        [(DAY, 1, 1, point, 1.0) for point in ("A", "a", None)],
        TIME_PARTS_SCHEMA,
    )
    for names, expected in [([], ["A", "a", None]), ([("A",), ("A",), ("B",)], ["A"])]:
        scanned = normalize.scan_price_report(
            raw, DAY, DAY, make_df(spark, names, "settlement_point string")
        )
        assert collect_column(scanned, "Settlement_Point") == expected


def test_backfill_does_not_duplicate_existing_hub(spark):
    prices = make_price_df(spark, {"HUB": [1], "A": [2]})
    assert collect_column(
        normalize.backfill_hub(prices, prices, "HUB"), "backfilled"
    ) == [False, False]


def test_batches_are_unioned_by_name(spark):
    rows_by_schema = {"a int, b int": (1, 2), "b int, a int": (3, 4), "c int": (5,)}
    batches = [make_df(spark, [row], schema) for schema, row in rows_by_schema.items()]
    assert_same(
        normalize.union_batches(batches), [(1, 2, None), (4, 3, None), (None, None, 5)]
    )


def test_parses_common_timestamp_and_date_formats(spark):
    valid = {
        "2025-01-02T00:30:00.000": (0, 30),
        "2025-01-02 00:45": (0, 45),
        "01/02/2025 01:00:00": (1, 0),
        " 1/2/2025 1:05 pm ": (13, 5),
        "2025/1/2 12:10 AM": (0, 10),
        "2025-01-02T23:00:00-06:00": (23, 0),
        "2025-01-02T02:00Z": (2, 0),
        "2025-01-02": (0, 0),
    }
    invalid = [
        "2025",
        "2025-02-30 00:00",
        "13/01/2025",
        "2025-01-02 24:00",
        "2025-01-02 13:00 PM",
        "2025-01-02-03",
    ]
    invalid += ["now", ""]
    raw = make_df(
        spark,
        [(text, "A", 1) for text in [*valid, *invalid]],
        "timestamp string, settlementPoint string, spp int",
    )
    assert collect_column(normalize_prices(raw), "ts") == [
        datetime(2025, 1, 2, *time) for time in valid.values()
    ]
    assert collect_column(normalize.rejected_rows(raw), "timestamp") == invalid
    as_dates = normalize_prices(raw.withColumnRenamed("timestamp", "date"))
    assert collect_column(as_dates, "ts") == [datetime(2025, 1, 2)] * len(valid)
    assert normalize_prices(raw, ReportFormat(iso_times=True)).isEmpty()
