"""End-to-end tests for the selection jobs: output files, failures and reruns."""

import csv
import json
from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from statistics import fmean, pstdev

import numpy as np
import pytest

from tests import brute_force as slow
from tests import odd_market
from tests.helpers import assert_same, make_df, make_panel, price_rows, rows
from wattsite import SelectionOptions, cli, published
from wattsite import errors as E
from wattsite.market import FEATURES
from wattsite.operators import features
from wattsite.plans import batch, stability
from wattsite.plans.study import measure_study
from wattsite.queries.prices import write_raw_snapshot
from wattsite.sources.store import TableStore
from wattsite.sources.tables import read_table
from wattsite.streaming.feed import EXPOSURE

PERIODIC_PRICES = [float(n % 7) for n in range(30)]


def read_csv(directory):
    files = sorted(Path(directory).glob("*.csv"))
    return [
        row
        for file in files
        for row in csv.DictReader(file.read_bytes().decode().splitlines(keepends=True))
    ]


def test_run_is_reproducible_from_its_snapshot(spark, odd_tables, tmp_path, capsys):
    def run_select(*source_args):
        options = [
            "--start",
            "2025-01-01",
            "--points",
            str(points_file),
            "--corr-lambda",
            "9",
            "--hurdle",
            "0",
        ]
        cli.main(["select", "--output", f"{tmp_path}/out", *options, *source_args])
        return json.loads(capsys.readouterr().out)

    names = ["ALPHA", 'B,"2".KV', "HB_NORTH", "LZ_WEST", "ÑU"]
    points_file = tmp_path / "points.txt"
    points_file.write_text("\n".join(["# study", *names]), encoding="utf-8")
    first = run_select("--input", f"{odd_tables}/price_reports.parquet")
    output_dir = Path(first.pop("outputs"))

    raw_ids = {int(row["row_id"]) for row in read_csv(output_dir / "raw_rows")}
    market = slow.Market(
        slow.read_report_prices(odd_tables, lambda row: row["row_id"] in raw_ids)
    )
    study = slow.Study(market, corr_lambda=9, hurdle=0.0)
    assert_same([(first["top3"], first["objective"], first["hurdle"])], [study.outcome])
    assert [
        json.loads(file.read_text()) for file in output_dir.glob("selection/*.json")
    ] == [first]
    assert [
        row["settlement_point"] for row in read_csv(output_dir / "scorecard")
    ] == names
    assert [row["feature"] for row in read_csv(output_dir / "weights")] == list(
        FEATURES
    )
    assert [list(row)[1:] for row in read_csv(output_dir / "corr_matrix")] == [
        names
    ] * len(names)

    second = run_select("--input", str(output_dir / "raw_rows"), "--format", "csv")
    assert second.pop("outputs") != str(output_dir)
    assert second == first | {"objective": pytest.approx(first["objective"])}


def test_cli_reports_failure_reason(spark, odd_tables, tmp_path):
    report_path = f"{odd_tables}/price_reports.parquet"
    with pytest.raises(SystemExit, match="'NOWHERE' has no usable prices"):
        cli.main(
            [
                "select",
                "--input",
                report_path,
                "--output",
                str(tmp_path),
                "--hub",
                "NOWHERE",
            ]
        )
    assert list(tmp_path.glob("run-*/raw_rows/*.csv")) and not list(
        tmp_path.glob("_commits/*")
    )


def test_all_excluded_points_are_written(spark, tmp_path, caplog):
    unmatched_series = {f"island {n}": [None] * 30 + PERIODIC_PRICES for n in range(25)}
    measure_study(
        make_panel(spark, {"HB_NORTH": PERIODIC_PRICES} | unmatched_series),
        folder=str(tmp_path),
    )
    assert {
        row["settlement_point"] for row in read_csv(tmp_path / "left_out_points")
    } == set(unmatched_series)
    assert f"{tmp_path}/left_out_points" in caplog.text


def test_second_snapshot_supersedes_first(spark, odd_tables, tmp_path):
    smaller_tables = odd_market.write_tables(
        tmp_path, price_reports=odd_market.make_report_rows()[:5]
    )
    for tables in (odd_tables, smaller_tables):
        write_raw_snapshot(spark, tables, f"{tmp_path}/snapshot")
    assert len(read_csv(f"{published(spark, f'{tmp_path}/snapshot')}/raw_rows")) == 5


@pytest.mark.parametrize(
    ("source", "table"), [("payloads", "report_payloads"), ("feed", "price_feed")]
)
def test_filters_and_hub_backfill_apply_to_every_source(
    spark, tmp_path, capsys, source, table
):
    rng = np.random.default_rng(14)
    prices = price_rows(
        {point: rng.normal(30, 9, 96).round(2) for point in ["HB_NORTH", *"ABCDE"]},
        minutes=60,
    )
    records = [
        (seq, ts, {"timestamp": str(ts), "settlementPoint": point, "spp": spp})
        for point, ts, seq, spp in prices
    ]
    tables = odd_market.write_tables(
        tmp_path,
        report_payloads=[
            (seq, ts, None, json.dumps({"data": [row]})) for seq, ts, row in records
        ],
        price_feed=[
            (seq, ts, str(ts), point, price) for point, ts, seq, price in prices
        ],
    )
    (tmp_path / "points.txt").write_text("A\nB\nC\nD\n")
    filter_args = [
        "--start",
        "2025-01-02",
        "--end",
        "2025-01-03",
        "--points",
        f"{tmp_path}/points.txt",
    ]
    path_args = ["--input", f"{tables}/{table}.parquet", "--output", f"{tmp_path}/out"]
    cli.main(["select", "--source", source, *path_args, *filter_args])

    result = json.loads(capsys.readouterr().out)
    expected = slow.Study(
        slow.Market(
            [price for price in prices if price[0] != "E" and price[1].day in (2, 3)]
        )
    )
    assert_same(
        [(result["top3"], result["objective"], result["hurdle"])], [expected.outcome]
    )
    assert result["hub_backfilled"] and result["price_rows"] == 5 * 48


def test_batch_processes_only_pending_runs(spark, odd_tables, tmp_path):
    requests = read_table(spark, odd_tables, "run_options")
    tables = [
        read_table(spark, odd_tables, name) for name in ("price_reports", "point_lists")
    ]
    first = batch.run_batch(requests.filter("run_id = 100"), *tables, str(tmp_path))
    second = batch.run_batch(
        requests.filter("run_id IN (100, 90, 89, 88)"),
        *tables,
        str(tmp_path),
        runs_per_wave=2,
    )
    assert_same(
        second,
        rows(first)
        + [(run_id, "bad_options", None, None, None) for run_id in (88, 89, 90)],
    )
    (saved,) = TableStore(spark, str(tmp_path)).read(batch.SELECTIONS).collect()
    assert (saved.run_id, saved.top3, saved.hub, saved.top_m) == (
        100,
        first.first().top3,
        "HB_NORTH",
        150,
    )


def test_stability_matches_selections_on_resampled_histories(spark):
    # Every day starts and ends with the same constant prices, so days can be resampled in any order.
    rng = np.random.default_rng(13)
    days = 40
    resamples = 6
    padding = [20.0] * 3
    series = {
        f"P{n}": [
            price
            for _ in range(days)
            for price in padding + list(20 + 150 * rng.standard_t(3, 18)) + padding
        ]
        for n in range(7)
    } | {"HB_NORTH": [10.0] * 24 * days}
    by_day = slow.group_by_key(
        (price[1].date(), price) for price in price_rows(series, minutes=60)
    )
    draws = rows(
        stability.bootstrap_days(
            make_df(spark, zip(by_day), "price_date date"), resamples, seed=7
        )
    )
    histories = slow.group_by_key(
        (
            resample,
            (point, ts + timedelta((target_date - source_date).days), seq, price),
        )
        for resample, target_date, source_date in draws
        for point, ts, seq, price in by_day[source_date]
    )
    studies = [
        slow.Study(slow.Market(history), corr_lambda=200.0)
        for history in histories.values()
    ]
    wins = Counter(point for study in studies for point in study.outcome[0])
    scores = slow.group_by_key(
        entry for study in studies for entry in study.candidates.items()
    )

    panel = make_panel(spark, series, minutes=60)
    result = stability.selection_stability(
        panel, SelectionOptions(corr_lambda=200.0), resamples
    )
    assert len(wins) > 3
    assert_same(
        result,
        [
            (p, resamples, resamples, wins[p], wins[p] / resamples, fmean(s), pstdev(s))
            for p, s in scores.items()
        ],
    )
