"""Check reports that cannot be expressed in SQL against brute-force Python implementations."""

import math
from collections import Counter
from datetime import date
from itertools import product
from statistics import fmean

import numpy as np
import pytest

from tests import brute_force as slow
from tests.helpers import (
    assert_same,
    assert_within_rank_error,
    collect_dicts,
    rows,
    run_sql,
    read_input_rows,
)
from wattsite.market import FEATURES
from wattsite.queries import (
    basis,
    basis_sql,
    model,
    model_sql,
    payloads,
    points,
    points_sql,
    portfolio,
    prices,
    streams,
)

YEAR_START = date(2025, 1, 1)


def parametrize_reports(*reports):
    return pytest.mark.parametrize("report", reports)


def load_filtered_market(
    folder, point_names, start=date.min, end=date.max, hub="HB_NORTH"
):
    def row_filter(row):
        in_date_range = (
            row["deliverydate"] is not None and start <= row["deliverydate"] <= end
        )
        return in_date_range and (
            not point_names or row["settlementpoint"] in {hub, *point_names}
        )

    return slow.Market(slow.read_report_prices(folder, row_filter), hub)


@parametrize_reports(payloads.decode_payload_cells)
def test_decode_payload_cells(result, folder):
    def as_text(cell):
        return (
            str(cell).lower()
            if isinstance(cell, bool)
            else cell if isinstance(cell, str) else None
        )

    expected = [
        (
            payload_id,
            row_no,
            name,
            as_text(cell),
            float(cell) if type(cell) in (int, float) else None,
        )
        for payload_id, response in slow.read_responses(folder).items()
        for row_no, row in enumerate(response.rows, 1)
        for name, cell in row.items()
        if cell is not None
    ]
    assert_same(result, expected)


@parametrize_reports(payloads.payload_shape_audit)
def test_payload_shape_audit(result, folder):
    counts = Counter(
        (row["payload_id"], row["requested_point"])
        for row in read_input_rows(folder, "report_payloads")
    )
    decoded = slow.read_responses(folder)
    expected = [
        (key, point, n, decoded[key].shape, len(decoded[key].rows))
        for (key, point), n in counts.items()
    ]
    assert_same(result, expected)


@parametrize_reports(payloads.resolve_payload_columns)
def test_resolve_payload_columns(result, folder):
    decoded = slow.read_responses(folder)
    expected = [
        (key, *response.roles.values(), response.usable)
        for key, response in decoded.items()
        if response.rows
    ]
    assert_same(result, expected)


@parametrize_reports(payloads.union_payload_batches)
def test_union_payload_batches(result, folder):
    all_rows = [
        (key, row)
        for key, response in slow.read_responses(folder).items()
        for row in response.rows
    ]
    keys_by_column = slow.group_by_key(
        (name, key)
        for key, row in all_rows
        for name, cell in row.items()
        if cell is not None
    )
    expected = [
        (name, len(set(keys)), len(keys), len(all_rows))
        for name, keys in keys_by_column.items()
    ]
    assert_same(result, expected)


@parametrize_reports(payloads.ingest_report_payloads, streams.stream_ingest_payloads)
def test_ingested_prices(result, folder):
    assert_same(
        result,
        [
            (*seq, point, ts, price)
            for point, ts, seq, price in slow.payload_prices(folder)
        ],
    )


@parametrize_reports(prices.union_price_sources)
def test_union_price_sources(result, folder):
    expected = [
        ("report_payloads", *seq, point, ts, price)
        for point, ts, seq, price in slow.payload_prices(folder)
    ]
    for table, records in (
        ("price_reports", slow.read_report_prices(folder)),
        ("price_feed", slow.read_feed_prices(folder)),
    ):
        expected += [
            (table, seq, 1, point, ts, price) for point, ts, seq, price in records
        ]
    assert_same(result, expected)


@parametrize_reports(points.write_point_list)
def test_write_point_list(result, folder):
    text = "\n".join(
        name
        for _, name, _ in sorted(rows(run_sql(folder, points_sql.CANDIDATE_UNIVERSE)))
    )
    names = filter(None, map(str.strip, text.splitlines()))
    assert_same(result, list(enumerate(names, 1)))


@parametrize_reports(model.elastic_net_weights)
def test_elastic_net_weights(result, folder):
    weights = slow.Study(
        slow.load_report_market(folder), model_name="elasticnet"
    ).weights.tolist()
    assert_same(result, list(zip(FEATURES, range(1, 13), weights)))


@parametrize_reports(model.elastic_net_path)
def test_elastic_net_path(result, folder):
    study = slow.Study(slow.load_report_market(folder))
    expected = [
        (position, feature, penalty, weight)
        for position, penalty in enumerate([0.1, 0.3, 1.0, 3.0, 10.0, 30.0, 100.0], 1)
        for feature, weight in zip(
            FEATURES, slow.fit_elastic_net(study.z, study.y, penalty).tolist()
        )
    ]
    assert_same(result, expected)


@parametrize_reports(model.ridge_cross_validation)
def test_ridge_cross_validation(result, folder):
    study = slow.Study(slow.load_report_market(folder))
    errors = {
        penalty: [
            math.sqrt(fmean((study.y - y) ** 2))
            for y in slow.ridge_predictions(study.z, study.y, penalty)
        ]
        for penalty in [0.01, 0.1, 1.0, 10.0, 100.0, 1000.0]
    }
    best, _ = slow.select_best(
        [(penalty, -errors[penalty][1]) for penalty in reversed(errors)]
    )
    expected = [
        (position, penalty, *errors[penalty], penalty == best)
        for position, penalty in enumerate(errors, 1)
    ]
    assert_same(result, expected)


@parametrize_reports(model.forward_revenue_model)
def test_forward_revenue_model(result, folder):
    history = load_filtered_market(folder, (), end=date(2024, 12, 31))
    future = load_filtered_market(folder, (), YEAR_START)
    names = [point for point in history.features if point in future.monthly]
    y = np.array([fmean(future.monthly[point]) for point in names])
    fitted, held_out = slow.ridge_predictions(
        slow.z_scores([history.features[point] for point in names]), y
    )
    assert_same(result, list(zip(names, y, fitted, held_out)))


@parametrize_reports(model.score_new_pull)
def test_score_new_pull(result, folder):
    history = slow.load_report_market(folder)
    new_market = slow.Market(slow.payload_prices(folder))
    z = slow.z_scores(
        list(new_market.features.values()), list(history.features.values())
    )
    scores = z @ slow.Study(history).weights
    expected = [
        (point, score, point in history.features)
        for point, score in zip(new_market.features, scores)
    ]
    assert_same(result, expected)


@parametrize_reports(portfolio.greedy_portfolio)
def test_greedy_portfolio(result, folder):
    study = slow.Study(slow.load_report_market(folder))
    selected = []
    expected = []
    for pick_no in range(1, 11):
        scores = [
            (point, study.objective([*selected, point]))
            for point in study.candidates
            if point not in selected
        ]
        point, objective = slow.select_best(scores)
        expected.append(
            (pick_no, point, objective - study.objective(selected), objective)
        )
        selected.append(point)
    assert_same(result, expected)


@parametrize_reports(portfolio.portfolio_sensitivity)
def test_portfolio_sensitivity(result, folder):
    market = slow.load_report_market(folder)
    expected = []
    for percentile, risk_alpha, corr_lambda in product(
        [10, 25, 50], [0.0, 1.0, 4.0], [0.0, 0.5, 5.0, 50.0, 500.0]
    ):
        hurdle = slow.quantile(sum(market.monthly.values(), []), percentile / 100)
        top3, objective, _ = slow.Study(
            market, hurdle=hurdle, risk_alpha=risk_alpha, corr_lambda=corr_lambda
        ).outcome
        expected.append((percentile, risk_alpha, corr_lambda, hurdle, top3, objective))
    assert_same(result, expected)


@parametrize_reports(basis.approx_basis_tail)
def test_approx_basis_tail(result, folder):
    abs_basis = slow.group_by_key(
        (group, abs(value))
        for point, series in slow.load_report_market(folder).basis.items()
        for ts, value in series
        for month in [f"{ts:%Y-%m}"]
        for group in [
            ("point_month", point, month),
            ("point", point, ""),
            ("month", "", month),
            ("all", "", ""),
        ]
    )
    estimates = rows(result)
    assert_same(
        [row[:4] for row in estimates],
        [(*group, len(values)) for group, values in abs_basis.items()],
    )
    for *group, _, p95, p99 in estimates:
        assert p95 <= p99
        assert_within_rank_error(p95, abs_basis[tuple(group)], 0.95)
        assert_within_rank_error(p99, abs_basis[tuple(group)], 0.99)


@parametrize_reports(model.approx_node_features)
def test_approx_node_features(result, folder):
    market = slow.load_report_market(folder)
    exact = {
        row["settlement_point"]: row
        for row in run_sql(folder, model_sql.NODE_FEATURES).to_pylist()
    }
    estimates = collect_dicts(result)
    exact_columns = ["settlement_point", *FEATURES[:8], "basis_sign_flip_rate"]
    assert_same(
        *(
            [[row[name] for name in exact_columns] for row in records]
            for records in (estimates, exact.values())
        )
    )
    for row in estimates:
        abs_basis = [
            abs(value) for _, value in market.basis.get(row["settlement_point"], [])
        ]
        if not abs_basis:
            assert (
                row["basis_abs_p90"]
                is row["basis_abs_p99"]
                is row["basis_extreme_avg_runlen"]
                is None
            )
            continue
        for percentile in (90, 95, 99):
            assert_within_rank_error(
                row[f"basis_abs_p{percentile}"], abs_basis, percentile / 100
            )
        run_length = slow.mean_run_length(
            magnitude - row["basis_abs_p90"] > 1e-9 for magnitude in abs_basis
        )
        assert row["basis_extreme_avg_runlen"] == pytest.approx(run_length)


@parametrize_reports(basis.approx_correlated_pairs)
def test_approx_correlated_pairs(result, folder):
    ts_counts = {
        point: len(timestamps)
        for point, timestamps in slow.load_report_market(folder).mean_basis.items()
    }
    qualifying = {
        (a, b): (a, b, overlap, rho)
        for a, b, overlap, rho in map(
            dict.values, run_sql(folder, basis_sql.BASIS_CORRELATION).to_pylist()
        )
        if (rho or 0) >= 0.95
        and overlap >= max(96, 0.9 * ts_counts[a], 0.9 * ts_counts[b])
    }
    actual = rows(result)
    assert_same(actual, [qualifying[row[:2]] for row in set(actual)])
    assert len(actual) >= 0.9 * len(qualifying) > 0
