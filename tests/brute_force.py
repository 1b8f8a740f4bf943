"""Unoptimized Python reference implementations that compute expected results without Spark.

A price record is a tuple ``(point, ts, seq, price)``.
"""

import json
import math
import re
from collections import defaultdict
from datetime import datetime, time, timedelta
from functools import cache, cached_property
from itertools import combinations, groupby, pairwise
from statistics import fmean, median

import numpy as np

from tests.helpers import read_input_rows

TOLERANCE = 1e-9

# Accepted column names for each role, in priority order.
ROLE_ALIASES = {
    "ts": ("deliverydatetime", "delivery_datetime", "timestamp"),
    "point": ("settlementpoint", "settlement_point", "settlement_point_name"),
    "price": ("settlementpointprice", "price", "spp"),
    "date": ("deliverydate", "delivery_date", "date"),
    "hour": ("deliveryhour", "hour"),
    "interval": ("deliveryinterval", "interval"),
}


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def quantile(values, level):
    return float(np.quantile(values, level))


def parse_decimal(text):
    if text and re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def read_report_prices(folder, predicate=lambda row: True):
    prices = []
    for row in filter(predicate, read_input_rows(folder, "price_reports")):
        day = row["deliverydate"]
        hour = row["deliveryhour"]
        interval = row["deliveryinterval"]
        price = parse_decimal(row["settlementpointprice"])
        if None not in (day, hour, interval, row["settlementpoint"], price):
            ts = datetime.combine(day, time()) + timedelta(
                hours=hour, minutes=15 * (interval - 1)
            )
            prices.append((row["settlementpoint"], ts, row["row_id"], price))
    return prices


def read_point_lists(folder):
    """Return the set of settlement point names in each list, keyed by list name."""
    lines_by_list = group_by_key(
        (row["list_name"], (row["line_text"] or "").strip())
        for row in read_input_rows(folder, "point_lists")
    )
    return {
        name: {line for line in lines if line[:1] not in ("", "#")}
        for name, lines in lines_by_list.items()
    }


def parse_strict_time(text, *patterns):
    for pattern in patterns:
        try:
            parsed = datetime.strptime(text, pattern)
        except (TypeError, ValueError):
            continue
        if parsed.strftime(pattern) == text:
            return parsed
    return None


def parse_timestamp(text):
    return parse_strict_time(text, "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S")


def read_feed_prices(folder):
    distinct_records = {
        (
            row["settlement_point_name"],
            parse_timestamp(row["delivery_datetime"]),
            row["message_id"],
            row["spp"],
        )
        for row in read_input_rows(folder, "price_feed")
    }
    return [
        record
        for record in distinct_records
        if None not in record and math.isfinite(record[3])
    ]


class Response:
    """A parsed response payload with its ``shape``, ``columns`` and ``rows`` (as dicts)."""

    def __init__(self, payload):
        self.shape = "no_table"
        self.columns = []
        self.rows = []
        try:
            document = json.loads(payload, parse_constant=int)
        except (TypeError, ValueError):
            self.shape = "unreadable"
            return
        candidate_tables = [("", _get_member(document, "data", list))]
        candidate_tables += [
            ("embedded_", value)
            for value in _get_member(document, "_embedded", dict).values()
        ]
        for prefix, table in candidate_tables:
            match table:
                case [dict(), *_]:
                    self.shape = prefix + "records"
                    self.rows = [row if isinstance(row, dict) else {} for row in table]
                    self.columns = [name for row in self.rows for name in row]
                case [list() as first_row, *_]:
                    self.shape = prefix + "positional"
                    names = list(
                        filter(
                            None,
                            (
                                _get_member(f, "name", str)
                                for f in _get_member(document, "fields", list)
                            ),
                        )
                    )
                    self.columns = (
                        names
                        if len(names) == len(first_row)
                        else list(map(str, range(len(first_row))))
                    )
                    self.rows = [
                        dict(zip(self.columns, row)) if isinstance(row, list) else {}
                        for row in table
                    ]
            if self.rows:
                break

    @cached_property
    def roles(self):
        column_lookup = {name.lower(): name for name in dict.fromkeys(self.columns)}
        return {
            role: next(filter(None, map(column_lookup.get, aliases)), None)
            for role, aliases in ROLE_ALIASES.items()
        }

    @property
    def usable(self):
        return bool(
            self.roles["point"]
            and self.roles["price"]
            and (self.roles["ts"] or self.roles["date"])
        )

    def price(self, row):
        fields = {"hour": 0, "interval": 1} | {
            role: row.get(name) for role, name in self.roles.items() if name
        }
        time_parts = [fields["hour"], fields["interval"]]
        if "ts" in fields:
            ts = parse_timestamp(fields["ts"])
        elif all(type(part) in (int, float) and part % 1 == 0 for part in time_parts):
            day = parse_strict_time(fields["date"], "%Y-%m-%d")
            ts = day and day + timedelta(
                hours=time_parts[0], minutes=15 * (time_parts[1] - 1)
            )
        else:
            ts = None
        return (
            fields["point"] if isinstance(fields["point"], str) else None,
            ts,
            parse_decimal(str(fields["price"])),
        )


def _get_member(obj, key, expected_type):
    value = obj.get(key) if isinstance(obj, dict) else None
    return value if isinstance(value, expected_type) else expected_type()


@cache
def read_responses(folder):
    return {
        row["payload_id"]: Response(row["payload"])
        for row in read_input_rows(folder, "report_payloads")
    }


def payload_prices(folder):
    records = [
        (*response.price(row), (payload_id, row_no))
        for payload_id, response in read_responses(folder).items()
        if response.usable
        for row_no, row in enumerate(response.rows, 1)
    ]
    return [
        (point, ts, seq, price)
        for point, ts, price, seq in records
        if None not in (point, ts, price)
    ]


def mean_run_length(flags):
    return fmean([len(list(run)) for flag, run in groupby(flags) if flag] or [0])


class Market:
    """Metrics for each settlement point, computed from a list of price records."""

    def __init__(self, prices, hub="HB_NORTH"):
        self.series = group_by_key(
            (point, (ts, price)) for point, ts, _, price in sorted(prices)
        )
        self.hub_prices = group_by_key(self.series.get(hub, []))
        gap_seconds = [
            (b[0] - a[0]).total_seconds()
            for series in self.series.values()
            for a, b in pairwise(series)
        ]
        interval_minutes = round(median(gap_seconds or [900]) / 60)
        self.window = interval_minutes and max(1, round(180 / interval_minutes))

    @cached_property
    def daily(self):
        """Daily range of the rolling mean price, as ``{point: {date: spread}}``."""
        spreads = {}
        for point, series in self.series.items():
            windows = [
                series[end - self.window : end]
                for end in range(self.window, len(series) + 1)
                if self.window
            ]
            means_by_day = group_by_key(
                (window[-1][0].date(), fmean(price for _, price in window))
                for window in windows
            )
            if means_by_day:
                spreads[point] = {
                    day: max(values) - min(values)
                    for day, values in means_by_day.items()
                }
        return spreads

    @cached_property
    def monthly(self):
        """Monthly proxies (mean daily spread per month), as ``{point: [proxy, ...]}``."""
        return {
            point: list(
                map(
                    fmean,
                    group_by_key(
                        (day.replace(day=1), spread) for day, spread in spreads.items()
                    ).values(),
                )
            )
            for point, spreads in self.daily.items()
        }

    @cached_property
    def basis(self):
        """Point price minus hub price at matching timestamps, as ``{point: [(ts, basis), ...]}``."""
        return group_by_key(
            (point, (ts, price - hub_price))
            for point, series in self.series.items()
            for ts, price in series
            for hub_price in self.hub_prices.get(ts, [])
        )

    @cached_property
    def features(self):
        """The twelve features per point, omitting points with missing features."""
        features_by_point = {}
        for point in sorted(self.daily.keys() & self.basis.keys()):
            spreads = list(self.daily[point].values())
            prices = np.array([price for _, price in self.series[point]])
            basis = np.array([value for _, value in self.basis[point]])
            abs_basis = np.abs(basis)
            features_by_point[point] = [
                *(quantile(spreads, level) for level in (0.9, 0.95)),
                fmean(spreads),
                fmean(prices < 0),
                *(
                    metric(prices > threshold)
                    for threshold in (500, 1000)
                    for metric in (fmean, mean_run_length)
                ),
                *(quantile(abs_basis, level) for level in (0.95, 0.99)),
                fmean(
                    [a * b < 0 for a, b in pairwise(basis[abs_basis >= 1e-6])] or [0]
                ),
                mean_run_length(abs_basis - quantile(abs_basis, 0.9) > TOLERANCE),
            ]
        return features_by_point

    @cached_property
    def mean_basis(self):
        return {
            point: {ts: fmean(v) for ts, v in group_by_key(rows).items()}
            for point, rows in self.basis.items()
        }

    @cache
    def rho(self, point_a, point_b):
        """Return the basis correlation used in the portfolio penalty, or 0 if it is undefined."""
        basis_a = self.mean_basis[point_a]
        basis_b = self.mean_basis[point_b]
        aligned = np.array(
            [(basis_a[ts], basis_b[ts]) for ts in basis_a.keys() & basis_b.keys()]
        )
        return (
            float(np.corrcoef(aligned.T)[0, 1])
            if len(aligned) and np.ptp(aligned, axis=0).min() > TOLERANCE
            else 0.0
        )


@cache
def load_report_market(folder):
    return Market(read_report_prices(folder))


def z_scores(values, training=None):
    values, training = np.array(values), np.array(
        values if training is None else training
    )
    std = training.std(axis=0)
    return (values - training.mean(axis=0)) / np.where(std < TOLERANCE, np.inf, std)


def fit_ridge(z, y, reg_alpha=1.0):
    """Return the ridge intercept and weights, using least squares augmented with one row per weight."""
    n_features = z.shape[1]
    design = np.block(
        [
            [np.ones((len(z), 1)), z],
            [np.zeros((n_features, 1)), math.sqrt(reg_alpha) * np.eye(n_features)],
        ]
    )
    solution = np.linalg.lstsq(design, np.concatenate([y, np.zeros(n_features)]))[0]
    return solution[0], solution[1:]


def fit_elastic_net(z, y, reg_alpha=1.0, l1_ratio=0.2):
    """Return the elastic net weights, using proximal gradient descent directly on the feature matrix."""
    weights = np.zeros(z.shape[1])
    step_size = 1 / (z.shape[1] + reg_alpha)
    for _ in range(20_000):
        gradient = (
            z.T @ (z @ weights - (y - y.mean())) / len(z)
            + reg_alpha * (1 - l1_ratio) * weights
        )
        updated = weights - step_size * gradient
        weights = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * reg_alpha * l1_ratio, 0
        )
    return weights


def ridge_predictions(z, y, reg_alpha=1.0):
    """Return the in-sample and leave-one-out predictions for each point."""
    loo_fits = [
        fit_ridge(np.delete(z, i, 0), np.delete(y, i), reg_alpha) for i in range(len(z))
    ]
    intercept, weights = fit_ridge(z, y, reg_alpha)
    return intercept + z @ weights, np.array(
        [c + row @ w for row, (c, w) in zip(z, loo_fits)]
    )


def select_best(scored_items):
    """Return the first ``(item, score)`` whose score is within ``TOLERANCE`` of the maximum."""
    max_score = max(score for _, score in scored_items)
    return next(entry for entry in scored_items if entry[1] >= max_score - TOLERANCE)


class Study:
    """Model fitting, risk scoring and portfolio search over all or a subset of a market's points."""

    def __init__(
        self,
        market,
        members=None,
        model_name="ridge",
        reg_alpha=1.0,
        l1_ratio=0.2,
        **risk_options,
    ):
        self.market = market
        self.options = {
            "risk_alpha": 1.0,
            "corr_lambda": 0.5,
            "top_m": 150,
        } | risk_options
        members = set(market.series if members is None else members)
        self.points = [point for point in market.features if point in members]
        if not self.points:
            return
        self.z = z_scores([market.features[point] for point in self.points])
        self.y = np.array([fmean(market.monthly[point]) for point in self.points])
        if model_name == "ridge":
            _, self.weights = fit_ridge(self.z, self.y, reg_alpha)
        else:
            self.weights = fit_elastic_net(self.z, self.y, reg_alpha, l1_ratio)
        monthly_proxies = [
            proxy for point in members for proxy in market.monthly.get(point, [])
        ]
        self.hurdle = self.options.get("hurdle", quantile(monthly_proxies, 0.25))

    def downside(self, point):
        losses = [max(0.0, self.hurdle - proxy) for proxy in self.market.monthly[point]]
        return fmean(
            loss for loss in losses if loss >= quantile(losses, 0.95) - TOLERANCE
        )

    @cached_property
    def candidates(self):
        """The ``top_m`` candidates in rank order, as ``{point: base_score}``."""
        base_scores = [
            (
                point,
                float(self.z[i] @ self.weights)
                - self.options["risk_alpha"] * self.downside(point),
            )
            for i, point in enumerate(self.points)
        ]
        return dict(
            sorted(base_scores, key=lambda entry: -round(entry[1], 9))[
                : self.options["top_m"]
            ]
        )

    def objective(self, sites):
        total_correlation = sum(
            self.market.rho(*sorted(pair)) for pair in combinations(sites, 2)
        )
        return (
            sum(self.candidates[site] for site in sites)
            - self.options["corr_lambda"] * total_correlation
        )

    @cached_property
    def outcome(self):
        """The best portfolio as ``(top3, objective, hurdle)``; all None with fewer than three candidates."""
        names = list(self.candidates)
        if len(names) < 3:
            return None, None, None
        scores = np.array(list(self.candidates.values()))
        rho = np.array(
            [[self.market.rho(*sorted([a, b])) for b in names] for a in names]
        )
        i, j, k = all_triples(len(names))
        objectives = (
            scores[i]
            + scores[j]
            + scores[k]
            - self.options["corr_lambda"] * (rho[i, j] + rho[i, k] + rho[j, k])
        )
        best_idx = np.argmax(objectives >= objectives.max() - TOLERANCE)
        return (
            [names[indices[best_idx]] for indices in (i, j, k)],
            float(objectives[best_idx]),
            self.hurdle,
        )


@cache
def all_triples(count):
    return np.array(list(combinations(range(count), 3))).T
