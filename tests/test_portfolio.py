import random
from itertools import combinations

from pyspark.sql.functions import col

from tests.helpers import assert_same, make_df
from wattsite.operators import portfolio
from wattsite.operators.staging import stage
from wattsite.plans.study import Studies, choose_sites


def find_best_triples(spark, base_scores, rho, settings):
    """Return the best triple of sites for each ``(corr_lambda, top_m)`` setting."""
    scores = make_df(
        spark,
        [
            (*setting, point, score, 0.0, 0.0)
            for setting in settings
            for point, score in base_scores.items()
        ],
        "corr_lambda double, top_m int, settlement_point string, v_i double, d_i double, hurdle double",
    )
    rho_df = make_df(
        spark,
        [(*pair, value) for pair, value in rho.items()],
        "point_a string, point_b string, rho double",
    )
    varying = {name: col(name) for name in ("corr_lambda", "top_m")}
    studies = Studies(by=tuple(varying), varying=varying)
    return choose_sites(
        stage(scores), lambda pairs: portfolio.with_correlation(pairs, rho_df), studies
    ).drop("hurdle")


def test_correlation_penalty_displaces_higher_scoring_site(spark):
    base_scores = {"A": 10.0, "B": 9.0, "C": 8.0, "E": 7.9 + 1e-12, "D": 7.9}
    result = find_best_triples(
        spark,
        base_scores,
        {("A", "C"): 1.0, ("A", "B"): None},
        [(0.5, 150), (0.0, 150), (0.5, 3), (0.5, 2)],
    )
    assert_same(
        result,
        [
            (0.5, 150, list("ABD"), 26.9),
            (0.0, 150, list("ABC"), 27.0),
            (0.5, 3, list("ABC"), 26.5),
        ],
    )


def test_pruned_search_matches_exhaustive_search(spark, either_path):
    rng = random.Random(11)
    base_scores = dict(
        sorted(
            ((f"P{n}", rng.uniform(-6, 6)) for n in range(30)),
            key=lambda entry: -entry[1],
        )
    )
    rho = {
        pair: rng.choice([-1.0, 1.0, rng.uniform(-1, 1)])
        for pair in combinations(base_scores, 2)
    }
    expected = []
    for corr_lambda in (-3.0, -0.3, 0.1, 0.5, 1.0, 50.0):
        objectives = {
            sites: sum(map(base_scores.get, sites))
            - corr_lambda * sum(map(rho.get, combinations(sites, 2)))
            for sites in combinations(base_scores, 3)
        }
        best = max(objectives, key=objectives.get)
        expected.append((corr_lambda, 150, list(best), objectives[best]))
    assert_same(
        find_best_triples(spark, base_scores, rho, [row[:2] for row in expected]),
        expected,
    )
