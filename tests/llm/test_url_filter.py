import random
import re

import pytest

from tests.helpers import assert_same, make_df, rows, spark_conf
from tests.llm.documents import lower_ascii, get_physical_plan, with_conflicting_columns
from wattsite.errors import InvalidOptionsError
from wattsite.llm.url_filter import classify_urls

# All URLs in this file are synthetic.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("com", "/de/", "block"),
]


def run_url_filter(spark, pages, rules):
    pages = with_conflicting_columns(make_df(spark, pages, "page_id long, url string"))
    return classify_urls(
        pages,
        with_conflicting_columns(
            make_df(spark, rules, "host string, path string, verdict string")
        ),
    )


def reference_rule_match(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = lower_ascii(host)
    valid_rules = [
        (lower_ascii(domain), path_prefix or "", verdict)
        for domain, path_prefix, verdict in rules
        if domain and verdict
    ]
    matching_rules = [
        rule
        for rule in valid_rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_match = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        host,
        path,
        best_match and best_match[0] + best_match[1],
        best_match and best_match[2],
    )


def test_matches_brute_force_reference(spark, either_path):
    rng = random.Random(20)

    def make_host():
        return ".".join(
            rng.choices(
                ["a", "A", "b", "ab", "a-b", "é", "", "org"], k=rng.randint(1, 4)
            )
        )

    def make_path():
        return "".join(
            rng.choices(
                ["/", "/a", "/ab", "/A", "/é", "/🔋", "/" + "long" * 9],
                k=rng.randint(0, 4),
            )
        )

    rules = [
        (make_host(), make_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    rules += [*rules[:20], ("b", None, "allow"), (None, "/", "block"), ("a", "/", None)]
    urls = [
        f"https://{make_host()}{make_path()}{rng.choice(['', '?q=/a', '#x://b/'])}"
        for _ in range(900)
    ]
    urls += ["http://b/a"] * 500
    urls += [
        None,
        "",
        "a.b/a",
        "://",
        "http://?a.b",
        "http://b/" + "x" * 100_000,
        "http://a\n.b/a\n",
    ]
    pages = [
        *enumerate(urls),
        (0, urls[0]),
        (0, urls[1]),
        (None, urls[2]),
        (None, urls[2]),
    ]
    with spark_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        matched_verdict_expr = "IF(rule IS NULL, NULL, verdict)"
        result = run_url_filter(spark, pages, rules).selectExpr(
            "page_id", "host", "path", "rule", matched_verdict_expr
        )
        assert_same(
            result,
            [(page_id, *reference_rule_match(url, rules)) for page_id, url in pages],
        )


def test_non_canonical_urls_do_not_bypass_block_rules(spark):
    expected = {
        "https://WWW.Example.org/es/1": ("example.org/es/", "block", None),
        "https://notexample.org/es/1": ("org/", "allow", None),
        "https://me:pw@shop.example.com.:443/de/1": (None, "block", "com/de/"),
        "https://example.com//fr/./../%64e/": (None, "block", "com/de/"),
        "https://example.com/de/../fr/": ("com/de/", "block", None),
        "https://example.org": (None, "allow", "org/"),
        "https://example.net/de/%zz": (None, "allow", None),
        "example.org/": (None, "block", None),
    }
    result = run_url_filter(spark, enumerate(expected), RULES)
    assert [row[3:] for row in sorted(rows(result))] == list(expected.values())
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Python", "Arrow", "Pandas", "NestedLoop", "Cartesian")
    )


def test_empty_tables(spark):
    assert rows(run_url_filter(spark, [], RULES)) == []
    assert rows(run_url_filter(spark, [(1, "http://a/b")], [])) == [
        (1, "a", "/b", None, "allow", None)
    ]


def test_rejects_unknown_verdict(spark):
    with pytest.raises(InvalidOptionsError):
        run_url_filter(spark, [], [("org", "/", "maybe")])
