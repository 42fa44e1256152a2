"""Tests for URL filtering. All hosts and URLs are synthetic."""

import random

from pyspark.sql.functions import spark_partition_id

from riverstage.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.building import collect_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    records,
    make_partitioned_df,
    add_conflicting_columns,
)

RULES = [
    ("test", "/", "block"),
    ("shop.test", "/en/", "allow"),
    ("test", "/en/longer/", "block"),
    ("Tie.example", "/x", "allow"),
    ("tie.example", "/x", "block"),
    ("a.example", "/", "block"),
    ("example", "/ab", "allow"),
    ("whole.example", None, "block"),
    (None, "/", "block"),
    ("", "", "block"),
    ("invalid", "/", None),
]


def make_pages(urls):
    return make_partitioned_df("page_id long, url string", enumerate(urls))


def test_parses_host_and_path_and_applies_longest_matching_rule():
    expected = {
        "https://WWW.Shop.TEST/en/A?x=/#y": (
            "www.shop.test",
            "/en/A",
            "shop.test/en/",
            "allow",
        ),
        "https://shop.test/EN/": ("shop.test", "/EN/", "test/", "block"),
        "https://myshop.test/en/": ("myshop.test", "/en/", "test/", "block"),
        "https://shop.test.example/en/": ("shop.test.example", "/en/", None, "allow"),
        "https://shop.test#/en/": ("shop.test", "", None, "allow"),
        "x://shop.test/en/longer/": (
            "shop.test",
            "/en/longer/",
            "test/en/longer/",
            "block",
        ),
        "https://tie.example/x": ("tie.example", "/x", "tie.example/x", "block"),
        "https://a.example/ab": ("a.example", "/ab", "a.example/", "block"),
        "https://É.whole.example?to=b://test/": (
            "É.whole.example",
            "",
            "whole.example",
            "block",
        ),
        "https://invalid/": ("invalid", "/", None, "allow"),
        "shop.test/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = apply_url_rules(
        make_pages(expected), make_partitioned_df(RULE_SCHEMA, RULES)
    )
    assert {url: tuple(rest) for _, url, *rest in collect_rows(result_df)} == expected


def test_nested_rules_across_range_partitions_match_brute_force(as_if_large):
    rng = random.Random(1)

    def random_host(depth):
        return ".".join(rng.choices(["a", "a-b", "ab", "", "é", "a!"], k=depth))

    def random_path():
        return "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))

    rules = {
        (random_host(n % 3 + 1), random_path()): rng.choice(["allow", "block"])
        for n in range(200)
    }
    urls = [(random_host(n % 4 + 1), random_path()) for n in range(3000)]

    def brute_force_match(url_host, url_path):
        matches = [
            (len(host + path), len(host), host + path, verdict)
            for (host, path), verdict in rules.items()
            if host
            and f".{url_host}".endswith(f".{host}")
            and url_path.startswith(path)
        ]
        return max(matches)[2:] if matches else (None, "block")

    rules_df = make_partitioned_df(
        RULE_SCHEMA, [(*rule, verdict) for rule, verdict in rules.items()]
    )
    result_df = apply_url_rules(
        make_pages(f"s://{host}{path}" for host, path in urls),
        rules_df,
        default="block",
    )
    assert collect_rows(result_df, "page_id", "rule", "verdict") == [
        (page_id, *brute_force_match(*url)) for page_id, url in enumerate(urls)
    ]


def test_skewed_host_is_spread_across_partitions():
    skewed_df = make_pages(f"https://hot.test/{n}" for n in range(4000))
    result_df = apply_url_rules(skewed_df, make_partitioned_df(RULE_SCHEMA, RULES))
    partition_counts = collect_rows(
        result_df.groupBy(spark_partition_id(), "verdict").count(), "verdict", "count"
    )
    assert {verdict for verdict, _ in partition_counts} == {"block"}
    assert max(count for _, count in partition_counts) < 1000


def test_handles_duplicate_rows_long_urls_and_conflicting_columns():
    url = "https://" + "a." * 20_000 + "test/" + "b" * 500_000
    duplicates_df = make_partitioned_df("page_id long, url string", [(None, url)] * 3)
    rows = records(
        apply_url_rules(
            add_conflicting_columns(duplicates_df, "Rule"),
            make_partitioned_df(RULE_SCHEMA, RULES),
        )
    )
    assert [(row["rule"], "Rule" in row) for row in rows] == [("test/", False)] * 3
    assert_conflicting_columns_preserved(rows)


def test_handles_empty_pages_or_rules():
    assert (
        collect_rows(
            apply_url_rules(make_pages([]), make_partitioned_df(RULE_SCHEMA, RULES))
        )
        == []
    )
    unmatched_df = apply_url_rules(
        make_pages(["a://test/"]), make_partitioned_df(RULE_SCHEMA, [])
    )
    assert collect_rows(unmatched_df, "rule", "verdict") == [(None, "allow")]
