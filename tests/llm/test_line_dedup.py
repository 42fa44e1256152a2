import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riverstage.llm.line_dedup import MAX_PAGE_RATIO, remove_boilerplate
from riverstage.llm.url_filter import url_host
from tests.building import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    records,
    make_partitioned_df,
    add_conflicting_columns,
)


def run_line_dedup(corpus, **options):
    result = remove_boilerplate(documents(corpus), col("source"), **options)
    return [
        rest for _, *rest in collect_rows(result, "doc_id", "text", "removed_lines")
    ]


def test_removes_line_only_on_hosts_where_it_exceeds_max_ratio(as_if_large):
    # The URLs are fictitious.
    rows = [(f"https://small.test/{n}", f"menu\nown {n}") for n in range(3)]
    rows += [(f"https://LARGE.test/{n}", f"menu\nown {n}") for n in range(3)]
    rows += [(f"https://large.test/{n}", f"own {n}") for n in range(3, 6)]
    pages_df = make_partitioned_df("url string, text string", rows)
    result = dict(
        collect_rows(
            remove_boilerplate(pages_df, url_host(col("url")), 0.5), "url", "text"
        )
    )
    assert result == dict(rows) | {
        f"https://small.test/{n}": f"own {n}" for n in range(3)
    }


def test_counts_each_line_once_per_distinct_page():
    corpus = [
        (1, "again\nagain\nboth", "a"),
        (2, "both", "a"),
        (3, "again\nagain\nboth", "a"),
    ]
    assert run_line_dedup(corpus) == [["again\nagain", 1], ["", 1], ["again\nagain", 1]]


@pytest.mark.parametrize("max_ratio", [0, 0.1, 0.3])
def test_matches_brute_force_line_counts(max_ratio):
    rng = random.Random(0)
    lines = [f"line {int(rng.paretovariate(0.5))}" for _ in range(600)]
    corpus = [
        (n, "\n".join(lines[4 * n :][: n % 5]), f"site {n % 3}") for n in range(150)
    ]
    expected = []
    for _, text, site in corpus:
        pages = [
            page.split("\n")
            for page in {page for _, page, page_site in corpus if page_site == site}
        ]
        max_pages, doc_lines = max(1, max_ratio * len(pages)), text.split("\n")
        kept_lines = [
            line
            for line in doc_lines
            if not line or sum(line in page for page in pages) <= max_pages
        ]
        expected.append(["\n".join(kept_lines), len(doc_lines) - len(kept_lines)])
    assert run_line_dedup(corpus, max_ratio=max_ratio) == expected


def test_higher_ratio_removes_fewer_lines_on_fifty_page_sites(spark, medium_data):
    pages_df = spark.read.parquet(str(medium_data / "documents.parquet"))
    strict_count, default_count, lenient_count = (
        remove_boilerplate(pages_df, col("source"), ratio)
        .agg(F.sum("removed_lines"))
        .first()[0]
        for ratio in (0, MAX_PAGE_RATIO, 2 * MAX_PAGE_RATIO)
    )
    assert strict_count > default_count > lenient_count > 0


def test_ignores_surrounding_whitespace_and_preserves_remaining_lines():
    corpus = [
        (1, " foot\t\r\n\n  kept \r\nfoot\n", None),
        (2, "foot", None),
        (3, "\n \nFoot", None),
        (4, None, None),
        (5, "foot", ""),
    ]
    assert run_line_dedup(corpus) == [
        ["\n  kept \r\n", 2],
        ["", 1],
        ["\n \nFoot", 0],
        [None, 0],
        ["foot", 0],
    ]


def test_removes_all_boilerplate_lines_regardless_of_page_length():
    lengths = [1, 2, 3, 4, 7, 8, 9, 60_000]
    pages = [(length, page) for length in lengths for page in range(2)]
    corpus = [
        (doc_id, "\n".join([f"own {page}", *map(str, range(length))]), f"site {length}")
        for doc_id, (length, page) in enumerate(pages)
    ]
    assert run_line_dedup(corpus) == [[f"own {page}", length] for length, page in pages]


def test_handles_edge_case_rows_and_conflicting_columns():
    long_row = (908, "\n".join(map(str, range(100_000))), "odd")
    input_df = add_conflicting_columns(
        documents([*EDGE_CASE_ROWS, long_row]), "kept", "removed_lines"
    )
    result = records(remove_boilerplate(input_df, col("source")))
    assert_conflicting_columns_preserved(result)
    assert Counter(
        (row["doc_id"], row["text"], row["removed_lines"]) for row in result
    ) == Counter((doc_id, text, 0) for doc_id, text, _ in [*EDGE_CASE_ROWS, long_row])
