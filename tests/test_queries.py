"""Tests comparing each predefined query with its reference SQL."""

import pytest

from riverstage.plans.listing import all_queries, get_reference_sql
from riverstage.plans.thresholds import threshold_days
from tests.awkward_data import write_edge_case_tables, write_empty_tables
from tests.comparing import assert_matches_sql

QUERIES_WITH_SPEC = [
    query for query in all_queries().values() if get_reference_sql(query)
]
QUERIES_WITHOUT_SPEC = [
    query for query in all_queries().values() if not get_reference_sql(query)
]


@pytest.fixture(scope="module")
def awkward_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=1)
    return data_dir


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir)
    return data_dir


@pytest.mark.parametrize("query", QUERIES_WITH_SPEC)
def test_matches_reference_sql_on_gauge_network(spark, query, medium_data):
    assert_matches_sql(
        query(spark, str(medium_data)), get_reference_sql(query), medium_data
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SPEC)
def test_matches_reference_sql_on_edge_cases_with_broadcast_disabled(
    spark, query, awkward_data, as_if_large
):
    assert_matches_sql(
        query(spark, str(awkward_data)), get_reference_sql(query), awkward_data
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SPEC)
def test_matches_reference_sql_on_empty_tables(spark, query, empty_data):
    assert_matches_sql(
        query(spark, str(empty_data)), get_reference_sql(query), empty_data
    )


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SPEC)
def test_models_and_sketches_return_no_rows_on_empty_tables(spark, query, empty_data):
    assert query(spark, str(empty_data)).collect() == []


def test_missing_data_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        threshold_days(spark, str(tmp_path / "nowhere"))
