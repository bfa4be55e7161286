"""Tests for every built-in query on the sample tables, a dirty copy of them and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from crosstally.queries import all_queries
from tests import event_log
from tests.compare import assert_matches_sql, load_sql_statements
from tests.rough_tables import write_empty_tables, write_rough_tables

QUERIES = all_queries()
STATEMENTS = load_sql_statements()
DATASET_WRITERS = {"rough": write_rough_tables, "empty": write_empty_tables}


@pytest.fixture(scope="module", params=["sample", *DATASET_WRITERS])
def tables(request, data_dir, tmp_path_factory):
    if request.param == "sample":
        return data_dir
    output_dir = tmp_path_factory.mktemp(request.param)
    DATASET_WRITERS[request.param](data_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def run(request, spark, tables):
    """Run the selected queries concurrently for speed; return their futures and Spark activity."""
    test_items = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = {item.callspec.params.get("name") for item in test_items} & {*QUERIES}

    def run_query(name):
        return QUERIES[name](spark.newSession(), tables).toArrow()

    with event_log.recorded(spark) as activity, ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_query, name) for name in sorted(query_names)}
    return futures, activity


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(run, tables, name):
    futures, _ = run
    assert_matches_sql(futures[name].result(), tables, STATEMENTS[name])


@pytest.mark.parametrize("name", sorted({*QUERIES} - {*STATEMENTS}))
def test_query_without_reference_sql_returns_rows_unless_input_is_empty(
    request, run, name
):
    futures, _ = run
    is_empty = request.node.callspec.params["tables"] == "empty"
    assert (futures[name].result().num_rows == 0) == is_empty


def test_query_plans_have_no_cross_joins_or_python_udfs(run):
    _, activity = run
    forbidden_patterns = ("Cartesian", "NestedLoop", "Python", "Pandas")
    assert not {
        node
        for node in activity.nodes
        if any(pattern in node for pattern in forbidden_patterns)
    }
