"""Test the corpus queries on sample, edge-case and empty tables, and with task failures."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow
import pyarrow.parquet
import pytest
from pyspark import TaskContext
from crosstally.llm import __main__ as command_line
from crosstally.llm import queries, queries_sql, recipe, simhash
from crosstally.llm.substring_dedup import remove_repeats
from crosstally.llm.tables import read
from crosstally.support import sizing
from tests import event_log
from tests.compare import assert_rows_equal, to_tuples


def conversation_digests(spark, data_dir):
    return queries.conversation_digests(read(spark, data_dir, "conversations"))


TABLES = ("documents", "embeddings", "pages", "benchmark", "labels", "conversations")

# Maps each query to the input table whose row count it preserves, if any.
QUERIES = {
    queries.context_tree_scores: "documents",
    conversation_digests: None,
    queries.embedding_near_duplicates: "embeddings",
    queries.repeated_passages: "documents",
    queries.benchmark_contamination: "documents",
    queries.simhash_near_duplicates: "documents",
    queries.toxicity_scores: "documents",
    queries.url_verdicts: "pages",
    queries.document_languages: "documents",
    queries.source_mixture: None,
}

# Column names the operators use themselves, which could collide with input columns.
CONFLICTING_COLUMNS = """
    id version score spans n_words n_removed item_ids fingerprint held_out row key node root weight
    host path rule verdict domain epoch n_tokens rank bucket message_id parent_id confirmed toxic
""".split()


def add_edge_cases(source: pyarrow.Table) -> pyarrow.Table:
    """Return a subset of rows with added duplicates, nulls in each column and conflicting columns."""
    records = source.slice(0, 60).to_pylist()
    records_with_nulls = [
        record | {name: None} for name in source.column_names for record in records[:3]
    ]
    result = pyarrow.Table.from_pylist(
        [*records, *records[:5], *records_with_nulls, {}], source.schema
    )
    for name in sorted({*CONFLICTING_COLUMNS} - {*source.column_names}):
        result = result.append_column(name, pyarrow.repeat("in the way", len(result)))
    return result


@pytest.fixture(scope="module", params=["sample", "rough", "empty"])
def run(request, spark, data_dir, tmp_path_factory):
    """Run all queries and return the input directory, result futures and Spark metrics."""
    input_dir = tmp_path_factory.mktemp(request.param)
    for name in TABLES:
        source = pyarrow.parquet.read_table(f"{data_dir}/{name}.parquet")
        variants = {
            "sample": source,
            "rough": add_edge_cases(source),
            "empty": source.slice(0, 0),
        }
        pyarrow.parquet.write_table(
            variants[request.param], input_dir / f"{name}.parquet"
        )

    def run_query(query):
        return query(spark.newSession(), str(input_dir)).toArrow()

    with event_log.recorded(spark) as metrics, ThreadPoolExecutor(6) as pool:
        futures = {query: pool.submit(run_query, query) for query in reversed(QUERIES)}
    return input_dir, futures, metrics


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_expected_row_count(run, query):
    input_dir, futures, _ = run
    input_metadata = pyarrow.parquet.read_metadata(
        input_dir / f"{QUERIES[query] or 'documents'}.parquet"
    )
    output_count = futures[query].result().num_rows
    assert (
        output_count == input_metadata.num_rows
        if QUERIES[query]
        else bool(output_count) == bool(input_metadata.num_rows)
    )


def test_queries_avoid_cartesian_and_nested_loop_joins(run):
    *_, metrics = run
    assert not [
        node for node in metrics.nodes if "Cartesian" in node or "NestedLoop" in node
    ]


@pytest.mark.parametrize(
    "query",
    [conversation_digests, queries.repeated_passages, queries.benchmark_contamination],
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, data_dir, monkeypatch, query
):
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", 0)
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(
            getattr(queries_sql, query.__name__.upper())
        ).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, expected)


def test_identifies_languages_of_held_out_documents(spark, larger_data_dir):
    labels_df = read(spark, larger_data_dir, "documents").select("doc_id", "lang")
    rows = (
        queries.document_languages(spark, larger_data_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) > 0.97 * len(is_correct)


def test_detects_held_out_toxic_documents(spark, larger_data_dir):
    labels_df = read(spark, larger_data_dir, "labels")
    scored_df = queries.toxicity_scores(spark, larger_data_dir).filter("held_out")
    outcomes = to_tuples(
        scored_df.join(labels_df, "doc_id").select("toxic", "predicted")
    )
    assert outcomes.count((1, 1)) > outcomes.count((1, 0)) + outcomes.count((0, 1))


@pytest.mark.parametrize(
    "operator", [remove_repeats, simhash.near_duplicates, recipe.training_mix]
)
def test_task_retries_do_not_change_results(spark, data_dir, operator):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    docs_df = read(spark, data_dir, "documents")
    flaky_df = docs_df.repartition(3).mapInArrow(fail_on_first_attempt, docs_df.schema)
    with event_log.recorded(spark) as metrics:
        actual = to_tuples(operator(flaky_df))
    assert metrics.failed_tasks >= 3
    assert_rows_equal(actual, operator(docs_df))


def test_cli_exports_query_results(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(
        ["document_languages", "--data", data_dir, "--output", f"{tmp_path}/out"]
    )
    exported_df = spark.read.parquet(f"{tmp_path}/out")
    assert exported_df.count() == read(spark, data_dir, "documents").count()
