"""Command-line entry point for the corpus queries."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from crosstally.cli import options
from crosstally.llm import queries
from crosstally.session import build_session

QUERIES = (
    queries.context_tree_scores,
    queries.document_languages,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.simhash_near_duplicates,
    queries.embedding_near_duplicates,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.formatted_conversations,
    queries.source_mixture,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and print or export its result."""
    parser = ArgumentParser(
        "crosstally.llm", description="Prepare a text corpus for training."
    )
    commands = options.Commands(parser)
    for query in QUERIES:
        subparser = commands.add(
            query.__name__, _run, options.output_options, summary=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.command(build_session(parser.prog), args)


def _run(spark: SparkSession, args: Namespace) -> None:
    options.deliver(args.query(spark, args.data), args)


if __name__ == "__main__":
    main()
