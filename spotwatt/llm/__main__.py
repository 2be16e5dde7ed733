"""Run one corpus operator and write its result: ``python -m spotwatt.llm QUERY DATA OUTPUT``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from spotwatt.llm import queries
from spotwatt.session import build_session

QUERIES = (
    queries.toxicity_scores,
    queries.page_languages,
    queries.deduplicated_lines,
    queries.simhash_groups,
    queries.warc_round_trip,
    queries.source_mixture,
    queries.embedding_groups,
    queries.bpe_round_trip,
    queries.url_verdicts,
    queries.exact_duplicates,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected on the command line."""
    parser = ArgumentParser(
        prog="python -m spotwatt.llm",
        description="Apply a corpus operator to its whole table.",
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__,
            help=query.__doc__.splitlines()[0],
            description=query.__doc__,
        )
        subparser.add_argument("data", help="folder with the corpus tables")
        subparser.add_argument("output", help="new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.query.__name__), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
