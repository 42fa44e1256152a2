"""Run one corpus query on a data folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from riverstage.llm import queries
from riverstage.session import build_session

QUERIES = (
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.texts_without_boilerplate,
    queries.exact_copies,
    queries.near_duplicates,
    queries.language_model_scores,
    queries.source_mix,
    queries.packed_pieces,
    queries.balanced_shards,
    queries.nearest_vectors,
    queries.importance_sample,
    queries.top_collocations,
    queries.quality_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m riverstage.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("--data", required=True, help="data folder to read")
        subparser.add_argument(
            "--save", required=True, help="new Parquet folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.query(spark, args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
