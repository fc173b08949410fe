"""Run a corpus job over a folder of Parquet tables and store its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from layerload.llm import queries
from layerload.session import build_session

JOBS = (
    queries.identify_languages,
    queries.assess_quality,
    queries.scan_licenses,
    queries.group_near_duplicates,
    queries.remove_repeated_passages,
    queries.mix_sources,
    queries.pack_sequences,
    queries.store_token_ids,
    queries.shard_documents,
    queries.find_nearest_vectors,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m layerload.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "data_dir",
            help="the folder that holds documents, labels or embeddings as Parquet",
        )
        subparser.add_argument(
            "output",
            help="a new folder for the result as Parquet; one that exists is refused",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(spark or build_session(), args.data_dir).write.parquet(args.output)
