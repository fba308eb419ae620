"""Run one of the corpus jobs, and show its result or save it as Parquet."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wakeline.llm import queries
from wakeline.session import build_session

JOBS = (
    queries.suffix_array_dedup,
    queries.language_id,
    queries.graph_neighbours,
    queries.token_files,
    queries.source_mix,
    queries.secret_scan,
    queries.license_scan,
    queries.line_dedup,
    queries.jaccard_groups,
    queries.benchmark_leaks,
    queries.personal_data_scan,
    queries.collapsed_runs,
    queries.phrase_collocations,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(prog="python -m wakeline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to this new folder"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    result = args.job(spark or build_session(), args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(50, truncate=60)


if __name__ == "__main__":
    main()
