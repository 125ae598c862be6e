"""Run one corpus job and write its result: ``python -m fundlake.llm JOB --data DIR --output DIR``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fundlake.llm import jobs
from fundlake.runtime import removing_steps
from fundlake.session import build_session

JOBS = (
    jobs.page_articles,
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.document_secrets,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.fluency_scores,
    jobs.source_mix,
    jobs.document_pieces,
    jobs.nearest_vectors,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected job, creating a Spark session if none is given."""
    parser = argparse.ArgumentParser(
        "fundlake.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = spark or build_session()
    with removing_steps(spark):
        options.job(spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
