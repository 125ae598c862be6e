"""The command line: one command for each job that a scheduler or an analyst starts."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundlake.operators.chunking import DEFAULT_SIZES, ChunkSizes
from fundlake.plans.dashboard import REPORTS
from fundlake.plans.documents.store import run_document_job
from fundlake.plans.lakehouse.layers import LAYERS, Lakehouse
from fundlake.plans.landing.backfill import backfill_market
from fundlake.plans.search.answers import answer_questions
from fundlake.plans.search.index import VectorIndex
from fundlake.runtime import literal_rows, removing_steps
from fundlake.session import build_session
from fundlake.sources.catalog import SESSION_CATALOG, Namespace
from fundlake.sources.documents import read_pdf
from fundlake.sources.hosted_models import (
    configured_embedding_model,
    configured_language_model,
)
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import LAKEHOUSE_TABLES, MARKET_RESPONSES
from fundlake.streaming import summaries
from fundlake.streaming.documents import update_index
from fundlake.streaming.lakehouse import refresh_incrementally

Options = argparse.Namespace

STREAMS: dict[str, Callable[[Namespace, LandingZone], object]] = {
    "lakehouse": lambda namespace, landing: refresh_incrementally(
        Lakehouse(namespace), landing
    ),
    "prices": summaries.update_latest_prices,
    "holders": summaries.update_holder_counts,
    "health": summaries.update_task_health,
    "index": lambda namespace, landing: update_index(
        namespace, landing, configured_embedding_model(namespace.spark)
    ),
}


def _build_namespace(spark: SparkSession, options: Options) -> Namespace:
    return Namespace(
        spark, options.storage, options.user, options.catalog, buckets=options.buckets
    )


def _build_landing_zone(spark: SparkSession, options: Options) -> LandingZone:
    return LandingZone(spark, options.landing, options.format)


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def backfill(spark: SparkSession, options: Options) -> None:
    """Fill landing day by day from stored feed responses, resuming where the last run stopped."""
    responses = LandingZone(spark, options.responses).read(MARKET_RESPONSES)
    zone = _build_landing_zone(spark, options)
    days = backfill_market(responses, zone, options.start, options.end)
    print(f"Loaded {len(days)} days" + (f", {days[0]} to {days[-1]}" if days else ""))


def load(spark: SparkSession, options: Options) -> None:
    """Carry everything in landing through bronze and silver, and publish the gold views."""
    Lakehouse(_build_namespace(spark, options)).run(
        _build_landing_zone(spark, options), options.tables, options.layers
    )


def stream(spark: SparkSession, options: Options) -> None:
    """Process the files that have arrived since this job last ran, then stop."""
    STREAMS[options.job](
        _build_namespace(spark, options), _build_landing_zone(spark, options)
    )


def rebuild(spark: SparkSession, options: Options) -> None:
    """Rebuild silver tables from all of bronze, for when they are lost or should take in late corrections."""
    Lakehouse(_build_namespace(spark, options)).rebuild_silver(options.tables)


def compact(spark: SparkSession, options: Options) -> None:
    """Merge the small files that frequent loads leave in silver."""
    for table, days in Lakehouse(_build_namespace(spark, options)).compact().items():
        print(f"{table}: rewrote {len(days)} days")


def report(spark: SparkSession, options: Options) -> None:
    """Run a report on the stored lakehouse."""
    _write_or_show(
        REPORTS[options.name](Lakehouse(_build_namespace(spark, options)).attach()),
        options,
    )


def sql(spark: SparkSession, options: Options) -> None:
    """Run a SQL query on the user's silver tables and gold views."""
    Lakehouse(_build_namespace(spark, options)).attach()
    _write_or_show(spark.sql(options.statement), options)


def documents(spark: SparkSession, options: Options) -> None:
    """Parse and chunk a folder of documents, report on both, and bring the vector index up to date."""
    namespace = _build_namespace(spark, options)
    sizes = ChunkSizes(options.target, options.maximum, options.overlap)
    run = run_document_job(options.folder, namespace, sizes, read_pdf)
    VectorIndex.open(namespace, configured_embedding_model(spark)).sync(run.chunks)
    for summary in (run.page_quality, run.chunk_lengths, run.preview):
        summary.show()


def ask(spark: SparkSession, options: Options) -> None:
    """Answer questions from the indexed documents."""
    rows = [
        {"question_id": number, "question": text}
        for number, text in enumerate(options.questions, start=1)
    ]
    questions = literal_rows(spark, rows, "question_id bigint, question string")
    index = VectorIndex.open(
        _build_namespace(spark, options), configured_embedding_model(spark)
    )
    hits = index.search(questions, exact=options.exact)
    _write_or_show(
        answer_questions(questions, hits, configured_language_model(spark)).orderBy(
            "question_id"
        ),
        options,
    )


def _build_parser() -> argparse.ArgumentParser:
    stored, landed, shown = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    stored.add_argument(
        "--storage", required=True, help="the folder that holds the users' schemas"
    )
    stored.add_argument(
        "--user", default="0", help="the user's number, which names their schemas"
    )
    stored.add_argument("--catalog", default=SESSION_CATALOG)
    stored.add_argument(
        "--buckets",
        type=int,
        default=Namespace.buckets,
        help="partitions of tables changed by key",
    )
    landed.add_argument(
        "--landing",
        required=True,
        help="the folder that holds one folder of files per table",
    )
    landed.add_argument("--format", default="parquet", help="the format of those files")
    shown.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    shown.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )

    parser = argparse.ArgumentParser(
        "fundlake", description="A fund (ETF) lakehouse and document search on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *shared: argparse.ArgumentParser) -> Callable:
        own = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__, parents=shared
        )
        own.set_defaults(run=run)
        return own.add_argument

    option = command(backfill, landed)
    option(
        "--responses",
        required=True,
        help=f"the folder that holds the table {MARKET_RESPONSES.name}",
    )
    option("--start", required=True, type=date.fromisoformat)
    option("--end", required=True, type=date.fromisoformat)

    option = command(load, stored, landed)
    option(
        "--tables", nargs="+", choices=LAKEHOUSE_TABLES, default=list(LAKEHOUSE_TABLES)
    )
    option("--layers", nargs="+", choices=LAYERS, default=LAYERS)

    command(stream, stored, landed)("job", choices=STREAMS)
    command(rebuild, stored)(
        "--tables", nargs="+", choices=LAKEHOUSE_TABLES, default=list(LAKEHOUSE_TABLES)
    )
    command(compact, stored)
    command(report, stored, shown)(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    command(sql, stored, shown)("statement")

    option = command(documents, stored)
    option("folder")
    for size in ("target", "maximum", "overlap"):
        option(
            f"--{size}",
            type=int,
            default=getattr(DEFAULT_SIZES, size),
            help="in characters",
        )

    option = command(ask, stored, shown)
    option("questions", nargs="+")
    option(
        "--exact",
        action="store_true",
        help="compare with every chunk, not only those in nearby cells",
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the command that the arguments name, in the given session or a new one."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or build_session()
    with removing_steps(spark):
        options.run(spark, options)
