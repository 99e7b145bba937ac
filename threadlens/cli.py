"""Command-line interface. Run ``python -m threadlens`` or spark-submit ``threadlens/__main__.py``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from threadlens.config import LanguageAxis, Settings, StopRule
from threadlens.errors import ThreadlensError
from threadlens.operators.centres import collect_or_store_centres
from threadlens.operators.summary import report_lines
from threadlens.plans.clustering import cluster_dump, cluster_postings, update_clusters
from threadlens.plans.ingest import LoadedDump, ingest_dump
from threadlens.plans.repair import repair_dump
from threadlens.queries import catalogue
from threadlens.runtime import session_builder, materialise_to_parquet
from threadlens.sources.text import read_dump, read_dump_stream
from threadlens.streaming.ingest import DumpIngest

_MAX_DISPLAY_ROWS = 50


def _get_session() -> SparkSession:
    return session_builder().getOrCreate()


def _print_report(summary_df: DataFrame) -> None:
    for _, line in sorted(report_lines(summary_df).collect()):
        print(line)


def _run_cluster(options: argparse.Namespace) -> None:
    settings = Settings(
        axis=LanguageAxis(tuple(options.languages), options.spread),
        k=options.k,
        stop=StopRule(options.eta, options.max_iter),
        seed=options.seed,
    )
    spark = _get_session()
    cluster_kwargs = {
        "start": (
            collect_or_store_centres(spark.read.parquet(options.centres))
            if options.centres
            else None
        ),
        "strict": options.strict,
        "expected_points": options.expected_points,
    }
    if options.format == "text":
        summary_df = cluster_dump(
            spark, options.input, options.output, settings, **cluster_kwargs
        )
    else:
        postings_df = spark.read.parquet(options.input)
        summary_df = cluster_postings(
            postings_df, options.output, settings, **cluster_kwargs
        )
    _print_report(summary_df)


def _run_update(options: argparse.Namespace) -> None:
    spark = _get_session()
    if options.export:
        export_df = spark.read.parquet(options.export)
    else:
        export_df = LoadedDump.open(spark, f"{options.output}/loaded").postings()
    feed_df = spark.read.parquet(options.input)
    stop_rule = StopRule(options.eta, options.max_iter)
    _print_report(update_clusters(export_df, feed_df, options.output, stop_rule))


def _run_ingest(options: argparse.Namespace) -> None:
    loaded_dump = ingest_dump(
        _get_session(), options.input, options.output, options.strict
    )
    loaded_dump.audit().show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_repair(options: argparse.Namespace) -> None:
    lines_df = read_dump(_get_session(), options.input)
    indexed_df = materialise_to_parquet(
        lines_df.selectExpr("monotonically_increasing_id() AS line_id", "*")
    )
    repaired_dump = repair_dump(indexed_df, options.languages, options.output)
    repaired_dump.quarantine.groupBy("reason").count().orderBy("reason").show(
        truncate=False
    )
    print(repaired_dump.folder)


def _run_watch(options: argparse.Namespace) -> None:
    spark = _get_session()
    job = DumpIngest(spark, options.output)
    job.start(read_dump_stream(spark, options.input), options.every).awaitTermination()
    job.result().show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_query(options: argparse.Namespace) -> None:
    result_df = catalogue()[options.name](_get_session(), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in catalogue().items():
        print(f"{name:<36}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="threadlens",
        description="Cluster and analyse question-and-answer postings.",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str,
        handler: Callable[[argparse.Namespace], None],
        help_text: str,
        io_args: bool = False,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=handler)
        if io_args:
            subparser.add_argument(
                "--input", required=True, help="file or folder to read"
            )
            subparser.add_argument(
                "--output", required=True, help="folder for the job's outputs"
            )
        return subparser

    defaults = Settings()
    cluster = add_command(
        "cluster", _run_cluster, "cluster questions and print the report", io_args=True
    )
    add_arg = cluster.add_argument
    add_arg(
        "--format",
        choices=["text", "parquet"],
        default="text",
        help="dump or typed postings",
    )
    add_arg(
        "--languages",
        nargs="+",
        default=defaults.axis.languages,
        help="the tags, in axis order",
    )
    add_arg(
        "--spread",
        type=int,
        default=defaults.axis.spread,
        help="distance between languages",
    )
    add_arg("-k", type=int, default=defaults.k, help="number of centres to draw")
    add_arg("--seed", type=int, default=defaults.seed, help="seed of the draw")
    add_arg(
        "--centres", help="Parquet table of cluster_id, cx and cy to start from instead"
    )
    add_arg("--strict", action="store_true", help="fail on unusable rows")
    add_arg(
        "--expected-points",
        type=int,
        help="fail unless there are exactly this many points",
    )

    update = add_command(
        "update", _run_update, "apply a Parquet feed to a cluster run", io_args=True
    )
    update.add_argument(
        "--export", help="the run's typed postings, unless it read a text dump"
    )

    for fit_parser in (cluster, update):
        add_arg = fit_parser.add_argument
        add_arg(
            "--eta",
            type=float,
            default=defaults.stop.eta,
            help="stop below this total shift",
        )
        add_arg(
            "--max-iter",
            type=int,
            default=defaults.stop.max_iter,
            help="most iterations",
        )

    ingest = add_command(
        "ingest", _run_ingest, "load a text dump into a typed table", io_args=True
    )
    ingest.add_argument("--strict", action="store_true", help="fail on malformed lines")

    repair = add_command(
        "repair", _run_repair, "write a dump that --strict accepts", io_args=True
    )
    repair.add_argument(
        "--languages", nargs="+", default=defaults.axis.languages, help="the tags"
    )

    watch = add_command(
        "watch", _run_watch, "load the dump files not loaded before", io_args=True
    )
    watch.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    query = add_command("query", _run_query, "run a ready-made query")
    query.add_argument(
        "name", choices=catalogue(), metavar="name", help="see 'queries'"
    )
    query.add_argument("--data", required=True, help="folder of input tables")
    query.add_argument(
        "--output", help="new Parquet folder; without it the first rows are shown"
    )

    add_command("queries", _list_queries, "list the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("threadlens").setLevel(logging.INFO)
    try:
        options.action(options)
    except (ThreadlensError, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
