"""Command-line interface to validate and load landed files, run a stream, or run a job by name."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filmyard.jobs.registry import JOBS
from filmyard.plans.delivery_check import check_delivery
from filmyard.plans.movies import load_movies
from filmyard.plans.repair import repair_warehouse
from filmyard.plans.warehouse import (
    Landing,
    Warehouse,
    append_ratings,
    copy_ratings,
    run_etl,
)
from filmyard.session import build_session
from filmyard.sinks.bulk_load import PIECE_BYTES, PIECE_ROWS
from filmyard.sinks.database import DatabaseConfig
from filmyard.sources.tables import DataFolder
from filmyard.streaming.pages import StreamingFilms
from filmyard.streaming.ratings import DailyActivity, DistinctRatings, RatingCounts
from filmyard.streaming.sittings import UserSessions
from filmyard.workspace import scratch_space

STREAMS = {
    "films": StreamingFilms,
    "distinct-ratings": DistinctRatings,
    "rating-counts": RatingCounts,
    "daily-activity": DailyActivity,
    "sittings": UserSessions,
}
_AUDIT_COLUMNS = ("target", "status", "rows_loaded", "seconds", "error")


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse.at(spark, args.warehouse, DatabaseConfig.from_settings(spark))


def _output_result(result: DataFrame, args: argparse.Namespace) -> int:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=40)
    return 0


def _report_audit(audit_df: DataFrame) -> int:
    audit_df.select(*_AUDIT_COLUMNS).show(audit_df.count(), truncate=100)
    return 0 if audit_df.filter(col("status") == "failed").isEmpty() else 1


def _describe_jobs(job_name: str | None) -> int:
    if job_name:
        print(inspect.getdoc(JOBS[job_name]))
        return 0
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_job_command(spark: SparkSession, args: argparse.Namespace) -> int:
    job = JOBS[args.job]
    if args.out and "out_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.job} writes no tables of its own; use --save to keep its result"
        )
    result = job(spark, args.data, **({"out_dir": args.out} if args.out else {}))
    return _output_result(result, args)


def _load_command(spark: SparkSession, args: argparse.Namespace) -> int:
    landing = Landing(args.pages, args.catalogue, args.ratings, args.json_lines)
    on_error = "continue" if args.continue_on_error else "raise"
    warehouse = _create_warehouse(spark, args)
    options = args.load_id, on_error, args.rating_counts, args.piece_bytes
    return _report_audit(run_etl(spark, landing, warehouse, *options))


def _bulk_load_command(spark: SparkSession, args: argparse.Namespace) -> int:
    return _report_audit(
        copy_ratings(spark, args.csv, _create_warehouse(spark, args), args.piece_bytes)
    )


def _append_ratings_command(spark: SparkSession, args: argparse.Namespace) -> int:
    ratings = spark.read.parquet(args.table)
    return _report_audit(
        append_ratings(
            ratings, _create_warehouse(spark, args), args.load_id, args.piece_rows
        )
    )


def _check_command(spark: SparkSession, args: argparse.Namespace) -> int:
    landing = Landing(args.pages, args.catalogue, args.ratings, args.json_lines)
    report = check_delivery(
        spark, landing, DataFolder(spark, args.data).pages, args.report
    )
    report.show()
    return 0 if report.filter(~col("holds")).isEmpty() else 1


def _repair_command(spark: SparkSession, args: argparse.Namespace) -> int:
    data = DataFolder(spark, args.data)
    warehouse = Warehouse.at(spark, args.warehouse)
    return _output_result(
        repair_warehouse(warehouse, load_movies(data), data.ratings), args
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    table_cls = STREAMS[args.table]
    if (table_cls is DailyActivity) != bool(args.catalogue):
        raise SystemExit("--catalogue is needed for daily-activity, and only for that")
    static_dfs = [spark.read.parquet(args.catalogue)] if args.catalogue else []
    table = table_cls(spark, args.folder, *static_dfs)
    table.start(args.inbox, args.every, args.max_files).awaitTermination()
    if not table.exists():
        print(f"nothing has landed in {args.inbox} yet")
        return 0
    return _output_result(table.read(), args)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master; by default what spark-submit sets"
    )
    session_parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting; may be repeated",
    )
    parser = argparse.ArgumentParser(prog="filmyard", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., int], summary: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, parents=[session_parser], help=summary, description=summary
        )
        subparser.set_defaults(handler=handler)
        return subparser

    jobs = commands.add_parser("jobs", help="list the jobs, or describe one")
    jobs.add_argument("job", nargs="?", choices=JOBS, metavar="job")

    run = add_command("run", _run_job_command, "run one job on a data folder")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("--data", required=True, help="folder of the three Parquet tables")
    run.add_argument("--out", help="folder for the tables that the job writes")

    load = add_command(
        "load", _load_command, "clean landed files and append movies and ratings"
    )
    check = add_command(
        "check", _check_command, "test landed files against the job's assumptions"
    )
    for subparser in (load, check):
        subparser.add_argument(
            "--pages", required=True, help="JSON file or folder of scraped pages"
        )
        subparser.add_argument(
            "--catalogue", required=True, help="CSV file or folder of films"
        )
        subparser.add_argument(
            "--ratings", required=True, help="CSV file or folder of ratings"
        )
        subparser.add_argument(
            "--json-lines", action="store_true", help="pages come one per line"
        )
    check.add_argument(
        "--data", required=True, help="data folder with the earlier pages"
    )
    check.add_argument("--report", required=True, help="folder for the report")
    load.add_argument(
        "--warehouse", required=True, help="folder of tables, audit and quarantine"
    )
    load.add_argument(
        "--rating-counts", action="store_true", help="also load movies_with_ratings"
    )
    load.add_argument(
        "--load-id", help="name of this load; repeat it to finish a stopped one"
    )
    load.add_argument(
        "--continue-on-error", action="store_true", help="go on after a failed load"
    )

    bulk = add_command(
        "bulk-load",
        _bulk_load_command,
        "copy large rating CSV files in resumable pieces",
    )
    bulk.add_argument("--csv", required=True, help="CSV file or folder of ratings")
    bulk.add_argument(
        "--warehouse", required=True, help="folder of the ratings table and journal"
    )
    for subparser in (load, bulk):
        subparser.add_argument(
            "--piece-bytes", type=int, default=PIECE_BYTES, help="piece size"
        )

    append = add_command(
        "append-ratings", _append_ratings_command, "append a table of ratings in pieces"
    )
    append.add_argument("--table", required=True, help="Parquet table of ratings")
    append.add_argument(
        "--warehouse", required=True, help="folder of the table and journal"
    )
    append.add_argument(
        "--load-id", required=True, help="name of this load; repeat it to go on"
    )
    append.add_argument(
        "--piece-rows", type=int, default=PIECE_ROWS, help="most rows in a piece"
    )

    repair = add_command(
        "repair",
        _repair_command,
        "mend a Parquet warehouse so that it equals its sources",
    )
    repair.add_argument(
        "--data", required=True, help="folder of the three Parquet tables"
    )
    repair.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )

    stream = add_command("stream", _stream, "keep a table up to date from an inbox")
    stream.add_argument("table", choices=STREAMS)
    stream.add_argument("--inbox", required=True, help="folder in which files land")
    stream.add_argument(
        "--folder", required=True, help="folder of the table and its checkpoint"
    )
    stream.add_argument(
        "--catalogue", help="Parquet table of the catalogue, for daily-activity"
    )
    stream.add_argument(
        "--every", help="interval such as '1 minute'; by default catch up and stop"
    )
    stream.add_argument("--max-files", type=int, help="most files in one batch")

    for subparser in (run, stream, repair):
        subparser.add_argument(
            "--save", help="write the result here as Parquet, not to screen"
        )
        subparser.add_argument("--rows", type=int, default=20, help="rows to show")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "jobs":
        return _describe_jobs(args.job)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("filmyard").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    with scratch_space(spark):
        return args.handler(spark, args)
