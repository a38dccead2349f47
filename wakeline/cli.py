"""The command line. It exits with 0 when complete, 2 when work is left and 1 on failure."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wakeline.inputs import SITE_CONFIG_KEY, Inputs, get_configured_site
from wakeline.operators.calendar import FIRST_MONTH, get_current_month
from wakeline.operators.fetch_log import RUN_BUDGET_MINUTES
from wakeline.operators.run_log import DONE, EXIT_COMPLETE, EXIT_FAILED, EXIT_INCOMPLETE
from wakeline.plans.file_import import ImportStore
from wakeline.plans.schedule import Backlog, RunState, backfill, run_scheduled
from wakeline.plans.store import Store
from wakeline.plans.year_build import build_year, select_months
from wakeline.queries import (
    archive,
    builds,
    checkpoints,
    forecasts,
    monitoring,
    pages,
    statistics,
    streams,
    worklists,
)
from wakeline.session import get_session
from wakeline.sources.scratch import removing_working_tables

_JOB_MODULES = (
    *(pages, worklists, builds, checkpoints, archive),
    *(monitoring, streams, statistics, forecasts),
)
# Options that `run` forwards to the jobs that accept them, mapped to their argument types.
_JOB_OPTIONS = {
    **dict.fromkeys(("current_month", "first_month", "file_month", "landing"), str),
    **dict.fromkeys(
        ("year", "month", "collector_id", "first_step", "batch_bytes"), int
    ),
    "budget_minutes": float,
    "since": date.fromisoformat,
}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _open_inputs_and_store(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Inputs, Store]:
    return Inputs(spark, args.data), Store(spark, args.store)


def _create_backlog(spark: SparkSession, args: argparse.Namespace) -> Backlog:
    names = ("current_month", "first_month", "repo_url", "budget_minutes", "first_step")
    return Backlog(
        *_open_inputs_and_store(spark, args),
        **{name: getattr(args, name) for name in names},
    )


def _report_runs(runs: Iterable[RunState]) -> int:
    exit_code = EXIT_COMPLETE
    for run in runs:
        print(
            f"{run.file_month} {run.status}: {run.race_count:,} races, {run.row_count:,} rows"
        )
        if run.status != DONE:
            exit_code = EXIT_INCOMPLETE
    return exit_code


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    limit = {"half": True} if args.half else {"budget_minutes": args.budget_minutes}
    month_args = args.year, args.month, args.start_month, args.end_month
    options = {
        "resume": args.resume or args.top_up,
        "first_step": args.first_step,
        **limit,
    }
    top_up_months = select_months(*month_args) if args.top_up else ()
    report = build_year(
        *_open_inputs_and_store(spark, args),
        *month_args,
        top_up=top_up_months,
        **options,
    )
    for month, status in report.statuses.items():
        print(month, status)
    return EXIT_COMPLETE if report.complete else EXIT_INCOMPLETE


def _schedule(spark: SparkSession, args: argparse.Namespace) -> int:
    run = run_scheduled(_create_backlog(spark, args), args.force_year, args.force_month)
    return _report_runs([run] if run else [])


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    return _report_runs(backfill(_create_backlog(spark, args)))


def _import(spark: SparkSession, args: argparse.Namespace) -> int:
    report = ImportStore(spark, args.data).take_in(args.files)
    months = ", ".join(report.changed_months) or "no month"
    print(
        f"import {report.import_no}: {months} changed, {report.set_aside:,} set aside"
    )
    return EXIT_COMPLETE


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    job = get_jobs()[args.job]
    signature = inspect.signature(job)
    defaults = {"output": args.output, "current_month": get_current_month()}
    options = {
        name: value for name, value in defaults.items() if name in signature.parameters
    }
    options |= {
        name: value for name, value in vars(args).items() if name in _JOB_OPTIONS
    }
    try:
        signature.bind(spark, args.data, **options)
    except TypeError as exc:
        _build_parser().error(f"{args.job} {exc}")
    result_df = job(spark, args.data, **options)
    job_writes_output = "output" in options
    if args.output and not job_writes_output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
    return EXIT_COMPLETE


class _Parser(argparse.ArgumentParser):
    def error(self, message: str):
        """Exit with 1 on usage errors, since argparse's default of 2 means an incomplete run."""
        self.exit(EXIT_FAILED, f"{self.format_usage()}error: {message}\n")


def _build_parser() -> argparse.ArgumentParser:
    data_parser = _Parser(add_help=False)
    data_parser.add_argument("--data", required=True, help="folder of the input tables")
    data_parser.add_argument("--site", help="scheme and host of the pages' urls")
    store_parser = _Parser(add_help=False, parents=[data_parser])
    store_parser.add_argument(
        "--store", required=True, help="folder for progress and month files"
    )
    store_parser.add_argument(
        "--first-step", type=int, help="races per month before the first checkpoint"
    )
    store_parser.add_argument(
        "--budget-minutes", type=float, default=RUN_BUDGET_MINUTES
    )
    backlog_parser = _Parser(add_help=False, parents=[store_parser])
    backlog_parser.add_argument(
        "--current-month", help="yyyy-MM; by default the month it is in Japan"
    )
    backlog_parser.add_argument(
        "--first-month", default=FIRST_MONTH, help="where the calendar starts"
    )
    backlog_parser.add_argument("--repo-url", help="copied into the run log")

    parser = _Parser(prog="wakeline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, parent: _Parser, help_text: str
    ) -> _Parser:
        subparser = subparsers.add_parser(name, parents=[parent], help=help_text)
        subparser.set_defaults(action=action)
        return subparser

    build_parser = add_command(
        "build", _build, store_parser, "build one month or a range of months"
    )
    build_parser.add_argument("--year", type=int, required=True)
    for option in ("--month", "--start-month", "--end-month"):
        build_parser.add_argument(option, type=int)
    build_parser.add_argument(
        "--resume", action="store_true", help="keep the races already done"
    )
    build_parser.add_argument(
        "--top-up", action="store_true", help="resume, and take in newer pages"
    )
    build_parser.add_argument(
        "--half", action="store_true", help="stop at the middle of each month"
    )

    schedule_parser = add_command(
        "schedule", _schedule, backlog_parser, "build the earliest open month"
    )
    for option in ("--force-year", "--force-month"):
        schedule_parser.add_argument(
            option, type=int, help="both are needed to force a month"
        )

    add_command("backfill", _backfill, backlog_parser, "build every open month")

    import_parser = add_command(
        "import", _import, data_parser, "take collectors' files into the input tables"
    )
    import_parser.add_argument(
        "--files", required=True, help="folder that holds their folders"
    )

    run_parser = add_command("run", _run, data_parser, "run a ready-made job")
    run_parser.add_argument(
        "job", choices=get_jobs(), metavar="job", help=", ".join(get_jobs())
    )
    run_parser.add_argument("--output", help="folder for the job's tables")
    for name, arg_type in _JOB_OPTIONS.items():
        run_parser.add_argument(
            f"--{name.replace('_', '-')}", type=arg_type, default=argparse.SUPPRESS
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session()
    original_site = get_configured_site(spark)
    spark.conf.set(SITE_CONFIG_KEY, args.site or original_site)
    try:
        with removing_working_tables():
            return args.action(spark, args)
    finally:
        spark.conf.set(SITE_CONFIG_KEY, original_site)
