"""Run the loads, exports, reports and streams of a deployment.

The exit code is 0 on success or when nothing was due, 1 when a job failed, and 2 when the command
or the settings are wrong.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from pingrid.functions.time import Span
from pingrid.plans import Jobs
from pingrid.plans.stages import HISTORY_TABLES
from pingrid.session import build_session
from pingrid.settings import Settings
from pingrid.sinks import Table, Warehouse
from pingrid.streaming import enrichment, pairing, reports, totals, visits
from pingrid.streaming.batches import TriggerConfig

log = logging.getLogger(__name__)

STREAMS = {
    "all": enrichment.stream_to_reports,
    "hits": enrichment.stream_hits,
    "submissions": enrichment.stream_submissions,
    "window-totals": totals.stream_window_totals,
    "request-responses": pairing.stream_request_responses,
    "visits": visits.stream_visits,
    "reports": reports.stream_reports,
}


def _run_import_history(jobs: Jobs, _: argparse.Namespace) -> None:
    if not jobs.stages().import_history():
        raise FileNotFoundError(f"None of the sources {list(HISTORY_TABLES)} exists")


def _run_archive(jobs: Jobs, given: argparse.Namespace) -> None:
    jobs.archive_logs(given.delivery)


def _export(jobs: Jobs, given: argparse.Namespace) -> None:
    if given.latest:
        jobs.export_submissions()
    else:
        jobs.backfill_submissions([given.span])


def _run_repair(jobs: Jobs, given: argparse.Namespace) -> None:
    jobs.repair(given.span)
    if late_response_count := totals.repair_window_totals(jobs.stages(), given.span):
        log.info(
            "Corrected the window totals for %d late responses", late_response_count
        )


def _run_stream(jobs: Jobs, given: argparse.Namespace) -> None:
    trigger = TriggerConfig(given.files_per_batch, given.interval)
    options = {}
    if given.max_delay_days is not None:
        options["waiting"] = pairing.JoinStateConfig(timedelta(given.max_delay_days))
    STREAMS[given.stream](jobs.stages(), trigger, **options).awaitTermination()


def _run_dump(jobs: Jobs, given: argparse.Namespace) -> None:
    jobs.warehouse.dump(given.table, given.folder, given.format, given.span)


def _get_all_tables(warehouse: Warehouse) -> list[Table]:
    """Return the batch tables along with the tables that only streaming jobs write."""
    enrichment.incomplete_arrivals(warehouse)
    pairing.tables(warehouse)
    totals.counted_arrivals(warehouse)
    visits.get_visit_versions_table(warehouse)
    return list(warehouse.tables.values())


def _run_compact(jobs: Jobs, given: argparse.Namespace) -> None:
    visits.drop_old_versions(jobs.warehouse, given.span)
    for table in _get_all_tables(jobs.warehouse):
        table.compact(given.span)
    if not given.span:
        jobs.response_index.compact(jobs.stages().flow.inputs)


def _run_list_superseded(jobs: Jobs, _: argparse.Namespace) -> None:
    for table in (
        *_get_all_tables(jobs.warehouse),
        jobs.warehouse.reports,
        jobs.response_index,
    ):
        for folder in table.superseded_folders():
            print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pingrid", description=__doc__)
    parser.add_argument(
        "--settings", type=Path, default=Path("pingrid.toml"), help="a TOML file"
    )
    parser.add_argument(
        "--job", help="whose rows of the ledger to use; default: the settings'"
    )
    parser.set_defaults(
        now=None, start=None, end=None, latest=False, max_delay_days=None
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    now_parser = argparse.ArgumentParser(add_help=False)
    now_parser.add_argument(
        "--now", type=datetime.fromisoformat, help="ISO-8601; default: the clock"
    )
    span_parser = argparse.ArgumentParser(add_help=False)
    span_parser.add_argument(
        "--start", type=datetime.fromisoformat, help="ISO-8601, included"
    )
    span_parser.add_argument(
        "--end", type=datetime.fromisoformat, help="ISO-8601, excluded"
    )

    def add_command(
        name: str, help_text: str, action: Callable, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    def with_span(job: Callable) -> Callable:
        return lambda jobs, given: job(jobs, given.span)

    def with_now(job: Callable) -> Callable:
        return lambda jobs, given: job(jobs, given.now)

    add_command(
        "import-history",
        "take over earlier hits, submissions and ledger",
        _run_import_history,
    )
    archive = add_command(
        "archive", "add the delivered logs to the archive", _run_archive
    )
    archive.add_argument(
        "delivery", help="a name under which they are archived only once"
    )
    add_command(
        "run",
        "load the next window if it has ended",
        with_now(Jobs.run_next_window),
        now_parser,
    )
    add_command(
        "catch-up",
        "load every window that has ended",
        with_now(Jobs.catch_up),
        now_parser,
    )
    add_command(
        "backfill-gaps",
        "load what the ledger lacks",
        lambda jobs, _: jobs.backfill_gaps(),
    )
    export = add_command(
        "export",
        "merge the submissions of a range and report them",
        _export,
        span_parser,
    )
    export.add_argument(
        "--latest", action="store_true", help="the latest successful window"
    )
    add_command(
        "rebuild",
        "load the logs of a range afresh",
        with_span(Jobs.rebuild),
        span_parser,
    )
    add_command(
        "repair", "reload what has gained late responses", _run_repair, span_parser
    )
    add_command(
        "reenrich",
        "correct stored hits against today's map",
        with_span(Jobs.reenrich),
        span_parser,
    )
    add_command(
        "refresh-reports",
        "republish monthly reports",
        with_span(Jobs.refresh_reports),
        span_parser,
    )
    stream = add_command("stream", "process files as they arrive", _run_stream)
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--files-per-batch", type=int, default=TriggerConfig.files_per_batch
    )
    stream.add_argument(
        "--interval", help="keep running, with a batch per interval: '5 minutes'"
    )
    stream.add_argument(
        "--max-delay-days", type=float, help="how late a row may come to be paired"
    )
    dump = add_command(
        "dump",
        "copy a table's current rows to a new plain folder",
        _run_dump,
        span_parser,
    )
    dump.add_argument("table")
    dump.add_argument("folder")
    dump.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    add_command(
        "compact", "rewrite the tables as few, large files", _run_compact, span_parser
    )
    add_command(
        "superseded",
        "list the folders that no reader needs any more",
        _run_list_superseded,
    )
    return parser


def _resolve_time_args(given: argparse.Namespace, settings: Settings) -> None:
    """Validate the arguments and set ``now`` and ``span``. Naive times use the calendar's zone."""
    given.now, start, end = (
        time and settings.calendar.localize(time)
        for time in (given.now, given.start, given.end)
    )
    if given.latest and (start or end):
        raise ValueError(
            "--latest takes its range from the ledger, so leave out --start and --end"
        )
    if bool(start) != bool(end):
        raise ValueError("a range needs --start as well as --end")
    if given.command == "export" and not (given.latest or start):
        raise ValueError("export needs a range or --latest")
    if given.command == "rebuild" and not start:
        raise ValueError(
            "rebuild needs a range, since it replaces hits whose logs may be gone"
        )
    if given.max_delay_days is not None and given.stream != "request-responses":
        raise ValueError(
            "only request-responses has rows that wait and can be forgotten"
        )
    given.span = start and Span(start, end)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. Arguments are validated before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = Settings.from_toml(args.settings.read_text(encoding="utf-8"))
        settings = replace(settings, job_name=args.job or settings.job_name)
        _resolve_time_args(args, settings)
    except (OSError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pingrid").setLevel(logging.INFO)
    try:
        session = spark or build_session(f"pingrid {settings.job_name} {args.command}")
        args.action(Jobs(session, settings), args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0
