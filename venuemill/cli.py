"""Command-line interface: ``python -m venuemill JOB SOURCE [TARGET]`` or ``python -m venuemill query NAME SOURCE``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args

from pyspark.sql import SparkSession

from venuemill.plans import (
    clean,
    collect,
    enhance,
    files,
    full_run,
    handover,
    load,
    upkeep,
)
from venuemill.queries import (
    analytics,
    cleaning,
    crawl,
    learning,
    loading,
    places,
    streams,
)
from venuemill.queries import files as file_queries
from venuemill.schemas import TABLES
from venuemill.session import build_session
from venuemill.sources.warehouse import MissingTableError
from venuemill.streaming import listings, restaurants
from venuemill.streaming.runner import Pace

JOBS = {
    "run-all": full_run.run_all,
    "enhance-and-load": full_run.enhance_and_load,
    "crawl": collect.crawl,
    "crawl-and-clean": collect.crawl_and_clean,
    "backfill": collect.backfill,
    "quarantine-cards": collect.quarantine_cards,
    "queue-articles": collect.queue_articles,
    "clean": clean.clean,
    "refill": clean.refill,
    "report-progress": clean.report_progress,
    "enhance": enhance.enhance,
    "extract-places": enhance.extract_places,
    "queue-places": enhance.queue_places,
    "report-missing": enhance.report_missing,
    "set-up": load.set_up,
    "load": load.load,
    "quarantine-log-rows": load.quarantine_log_rows,
    "register-files": files.register_files,
    "read-files": files.read_files,
    "clean-files": files.clean_files,
    "import-csv": files.import_csv,
    "import-stages": handover.import_stages,
    "load-files": handover.load_files,
    "export-log": files.export_log,
    "stack-stages": files.stack_stages,
    "back-up": upkeep.back_up,
    "restore": upkeep.restore,
    "check-table": upkeep.check_table,
    "compact": upkeep.compact,
    "list-superseded": upkeep.list_superseded,
    "publish-typed": upkeep.publish_typed,
    "publish-history": upkeep.publish_history,
    "publish-venues": upkeep.publish_venues,
    "stream-articles": listings.ingest_articles,
    "stream-first-arrivals": listings.pass_first_arrivals,
    "stream-clean": listings.clean_on_arrival,
    "stream-progress": listings.watch_progress,
    "stream-enhance": restaurants.enhance_on_arrival,
    "stream-places": restaurants.track_place_details,
    "stream-load": restaurants.load_on_arrival,
}

QUERIES = {
    name: query
    for module in (
        analytics,
        cleaning,
        crawl,
        file_queries,
        learning,
        loading,
        places,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
}

# Job keyword parameters listed here are exposed as command-line options.
_BOOLEAN_FLAG = {"action": argparse.BooleanOptionalAction}
_OPTIONS = {
    "now": {
        "type": datetime.fromisoformat,
        "help": "the time of the run, in UTC unless stated; default: the present",
    },
    "policy": {
        "choices": get_args(load.LoadPolicy),
        "help": "how log rows meet stored ones; default: overwrite",
    },
    "require_zip": _BOOLEAN_FLAG
    | {"help": "drop listings without a zip and fill cities; default: yes"},
    "sort_by_city": _BOOLEAN_FLAG
    | {"help": "write the listings sorted by city; default: yes"},
    "resume": _BOOLEAN_FLAG | {"help": "skip listings that the log already has"},
    "matched_only": _BOOLEAN_FLAG
    | {"help": "skip listings whose place page was never captured"},
    "refill_seconds": {
        "type": float,
        "help": "how often cities are refilled; default: 300",
    },
    "path": {"help": "a CSV file, or a folder of them"},
    "stage": {
        "choices": get_args(files.Stage),
        "help": "which listings the file holds",
    },
    "backup": {"help": "the backup's name or folder; default: the newest complete one"},
    "backup_root": {"help": "the folder of backups; default: backups in the target"},
    "table": {"choices": list(TABLES), "help": "default: restaurants"},
}


def _add_job_subparser(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job)
    job_parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0],
        description=description,
        argument_default=argparse.SUPPRESS,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job_parser.add_argument("source", help="the folder of tables to read")
    job_parser.add_argument(
        "target",
        nargs="?",
        default=None,
        help="the folder to write to; default: the source",
    )
    parameters = inspect.signature(job).parameters
    for parameter in filter(_OPTIONS.__contains__, parameters):
        required = parameters[parameter].default is inspect.Parameter.empty
        job_parser.add_argument(
            f"--{parameter.replace('_', '-')}", required=required, **_OPTIONS[parameter]
        )
    if "pace" in parameters:
        job_parser.add_argument(
            "--every",
            type=float,
            default=None,
            help="keep running, with this many seconds per batch",
        )
        job_parser.add_argument("--files-per-batch", type=int, default=None)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="venuemill", description="From captured pages to a table of restaurants."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_job_subparser(subparsers, name, job)
    query_parser = subparsers.add_parser(
        "query", help="Show or save a query's result, leaving the tables as they are."
    )
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument("source", help="the folder of tables to read")
    query_parser.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 0 on success, 1 if the job failed."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("venuemill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    command = options.pop("command")
    try:
        if command == "query":
            result_df = QUERIES[options["name"]](spark, options["source"])
            if options["output"]:
                result_df.write.parquet(options["output"])
            else:
                result_df.show(truncate=40)
            return 0
        if "every" in options:
            options["pace"] = Pace(options.pop("every"), options.pop("files_per_batch"))
        result = JOBS[command](spark, **options)
    except (MissingTableError, upkeep.NoBackupError) as error:
        logging.getLogger("venuemill").error("%s stopped: %s", command, error)
        return 1
    if command in ("check-table", "list-superseded"):
        result.rows.show(result.rows.count(), truncate=False)
    return 0 if result.succeeded else 1
