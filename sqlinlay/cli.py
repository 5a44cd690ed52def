"""Command-line interface: ``python -m sqlinlay COMMAND INPUT OUTPUT [options]``.

INPUT is a folder of tables or, where a command specifies it, a folder of report projects. OUTPUT
is a versioned store; each run commits a new version.
"""

import argparse
import json
import shlex
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from sqlinlay import queries
from sqlinlay.learning import links, refreshes, subjects
from sqlinlay.operators.execution import create_warehouse_session
from sqlinlay.operators.formatting import (
    Formatter,
    FormatterUnavailableError,
    make_command_formatter,
)
from sqlinlay.plans import (
    deploy,
    edits,
    extract,
    folders,
    history,
    ingest,
    refresh,
    scans,
)
from sqlinlay.session import build_session
from sqlinlay.sources.store import (
    ConcurrentCommitError,
    Store,
    UnwrittenFilesError,
    Version,
)
from sqlinlay.sources.tables import Tables, UnknownReportError, select_report
from sqlinlay.sources.tree import require_folder
from sqlinlay.streaming import commits, models, operations

Command = Callable[[Tables, Store, Namespace], Version]

STREAM_BUILDERS = {
    "catalog": lambda tables, store: models.upload_catalog(
        tables.feed("upload_files"), store
    ),
    "calls": lambda tables, store: models.call_index(tables.feed("file_events"), store),
    "alerts": lambda tables, store: models.model_sql_changes(
        tables.feed("file_events"), tables.files, store
    ),
    "format": lambda tables, store, formatter=None: commits.format_edits(
        tables.feed("query_revisions"), store, formatter
    ),
    "sync": lambda tables, store: commits.sync_edits(
        tables.feed("query_revisions"), tables.queries, tables.files, store
    ),
    "sessions": lambda tables, store: commits.edit_sessions(
        tables.feed("query_revisions"), store
    ),
    "validation": lambda tables, store: commits.edit_validation(
        tables.feed("query_revisions"), tables.feed("refresh_runs"), store
    ),
    "retarget": lambda tables, store: operations.retarget_requests(
        tables.feed("deploy_targets"), tables.files, store
    ),
    "failures": lambda tables, store: operations.refresh_failures(
        tables.feed("refresh_runs"), store
    ),
}

CLI_OPTIONS = {
    "report": {"help": "work on this report only"},
    "tool": {"help": "a formatter that reads standard input, such as 'pg_format -'"},
    "timeout": {
        "type": float,
        "help": "seconds after which a file or a query has failed",
    },
    "reports": {"nargs": "+", "required": True, "metavar": "REPORT"},
    "env": {"required": True},
    "db": {"required": True, "help": "the tenant's database"},
    "urls": {
        "type": Path,
        "required": True,
        "help": "a JSON file with each environment's url",
    },
    "at-once": {
        "type": int,
        "default": refresh.MAX_CONCURRENT_QUERIES,
        "help": "queries side by side",
    },
    "rename": {
        "nargs": 2,
        "action": "append",
        "required": True,
        "metavar": ("OLD", "NEW"),
    },
    "request": {"nargs": 4, "metavar": ("REPORT", "ENV", "URL", "DATABASE")},
    "at": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "a moment, in UTC",
    },
    "of": {"required": True, "metavar": "REPORT"},
    "tables": {"nargs": "+", "required": True, "help": "the tables that SQL may read"},
    "warehouse": {"required": True, "help": "the folder that holds those tables"},
    "model": {"choices": ["links", "failure", "duration"], "required": True},
    "job": {"choices": list(STREAM_BUILDERS), "required": True},
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "whole-trees": {
        "action": "store_true",
        "help": "also link untouched reports into the result",
    },
    "name": {
        "choices": sorted(queries.get_query_registry()),
        "required": True,
        "metavar": "QUERY",
    },
}

# Errors reported as a one-line message, without a traceback.
_USER_ERRORS = (
    ConcurrentCommitError,
    FileNotFoundError,
    FormatterUnavailableError,
    folders.UnknownEnvironmentError,
    UnknownReportError,
    UnwrittenFilesError,
)

_commands: dict[Command, tuple[str, ...]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, with the given :data:`CLI_OPTIONS`."""

    def register(handler: Command) -> Command:
        _commands[handler] = options
        return handler

    return register


@command("report", "tool", "timeout")
def setup_folder(_: Tables, store: Store, args: Namespace) -> Version:
    """Extract, format and sync a folder of report projects."""
    return folders.setup_reports(args.input, store, args.report, _build_formatter(args))


@command("report")
def extract_folder(_: Tables, store: Store, args: Namespace) -> Version:
    """Export the SQL of a folder of report projects to its query files."""
    return folders.extract_folder_tree(args.input, store, args.report)


@command("report", "tool", "timeout")
def format_folder(_: Tables, store: Store, args: Namespace) -> Version:
    """Format the query files of a folder of report projects."""
    return folders.format_folder_tree(
        args.input, store, args.report, _build_formatter(args)
    )


@command("report")
def sync_folder(_: Tables, store: Store, args: Namespace) -> Version:
    """Sync the query files of a folder of report projects into its models."""
    return folders.sync_folder_tree(args.input, store, args.report)


@command("reports", "env", "db", "urls")
def retarget_folder(_: Tables, store: Store, args: Namespace) -> Version:
    """Point the selected reports in a folder of report projects at a tenant's database."""
    for report in args.reports:
        require_folder(store.spark, args.input, report)
    urls = json.loads(args.urls.read_text())
    return folders.retarget_folder_tree(
        args.input, store, args.reports, args.env, args.db, urls
    )


@command("of", "warehouse", "tables", "at-once", "timeout")
def refresh_folder(_: Tables, store: Store, args: Namespace) -> Version:
    """Sync one report in a folder of report projects, then run all its query calls."""
    warehouse = create_warehouse_session(store.spark, args.warehouse, args.tables)
    limits = args.at_once, args.timeout
    return refresh.refresh_folder_tree(args.input, args.of, warehouse, store, *limits)


@command("report")
def scan_folder(_: Tables, store: Store, args: Namespace) -> Version:
    """Load a folder of report projects into tables; later runs read only the changed files."""
    return scans.scan_folder(args.input, store, args.report)


@command()
def land_folder(_: Tables, store: Store, args: Namespace) -> Version:
    """Scan a folder of report projects and write it as input for the table commands."""
    return scans.land_tables(
        *scans.load_scanned_tables(scans.scan_folder(args.input, store)), store
    )


@command()
def land(tables: Tables, store: Store, _: Namespace) -> Version:
    """Optimize the two large tables for single-report runs and joins that do not shuffle model text."""
    return scans.land_tables(tables.queries, tables.files, store, tables.others)


@command("report")
def extract_catalog(tables: Tables, store: Store, args: Namespace) -> Version:
    """Build the catalog of embedded read queries."""
    return extract.extract_catalog(tables.files, store, args.report)


@command()
def update_catalog(tables: Tables, store: Store, _: Namespace) -> Version:
    """Apply file events to the store's files and catalog, creating both on the first run."""
    if not store.latest().has("files"):
        extract.init_catalog(tables.files, store)
    return extract.update_catalog(tables.events, store)


@command("report")
def publish(tables: Tables, store: Store, args: Namespace) -> Version:
    """Replace the query files with freshly extracted ones."""
    return extract.publish_query_files(tables.queries, tables.files, store, args.report)


@command()
def publish_changes(tables: Tables, store: Store, _: Namespace) -> Version:
    """Apply file events and republish the affected reports."""
    return extract.publish_changed_reports(
        tables.events, tables.queries, tables.files, store
    )


@command("report", "tool", "timeout")
def format_queries(tables: Tables, store: Store, args: Namespace) -> Version:
    """Format the query files."""
    return edits.format_queries(
        tables.queries, store, args.report, _build_formatter(args)
    )


@command("report")
def sync_queries(tables: Tables, store: Store, args: Namespace) -> Version:
    """Patch the model files whose query files have substantive changes."""
    return edits.sync_queries(tables.queries, tables.files, store, args.report)


@command("rename")
def rename_tables(tables: Tables, store: Store, args: Namespace) -> Version:
    """Rename database tables in all query files, and sync."""
    return edits.rename_source_tables(
        tables.queries, tables.files, dict(args.rename), store
    )


@command("request")
def retarget(tables: Tables, store: Store, args: Namespace) -> Version:
    """Set the URL and database for a single request, or for every request in the targets table."""
    if args.request is None:
        return deploy.retarget_parameters(tables.targets, tables.files, store)
    [files_df] = select_report(args.request[0], tables.files)
    request_df = deploy.create_request_df(store.spark, *args.request)
    return deploy.retarget_parameters(request_df, files_df, store)


@command()
def onboard(tables: Tables, store: Store, _: Namespace) -> Version:
    """Create a synced, retargeted copy of the report for each requested tenant."""
    return deploy.onboard_tenants(tables.targets, tables.queries, tables.files, store)


@command("of", "tables", "at-once", "timeout")
def run_queries(tables: Tables, store: Store, args: Namespace) -> Version:
    """Refresh one report: run each of its queries and store the results."""
    warehouse = create_warehouse_session(store.spark, args.input, args.tables)
    limits = args.at_once, args.timeout
    return refresh.refresh_report(tables.files, args.of, warehouse, store, *limits)


@command()
def merge_uploads(tables: Tables, store: Store, _: Namespace) -> Version:
    """Merge uploaded reports into the model files."""
    return ingest.merge_uploads(tables.files, tables.uploads, store)


@command()
def merge_history(tables: Tables, store: Store, _: Namespace) -> Version:
    """Merge revisions into the store's history of query files."""
    return history.merge_revision_history(tables.revisions, store)


@command("at", "report")
def restore(tables: Tables, store: Store, args: Namespace) -> Version:
    """Restore the query files as of a given timestamp."""
    return history.restore_queries(
        tables.queries, tables.revisions, args.at, store, args.report
    )


@command("model", "at")
def predict(tables: Tables, store: Store, args: Namespace) -> Version:
    """Train a model on the rows before a cutoff timestamp and score the later ones."""
    if args.model == "failure":
        return refreshes.predict_refresh_failure(
            tables.runs, tables.queries, args.at, store
        )
    if args.model == "duration":
        return refreshes.predict_refresh_duration(
            tables.runs, tables.queries, args.at, store
        )
    return links.predict_query_links(
        tables.reviews, tables.queries, tables.files, args.at, store
    )


@command()
def cluster(tables: Tables, store: Store, _: Namespace) -> Version:
    """Cluster the query files into subject areas."""
    return subjects.cluster_queries(tables.queries, store)


@command("job", "every", "tool", "timeout")
def stream(tables: Tables, store: Store, args: Namespace) -> Version:
    """Start or resume a streaming job; without an interval, stop once it has caught up."""
    options = {"formatter": _build_formatter(args)} if args.job == "format" else {}
    job = STREAM_BUILDERS[args.job](tables, store, **options)
    if args.every is None:
        return job.catch_up()
    job.start(processingTime=args.every).awaitTermination()
    return store.latest()


@command("name")
def query(_: Tables, store: Store, args: Namespace) -> Version:
    """Run a named query and write its result."""
    with store.commit() as draft:
        draft.write(
            args.name, queries.get_query_registry()[args.name](store.spark, args.input)
        )
    return draft


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    spark = spark or build_session()
    try:
        version = args.run(Tables(spark, args.input), Store(spark, args.output), args)
    except _USER_ERRORS as error:
        print(f"sqlinlay: {error}", file=sys.stderr)
        return 1
    _print_summary(version, whole_trees=args.whole_trees)
    return 0


def _print_summary(version: Version, *, whole_trees: bool) -> None:
    for name in version.table_names():
        table_paths = version.folders(name)
        if len(table_paths) == 1:
            print(
                f"table {name}: {version.read(name).count()} rows in {table_paths[0]}"
            )
        else:
            print(f"table {name}: {len(table_paths)} buckets")
    for name in version.tree_names():
        if whole_trees or version.is_whole(name):
            print(f"tree {name}: {version.tree(name)}")
        else:
            print(f"tree {name}, only the renewed reports: {version.last_export(name)}")
    if version.has("counts"):
        totals = version.read("counts").filter("scope = 'total'").first().asDict()
        print(
            ", ".join(
                f"{name} = {count}"
                for name, count in totals.items()
                if name.startswith("n_")
            )
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sqlinlay", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _commands.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.add_argument("input")
        subparser.add_argument("output")
        for option in (*options, "whole-trees"):
            subparser.add_argument(f"--{option}", **CLI_OPTIONS[option])
        subparser.set_defaults(run=handler)
    return parser


def _build_formatter(args: Namespace) -> Formatter | None:
    return (
        make_command_formatter(shlex.split(args.tool), args.timeout)
        if args.tool
        else None
    )
