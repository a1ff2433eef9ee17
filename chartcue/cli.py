"""The command line: `python -m chartcue --help`."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from chartcue import jobs, streaming
from chartcue.catalog import QUERIES, QUERY_GROUPS, Query
from chartcue.config import ReportConfig, days_between
from chartcue.session import build_session
from chartcue.sources.database import Database
from chartcue.sources.scratch import scratch_scope
from chartcue.sources.tables import require_source
from chartcue.streaming.runner import Pace

Arguments = argparse.Namespace


def _build_config(args: Arguments) -> ReportConfig:
    config = ReportConfig.from_rules(
        json.loads(args.rules.read_text()) if args.rules else {}
    )
    return replace(
        config,
        run_time=args.run_time or config.run_time,
        window=tuple(args.window) if args.window else None,
        finalized_only=args.finalized or config.finalized_only,
    )


def _build_config_kwargs(query: Query, args: Arguments) -> dict[str, ReportConfig]:
    return (
        {"config": _build_config(args)}
        if "config" in inspect.signature(query).parameters
        else {}
    )


def _daily(spark: SparkSession, args: Arguments) -> None:
    """Deliver yesterday's note activity and report."""
    config = _build_config(args)
    history = (
        jobs.landed_days(spark, args.history, [config.report_date])
        if args.history
        else None
    )
    jobs.export_extract(spark, args.source, args.destination, config, history)
    print(f"delivered {config.report_date}")


def _report(spark: SparkSession, args: Arguments) -> None:
    """Write the report of yesterday or of any window as comma-separated files."""
    loaded = jobs.hand_off_report(
        spark, args.source, args.destination, _build_config(args)
    )
    print(f"wrote {loaded.count()} rows")


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Deliver the days in a range that are still missing."""
    days = jobs.backfill_reports(
        spark,
        args.source,
        args.destination,
        *args.days,
        _build_config(args),
        landed=args.history,
    )
    print(f"delivered {len(days)} days")


def _recover(spark: SparkSession, args: Arguments) -> None:
    """Correct delivered reports for history that was written late."""
    found = jobs.recover_late_changes(
        spark,
        args.source,
        args.destination,
        *args.days,
        _build_config(args),
        landed=args.history,
    )
    print(f"issued {found.count()} corrections")


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge delivered reports into the coders' table beside them."""
    reports = jobs.stored_reports(spark, args.destination)
    table = jobs.coder_table(spark, args.destination)
    days = [day for day in days_between(*args.days) if str(day) in reports.partitions]
    for day in days:
        jobs.merge_report(table, reports.read([day]), day)
    print(f"merged {len(days)} days")


def _load_history(spark: SparkSession, args: Arguments) -> None:
    """Land the change log by day, and put unusable rows in quarantine."""
    days = days_between(*args.days) if args.days else None
    jobs.load_history(spark, args.source, args.destination, days)
    print(
        f"{len(jobs.history_table(spark, args.destination).partitions)} days are loaded"
    )


def _cluster(spark: SparkSession, args: Arguments) -> None:
    """Store the roster and yesterday's activity as bucketed catalog tables."""
    jobs.store_clustered_tables(
        spark, args.source, args.destination, _build_config(args)
    )


def _pull(spark: SparkSession, args: Arguments) -> None:
    """Copy what a run needs from the live database into a new source folder."""
    database = Database(**json.loads(args.database.read_text()))
    jobs.pull_report_tables(spark, database, args.destination, _build_config(args))


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Bring a streaming result up to date, or keep it so."""
    stream = QUERIES[args.stream]
    options = _build_config_kwargs(stream, args)
    stored = stream(
        spark, args.source, args.destination, pace=Pace(args.every), **options
    )
    print(f"{stored.count()} rows are stored")


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run any query by name."""
    query = QUERIES[args.query]
    result = query(spark, args.source, **_build_config_kwargs(query, args))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _print_queries() -> None:
    for title, group in QUERY_GROUPS.items():
        print(title)
        for name in group.__all__:
            print(f"  {name}: {inspect.getdoc(QUERIES[name]).splitlines()[0]}")


_PATH_ERROR_MESSAGES = {
    "PATH_NOT_FOUND": "does not exist",
    "PATH_ALREADY_EXISTS": "already exists",
}
_DATE_RANGE_OPTIONS = {
    "nargs": 2,
    "type": date.fromisoformat,
    "metavar": ("FIRST", "LAST"),
}
_POSITIONALS = {
    "source": {"help": "a folder of <table>.parquet, or catalog:<database>"},
    "destination": {"help": "a folder that all executors can reach"},
    "database": {"type": Path, "help": "a JSON file with the JDBC url and options"},
    "stream": {
        "choices": streaming.__all__,
        "metavar": "stream",
        "help": "one of %(choices)s",
    },
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name shown by the command 'list'",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "chartcue", description="Find visits that are ready to code."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Show all queries.")

    def command(
        run: Callable[[SparkSession, Arguments], None],
        *positionals: str,
        rules: bool = True,
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run, run_time=None, window=None)
        for positional in positionals:
            sub.add_argument(positional, **_POSITIONALS[positional])
        if rules:
            sub.add_argument(
                "--rules", type=Path, help="a JSON file with the site's own rules"
            )
            sub.add_argument(
                "--finalized", action="store_true", help="only notes signed in full"
            )
        return sub

    daily = command(_daily, "source", "destination")
    report = command(_report, "source", "destination")
    backfill = command(_backfill, "source", "destination")
    recover = command(_recover, "source", "destination")
    merge = command(_merge, "destination", rules=False)
    command(_load_history, "source", "destination", rules=False).add_argument(
        "--days", **_DATE_RANGE_OPTIONS
    )
    cluster = command(_cluster, "source", "destination")
    pull = command(_pull, "database", "destination")
    stream = command(_stream, "stream", "source", "destination")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    query = command(_query, "query", "source")
    query.add_argument(
        "--output", help="write all rows to this new folder, not a few on screen"
    )

    for sub in (backfill, recover, merge):
        sub.add_argument("--days", required=True, **_DATE_RANGE_OPTIONS)
    for sub in (daily, backfill, recover):
        sub.add_argument(
            "--history", help="read changes from this destination of load-history"
        )
    moment = datetime.fromisoformat
    for sub in (daily, report, cluster, pull, stream, query):
        sub.add_argument("--run-time", type=moment, help="by default the local clock")
    for sub in (report, pull, query):
        sub.add_argument("--window", type=moment, nargs=2, metavar=("START", "END"))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A fault in the arguments, a path or a schema ends it with one line."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_queries()
        return
    spark = build_session()
    try:
        if "source" in args:
            require_source(spark, args.source)
        with scratch_scope():
            args.run(spark, args)
    except (ValueError, OSError) as problem:
        parser.exit(1, f"chartcue: {problem}\n")
    except AnalysisException as problem:
        if problem.getCondition() not in _PATH_ERROR_MESSAGES:
            raise
        (path,) = problem.getMessageParameters().values()
        parser.exit(
            1, f"chartcue: {path} {_PATH_ERROR_MESSAGES[problem.getCondition()]}\n"
        )
