"""Command-line interface with one subcommand per job, each printing a JSON report for the scheduler's log."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from importlib import import_module
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from tallylake.faults.drill import write_mock_feeds
from tallylake.faults.synthesis import DEFAULT_SEED
from tallylake.feeds import BRONZE_FEEDS
from tallylake.jobs.bronze import compact_feed, load_landed_files
from tallylake.jobs.gold import (
    import_gold,
    update_gmv_journal,
    catch_up_gold,
    run_gold,
    run_scheduled_gold,
    run_validated_gold,
)
from tallylake.jobs.hourly import HourlyMerge
from tallylake.jobs.incremental import SilverStore
from tallylake.jobs.landed_repair import LandedRepair
from tallylake.jobs.medallion import run_medallion
from tallylake.jobs.repair import backfill_dates, repair_stale_dates
from tallylake.jobs.silver import read_silver, run_silver, store_validated_silver
from tallylake.models.pending import estimate_pending, total_pending
from tallylake.monitoring.timeliness import find_overdue_dates
from tallylake.periods import REPORTING_PERIOD, Period, to_utc, yesterday
from tallylake.plans.gold import EXCLUDED_STATUSES
from tallylake.plans.silver import VersionPolicy
from tallylake.session import get_session
from tallylake.sources.csv_feeds import CsvHints, read_csv_bronze
from tallylake.sources.gold_partitions import GoldFolder
from tallylake.sources.landing import read_landing_folder
from tallylake.sources.tables import (
    read_bronze,
    read_export,
    read_feed,
    read_producer_ranges,
    replace_parquet,
)
from tallylake.streaming.ingest import BronzeStream, DedupStream, QuarantineStream
from tallylake.streaming.job import Inbox
from tallylake.streaming.layers import GoldStream, LandingStream, SilverStream
from tallylake.streaming.monitors import (
    ExtraInfoMatchStream,
    HourlyCountStream,
    StalledPurchaseStream,
)

_QUERY_PACKAGES = (
    "plans",
    "jobs",
    "quality",
    "monitoring",
    "analytics",
    "faults",
    "models",
    "functions",
)

_STREAMS = {
    "bronze": BronzeStream,
    "silver": SilverStream,
    "gold": GoldStream,
    "landing": LandingStream,
    "dedup": DedupStream,
    "quarantine": QuarantineStream,
    "hourly-counts": HourlyCountStream,
    "matches": ExtraInfoMatchStream,
    "stalled": StalledPurchaseStream,
}

_OPTIONS = {
    "--landing": {"required": True, "help": "folder with <feed name>/*.csv"},
    "--bronze": {"required": True, "help": "folder with the three feeds as CSV"},
    "--data": {"required": True, "help": "folder with the tables as <name>.parquet"},
    "--silver": {"required": True, "help": "folder of the silver table"},
    "--quarantine": {"required": True, "help": "folder for invalid purchases"},
    "--gold": {"required": True, "help": "folder of the gold partitions"},
    "--source": {"required": True, "help": "folder to read"},
    "--target": {"required": True, "help": "folder to write"},
    "--start": {
        "type": date.fromisoformat,
        "default": REPORTING_PERIOD.start,
        "help": "first release date",
    },
    "--end": {
        "type": date.fromisoformat,
        "help": "last release date (default: yesterday)",
    },
    "--dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "required": True,
        "help": "release dates",
    },
    "--runs": {
        "type": date.fromisoformat,
        "nargs": 2,
        "required": True,
        "help": "first and last run day",
    },
    "--period": {
        "type": date.fromisoformat,
        "nargs": 2,
        "help": "first and last date of a report",
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the clock, in UTC unless it has an offset",
    },
    "--at": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "the scheduled time of the run, like --now",
    },
    "--allow-stale": {
        "action": "store_true",
        "help": "publish even if silver is older than the period's end",
    },
    "--validate": {
        "action": "store_true",
        "help": "keep invalid purchases in a quarantine within the store",
    },
    "--feeds": {"help": "data folder with the feeds to start from, on the first run"},
    "--feed": {"choices": [feed.name for feed in BRONZE_FEEDS], "required": True},
    "--min-bits": {
        "type": float,
        "help": "the score above which a history is anomalous",
    },
    "--exclude": {
        "nargs": "*",
        "default": EXCLUDED_STATUSES,
        "help": "statuses that do not count toward GMV",
    },
    "--by-lifecycle": {
        "action": "store_true",
        "help": "do not let a late event undo a later status",
    },
    "--unique-ids": {
        "action": "store_true",
        "help": "keep one row per purchase id across partitions",
    },
    "--track-changes": {
        "action": "store_true",
        "help": "also store what each merge inserts or updates",
    },
    "--single-line": {
        "action": "store_true",
        "help": "faster if true: no CSV value holds a line break",
    },
    "--same-header": {
        "action": "store_true",
        "help": "faster if true: all files of a feed have one header",
    },
    "--table": {"help": "also register gold under this table name"},
    "--seed": {"type": int, "default": DEFAULT_SEED},
    "--format": {
        "choices": ("csv", "parquet"),
        "default": "csv",
        "help": "format of the arriving files",
    },
    "--every": {
        "help": 'keep running at this interval, such as "1 hour" (default: stop when caught up)'
    },
    "--output": {
        "help": "store the result here as Parquet (default: show its first rows)"
    },
    "stream": {"choices": _STREAMS},
    "query": {"help": "name of the query"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = ArgumentParser(
        prog="tallylake", description="From marketplace change feeds to daily GMV."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (action, options) in _COMMANDS.items():
        subcommand = subcommands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subcommand.set_defaults(action=action)
        for option in options.split():
            subcommand.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tallylake").setLevel(logging.INFO)
    print(
        json.dumps(
            args.action(SparkSession.getActiveSession() or get_session(), args),
            default=str,
        )
    )


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the `queries` modules by name. Each takes a session and a data directory."""
    modules = [
        import_module(f"tallylake.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _run(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild silver from the CSV feeds and publish gold through yesterday."""
    settings = {
        "policy": _build_version_policy(args),
        "excluded": args.exclude,
        "hints": _build_csv_hints(args),
    }
    return run_medallion(
        spark, args.bronze, args.silver, args.gold, args.start, args.now, **settings
    )


def _run_validated(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild silver and publish gold, quarantining invalid purchases."""
    bronze = read_csv_bronze(spark, args.bronze, _build_csv_hints(args))
    counts = store_validated_silver(
        bronze, args.silver, args.quarantine, _build_version_policy(args)
    )
    return counts | asdict(
        run_validated_gold(
            spark, args.silver, args.quarantine, args.gold, _period(args)
        )
    )


def _silver(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild silver from the CSV feeds."""
    return run_silver(
        spark,
        args.bronze,
        args.silver,
        _build_version_policy(args),
        _build_csv_hints(args),
    )


def _gold(spark: SparkSession, args: Namespace) -> dict:
    """Publish missing gold partitions, provided silver was completed after the period ended."""
    period = _period(args)
    freshness_cutoff = None if args.allow_stale else period.over_at()
    publish_result = run_gold(
        spark,
        args.silver,
        args.gold,
        period,
        excluded=args.exclude,
        silver_since=freshness_cutoff,
    )
    if args.table:
        GoldFolder(spark, args.gold).register(args.table)
    return asdict(publish_result)


def _scheduled_gold(spark: SparkSession, args: Namespace) -> dict:
    """Publish gold through the previous day, provided the hourly run for the same time has completed."""
    return asdict(
        run_scheduled_gold(
            spark, args.silver, args.gold, args.start, args.at, args.allow_stale
        )
    )


def _book(spark: SparkSession, args: Namespace) -> dict:
    """Append the changes from a range of run dates to the GMV journal."""
    return asdict(
        update_gmv_journal(
            read_bronze(spark, args.data), args.target, Period(*args.runs), args.start
        )
    )


def _repair_landed(spark: SparkSession, args: Namespace) -> dict:
    """Rewrite the gold partitions affected by files landed since this command last ran."""
    repair = LandedRepair(spark, args.target, args.gold)
    if args.feeds:
        repair.start_from(read_bronze(spark, args.feeds))
    return asdict(repair.run(read_landing_folder(spark, args.landing)))


def _pending(spark: SparkSession, args: Namespace) -> dict:
    """Estimate the pending GMV from undecided purchases."""
    return {
        "pending_gmv": total_pending(
            estimate_pending(read_bronze(spark, args.data), to_utc(args.now))
        )
    }


def _catch_up(spark: SparkSession, args: Namespace) -> dict:
    """Publish the gold partitions that a range of missed daily runs would have written."""
    return asdict(
        catch_up_gold(
            read_bronze(spark, args.data), args.gold, Period(*args.runs), args.start
        )
    )


def _backfill(spark: SparkSession, args: Namespace) -> dict:
    """Recompute the gold partitions for the given dates."""
    return asdict(
        backfill_dates(
            read_silver(spark, args.silver), args.gold, args.dates, args.exclude
        )
    )


def _repair(spark: SparkSession, args: Namespace) -> dict:
    """Rewrite the gold partitions made stale by late-arriving events."""
    return asdict(
        repair_stale_dates(
            read_silver(spark, args.silver), args.gold, _period(args), args.exclude
        )
    )


def _adopt(spark: SparkSession, args: Namespace) -> dict:
    """Import daily GMV that was published in a different directory layout."""
    return asdict(import_gold(spark, args.source, args.gold))


def _overdue(spark: SparkSession, args: Namespace) -> dict:
    """List the dates that are past their deadline and missing from gold."""
    overdue = find_overdue_dates(
        GoldFolder(spark, args.gold).read(), args.start, args.now
    )
    return {"overdue": sorted(row.date for row in overdue.collect())}


def _load(spark: SparkSession, args: Namespace) -> dict:
    """Load landed CSV files into typed tables, quarantining malformed lines."""
    return load_landed_files(read_landing_folder(spark, args.landing), args.data)


def _compact(spark: SparkSession, args: Namespace) -> dict:
    """Compact the feeds by lake partition, dropping exact duplicates."""
    return {
        feed.name: compact_feed(
            read_feed(spark, args.data, feed),
            feed,
            f"{args.target}/{feed.name}.parquet",
        )
        for feed in BRONZE_FEEDS
    }


def _upsert(spark: SparkSession, args: Namespace) -> dict:
    """Upsert the feeds in a data directory into a silver store, creating it if needed."""
    return {
        "run": _build_silver_store(spark, args).merge(read_bronze(spark, args.data))
    }


def _hourly(spark: SparkSession, args: Namespace) -> dict:
    """Merge newly landed CSV files into a silver store."""
    landed = read_landing_folder(spark, args.landing)
    return {
        "files": HourlyMerge(_build_silver_store(spark, args)).run(landed, args.now)
    }


def _stream(spark: SparkSession, args: Namespace) -> dict:
    """Start or resume a streaming job."""
    job = _STREAMS[args.stream](spark, args.target)
    if args.feeds:
        if not isinstance(job, LandingStream):
            raise SystemExit("only the landing stream starts from feeds")
        job.start_from(read_bronze(spark, args.feeds))
    query = job.start(Inbox(args.source, args.format), args.every)
    query.awaitTermination()
    return {"last_batch": query.lastProgress and query.lastProgress.batchId}


def _set_aside(spark: SparkSession, args: Namespace) -> dict:
    """Write the CSV lines of a feed that the feed streams reject to Parquet."""
    feed = next(feed for feed in BRONZE_FEEDS if feed.name == args.feed)
    return {
        "lines": replace_parquet(
            Inbox(args.source, "csv").set_aside(spark, feed), args.target
        )
    }


def _mock(spark: SparkSession, args: Namespace) -> dict:
    """Generate CSV feeds from a purchase export, with sampled outcomes and injected delivery faults."""
    export = read_export(spark, args.data)
    producer_ranges = read_producer_ranges(spark, args.data)
    return {
        row.scenario: row.purchases
        for row in write_mock_feeds(
            export, producer_ranges, args.bronze, args.seed
        ).collect()
    }


def _query(spark: SparkSession, args: Namespace) -> dict:
    """Run a check, monitor, report or model on a data directory."""
    queries = discover_queries()
    if args.query not in queries:
        raise SystemExit(
            f"unknown query {args.query}; choose from {', '.join(sorted(queries))}"
        )
    query = queries[args.query]
    query_kwargs = {
        "period": args.period and Period(*args.period),
        "min_bits": args.min_bits,
    }
    query_kwargs = {
        name: value for name, value in query_kwargs.items() if value is not None
    }
    if unsupported := query_kwargs.keys() - signature(query).parameters.keys():
        raise SystemExit(f"{args.query} takes no {' or '.join(sorted(unsupported))}")
    result = query(spark, args.data, **query_kwargs)
    if args.output:
        return {"rows": replace_parquet(result, args.output)}
    result.show(truncate=60)
    return {"columns": result.columns}


def _period(args: Namespace) -> Period:
    return Period(args.start, args.end or yesterday())


def _build_version_policy(args: Namespace) -> VersionPolicy:
    return VersionPolicy(args.by_lifecycle, args.unique_ids)


def _build_silver_store(spark: SparkSession, args: Namespace) -> SilverStore:
    return SilverStore(
        spark, args.silver, args.track_changes, args.by_lifecycle, args.validate
    )


def _build_csv_hints(args: Namespace) -> CsvHints:
    return CsvHints(args.single_line, args.same_header)


_SILVER_OPTIONS = (
    "--bronze --silver --by-lifecycle --unique-ids --single-line --same-header"
)
_COMMANDS = {
    "run": (_run, f"{_SILVER_OPTIONS} --gold --start --now --exclude"),
    "run-validated": (
        _run_validated,
        f"{_SILVER_OPTIONS} --quarantine --gold --start --end",
    ),
    "silver": (_silver, _SILVER_OPTIONS),
    "gold": (_gold, "--silver --gold --start --end --exclude --table --allow-stale"),
    "scheduled-gold": (_scheduled_gold, "--silver --gold --start --at --allow-stale"),
    "book": (_book, "--data --target --runs --start"),
    "catch-up": (_catch_up, "--data --gold --runs --start"),
    "backfill": (_backfill, "--silver --gold --dates --exclude"),
    "repair": (_repair, "--silver --gold --start --end --exclude"),
    "repair-landed": (_repair_landed, "--landing --target --gold --feeds"),
    "pending": (_pending, "--data --now"),
    "adopt": (_adopt, "--source --gold"),
    "overdue": (_overdue, "--gold --start --now"),
    "load": (_load, "--landing --data"),
    "compact": (_compact, "--data --target"),
    "upsert": (_upsert, "--data --silver --by-lifecycle --validate --track-changes"),
    "hourly": (
        _hourly,
        "--landing --silver --by-lifecycle --validate --track-changes --now",
    ),
    "stream": (_stream, "stream --source --target --format --every --feeds"),
    "set-aside": (_set_aside, "--source --feed --target"),
    "mock": (_mock, "--data --bronze --seed"),
    "query": (_query, "query --data --period --min-bits --output"),
}
