"""Build a table of property listings from stored pages of a classified-ads site."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from homesift import schemas
from homesift.plans import (
    archive,
    fetcher,
    healing,
    ingest,
    maintenance,
    migration,
    open_crawls,
)
from homesift.plans.mirroring import mirror_store, recover_store
from homesift.plans.rollback import roll_back_runs
from homesift.queries.catalog import all_queries
from homesift.session import start_session
from homesift.site_profile import SiteRules
from homesift.sources import installations, listing_store
from homesift.sources.backup import find_damaged_files, open_backup
from homesift.sources.listings_csv import write_listings_csv
from homesift.sources.snapshots import read_snapshots
from homesift.sources.store import Store
from homesift.sources.tables import read_input, write_table
from homesift.streaming import crawls, records
from homesift.streaming.feeds import read_file_stream

# Maps each streaming job name to its function, input schema and extra keyword argument names.
_STREAM_JOBS = {
    "ingest": (crawls.ingest_crawls, schemas.PAGE_SNAPSHOTS, ["rules", "in_pieces"]),
    "new-urls": (
        crawls.queue_new_urls,
        schemas.PAGE_SNAPSHOTS,
        ["site", "ledger_store"],
    ),
    "fetch-health": (crawls.monitor_fetch_health, schemas.PAGE_SNAPSHOTS, ["site"]),
    "link-delays": (crawls.match_links_to_pages, schemas.PAGE_SNAPSHOTS, ["site"]),
    "clean": (records.clean_records, schemas.RAW_LISTINGS, ["vocabulary"]),
    "merge": (records.merge_records, schemas.RAW_LISTINGS, ["vocabulary"]),
    "prices": (records.track_prices, schemas.RAW_LISTINGS, []),
    "bargains": (
        records.alert_on_bargains,
        schemas.RAW_LISTINGS,
        ["listings", "vocabulary"],
    ),
}

_ARGUMENTS = {
    "store": {"help": "folder of the store"},
    "snapshots": {"help": "folder of page snapshots"},
    "landing": {
        "help": "folder where Parquet files of snapshots or raw records arrive"
    },
    "plan": {"help": "Parquet table of planned crawls"},
    "installations": {"help": "folder with one old installation per region number"},
    "output": {"help": "folder to write"},
    "mirror": {"help": "folder of the copy of the whole store, best on other storage"},
    "first_run": {"help": "id of the earliest run to undo", "type": int},
    "name": {"help": "name of the query", "choices": all_queries(), "metavar": "name"},
    "data_dir": {"help": "folder that holds the input tables as <name>.parquet"},
    "--output": {"help": "write the result here as Parquet instead of showing it"},
    "--listings": {"help": "Parquet table of earlier listings"},
    "--ledger": {"help": "Parquet table of URLs that were attempted earlier"},
    "--format": {
        "help": "of the snapshots",
        "choices": ["parquet", "json"],
        "default": "parquet",
    },
    "--quarantine": {
        "help": "new folder for unreadable snapshots, which otherwise fail the job"
    },
    "--rules": {
        "help": "JSON file that overrides the site, its labels or its vocabulary"
    },
    "--run-id": {"help": "the next free one by default", "type": int},
    "--job": {
        "help": "ingest by default",
        "choices": _STREAM_JOBS,
        "default": "ingest",
    },
    "--every": {
        "help": "keep running and look for new files this often, such as '10 minutes'"
    },
    "--read-from": {
        "help": "another job's store, whose ledger or listings this one only reads"
    },
    "--csv": {
        "help": "write CSV in place of an earlier export",
        "action": "store_true",
    },
    "--backup": {"help": "folder of the safety copy, inside the store by default"},
    "--mirror": {"help": "folder of a mirror, for what the safety copy lacks"},
    "--dry-run": {"help": "only list the damage", "action": "store_true"},
    "--close-before": {
        "help": "stop waiting for more pieces of the crawls that started before this day",
        "type": date.fromisoformat,
    },
}
_SNAPSHOT_OPTIONS = ("--format", "--quarantine", "--rules")


def _init(spark: SparkSession, args: Namespace) -> None:
    """Initialize a store from existing Parquet tables."""
    listing_store.create_store(spark, args.store, args.listings, args.ledger)


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Create a store from the CSV tables, seen-URL lists and logs of legacy installations."""
    root = args.installations
    migration_dir = f"{args.store}/migration"
    ledger_path = f"{migration_dir}/ledger"
    write_table(installations.read_seen_urls(spark, root), ledger_path)
    migration.import_logs(installations.read_log_lines(spark, root), migration_dir)
    legacy_records = installations.read_table_records(spark, root)
    migration.create_store_from_legacy_tables(
        legacy_records, args.store, ledger_path, _load_site_rules(args).vocabulary
    )


def _write_requests(spark: SparkSession, args: Namespace) -> None:
    """Write the index page requests for the fetcher."""
    plan = read_input(spark, "crawl_plan", args.plan)
    fetcher.write_index_requests(plan, args.output, _load_site_rules(args).site)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Append snapshots to a Parquet archive that stores index pages and ad pages separately."""
    archive.write_by_page_kind(
        _snapshots(spark, args), args.output, _load_site_rules(args)
    )


def _discover(spark: SparkSession, args: Namespace) -> None:
    """Write the new ad URLs for the fetcher to request."""
    read_seen_urls = partial(
        listing_store.read_attempted_urls, Store(spark, args.store)
    )
    fetcher.write_work_list(
        _snapshots(spark, args),
        read_seen_urls,
        args.output,
        _load_site_rules(args).site,
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest all snapshots in a single run."""
    run_id = (
        ingest.next_run_id(Store(spark, args.store))
        if args.run_id is None
        else args.run_id
    )
    store = ingest.ingest(
        _snapshots(spark, args), args.store, run_id, _load_site_rules(args)
    )
    store.read(listing_store.RUNS).filter(f"run_id = {run_id}").show()


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Backfill unprocessed crawl days, one run per day."""
    ingest.ingest_by_day(_snapshots(spark, args), args.store, _load_site_rules(args))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that have arrived since it last ran."""
    rules = _load_site_rules(args)
    available_options = {
        "rules": rules,
        "site": rules.site,
        "vocabulary": rules.vocabulary,
        "in_pieces": True,
        "ledger_store": args.read_from,
        "listings": Store(spark, args.read_from or args.store).read(
            listing_store.LISTINGS
        ),
    }
    job, schema, option_names = _STREAM_JOBS[args.job]
    options = {name: available_options[name] for name in option_names}
    writer = job(read_file_stream(spark, schema, args.landing), args.store, **options)
    if args.every:
        writer = writer.trigger(processingTime=args.every)
    writer.start().awaitTermination()


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the listings with their IDs as Parquet or CSV."""
    listings = listing_store.read_listings_with_ids(Store(spark, args.store))
    (write_listings_csv if args.csv else write_table)(listings, args.output)


def _back_up(spark: SparkSession, args: Namespace) -> None:
    """Refresh the listings backup, replacing any damaged backup files."""
    maintenance.back_up_listings(Store(spark, args.store), args.backup)


def _verify(spark: SparkSession, args: Namespace) -> None:
    """Scan the entire backup, and fail with a list of any damaged files."""
    backup = open_backup(
        spark, args.backup or maintenance.default_backup_path(Store(spark, args.store))
    )
    if damaged_files := find_damaged_files(backup):
        raise SystemExit(
            "\n".join(
                f"{file.fault}: {file.folder}/{file.name}" for file in damaged_files
            )
        )


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Scan the entire store and replace its damaged folders. Fail with a list of any that remain."""
    store = Store(spark, args.store)
    if not store.version:
        raise FileNotFoundError(f"There is no store at {store.path}.")
    if args.dry_run:
        repaired, remaining = [], healing.find_faults(store)
    else:
        repaired, remaining = healing.repair_store(store, args.backup, args.mirror)
    for fault in repaired:
        print(f"mended {fault.kind}: {fault.folder}")
    if remaining:
        raise SystemExit(
            "\n".join(f"{fault.kind}: {fault.folder}" for fault in remaining)
        )


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Restore the listings from the backup, and roll back the runs since it was taken."""
    maintenance.restore_listings(Store(spark, args.store), args.backup)


def _roll_back(spark: SparkSession, args: Namespace) -> None:
    """Roll back a run and all later runs, and list their IDs."""
    print(*roll_back_runs(Store(spark, args.store), args.first_run), sep="\n")


def _mirror(spark: SparkSession, args: Namespace) -> None:
    """Sync a mirror of the entire store, including the progress of its streaming jobs."""
    mirror_store(Store(spark, args.store), args.mirror)


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Create a new store from a mirror, so that all jobs resume from their mirrored progress."""
    recover_store(spark, args.mirror, args.store)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each table into one folder, and list the folders that are no longer used."""
    store = Store(spark, args.store)
    if args.close_before:
        open_crawls.close_crawls(store, args.close_before)
    maintenance.compact(store)
    backup = Store(spark, maintenance.default_backup_path(store))
    print(*store.unused_folders(), *backup.unused_folders(), sep="\n")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of tables."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        write_table(result, args.output)
    else:
        result.show()


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], None], Sequence[str]]
] = {
    "init": (_init, ["store", "--listings", "--ledger"]),
    "migrate": (_migrate, ["installations", "store", "--rules"]),
    "requests": (_write_requests, ["plan", "output", "--rules"]),
    "archive": (_archive, ["snapshots", "output", *_SNAPSHOT_OPTIONS]),
    "discover": (_discover, ["snapshots", "store", "output", *_SNAPSHOT_OPTIONS]),
    "ingest": (_ingest, ["snapshots", "store", "--run-id", *_SNAPSHOT_OPTIONS]),
    "catch-up": (_catch_up, ["snapshots", "store", *_SNAPSHOT_OPTIONS]),
    "stream": (
        _stream,
        ["landing", "store", "--job", "--every", "--read-from", "--rules"],
    ),
    "export": (_export, ["store", "output", "--csv"]),
    "back-up": (_back_up, ["store", "--backup"]),
    "verify": (_verify, ["store", "--backup"]),
    "heal": (_repair, ["store", "--backup", "--mirror", "--dry-run"]),
    "restore": (_restore, ["store", "--backup"]),
    "withdraw": (_roll_back, ["store", "first_run"]),
    "mirror": (_mirror, ["store", "mirror"]),
    "recover": (_recover, ["mirror", "store"]),
    "compact": (_compact, ["store", "--close-before"]),
    "query": (_query, ["name", "data_dir", "--output"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    parser = ArgumentParser(prog="homesift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig()
    logging.getLogger("homesift").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or start_session(), args)


def _snapshots(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_snapshots(spark, args.snapshots, args.format, args.quarantine)


def _load_site_rules(args: Namespace) -> SiteRules:
    settings = (
        json.loads(Path(args.rules).read_text(encoding="utf-8")) if args.rules else {}
    )
    return SiteRules.from_dict(settings)
