"""Command-line interface for scheduled jobs: ``python -m quayside --help``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from quayside.audience.pipeline import RETENTION_DAYS, MembershipPipeline
from quayside.audience.selection import Audience, AudienceService
from quayside.audience.visitors import VisitorJob
from quayside.feeds import document_files, documents, families, suppliers, tabular, web
from quayside.functions.times import utc_now
from quayside.loading.loader import OnError
from quayside.operators.profiler import FillRateJob
from quayside.operators.retention import drop_expired_partitions
from quayside.plans.catalog import PLANS, get_plan_description
from quayside.session import build_session
from quayside.sources.stage import Stage
from quayside.tables.table import Table

FEEDS = {
    feed.folder.rstrip("/"): feed
    for feed in (
        suppliers.TOPICS,
        suppliers.ID_MAP,
        suppliers.PERSONS,
        suppliers.IP_MAP,
        suppliers.RESOLUTIONS,
        web.VISITS,
        web.TRACK,
        web.RESOLVED_COOKIES,
        tabular.EMPLOYEES,
        tabular.POPULATION,
        tabular.TAXI_TRIPS,
        tabular.TICKETS,
        tabular.CONTACTS,
        document_files.FAMILY_FILES,
        document_files.AUCTION_FILES,
        documents.BOOKS,
        documents.POSTS,
        documents.AUCTIONS,
        families.build_families_feed(),
    )
}


def list_plans(options: Namespace) -> None:
    """List the built-in plans."""
    for name in PLANS:
        print(f"{name}: {get_plan_description(name)}")


def run_plan(options: Namespace) -> None:
    """Run a plan on a folder of Parquet tables, and write or show its result."""
    result_df = PLANS[options.plan](build_session(), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def load_files(options: Namespace) -> None:
    """Load a feed's new files from a stage into a table, and show each file's load status."""
    spark, feed = build_session(), FEEDS[options.feed]
    stage = Stage(spark, options.stage)
    table = Table(spark, options.table)
    loader = feed.loader(table, options.on_error)
    files = feed.latest_files(stage) if options.replace else feed.listing(stage)
    if options.validate:
        loader.validate(stage, files).show(truncate=False)
    else:
        load_result = loader.load(
            stage, files, force=options.force, replace=options.replace
        )
        loader.report(load_result.load_id).show(truncate=False)


def run_daily(options: Namespace) -> None:
    """Ingest new topic files, append their memberships and drop expired partitions."""
    pipeline, stage = _build_pipeline(options)
    pipeline.run(stage, options.today, options.retention_days, options.expired)


def run_backfill(options: Namespace) -> None:
    """Backfill the raw and memberships tables from the topic files for the given days."""
    pipeline, stage = _build_pipeline(options)
    pipeline.backfill(stage, options.days)


def run_retention(options: Namespace) -> None:
    """Drop expired partitions from a date-partitioned table."""
    table = Table(build_session(), options.table)
    drop_expired_partitions(
        table, options.today, options.retention_days, options.expired
    )


def run_visitors(options: Namespace) -> None:
    """Load the new visit and cookie exports, and rebuild the resolved visits table."""
    spark = build_session()
    table_names = ("page_visits", "pixel_feed", "resolved_visits")
    visits, feed, resolved = (
        Table(spark, f"{options.warehouse}/{name}") for name in table_names
    )
    folders = (web.VISITS.folder, web.RESOLVED_COOKIES.folder)
    job = VisitorJob(visits, feed, spark.read.parquet(options.profiles), resolved)
    job.run(*(Stage(spark, f"{options.stage}/{folder}") for folder in folders))


def serve_audience(options: Namespace) -> None:
    """Count an audience from the stored memberships, and optionally export its profiles."""
    spark = build_session()
    members = Table(spark, f"{options.warehouse}/memberships")
    service = AudienceService(members, spark.read.parquet(options.profiles))
    audience = Audience(options.segments, *options.days, options.where)
    print(service.count(audience))
    if options.output:
        service.export(audience).write.parquet(options.output)


def list_unused(options: Namespace) -> None:
    """List folders that the current table version does not reference and that can be deleted."""
    for folder in Table(build_session(), options.table).unused_folders(keep_versions=1):
        print(folder)


def run_profiler(options: Namespace) -> None:
    """Compute and store per-column fill rates for a table in the Spark catalog."""
    spark = build_session()
    results_table = Table(
        spark, f"{options.warehouse}/fill_rates", partition_by="table_name"
    )
    errors_table = Table(spark, f"{options.warehouse}/fill_rate_errors")
    FillRateJob(spark.table, results_table, errors_table).run(options.table_name)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    options.job(options)


def _build_pipeline(options: Namespace) -> tuple[MembershipPipeline, Stage]:
    spark = build_session()
    id_map = Table(spark, f"{options.warehouse}/id_map").read()
    return MembershipPipeline(spark, options.warehouse, id_map), Stage(
        spark, options.stage
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="quayside", description="Warehouse jobs for Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = job.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(job=job)
        return subparser

    stage_args, table_args, warehouse_args, retention_args = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    stage_args.add_argument(
        "--stage", required=True, help="folder in which the deliveries land"
    )
    table_args.add_argument("--table", required=True, help="folder of the table")
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder that holds the job's tables"
    )
    retention_args.add_argument(
        "--today", type=date.fromisoformat, default=utc_now().date()
    )
    retention_args.add_argument("--retention-days", type=int, default=RETENTION_DAYS)
    retention_args.add_argument(
        "--print-expired",
        dest="expired",
        action="store_const",
        const=print,
        help="print each expired folder, for the storage's own tool to delete",
    )

    add_command("list", list_plans)

    run_parser = add_command("run", run_plan)
    run_parser.add_argument("plan", choices=PLANS, metavar="plan")
    run_parser.add_argument(
        "--data-dir", required=True, help="folder with one <table>.parquet per table"
    )
    run_parser.add_argument("--output", help="new folder for the result, as Parquet")

    load_parser = add_command("load", load_files, stage_args, table_args)
    load_parser.add_argument("feed", choices=FEEDS)
    load_parser.add_argument(
        "--on-error", type=OnError, choices=OnError, default=OnError.CONTINUE
    )
    load_parser.add_argument(
        "--force", action="store_true", help="also load files loaded before"
    )
    load_parser.add_argument(
        "--replace", action="store_true", help="keep only the latest delivery"
    )
    load_parser.add_argument(
        "--validate", action="store_true", help="show the errors and load nothing"
    )

    add_command("daily", run_daily, stage_args, warehouse_args, retention_args)
    backfill_parser = add_command("backfill", run_backfill, stage_args, warehouse_args)
    backfill_parser.add_argument("days", type=date.fromisoformat, nargs="+")
    visitors_parser = add_command("visitors", run_visitors, stage_args, warehouse_args)
    audience_parser = add_command("audience", serve_audience, warehouse_args)
    for job_parser in (visitors_parser, audience_parser):
        job_parser.add_argument(
            "--profiles", required=True, help="the person profiles, as Parquet"
        )
    audience_parser.add_argument("segments", nargs="+")
    audience_parser.add_argument(
        "--days", type=date.fromisoformat, nargs=2, required=True
    )
    audience_parser.add_argument(
        "--where", default="true", help="SQL condition on a profile row"
    )
    audience_parser.add_argument(
        "--output", help="new folder for the profiles, as Parquet"
    )
    add_command("expire", run_retention, table_args, retention_args)
    add_command("unused", list_unused, table_args)
    add_command("profile", run_profiler, warehouse_args).add_argument("table_name")
    return parser
