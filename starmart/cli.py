"""Command-line interface: ``python -m starmart COMMAND`` or ``spark-submit starmart/__main__.py COMMAND``."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import LOCATION_HIERARCHY
from starmart.analytics.marts import summarize_locations, publish_views
from starmart.catalog import all_queries
from starmart.jobs import controls, ingest, load, merge, staging, tables
from starmart.jobs.changes import apply_deletions
from starmart.jobs.duplicates import merge_duplicate_businesses
from starmart.jobs.erasure import erase_users
from starmart.jobs.visits import hold_unlinked_visits
from starmart.plans.staging import stage_tips
from starmart.plans.warehouse import WarehouseSources
from starmart.schemas import raw
from starmart.schemas.staging import DELIVERED_VISIT, ELITE, get_quarantine_table
from starmart.schemas.warehouse import FACT_CHECKIN, FACT_REVIEW, LOAD_ORDER
from starmart.session import build_session
from starmart.sources.csv_files import CsvDialect, read_csv
from starmart.sources.database import DatabaseStore
from starmart.sources.export import Export
from starmart.sources.foreign import SourceLayout
from starmart.sources.json_lines import read_lines
from starmart.sources.parquet_store import ParquetStore
from starmart.sources.store import TableStore
from starmart.streaming import matching, reviews, visits
from starmart.streaming.batches import await_all
from starmart.streaming.inbox import Inbox

_EXPORT_HELP = "the folder of the Parquet export and its deliveries"
_STORE_HELP = "a folder or a JDBC URL"
_TEXT_SOURCES = {
    "visits": ["checkin"],
    "city-windows": ["review"],
    "tip-matches": ["tip", "review"],
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    result = args.run(build_session(f"starmart {args.command}"), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _stage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the four staging tables from the user and review exports."""
    target = _open_store(spark, args.target, args)
    staging.stage_files(args.users, args.reviews, target, _load_layout(args))
    return staging.staging_report(target)


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the warehouse from the business and check-in exports and the staging tables."""
    target = _open_store(spark, args.target, args)
    staging_store = _open_store(spark, args.staging, args)
    sources = WarehouseSources.from_staging(
        args.businesses, args.checkins, staging_store, _load_layout(args)
    )
    selected_tables = [
        table for table in LOAD_ORDER if not args.tables or table.name in args.tables
    ]
    load.load_warehouse(
        sources,
        target,
        args.mode,
        selected_tables,
        args.label,
        args.period,
        args.validate,
    )
    if isinstance(target, ParquetStore) and FACT_REVIEW in selected_tables:
        tables.hold_unlinked_reviews(
            sources.reviews, target, keep_waiting=args.mode == "append"
        )
    if (
        isinstance(target, ParquetStore)
        and FACT_CHECKIN in selected_tables
        and args.mode == "replace"
    ):
        includes_unlinked = not (args.period or args.validate)
        hold_unlinked_visits(
            sources.checkins if includes_unlinked else sources.checkins.limit(0), target
        )
    return controls.table_totals(target)


def _extend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add categories, attributes, elite years and tips to a loaded warehouse."""
    target = _open_store(spark, args.target, args)
    layout = _load_layout(args)
    businesses = layout.read_files(spark, "business", args.businesses, raw.BUSINESS)
    elite = layout.read_table(_open_store(spark, args.staging, args), ELITE)
    tips = stage_tips(read_csv(spark, args.tips, raw.TIP, _build_csv_dialect(args)))
    tables.load_categories(businesses, target)
    return tables.extend_warehouse(businesses, elite, tips, target)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stage a delivery of files and quarantine its bad records."""
    target = _open_store(spark, args.target, args)
    if args.source == "tip":
        ingest.ingest_tips(args.files, target, _build_csv_dialect(args), args.label)
    else:
        ingest.ingest_json(args.files, args.source, target, args.label)


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge delivered business, user and review updates into the warehouse."""
    export = Export(spark, args.data)
    target = ParquetStore(spark, args.target)
    if args.staging:
        merge.merge_friend_edges(export.user_updates, ParquetStore(spark, args.staging))
    if args.history:
        tables.load_business_history(export.businesses, export.business_updates, target)
    changes = merge.merge_updates(
        export.business_updates, export.user_updates, export.review_updates, target
    )
    if args.deletions:
        changes = changes.unionByName(apply_deletions(export.deletions, target))
    return changes.groupBy("table_name", "status").count()


def _merge_duplicates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the duplicate listings of each shop, and list the merged ones with their survivors."""
    return merge_duplicate_businesses(ParquetStore(spark, args.target)).where(
        "business_id <> survivor_id"
    )


def _erase(spark: SparkSession, args: Namespace) -> DataFrame:
    """Erase the users whom the deletion notices name. Lists the old folders whose data files you must then delete."""
    staging_store = ParquetStore(spark, args.staging)
    target = ParquetStore(spark, args.target)
    folders = erase_users(Export(spark, args.data).deletions, staging_store, target)
    return spark.createDataFrame(
        [(folder,) for folder in folders], "folder_to_expire string"
    )


def _merge_visits(spark: SparkSession, args: Namespace) -> None:
    """Add one delivery of check-in lines to the daily fact, once, and quarantine its bad lines."""
    lines = read_lines(spark, args.files)
    target = ParquetStore(spark, args.target)
    target.append(
        get_quarantine_table(DELIVERED_VISIT),
        ingest.rejected_lines(lines, "checkin"),
        args.label,
    )
    merge.merge_visits(ingest.accepted_records(lines, "checkin"), target, args.label)


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current while files arrive, and quarantine their bad records."""
    inbox = Inbox(spark, args.inbox)
    export = Export(spark, args.data)
    target = ParquetStore(spark, args.target)
    interval = args.interval
    if args.stream == "visits":
        stream = visits.follow_visits(inbox.checkins, target, interval)
    elif args.stream == "reviews":
        stream = reviews.start_current_reviews_stream(
            inbox.review_updates, export.businesses, target, interval
        )
    elif args.stream == "city-windows":
        stream = reviews.start_city_windows_stream(
            inbox.reviews, export.businesses, export.users, target, interval
        )
    elif args.stream == "ratings":
        reviews.seed_business_ratings(export.reviews, target)
        stream = reviews.follow_business_ratings(inbox.review_updates, target, interval)
    else:
        stream = matching.follow_tip_matches(
            inbox.tips, inbox.reviews, target, interval
        )
    quarantine_streams = [
        inbox.follow_rejects(source, target, interval)
        for source in _TEXT_SOURCES.get(args.stream, [])
    ]
    await_all([stream, *quarantine_streams])


def _verify(spark: SparkSession, args: Namespace) -> None:
    """Fail unless every foreign key in the warehouse finds its parent."""
    load.verify_warehouse(_open_store(spark, args.warehouse, args))


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL statement over the warehouse tables and the view mart_reviews."""
    publish_views(_open_store(spark, args.warehouse, args))
    return spark.sql(args.statement)


def _places(spark: SparkSession, args: Namespace) -> DataFrame:
    """Summarize each state, city or postal code from an extended warehouse."""
    return summarize_locations(
        _open_store(spark, args.warehouse, args),
        LOCATION_HIERARCHY[: LOCATION_HIERARCHY.index(args.level) + 1],
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on an export in Parquet."""
    return all_queries()[args.name](spark, args.data)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="starmart", description="Build and query a warehouse of review-site data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, **required_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, help_text in required_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        general = subparser.add_argument_group("general options")
        general.add_argument(
            "--output",
            help="a new folder for the whole result as Parquet, instead of printing it",
        )
        general.add_argument(
            "--rows", type=int, default=20, help="how many rows of the result to print"
        )
        general.add_argument(
            "--jdbc-properties",
            type=Path,
            help="a file of name=value lines, such as the password",
        )
        general.add_argument(
            "--layout",
            type=Path,
            help="a JSON file with your sources' field and table names",
        )
        return subparser

    add_command(
        "stage",
        _stage,
        users="user JSON lines",
        reviews="review JSON lines",
        target=_STORE_HELP,
    )

    load_parser = add_command(
        "load",
        _load,
        businesses="business JSON lines",
        checkins="check-in JSON lines",
        staging=_STORE_HELP,
        target=_STORE_HELP,
    )
    load_parser.add_argument("--mode", choices=("replace", "append"), default="replace")
    load_parser.add_argument(
        "--tables",
        nargs="+",
        choices=[table.name for table in LOAD_ORDER],
        help="default: all",
    )
    load_parser.add_argument(
        "--label", help="a name for the load; repeat it to finish a load that stopped"
    )
    load_parser.add_argument(
        "--period",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="fact days",
    )
    load_parser.add_argument(
        "--validate",
        action="store_true",
        help="quarantine rows that break the constraints",
    )

    extend_parser = add_command(
        "extend",
        _extend,
        businesses="business JSON lines",
        tips="tip CSV files",
        staging=_STORE_HELP,
        target=_STORE_HELP,
    )
    ingest_parser = add_command(
        "ingest", _ingest, files="JSON lines, or CSV for tips", target="a folder"
    )
    ingest_parser.add_argument("source", choices=[*ingest.JSON_SOURCES, "tip"])
    ingest_parser.add_argument(
        "--label",
        help="append the delivery under this name instead of replacing the table",
    )
    for subparser in (extend_parser, ingest_parser):
        subparser.add_argument(
            "--header", action="store_true", help="the CSV files start with a header"
        )
        subparser.add_argument(
            "--quote", default=CsvDialect.quote, help="the CSV quote character"
        )
        subparser.add_argument(
            "--escape",
            default=CsvDialect.escape,
            help="what escapes a quote within a field",
        )

    merge_parser = add_command("merge", _merge, data=_EXPORT_HELP, target="a folder")
    merge_parser.add_argument(
        "--staging", help="a staging folder whose friend edges are to be updated too"
    )
    merge_parser.add_argument(
        "--history", action="store_true", help="rebuild dim_business_history too"
    )
    merge_parser.add_argument(
        "--deletions", action="store_true", help="apply the deletion notices too"
    )
    add_command("merge-duplicates", _merge_duplicates, target="a folder")
    add_command(
        "erase", _erase, data=_EXPORT_HELP, staging="a folder", target="a folder"
    )
    add_command(
        "merge-visits",
        _merge_visits,
        files="check-in JSON lines",
        label="the delivery's name",
        target="a folder",
    )

    follow_parser = add_command(
        "follow",
        _follow,
        inbox="where the files arrive",
        data=_EXPORT_HELP,
        target="a folder",
    )
    follow_parser.add_argument(
        "stream",
        choices=("visits", "reviews", "city-windows", "ratings", "tip-matches"),
    )
    follow_parser.add_argument(
        "--interval",
        help='keep running with a batch every so often, such as "5 minutes"',
    )

    add_command("verify", _verify, warehouse=_STORE_HELP)
    add_command("sql", _sql, warehouse=_STORE_HELP).add_argument("statement")
    places_parser = add_command("places", _places, warehouse="a folder")
    places_parser.add_argument("--level", choices=LOCATION_HIERARCHY, default="city")
    query_parser = add_command("query", _query, data=_EXPORT_HELP)
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    return parser


def _open_store(spark: SparkSession, location: str, args: Namespace) -> TableStore:
    """Open a table store from a directory path or a JDBC URL with an optional ``#schema`` suffix."""
    if not location.startswith("jdbc:"):
        return ParquetStore(spark, location)
    lines = (
        args.jdbc_properties.read_text(encoding="utf-8").splitlines()
        if args.jdbc_properties
        else []
    )
    url, _, schema_name = location.partition("#")
    return DatabaseStore(
        spark,
        url,
        dict(line.split("=", 1) for line in lines if "=" in line),
        schema_name or None,
    )


def _load_layout(args: Namespace) -> SourceLayout:
    return (
        SourceLayout(**json.loads(args.layout.read_text(encoding="utf-8")))
        if args.layout
        else SourceLayout()
    )


def _build_csv_dialect(args: Namespace) -> CsvDialect:
    return CsvDialect(header=args.header, quote=args.quote, escape=args.escape)
