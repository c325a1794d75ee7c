"""Command-line interface: ``python -m sitelink <command>`` or ``spark-submit sitelink/__main__.py <command>``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sitelink.plans import build, change_feed, ingest, publish, refresh, serving
from sitelink.plans.appending import latest_rows
from sitelink.queries import changes, marts
from sitelink.queries.catalog import QUERIES
from sitelink.schemas import DOCUMENTS, SOURCES
from sitelink.session import build_session
from sitelink.sources.csv_exports import parse_csv_files
from sitelink.sources.database import CONNECTIONS, Database
from sitelink.sources.folders import read_csv_files, csv_lines, read_workbook_files
from sitelink.sources.tables import stream_table
from sitelink.sources.warehouse import TableNotFoundError, Warehouse
from sitelink.streaming import documents, fast_path, workbooks


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the daily job: load one day's workbooks, build and validate all tables, and publish the marts."""
    files_df = read_workbook_files(spark, args.exports, args.date)
    return refresh.refresh(files_df, Warehouse(spark, args.root), args.date).table_log()


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Overwrite the three raw tables from one day's workbooks without rebuilding downstream tables."""
    return ingest.load_day(
        read_workbook_files(spark, args.exports, args.date),
        Warehouse(spark, args.root),
        args.date,
    )


def _run_load_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Overwrite one raw table from CSV files."""
    (source,) = (source for source in SOURCES if source.name == args.source)
    warehouse = Warehouse(spark, args.root)
    if args.large:
        loaded_df = ingest.load_large_csv(
            csv_lines(spark, args.exports), warehouse, source
        )
    else:
        loaded_df = ingest.load_csv_records(
            parse_csv_files(read_csv_files(spark, args.exports), source),
            warehouse,
            source,
        )
    return loaded_df.groupBy("_source_file").count()


def _run_load_changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally load new daily exports and record each day's inserts, updates and deletes in a change feed."""
    warehouse = Warehouse(spark, args.root)
    if load_results := change_feed.load_with_changes(
        read_workbook_files(spark, args.exports), warehouse
    ):
        load_results[-1].raise_if_failed()
    return change_feed.read_change_feeds(warehouse)


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest workbooks as they arrive, with exactly-once semantics."""
    warehouse = Warehouse(spark, args.root)
    stream_df = read_workbook_files(spark, args.exports, stream=True)
    workbooks.start_workbook_ingestion(
        stream_df, warehouse, args.every
    ).awaitTermination()
    return workbooks.read_file_log(warehouse)


def _run_follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stream document changes between daily runs to alert on new reports and update site statuses."""
    warehouse = Warehouse(spark, args.root)
    fast_path.run_change_streams(
        stream_table(spark, args.data, DOCUMENTS.change_table), warehouse, args.every
    )
    return documents.read_site_status(warehouse)


def _run_reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Relink all records from the raw tables and change feeds, then stream incoming documents."""
    phases_df = changes.two_speed_refresh(
        spark, args.data, args.root, [args.date], args.every
    )
    return phases_df.filter(phases_df.run_date == args.date)


def _run_ask(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a backend serving query against the marts of the latest published run."""
    result_df = serving.PublishedRun.last(Warehouse(spark, args.root)).answer(
        args.question, args.pattern
    )
    return result_df.orderBy("sort_position", "site_id", "reference_id")


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact the small parts of a streaming log table, such as the alerts, into a single part."""
    warehouse = Warehouse(spark, args.root)
    if warehouse.dates(args.table):
        raise SystemExit(
            f"sitelink: the parts of {args.table} are days, which must stay apart"
        )
    with warehouse.update() as update:
        return update.replace(args.table, update.read(args.table)).selectExpr(
            "count(*) AS row_count"
        )


def _run_build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build all nine tables from the stored raw tables, and publish the marts that pass their checks."""
    warehouse = Warehouse(spark, args.root)
    raw_tables = {source: warehouse.read(ingest.raw_name(source)) for source in SOURCES}
    return build.build_all_tables(raw_tables, warehouse, args.date)


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the published marts to a relational database and verify them by reading them back."""
    lines = args.properties.read_text().splitlines() if args.properties else []
    properties = dict(line.split("=", 1) for line in lines if "=" in line)
    warehouse = Warehouse(spark, args.root)
    database = Database(spark, args.url, properties, args.connections)
    mart_tables = {
        name: warehouse.read(build.published_name(name))
        for name in build.LAYERS["marts"]
    }
    database.replace_all(mart_tables)
    return publish.verify_database(database, mart_tables)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL on the stored tables; published/site_compliance is the view published_site_compliance."""
    warehouse = Warehouse(spark, args.root)
    for name, table in warehouse.tables().items():
        latest_rows(warehouse.scan(table)).createOrReplaceTempView(
            name.replace("/", "_")
        )
    return spark.sql(args.statement)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a directory of Parquet tables, or a consumer query on the published marts."""
    query = QUERIES[args.name]
    query_params = inspect.signature(query).parameters
    if args.pattern is not None and "pattern" not in query_params:
        raise SystemExit(f"sitelink: {args.name} takes no pattern")
    if args.data is None and not (args.root and query in marts.QUESTIONS):
        raise SystemExit(f"sitelink: {args.name} needs --data")
    options = {
        "root": args.root if "root" in query_params else None,
        "pattern": args.pattern,
    }
    return query(
        spark,
        args.data,
        **{name: value for name, value in options.items() if value is not None},
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sitelink", description="Site linkage and compliance on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "list", help="Name the ready-made queries and say what each does."
    )

    def add_command(
        name: str, handler, *, reads_exports: bool = False, accepts_date: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--root",
            required=handler is not _run_query,
            help="the folder of the warehouse",
        )
        subparser.add_argument(
            "--master",
            help="a Spark master, such as local[8]; leave it out under spark-submit",
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new folder as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="how many rows to print otherwise",
        )
        if reads_exports:
            subparser.add_argument(
                "--exports", required=True, help="the folder of exported files"
            )
        if accepts_date:
            subparser.add_argument(
                "--date",
                type=date.fromisoformat,
                default=datetime.now(UTC).date(),
                help="the run's day",
            )
        return subparser

    add_command("refresh", _run_refresh, reads_exports=True, accepts_date=True)
    add_command("load", _run_load, reads_exports=True, accepts_date=True)
    load_csv_parser = add_command("load-csv", _run_load_csv, reads_exports=True)
    load_csv_parser.add_argument("source", choices=[source.name for source in SOURCES])
    load_csv_parser.add_argument(
        "--large", action="store_true", help="split each file over many tasks"
    )
    add_command("load-changes", _run_load_changes, reads_exports=True)
    add_command("watch", _run_watch, reads_exports=True).add_argument(
        "--every", help="keep looking, as in '1 minute'"
    )
    add_command("build", _run_build, accepts_date=True)
    follow_parser = add_command("follow", _run_follow)
    follow_parser.add_argument(
        "--data",
        required=True,
        help=f"the folder that holds {DOCUMENTS.change_table}.parquet",
    )
    follow_parser.add_argument("--every", help="keep looking, as in '1 minute'")
    reconcile_parser = add_command("reconcile", _run_reconcile, accepts_date=True)
    reconcile_parser.add_argument(
        "--data", required=True, help="the folder of the raw and change tables"
    )
    reconcile_parser.add_argument("--every", help="keep looking, as in '1 minute'")
    ask_parser = add_command("ask", _run_ask)
    ask_parser.add_argument("question", choices=serving.QUESTIONS)
    ask_parser.add_argument(
        "--pattern", default="%", help="the LIKE pattern of search_activity"
    )
    add_command("compact", _run_compact).add_argument("table")
    publish_parser = add_command("publish", _run_publish)
    publish_parser.add_argument(
        "--url", required=True, help="the database's JDBC address"
    )
    publish_parser.add_argument(
        "--properties",
        type=Path,
        help="a file of name=value lines, such as user and password",
    )
    publish_parser.add_argument(
        "--connections",
        type=int,
        default=CONNECTIONS,
        help="how many to open for each table",
    )
    add_command("sql", _sql).add_argument("statement")
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query_parser.add_argument("--data", help="the folder of Parquet tables")
    query_parser.add_argument("--pattern", help="the LIKE pattern of search_activity")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return exit code 1 on data errors so that a scheduler can detect the failure."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    spark = build_session(args.master)
    try:
        result_df = args.run(spark, args)
    except ingest.LoadFailed as exc:
        for line in exc.lines():
            print(f"sitelink: {line}", file=sys.stderr)
        return 1
    except (refresh.ChecksFailed, TableNotFoundError, AnalysisException) as exc:
        print(f"sitelink: {exc}", file=sys.stderr)
        return 1
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)
    return 0
