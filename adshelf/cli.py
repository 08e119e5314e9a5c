"""Run the recommendation jobs and read their results."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshelf.functions.dates import resolve_date, add_days
from adshelf.operators import generate, reads, statistics
from adshelf.operators.traffic import Traffic
from adshelf.plans import ingestion, maintenance, publishing
from adshelf.plans.daily import STEPS, DailyJob
from adshelf.plans.exports import export_inputs
from adshelf.plans.incremental import daily_counts_table
from adshelf.queries.registry import all_queries
from adshelf.schemas import INPUT_SCHEMAS, LIST_SIZE, MODELS, WINDOW_DAYS
from adshelf.session import build_session
from adshelf.sources.csv_files import read_lines
from adshelf.sources.database import (
    CREDENTIAL_ENV_VARS,
    RankingDatabase,
    get_credentials,
)
from adshelf.sources.files import materialize
from adshelf.sources.tables import TARGET_FILE_BYTES, Table

EXIT_NOT_FOUND = 1

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def _get_database(
    spark: SparkSession, args: argparse.Namespace
) -> RankingDatabase | None:
    return (
        RankingDatabase(spark, args.jdbc_url, get_credentials())
        if args.jdbc_url
        else None
    )


def _get_writable_database(
    spark: SparkSession, args: argparse.Namespace
) -> RankingDatabase | None:
    if database := _get_database(spark, args):
        database.create_tables()
    return database


def _read_published(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        _get_database(spark, args) or publishing.published_table(spark, args.base)
    ).read()


def _read_traffic(spark: SparkSession, args: argparse.Namespace) -> Traffic:
    job = DailyJob(spark, args.base)
    if args.from_counts:
        counts_table = daily_counts_table(spark, args.base)
        counts_table.recover()
        if not counts_table.changes.entries():
            raise FileNotFoundError(
                f"no delivery has been counted into {counts_table.path}"
            )
        return Traffic(counts_table.read(), job.raw("advertiser_ids"))
    return Traffic.of(**{name: job.raw(name) for name in INPUT_SCHEMAS})


def _print_json(document_df: DataFrame) -> int:
    row = document_df.select(F.to_json(F.struct("*"))).first()
    if row is None:
        print("nothing found", file=sys.stderr)
        return EXIT_NOT_FOUND
    print(row[0])
    return 0


def _run_generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write synthetic inputs under BASE/raw."""
    catalog_df = generate.generate_catalog(
        spark, args.active, args.inactive, args.products, args.seed
    )
    logs = generate.generate_logs(catalog_df, args.views, args.ads, seed=args.seed)
    materialized_logs = {
        name: materialize(log_df, name) for name, log_df in logs.items()
    }
    export_inputs(
        spark,
        {
            "advertiser_ids": generate.get_active_advertisers(catalog_df),
            **materialized_logs,
        },
        args.base,
        by_date=True,
    )


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Filter, rank and publish one day."""
    traffic = _read_traffic(spark, args) if args.from_counts else None
    job = DailyJob(
        spark,
        args.base,
        args.days,
        args.size,
        traffic,
        _get_writable_database(spark, args),
    )
    steps = job.run(
        args.logical_date or add_days(resolve_date(None), -1),
        args.run_id,
        args.step or STEPS,
    )
    print(f"ran: {', '.join(steps) or 'nothing'}")


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute and overwrite the lists for a date range."""
    published_table = publishing.published_table(spark, args.base)
    models = args.model or MODELS
    traffic = _read_traffic(spark, args)
    database = _get_writable_database(spark, args)
    publishing.backfill(
        traffic,
        published_table,
        args.first,
        args.last,
        models,
        args.days,
        args.size,
        database,
    )


def _run_catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill only the dates in a range that are missing from the published tables or the database, if given."""
    traffic = _read_traffic(spark, args)
    job = DailyJob(spark, args.base, traffic=traffic if args.from_counts else None)
    backfill_args = args.first, args.last, args.days, args.size
    for model, day in publishing.catch_up(traffic, job.published, *backfill_args):
        print(f"missed: {model} {day}")
    if database := _get_writable_database(spark, args):
        quarantine = publishing.rejected_rankings_table(spark, args.base)
        for model, day in publishing.recover_database(
            traffic, database, job.rankings, quarantine, *backfill_args
        ):
            print(f"missed in the database: {model} {day}")


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite one published day with the CSV files in BASE/rankings/<model>/<date>, regardless of their source."""
    job = DailyJob(spark, args.base)
    quarantine = publishing.rejected_rankings_table(spark, args.base)
    publishing.replace_day(
        job.rankings,
        args.list_date,
        job.published,
        quarantine,
        _get_writable_database(spark, args),
    )
    partitions = publishing.get_day_partitions([args.list_date])
    print(
        f"loaded: {job.published.read(partitions).count()} rows; set aside: {quarantine.read(partitions).count()}"
    )


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files of a partitioned table."""
    table = Table(
        spark,
        args.table,
        spark.read.parquet(args.table).schema,
        tuple(args.partition_by),
    )
    print(f"compacted: {len(table.compact(args.target_bytes))} partitions")


def _run_repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair duplicated or malformed published lists."""
    maintenance.repair_published_lists(
        publishing.published_table(spark, args.base), args.size
    )


def _run_purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move the lists of inactive advertisers to BASE/archive."""
    job = DailyJob(spark, args.base)
    maintenance.purge_inactive(
        job.published,
        maintenance.archive_table(spark, args.base),
        job.raw("advertiser_ids"),
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse a folder of delivered CSV files into BASE/ingested, quarantining invalid lines."""
    ingestion.ingest(read_lines(spark, args.source), args.base, args.delivery)
    partitions = [(args.delivery,)]
    for name in INPUT_SCHEMAS:
        print(
            f"{name}: {ingestion.ingested_table(spark, args.base, name).read(partitions).count()} rows"
        )
    rejected_df = ingestion.rejected_lines_table(spark, args.base).read(partitions)
    for reason, line_count in sorted(rejected_df.groupBy("reason").count().collect()):
        print(f"set aside as {reason}: {line_count} lines")


def _count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge an ingested delivery into BASE/daily_counts, skipping it if already merged."""
    print(
        "counted"
        if ingestion.merge_delivery_counts(spark, args.base, args.delivery)
        else "counted before"
    )


def _run_recommendations(spark: SparkSession, args: argparse.Namespace) -> int:
    """Print one advertiser's list for the day as JSON."""
    lists_df = _read_published(spark, args).where(
        (F.col("advertiser_id") == args.advertiser) & (F.col("model") == args.model)
    )
    return _print_json(
        reads.build_recommendation_documents(lists_df, args.today).drop("model")
    )


def _run_history(spark: SparkSession, args: argparse.Namespace) -> int:
    """Print one advertiser's lists for the last seven days as JSON."""
    lists_df = _read_published(spark, args).where(
        F.col("advertiser_id") == args.advertiser
    )
    return _print_json(reads.build_history_documents(lists_df, args.today))


def _run_stats(spark: SparkSession, args: argparse.Namespace) -> int:
    """Print statistics for all lists published so far as JSON."""
    return _print_json(
        statistics.stats_document(_read_published(spark, args), args.today)
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a registered query on a folder of Parquet tables."""
    result_df = all_queries()[args.name].run(spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    base, ranking, date_range, database, today = parsers = [
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    ]
    base.add_argument(
        "base",
        metavar="BASE",
        help="the location that holds raw/, published/ and the rest",
    )
    ranking.add_argument(
        "--days", type=int, default=WINDOW_DAYS, help="length of the ranking window"
    )
    ranking.add_argument("--size", type=int, default=LIST_SIZE, help="length of a list")
    ranking.add_argument(
        "--from-counts",
        action="store_true",
        help="rank from BASE/daily_counts, not the raw logs",
    )
    date_range.add_argument("first", type=date.fromisoformat, help="first list date")
    date_range.add_argument("last", type=date.fromisoformat, help="last list date")
    database.add_argument(
        "--jdbc-url",
        help=f"the serving database; set {' and '.join(CREDENTIAL_ENV_VARS.values())}",
    )
    today.add_argument(
        "--today",
        type=date.fromisoformat,
        help="the day to read for; default: today in UTC",
    )
    return tuple(parsers)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="adshelf", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    base, ranking, date_range, database, today = _build_parent_parsers()

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser, **kwargs
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=parents,
            **kwargs,
        )
        command.set_defaults(run=handler)
        return command

    command = add_command("generate", _run_generate, base)
    for option, default in generate.STANDARD_SIZES.items():
        command.add_argument(
            f"--{option}", type=int, default=default, help="default: %(default)s"
        )
    command.add_argument("--seed", type=int, default=generate.SEED)

    command = add_command("daily", _run_daily, base, ranking, database)
    command.add_argument(
        "--logical-date",
        type=date.fromisoformat,
        help="last day of traffic; default: yesterday",
    )
    command.add_argument(
        "--run-id",
        help="pass the same id again to retry without redoing finished steps",
    )
    command.add_argument(
        "--step",
        action="append",
        choices=STEPS,
        help="run only this step; may be repeated",
    )

    add_command(
        "backfill", _run_backfill, base, date_range, ranking, database
    ).add_argument("--model", action="append", choices=MODELS)
    add_command("catch-up", _run_catch_up, base, date_range, ranking, database)
    add_command("load", _run_load, base, database).add_argument(
        "list_date", type=date.fromisoformat, help="the files' date"
    )
    add_command("repair", _run_repair, base).add_argument(
        "--size", type=int, default=LIST_SIZE, help="length of a list"
    )
    add_command("purge", _run_purge, base)

    command = add_command("compact", _run_compact)
    command.add_argument("table", help="the folder of a partitioned Parquet table")
    command.add_argument(
        "--partition-by",
        nargs="+",
        default=["date"],
        help="its partition columns; default: date",
    )
    command.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="default: %(default)s",
    )

    command = add_command("ingest", _run_ingest, base)
    command.add_argument("source", help="the folder of delivered files")
    command.add_argument(
        "delivery",
        type=int,
        help="the delivery's number; ingesting it again replaces it",
    )
    add_command("count", _count, base).add_argument(
        "delivery", type=int, help="the number of an ingested delivery"
    )

    command = add_command(
        "recommendations", _run_recommendations, base, today, database
    )
    command.add_argument("advertiser")
    command.add_argument("model", choices=MODELS)
    add_command("history", _run_history, base, today, database).add_argument(
        "advertiser"
    )
    add_command("stats", _run_stats, base, today, database)

    query_help = "\n".join(
        f"{name}\n    {inspect.getdoc(query.run)}"
        for name, query in all_queries().items()
    )
    command = add_command(
        "query",
        _run_query,
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.add_argument("name", choices=all_queries(), metavar="NAME")
    command.add_argument("tables", help="the folder that holds <table>.parquet")
    command.add_argument(
        "--output",
        help="a new folder for the whole result; default: show the first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    return args.run(build_session(), args) or 0
