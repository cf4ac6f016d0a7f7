"""Batch commands: queries, imports, exports and table maintenance."""

from __future__ import annotations

from argparse import Namespace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dayfold import schemas
from dayfold.cli import options as o
from dayfold.functions.instants import DayRange, now_ms
from dayfold.functions.layouts import LAYOUTS
from dayfold.maintenance import (
    allowlist,
    compaction,
    imports,
    mending,
    repairs,
    retention,
)
from dayfold.operators.records import parse_records
from dayfold.plans.index import all_plans
from dayfold.reports import ingestion
from dayfold.sinks import export
from dayfold.sinks.folders import (
    PartitionedTable,
    day_table,
    open_existing_table,
    text_table,
)
from dayfold.sinks.quarantine import Quarantine
from dayfold.sources import catalog
from dayfold.sources.database import read_query
from dayfold.sources.feeds import Feed

commands = o.CommandRegistry()

TEXT_TABLE_PATH = o.required("--table", "the folder of a landed text table")
TEXT_TABLE = [*TEXT_TABLE_PATH, *o.CATALOG_TABLE]
SUFFIX = o.optional("--suffix", "how the names of new files end", ".txt")
DAY_RANGE = [
    *o.optional("--first-day", "the first folder to look at, as yyyyMMdd"),
    *o.optional("--last-day", "the last folder to look at, as yyyyMMdd"),
]


@commands.add(
    o.DATABASE,
    o.required("--sql", "the query"),
    o.required(
        "--schema",
        "the names and types of its columns, as in 'id STRING, time_name STRING'",
    ),
    o.optional("--split-by", "a column of the result by which to divide the read"),
    o.optional("--then-by", "a second one, to divide the rows of a frequent value"),
    o.RESULT,
    o.SHOW,
)
def query_database(spark: SparkSession, args: Namespace) -> None:
    """Query a relational database and show the result."""
    database = o.database(spark, args)
    _output_result(
        read_query(
            database,
            args.sql,
            args.schema,
            split_by=args.split_by,
            then_by=args.then_by,
        ),
        args,
    )


@commands.add(
    o.required("--sql", "the query"),
    o.optional("--database", "the current database", "default"),
    o.RESULT,
    o.SHOW,
)
def query_catalog(spark: SparkSession, args: Namespace) -> None:
    """Query the warehouse catalog and show the result."""
    _output_result(catalog.query_database(spark, args.database, args.sql), args)


@commands.add(
    o.DATABASE,
    o.required("--table", "the database table"),
    o.required("--schema", "the names and types of the columns to copy"),
    o.required("--key", "the column by which to divide the read"),
    o.required("--catalog-table", "the copy's name in the catalog"),
    o.TARGET,
)
def import_table(spark: SparkSession, args: Namespace) -> None:
    """Import a database table into the catalog, overwriting any previous import."""
    imports.import_table(
        o.database(spark, args),
        args.table,
        args.schema,
        key=args.key,
        target=args.target,
        catalog_name=args.catalog_table,
    )


@commands.add(
    o.SOURCE,
    o.RECORD_FORMAT,
    o.required("--target", "a folder that does not exist yet"),
    o.optional(
        "--files",
        "how many files to write; 0 lets each task write its own",
        1,
        type=int,
    ),
)
def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export a topic's records as CSV."""
    records_df = parse_records(_read_batch_messages(spark, args), o.record_format(args))
    export.export_csv(records_df, args.target, files=args.files or None)


@commands.add(
    o.key_value_pairs(
        "--files",
        f"a layout ({', '.join(LAYOUTS)}) and the folder of text files that are written in it",
    ),
    o.TARGET,
    o.QUARANTINE,
)
def migrate_readings(spark: SparkSession, args: Namespace) -> None:
    """Parse readings from text files into one typed table, overwriting any previous output."""
    if not args.files:
        raise SystemExit("name at least one folder with --files")
    source_dfs = [
        Feed(path, "text")
        .messages(spark, streaming=False)
        .withColumn("layout", lit(layout))
        for layout, path in args.files
    ]
    imports.migrate_reading_lines(
        reduce(DataFrame.unionByName, source_dfs),
        args.target,
        o.quarantine(spark, args),
    )


@commands.add(
    TEXT_TABLE_PATH,
    o.required("--catalog-table", "its name in the catalog"),
    o.DAY_COLUMN,
)
def register(spark: SparkSession, args: Namespace) -> None:
    """Register all date partitions of a text table in the catalog."""
    repairs.register_partitions(
        _build_text_table(spark, args, day_column=args.day_column)
    )


@commands.add(
    o.required("--table", "the folder of a landed table"),
    o.CATALOG_TABLE,
    o.DAY_COLUMN,
    SUFFIX,
    o.optional(
        "--parquet-by",
        "for a Parquet table, the keys of its folders from the outside in",
        nargs="+",
    ),
    DAY_RANGE,
    o.optional(
        "--max-rows",
        "the most rows in one file",
        compaction.COMPACT_FILE_ROWS,
        type=int,
    ),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in each partition."""
    table_options = {
        "max_rows_per_file": args.max_rows,
        "catalog_name": args.catalog_table,
    }
    if args.parquet_by:
        table = open_existing_table(spark, args.table, args.parquet_by, **table_options)
    else:
        table = text_table(
            spark, args.table, args.day_column, suffix=args.suffix, **table_options
        )
    compaction.compact(table, _get_day_range(args))


@commands.add(TEXT_TABLE, SUFFIX, DAY_RANGE, o.ZONE, o.SHOW)
def refile(spark: SparkSession, args: Namespace) -> None:
    """Move log lines to the correct date partition, and show the old date, new date and line count."""
    o.console(args).show(
        repairs.refile(
            _build_text_table(spark, args, suffix=args.suffix),
            _get_day_range(args),
            args.zone,
        )
    )


@commands.add(
    TEXT_TABLE,
    SUFFIX,
    o.SOURCE,
    o.ZONE,
    o.required("--first-day", "as yyyyMMdd"),
    o.required("--last-day", "as yyyyMMdd, included"),
)
def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a range of date partitions by re-ingesting them from the topic."""
    table = _build_text_table(spark, args, suffix=args.suffix)
    repairs.rebuild_partitions(
        table, _read_batch_messages(spark, args), _get_day_range(args), args.zone
    )


@commands.add(TEXT_TABLE, SUFFIX, o.SOURCE, o.ZONE)
def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Backfill lines that are in the topic but missing from the table."""
    repairs.catch_up(
        _build_text_table(spark, args, suffix=args.suffix),
        _read_batch_messages(spark, args),
        args.zone,
    )


@commands.add(TEXT_TABLE, o.SOURCE, o.SHOW)
def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Compare daily line counts in the topic and the table, including missing, extra and mispartitioned lines."""
    o.console(args).show(
        ingestion.reconcile(
            _read_batch_messages(spark, args), _build_text_table(spark, args).read()
        ).orderBy("dt")
    )


@commands.add(
    TEXT_TABLE,
    o.DAY_COLUMN,
    o.required("--archive", "the folder of the compressed archive"),
    o.required("--keep-from", "the first day that stays, as yyyyMMdd"),
)
def expire(spark: SparkSession, args: Namespace) -> None:
    """Move expired partitions to a compressed archive and drop them from the catalog."""
    archive = retention.build_archive_table(spark, args.archive, args.day_column)
    retention.archive_expired_partitions(
        _build_text_table(spark, args, day_column=args.day_column),
        archive,
        args.keep_from,
    )


@commands.add(
    o.required("--quarantine", "the quarantine that validate-messages filled"),
    o.TARGET,
    o.SHOW,
)
def replay_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Repair recoverable quarantined messages, move them to the accepted table, and show them."""
    table = day_table(spark, args.target, schemas.ACCEPTED_MESSAGES)
    o.console(args).show(
        mending.replay_repaired_messages(Quarantine(spark, args.quarantine), table)
    )


@commands.add(o.DATABASE, o.ALLOWLIST, o.ALLOWLIST_LOADS)
def load_allowlist(spark: SparkSession, args: Namespace) -> None:
    """Record what the allow-list holds now, as a new load for filter-readings."""
    allowlist.record_load(o.database(spark, args), args.allowlist, args.loads, now_ms())


@commands.add(o.DATABASE, o.ALLOWLIST)
def clean_allowlist(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the allowlist to one row per sensor."""
    allowlist.clean_allowlist(o.database(spark, args), args.allowlist)


@commands.add(
    o.required(
        "--plan",
        f"one of {', '.join(all_plans())}",
        choices=list(all_plans()),
        metavar="NAME",
    ),
    o.required("--data", "a folder with one Parquet file or folder per input table"),
    o.optional(
        "--target",
        "a folder that does not exist yet, to write the result to as Parquet",
    ),
    o.SHOW,
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Run a job, report or model end to end on a dataset."""
    result_df = all_plans()[args.plan](spark, args.data)
    if args.target:
        result_df.write.parquet(args.target)
    else:
        print(",".join(result_df.columns))
        o.console(args).show(result_df)


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    console = o.build_result_console(args)
    if args.target:
        result_df.write.parquet(args.target)
        result_df = result_df.sparkSession.read.parquet(args.target)
    console.show(result_df)


def _build_text_table(
    spark: SparkSession, args: Namespace, **table_options: str
) -> PartitionedTable:
    return text_table(
        spark, args.table, catalog_name=args.catalog_table, **table_options
    )


def _get_day_range(args: Namespace) -> DayRange:
    return DayRange(args.first_day, args.last_day)


def _read_batch_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return o.build_source(args).messages(spark, streaming=False)
