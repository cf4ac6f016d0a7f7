"""Commands that start the streaming jobs."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dayfold import schemas
from dayfold.cli import options as o
from dayfold.functions.instants import DAY_MS, MINUTE_MS
from dayfold.functions.layouts import LAYOUTS
from dayfold.operators.lines import TimeToken
from dayfold.sinks.console import SILENT
from dayfold.sinks.folders import PartitionedTable, text_table
from dayfold.sources.feeds import readings_in_messages
from dayfold.sources.readings import ReadingColumns, as_readings
from dayfold.sources.replay import replay_in_batches
from dayfold.streaming import ads, aggregates, alerts, allowlist, landing, to_database
from dayfold.streaming.flooding import DAILY_LIMIT, FloodBlocking
from dayfold.streaming.job import StreamJob, await_all
from dayfold.streaming.merging import TopicSequencer, SequenceNumbering, PartitionMerge
from dayfold.streaming.publishing import PublishingLanding
from dayfold.streaming.resends import ReadingDeduplication
from dayfold.streaming.sql import SELECT_ALL, RecordQuery, start_record_query
from dayfold.streaming.throughput import TopicThroughput

commands = o.CommandRegistry()

MESSAGE_OPTIONS = [
    *o.SOURCE,
    *o.required(
        "--progress", "the folder in which the job records how far it has come"
    ),
    *o.optional(
        "--interval",
        "how often to start a batch, such as '30 seconds'; each job has its own default",
    ),
    *o.switch("--once", "stop after catching up, as a scheduled job does"),
]
IN_ORDER = o.switch(
    "--in-order",
    "feed what a folder holds now in the order of arrival, whatever its files, and stop",
)
PARTITIONS = o.optional(
    "--partitions", "the most partitions that the topic will ever have", 64, type=int
)
READING_OPTIONS = [
    *MESSAGE_OPTIONS,
    *IN_ORDER,
    *PARTITIONS,
    *o.switch("--messages", "the folder holds a topic's messages, and not readings"),
    *o.optional(
        "--layout",
        "how a topic's lines spell a reading",
        "comma",
        choices=list(LAYOUTS),
    ),
    *o.optional(
        "--source-schema",
        "the columns of a source that is not readings yet, as in 'a INT, b STRING'",
    ),
    *o.key_value_pairs(
        "--map",
        "with --source-schema, the SQL for seq, id, timestamp, temperature or arrived_ms",
    ),
]
TEXT_TARGET = [
    *o.TARGET,
    *o.CATALOG_TABLE,
    *o.DAY_COLUMN,
    *o.optional("--suffix", "how the names of the files end", ".txt"),
    *o.optional("--max-lines", "the most lines in one file", type=int),
    *o.optional(
        "--merge-every",
        "after how many batches to merge small files, or 0",
        landing.COMPACTION_INTERVAL_BATCHES,
        type=int,
    ),
]
TEMPERATURES_TABLE = o.optional(
    "--temperatures", "the database table of sensor and temp", "temperatures"
)


def _minutes_option(flag: str, help_text: str, default: int) -> list[o.Option]:
    return o.optional(flag, f"{help_text}, in minutes", default, type=int)


@commands.add(
    MESSAGE_OPTIONS,
    TEXT_TARGET,
    o.QUARANTINE,
    o.ZONE,
    o.optional("--separator", "what a line is split at", " "),
    o.optional(
        "--position", "which token holds the time, counting from 0", 0, type=int
    ),
    o.key_value_pairs(
        "--committed",
        "a partition, and the offset from which to take it over from another consumer",
    ),
)
def land_lines(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw lines into date partitions based on the timestamp in each line."""
    job = landing.LineLanding(
        _build_text_table(spark, args),
        o.quarantine(spark, args),
        time_token=TimeToken(args.separator, args.position),
        zone=args.zone,
        committed={int(partition): int(offset) for partition, offset in args.committed},
        merge_every=args.merge_every,
    )
    _run_on_messages(job, spark, args)


@commands.add(
    MESSAGE_OPTIONS,
    TEXT_TARGET,
    o.QUARANTINE,
    o.STATE,
    _minutes_option("--grace", "how long a past day stays open", 60),
)
def publish_days(spark: SparkSession, args: Namespace) -> None:
    """Ingest log lines and mark each date partition complete after its grace period."""
    table = _build_text_table(spark, args)
    quarantine = o.quarantine(spark, args)
    job_options = {"grace_ms": args.grace * MINUTE_MS, "merge_every": args.merge_every}
    _run_on_messages(
        PublishingLanding(table, quarantine, args.state, **job_options), spark, args
    )


@commands.add(MESSAGE_OPTIONS, IN_ORDER, PARTITIONS, o.TARGET, o.STATE)
def merge_partitions(spark: SparkSession, args: Namespace) -> None:
    """Assign deterministic sequence numbers to messages across all topic partitions."""
    job = PartitionMerge(
        spark, args.target, args.state, SequenceNumbering(range(args.partitions))
    )
    _run_job(job, _read_messages(spark, args), args, "msg_offset")


@commands.add(
    MESSAGE_OPTIONS,
    IN_ORDER,
    o.DATABASE,
    o.TARGET,
    o.STATE,
    o.QUARANTINE,
    o.optional(
        "--block-list", "the database table of blocked clients", "blocked_clients"
    ),
    o.optional(
        "--daily-limit",
        "the most messages that a client may send in a day",
        DAILY_LIMIT,
        type=int,
    ),
    _minutes_option(
        "--disorder",
        "how far a batch may reach back into earlier ones, as when a partition lags",
        0,
    ),
)
def block_floods(spark: SparkSession, args: Namespace) -> None:
    """Blocklist clients that flood the ad log, and write their subsequent messages separately."""
    job = FloodBlocking(
        o.database(spark, args),
        args.target,
        args.state,
        o.quarantine(spark, args),
        block_list=args.block_list,
        daily_limit=args.daily_limit,
        disorder_ms=args.disorder * MINUTE_MS,
    )
    _run_job(job, _read_messages(spark, args), args, "appended_ms")


@commands.add(
    MESSAGE_OPTIONS,
    o.QUARANTINE,
    o.RECORD_FORMAT,
    o.SHOW,
    o.optional("--sql", "a query of the table time_records", SELECT_ALL),
    o.RESULT,
)
def query_topic(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on a stream of delimited records and show the result."""
    query = RecordQuery(
        args.sql,
        record_format=o.record_format(args),
        table=PartitionedTable(spark, args.target) if args.target else None,
        console=o.build_result_console(args),
        strict=args.strict,
    )
    stream_df = o.build_source(args).messages(spark)
    quarantine = o.quarantine(spark, args)
    await_all(
        start_record_query(
            query,
            quarantine,
            stream_df,
            args.progress,
            interval=args.interval,
            once=args.once,
        )
    )


@commands.add(MESSAGE_OPTIONS, o.TARGET, o.QUARANTINE)
def validate_messages(spark: SparkSession, args: Namespace) -> None:
    """Validate log messages, accepting valid ones and quarantining the rest."""
    _run_on_messages(
        landing.MessageValidation(spark, args.target, o.quarantine(spark, args)),
        spark,
        args,
    )


@commands.add(MESSAGE_OPTIONS, o.TARGET, o.CATALOG_TABLE, o.QUARANTINE)
def land_ad_events(spark: SparkSession, args: Namespace) -> None:
    """Parse the ad log into a typed table partitioned by date."""
    job = landing.AdEventLanding(
        spark, args.target, o.quarantine(spark, args), catalog_name=args.catalog_table
    )
    _run_on_messages(job, spark, args)


@commands.add(
    MESSAGE_OPTIONS,
    o.TARGET,
    _minutes_option("--window", "the time that one row covers", 60),
)
def watch_throughput(spark: SparkSession, args: Namespace) -> None:
    """Record message, byte and invalid line counts per topic partition."""
    _run_on_messages(
        TopicThroughput(spark, args.target, window_ms=args.window * MINUTE_MS),
        spark,
        args,
    )


@commands.add(MESSAGE_OPTIONS, o.TARGET)
def count_ads(spark: SparkSession, args: Namespace) -> None:
    """Count daily views, clicks and purchases per ad."""
    _run_on_messages(ads.AdDailyCounts(spark, args.target), spark, args)


@commands.add(
    MESSAGE_OPTIONS,
    o.TARGET,
    _minutes_option("--idle", "the pause that ends a visit", 30),
)
def track_sessions(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of client sessions."""
    _run_on_messages(
        ads.ClientSessions(spark, args.target, idle_ms=args.idle * MINUTE_MS),
        spark,
        args,
    )


@commands.add(
    MESSAGE_OPTIONS,
    o.TARGET,
    o.STATE,
    _minutes_option("--window", "how long a view can lead to a click", 30),
)
def attribute_clicks(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of clicks and the views they are attributed to."""
    job = ads.ClickAttribution(
        spark, args.target, args.state, window_ms=args.window * MINUTE_MS
    )
    _run_on_messages(job, spark, args)


@commands.add(
    READING_OPTIONS,
    o.required("--normal-root", "the folder for normal readings"),
    o.required("--hot-root", "the folder for hot readings"),
    o.QUARANTINE,
    o.THRESHOLD,
    o.ZONE,
    o.SHOW,
)
def split_readings(spark: SparkSession, args: Namespace) -> None:
    """Split readings at a temperature threshold and write each group to its own path as comma-separated lines."""
    is_live = not (args.once or args.in_order)
    job = landing.SplitLanding(
        spark,
        args.normal_root,
        args.hot_root,
        o.quarantine(spark, args),
        threshold=args.threshold,
        zone=args.zone,
        console=SILENT if is_live else o.console(args),
    )
    display_jobs = (
        [landing.RouteDisplay(args.threshold, o.console(args))] if is_live else []
    )
    _run_on_readings(job, spark, args, *display_jobs)


@commands.add(READING_OPTIONS, o.TARGET, o.QUARANTINE, o.ZONE)
def archive_readings(spark: SparkSession, args: Namespace) -> None:
    """Archive readings as formatted text records in .log files."""
    _run_on_readings(
        landing.ReadingArchive(
            spark, args.target, o.quarantine(spark, args), zone=args.zone
        ),
        spark,
        args,
    )


@commands.add(READING_OPTIONS, o.TARGET, o.CATALOG_TABLE, o.QUARANTINE, o.ZONE)
def land_readings(spark: SparkSession, args: Namespace) -> None:
    """Ingest readings into a typed table partitioned by date."""
    quarantine = o.quarantine(spark, args)
    job = landing.ReadingLanding(
        spark, args.target, quarantine, zone=args.zone, catalog_name=args.catalog_table
    )
    _run_on_readings(job, spark, args)


@commands.add(
    READING_OPTIONS,
    o.TARGET,
    o.CATALOG_TABLE,
    o.QUARANTINE,
    o.THRESHOLD,
    o.optional(
        "--allowlist",
        "a Parquet table of allowed ids; other sensors are routed as blocked",
    ),
)
def route_readings(spark: SparkSession, args: Namespace) -> None:
    """Ingest readings into one typed table partitioned by route and date."""
    job = landing.RoutedLanding(
        spark,
        args.target,
        o.quarantine(spark, args),
        allowlist=(
            _make_table_reader(spark, args.allowlist, "id STRING")
            if args.allowlist
            else None
        ),
        threshold=args.threshold,
        catalog_name=args.catalog_table,
    )
    _run_on_readings(job, spark, args)


@commands.add(
    READING_OPTIONS,
    o.TARGET,
    o.ALLOWLIST_LOADS,
    o.optional(
        "--gather-in",
        "a folder to gather ids in for good; without it, each load replaces the last",
    ),
)
def filter_readings(spark: SparkSession, args: Namespace) -> None:
    """Filter readings against a periodically reloaded allowlist."""
    history_table = PartitionedTable(spark, args.loads, schemas.ALLOWLIST_LOADS)

    def read_loads() -> DataFrame:
        return history_table.snapshot().rows

    if args.gather_in:
        _run_on_readings(
            allowlist.GrowingAllowlistFilter(
                spark, args.target, args.gather_in, read_loads
            ),
            spark,
            args,
        )
    else:
        _run_on_readings(
            allowlist.ReplacedAllowlistFilter(spark, args.target, read_loads),
            spark,
            args,
        )


@commands.add(READING_OPTIONS, o.TARGET)
def drop_resends(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate readings so that each measurement is written once."""
    _run_on_readings(ReadingDeduplication(spark, args.target), spark, args)


@commands.add(
    READING_OPTIONS,
    o.DATABASE,
    o.STATE,
    o.QUARANTINE,
    o.SHOW,
    TEMPERATURES_TABLE,
    o.ALLOWLIST,
    _minutes_option(
        "--reload", "how often to load the allow-list", DAY_MS // MINUTE_MS
    ),
)
def update_else_insert(spark: SparkSession, args: Namespace) -> None:
    """Update each allowed sensor's stored temperature, or insert its readings into the allowlist if it has none."""
    job = to_database.UpdateElseInsert(
        o.database(spark, args),
        args.state,
        o.quarantine(spark, args),
        allowlist=args.allowlist,
        temperatures=args.temperatures,
        reload_ms=args.reload * MINUTE_MS,
        console=o.console(args),
    )
    _run_on_readings(job, spark, args)


@commands.add(READING_OPTIONS, o.DATABASE, o.QUARANTINE, TEMPERATURES_TABLE)
def upsert_temperatures(spark: SparkSession, args: Namespace) -> None:
    """Upsert each sensor's latest temperature into a database table."""
    job = to_database.LatestTemperatures(
        o.database(spark, args), o.quarantine(spark, args), args.temperatures
    )
    _run_on_readings(job, spark, args)


@commands.add(
    READING_OPTIONS,
    o.DATABASE,
    o.required("--archive", "the folder for all readings"),
    o.required("--alarms", "the folder for hot readings"),
    o.QUARANTINE,
    o.THRESHOLD,
    TEMPERATURES_TABLE,
)
def fan_out(spark: SparkSession, args: Namespace) -> None:
    """Fan out readings to an archive, an alarm table and a database table of current temperatures."""
    job = to_database.FanOut(
        o.database(spark, args),
        args.archive,
        args.alarms,
        o.quarantine(spark, args),
        table=args.temperatures,
        threshold=args.threshold,
    )
    _run_on_readings(job, spark, args)


@commands.add(
    READING_OPTIONS,
    o.DATABASE,
    o.QUARANTINE,
    o.THRESHOLD,
    o.optional("--table", "the table", "daily_totals"),
)
def total_days(spark: SparkSession, args: Namespace) -> None:
    """Maintain running daily totals per sensor in a database."""
    job = to_database.DailyTotals(
        o.database(spark, args), o.quarantine(spark, args), args.table, args.threshold
    )
    _run_on_readings(job, spark, args)


@commands.add(
    READING_OPTIONS,
    o.TARGET,
    o.QUARANTINE,
    _minutes_option("--lateness", "how long after its time a reading may arrive", 60),
    _minutes_option("--lead", "how long before its time a reading may arrive", 10),
)
def summarize_hours(spark: SparkSession, args: Namespace) -> None:
    """Aggregate hourly statistics per sensor, and quarantine readings that arrive too early or too late."""
    limits = {
        "lateness_ms": args.lateness * MINUTE_MS,
        "lead_ms": args.lead * MINUTE_MS,
    }
    _run_on_readings(
        aggregates.HourlyStats(spark, args.target, o.quarantine(spark, args), **limits),
        spark,
        args,
    )


@commands.add(
    READING_OPTIONS,
    o.TARGET,
    o.THRESHOLD,
    o.required("--registry", "a Parquet table of id and city_id"),
)
def watch_hot_share(spark: SparkSession, args: Namespace) -> None:
    """Track the fraction of hot readings per city over a one-hour sliding window."""
    read_registry = _make_table_reader(spark, args.registry, schemas.SENSOR_REGISTRY)
    _run_on_readings(
        aggregates.SlidingHotShare(
            spark, args.target, read_registry, threshold=args.threshold
        ),
        spark,
        args,
    )


@commands.add(READING_OPTIONS, o.TARGET, o.STATE, o.THRESHOLD)
def watch_episodes(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of alarms that open when a sensor exceeds the threshold and close when it returns to normal."""
    _run_on_readings(
        alerts.HotEpisodes(spark, args.target, args.state, threshold=args.threshold),
        spark,
        args,
    )


@commands.add(
    READING_OPTIONS,
    o.TARGET,
    o.STATE,
    o.optional("--degrees", "the largest change to let pass", 10.0, type=float),
)
def watch_jumps(spark: SparkSession, args: Namespace) -> None:
    """Raise an alert for each sudden temperature change."""
    _run_on_readings(
        alerts.TemperatureJumps(spark, args.target, args.state, degrees=args.degrees),
        spark,
        args,
    )


@commands.add(
    READING_OPTIONS,
    o.TARGET,
    o.STATE,
    _minutes_option("--limit", "the longest pause to let pass", 720),
)
def watch_silences(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of sensor inactivity periods."""
    job = alerts.SilentSensors(
        spark, args.target, args.state, limit_ms=args.limit * MINUTE_MS
    )
    _run_on_readings(job, spark, args)


@commands.add(READING_OPTIONS, o.STATE, o.SHOW)
def watch_heavy_sensors(spark: SparkSession, args: Namespace) -> None:
    """Track the most active sensors in a heavy-hitters sketch, and show them once the job catches up or is stopped."""
    job = aggregates.HeavySensors(spark, args.state)
    _run_on_readings(job, spark, args)
    o.console(args).show(job.heavy())


def _run_on_messages(job: StreamJob, spark: SparkSession, args: Namespace) -> None:
    _run_job(job, o.build_source(args).messages(spark), args, "appended_ms")


def _run_on_readings(
    job: StreamJob, spark: SparkSession, args: Namespace, *display_jobs: StreamJob
) -> None:
    """Run the job on typed files, column-mapped files or topic messages. ``display_jobs`` run as independent queries."""
    source, order_column = o.build_source(args), "seq"
    if args.source_schema:
        raw_df = source.rows(spark, args.source_schema, streaming=not args.in_order)
        source_df = readings_df = as_readings(raw_df, ReadingColumns(**dict(args.map)))
    elif source.is_topic or args.messages:
        parse = partial(readings_in_messages, layout=args.layout)
        job = TopicSequencer(
            spark,
            job,
            f"{args.progress}/partition_ends",
            parse,
            SequenceNumbering(range(args.partitions)),
        )
        source_df = _read_messages(spark, args)
        order_column = "msg_offset"
        readings_df = parse(source_df)
    else:
        source_df = readings_df = source.readings(spark, streaming=not args.in_order)
    display_queries = [
        display.start(readings_df, f"{args.progress}/display_{i}")
        for i, display in enumerate(display_jobs)
    ]
    _run_job(job, source_df, args, order_column, display_queries)


def _run_job(
    job: StreamJob,
    source_df: DataFrame,
    args: Namespace,
    order_column: str,
    display_queries: Sequence[StreamingQuery] = (),
) -> None:
    """Run the job on a streaming DataFrame, or replay a static one in ``order_column`` order."""
    if source_df.isStreaming:
        await_all(
            [
                job.start(
                    source_df, args.progress, interval=args.interval, once=args.once
                ),
                *display_queries,
            ]
        )
    else:
        for stream_df in replay_in_batches(
            source_df, order_column, f"{args.progress}/replay"
        ):
            job.drain(stream_df, args.progress)


def _read_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return o.build_source(args).messages(spark, streaming=not args.in_order)


def _build_text_table(spark: SparkSession, args: Namespace) -> PartitionedTable:
    return text_table(
        spark,
        args.target,
        args.day_column,
        suffix=args.suffix,
        max_rows_per_file=args.max_lines,
        catalog_name=args.catalog_table,
    )


def _make_table_reader(
    spark: SparkSession, path: str, schema: str
) -> Callable[[], DataFrame]:
    """Return a reader that refreshes the file listing on every call, so a running job picks up new files."""
    return lambda: spark.read.schema(schema).parquet(path)
