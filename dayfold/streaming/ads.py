"""Streaming jobs that incrementally update tables derived from the ad log. Results are independent of arrival order."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide, when

from dayfold.functions.instants import DAY_MS, MINUTE_MS, day_of
from dayfold.operators.attribution import ATTRIBUTION_WINDOW_MS, with_previous_view
from dayfold.operators.bloom import prefilter_history
from dayfold.operators.records import (
    CLICK,
    POSITION_COLUMNS,
    PURCHASE,
    VIEW,
    parse_ad_events,
    parse_client_events,
)
from dayfold.operators.skew import lookup_join
from dayfold.operators.spans import merge_spans
from dayfold.sinks.folders import FILE, Partition, Snapshot
from dayfold.sinks.sorted_table import BatchTimeRanges, SortedTable, sorted_day_table
from dayfold.streaming.aggregates import add_to_days
from dayfold.streaming.job import Batch, StreamJob

_ATTRIBUTION_KEY = ["client", "ad"]


class AdDailyCounts(StreamJob):
    """Maintains view, click and purchase counts and the click-through rate per ad and UTC day."""

    rereads_batch = False
    COLUMNS = "ad STRING, n_views BIGINT, n_clicks BIGINT, n_purchases BIGINT, n_other BIGINT, click_rate DOUBLE"
    COUNTS = """
        SELECT dt, ad,
               count_if(action = :view) AS n_views,
               count_if(action = :click) AS n_clicks,
               count_if(action = :purchase) AS n_purchases,
               count_if(action NOT IN (:view, :click, :purchase)) AS n_other
        FROM ad_events
        GROUP BY dt, ad
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.table = sorted_day_table(spark, target, self.COLUMNS, "ad")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_ad_events(stream).select("dt", "ad", "action")

    def process(self, batch: Batch) -> None:
        batch.rows.createOrReplaceTempView("ad_events")
        counts = batch.rows.sparkSession.sql(
            self.COUNTS, {"view": VIEW, "click": CLICK, "purchase": PURCHASE}
        )
        add_to_days(
            self.table,
            batch.name,
            counts,
            ["dt", "ad"],
            click_rate=try_divide("n_clicks", "n_views"),
        )


class ClientSessions(StreamJob):
    """Sessionizes each client's events with an inactivity gap of ``idle_ms``. A late event can merge two sessions.

    Sessions are partitioned by their first and last day. A batch reads only the sessions that overlap its time
    ranges, however long ago they started, and rewrites only the files containing a session it may extend.
    """

    interval = "5 minutes"
    COLUMNS = (
        "client STRING, start_ms BIGINT, end_ms BIGINT, n_records BIGINT, n_clicks BIGINT, "
        "first_day STRING, last_day STRING"
    )

    def __init__(
        self, spark: SparkSession, target: str, *, idle_ms: int = 30 * MINUTE_MS
    ) -> None:
        self.table = SortedTable(
            spark, target, self.COLUMNS, "end_ms", ["first_day", "last_day"]
        )
        self.idle_ms = _require_at_most_one_day(idle_ms)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Convert each record to a single-event session."""
        return parse_client_events(stream).select(
            "client",
            col("time_ms").alias("start_ms"),
            col("time_ms").alias("end_ms"),
            lit(1).alias("n_records"),
            (col("action") == CLICK).cast("int").alias("n_clicks"),
        )

    def process(self, batch: Batch) -> None:
        time_ranges = BatchTimeRanges.of(
            batch.rows, col("start_ms"), self.idle_ms, self.idle_ms
        )
        days = sorted(time_ranges.days)

        def overlaps_batch(partition: Partition) -> bool:
            return bisect_left(days, partition["first_day"]) < bisect_right(
                days, partition["last_day"]
            )

        snapshot = self.table.snapshot(overlaps_batch)
        if snapshot.files:
            client_bounds = _reaches(
                batch.rows, ["client"], "start_ms", self.idle_ms, self.idle_ms
            )
            candidates = snapshot.located().filter(
                time_ranges.overlap("start_ms", "end_ms")
            )
            matched = lookup_join(
                candidates.select("client", "start_ms", "end_ms", FILE),
                client_bounds,
                ["client"],
                "inner",
            )
            snapshot = self.table.files_of(
                matched.filter("start_ms <= until_ms AND end_ms >= from_ms")
            )
        partial_sessions = batch.rows.unionByName(
            snapshot.rows.select(*batch.rows.columns)
        )
        sessions = merge_spans(
            partial_sessions, "client", self.idle_ms, ["n_records", "n_clicks"]
        ).withColumns(
            {"first_day": day_of(col("start_ms")), "last_day": day_of(col("end_ms"))}
        )
        self.table.commit(sessions, batch.name, replacing=snapshot)


class ClickAttribution(StreamJob):
    """Stores every click with the time of the latest preceding view for the same client and ad within ``window_ms``.

    A view counts even if it arrives after its click, so views are also persisted, in the ``state`` directory. Each
    batch reads the stored views in its clicks' lookback windows, and rewrites the files containing clicks that may
    be attributed to its new views. New views are committed last so that the batch does not read them back.
    """

    interval = "5 minutes"
    _EVENT = "topic_partition BIGINT, msg_offset BIGINT, client STRING, ad STRING"
    COLUMNS = f"{_EVENT}, click_ms BIGINT, view_ms BIGINT"

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        state: str,
        *,
        window_ms: int = ATTRIBUTION_WINDOW_MS,
    ) -> None:
        self.table = sorted_day_table(spark, target, self.COLUMNS, "click_ms")
        self.window_ms = _require_at_most_one_day(window_ms)
        self._views = sorted_day_table(
            spark, state, f"{self._EVENT}, time_ms BIGINT", "time_ms"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = parse_client_events(stream).filter(col("action").isin(VIEW, CLICK))
        return events.select(
            *POSITION_COLUMNS, "client", "ad", "time_ms", "action", "dt"
        )

    def process(self, batch: Batch) -> None:
        new_views, new_clicks = (
            batch.rows.filter(col("action") == action).drop("action")
            for action in (VIEW, CLICK)
        )
        time_ranges = self._periods_in_reach(batch.rows)
        snapshot = self._clicks_after(new_views, time_ranges.only(action=VIEW))
        stored_clicks = snapshot.rows.drop("dt").withColumnsRenamed(
            {"click_ms": "time_ms", "view_ms": "earlier_view_ms"}
        )
        # Stored clicks are already attributed to their best stored view, so only new clicks need the view history.
        stored_views = self._views_up_to(
            new_clicks, time_ranges.only(action=CLICK), time_ranges.n_rows
        )

        clicks = with_previous_view(
            stored_clicks, stored_views, self.window_ms, events=batch.rows.drop("dt")
        )
        attributed = clicks.withColumns(
            {
                "click_ms": col("time_ms"),
                "view_ms": greatest("view_ms", "earlier_view_ms"),
                "dt": day_of(col("time_ms")),
            }
        )
        self.table.commit(attributed, batch.name, replacing=snapshot)
        self._views.commit(new_views, batch.name)

    def _periods_in_reach(self, events: DataFrame) -> BatchTimeRanges:
        """Return the time ranges to scan: a lookback window for clicks and a lookahead window for views."""
        before_ms, after_ms = (
            when(col("action") == action, self.window_ms).otherwise(0)
            for action in (CLICK, VIEW)
        )
        return BatchTimeRanges.of(
            events, col("time_ms"), before_ms, after_ms, per=["action"]
        )

    def _clicks_after(self, views: DataFrame, time_ranges: BatchTimeRanges) -> Snapshot:
        snapshot = self.table.snapshot_of_days(time_ranges.days)
        if not snapshot.files:
            return snapshot
        days = self.table.days_in(snapshot)
        relevant_views = views.filter(
            col("dt").isin(days) | day_of(col("time_ms") + self.window_ms).isin(days)
        )
        candidates = (
            snapshot.located()
            .filter(time_ranges.overlap("click_ms"))
            .select(*_ATTRIBUTION_KEY, "click_ms", FILE)
        )
        matched = lookup_join(
            candidates,
            _reaches(relevant_views, _ATTRIBUTION_KEY, "time_ms", 0, self.window_ms),
            _ATTRIBUTION_KEY,
            "inner",
        )
        return self.table.files_of(
            matched.filter("click_ms BETWEEN from_ms AND until_ms")
        )

    def _views_up_to(
        self, clicks: DataFrame, time_ranges: BatchTimeRanges, batch_rows: int
    ) -> DataFrame:
        snapshot = self._views.snapshot_of_days(time_ranges.days)
        candidates = snapshot.rows.filter(time_ranges.overlap("time_ms"))
        max_rows = self._views.most_rows_in(snapshot)
        return prefilter_history(
            candidates,
            clicks,
            _ATTRIBUTION_KEY,
            batch_rows=batch_rows,
            most_history_rows=max_rows,
        )


def _reaches(
    events: DataFrame, key: Sequence[str], time: str, before_ms: int, after_ms: int
) -> DataFrame:
    """Return the time range, ``from_ms`` to ``until_ms``, that each key's events can affect."""
    from_ms = F.min(time) - before_ms
    until_ms = F.max(time) + after_ms
    return events.groupBy(*key).agg(
        from_ms.alias("from_ms"), until_ms.alias("until_ms")
    )


def _require_at_most_one_day(duration_ms: int) -> int:
    """Validate the duration, since jobs scan only a record's own day and the two adjacent days for affected rows."""
    if not 0 < duration_ms <= DAY_MS:
        raise ValueError("the time limit must be positive and at most a day")
    return duration_ms
