"""Plans that incrementally update alerts and aggregates while replaying the streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayfold.plans import expected as sql
from dayfold.plans.workspace import Workspace
from dayfold.streaming.ads import AdDailyCounts, ClickAttribution, ClientSessions
from dayfold.streaming.aggregates import HeavySensors, HourlyStats, SlidingHotShare
from dayfold.streaming.alerts import HotEpisodes, SilentSensors, TemperatureJumps
from dayfold.streaming.throughput import TopicThroughput


def stream_temperature_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings that differ from the sensor's previous reading by more than ten degrees."""
    workspace = Workspace(spark, data_dir)
    job = TemperatureJumps(
        spark, workspace.path("jumps"), workspace.path("last_readings")
    )
    workspace.replay(job, "readings", "seq")
    return job.table.read().drop("dt")


STREAM_TEMPERATURE_JUMPS_SQL = f"""
    SELECT seq, id, temperature, lag(seq) OVER sensor AS previous_seq,
           lag(temperature) OVER sensor AS previous_temperature
    FROM {sql.MEASURED_READINGS} WINDOW sensor AS (PARTITION BY id ORDER BY seq)
    QUALIFY abs(temperature - previous_temperature) > 10"""


def stream_hot_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect episodes of consecutive hot readings per sensor, with the reading that closed each, if any."""
    workspace = Workspace(spark, data_dir)
    job = HotEpisodes(
        spark, workspace.path("episodes"), workspace.path("last_readings")
    )
    workspace.replay(job, "readings", "seq")
    return job.table.read().drop("status", "closed_on")


STREAM_HOT_EPISODES_SQL = f"""
    SELECT id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_readings,
           max(temperature) AS peak_temperature, last(next_seq ORDER BY seq) AS closed_by_seq
    FROM (SELECT *, lead(seq) OVER sensor AS next_seq, sum(if({sql.IS_HOT}, 0, 1)) OVER sensor AS n_normal_before
          FROM {sql.MEASURED_READINGS} WINDOW sensor AS (PARTITION BY id ORDER BY seq))
    WHERE {sql.IS_HOT} GROUP BY id, n_normal_before"""


def stream_silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensor inactivity gaps longer than twelve hours, with the recovery time, if any."""
    workspace = Workspace(spark, data_dir)
    job = SilentSensors(spark, workspace.path("silences"), workspace.path("last_seen"))
    workspace.replay(job, "readings", "seq")
    return job.table.read().drop("status", "closed_on")


STREAM_SILENT_SENSORS_SQL = """
    SELECT *, coalesce(back_ms, (SELECT max(arrived_ms) FROM readings)) - last_seen_ms AS silent_ms
    FROM (SELECT id, arrived_ms AS last_seen_ms, lead(arrived_ms) OVER (PARTITION BY id ORDER BY arrived_ms) AS back_ms
          FROM (SELECT DISTINCT id, arrived_ms FROM readings WHERE id IS NOT NULL))
    WHERE silent_ms > 43200000"""


def stream_hourly_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and mean of on-time readings per sensor and hour."""
    workspace = Workspace(spark, data_dir)
    job = HourlyStats(spark, workspace.path("hours"), workspace.quarantine)
    workspace.replay(job, "readings", "seq")
    return job.table.read().drop("sum_temperature", "last_arrived_ms", "status", "dt")


STREAM_HOURLY_SENSOR_STATS_SQL = f"""
    SELECT id, {sql.floor_to("timestamp", 3600000)} AS hour_ms, count(*) AS n_readings,
           min(temperature) AS min_temperature, max(temperature) AS max_temperature,
           avg(temperature) AS mean_temperature
    FROM {sql.COMPLETE_READINGS} WHERE arrived_ms::HUGEINT - timestamp BETWEEN -600000 AND 3600000 GROUP BY ALL"""


def stream_sliding_hot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of hot readings per city over one-hour windows that slide every 15 minutes."""
    workspace = Workspace(spark, data_dir)
    job = SlidingHotShare(
        spark, workspace.path("windows"), lambda: workspace.load("sensor_registry")
    )
    workspace.replay(job, "readings", "seq")
    return job.table.read().drop("dt")


STREAM_SLIDING_HOT_SHARE_SQL = f"""
    SELECT city_id, window_start_ms, count(*) AS n_readings, {sql.count_where(sql.IS_HOT)} AS n_hot,
           n_hot / n_readings AS hot_share
    FROM (SELECT *, {sql.floor_to("timestamp", 900000)} - 900000 * unnest([0, 1, 2, 3]) AS window_start_ms
          FROM {sql.COMPLETE_READINGS} JOIN sensor_registry USING (id) WHERE city_id IS NOT NULL)
    GROUP BY city_id, window_start_ms"""


def approx_heavy_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (sensors with at least 0.5% of all readings) using a fixed-size sketch."""
    workspace = Workspace(spark, data_dir)
    job = HeavySensors(spark, workspace.path("summary"))
    workspace.replay(job, "readings", "seq")
    return job.heavy()


def stream_topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, bytes and invalid lines per partition and hour, marking each partition's latest hour open."""
    workspace = Workspace(spark, data_dir)
    job = TopicThroughput(spark, workspace.path("throughput"))
    workspace.replay(job, "log_messages", "appended_ms")
    return job.windows()


STREAM_TOPIC_THROUGHPUT_SQL = f"""
    SELECT *, if(window_start_ms = max(window_start_ms) OVER (PARTITION BY topic_partition), 'open', 'final') AS status
    FROM (SELECT topic_partition, {sql.floor_to("appended_ms", 3600000)} AS window_start_ms, count(*) AS n_messages,
                 coalesce(sum(strlen(value)), 0)::BIGINT AS n_bytes, count(*) - count(own_day) AS n_unlandable
          FROM log_messages LEFT JOIN (SELECT topic_partition, msg_offset, own_day FROM {sql.VALID_LOG_LINES})
               USING (topic_partition, msg_offset)
          GROUP BY ALL)"""


def stream_ad_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, clicks, purchases and click-through rate per ad and day."""
    workspace = Workspace(spark, data_dir)
    job = AdDailyCounts(spark, workspace.path("counts"))
    workspace.replay(job, "log_messages", "appended_ms")
    return job.table.read().select(
        "dt", "ad", "n_views", "n_clicks", "n_purchases", "n_other", "click_rate"
    )


STREAM_AD_DAILY_COUNTS_SQL = f"""
    SELECT dt, ad, {sql.count_where("action = '1'")} AS n_views, {sql.count_where("action = '2'")} AS n_clicks,
           {sql.count_where("action = '3'")} AS n_purchases,
           count(*) - n_views - n_clicks - n_purchases AS n_other, n_clicks / nullif(n_views, 0) AS click_rate
    FROM {sql.AD_EVENTS} GROUP BY dt, ad"""


def stream_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's events with a 30-minute inactivity gap."""
    workspace = Workspace(spark, data_dir)
    job = ClientSessions(spark, workspace.path("sessions"))
    workspace.replay(job, "log_messages", "appended_ms")
    return job.table.read().drop("first_day", "last_day")


STREAM_CLIENT_SESSIONS_SQL = f"""
    SELECT client, min(time_ms) AS start_ms, max(time_ms) AS end_ms, count(*) AS n_records,
           {sql.count_where("action = '2'")} AS n_clicks
    FROM (SELECT *, sum(if(pause_ms > 1800000, 1, 0)) OVER (PARTITION BY client ORDER BY time_ms) AS visit
          FROM (SELECT *, time_ms - lag(time_ms) OVER (PARTITION BY client ORDER BY time_ms) AS pause_ms
                FROM {sql.CLIENT_EVENTS}))
    GROUP BY client, visit"""


def stream_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click with the timestamp of its attributed view, regardless of arrival order."""
    workspace = Workspace(spark, data_dir)
    job = ClickAttribution(spark, workspace.path("clicks"), workspace.path("views"))
    workspace.replay(job, "log_messages", "appended_ms")
    return job.table.read().drop("dt")


STREAM_CLICK_ATTRIBUTION_SQL = f"""
    WITH logged AS MATERIALIZED {sql.CLIENT_EVENTS}
    SELECT topic_partition, msg_offset, client, ad, time_ms AS click_ms,
           (SELECT max(v.time_ms) FROM logged v
            WHERE v.action = '1' AND v.client = c.client AND v.ad = c.ad
              AND v.time_ms BETWEEN c.time_ms - 1800000 AND c.time_ms) AS view_ms
    FROM logged c WHERE action = '2'"""
