"""Message delivery audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roomtide.analytics import delivery
from roomtide.operators.lines import parse_json_lines
from roomtide.operators.messages import decode_messages
from roomtide.operators.validation import filter_valid_readings
from roomtide.plans.inputs import (
    LAYERS_SQL,
    LINES_SQL,
    MESSAGES_SQL,
    get_sensor_topic,
    read_stored_layers,
)
from roomtide.sources.catalog import load


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset gaps in each partition, which consumers skip silently."""
    return delivery.find_offset_gaps(load(spark, data_dir, "sensor_messages"))


OFFSET_GAP_AUDIT_SQL = """
SELECT topic, "partition", lag("offset") OVER log + 1 AS first_missing,
       "offset" - 1 AS last_missing, "offset" - lag("offset") OVER log - 1 AS missing,
       lag("timestamp" AT TIME ZONE 'UTC') OVER log AS time_before,
       "timestamp" AT TIME ZONE 'UTC' AS time_after
FROM sensor_messages
WINDOW log AS (PARTITION BY topic, "partition" ORDER BY "offset")
QUALIFY missing > 0"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag per consumer group and partition, and whether any messages expired unread."""
    messages_df, commits_df = (
        load(spark, data_dir, name) for name in ("sensor_messages", "consumer_commits")
    )
    return delivery.consumer_lag(messages_df, commits_df)


CONSUMER_LAG_SQL = """
WITH latest AS (
    SELECT DISTINCT ON (group_id, topic, "partition") * FROM consumer_commits
    WHERE next_offset IS NOT NULL ORDER BY committed_at DESC, next_offset DESC),
places AS (
    SELECT group_id, topic, "partition" FROM consumer_commits
    UNION
    SELECT group_id, topic, "partition"
    FROM (SELECT DISTINCT group_id, topic FROM consumer_commits) JOIN sensor_messages USING (topic))
SELECT group_id, topic, "partition", committed_at AT TIME ZONE 'UTC' AS committed_at, next_offset,
       max("offset") AS last_offset, greatest(min("offset") - next_offset, 0) AS skipped,
       count("offset") FILTER (next_offset IS NULL OR "offset" >= next_offset) AS waiting,
       min("timestamp" AT TIME ZONE 'UTC') FILTER (next_offset IS NULL OR "offset" >= next_offset)
           AS waiting_since
FROM places LEFT JOIN latest USING (group_id, topic, "partition")
            LEFT JOIN sensor_messages USING (topic, "partition")
GROUP BY group_id, topic, "partition", committed_at, next_offset"""


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of readings a streaming job retains, per route and lateness tolerance."""

    def select_arrivals(
        records_df: DataFrame, route: str, arrival_col: str
    ) -> DataFrame:
        aliased_cols = lit(route).alias("route"), col(arrival_col).alias("arrived_at")
        return filter_valid_readings(records_df).select("event_time", *aliased_cols)

    file_arrivals_df = select_arrivals(
        parse_json_lines(load(spark, data_dir, "sensor_lines")), "file", "landed_at"
    )
    messages_df = decode_messages(get_sensor_topic(data_dir).read(spark))
    return delivery.evaluate_lateness_tolerances(
        file_arrivals_df.union(select_arrivals(messages_df, "topic", "kafka_timestamp"))
    )


LATENESS_TRADEOFF_SQL = f"""
WITH {MESSAGES_SQL}, {LINES_SQL},
delays AS (
    SELECT 'file' AS route, epoch(landed_at - event_time) AS delay FROM file_readings
    UNION ALL SELECT 'topic', epoch(kafka_timestamp - event_time) FROM topic_readings),
tried AS (SELECT *, unnest([60, 300, 900, 3600, 7200, 21600, 86400]) AS tolerance_s FROM delays)
SELECT route, tolerance_s, count(*) AS readings, count(*) FILTER (delay > tolerance_s) AS too_late,
       count(*) FILTER (delay < -tolerance_s) AS too_early,
       avg((abs(delay) <= tolerance_s)::INTEGER) AS kept_share
FROM tried GROUP BY route, tolerance_s"""


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles of the lag between event, Kafka and ingest times in Silver."""
    return delivery.lag_percentiles(load(spark, data_dir, "silver_stored"))


INGEST_LAG_PERCENTILES_SQL = f"""
WITH {LAYERS_SQL},
lags AS (
    SELECT topic, ingest_time, 'device_to_topic' AS leg,
           epoch_us(kafka_timestamp) - epoch_us(event_time) AS us
    FROM silver
    UNION ALL
    SELECT topic, ingest_time, 'topic_to_table', epoch_us(ingest_time) - epoch_us(kafka_timestamp)
    FROM silver),
sorted AS (
    SELECT topic, date_trunc('hour', ingest_time) AS ingest_hour, leg, count(*) AS n,
           list(us ORDER BY us) AS us
    FROM lags GROUP BY ALL)
SELECT topic, ingest_hour, leg, n AS readings, us[1] AS min_us,
       us[ceil(50 * n / 100)::BIGINT] AS p50_us, us[ceil(95 * n / 100)::BIGINT] AS p95_us,
       us[ceil(99 * n / 100)::BIGINT] AS p99_us, us[n] AS max_us
FROM sorted"""


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak consumer backlog per partition and hour."""
    return delivery.backlog_peaks(load(spark, data_dir, "silver_stored"))


CONSUMER_BACKLOG_SQL = f"""
WITH {LAYERS_SQL},
waits AS (SELECT * FROM silver WHERE ingest_time > kafka_timestamp),
steps AS (
    SELECT topic, "partition", kafka_timestamp AS instant, 1 AS step FROM waits
    UNION ALL SELECT topic, "partition", ingest_time, -1 FROM waits),
levels AS (
    SELECT *, sum(step) OVER (PARTITION BY topic, "partition" ORDER BY instant)::BIGINT AS backlog
    FROM steps)
SELECT topic, "partition", date_trunc('hour', instant) AS hour_start, count(*) AS arrivals,
       max(backlog) AS peak_backlog, first(instant ORDER BY backlog DESC, instant) AS peak_at
FROM levels WHERE step = 1 GROUP BY ALL"""


def partition_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit partitioning by device for skew and for hot, null, wrong or multi-partition keys."""
    return delivery.audit_keys(load(spark, data_dir, "silver_stored"))


PARTITION_KEY_AUDIT_SQL = """
WITH marked AS (
    SELECT topic, "partition", kafka_key, device_id,
           count(*) OVER (PARTITION BY topic) AS in_topic,
           count(kafka_key) OVER (PARTITION BY topic, "partition", kafka_key) AS with_key,
           count(DISTINCT "partition") OVER (PARTITION BY topic, kafka_key) AS spread
    FROM silver_stored)
SELECT topic, "partition", count(*) AS readings, count(*) / max(in_topic) AS topic_share,
       count(*) FILTER (kafka_key IS NULL) AS null_keys,
       count(*) FILTER (kafka_key <> device_id) AS wrong_keys,
       count(DISTINCT kafka_key) AS distinct_keys,
       count(DISTINCT kafka_key) FILTER (spread > 1) AS split_keys,
       first(kafka_key ORDER BY with_key DESC, kafka_key) AS top_key,
       max(with_key) AS top_key_readings
FROM marked GROUP BY topic, "partition"
"""


def out_of_order_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's out-of-order readings and how far behind they are in event time."""
    return delivery.find_out_of_order(load(spark, data_dir, "silver_stored"))


OUT_OF_ORDER_READINGS_SQL = f"""
WITH {LAYERS_SQL},
compared AS (
    SELECT topic, "partition", "offset", device_id, event_time,
           max(event_time) OVER (PARTITION BY topic, "partition", device_id ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM silver WHERE event_time <= kafka_timestamp + INTERVAL 2 HOUR)
SELECT *, (epoch_us(newest_before) - epoch_us(event_time)) // 1000000 AS behind_s
FROM compared WHERE event_time < newest_before"""


def device_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's clock skew and drift rate."""
    return delivery.clock_drift(load(spark, data_dir, "silver_stored"))


DEVICE_CLOCK_DRIFT_SQL = f"""
WITH {LAYERS_SQL},
skews AS (
    SELECT *, (epoch_us(event_time) - epoch_us(kafka_timestamp)) / 1e6 AS skew FROM silver),
hourly AS (
    SELECT device_id, epoch(date_trunc('hour', kafka_timestamp)) / 86400 AS days,
           median(skew) AS typical
    FROM skews WHERE skew BETWEEN -600 AND 600 GROUP BY ALL)
SELECT device_id, count(*) AS hours, median(typical) AS skew_s,
       regr_slope(typical, days) AS drift_s_per_day
FROM hourly GROUP BY device_id HAVING count(*) >= 3"""


def reconcile_bronze_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze (file route) with Silver (topic route) per device and day."""
    return delivery.reconcile_routes(*read_stored_layers(spark, data_dir))


RECONCILE_BRONZE_SILVER_SQL = f"""
WITH {LAYERS_SQL},
by_file AS (
    SELECT device_id, type, event_time, list_sort(list(DISTINCT value)) AS b
    FROM bronze GROUP BY ALL),
by_topic AS (
    SELECT device_id, type, event_time, list_sort(list(DISTINCT value)) AS s
    FROM silver GROUP BY ALL)
SELECT device_id, event_time::DATE AS event_date,
       count(*) FILTER (s IS NULL) AS bronze_only, count(*) FILTER (b IS NULL) AS silver_only,
       count(*) FILTER (b = s) AS agreeing, count(*) FILTER (b <> s) AS differing
FROM by_file FULL JOIN by_topic USING (device_id, type, event_time) GROUP BY ALL"""
