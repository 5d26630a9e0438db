"""DuckDB reference queries for the monitoring jobs with their default options."""

from feedgauge.sources.sql import (
    FEED,
    FEED_WITH_LATE,
    HOUR_START,
    LIKES,
    MESSAGES,
    SLOT_START,
    VIEWS,
    days,
    build_unpivot_sql,
)

ALL_FEED_SLOTS = f"""(
    SELECT {SLOT_START} AS slot_start, count(DISTINCT user_id) AS users_feed,
        {LIKES} AS likes, {VIEWS} AS views
    FROM {FEED} WHERE time IS NOT NULL GROUP BY ALL
)"""
ALL_MESSAGE_SLOTS = f"""(
    SELECT {SLOT_START} AS slot_start, count(DISTINCT user_id) AS users_message,
        count(*) AS messages_sent
    FROM {MESSAGES} WHERE time IS NOT NULL GROUP BY ALL
)"""
ALL_HOURS = f"""(
    SELECT {HOUR_START} AS hour_start, {LIKES} AS likes, {VIEWS} AS views,
        100 * likes / nullif(views, 0) AS ctr_pct
    FROM {FEED} WHERE time IS NOT NULL GROUP BY 1
)"""
ALL_BUCKETS = f"""(
    SELECT 'feed' AS monitor, metric, slot_start AS bucket_start,
        slot_start + INTERVAL 15 MINUTE AS bucket_end, value,
        if(metric = 'users_feed', 1.5, 0.6)::DOUBLE AS c
    FROM {build_unpivot_sql(ALL_FEED_SLOTS, "users_feed likes views")}
    UNION ALL SELECT 'feed', metric, hour_start, hour_start + INTERVAL 1 HOUR, value, 0.5
    FROM {build_unpivot_sql(f"(SELECT *, ctr_pct AS ctr FROM {ALL_HOURS})", "ctr")}
    UNION ALL SELECT 'message', metric, slot_start, slot_start + INTERVAL 15 MINUTE, value, 1.4
    FROM {build_unpivot_sql(ALL_MESSAGE_SLOTS, "users_message messages_sent")}
)"""


def build_scoring_sql(quartiles_sql: str) -> str:
    """Build SQL that adds IQR bounds, an outlier flag and a ratio from `q1`, `q3` and coefficient `c`."""
    return f"""(
        SELECT *, q1 - c * (q3 - q1) AS lower_bound, q3 + c * (q3 - q1) AS upper_bound,
            value NOT BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9 AS is_outlier,
            if(is_outlier,
               100 * value / nullif(if(value < lower_bound, lower_bound, upper_bound), 0),
               NULL) AS ratio_pct
        FROM {quartiles_sql}
    )"""


TRAILING_QUARTILES = f"""(
    WITH buckets AS {ALL_BUCKETS}
    SELECT now.*, quantile_cont(past.value, 0.25) AS q1, quantile_cont(past.value, 0.75) AS q3
    FROM buckets now JOIN buckets past
        ON past.metric = now.metric AND hour(past.bucket_start) = hour(now.bucket_start)
        AND past.bucket_start > now.bucket_start::DATE - 7 AND past.bucket_start <= now.bucket_start
    GROUP BY ALL
)"""

_SCORED_WEEK = build_scoring_sql(f"""(
    SELECT *, hour(bucket_start)::INT AS hour_of_day,
        quantile_cont(value, 0.25) OVER same_hour AS q1,
        quantile_cont(value, 0.75) OVER same_hour AS q3,
        row_number() OVER (PARTITION BY metric ORDER BY bucket_start DESC) AS recency
    FROM {ALL_BUCKETS} WHERE bucket_start > '2023-07-25' AND bucket_end <= '2023-08-01 18:07'
    WINDOW same_hour AS (PARTITION BY metric, hour(bucket_start))
)""")

_SLOT_IN_WEEK = "slot_start > '2023-07-25' AND slot_start < '2023-08-01 18:00'"

FEED_SLOTS_SQL = f"SELECT * FROM {ALL_FEED_SLOTS} WHERE {_SLOT_IN_WEEK}"

MESSAGE_SLOTS_SQL = f"SELECT * FROM {ALL_MESSAGE_SLOTS} WHERE {_SLOT_IN_WEEK}"

HOURLY_CTR_SQL = f"""
SELECT * FROM {ALL_HOURS} WHERE hour_start > '2023-07-25' AND hour_start < '2023-08-01 18:00'
"""

FEED_METRIC_FRAME_SQL = f"""
WITH slots AS (
    FROM {ALL_FEED_SLOTS} WHERE slot_start > '2023-07-25'
    QUALIFY slot_start < max(slot_start) OVER ()
), hours AS (
    FROM {ALL_HOURS} WHERE hour_start > '2023-07-25' QUALIFY hour_start < max(hour_start) OVER ()
)
SELECT slots.*, ctr_pct, hour(slot_start)::INT AS hour_of_day
FROM slots LEFT JOIN hours ON hour_start = slot_start
"""

HOURLY_METRIC_BOUNDS_SQL = f"""
SELECT metric, hour_of_day, count(*) AS buckets, q1, q3, lower_bound, upper_bound
FROM {_SCORED_WEEK} GROUP BY ALL
"""

METRIC_BAND_SERIES_SQL = f"""
SELECT metric, bucket_start, value, lower_bound, upper_bound, is_outlier, ratio_pct
FROM {_SCORED_WEEK} WHERE recency <= if(metric = 'ctr', 96, 384)
"""

ANOMALY_ALERT_CHECK_SQL = f"""
SELECT monitor, metric, bucket_start, value, lower_bound, upper_bound, ratio_pct
FROM {_SCORED_WEEK} WHERE recency = 1 AND abs(ratio_pct - 100) > 1
"""

TOP_ANOMALY_DIGEST_SQL = f"""
WITH outliers AS (
    SELECT *, ratio_pct::DECIMAL(38, 9) AS ratio FROM {_SCORED_WEEK} WHERE ratio_pct IS NOT NULL
), moments AS (
    SELECT monitor, bucket_start,
        row_number() OVER (PARTITION BY monitor
                           ORDER BY max(abs(ratio - 100)) DESC, bucket_start)::INT AS hit
    FROM outliers GROUP BY monitor, bucket_start HAVING max(abs(ratio - 100)) > 1
)
SELECT monitor, hit, metric, strftime(bucket_start, '%Y-%m-%d %H:%M') AS slot_text, value,
    round_even(ratio, 0)::BIGINT AS ratio_pct
FROM outliers JOIN moments USING (monitor, bucket_start) WHERE hit <= 3
"""

_TRIALS = f"""(
    SELECT * REPLACE (unnest([0.5, 0.75, 1, 1.25, 1.5])::DOUBLE AS c)
    FROM {TRAILING_QUARTILES} WHERE metric <> 'ctr' AND bucket_end <= '2023-08-01 18:07'
)"""

ALERT_SENSITIVITY_BACKTEST_SQL = f"""
SELECT metric, c AS coefficient, count(*) AS slots_checked,
    count(*) FILTER (ratio_pct < 99) AS low_alerts, count(*) FILTER (ratio_pct > 101) AS high_alerts
FROM {build_scoring_sql(_TRIALS)} GROUP BY ALL
"""

CITY_ANOMALY_SCAN_SQL = f"""
WITH seen AS (
    SELECT country, city, day, count(DISTINCT user_id) AS users
    FROM {FEED}
    WHERE day BETWEEN '2023-07-02' AND '2023-07-31'
        AND user_id IS NOT NULL AND country IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
), daily AS (
    SELECT country, city, day, coalesce(users, 0) AS users
    FROM (SELECT *, {days("DATE '2023-07-02'", "DATE '2023-07-31'")}
          FROM (SELECT DISTINCT country, city FROM seen))
    LEFT JOIN seen USING (country, city, day)
), ranges AS (
    SELECT country, city, quantile_cont(users, 0.25) AS q1, quantile_cont(users, 0.75) AS q3
    FROM daily GROUP BY ALL
)
SELECT country, city, day, users, q1 - 1.5 * (q3 - q1) AS lower_bound,
    q3 + 1.5 * (q3 - q1) AS upper_bound, if(users < lower_bound, 'low', 'high') AS direction
FROM daily JOIN ranges USING (country, city) WHERE users NOT BETWEEN lower_bound AND upper_bound
"""

SILENT_SLOT_RUNS_SQL = f"""
WITH silent AS (
    SELECT monitor, unnest(range(TIMESTAMP '2023-05-24', TIMESTAMP '2023-08-01 18:00',
                                 INTERVAL 15 MINUTE)) AS slot_start
    FROM (VALUES ('feed'), ('message')) monitors(monitor)
    EXCEPT SELECT 'feed', slot_start FROM {ALL_FEED_SLOTS}
    EXCEPT SELECT 'message', slot_start FROM {ALL_MESSAGE_SLOTS}
), runs AS (
    SELECT *, epoch(slot_start)
        - 900 * row_number() OVER (PARTITION BY monitor ORDER BY slot_start) AS run
    FROM silent
)
SELECT monitor, min(slot_start) AS gap_start, max(slot_start) + INTERVAL 15 MINUTE AS gap_end,
    count(*) AS slots
FROM runs GROUP BY monitor, run
"""


def _closed_buckets_sql(feed_sql: str, messages_sql: str) -> str:
    closed_buckets_clause = "time < '2023-08-01 18:00' GROUP BY 1"
    feed_slots = f"""(SELECT {SLOT_START} AS bucket_start, count(DISTINCT user_id) AS users_feed,
        {LIKES} AS likes, {VIEWS} AS views FROM {feed_sql} WHERE {closed_buckets_clause})"""
    hourly_ctr = f"""(SELECT {HOUR_START} AS bucket_start, 100 * {LIKES} / nullif({VIEWS}, 0) AS ctr
        FROM {feed_sql} WHERE {closed_buckets_clause})"""
    message_slots = f"""(SELECT {SLOT_START} AS bucket_start, count(*) AS messages_sent,
        count(DISTINCT user_id) AS users_message FROM {messages_sql} WHERE {closed_buckets_clause})"""
    metrics_by_subquery = {
        feed_slots: "users_feed likes views",
        hourly_ctr: "ctr",
        message_slots: "users_message messages_sent",
    }
    return " UNION ALL ".join(
        f"SELECT metric, bucket_start, value FROM {build_unpivot_sql(*args)}"
        for args in metrics_by_subquery.items()
    )


def build_refreshed_baseline_sql(initial_messages_sql: str) -> str:
    """Build SQL for the alert baseline loaded with `initial_messages_sql`, then refreshed from all rows."""
    return f"""
    WITH loaded AS ({_closed_buckets_sql(FEED, initial_messages_sql)}), fresh AS (
        FROM ({_closed_buckets_sql(FEED_WITH_LATE, MESSAGES)}) WHERE bucket_start > '2023-07-25'
    )
    SELECT metric, bucket_start, coalesce(fresh.value, loaded.value) AS value,
        loaded.value AS previous_value
    FROM loaded FULL JOIN fresh USING (metric, bucket_start)
    """


ALERT_BASELINE_UPDATE_SQL = build_refreshed_baseline_sql(MESSAGES)
