"""DuckDB reference queries for the warehouse jobs, using their default options."""

from feedgauge.sources.schemas import FEED_FIELDS
from feedgauge.sources.sql import (
    FEED,
    FEED_WITH_LATE,
    IDENTIFIED,
    LIKES,
    MESSAGES,
    SLOT_START,
    VIEWS,
)

AGE_BAND = """CASE WHEN age <= 25 THEN '0-25' WHEN age <= 55 THEN '26-55'
    WHEN age > 55 THEN '55+' END"""
_DELIVERED = f"(FROM {MESSAGES} WHERE {IDENTIFIED} AND receiver_id IS NOT NULL)"

FEED_USER_DAY_SQL = f"""
SELECT day AS event_date, user_id, nullif(os, '') AS os, gender, {AGE_BAND} AS age,
    {VIEWS} AS views, {LIKES} AS likes
FROM {FEED} WHERE {IDENTIFIED} GROUP BY ALL
"""

MESSAGE_USER_DAY_SQL = f"""
WITH sent AS (
    SELECT day AS event_date, user_id, count(*) AS messages, count(DISTINCT receiver_id) AS users
    FROM {_DELIVERED} GROUP BY ALL
), received AS (
    SELECT day AS event_date, receiver_id AS user_id, count(*) AS messages,
        count(DISTINCT delivered.user_id) AS users
    FROM {_DELIVERED} delivered GROUP BY 1, 2
)
SELECT event_date, user_id,
    coalesce(sent.messages, 0) AS messages_sent, coalesce(sent.users, 0) AS users_sent,
    coalesce(received.messages, 0) AS messages_received,
    coalesce(received.users, 0) AS users_received
FROM sent FULL JOIN received USING (event_date, user_id)
"""


def _cube_sql(feed: str) -> str:
    attributes = "min(nullif(os, '')) AS os, min(gender) AS gender, min(age) AS age"
    return f"""
    WITH in_feed AS (
        SELECT day AS event_date, user_id, {attributes}, {VIEWS} AS views, {LIKES} AS likes
        FROM {feed} WHERE {IDENTIFIED} GROUP BY ALL
    ), sender AS (
        SELECT day AS event_date, user_id, {attributes} FROM {_DELIVERED} GROUP BY ALL
    ), merged AS (
        SELECT event_date, user_id, coalesce(in_feed.os, sender.os) AS os,
            coalesce(in_feed.gender, sender.gender) AS gender,
            coalesce(in_feed.age, sender.age) AS age,
            coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
            coalesce(messages_received, 0) AS messages_received,
            coalesce(messages_sent, 0) AS messages_sent,
            coalesce(users_received, 0) AS users_received, coalesce(users_sent, 0) AS users_sent
        FROM in_feed
        FULL JOIN ({MESSAGE_USER_DAY_SQL}) USING (event_date, user_id)
        LEFT JOIN sender USING (event_date, user_id)
    )
    SELECT * REPLACE ({AGE_BAND} AS age) FROM merged
    """


def _rollup_sql(feed: str, date_filter: str) -> str:
    return f"""
    SELECT event_date, dimension, coalesce(label, 'missing_value') AS dimension_value,
        sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
        sum(messages_received)::BIGINT AS messages_received,
        sum(messages_sent)::BIGINT AS messages_sent,
        sum(users_received)::BIGINT AS users_received, sum(users_sent)::BIGINT AS users_sent
    FROM (
        SELECT *, unnest(['os', 'gender', 'age']) AS dimension,
            unnest([os, gender::VARCHAR, age]) AS label
        FROM ({_cube_sql(feed)}) WHERE event_date {date_filter}
    )
    GROUP BY ALL
    """


USER_DAY_CUBE_SQL = _cube_sql(FEED)
DAILY_ACTIVITY_ETL_SQL = _rollup_sql(FEED, "= '2023-07-31'")
ACTIVITY_ROLLUP_BACKFILL_SQL = _rollup_sql(FEED, "< '2023-08-01'")
ACTIVITY_ROLLUP_LATE_MERGE_SQL = _rollup_sql(FEED_WITH_LATE, "< '2023-08-01'")

_SLOT_COLUMNS = f"""{SLOT_START} AS slot_start, count(DISTINCT user_id) AS users_feed,
    {LIKES} AS likes, {VIEWS} AS views"""

SLOT_METRICS_REFRESH_SQL = f"""
WITH stored AS (SELECT {_SLOT_COLUMNS} FROM {FEED} WHERE time < '2023-08-01 18:00' GROUP BY ALL),
fresh AS (
    SELECT {_SLOT_COLUMNS} FROM {FEED_WITH_LATE} WHERE time < '2023-08-01 18:00' GROUP BY ALL
), final AS (
    FROM stored WHERE slot_start <= '2023-07-25'
    UNION ALL FROM fresh WHERE slot_start > '2023-07-25'
)
SELECT final.*,
    CASE WHEN stored.slot_start IS NULL THEN 'inserted' WHEN stored = final THEN 'unchanged'
        ELSE 'updated' END AS outcome
FROM final LEFT JOIN stored ON stored.slot_start = final.slot_start
"""

USER_FIRST_SEEN_MERGE_SQL = f"""
SELECT user_id, min(day) AS start_day, max(day) AS last_day,
    min(day) FILTER (receipt_id IS NULL) AS previous_start_day,
    CASE WHEN previous_start_day IS NULL THEN 'inserted'
        WHEN start_day < previous_start_day OR last_day > max(day) FILTER (receipt_id IS NULL)
        THEN 'updated' ELSE 'unchanged' END AS outcome
FROM {FEED_WITH_LATE} WHERE {IDENTIFIED} GROUP BY user_id
"""

_RAW_FIELDS = ", ".join(
    rf"nullif(nullif(fields[{position}], ''), '\N') AS {name}"
    for position, name in enumerate(FEED_FIELDS, start=1)
)
_BAD_NUMBER = " OR ".join(
    f"{name} IS NOT NULL AND "
    f"(NOT regexp_full_match({name}, '-?[0-9]+') OR try_cast({name} AS {dtype}) IS NULL)"
    for name, dtype in FEED_FIELDS.items()
    if dtype.endswith("int")
)
_TYPED_FIELDS = ", ".join(
    f"if(status = 'ok', try_cast({name} AS {dtype}), NULL) AS {name}"
    for name, dtype in FEED_FIELDS.items()
)

FEED_EXPORT_LOAD_SQL = f"""
WITH texts AS (
    SELECT line_id, string_split(raw_line, chr(9)) AS fields, {_RAW_FIELDS} FROM feed_export_lines
), checked AS (
    SELECT *, try_strptime(time, '%Y-%m-%d %H:%M:%S') AS moment,
        CASE WHEN len(fields) IS DISTINCT FROM 11 THEN 'bad_field_count'
            WHEN {_BAD_NUMBER} THEN 'bad_number'
            WHEN strftime(moment, '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM time
                OR year(moment) NOT BETWEEN 1970 AND 2105 THEN 'bad_time'
            ELSE 'ok' END AS status
    FROM texts
)
SELECT line_id, status, {_TYPED_FIELDS} FROM checked
"""

ROLLUP_CATALOG_TABLE_SQL = f"""
SELECT event_date - dayofweek(event_date)::INT AS week, dimension, dimension_value,
    count(*) AS days, sum(COLUMNS(* EXCLUDE (event_date, dimension, dimension_value)))::BIGINT
FROM ({ACTIVITY_ROLLUP_BACKFILL_SQL}) GROUP BY 1, 2, 3
"""
