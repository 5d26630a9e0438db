"""DuckDB reference queries for the report jobs with their default options."""

from feedgauge.plans.retention.sql import build_lifecycle_sql
from feedgauge.plans.warehouse.sql import AGE_BAND
from feedgauge.sources.sql import (
    FEED,
    LIKES,
    MESSAGES,
    SLOT_START,
    VIEWS,
    build_unpivot_sql,
)

_DAILY_KPIS = f"""(
    SELECT day, count(DISTINCT user_id) AS active_users, {LIKES} AS likes, {VIEWS} AS views,
        round_even(10000 * likes / nullif(views, 0), 0) / 100 AS ctr_pct
    FROM {FEED} GROUP BY day
)"""

DAILY_KPI_REPORT_SQL = f"""
SELECT * FROM {_DAILY_KPIS} WHERE day BETWEEN '2023-07-25' AND '2023-07-31'
"""

KPI_SNAPSHOT_SQL = f"""
SELECT report_day, unnest(['AU', 'likes', 'views', 'CTR (%)']) AS metric,
    unnest([active_users, likes, views, ctr_pct]) AS value,
    if(day IS NULL, 'missing', 'ok') AS status
FROM (VALUES (DATE '2023-07-31'), (DATE '2023-08-02')) wanted(report_day)
LEFT JOIN {_DAILY_KPIS} ON day = report_day
"""

_USER_DAY = "day, user_id, age, gender, os, source"
_IN_REPORT = "user_id IS NOT NULL AND day BETWEEN '2023-07-02' AND '2023-07-31'"

PRODUCT_USER_DAYS_SQL = f"""
WITH feed_days AS (
    SELECT {_USER_DAY}, {LIKES} AS likes, {VIEWS} AS views
    FROM {FEED} WHERE {_IN_REPORT} GROUP BY ALL
), senders AS (SELECT day, user_id, count(*) AS sent FROM {MESSAGES} GROUP BY ALL)
SELECT 'shared' AS product, feed_days.*, sent AS messages_sent
FROM feed_days JOIN senders USING (day, user_id)
UNION ALL SELECT 'feed', *, NULL FROM feed_days
UNION ALL SELECT 'message', {_USER_DAY}, NULL, NULL, count(*)
FROM {MESSAGES} WHERE {_IN_REPORT} GROUP BY {_USER_DAY}
"""

PRODUCT_REPORT_SQL = f"""
SELECT day, product, count(*) AS users, sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
    100 * sum(likes) / nullif(sum(views), 0) AS ctr_pct, sum(views) / count(*) AS views_per_user,
    100 * sum(1) FILTER (source = 'ads')
        / (sum(1) FILTER (source = 'ads') + sum(1) FILTER (source = 'organic')) AS ads_pct
FROM ({PRODUCT_USER_DAYS_SQL}) GROUP BY day, product
"""

SHARED_DAU_BY_OS_SQL = f"""
SELECT day, os, count(*) AS users
FROM ({PRODUCT_USER_DAYS_SQL}) WHERE product = 'shared' AND os IS NOT NULL GROUP BY ALL
"""

AGE_PROFILE_BY_PRODUCT_SQL = f"""
WITH ages AS (
    SELECT product, gender, age, count(*) OVER people AS size,
        if(min(age) OVER people < max(age) OVER people,
           0.08 * stddev_samp(age) OVER people, NULL) AS bandwidth
    FROM ({PRODUCT_USER_DAYS_SQL}) WHERE gender IS NOT NULL AND age < 50
    WINDOW people AS (PARTITION BY product, gender)
), points AS (SELECT product, gender, age, count(*) AS user_days FROM ages GROUP BY ALL)
SELECT product, gender, points.age, user_days, 100 * user_days / max(size) AS share_pct,
    avg(exp(-0.5 * pow((points.age - ages.age) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi())))
        AS density
FROM points JOIN ages USING (product, gender) GROUP BY product, gender, points.age, user_days
"""

_ACTIVITY = f"""count(*) AS actions, if(product = 'feed', {LIKES}, NULL) AS likes,
    if(product = 'feed', {VIEWS}, NULL) AS views, 100 * likes / nullif(views, 0) AS ctr_pct"""

DASHBOARD_EXTRACTS_SQL = f"""
WITH logs AS (
    SELECT 'feed' AS product, * FROM {FEED}
    UNION ALL BY NAME SELECT 'message' AS product, * FROM {MESSAGES}
), history AS (
    SELECT *, min(day) OVER (PARTITION BY product, user_id) AS start_day,
        count(*) OVER (PARTITION BY product, {_USER_DAY}) AS alike
    FROM logs WHERE day < '2023-08-01'
), ranked AS (
    SELECT *, 1 = rank() OVER (
        PARTITION BY product, user_id, day
        ORDER BY alike DESC, os NULLS FIRST, gender NULLS FIRST, source NULLS FIRST, age NULLS FIRST
    ) AS is_main
    FROM history
), daily AS (
    SELECT product, day, 'daily_' || dimension AS chart,
        coalesce(label, 'missing_value') AS segment, {_ACTIVITY},
        count(DISTINCT user_id) FILTER (is_main) AS users,
        count(DISTINCT user_id) FILTER (is_main AND day = start_day) AS new_users,
        actions / nullif(users, 0) AS actions_per_user
    FROM (SELECT *, unnest(['total', 'os', 'gender', 'source', 'age']) AS dimension,
              unnest(['all', os, gender::VARCHAR, source, {AGE_BAND}]) AS label FROM ranked)
    GROUP BY 1, 2, 3, 4
), weekly AS (
    SELECT 'feed' AS product, * FROM ({build_lifecycle_sql(FEED)})
    UNION ALL SELECT 'message', * FROM ({build_lifecycle_sql(MESSAGES)})
), slots AS (
    SELECT product, {SLOT_START} + to_days((DATE '2023-08-01' - day)::INT) AS slot,
        CASE day WHEN '2023-08-01' THEN 'today' WHEN '2023-07-31' THEN 'yesterday'
            WHEN '2023-07-25' THEN 'week_before' END AS compared,
        count(DISTINCT user_id) AS users, {_ACTIVITY}
    FROM logs WHERE compared IS NOT NULL AND time < '2023-08-01 18:00' GROUP BY 1, 2, 3
), posts AS (
    SELECT product, post_id, {_ACTIVITY}
    FROM logs WHERE post_id IS NOT NULL AND time >= '2023-08-01' AND time < '2023-08-01 18:07'
    GROUP BY product, post_id ORDER BY views DESC, likes DESC, post_id LIMIT 100
)
SELECT 'strategic' AS dashboard, chart, product, day::TIMESTAMP AS period_start, segment, metric,
    value
FROM {build_unpivot_sql("daily", "users new_users actions_per_user actions likes views ctr_pct")}
UNION ALL SELECT 'strategic', 'lifecycle', product, week, 'all', metric, value
FROM {build_unpivot_sql("weekly", "new_users retained_users lost_users")}
UNION ALL SELECT 'operational', 'intraday', product, slot, compared, metric, value
FROM {build_unpivot_sql("slots", "users actions likes views ctr_pct")}
UNION ALL SELECT 'operational', 'top_posts', product, TIMESTAMP '2023-08-01', post_id::VARCHAR,
    metric, value
FROM {build_unpivot_sql("posts", "likes views ctr_pct")}
"""

OPERATIONAL_DASHBOARD_SQL = f"""
SELECT * EXCLUDE (dashboard) FROM ({DASHBOARD_EXTRACTS_SQL}) WHERE dashboard = 'operational'
"""
