"""DuckDB SQL equivalents of the retention jobs with their default options."""

from feedgauge.sources.sql import FEED, IDENTIFIED, LIKES, VIEWS, WEEK_START, segments

_ACTIONS = f"""(
    SELECT *, min(day) OVER (PARTITION BY user_id) AS start_day, {WEEK_START} AS week,
        CASE WHEN age <= 16 THEN '0-15' WHEN age <= 30 THEN '16-30' WHEN age <= 55 THEN '30-55'
            WHEN age > 55 THEN '55+' END AS age_group
    FROM {FEED} WHERE {IDENTIFIED}
)"""


def _active_weeks_sql(log_relation: str) -> str:
    return f"""
    SELECT user_id, week, min(week) OVER weeks AS start_week,
        list_sort(list(week) OVER (PARTITION BY user_id)) AS all_weeks,
        lag(week) OVER weeks IS NOT DISTINCT FROM week - 7 AS is_previous_week,
        lead(week) OVER weeks IS NOT DISTINCT FROM week + 7 AS is_next_week
    FROM (SELECT DISTINCT user_id, {WEEK_START} AS week FROM {log_relation} WHERE {IDENTIFIED})
    WINDOW weeks AS (PARTITION BY user_id ORDER BY week)
    """


def build_lifecycle_sql(log_relation: str) -> str:
    """Build the query for new, retained and churned users in the last eight complete weeks."""
    return f"""
    WITH weeks AS (
        SELECT week, count(*) AS active, count(*) FILTER (week = start_week) AS new_users,
            count(*) FILTER (is_previous_week) AS retained_users
        FROM ({_active_weeks_sql(log_relation)}) GROUP BY week
    )
    SELECT this.week, this.new_users, this.retained_users,
        this.retained_users - previous.active AS lost_users
    FROM weeks this JOIN weeks previous ON previous.week = this.week - 7
    WHERE this.week BETWEEN '2023-06-04' AND '2023-07-23'
    """


USER_ACTIVE_WEEKS_SQL = _active_weeks_sql(FEED)
WEEKLY_LIFECYCLE_SQL = build_lifecycle_sql(FEED)

COHORT_RETENTION_BY_SOURCE_SQL = f"""
WITH cells AS (
    SELECT start_day, day, count(DISTINCT user_id) FILTER (source = 'ads') AS users_ads,
        count(DISTINCT user_id) FILTER (source = 'organic') AS users_organic
    FROM {_ACTIONS}
    WHERE start_day BETWEEN '2023-07-02' AND '2023-07-20' AND day < '2023-07-24' GROUP BY ALL
), sizes AS (
    SELECT start_day, max(users_ads) AS users_ads_start, max(users_organic) AS users_organic_start
    FROM cells GROUP BY start_day
)
SELECT start_day, day, users_ads, users_ads_start, users_organic, users_organic_start,
    100 * users_ads / nullif(users_ads_start, 0) AS retention_ads_pct,
    100 * users_organic / nullif(users_organic_start, 0) AS retention_organic_pct,
    retention_organic_pct - retention_ads_pct AS gap_pp
FROM cells JOIN sizes USING (start_day)
"""


def _july_pivot_columns(value_col: str, first_day: int) -> str:
    return ", ".join(
        f"max({value_col}) FILTER (day = '2023-07-{day:02}') AS day_2023_07_{day:02}"
        for day in range(first_day, 24)
    )


RETENTION_GAP_MATRIX_SQL = f"""
SELECT start_day, {_july_pivot_columns("gap_pp", 6)}
FROM ({COHORT_RETENTION_BY_SOURCE_SQL})
WHERE start_day >= '2023-07-06' AND gap_pp IS NOT NULL GROUP BY start_day
"""

RETENTION_MATRIX_BY_SOURCE_SQL = f"""
SELECT source, start_day, {_july_pivot_columns("retention", 2)}
FROM (
    SELECT *, unnest(['ads', 'organic']) AS source,
        unnest([retention_ads_pct, retention_organic_pct]) AS retention
    FROM ({COHORT_RETENTION_BY_SOURCE_SQL})
)
WHERE retention IS NOT NULL GROUP BY source, start_day
"""

COHORT_MEAN_GAP_SQL = f"""
SELECT start_day, count(*) AS days_observed, avg(gap_pp) AS mean_gap_pp
FROM ({COHORT_RETENTION_BY_SOURCE_SQL}) WHERE gap_pp IS NOT NULL GROUP BY start_day
"""

DAY_N_RETENTION_SQL = f"""
SELECT start_day, source, day_number,
    count(DISTINCT user_id) FILTER (day = start_day) AS users_start,
    count(DISTINCT user_id) FILTER (day = start_day + day_number) AS users_on_day,
    100 * users_on_day / users_start AS retention_pct
FROM (SELECT *, unnest([7, 14]) AS day_number FROM {_ACTIONS})
WHERE source IN ('ads', 'organic') AND start_day + day_number < '2023-08-01'
GROUP BY start_day, source, day_number HAVING users_start > 0
"""

RETENTION_CURVES_BY_SEGMENT_SQL = f"""
WITH actions AS (FROM {_ACTIONS} WHERE day < '2023-08-01'),
members AS (
    SELECT DISTINCT dimension, dimension_value, user_id, start_day
    FROM {segments("actions", "gender os source age_group")} WHERE day = start_day
), returns AS (
    SELECT dimension, dimension_value, (day - start_day)::INT AS day_number, count(*) AS retained
    FROM members JOIN (SELECT DISTINCT user_id, day FROM actions) USING (user_id) GROUP BY ALL
)
SELECT dimension, dimension_value, day_number, count(*) AS eligible, retained,
    100 * retained / eligible AS retention_pct
FROM returns JOIN members USING (dimension, dimension_value)
WHERE start_day + day_number < '2023-08-01'
GROUP BY dimension, dimension_value, day_number, retained
"""

CAMPAIGN_COHORT_QUALITY_SQL = f"""
WITH cells AS (
    SELECT if(start_day = '2023-07-13', 'campaign-sourced', 'non-campaign control') AS cohort,
        (day - start_day)::INT AS day_number, count(DISTINCT user_id) AS users,
        {LIKES} AS likes, {VIEWS} AS views,
        count(DISTINCT (user_id, post_id)) FILTER (post_id IS NOT NULL) AS unique_views
    FROM {_ACTIONS}
    WHERE start_day IN ('2023-07-06', '2023-07-13') AND source = 'ads' AND day <= start_day + 7
    GROUP BY ALL
)
SELECT cohort, day_number, users, max(users) OVER (PARTITION BY cohort) AS cohort_size,
    likes, views, unique_views, likes / users AS likes_per_user,
    unique_views / users AS views_per_user, likes / nullif(views, 0) AS ctr,
    100 * users / cohort_size AS retention_pct
FROM cells
"""

DROP_USER_GROUPS_SQL = f"""
WITH actions AS {_ACTIONS},
visits AS (
    SELECT user_id, day, {LIKES} AS likes, {VIEWS} AS views
    FROM actions WHERE day IN ('2023-07-22', '2023-07-23')
    GROUP BY user_id, day QUALIFY day = min(day) OVER (PARTITION BY user_id)
), members AS (
    SELECT user_id, min(day) AS start_day, gender, os, country, city, age_group, source
    FROM actions GROUP BY ALL
)
SELECT user_id, if(day = '2023-07-22', 'on_drop', 'control') AS drop_group, likes, views,
    members.* EXCLUDE (user_id)
FROM members JOIN visits USING (user_id) WHERE start_day <> day
"""

DROP_GROUP_ACTIVITY_SQL = f"""
SELECT drop_group, count(*) AS users, avg(likes) AS likes_per_user, avg(views) AS views_per_user
FROM ({DROP_USER_GROUPS_SQL}) GROUP BY drop_group
"""

DAU_DROP_DIAGNOSIS_SQL = f"""
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY drop_group) AS size FROM ({DROP_USER_GROUPS_SQL})
)
SELECT dimension, dimension_value,
    count(*) FILTER (drop_group = 'on_drop') AS on_drop_users,
    count(*) FILTER (drop_group = 'control') AS control_users,
    100 * on_drop_users / max(size) FILTER (drop_group = 'on_drop') AS on_drop_pct,
    100 * control_users / max(size) FILTER (drop_group = 'control') AS control_pct,
    on_drop_pct - control_pct AS delta_pp
FROM {segments("sized", "gender os country city source age_group start_day")}
GROUP BY dimension, dimension_value
"""

DROP_CITY_DELTA_SQL = f"""
SELECT dimension_value AS city, * EXCLUDE (dimension, dimension_value),
    on_drop_users - control_users AS delta_users,
    row_number() OVER (ORDER BY delta_users, dimension_value)::INT AS sort_position
FROM ({DAU_DROP_DIAGNOSIS_SQL}) WHERE dimension = 'city' AND abs(delta_pp) > 0.1
"""

COHORT_GAP_HISTOGRAM_SQL = f"""
WITH gaps AS (SELECT mean_gap_pp AS x FROM ({COHORT_MEAN_GAP_SQL})), layout AS (
    SELECT min(x) AS low, max(x) - low AS r, nullif(count(*), 0) AS n,
        quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
        if(r < 1e-9, 1,
           ceil(greatest(log2(n) + 1, if(iqr < 1e-9, 0, r * cbrt(n) / (2 * iqr))) - 1e-9)) AS k
    FROM gaps
), binned AS (
    SELECT *, if(r < 1e-9, 0, least(floor(k * (x - low) / r + 1e-9), k - 1))::INT AS bin
    FROM gaps, layout
)
SELECT bin, low + bin * r / k AS bin_low, low + (bin + 1) * r / k AS bin_high, count(*) AS cohorts
FROM binned GROUP BY ALL
"""
