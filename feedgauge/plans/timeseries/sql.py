"""DuckDB SQL equivalents of the time-series jobs that have exact results, with default options."""

from feedgauge.sources.sql import FEED, HOUR_START, days

DAILY_ACTIVITY_SQL = f"""
SELECT day, count(DISTINCT user_id) AS users, count(DISTINCT post_id) AS posts
FROM {FEED} WHERE day <> '2023-08-01' GROUP BY day
"""

HOURLY_USERS_SQL = f"""
SELECT {HOUR_START} AS hour_start, count(DISTINCT user_id) AS users
FROM {FEED} WHERE time IS NOT NULL GROUP BY ALL
"""

HOUR_OF_DAY_PROFILE_SQL = f"""
WITH published AS (
    SELECT hour_start, count(*) AS posts
    FROM (SELECT min({HOUR_START}) AS hour_start
          FROM {FEED} WHERE post_id IS NOT NULL GROUP BY post_id)
    GROUP BY hour_start
)
SELECT hour(hour_start)::INT AS hour_of_day, avg(users) AS mean_users,
    avg(coalesce(posts, 0)) AS mean_new_posts
FROM ({HOURLY_USERS_SQL}) LEFT JOIN published USING (hour_start) GROUP BY ALL
"""

DAILY_USERS_FORECAST_SQL = f"""
WITH seen AS (
    SELECT country, day, count(DISTINCT user_id) AS users
    FROM {FEED}
    WHERE user_id IS NOT NULL AND country IS NOT NULL AND day BETWEEN '2023-05-24' AND '2023-07-31'
    GROUP BY ALL
), calendar AS (
    SELECT country, day, day - DATE '2023-05-24' AS t, coalesce(users, 0) AS users
    FROM (SELECT country, {days("DATE '2023-05-24'", "DATE '2023-08-14'")}
          FROM (SELECT DISTINCT country FROM seen))
    LEFT JOIN seen USING (country, day)
), lines AS (
    SELECT country, regr_intercept(users, t) AS a, regr_slope(users, t) AS b
    FROM calendar WHERE day < '2023-08-01' GROUP BY country
), fitted AS (
    SELECT *, a + b * t AS trend, dayofweek(day) AS weekday FROM calendar JOIN lines USING (country)
), weekdays AS (
    SELECT country, weekday, avg(users - trend) AS season
    FROM fitted WHERE day < '2023-08-01' GROUP BY ALL
)
SELECT country, day, trend, trend + season AS forecast
FROM fitted JOIN weekdays USING (country, weekday) WHERE day >= '2023-08-01'
"""

_LAST_CAMPAIGN_DAY = "least(coalesce(end_day, DATE '2023-07-31'), DATE '2023-07-31')"

CAMPAIGN_IMPACT_SQL = f"""
WITH cities AS (SELECT city, day, count(DISTINCT user_id) AS users FROM {FEED} GROUP BY ALL),
control AS (
    SELECT day, count(DISTINCT user_id) AS users
    FROM {FEED} WHERE city NOT IN (SELECT city FROM campaigns) GROUP BY day
), series AS (
    SELECT campaign_id, start_day, day, coalesce(cities.users, 0) AS observed,
        coalesce(control.users, 0) AS control_users
    FROM (SELECT *, {days("start_day - 28", _LAST_CAMPAIGN_DAY)} FROM campaigns)
    LEFT JOIN cities USING (city, day) LEFT JOIN control USING (day)
), lines AS (
    SELECT campaign_id,
        if(count(DISTINCT control_users) > 1, regr_slope(observed, control_users), 0) AS b,
        avg(observed) - b * avg(control_users) AS a
    FROM series WHERE day < start_day GROUP BY campaign_id
)
SELECT campaign_id, day, observed, control_users, a + b * control_users AS expected,
    observed - expected AS effect,
    sum(observed - a - b * control_users) OVER (PARTITION BY campaign_id ORDER BY day)
        AS cumulative_effect
FROM series JOIN lines USING (campaign_id) WHERE day >= start_day
"""
