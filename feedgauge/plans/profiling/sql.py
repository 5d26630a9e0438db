"""DuckDB reference queries for the profiling jobs with their default options."""

from feedgauge.sources.schemas import FEED_FIELDS
from feedgauge.sources.sql import (
    FEED,
    IDENTIFIED,
    LIKES,
    MESSAGES,
    VIEWS,
    build_binning_sql,
    build_unpivot_sql,
    segments,
)

DUPLICATE_ACTION_KEYS_SQL = f"""
SELECT user_id, post_id, action, time, count(*) AS num_duplicates
FROM {FEED} GROUP BY ALL HAVING count(*) > 1
"""

_MISSING_VALUES = " UNION ALL ".join(
    f"SELECT 'missing_{name}' AS check_name, count(*) - count({name}) AS found FROM feed_actions"
    for name in FEED_FIELDS
)

FEED_QUALITY_AUDIT_SQL = f"""
WITH repeated AS ({DUPLICATE_ACTION_KEYS_SQL})
SELECT *, (SELECT count(*) FROM feed_actions) AS total_rows
FROM (
    {_MISSING_VALUES}
    UNION ALL SELECT 'duplicate_keys', count(*) FROM repeated
    UNION ALL SELECT 'surplus_rows', coalesce(sum(num_duplicates - 1), 0)::BIGINT FROM repeated
)
"""

USER_ATTRIBUTE_CONFLICTS_SQL = f"""
WITH logs AS (FROM {FEED} UNION ALL BY NAME FROM {MESSAGES})
SELECT day, user_id, dimension AS attribute, count(DISTINCT dimension_value) AS value_count,
    list_sort(list(DISTINCT dimension_value)) AS seen_values
FROM {segments("logs", "os gender age source")}
WHERE {IDENTIFIED} AND dimension_value <> '' GROUP BY ALL HAVING value_count > 1
"""

_RECENT_FEED = f"(FROM {FEED} WHERE user_id IS NOT NULL AND day BETWEEN '2023-07-02' AND '2023-08-01')"

ACTIVE_USER_PROFILES_SQL = f"""
SELECT DISTINCT user_id, gender, os, source, age, country, city FROM {_RECENT_FEED}
"""

AUDIENCE_COMPOSITION_REPORT_SQL = f"""
WITH profiles AS ({ACTIVE_USER_PROFILES_SQL})
SELECT dimension, dimension_value, count(*) AS users
FROM {segments("profiles", "gender os source")} GROUP BY ALL
"""

TOP_GEOGRAPHIES_SQL = f"""
WITH profiles AS ({ACTIVE_USER_PROFILES_SQL}),
scoped AS (
    SELECT 'all' AS scope, * FROM profiles
    UNION ALL SELECT 'non_germany', * FROM profiles WHERE country IS DISTINCT FROM 'Germany'
), places AS (
    SELECT scope, dimension, dimension_value AS place, count(*) AS users
    FROM {segments("scoped", "country city")} GROUP BY ALL
)
SELECT scope, dimension,
    row_number() OVER (PARTITION BY scope, dimension ORDER BY users DESC, place)::INT AS place_rank,
    place, users, 100 * users / sum(users) OVER (PARTITION BY scope, dimension) AS share_pct
FROM places QUALIFY place_rank <= if(scope = 'all' AND dimension = 'country', 5, 7)
"""

AGE_DENSITY_BY_SOURCE_SQL = f"""
WITH ages AS (FROM ({ACTIVE_USER_PROFILES_SQL}) WHERE source IS NOT NULL AND age <= 60),
sources AS (
    SELECT source, count(*) AS users, stddev_samp(age) * pow(users, -0.2) AS bandwidth,
        min(age) - 2 * bandwidth AS low, max(age) + 2 * bandwidth AS high
    FROM ages GROUP BY source HAVING count(DISTINCT age) > 1
), grid AS (
    SELECT *, low + grid_point * (high - low) / 99 AS grid_age
    FROM (SELECT *, unnest(range(100))::INT AS grid_point FROM sources)
)
SELECT source, grid_point, users, bandwidth, grid_age,
    avg(exp(-0.5 * pow((grid_age - age) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))) AS density
FROM grid JOIN ages USING (source) GROUP BY ALL
"""

USER_ENGAGEMENT_SQL = f"""
SELECT user_id, age, country, os, gender, source,
    if(country = 'Germany', 'Germany', 'non-Germany') AS country_group,
    {VIEWS} AS views, {LIKES} AS likes, count(DISTINCT post_id) AS unique_posts,
    100 * likes / nullif(views, 0) AS ctr_pct
FROM {_RECENT_FEED} GROUP BY user_id, age, country, os, gender, source
"""

USER_ENGAGEMENT_HISTOGRAMS_SQL = f"""
WITH users AS ({USER_ENGAGEMENT_SQL})
SELECT metric, bin, bin_low, bin_high, count(*) AS users
FROM {build_binning_sql(build_unpivot_sql("users", "views unique_posts"), 20, "PARTITION BY metric")} GROUP BY ALL
"""

_QUARTILES = """quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3"""
_WITHIN_IQR_FENCES = (
    "value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9"
)

ENGAGEMENT_BY_SEGMENT_SQL = f"""
WITH users AS (SELECT * REPLACE (country_group AS country) FROM ({USER_ENGAGEMENT_SQL})),
segmented AS {segments("users", "gender os source country")},
measured AS {build_unpivot_sql("segmented", "views ctr_pct")},
boxes AS (SELECT dimension, dimension_value, metric, {_QUARTILES} FROM measured GROUP BY ALL)
SELECT dimension, dimension_value, metric, count(*) AS users, q1, median, q3,
    min(value) FILTER ({_WITHIN_IQR_FENCES}) AS whisker_low, max(value) FILTER ({_WITHIN_IQR_FENCES}) AS whisker_high,
    count(*) FILTER (NOT {_WITHIN_IQR_FENCES}) AS outliers
FROM measured JOIN boxes USING (dimension, dimension_value, metric) GROUP BY ALL
"""

CTR_BY_AGE_SQL = f"""
SELECT coalesce(source = 'ads', false) AS is_ads, age, count(*) AS users,
    min(value) AS min_ctr_pct, {_QUARTILES}, max(value) AS max_ctr_pct
FROM {build_unpivot_sql(f"({USER_ENGAGEMENT_SQL})", "ctr_pct")} WHERE age IS NOT NULL GROUP BY ALL
"""

POST_INTERACTION_REPORT_SQL = f"""
SELECT post_id, {VIEWS} AS views, {LIKES} AS likes, 100 * likes / nullif(views, 0) AS ctr_pct,
    (epoch(max(time)) - epoch(min(time))) / 86400 AS post_life_days
FROM {FEED} WHERE post_id IS NOT NULL GROUP BY post_id ORDER BY views DESC, likes DESC, post_id
"""

_POST_METRICS = ["post_life_days", "views", "likes", "ctr_pct"]
_POSTS = f"""posts AS ({POST_INTERACTION_REPORT_SQL}),
measured AS {build_unpivot_sql("posts", " ".join(_POST_METRICS))},
names AS (SELECT unnest({_POST_METRICS}) AS metric, unnest(range(4)) AS position)"""

POST_METRIC_SUMMARY_SQL = f"""
WITH {_POSTS}
SELECT metric, count(value) AS posts, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS min_value, {_QUARTILES}, max(value) AS max_value
FROM names LEFT JOIN measured USING (metric) GROUP BY metric
"""

POST_METRIC_HISTOGRAMS_SQL = f"""
WITH {_POSTS}
SELECT metric, bin, bin_low, bin_high, count(*) AS posts
FROM {build_binning_sql("measured", 20, "PARTITION BY metric")} GROUP BY ALL
"""

POST_STANDARD_SCORES_SQL = f"""
SELECT post_id, views, likes,
    (views - avg(views) OVER ()) / nullif(stddev_samp(views) OVER (), 0) AS views_z,
    (likes - avg(likes) OVER ()) / nullif(stddev_samp(likes) OVER (), 0) AS likes_z,
    (quantile_cont(views, 0.25) OVER () < views)::INT
        + (quantile_cont(views, 0.5) OVER () < views)::INT
        + (quantile_cont(views, 0.75) OVER () < views)::INT AS views_quartile
FROM ({POST_INTERACTION_REPORT_SQL})
"""

POST_BOX_OUTLIERS_SQL = f"""
WITH {_POSTS}, boxes AS (SELECT metric, {_QUARTILES} FROM measured GROUP BY metric)
SELECT metric, post_id, value::BIGINT AS value, if(value < q1, 'low', 'high') AS side, q1, q3,
    if(value < q1, min(value) FILTER ({_WITHIN_IQR_FENCES}) OVER (PARTITION BY metric),
       max(value) FILTER ({_WITHIN_IQR_FENCES}) OVER (PARTITION BY metric))::BIGINT AS whisker
FROM measured JOIN boxes USING (metric) WHERE metric IN ('views', 'likes') QUALIFY NOT {_WITHIN_IQR_FENCES}
"""

_PERCENTILES = [level / 100 for level in range(101)]

POST_QQ_PAIRS_SQL = f"""
WITH {_POSTS}, quantiles AS (
    SELECT unnest(range(101))::INT AS percentile,
        unnest(quantile_cont(views, {_PERCENTILES})) AS views_quantile,
        unnest(quantile_cont(likes, {_PERCENTILES})) AS likes_quantile
    FROM posts HAVING count(*) > 0
)
SELECT *,
    (SELECT (views_quantile - avg(views)) / nullif(stddev_samp(views), 0) FROM posts) AS views_z,
    (SELECT (likes_quantile - avg(likes)) / nullif(stddev_samp(likes), 0) FROM posts) AS likes_z
FROM quantiles
"""

POST_METRIC_CORRELATIONS_SQL = f"""
WITH {_POSTS}, paired AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b, a.value AS x, b.value AS y
    FROM measured a JOIN measured b USING (post_id)
)
SELECT a.metric AS metric_a, b.metric AS metric_b, count(x) AS posts,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM names a JOIN names b ON a.position < b.position
LEFT JOIN paired ON metric_a = a.metric AND metric_b = b.metric GROUP BY 1, 2
"""

POST_PAIR_DENSITY_SQL = f"""
WITH {_POSTS}, cells AS (FROM {build_binning_sql("measured", 20, "PARTITION BY metric")} NATURAL JOIN names)
SELECT a.metric AS metric_a, b.metric AS metric_b, a.bin AS bin_a, b.bin AS bin_b, count(*) AS posts
FROM cells a JOIN cells b ON a.post_id = b.post_id AND a.position < b.position GROUP BY ALL
"""

POST_DENSITY_BY_QUARTILE_SQL = f"""
WITH {_POSTS}, cells AS {build_binning_sql("measured", 20, "PARTITION BY metric")}
SELECT views_quartile, a.bin AS views_bin, b.bin AS likes_bin, count(*) AS posts
FROM ({POST_STANDARD_SCORES_SQL}) JOIN cells a USING (post_id) JOIN cells b USING (post_id)
WHERE a.metric = 'views' AND b.metric = 'likes' GROUP BY ALL
"""
