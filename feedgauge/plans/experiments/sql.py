"""DuckDB SQL equivalents of the deterministic experiment jobs, with default parameters.

DuckDB has no built-in tail probabilities or XXH64, so both are implemented from their definitions.
"""

from feedgauge.sources.sql import (
    FEED,
    LIKES,
    VIEWS,
    build_binning_sql,
    build_unpivot_sql,
    segments,
)

# The five primes of the XXH64 specification.
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_P1, _P2, _P3, _P4, _P5, _WORD = (f"{number}::UHUGEINT" for number in (*_PRIMES, 2**64))


def _upper_tail_sql(log_density: str, lower_limit: str) -> str:
    """Build SQL to integrate a density in `x` from `lower_limit` to infinity.

    Uses double-exponential quadrature.
    """
    offset = "exp(pi() / 2 * sinh(k / 64))"
    node_log_density = log_density.format(x=f"({lower_limit} + {offset})")
    term = f"exp({node_log_density}) * {offset} * pi() / 2 * cosh(k / 64) / 64"
    return f"list_sum(list_transform(range(-256, 257), lambda k: {term}))"


_STUDENT_TAIL = _upper_tail_sql(
    "lgamma((df + 1) / 2) - lgamma(df / 2) - ln(df * pi()) / 2"
    " - (df + 1) / 2 * ln(1 + pow({x}, 2) / df)",
    "abs(t)",
)
_NORMAL_TAIL = _upper_tail_sql("-pow({x}, 2) / 2 - ln(2 * pi()) / 2", "abs(z)")


def _welch_test_sql(samples: str, group_keys: str) -> str:
    return f"""(
        WITH moments AS (
            SELECT {group_keys}, count(c) AS n_control, count(g) AS n_target,
                avg(c) AS mean_control, avg(g) AS mean_target,
                var_samp(c) / n_control AS v1, var_samp(g) / n_target AS v2,
                if(min(c) < max(c) OR min(g) < max(g), v1 + v2, NULL) AS v
            FROM (SELECT *, if(arm = 'control', value, NULL) AS c,
                      if(arm = 'target', value, NULL) AS g FROM {samples})
            GROUP BY {group_keys}
        ), statistics AS (
            SELECT * EXCLUDE (v1, v2, v), (mean_control - mean_target) / sqrt(v) AS t,
                v * v / (v1 * v1 / (n_control - 1) + v2 * v2 / (n_target - 1)) AS df
            FROM moments
        )
        SELECT *, 2 * {_STUDENT_TAIL} AS p_value FROM statistics
    )"""


HASH_SPLIT_ASSIGNMENT_SQL = f"""
SELECT user_id,
    ((('0x' || digest[1:16])::UBIGINT * {_WORD} + ('0x' || digest[17:32])::UBIGINT) % 5)::INT
        AS assigned_group
FROM (
    SELECT DISTINCT user_id, md5(user_id || '-exp_1') AS digest
    FROM {FEED} WHERE user_id IS NOT NULL AND day BETWEEN '2023-06-23' AND '2023-06-29'
)
"""

HASH_SPLIT_BALANCE_SQL = f"""
SELECT assigned_group, count(*) AS users, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM ({HASH_SPLIT_ASSIGNMENT_SQL}) GROUP BY assigned_group
"""

_TEST_WEEK = f"""(
    SELECT *, CASE exp_group WHEN 1 THEN 'control' WHEN 2 THEN 'target' END AS arm
    FROM {FEED} WHERE user_id IS NOT NULL AND day BETWEEN '2023-06-30' AND '2023-07-06'
)"""
_COUNTS = f"{LIKES} AS likes, {VIEWS} AS views, likes / nullif(views, 0) AS ctr"
_UNITS = f"(SELECT user_id, arm, {_COUNTS} FROM {_TEST_WEEK} WHERE arm IS NOT NULL GROUP BY 1, 2)"
_POOLED_CTR = "sum(likes) / nullif(sum(views), 0)"

EXPERIMENT_USER_CTR_SQL = f"""
SELECT *,
    (likes + 5 * (sum(likes) OVER own / nullif(sum(views) OVER own, 0))) / (views + 5)
        AS ctr_smoothed
FROM {_UNITS} WINDOW own AS (PARTITION BY arm)
"""

ARM_SUMMARY_SQL = f"""
SELECT arm, count(*) AS users, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
    sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views, {_POOLED_CTR} AS pooled_ctr,
    median(likes) AS median_likes, median(views) AS median_views, avg(ctr) AS mean_ctr,
    stddev_samp(ctr) AS stddev_ctr, median(ctr) AS median_ctr
FROM {_UNITS} GROUP BY arm
"""

BUCKET_CTR_SQL = f"""
WITH lanes AS (
    SELECT *, (user_id::HUGEINT + {2**64})::UHUGEINT % {_WORD} * {_P2} % {_WORD} AS lane
    FROM {_UNITS}
), seeded AS (
    SELECT *, xor({_P5} + 8, ((lane << 31) % {_WORD} | (lane >> 33)) * {_P1} % {_WORD}) AS a
    FROM lanes
), mixed AS (
    SELECT *, (((a << 27) % {_WORD} | (a >> 37)) * {_P1} + {_P4}) % {_WORD} AS b FROM seeded
), hashed AS (
    SELECT *, xor(b, b >> 33) * {_P2} % {_WORD} AS c, xor(c, c >> 29) * {_P3} % {_WORD} AS d
    FROM mixed
)
SELECT arm, (xor(d, d >> 32) % 50)::INT AS bucket, count(*) AS users, sum(likes)::BIGINT AS likes,
    sum(views)::BIGINT AS views, {_POOLED_CTR} AS bucket_ctr
FROM hashed GROUP BY 1, 2
"""

_SAMPLES = f"""(
    SELECT 'user' AS "sample", arm, ctr AS value FROM {_UNITS}
    UNION ALL SELECT 'smoothed', arm, ctr_smoothed FROM ({EXPERIMENT_USER_CTR_SQL})
    UNION ALL SELECT 'bucket', arm, bucket_ctr FROM ({BUCKET_CTR_SQL})
    UNION ALL SELECT unnest(['user', 'smoothed', 'bucket']), NULL, NULL
)"""

CTR_WELCH_TESTS_SQL = f"""SELECT * FROM {_welch_test_sql(_SAMPLES, '"sample"')}"""

CTR_MANN_WHITNEY_TESTS_SQL = f"""
WITH ranked AS (
    SELECT *, count(value) OVER (PARTITION BY "sample", value) AS ties,
        rank() OVER (PARTITION BY "sample" ORDER BY value NULLS LAST) + (ties - 1) / 2 AS midrank
    FROM {_SAMPLES}
), totals AS (
    SELECT "sample", count(value) FILTER (arm = 'control') AS n_control,
        count(value) FILTER (arm = 'target') AS n_target, count(value) AS n,
        if(min(value) < max(value) AND n_target > 0,
           sum(midrank) FILTER (arm = 'control' AND ties > 0) - n_control * (n_control + 1) / 2,
           NULL) AS u,
        n_control * n_target / 12
            * (n + 1 - sum(ties * ties - 1) FILTER (ties > 0) / (n * (n - 1))) AS variance
    FROM ranked GROUP BY "sample"
), statistics AS (
    SELECT "sample", n_control, n_target, u,
        (abs(u - n_control * n_target / 2) - 0.5) / sqrt(variance) AS z
    FROM totals
)
SELECT *, if(z <= 0, 1, 2 * {_NORMAL_TAIL}) AS p_value FROM statistics
"""

CTR_MODE_SPLIT_SQL = f"""
SELECT if(100 * likes <= 22 * views, 'low', 'high') AS ctr_group, count(*) AS users,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM {_UNITS} WHERE arm = 'target' AND views > 0 GROUP BY 1
"""

CTR_HISTOGRAM_BY_ARM_SQL = f"""
SELECT arm, bin, bin_low, bin_high, count(*) AS users
FROM {build_binning_sql(f"(SELECT arm, ctr AS value FROM {_UNITS})", 100)} GROUP BY ALL
"""

SEGMENTED_CTR_HISTOGRAM_SQL = f"""
WITH units AS (
    SELECT user_id, os, gender, source, country,
        CASE WHEN age <= 16 THEN '0-16' WHEN age <= 55 THEN '17-55' WHEN age > 55 THEN '55+' END
            AS age_group,
        {_COUNTS}, ctr AS value, coalesce(country = 'Germany', false) AS country_is_germany,
        CASE WHEN views <= 50 THEN '0-50' WHEN views <= 150 THEN '51-150' ELSE '150+' END
            AS views_group
    FROM {_TEST_WEEK} WHERE arm = 'target' GROUP BY 1, 2, 3, 4, 5, 6
), placed AS {build_binning_sql("units", 100)}
SELECT dimension, dimension_value, bin, bin_low, count(*) AS users
FROM {segments("placed", "os gender source age_group views_group country_is_germany")} GROUP BY ALL
"""

EXPERIMENT_EFFECT_BY_SEGMENT_SQL = f"""
WITH actions AS (FROM {_TEST_WEEK} WHERE arm IS NOT NULL),
users AS (
    SELECT dimension, dimension_value, arm, user_id, {_COUNTS}, ctr AS value
    FROM {segments("actions", "os gender source country")} GROUP BY 1, 2, 3, 4 HAVING views > 0
)
SELECT * FROM {_welch_test_sql("users", "dimension, dimension_value")}
"""

LINEARIZED_LIKES_SQL = f"""
WITH units AS (
    SELECT user_id, exp_group, {_COUNTS}
    FROM {_TEST_WEEK} WHERE exp_group BETWEEN 0 AND 3 GROUP BY 1, 2
), pooled AS (SELECT exp_group AS control_group, {_POOLED_CTR} AS control_ctr FROM units GROUP BY 1)
SELECT user_id, exp_group, likes, views, control_ctr,
    likes - control_ctr * views AS linearized_likes
FROM units LEFT JOIN pooled ON control_group = if(exp_group IN (0, 3), 0, 1)
"""

LINEARIZED_LIKES_TEST_SQL = f"""
WITH units AS (
    SELECT *, likes / nullif(views, 0) AS ctr, if(exp_group IN (0, 3), 0, 1) AS control_group,
        if(exp_group = control_group, 'control', 'target') AS arm
    FROM ({LINEARIZED_LIKES_SQL})
), tests AS (
    SELECT *, unnest(['ctr', 'linearized_likes']) AS metric
    FROM (VALUES (0, 3), (1, 2)) pairs(control_group, target_group)
), samples AS (
    FROM tests LEFT JOIN {build_unpivot_sql("units", "ctr linearized_likes")} USING (control_group, metric)
)
SELECT * EXCLUDE (mean_control, mean_target)
FROM {_welch_test_sql("samples", "control_group, target_group, metric")}
"""

_CALENDAR_UNITS = f"""arms AS (
    SELECT *, unnest(['control', 'target']) AS arm, unnest([control_group, target_group]) AS wanted
    FROM experiments
), units AS (
    SELECT experiment_id, arm, user_id, {_COUNTS}
    FROM arms JOIN {FEED} ON exp_group = wanted AND day BETWEEN start_day AND coalesce(end_day, day)
    WHERE user_id IS NOT NULL AND day < '2023-08-01' GROUP BY 1, 2, 3
)"""

EXPERIMENT_SAMPLE_RATIO_SQL = f"""
WITH {_CALENDAR_UNITS}, sizes AS (
    SELECT experiment_id, count(*) FILTER (arm = 'control') AS n_control,
        count(*) FILTER (arm = 'target') AS n_target,
        count(user_id) - count(DISTINCT user_id) AS users_in_both,
        100 * n_control / nullif(count(user_id), 0) AS control_pct,
        (n_control - n_target) / sqrt(nullif(count(DISTINCT user_id) - users_in_both, 0)) AS z
    FROM experiments LEFT JOIN units USING (experiment_id) GROUP BY experiment_id
), tests AS (SELECT *, 2 * {_NORMAL_TAIL} AS p_value FROM sizes)
SELECT *, p_value <= 0.001 AS mismatch FROM tests
"""

EXPERIMENT_REGISTRY_READOUT_SQL = f"""
WITH {_CALENDAR_UNITS}, totals AS (
    SELECT experiment_id, count(*) FILTER (arm = 'control') AS n_control,
        count(*) FILTER (arm = 'target') AS n_target,
        count(user_id) - count(DISTINCT user_id) AS users_in_both,
        sum(likes) FILTER (arm = 'control') / nullif(sum(views) FILTER (arm = 'control'), 0)
            AS control_ctr,
        sum(likes) FILTER (arm = 'target') / nullif(sum(views) FILTER (arm = 'target'), 0)
            AS target_ctr
    FROM experiments LEFT JOIN units USING (experiment_id) GROUP BY experiment_id
), samples AS (
    SELECT experiment_id, arm, likes - control_ctr * views AS value
    FROM totals LEFT JOIN units USING (experiment_id)
)
SELECT totals.*, t, df, p_value
FROM totals JOIN {_welch_test_sql("samples", "experiment_id")} USING (experiment_id)
"""

EXPERIMENT_UNIT_SUMMARY_SQL = f"""
WITH units AS (
    SELECT if(day < '2023-06-30', 'aa', 'ab') AS period, exp_group::VARCHAR AS arm,
        {LIKES} AS likes, {VIEWS} AS views
    FROM {FEED}
    WHERE user_id IS NOT NULL AND arm IS NOT NULL AND day BETWEEN '2023-06-23' AND '2023-07-06'
    GROUP BY period, arm, user_id
), measured AS (
    SELECT period, arm, unnest(['likes', 'views', 'ctr']) AS metric,
        unnest([likes, views, likes / nullif(views, 0)]) AS value
    FROM (FROM units UNION ALL SELECT * REPLACE ('1+2' AS arm) FROM units WHERE arm IN ('1', '2'))
)
SELECT period, arm, metric, count(value) AS units, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM measured GROUP BY period, arm, metric
"""
