"""DuckDB SQL fragments shared by the reference queries of all jobs."""

_UTC_TIME = "make_timestamp(epoch_us(time))"
_IN_UTC = f"* REPLACE ({_UTC_TIME} AS time), {_UTC_TIME}::DATE AS day"

FEED = f"(SELECT {_IN_UTC} FROM feed_actions)"
MESSAGES = f"(SELECT {_IN_UTC} FROM message_actions)"
LATE_FEED = f"(SELECT {_IN_UTC} FROM (SELECT DISTINCT * FROM feed_late_actions))"
FEED_WITH_LATE = f"(FROM {FEED} UNION ALL BY NAME FROM {LATE_FEED})"

IDENTIFIED = "user_id IS NOT NULL AND time IS NOT NULL"
LIKES = "count(*) FILTER (action = 'like')"
VIEWS = "count(*) FILTER (action = 'view')"
SLOT_START = "time_bucket(INTERVAL 15 MINUTE, time)"
HOUR_START = "date_trunc('hour', time)"
WEEK_START = "day - dayofweek(day)::INT"


def segments(table: str, dimensions: str) -> str:
    """Build SQL that unpivots non-null dimensions into `dimension` and `dimension_value`."""
    selects = (
        f"SELECT *, '{name}' AS dimension, {name}::VARCHAR AS dimension_value "
        f"FROM {table} WHERE {name} IS NOT NULL"
        for name in dimensions.split()
    )
    return f"({' UNION ALL '.join(selects)})"


def build_unpivot_sql(table: str, metrics: str) -> str:
    """Build SQL that unpivots non-null metrics into `metric` and `value`."""
    selects = (
        f"SELECT *, '{name}' AS metric, {name}::DOUBLE AS value "
        f"FROM {table} WHERE {name} IS NOT NULL"
        for name in metrics.split()
    )
    return f"({' UNION ALL '.join(selects)})"


def build_binning_sql(table: str, bins: int, partition: str = "") -> str:
    """Build SQL that adds the equal-width bin and bin edges for each non-null `value`."""
    return f"""(
        SELECT *,
            if(low = high, 0, least(floor({bins} * (value - low) / (high - low) + 1e-9),
                                    {bins - 1}))::INT AS bin,
            low + bin * (high - low) / {bins} AS bin_low,
            low + (bin + 1) * (high - low) / {bins} AS bin_high
        FROM (SELECT *, min(value) OVER ({partition}) AS low, max(value) OVER ({partition}) AS high
              FROM {table} WHERE value IS NOT NULL)
    )"""


def days(start: str, end: str) -> str:
    """Build an expression that explodes into one row per `day` from `start` to `end` inclusive."""
    return f"unnest(generate_series({start}, {end}, INTERVAL 1 DAY))::DATE AS day"
