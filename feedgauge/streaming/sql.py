"""DuckDB SQL for the expected output of the streaming jobs once a log has been fully consumed."""

from feedgauge.plans.monitoring.sql import (
    ALL_FEED_SLOTS,
    ALL_HOURS,
    ALL_MESSAGE_SLOTS,
    TRAILING_QUARTILES,
    build_scoring_sql,
)
from feedgauge.sources.sql import FEED, IDENTIFIED, MESSAGES

_FEED_MAX_EVENT_TIME = f"(SELECT max(time) FROM {FEED})"
_MESSAGE_MAX_EVENT_TIME = f"(SELECT max(time) FROM {MESSAGES})"

STREAM_FEED_SLOTS_SQL = f"SELECT * FROM {ALL_FEED_SLOTS}"

STREAM_MESSAGE_SLOTS_SQL = f"""
SELECT * FROM {ALL_MESSAGE_SLOTS} WHERE slot_start + INTERVAL 15 MINUTE <= {_MESSAGE_MAX_EVENT_TIME}
"""

STREAM_HOURLY_CTR_SQL = f"""
SELECT * FROM {ALL_HOURS} WHERE hour_start + INTERVAL 1 HOUR <= {_FEED_MAX_EVENT_TIME}
"""

STREAM_ANOMALY_ALERTS_SQL = f"""
SELECT metric, bucket_start, value, lower_bound, upper_bound, ratio_pct
FROM {build_scoring_sql(TRAILING_QUARTILES)}
WHERE abs(ratio_pct - 100) > 1
    AND bucket_end <= if(monitor = 'feed', {_FEED_MAX_EVENT_TIME}, {_MESSAGE_MAX_EVENT_TIME})
"""

STREAM_SHARED_USERS_SQL = f"""
SELECT day, user_id FROM {FEED} WHERE {IDENTIFIED} INTERSECT SELECT day, user_id FROM {MESSAGES}
"""
