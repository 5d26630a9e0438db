"""Input table schemas. All log columns are nullable."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FEED_FIELDS = {
    "user_id": "bigint",
    "post_id": "bigint",
    "action": "string",
    "time": "timestamp",
    "gender": "int",
    "age": "int",
    "country": "string",
    "city": "string",
    "os": "string",
    "source": "string",
    "exp_group": "int",
}

FEED_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in FEED_FIELDS.items())

SCHEMAS = {
    "feed_actions": FEED_SCHEMA,
    "message_actions": (
        "user_id bigint, receiver_id bigint, time timestamp, "
        "age int, gender int, os string, source string"
    ),
    "feed_late_actions": f"receipt_id bigint, arrived_at timestamp, {FEED_SCHEMA}",
    "feed_export_lines": "line_id bigint, file_name string, raw_line string",
    "experiments": (
        "experiment_id bigint, title string, control_group int, target_group int, "
        "start_day date, end_day date"
    ),
    "campaigns": "campaign_id bigint, title string, city string, start_day date, end_day date",
}


def typed_columns(schema: StructType) -> list[Column]:
    """Return the columns of `schema` in order, each cast to its declared type."""
    return [F.col(field.name).cast(field.dataType) for field in schema]
