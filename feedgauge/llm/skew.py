"""Join a DataFrame to its own aggregate when the join key may be heavily skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_summary(
    df: DataFrame, summary_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to `summary_df` on the integer `key` that `summary_df` was just grouped by.

    Adaptive query execution (AQE) splits a hot key across tasks only if both join sides come
    directly from a shuffle. A plain join would reuse the aggregate's partitioning and prevent this
    skew join optimization. Joining on the key's bitwise complement reshuffles the small side.
    """
    rekeyed_df = summary_df.withColumn("flipped_key", F.bitwise_not(key)).drop(key)
    return df.join(rekeyed_df, F.bitwise_not(key) == F.col("flipped_key"), how).drop(
        "flipped_key"
    )
