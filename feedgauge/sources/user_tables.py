"""Per-user tables of mergeable aggregates, such as min and max."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from feedgauge.functions.hashing import hash_bucket
from feedgauge.sources.folders import Folder
from feedgauge.sources.tables import ParquetTable

# Number of hash partitions per table. Changing it requires rebuilding the table.
USER_BUCKETS = 4
APPENDS_PER_COMPACTION = 16
APPENDS_NOTE = "_appends"


class UserTable:
    """A merge-on-read table whose updates are appended and periodically compacted.

    `combined` maps each column to its aggregate, which must be unaffected by duplicate rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        combined: Mapping[str, Column],
    ) -> None:
        schema = f"user_id bigint, {columns}, user_bucket int"
        self.table = ParquetTable(spark, path, schema, partition_by="user_bucket")
        self._combined = [aggregate.alias(name) for name, aggregate in combined.items()]
        self._keys = [
            name for name in self.table.schema.names[:-1] if name not in combined
        ]

    def read(self) -> DataFrame:
        """Return the current merged row for each user."""
        return self.table.read().groupBy(*self._keys).agg(*self._combined)

    def add(self, updates: DataFrame) -> None:
        """Append updates. Cost scales with the number of updates unless a compaction is due."""
        folder = Folder(self.table.spark, self.table.path)
        bucket = hash_bucket("user_id", USER_BUCKETS)
        self.table.finish_interrupted_rewrites()
        self.table.append(updates.withColumn("user_bucket", bucket))
        append_count = int(folder.read_note(APPENDS_NOTE) or 0) + 1
        if append_count % APPENDS_PER_COMPACTION == 0:
            self.table.rewrite(self.read().withColumn("user_bucket", bucket))
        folder.write_note(APPENDS_NOTE, str(append_count))
