"""Parquet output tables with retry-safe writes.

Each write is one Spark job whose files become visible only on commit, so losing an executor only
reruns its tasks. Concurrent writers to a table are not supported.
"""

import json
import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgauge.operators.partitioning import (
    MAX_BROADCAST_ROWS,
    repartition_across_cores,
)
from feedgauge.sources.folders import Folder
from feedgauge.sources.schemas import typed_columns

MERGE_STAGING_DIR = "_staged"
WRITTEN_MARKER = "_WRITTEN"
APPLIED_MARKER = "_APPLIED"


class ParquetTable:
    """A Parquet directory with a fixed schema, created empty if it does not exist.

    Set `small_partitions` when partitions hold aggregates whose row count does not grow with
    traffic. Each is then written as one file; otherwise large partitions are split across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
        small_partitions: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self._small_partitions = small_partitions
        self._folder = Folder(spark, path)
        self._folder.create()

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._read(self.path)

    def is_blank(self) -> bool:
        """Return whether the table has no data files yet."""
        return all(name.startswith(("_", ".")) for name in self._folder.names())

    def append(self, df: DataFrame) -> None:
        """Append `df` without deduplicating."""
        # With the default attempt ID, the commit would include files left by a killed append.
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31)
        }
        self._writer(df).options(**attempt_options).mode("append").parquet(self.path)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose key is not in the table, leaving existing rows unchanged.

        The scan is limited to the partitions in `df` and the range of its first key column, which
        should increase over time and must never be null. `df` is evaluated more than once.
        """
        # Arrow keeps timestamps in UTC, whereas a Row's local times are ambiguous when DST ends.
        key_stats = df.agg(F.count("*"), F.min(keys[0]), F.max(keys[0])).toArrow()
        row_count, min_key, max_key = key_stats.to_pylist()[0].values()
        if not row_count:
            return
        if not self.is_blank():
            existing = self.read_partitions_of(df).filter(
                F.col(keys[0]).between(min_key, max_key)
            )
            if row_count <= MAX_BROADCAST_ROWS:
                # Broadcast the incoming keys to filter the existing rows without a shuffle.
                existing = _null_safe_filter_join(
                    existing, F.broadcast(df), keys, "left_semi"
                )
            df = _null_safe_filter_join(df, existing, keys, "left_anti")
        self.append(df)

    def replace_partitions(self, df: DataFrame, single: bool = False) -> None:
        """Overwrite the partitions present in `df`, leaving the others unchanged.

        Set `single` to skip the shuffle when all rows are known to belong to one partition.
        """
        if self.partition_by is None:
            raise ValueError(f"{self.path} has no partitions to replace")
        writer = self._writer(df, single).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert or replace rows by key, rewriting only the affected partitions.

        A key must always map to the same partition. `df` is evaluated more than once.
        """
        self.finish_interrupted_rewrites()
        if not self.is_blank():
            unchanged = _null_safe_filter_join(
                self.read_partitions_of(df), df, keys, "left_anti"
            )
            df = unchanged.unionByName(df.select(*unchanged.columns))
        self.rewrite(df)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite partitions with rows derived from those same partitions.

        `df` is staged first, since an interrupted overwrite would lose the only copy of the
        existing rows. Call `finish_interrupted_rewrites` before reading the data to rewrite.
        """
        if self.is_blank():
            self.replace_partitions(df)
            return
        with self._folder.child(MERGE_STAGING_DIR).scratch() as staging_dir:
            df.select(*typed_columns(self.schema)).write.mode("append").parquet(
                staging_dir.path
            )
            staging_dir.mark(WRITTEN_MARKER)
            self._apply(staging_dir)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the table partitions present in `df`. Partition values must be dates or numbers."""
        if self.partition_by is None:
            return self.read()
        partition_values = df.agg(F.collect_set(self.partition_by)).first()[0]
        # Explicit paths avoid listing every partition, which is costly for a long-lived table.
        dir_names = {f"{self.partition_by}={value}" for value in partition_values}
        paths = [
            f"{self.path}/{name}"
            for name in sorted(dir_names)
            if self._folder.has(name)
        ]
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def finish_interrupted_rewrites(self) -> None:
        """Complete any rewrite that an earlier run staged but did not finish applying."""
        staging_root = self._folder.child(MERGE_STAGING_DIR)
        for staging_dir in map(staging_root.child, staging_root.names()):
            if staging_dir.has(WRITTEN_MARKER) and not staging_dir.has(APPLIED_MARKER):
                self._apply(staging_dir)

    def _apply(self, staging_dir: Folder) -> None:
        self.replace_partitions(self._read(staging_dir.path))
        staging_dir.mark(APPLIED_MARKER)

    def _read(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)
        )

    def _writer(self, df: DataFrame, single: bool = False) -> DataFrameWriter:
        typed_df = df.select(*typed_columns(self.schema))
        if self.partition_by is None:
            return typed_df.write
        if single:
            return typed_df.write.partitionBy(self.partition_by)
        if self._small_partitions:
            return repartition_across_cores(
                typed_df, [self.partition_by]
            ).write.partitionBy(self.partition_by)
        return typed_df.hint("rebalance", self.partition_by).write.partitionBy(
            self.partition_by
        )


class CatalogTable(ParquetTable):
    """A partitioned table registered in the session catalog. `path` only applies to a new table."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: str,
        partition_by: str,
        small_partitions: bool = False,
    ) -> None:
        self.name = name
        if spark.catalog.tableExists(name):
            [[raw_json]] = spark.sql(
                "DESCRIBE EXTENDED IDENTIFIER(?) AS JSON", [name]
            ).collect()
            metadata = json.loads(raw_json)
            layout = metadata.get("provider", "").lower(), metadata.get(
                "partition_columns"
            )
            if layout != ("parquet", [partition_by]):
                raise ValueError(
                    f"{name} is not a Parquet table partitioned by {partition_by}"
                )
            path = metadata["location"]
        super().__init__(spark, path, schema, partition_by, small_partitions)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER({{name}}) ({schema}) USING parquet "
            f"PARTITIONED BY ({partition_by}) LOCATION {{path}}",
            name=name,
            path=self._folder.qualified(),
        )

    def append(self, df: DataFrame) -> None:
        super().append(df)
        self.spark.catalog.recoverPartitions(self.name)

    def replace_partitions(self, df: DataFrame, single: bool = False) -> None:
        super().replace_partitions(df, single)
        self.spark.catalog.recoverPartitions(self.name)


def _null_safe_filter_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe semi-join or anti-join by comparing the join keys as a struct."""
    right_keys = right.select(F.struct(*keys).alias("taken_key"))
    return left.join(right_keys, F.struct(*keys) == F.col("taken_key"), how)
