"""Publish and read reports.

A report is a set of named panels, each a DataFrame. Its table has one partition per report
date, a `panel` column with the panel's name, and one struct column per panel. All panels for a
date are written in a single commit, so readers never see a partial report and a rerun overwrites
it entirely.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.session import resolve_output_dir
from feedgauge.sources.tables import ParquetTable


def publish_report(
    output_dir: str | None,
    report: str,
    report_date: date,
    panels: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Overwrite the report's `report_date` partition with `panels` and return them as stored."""
    spark = next(iter(panels.values())).sparkSession
    # The "cover" sentinel row ensures a rerun overwrites the partition even if all panels are empty.
    df = spark.range(1, numPartitions=1).select(F.lit("cover").alias("panel"))
    for name, panel in panels.items():
        tagged = panel.select(F.lit(name).alias("panel"), F.struct("*").alias(name))
        df = df.unionByName(tagged, allowMissingColumns=True)
    df = df.withColumn("report_date", F.lit(report_date))

    table = ParquetTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/{report}",
        df.schema,
        "report_date",
    )
    table.replace_partitions(df, single=True)
    report_df = table.read()
    return {name: _select_panel(report_df, report_date, name) for name in panels}


def read_panel(
    spark: SparkSession, output_dir: str, report: str, report_date: date, panel: str
) -> DataFrame:
    """Read one panel of a published report."""
    return _select_panel(
        spark.read.parquet(f"{output_dir}/{report}"), report_date, panel
    )


def _select_panel(report_df: DataFrame, report_date: date, name: str) -> DataFrame:
    panel_df = report_df.filter(
        (F.col("report_date") == report_date) & (F.col("panel") == name)
    )
    return panel_df.select(f"{name}.*")
