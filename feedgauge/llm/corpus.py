"""Helpers for reading corpus tables and assigning unique row ids."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.session import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `embeddings` or `pages` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def file_row_index(df: DataFrame) -> Column | None:
    """Return each row's index in its Parquet file, or None if that metadata is unavailable."""
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return None
    metadata_fields = df.select(metadata).schema[0].dataType.names
    return metadata["row_index"] if "row_index" in metadata_fields else None


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `columns`."""
    extra_columns = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *extra_columns)


def unpack_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Expand the `row` struct and add `results`, replacing columns of the same name."""
    computed_df = df.select(
        "row", *(expr.alias(f"new_{name}") for name, expr in results.items())
    )
    fields = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in fields}
    columns |= {name: F.col(f"new_{name}").alias(name) for name in results}
    return computed_df.select(*columns.values())


def assign_row_ids(documents_df: DataFrame) -> DataFrame:
    """Pack the documents and add a unique `row_id` that increases with `doc_id`.

    `row_id` equals `doc_id` unless any id is null or duplicated. In that case the table is sorted
    and numbered, null ids last, so that every row is still treated as a separate document.
    """
    doc_id = F.col("doc_id").cast("long")
    id_counts_df = documents_df.groupBy(doc_id.alias("id")).count()
    if id_counts_df.filter(F.col("id").isNull() | (F.col("count") > 1)).isEmpty():
        return pack_rows(documents_df, row_id=doc_id)
    # Materialize both generated id columns, since a retried task might assign different ids.
    indexed_df = materialize(
        pack_rows(documents_df, arrival=F.monotonically_increasing_id())
    )
    content_hash = F.xxhash64(F.col("row").cast("string"))
    sorted_df = indexed_df.orderBy(
        F.asc_nulls_last("row.doc_id"), content_hash, "arrival"
    )
    return materialize(
        sorted_df.select("row", F.monotonically_increasing_id().alias("row_id"))
    )


def join_document_results(
    df: DataFrame, results_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to at most one result row each on `row_id`, forcing a sort-merge join.

    The results grow with the corpus and compress very well, so their file size, which Spark uses to
    decide whether to broadcast, can greatly underestimate their size in memory.
    """
    return df.join(results_df.hint("merge"), "row_id", how)
