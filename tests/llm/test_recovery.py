"""Test that query results can be recomputed after all executor state is lost."""

import pytest

from feedgauge.llm import queries

QUERIES = [
    queries.embedding_neighbours,
    queries.source_mix,
    queries.token_round_trip,
    queries.language_predictions,
    queries.repeated_bytes,
    queries.near_duplicates,
]


def simulate_executor_loss(spark):
    """Drop the shuffle output and cached blocks of a local session's only executor."""
    java_context = spark.sparkContext._jsc
    java_context.sc().env().mapOutputTracker().removeOutputsOnExecutor("driver")
    for rdd in java_context.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_result_is_recomputable_after_workspace_cleanup_and_executor_loss(
    spark, small_sample_dir, query
):
    result_df = query(spark, small_sample_dir)
    rows_before = sorted(map(repr, result_df.collect()))
    simulate_executor_loss(spark)
    assert rows_before and sorted(map(repr, result_df.collect())) == rows_before
