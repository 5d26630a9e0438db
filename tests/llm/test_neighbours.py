from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedgauge.llm.neighbours import exact_neighbours, nearest_neighbours
from feedgauge.llm.pstable import PStableTables, generate_perturbations
from feedgauge.llm.queries import embedding_neighbours
from tests.llm.corpora import with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(
    vectors: dict, query_id: int, k: int = 10
) -> list[tuple[float, int]]:
    candidates = ((i, np.array(v, float)) for i, v in vectors.items() if i != query_id)
    return sorted(
        (float(np.sqrt(((v - vectors[query_id]) ** 2).sum())), i) for i, v in candidates
    )[:k]


def recall(rows, vectors: dict) -> float:
    query_ids = {row.query_id for row in rows}
    ground_truth = {
        (query_id, i)
        for query_id in query_ids
        for _, i in brute_force_neighbours(vectors, query_id)
    }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in rows}) / len(
        ground_truth
    )


def test_sample_queries_return_top_ten_with_exact_distances_and_high_recall(
    spark, sample_dir
):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(embeddings["vec_id"], np.array(embeddings["embedding"])))
    rows = embedding_neighbours(spark, sample_dir).collect()
    query_ids = sorted(i for i in vectors if i % 100 == 0)
    assert [(row.query_id, row.rank) for row in rows] == list(
        product(query_ids, range(1, 11))
    )
    assert rows == sorted(rows, key=lambda row: (row.query_id, row.score, row.vec_id))
    distances = [
        np.linalg.norm(vectors[row.query_id] - vectors[row.vec_id]) for row in rows
    ]
    assert [row.score for row in rows] == pytest.approx(distances, rel=1e-12)
    assert recall(rows, vectors) >= 0.9


def test_high_recall_on_clustered_data_with_a_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(0)
    points = 50 * rng.normal(size=(30, 16))[rng.integers(30, size=2400)]
    points = (points + rng.normal(size=points.shape)).astype(np.float32)
    points[::3] = points[0]
    embeddings_df = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    queries_df = embeddings_df.filter("vec_id % 100 = 0")
    vectors = dict(enumerate(points.astype(float)))
    rows = nearest_neighbours(embeddings_df, queries_df).collect()
    assert recall(rows, vectors) >= 0.9
    assert [row.vec_id for row in rows if row.query_id == 300] == list(range(0, 30, 3))
    assert recall(exact_neighbours(embeddings_df, queries_df).collect(), vectors) == 1


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (4, [3e38, 0.0]),
    ]
    rows += [(5, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, 100)]
    df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    actual = nearest_neighbours(
        df, df.filter("vec_id IN (0, 5) OR vec_id >= 100")
    ).collect()
    assert actual == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 4, pytest.approx(3e38))]


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(empty_df, empty_df).collect() == []


def test_perturbations_cover_every_adjacent_bucket_once():
    rows = generate_perturbations(3, 1000)
    assert len({tuple(row) for row in rows}) == len(rows) == 3**3
    assert not rows[0].any() and not (rows & rows[:, ::-1]).any()


def test_earlier_probes_have_higher_hit_rates():
    rng = np.random.default_rng(1)
    queries = 10 * rng.normal(size=(1000, 8))
    index = PStableTables(tables=4, hashes=10, width=9.0, probes=32)
    probed_buckets = index.probed_buckets(queries)
    assert (probed_buckets[..., 0] == index.home_buckets(queries)).all()
    neighbour_buckets = index.home_buckets(queries + rng.normal(size=queries.shape))
    hits = (
        (probed_buckets == neighbour_buckets[..., None])
        .sum(axis=(0, 1))
        .reshape(4, 8)
        .sum(axis=1)
        .tolist()
    )
    assert hits == sorted(hits, reverse=True) and hits[-1] > 0
