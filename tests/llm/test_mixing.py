import math
from collections import Counter
from itertools import accumulate, count, product

import pytest
from pyspark.sql import functions as F

from feedgauge.llm.mixing import mix_sources, poisson_quantile, compute_source_rates
from feedgauge.llm.queries import source_mix
from tests.llm.corpora import assert_columns_preserved, documents


def reference_quantile(rate: float, probability: float) -> int:
    if rate == 0:
        return 0
    pmf = (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)


@pytest.fixture(scope="module")
def lopsided(spark):
    sources = ["big"] * 8 + ["small", None]
    return documents(
        spark, [(i, "0123456789", "en", sources[i % 10]) for i in range(10_000)]
    )


def test_poisson_quantile_matches_reference_for_small_and_large_rates(spark):
    cases = list(
        product(
            [0.0, 0.01, 1.0, 7.5, 499.0, 501.0, 2e4], [1e-9, 0.3, 0.5, 0.97, 1 - 1e-6]
        )
    )
    df = spark.createDataFrame(cases, "rate double, p double")
    rows = df.select(poisson_quantile(F.col("rate"), F.col("p"))).collect()
    assert [row[0] for row in rows] == [reference_quantile(*case) for case in cases]


def test_source_rates_follow_weights_or_temperature(lopsided):
    weighted_rates = compute_source_rates(
        lopsided, {"big": 1, None: 3, "absent": 5}, epochs=2
    ).collect()
    assert {row.source: row.rate for row in weighted_rates} == {
        "big": 0.625,
        "small": 0,
        None: 15,
    }
    temperature_shares = {
        row.source: row.share
        for row in compute_source_rates(lopsided, temperature=3).collect()
    }
    assert temperature_shares == pytest.approx({"big": 0.5, "small": 0.25, None: 0.25})


def test_mix_is_poisson_sampled_weighted_and_shuffled(lopsided):
    rows = mix_sources(lopsided, {"big": 2, "small": 1, None: 1}).collect()
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx(
        {"big": 5000, "small": 2500, None: 2500}, rel=0.07
    )
    copy_counts = Counter(row.doc_id for row in rows if row.source == "big")
    assert len(copy_counts) / 8000 == pytest.approx(1 - math.exp(-0.625), abs=0.02)
    copy_keys = sorted((row.doc_id, row.copy) for row in rows if row.source == "big")
    assert copy_keys == sorted(
        (doc_id, copy)
        for doc_id, num_copies in copy_counts.items()
        for copy in range(num_copies)
    )
    assert rows == sorted(rows, key=lambda row: row.shuffle_key)
    assert sum(a.doc_id == b.doc_id for a, b in zip(rows, rows[1:])) < 10


def test_mix_depends_on_seed_but_not_partitioning(spark, sample_dir):
    baseline = source_mix(spark, sample_dir).collect()
    df = spark.read.parquet(f"{sample_dir}/documents.parquet").repartition(5)
    assert mix_sources(df).collect() == baseline != mix_sources(df, seed=1).collect()


def test_heavily_upsampled_source_emits_all_copies(spark):
    df = documents(spark, [(0, "x", "en", "tiny"), (1, "y" * 4999, "en", "big")])
    copies = sorted(row.copy for row in mix_sources(df, {"tiny": 1}).collect())
    assert copies == list(range(len(copies))) and len(copies) == pytest.approx(
        5000, abs=300
    )


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    rows = mix_sources(
        odd_documents.filter("n_chars < 1000 OR text IS NULL"), epochs=30
    ).collect()
    assert {row.doc_id for row in rows} == {1, 2, 3, 4, 5, None}
    assert_columns_preserved(rows, "copy", "rate")
    assert (
        mix_sources(odd_documents, {"books": 1}, epochs=9)
        .filter("n_chars > 200000")
        .count()
        > 0
    )
    assert mix_sources(odd_documents.filter("doc_id IN (1, 2)")).collect() == []
    assert mix_sources(no_documents).collect() == []
