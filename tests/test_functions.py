"""Test column expressions against Python's standard library and published values."""

import hashlib
import math
from datetime import date

import pytest
import xxhash
from pyspark.sql import functions as F

from feedgauge.functions import segments, times
from feedgauge.functions.hashing import hash_bucket, assign_salted_group
from feedgauge.functions.metrics import sample_variance
from feedgauge.functions.probability import normal_p_value, student_t_p_value
from feedgauge.functions.text import format_number
from feedgauge.timeline import HOUR, SLOT
from tests.compare import make_df, to_tuples
from tests.logs import parse_utc

IDS = [*range(-20, 300), 2**31, 7_000_000_000_001, 2**63 - 1, -(2**63)]


def evaluate_expression(spark, schema, values, expression):
    """Evaluate the expression for each value and return the results in input order."""
    df = make_df(spark, f"position int, {schema}", enumerate(values))
    return [result for _, result in to_tuples(df.select("position", expression))]


@pytest.mark.parametrize("groups", [1, 5, 7, 2**31 - 1])
def test_salted_group_uses_full_md5_digest(spark, groups):
    digests = (hashlib.md5(f"{user}-exp_1".encode()).hexdigest() for user in IDS)
    actual = evaluate_expression(
        spark, "id bigint", IDS, assign_salted_group("id", "exp_1", groups)
    )
    assert actual == [int(digest, 16) % groups for digest in digests]


@pytest.mark.parametrize("buckets", [50, 64, 2**31 - 1])
def test_hash_bucket_is_standard_unsigned_xxh64(spark, buckets):
    hashers = (xxhash.xxh64(user.to_bytes(8, "little", signed=True)) for user in IDS)
    actual = evaluate_expression(spark, "id bigint", IDS, hash_bucket("id", buckets))
    assert actual == [hasher.intdigest() % buckets for hasher in hashers]


def test_salted_group_rejects_invalid_group_count():
    with pytest.raises(ValueError, match="number of groups"):
        assign_salted_group("id", "salt", 0)


@pytest.mark.parametrize(
    ("moment", "day", "week", "slot", "hour"),
    [
        (
            "2024-01-07 00:00:00",
            date(2024, 1, 7),
            date(2024, 1, 7),
            "2024-01-07 00:00",
            0,
        ),
        (
            "2024-01-13 23:59:59",
            date(2024, 1, 13),
            date(2024, 1, 7),
            "2024-01-13 23:45",
            23,
        ),
        (
            "1969-12-31 22:14:59",
            date(1969, 12, 31),
            date(1969, 12, 28),
            "1969-12-31 22:00",
            22,
        ),
    ],
)
def test_time_buckets_are_utc_and_weeks_start_on_sunday(
    spark, moment, day, week, slot, hour
):
    buckets_df = make_df(spark, "time timestamp", [(parse_utc(moment),)]).select(
        times.utc_day(),
        times.utc_week(),
        times.bucket_start("time", SLOT),
        times.bucket_start("time", HOUR),
        times.hour_of_day("time"),
        times.format_minute("time"),
    )
    assert to_tuples(buckets_df) == [
        (
            day,
            week,
            parse_utc(slot),
            parse_utc(slot).replace(minute=0),
            hour,
            moment[:16],
        )
    ]


@pytest.mark.parametrize(
    ("bands", "labels"),
    [
        (
            segments.ROLLUP_AGES,
            {25: "0-25", 26: "26-55", 55: "26-55", 56: "55+", None: None},
        ),
        (
            segments.RETENTION_AGES,
            {16: "0-15", 17: "16-30", 30: "16-30", 31: "30-55", 56: "55+"},
        ),
        (
            segments.EXPERIMENT_AGES,
            {0: "0-16", 16: "0-16", 17: "17-55", 55: "17-55", 56: "55+"},
        ),
        (
            segments.EXPERIMENT_VIEWS,
            {50: "0-50", 51: "51-150", 150: "51-150", 151: "150+"},
        ),
    ],
)
def test_band_labels_at_boundaries(spark, bands, labels):
    assert evaluate_expression(spark, "x int", labels, bands.label("x")) == list(
        labels.values()
    )


def test_student_t_p_value_matches_closed_forms_in_extreme_tails(spark):
    values = [0.001, 0.5, 2.0, -7.0, 1e3, 1e9]
    p_value_dof1, p_value_dof2 = (
        student_t_p_value(F.col("t"), F.lit(dof)) for dof in (1.0, 2.0)
    )
    expected_dof1 = [2 / math.pi * math.atan(1 / abs(t)) for t in values]
    expected_dof2 = [
        2 / (math.hypot(t, 2**0.5) * (math.hypot(t, 2**0.5) + abs(t))) for t in values
    ]
    assert evaluate_expression(
        spark, "t double", values, p_value_dof1
    ) == pytest.approx(expected_dof1, rel=1e-9, abs=0)
    assert evaluate_expression(
        spark, "t double", values, p_value_dof2
    ) == pytest.approx(expected_dof2, rel=1e-9, abs=0)


def test_student_t_p_value_approaches_normal_for_large_dof(spark):
    values = [0.0, 1.96, 16.0]
    p_values = evaluate_expression(
        spark, "t double", values, student_t_p_value(F.col("t"), F.lit(1e9))
    )
    assert p_values == pytest.approx(
        [math.erfc(t / 2**0.5) for t in values], rel=1e-4, abs=0
    )


def test_normal_p_value_is_capped_at_one_and_preserves_nulls(spark):
    p_values = evaluate_expression(
        spark, "z double", [-0.3, 30.0, None], normal_p_value(F.col("z"))
    )
    assert p_values == [
        1.0,
        pytest.approx(math.erfc(30 / 2**0.5), rel=1e-9, abs=0),
        None,
    ]


def test_variance_of_constant_is_exactly_zero(spark):
    constant_df = spark.range(1000, numPartitions=37).select(F.lit(0.1).alias("x"))
    assert constant_df.agg(sample_variance(F.col("x"))).first()[0] == 0.0


def test_format_number_omits_exponents_and_trailing_zeros(spark):
    values = [0.0, 100.0, 20.5, 19.987, 12_000_000_000.0, None]
    formatted = evaluate_expression(spark, "x double", values, format_number("x"))
    assert formatted == ["0", "100", "20.5", "19.99", "12000000000", None]
