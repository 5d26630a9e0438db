"""Mix sources to target weights using Poisson resampling."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.batches import repartition_without_coalescing
from feedgauge.llm.corpus import pack_rows, unpack_rows, sanitize_text
from feedgauge.llm.workspace import persist_result
from feedgauge.operators.partitioning import broadcast_if_small

# A document with more copies than this has its replication split across tasks.
COPIES_PER_TASK = 256

# Above this mean, P(X = 0) is close to underflowing a double, so the sum starts at a higher count.
LARGE_RATE = 500
TAIL_DEVIATIONS = 9


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample and downsample documents so each source approaches its target share of characters.

    See `compute_source_rates` for the targets. Each document's copy count is Poisson distributed
    with its source's rate as the mean. Sampling applies the inverse CDF to a hash of `seed`,
    `doc_id` and `text`, so it is deterministic regardless of partitioning or retries.

    Returns the copies with their `copy` index, their source's `rate` and a random `shuffle_key`,
    by which the result is globally sorted. Null ids and texts are hashed like any other value, and
    duplicate rows get the same number of copies.
    """
    rates = compute_source_rates(documents, weights, temperature, epochs)
    num_sources, max_rate = rates.agg(F.count("*"), F.max("rate")).first()
    row_hash = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), sanitize_text())
    rows = pack_rows(documents, origin=F.col("source").cast("string"), draw=row_hash)
    with_rates = rows.join(
        broadcast_if_small(rates.select("source", "rate"), num_sources),
        F.col("origin").eqNullSafe(F.col("source")),
    )
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2**52
    # Until the final explode, `copy` holds a range of copy indices and `shuffle_key` the row hash.
    copy_range = F.array(F.lit(0), poisson_quantile(F.col("rate"), uniform))
    with_ranges = unpack_rows(
        with_rates, copy=copy_range, rate=F.col("rate"), shuffle_key=F.col("draw")
    )
    begin, end = F.col("copy")[0], F.col("copy")[1]
    if (max_rate or 0) > COPIES_PER_TASK:
        starts = F.sequence(begin, end, F.lit(COPIES_PER_TASK))
        subranges = F.transform(
            starts, lambda start: F.array(start, F.least(start + COPIES_PER_TASK, end))
        )
        with_ranges = repartition_without_coalescing(
            with_ranges.withColumn("copy", F.explode(subranges)), "shuffle_key", "copy"
        )
    copy_indices = F.slice(F.sequence(begin, end), 1, (end - begin).cast("int"))
    copies = with_ranges.withColumn("copy", F.explode(copy_indices))
    return copies.withColumn("shuffle_key", F.xxhash64("shuffle_key", "copy")).sort(
        "shuffle_key"
    )


def compute_source_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the size in `characters`, target `share` and sampling `rate` of each `source`.

    Shares are proportional to `weights`, and unlisted sources get zero. Without weights, shares are
    proportional to `characters ** (1 / temperature)`, which upsamples small sources. The mix is
    `epochs` times the size of the input. Null is treated as a separate source, and a source with no
    characters has rate 0.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "temperature must be positive, and epochs and weights not negative"
        )
    source = F.col("source")
    characters = F.col("characters")
    source_sizes = documents.groupBy(source.cast("string").alias("source")).agg(
        F.sum(F.length(sanitize_text())).alias("characters")
    )
    if weights is None:
        weight = F.pow(characters, 1 / temperature)
    else:
        weight_cases = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    weighted = persist_result(
        source_sizes.withColumn("weight", F.when(characters > 0, weight).otherwise(0.0))
    )
    total_characters, total_weight = weighted.agg(
        F.sum(characters), F.sum("weight")
    ).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = (
        share
        * float(epochs * (total_characters or 0))
        / F.greatest(characters, F.lit(1))
    )
    return weighted.select(source, characters, share.alias("share"), rate.alias("rate"))


def poisson_quantile(rate: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF with mean `rate` reaches `probability`."""
    tail_width = TAIL_DEVIATIONS * F.sqrt(rate)
    min_count = F.when(rate > LARGE_RATE, F.floor(rate - tail_width)).otherwise(0)
    max_count = F.ceil(rate + tail_width) + 2 * TAIL_DEVIATIONS
    # Approximate the log factorial with Stirling's series.
    log_mass = (
        min_count * (F.log(rate / min_count) + 1)
        - F.log(2 * math.pi * min_count) / 2
        - 1 / (12 * min_count)
    )
    mass = F.exp(F.when(rate > LARGE_RATE, log_mass).otherwise(0.0) - rate)

    def make_state(count: Column, mass: Column, total: Column) -> Column:
        return F.struct(count.alias("count"), mass.alias("mass"), total.alias("total"))

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        mass = acc["mass"] * rate / count
        next_state = make_state(count, mass, acc["total"] + mass)
        return F.when(acc["total"] >= probability, acc).otherwise(next_state)

    return F.aggregate(
        F.sequence(min_count + 1, max_count),
        make_state(min_count, mass, mass),
        accumulate_cdf,
    )["count"]
