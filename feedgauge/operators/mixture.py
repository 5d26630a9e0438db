"""Poisson mixture model for event counts with exposure, fitted per group."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.session import materialize


class _Component(NamedTuple):
    weight: float
    rate: float


def fit_poisson_mixture(
    units_df: DataFrame,
    group_col: str,
    events_col: str,
    exposure_col: str,
    initial_rates: Mapping[str, float],
    iterations: int,
) -> DataFrame:
    """Fit a mixture of `events ~ Poisson(exposure * rate)` by expectation-maximisation.

    Returns, per group, the number of `units` and the `weight` and `rate` of each named `component`.
    `group_col` must be a low-cardinality string column; null is treated as a group. Units with
    identical counts are pre-aggregated. Each iteration runs one aggregation over the result, and
    only the model parameters, a few numbers per group, are passed between iterations.
    """
    if iterations < 1 or len(initial_rates) < 2:
        raise ValueError("a fit needs at least one iteration and two components")
    input_df = units_df.select(group_col, events_col, exposure_col).toDF(
        "group", "events", "exposure"
    )
    counts_df = materialize(input_df.groupBy(*input_df.columns).count())
    group_sizes = dict(counts_df.groupBy("group").sum("count").collect())
    index_exprs = (
        F.when(F.col("group").eqNullSafe(name), i) for i, name in enumerate(group_sizes)
    )
    indexed_df = counts_df.withColumn("number", F.coalesce(*index_exprs, F.lit(0)))

    initial_model = [
        _Component(1 / len(initial_rates), rate) for rate in initial_rates.values()
    ]
    models = [initial_model] * len(group_sizes)
    for _ in range(iterations if group_sizes else 0):
        models = [
            _maximisation_step(*args)
            for args in zip(models, _expectation_step(indexed_df, models))
        ]
    result_rows = [
        (group, name, size, *component)
        for (group, size), model in zip(group_sizes.items(), models)
        for name, component in zip(initial_rates, model)
    ]
    schema = f"{group_col} string, component string, units bigint, weight double, rate double"
    return units_df.sparkSession.createDataFrame(result_rows, schema)


def _expectation_step(
    counts_df: DataFrame, models: Sequence[Sequence[_Component]]
) -> list[list]:
    """Return the expected unit, event and exposure totals per group and component.

    Uses SQL strings because rebuilding Column expressions would cost more than the aggregation.
    """

    def build_lookup_sql(values: Sequence[float]) -> str:
        return f"array({', '.join(f"double('{value}')" for value in values)})[number]"

    # Use log space because the likelihood underflows for high counts. 0 * log(0) is taken as 0.
    scores = {
        f"score_{i}": f"{build_lookup_sql([_safe_log(params.weight) for params in component])}"
        f" + if(events > 0, events * {build_lookup_sql([_safe_log(params.rate) for params in component])}, 0)"
        f" - exposure * {build_lookup_sql([params.rate for params in component])}"
        for i, component in enumerate(zip(*models))
    }
    relative_probs = [f"exp({name} - greatest({', '.join(scores)}))" for name in scores]
    expected_counts = (
        f"count * {prob} / ({' + '.join(relative_probs)})" for prob in relative_probs
    )
    agg_exprs = (
        F.expr(f"array(sum({n}), sum({n} * events), sum({n} * exposure))")
        for n in expected_counts
    )
    scored_df = counts_df.selectExpr(
        "*", *(f"{score} AS {name}" for name, score in scores.items())
    )
    group_rows = sorted(scored_df.groupBy("number").agg(*agg_exprs).collect())
    return [component_totals for _, *component_totals in group_rows]


def _maximisation_step(
    model: Sequence[_Component], totals: Sequence[Sequence[float]]
) -> list[_Component]:
    """Return updated weights and rates. A component with zero exposure keeps its previous rate."""
    total_units = sum(units for units, _, _ in totals)
    return [
        _Component(
            units / total_units, events / exposure if exposure else previous.rate
        )
        for previous, (units, events, exposure) in zip(model, totals)
    ]


def _safe_log(value: float) -> float:
    return math.log(value) if value else -math.inf
