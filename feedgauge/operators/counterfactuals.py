"""Counterfactual estimation of an intervention's effect using a control series.

The input has an `observed` and a `control` value per series and `step`. Negative steps are the
pre-intervention period and train the model. Only post-intervention steps are returned.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.operators.partitioning import repartition_across_cores

# Candidate variances of the level's daily drift, relative to the observation noise variance.
DRIFT_RATIOS = np.logspace(-4, 0, 17)

# Weak priors on the standardised series: the state variance relative to the noise variance, and
# the noise variance with its prior sample size.
PRIOR_STATE_VARIANCE = 100.0
PRIOR_NOISE_VARIANCE = 0.25
PRIOR_OBSERVATIONS = 1.0

POSTERIOR_COLUMNS = (
    "expected",
    "expected_low",
    "expected_high",
    "effect",
    "effect_low",
    "effect_high",
    "cumulative_effect",
    "cumulative_effect_low",
    "cumulative_effect_high",
    "probability_positive",
)


def regression_impact(series_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add `expected`, `effect` and `cumulative_effect` using an OLS regression on the control.

    The slope is 0 if the control is constant during training.
    """
    is_training = F.col("step") < 0
    x = F.when(is_training, F.col("control"))
    y = F.when(is_training, F.col("observed"))
    window = Window.partitionBy(*group_cols)
    control_varies = F.min(x).over(window) < F.max(x).over(window)
    slope = F.when(control_varies, F.regr_slope(y, x).over(window)).otherwise(0.0)
    expected = F.avg(y).over(window) + slope * (
        F.col("control") - F.avg(x).over(window)
    )
    return (
        series_df.withColumn("expected", expected)
        .where(~is_training)
        .withColumn("effect", F.col("observed") - F.col("expected"))
        .withColumn("cumulative_effect", F.sum("effect").over(window.orderBy("step")))
    )


def structural_impact(
    series_df: DataFrame,
    group_cols: Sequence[str],
    seed: int,
    draws: int = 4000,
    credible_level: float = 0.95,
) -> DataFrame:
    """Add posterior means and credible intervals for the counterfactual and the effect.

    The model follows Brodersen et al. (2015): a local level, a regression on the control and
    observation noise. The control accounts for weekly seasonality. `probability_positive` is the
    posterior probability that the cumulative effect up to that step is positive.

    A null `observed` in training is treated as missing: the level drifts without a Kalman update.
    A series with no positive training values is uninformative and gets null estimates.
    """
    interval_quantiles = [(1 - credible_level) / 2, (1 + credible_level) / 2]

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("step")
        pre_pdf = pdf[pdf["step"] < 0]
        post_pdf = pdf[pdf["step"] >= 0]
        if not (pre_pdf["observed"] > 0).any():
            return post_pdf.drop(columns="stream").assign(
                **dict.fromkeys(POSTERIOR_COLUMNS, np.nan)
            )
        rng = np.random.default_rng(int(pdf["stream"].iloc[0]) % 2**64)
        expected = _sample_counterfactuals(
            pre_pdf, post_pdf["control"].to_numpy(float), draws, rng
        )
        effect = post_pdf["observed"].to_numpy(float) - expected
        cumulative = effect.cumsum(axis=1)
        stats = [
            stat
            for paths in (expected, effect, cumulative)
            for stat in (
                paths.mean(axis=0),
                *np.quantile(paths, interval_quantiles, axis=0),
            )
        ]
        stats.append((cumulative > 0).mean(axis=0))
        return post_pdf.drop(columns="stream").assign(
            **dict(zip(POSTERIOR_COLUMNS, stats))
        )

    schema = ", ".join(
        [series_df.schema.toDDL(), *(f"{name} double" for name in POSTERIOR_COLUMNS)]
    )
    seeded_df = series_df.withColumn("stream", F.xxhash64(F.lit(seed), *group_cols))
    return (
        repartition_across_cores(seeded_df, group_cols)
        .groupBy(*group_cols)
        .applyInPandas(fit_group, schema)
    )


def _sample_counterfactuals(
    pre_pdf: pd.DataFrame,
    post_control: np.ndarray,
    draws: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample paths from the posterior predictive distribution, one row per draw."""
    values, regressors = pre_pdf[["observed", "control"]].to_numpy(float).T
    observed = values[~np.isnan(values)]
    control = regressors[~np.isnan(values)]
    observed_scale = observed.std() or 1.0
    # A constant control has an unidentifiable coefficient, so an infinite scale zeroes it out.
    control_scale = control.std() or np.inf
    state, covariance, sum_squares, drift_probs = _kalman_filter(
        (values - observed.mean()) / observed_scale,
        (regressors - control.mean()) / control_scale,
    )

    drift_idx = rng.choice(len(DRIFT_RATIOS), size=draws, p=drift_probs)
    dof = PRIOR_OBSERVATIONS + len(observed)
    noise_std = np.sqrt(sum_squares[drift_idx] / rng.chisquare(dof, draws))[:, None]
    state_errors = np.linalg.cholesky(covariance)[drift_idx] @ rng.standard_normal(
        (draws, 2, 1)
    )
    level, coefficient = np.hsplit(
        state[drift_idx] + noise_std * state_errors[:, :, 0], 2
    )

    shape = (draws, len(post_control))
    drift = np.sqrt(DRIFT_RATIOS[drift_idx])[:, None] * rng.standard_normal(
        shape
    ).cumsum(axis=1)
    predicted = level + coefficient * (post_control - control.mean()) / control_scale
    return observed.mean() + observed_scale * (
        predicted + noise_std * (drift + rng.standard_normal(shape))
    )


def _kalman_filter(observed: np.ndarray, control: np.ndarray) -> tuple[np.ndarray, ...]:
    """Run a conjugate Kalman filter over (level, coefficient), vectorised across drift ratios.

    Returns, per ratio, the final state, its covariance in units of the noise variance, the sum of
    squares for the noise posterior, and the ratio's posterior probability.
    """
    num_ratios = len(DRIFT_RATIOS)
    state = np.zeros((num_ratios, 2))
    covariance = np.tile(PRIOR_STATE_VARIANCE * np.eye(2), (num_ratios, 1, 1))
    sum_squares = np.full(num_ratios, PRIOR_OBSERVATIONS * PRIOR_NOISE_VARIANCE)
    sum_log_var = np.zeros(num_ratios)
    for value, regressor in zip(observed, control):
        design = np.array([1.0, regressor])
        covariance[:, 0, 0] += DRIFT_RATIOS
        if np.isnan(value):
            continue
        cross_cov = covariance @ design
        innovation_var = cross_cov @ design + 1
        innovation = value - state @ design
        state += cross_cov * (innovation / innovation_var)[:, None]
        covariance -= (
            cross_cov[:, :, None]
            * cross_cov[:, None, :]
            / innovation_var[:, None, None]
        )
        sum_squares += innovation**2 / innovation_var
        sum_log_var += np.log(innovation_var)
    dof = PRIOR_OBSERVATIONS + np.count_nonzero(~np.isnan(observed))
    log_evidence = -(sum_log_var + dof * np.log(sum_squares)) / 2
    weights = np.exp(log_evidence - log_evidence.max())
    return state, covariance, sum_squares, weights / weights.sum()
