"""An additive logistic model of success rates over categorical factors.

The log-odds of success are an intercept plus one effect per factor. Effects are stored as
DataFrames and fitted with joins and aggregations, so factors can have arbitrary cardinality.
Effects of rare levels are shrunk towards zero, and unseen levels have an effect of zero.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, log, log1p

from tidemark.functions.columns import ColumnOrName, as_column, total
from tidemark.operators.keyed import concat_batches
from tidemark.session import cached, reliable_checkpoint
from tidemark.sinks.table import Table

# Clipping the log-odds keeps predicted rates strictly between 0 and 1.
_MAX_LOG_ODDS = 20.0
_MAX_STEP_SCALE = 1.5


@dataclass(frozen=True)
class RateModel:
    """A log-odds intercept and, for each factor, a DataFrame of ``level`` and ``effect``."""

    intercept: float
    effects: Mapping[str, DataFrame]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the success probability as ``output_col``. Null is treated as its own level."""
        return self.explain(df).select(*df.columns, col("rate").alias(output_col))

    def explain(self, df: DataFrame) -> DataFrame:
        """Add a ``<factor>_effect`` column for each factor and the predicted ``rate``."""
        log_odds = lit(self.intercept)
        for factor, effects in self.effects.items():
            effect_col = f"{factor}_effect"
            levels = effects.select(
                col("level").alias("_level"), col("effect").alias(effect_col)
            )
            join_condition = col(factor).cast("string").eqNullSafe(col("_level"))
            df = (
                df.join(levels, join_condition, "left")
                .drop("_level")
                .fillna({effect_col: 0.0})
            )
            log_odds += col(effect_col)
        return df.withColumn("rate", _sigmoid(log_odds))

    def save(self, table: Table) -> None:
        """Overwrite ``table`` with this model."""
        effect_dfs = [
            df.withColumn("factor", lit(name)) for name, df in self.effects.items()
        ]
        state = {"intercept": self.intercept, "factors": list(self.effects)}
        table.overwrite(concat_batches(*effect_dfs), state)

    @classmethod
    def load(cls, table: Table) -> RateModel:
        """Load the model most recently saved to ``table``."""
        df, state = table.read(), table.state()
        effects = {name: df.filter(col("factor") == name) for name in state["factors"]}
        return cls(state["intercept"], effects)


def fit_rate_model(
    df: DataFrame,
    factors: Sequence[str],
    successes: ColumnOrName,
    trials: ColumnOrName,
    *,
    prior: float = 4.0,
    passes: int = 2,
) -> RateModel:
    """Fit the model by backfitting: update one factor at a time while holding the others fixed.

    Each level gets ``prior`` pseudo-successes and as many pseudo-failures, which shrink its effect
    towards zero. List low-cardinality factors first. Correlated factors need more ``passes`` to
    converge.
    """
    counts = df.groupBy(*factors).agg(
        F.sum(as_column(successes).cast("double")).alias("_hits"),
        F.sum(as_column(trials).cast("double")).alias("_tries"),
    )
    with cached(counts):
        num_successes, num_trials = counts.agg(total("_hits"), total("_tries")).first()
        model = RateModel(
            math.log((num_successes + 1) / (num_trials - num_successes + 1)), {}
        )
        for factor in [*factors] * passes:
            effects = reliable_checkpoint(_update_effects(model, counts, factor, prior))
            model = RateModel(model.intercept, {**model.effects, factor: effects})
    return model


def _update_effects(
    model: RateModel, counts: DataFrame, factor: str, prior: float
) -> DataFrame:
    """Update each level's effect by the difference between its observed and predicted log-odds.

    Unlike a Newton step, this cannot overshoot badly from a poor initial value. It undershoots
    when predicted rates vary within a level, so the step is scaled up to compensate, by at most
    ``_MAX_STEP_SCALE``.
    """
    rate, trials = col("rate"), col("_tries")
    effect = F.max(f"{factor}_effect") if factor in model.effects else lit(0.0)

    def smoothed_mean(value: Column, prior_mean: Column | float) -> Column:
        return (F.sum(value) + 2 * prior * prior_mean) / (F.sum(trials) + 2 * prior)

    def variance(probability: Column) -> Column:
        return probability * (1 - probability)

    observed = smoothed_mean(col("_hits"), 0.5)
    predicted = smoothed_mean(trials * rate, _sigmoid(effect))
    residual = log(observed / (1 - observed)) - log(predicted / (1 - predicted))
    step_scale = variance(predicted) / smoothed_mean(
        trials * variance(rate), variance(_sigmoid(effect))
    )
    by_level = model.explain(counts).groupBy(col(factor).cast("string").alias("level"))
    return by_level.agg(
        (effect + residual * least(step_scale, lit(_MAX_STEP_SCALE))).alias("effect")
    )


def _sigmoid(log_odds: Column) -> Column:
    clipped = least(greatest(log_odds, lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS))
    return 1 / (1 + exp(-clipped))


def log_loss(
    rate: ColumnOrName, successes: ColumnOrName, trials: ColumnOrName
) -> Column:
    """Return an aggregate expression for the total negative log-likelihood under ``rate``."""
    rate, successes, trials = map(as_column, (rate, successes, trials))
    return total(-successes * log(rate) - (trials - successes) * log1p(-rate))
