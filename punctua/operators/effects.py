"""Additive models over categorical columns, fitted one factor at a time.

A model is a baseline ``score`` plus one effect per factor. Each factor is fitted to the residuals
of the earlier ones in a single aggregation. Effects are stored in DataFrames and applied by joins,
so factors can have arbitrarily high cardinality.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, log

from punctua.operators.lookups import join_null_safe
from punctua.scratch import materialize

SCORE_COL = "score"


@dataclass(frozen=True)
class Factor:
    """Categorical columns with one effect per combination of values, including nulls.

    ``prior`` is the shrinkage strength: the sample weight at which an effect is halved. It prevents
    overfitting on rare levels.
    """

    columns: tuple[str, ...]
    prior: float


@dataclass(frozen=True)
class EffectsModel:
    """Fitted factors, each with its table of effects."""

    tables: tuple[tuple[Factor, DataFrame], ...] = ()

    def added_to(self, df: DataFrame) -> DataFrame:
        """Add the fitted effects to each row's ``score``. Levels unseen in training add zero."""
        for factor, effects in self.tables:
            updated_score = col(SCORE_COL) + coalesce("_effect", lit(0.0))
            joined = join_null_safe(df, effects, factor.columns, "left")
            df = joined.withColumn(SCORE_COL, updated_score).drop("_effect")
        return df

    def extended(
        self,
        train_df: DataFrame,
        factors: Sequence[Factor],
        step: Callable[[float], Column],
    ) -> EffectsModel:
        """Fit additional factors. ``step`` maps a prior to the aggregate for a level's effect."""
        model = self
        for factor in factors:
            by_level = model.added_to(train_df).groupBy(*factor.columns)
            effects = materialize(by_level.agg(step(factor.prior).alias("_effect")))
            model = EffectsModel((*model.tables, (factor, effects)))
        return model


def mean_step(target_col: str) -> Callable[[float], Column]:
    """Return a fitting step for a score that predicts ``target_col``: the shrunken mean residual."""
    return lambda prior: F.sum(col(target_col) - col(SCORE_COL)) / (
        F.count(target_col) + prior
    )


def score_to_probability() -> Column:
    """Convert the log-odds score to a probability."""
    return 1 / (1 + exp(-col(SCORE_COL)))


def log_odds_step(successes_col: str, trials_col: str) -> Callable[[float], Column]:
    """Return a log-odds fitting step: the shrunken log ratio of observed to expected odds."""
    observed = F.sum(successes_col)
    expected = F.sum(col(trials_col) * score_to_probability())

    def log_odds(count: Column, prior: float) -> Column:
        return log((count + prior) / (F.sum(trials_col) - count + prior))

    return lambda prior: log_odds(observed, prior) - log_odds(expected, prior)
