"""Regression models over a few numeric features plus one feature that sums any number of categorical effects.

Models are fitted by iteratively reweighted least squares, with one aggregation per iteration. A small ridge penalty
towards the initial coefficients keeps every fit well posed, for any number of rows and even for a constant label.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement
from typing import ClassVar, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.errors import TidemarkError
from tidemark.models.effects import MEDIAN_ACCURACY, CategoryEffects
from tidemark.sources.files import HadoopFileSystem
from tidemark.sources.scratch import temporary_tables

RIDGE_PENALTY = 0.01
TOLERANCE = 1e-3
MAX_ITERATIONS = 200
# The scale, in median absolute residuals, at which Cauchy loss is 95% as efficient as least squares on normal errors.
CAUCHY_SCALE = 3.54
MIN_SCALE = 0.01

Loss = Callable[[Column, Column], tuple[Column, Column]]
"""Maps a row's label and score to its weight and the negative gradient of the loss with respect to the score."""


@dataclass(frozen=True)
class _Regression(ABC):
    """Base class for regressions on the sum of categorical effects and on numeric features.

    ``scales`` holds each numeric feature's median and spread in the training data. Nulls are imputed with the median.
    Scaled features saturate through tanh, so outliers neither dominate the fit nor produce extreme predictions.
    """

    effects: CategoryEffects
    scales: Mapping[str, Sequence[float]]
    coefficients: Sequence[float] = ()

    robust: ClassVar[bool]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label_col: str,
        factors: Sequence[Sequence[str]],
        numeric_cols: Sequence[str],
        path: str,
    ) -> Self:
        """Fit on ``train_df``, which is read several times, and save the model to ``path``."""
        effects = CategoryEffects.fit(
            train_df, label_col, factors, f"{path}/effects", robust=cls.robust
        )
        model = cls(effects, _fit_feature_scales(train_df, numeric_cols))
        features = {
            f"x{index}": feature for index, feature in enumerate(model._features())
        }
        features_df = (
            effects.predict(train_df, "_effects")
            .withColumns(features)
            .select(*features, F.col(label_col).alias("y"))
        )
        with temporary_tables(train_df.sparkSession) as materialize:
            model = replace(
                model, coefficients=model._solve(materialize(features_df).read())
            )
        metadata = {"scales": model.scales, "coefficients": model.coefficients}
        HadoopFileSystem(train_df.sparkSession, path).create_text(
            f"{path}/model.json", json.dumps(metadata)
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model saved by ``fit``."""
        metadata = json.loads(
            HadoopFileSystem(spark, path).read_text(f"{path}/model.json")
        )
        return cls(CategoryEffects.load(spark, f"{path}/effects"), **metadata)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. It is never null."""
        prediction = self._from_score(
            _linear_predictor(self.coefficients, self._features())
        )
        return self.effects.predict(df, "_effects").select(
            *df.columns, prediction.alias(output_col)
        )

    def _features(self) -> list[Column]:
        scaled_features = [
            F.tanh((F.col(name) - centre) / spread)
            for name, (centre, spread) in self.scales.items()
        ]
        imputed_features = [
            F.zeroifnull(F.nanvl(feature, F.lit(0.0))) for feature in scaled_features
        ]
        return [F.lit(1.0), F.col("_effects") - self.effects.base, *imputed_features]

    @abstractmethod
    def _solve(self, df: DataFrame) -> list[float]:
        """Solve for the coefficients. ``df`` contains the feature columns followed by the label ``y``."""

    @staticmethod
    @abstractmethod
    def _from_score(score: Column) -> Column:
        """Apply the inverse link function to convert the linear predictor to a prediction."""


class LinearModel(_Regression):
    """Predicts an amount or its logarithm, using Cauchy loss to downweight rows with large residuals."""

    robust = True

    def _solve(self, df: DataFrame) -> list[float]:
        initial_coefficients = [self.effects.base, 1.0, *[0.0] * len(self.scales)]
        abs_residual = F.abs(
            F.col("y")
            - _linear_predictor(initial_coefficients, [*map(F.col, df.columns[:-1])])
        )
        median_abs_residual = (
            df.agg(F.percentile_approx(abs_residual, 0.5, MEDIAN_ACCURACY)).collect()[
                0
            ][0]
            or 0.0
        )
        scale = max(CAUCHY_SCALE * median_abs_residual, MIN_SCALE)

        def cauchy_loss(label: Column, score: Column) -> tuple[Column, Column]:
            weight = 1 / (1 + F.pow((label - score) / scale, 2))
            return weight, weight * (label - score)

        return _reweighted_least_squares(df, initial_coefficients, cauchy_loss)

    @staticmethod
    def _from_score(score: Column) -> Column:
        return score


class LogisticModel(_Regression):
    """Predicts the probability that a binary (0/1) label is 1. Predicts 0.5 if the training data was empty."""

    robust = False

    def _solve(self, df: DataFrame) -> list[float]:
        def log_loss(label: Column, score: Column) -> tuple[Column, Column]:
            probability = self._from_score(score)
            return probability * (1 - probability), label - probability

        return _reweighted_least_squares(df, [0.0] * (2 + len(self.scales)), log_loss)

    @staticmethod
    def _from_score(score: Column) -> Column:
        return 1 / (1 + F.exp(-score))


def _fit_feature_scales(
    train_df: DataFrame, numeric_cols: Sequence[str]
) -> dict[str, list[float]]:
    """Return each column's median and spread, ``2 * (p95 - p5)``, omitting columns with no spread."""
    columns = (F.col(name).cast("double") for name in numeric_cols)
    quantile_exprs = [
        F.percentile_approx(column, [0.05, 0.5, 0.95], MEDIAN_ACCURACY)
        for column in columns
    ]
    column_quantiles = zip(
        numeric_cols,
        train_df.agg(F.array(*quantile_exprs), F.count("*")).collect()[0][0],
        strict=True,
    )
    return {
        name: [q[1], 2 * (q[2] - q[0])]
        for name, q in column_quantiles
        if q and q[0] < q[2]
    }


def _linear_predictor(
    coefficients: Sequence[float], features: Sequence[Column]
) -> Column:
    return sum(
        feature * coefficient
        for coefficient, feature in zip(coefficients, features, strict=True)
    )


def _reweighted_least_squares(
    df: DataFrame, initial_coefficients: Sequence[float], loss: Loss
) -> list[float]:
    feature_cols = df.columns[:-1]
    coefficients = np.array(initial_coefficients)
    gradient_exprs = [f"sum(pull * {name})" for name in feature_cols]
    hessian_exprs = [
        f"sum(weight * {left} * {right})"
        for left, right in combinations_with_replacement(feature_cols, 2)
    ]
    for _ in range(MAX_ITERATIONS):
        weight, pseudo_residual = loss(
            F.col("y"),
            _linear_predictor(coefficients.tolist(), [*map(F.col, feature_cols)]),
        )
        sums = (
            df.withColumns({"weight": weight, "pull": pseudo_residual})
            .selectExpr(*gradient_exprs, *hessian_exprs)
            .collect()[0]
        )
        gradient, upper_triangle = np.split(
            np.array([total or 0.0 for total in sums]), [len(feature_cols)]
        )
        hessian = np.zeros((len(feature_cols), len(feature_cols)))
        hessian[np.triu_indices(len(feature_cols))] = hessian.T[
            np.triu_indices(len(feature_cols))
        ] = upper_triangle
        step = np.linalg.solve(
            hessian + RIDGE_PENALTY * np.eye(len(feature_cols)),
            gradient - RIDGE_PENALTY * (coefficients - initial_coefficients),
        )
        coefficients += step
        if np.abs(step).max() <= TOLERANCE:
            return coefficients.tolist()
    raise TidemarkError(f"the regression did not converge in {MAX_ITERATIONS} passes")
