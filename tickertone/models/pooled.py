"""A linear price model pooled across all tickers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickertone.functions import named_columns
from tickertone.functions.numbers import unscale
from tickertone.operators.features import PRICE, FeatureSpec


@dataclass(frozen=True)
class PooledLinear:
    """A linear model whose coefficients are the intercept, then one weight per step and feature."""

    design: FeatureSpec
    coefficients: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame, feature_spec: FeatureSpec) -> PooledLinear:
        """Compute the exact least-squares fit to scaled samples in a single pass.

        Spark aggregates the normal equations, whose size depends only on the feature spec. Solving
        by pseudo-inverse handles constant or collinear features and underdetermined systems.
        """
        n_coefs = 1 + feature_spec.steps * len(feature_spec.features)
        vectors = samples.selectExpr(
            "concat(array(1D), flatten(inputs), array(scaled_target)) AS x"
        )
        sums = ", ".join(f"sum(factor * x[{j}])" for j in range(n_coefs + 1))
        equations = (
            vectors.selectExpr(
                "x", f"posexplode(slice(x, 1, {n_coefs})) AS (i, factor)"
            )
            .groupBy("i")
            .agg(*named_columns(sums=f"array({sums})"))
        )
        system = np.zeros((n_coefs, n_coefs + 1))
        for equation in equations.take(n_coefs):
            system[equation.i] = equation.sums
        solution = np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=1e-14)[0]
        return cls(feature_spec, tuple(solution.tolist()))

    def predict(self, samples: DataFrame) -> DataFrame:
        """Add a ``predicted`` column, converted back to each ticker's original price scale."""
        intercept, *weights = self.coefficients
        n_features = len(self.design.features)
        products = (
            f"{w!r}D * inputs[{i // n_features}][{i % n_features}]"
            for i, w in enumerate(weights)
        )
        prediction_expr = " + ".join([f"{intercept!r}D", *products])
        return samples.selectExpr(
            "*", f"{unscale(PRICE, prediction_expr)} AS predicted"
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients as rows of ``term``, ``step`` (1 is the oldest) and ``weight``."""
        features = self.design.features
        steps = range(1, self.design.steps + 1)
        columns = {
            "term": ["intercept", *features * len(steps)],
            "step": [None, *(step for step in steps for _ in features)],
            "weight": self.coefficients,
        }
        return spark.createDataFrame(
            pa.table(columns), "term string, step int, weight double"
        )
