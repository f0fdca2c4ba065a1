"""Lightweight regression models fitted with aggregations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    regr_slope,
    try_divide,
    try_multiply,
    try_subtract,
    try_sum,
    zeroifnull,
)

from rillway.operators.joins import enrich
from rillway.storage import materialize


def fit_linear_regression(
    df: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Regress ``y`` on ``x`` by least squares, returning ``n_points``, ``intercept`` and ``slope`` per key.

    Both columns must hold integers. Moments are summed as exact decimals, so a horizontal line has a slope
    of exactly 0 regardless of row order; the calculation falls back to floating point only beyond 38 digits.
    Intercept and slope are null if ``x`` has fewer than two distinct values.
    """
    decimal_x = col(x).cast("decimal(19)")
    decimal_y = col(y).cast("decimal(19)")
    n_points = count("*")

    def scaled_covariance(left: Column, right: Column) -> Column:
        product_of_sums = try_multiply(try_sum(left), try_sum(right))
        sum_of_products = try_multiply(n_points, try_sum(left * right))
        return try_subtract(sum_of_products, product_of_sums).cast("double")

    exact_slope = try_divide(
        scaled_covariance(decimal_x, decimal_y), scaled_covariance(decimal_x, decimal_x)
    )
    slope = coalesce(exact_slope, regr_slope(y, x))
    return df.groupBy(*keys).agg(
        n_points.alias("n_points"),
        (avg(y) - slope * avg(x)).alias("intercept"),
        slope.alias("slope"),
    )


@dataclass(frozen=True)
class MedianPolish:
    """An additive model of medians: an overall ``level`` plus one effect for the value of each factor.

    Medians make it robust to outliers. Effects are stored as DataFrames to support high-cardinality factors.
    """

    level: float | None
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target_col: str,
        factors: Sequence[str],
        damping: float = 0.5,
    ) -> MedianPolish:
        """Fit each factor in turn to the residuals of the preceding factors.

        An effect estimated from ``n`` rows is scaled by ``n / (n + damping)``, which shrinks the effects of
        rare values toward zero.
        """
        model = cls(df.agg(percentile_approx(target_col, 0.5)).first()[0], {})
        residual = col(target_col) - col("_prediction")
        n_rows = count("*")
        for factor in factors:
            predictions_df = model.predict(
                df.where(col(factor).isNotNull()), "_prediction"
            )
            median_bounds = percentile_approx(residual, [0.499, 0.501])
            effect = (
                (median_bounds[0] + median_bounds[1]) / 2 * n_rows / (n_rows + damping)
            )
            effects_df = materialize(
                predictions_df.groupBy(factor).agg(effect.alias("_effect"))
            )
            model = cls(model.level, {**model.effects, factor: effects_df})
        return model

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``.

        Null and unseen factor values have no effect. A model fitted on empty data predicts null.
        """
        df = df.withColumn(output_col, lit(self.level).cast("double"))
        for factor, effects_df in self.effects.items():
            df = enrich(df, effects_df, [factor])
            df = df.withColumn(
                output_col, col(output_col) + zeroifnull("_effect")
            ).drop("_effect")
        return df
