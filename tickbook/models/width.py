"""Predict an option's quote width with a model trained across all funds."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.functions.numeric import double, is_finite
from tickbook.models.saving import SavedModel
from tickbook.operators.picks import deduplicate_quotes

PREDICTORS = ("price", "vega", "volatility")
TARGET = "market_width"
COLLINEARITY_TOLERANCE = 1e-12


def select_width_features(ticks: DataFrame) -> DataFrame:
    """Deduplicate quotes and keep those whose width and predictors are finite."""
    return deduplicate_quotes(ticks, *PREDICTORS, TARGET).where(
        is_finite(*PREDICTORS, TARGET)
    )


@dataclass(frozen=True)
class WidthModel(SavedModel):
    """A linear regression model. Fund is not a feature, so it also applies to unseen funds."""

    intercept: float
    slopes: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame) -> "WidthModel":
        """Fit by least squares, using means and covariances computed in a single pass.

        Empty input gives a model that always predicts zero.
        """
        columns = (*PREDICTORS, TARGET)
        covariances = (
            F.covar_pop(left, right) for left in PREDICTORS for right in columns
        )
        means, moments = df.agg(
            F.array(*map(F.avg, columns)), F.array(*covariances)
        ).first()
        if means[-1] is None:
            return cls(0.0, {})
        moments = np.reshape(moments, (len(PREDICTORS), len(columns)))
        scale = np.sqrt(moments.diagonal())
        scale[scale == 0] = 1
        correlations = moments[:, :-1] / np.outer(scale, scale)
        slopes = (
            np.linalg.lstsq(
                correlations, moments[:, -1] / scale, COLLINEARITY_TOLERANCE
            )[0]
            / scale
        )
        intercept = float(means[-1] - slopes @ means[:-1])
        return cls(intercept, dict(zip(PREDICTORS, slopes.tolist(), strict=True)))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted_width`` column, floored at zero."""
        terms = (slope * double(name) for name, slope in self.slopes.items())
        width = sum(terms, F.lit(self.intercept))
        return df.withColumn("predicted_width", F.greatest(width, F.lit(0.0)))
