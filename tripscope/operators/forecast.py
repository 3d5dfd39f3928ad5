"""How likely a customer is to book, learned from the customers of an earlier date."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BookingOdds:
    """Log-odds of booking: intercept plus the weighted standardised features. No intercept means nothing was learned."""

    intercept: float | None
    weights: list[float]

    def probability(self, features: Column) -> Column:
        if self.intercept is None:
            return F.lit(None).cast("double")
        if math.isinf(self.intercept):
            return F.lit(float(self.intercept > 0))
        weighted = F.zip_with(features, F.array(*map(F.lit, self.weights)), lambda x, w: x * w)
        return 1 / (1 + F.exp(-F.aggregate(weighted, F.lit(self.intercept), lambda total, x: total + x)))


def fit_booking_odds(examples: DataFrame, penalty: float) -> BookingOdds:
    """Logistic regression on ``features`` (array) and ``booked``: least mean log loss plus ``penalty`` times the squared weights.

    If all customers book, or none, the odds are infinite either way. The search goes on until
    rounding stops it, which the optimiser may log as a failed line search.
    """
    n, booked = examples.agg(F.count(F.lit(1)), F.count_if("booked")).first()
    if booked in (0, n):
        return BookingOdds((math.inf if booked else -math.inf) if n else None, [])
    learner = LogisticRegression(regParam=2 * penalty, standardization=False, tol=1e-15, maxIter=1000)
    model = learner.fit(examples.select(array_to_vector("features").alias("features"), F.col("booked").cast("double").alias("label")))
    return BookingOdds(float(model.intercept), model.coefficients.toArray().tolist())
