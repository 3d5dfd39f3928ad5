"""Parameters of the segmentation: dates, thresholds and clustering defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class SegmentationConfig:
    """Everything the segmentation treats as a fixed choice.

    ``as_of`` replaces the wall clock for ages and tenure so that a run can be repeated.
    ``cohort_start`` is the first visit start that counts towards a customer's features.
    A customer is kept when aged ``min_age`` or more on ``as_of`` and with more than
    ``min_sessions - 1`` counted sessions.
    """

    as_of: dt.date = dt.date(2024, 2, 1)
    cohort_start: dt.datetime = dt.datetime(2023, 1, 5)
    min_age: float = 18.0
    min_sessions: int = 8
    earth_radius_km: float = 6371.0
    # Upper bounds of the booker labels on sessions per kept trip: Rare, Occasional, Frequent.
    booker_bounds: tuple[int, int, int] = (2, 5, 8)
    # Upper bounds of the budget labels on average net spend in dollars: Low, Moderate, High.
    budget_bounds: tuple[int, int, int] = (1000, 2000, 3000)
    # Upper bounds of the flyer labels on flight legs: Rare, Regular, Frequent.
    flyer_bounds: tuple[int, int, int] = (4, 9, 12)
    # Clustering defaults.
    pca_variance: float = 0.9
    k_values: tuple[int, ...] = (2, 3, 4, 5, 6, 7, 8)
    seed: int = 42
    # Further k-means seeds whose assignments are compared with the published one.
    stability_seeds: tuple[int, ...] = (1, 2, 3, 4, 5)
    # Resamples of the customers that the published partition is refitted on.
    bootstrap_draws: int = 50
    histogram_bins: int = 10
    # Dates between which customers' moves from label to label are counted.
    snapshot_dates: tuple[dt.date, ...] = (
        dt.date(2023, 4, 1), dt.date(2023, 5, 1), dt.date(2023, 6, 1), dt.date(2023, 7, 1), dt.date(2023, 8, 1), dt.date(2024, 2, 1),
    )
    # The booking forecast learns from the first month and forecasts the second; the last date ends it.
    forecast_dates: tuple[dt.date, dt.date, dt.date] = (dt.date(2023, 6, 1), dt.date(2023, 7, 1), dt.date(2023, 8, 1))
    forecast_penalty: float = 0.005
    recommended: int = 5  # destinations recommended to each customer


DEFAULT = SegmentationConfig()
