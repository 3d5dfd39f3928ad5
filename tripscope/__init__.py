"""tripscope: customer features and segmentation for a travel booking site, on Spark.

The library turns the raw visit log, customer profiles and flight and hotel bookings
into one row per active customer (52 behaviour features, three rule-based labels and
five value scores), explores those features, and finds data-driven segments with
MLlib principal components and k-means. Every step is a DataFrame function, so the
whole job is one Catalyst plan per output table and runs unchanged on a cluster.
"""

from tripscope.config import SegmentationConfig

__all__ = ["SegmentationConfig"]
