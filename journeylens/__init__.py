"""Behavioural customer segmentation for a travel-booking site, on Spark.

The library turns raw site tables (users, sessions, flights, hotels) into one
behaviour and spend profile per active customer, enriches it with discount
value per geodesic kilometre flown, scales the features, clusters customers
with k-means, reports on the segments and assigns perks.  Every stage is a
function from DataFrames to a DataFrame, so Catalyst plans each job as a
whole.
"""

from journeylens.params import SegmentationParams

__all__ = ["SegmentationParams"]
