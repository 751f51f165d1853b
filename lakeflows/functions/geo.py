"""Great-circle trip distance in miles, as the trip reports have always computed it.

The haversine term uses radians throughout, but the earth radius is
``3963 - 13 * sin(lat1)`` with ``lat1`` in degrees handed to ``sin`` as if it were
radians, and ``lat2`` does not enter the radius.  Distances are therefore not
symmetric; historical reports and their checks depend on this exact value, e.g.
(42.178, -82.556) to (42.229, -82.5528) is 3.542615227517951 miles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trip_distance_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    radius = F.lit(3963.0) - F.lit(13.0) * F.sin(lat1)
    d_lat = F.radians(lat2 - lat1)
    d_lon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(d_lat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(d_lon / 2), 2
    )
    c = F.lit(2.0) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))
    return radius * c
