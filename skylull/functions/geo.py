"""Geographic coordinates and great-circle distances."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt, when

EARTH_RADIUS_NM = 3440.065


class Position(NamedTuple):
    """A latitude and longitude in degrees."""

    latitude: Column
    longitude: Column

    @classmethod
    def of(cls, endpoint: str) -> "Position":
        """Return the position of a filed flight's 'origin' or 'destination'."""
        return cls(col(f"{endpoint}_latitude"), col(f"{endpoint}_longitude"))

    def is_valid(self) -> Column:
        return self.latitude.between(-90, 90) & self.longitude.between(-180, 180)


def great_circle_nm(start: Position, end: Position) -> Column:
    """Return the haversine distance in nautical miles."""
    lat_term = F.pow(sin(radians(end.latitude - start.latitude) / 2), 2)
    lon_term = F.pow(sin(radians(end.longitude - start.longitude) / 2), 2)
    haversine = (
        lat_term + cos(radians(start.latitude)) * cos(radians(end.latitude)) * lon_term
    )
    # For antipodal points, floating-point error can push the haversine slightly above 1.
    clamped = when(haversine > 1, 1.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_NM * asin(sqrt(clamped))
