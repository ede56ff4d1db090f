"""Points, bounding boxes and grid cells."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import floor, pmod


@dataclass(frozen=True)
class BoundingBox:
    """A bounding box in degrees. It crosses the antimeridian when ``west > east``."""

    west: float
    south: float
    east: float
    north: float

    def __post_init__(self) -> None:
        if not (-90 <= self.south <= self.north <= 90):
            raise ValueError(
                f"latitudes must rise from south to north within 90 degrees: {self}"
            )
        if not (-180 <= self.west <= 180 and -180 <= self.east <= 180):
            raise ValueError(f"longitudes must lie within 180 degrees: {self}")

    def contains(self, lon: Column, lat: Column) -> Column:
        """Return whether a point lies in the box, edges included."""
        if self.west <= self.east:
            lon_in_range = lon.between(self.west, self.east)
        else:
            lon_in_range = lon.between(self.west, 180) | lon.between(-180, self.east)
        return lon_in_range & lat.between(self.south, self.north)


WORLD = BoundingBox(-180, -90, 180, 90)


def grid_cell(degrees: Column | str, cell_size: int) -> Column:
    """Return the lower bound of the ``cell_size``-degree grid cell containing a coordinate."""
    floored = floor(degrees)
    return (floored - pmod(floored, cell_size)).cast("int")
