"""Planar and spherical distance metrics, and predicates for distance joins.

A space maps ``longitude`` and ``latitude`` to Cartesian *axes*, so that testing a pair takes a few
multiplications, and divides the map into grid cells that serve as join keys. In a pair, the columns
of the second point have the prefix ``other_``.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from platemap.functions.businesses import COORDINATE_COLUMNS
from platemap.functions.geodesy import EARTH_RADIUS_M, ground_distance
from platemap.functions.sql import array, double, squared

PAIR_DISTANCE_M = ground_distance(
    *COORDINATE_COLUMNS, "other_longitude", "other_latitude"
)

# The search radius is just under half a cell, so a search intersects at most 2 x 2 cells.
_MAX_RADIUS_IN_CELLS = 0.49999
_LOOKUP_RADIUS_IN_CELLS = 0.499999
_MIN_CELL_DEGREES = 1e-6

# Per-axis deltas from a query point to another point, and to a box's nearest and farthest points.
_PAIR_AXIS_DELTA = "other_{axis} - {axis}"
_MIN_BOX_AXIS_DELTA = "greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0D)"
_MAX_BOX_AXIS_DELTA = "greatest({axis} - low_{axis}, high_{axis} - {axis})"


class MetricSpace(ABC):
    """A distance metric and its grid index."""

    units_per_degree: float

    @abstractmethod
    def axes(self, prefix: str = "") -> dict[str, str]:
        """Return the Cartesian coordinates of the point whose columns start with ``prefix``."""

    @abstractmethod
    def straight(self, distance: str) -> str:
        """Convert ``distance`` to a Euclidean distance in Cartesian coordinates."""

    @abstractmethod
    def _grid_column(self, row: str, cell_size: str, offset: str) -> str:
        """Return the point's column in a grid row, shifted ``offset`` cells east."""

    @abstractmethod
    def snapped(self, tolerance: float) -> dict[str, str]:
        """Snap ``longitude`` and ``latitude`` to a grid, moving less than ``tolerance``."""

    def length_squared(self, delta_template: str) -> str:
        """Sum the squares of ``delta_template``, substituting each axis for ``{axis}``."""
        return (
            "("
            + " + ".join(squared(delta_template.format(axis=a)) for a in self.axes())
            + ")"
        )

    def cell_side(self, distance: float) -> float:
        """Return the grid cell size, in degrees, for searches up to ``distance``."""
        return max(
            distance / self.units_per_degree / _MAX_RADIUS_IN_CELLS, _MIN_CELL_DEGREES
        )

    def cell(
        self,
        cell_size: str,
        group_keys: Sequence[str] = (),
        y_offset: str = "0D",
        x_offset: str = "0D",
    ) -> str:
        """Hash the point's grid cell to a join key. Keys may collide, so pairs must be verified."""
        row = f"floor(latitude / {cell_size} + {y_offset})"
        return f"xxhash64({', '.join([*group_keys, row, self._grid_column(row, cell_size, x_offset)])})"

    def cells_around(
        self, cell_size: str, group_keys: Sequence[str] = (), bound: str | None = None
    ) -> str:
        """Return the join keys of all cells that a search from the point can intersect.

        An upper ``bound`` on the Euclidean distance may reduce the number of cells.
        """
        offsets = [double(-_LOOKUP_RADIUS_IN_CELLS), double(_LOOKUP_RADIUS_IN_CELLS)]
        if bound:
            max_radius = self.straight(
                f"{cell_size} * {double(_MAX_RADIUS_IN_CELLS * self.units_per_degree)}"
            )
            offsets = [
                f"{offset} * least({bound} / ({max_radius}), 1D)" for offset in offsets
            ]
        keys = (
            self.cell(cell_size, group_keys, dy, dx) for dy in offsets for dx in offsets
        )
        return f"array_distinct({array(keys)})"


class _PlanarSpace(MetricSpace):
    """Longitude and latitude as planar coordinates; distances are in degrees."""

    units_per_degree = 1.0

    def axes(self, prefix: str = "") -> dict[str, str]:
        return {f"{prefix}px": f"{prefix}longitude", f"{prefix}py": f"{prefix}latitude"}

    def straight(self, distance: str) -> str:
        return distance

    def _grid_column(self, row: str, cell_size: str, offset: str) -> str:
        return f"floor(longitude / {cell_size} + {offset})"

    def snapped(self, tolerance: float) -> dict[str, str]:
        step = double(tolerance * 1.41)
        return {name: f"rint({name} / {step}) * {step}" for name in COORDINATE_COLUMNS}


class _SphericalSpace(MetricSpace):
    """Great-circle distances in metres. Grid rows wrap, and have fewer cells near the poles."""

    units_per_degree = math.radians(EARTH_RADIUS_M)

    def axes(self, prefix: str = "") -> dict[str, str]:
        lon = f"radians({prefix}longitude)"
        lat = f"radians({prefix}latitude)"
        radius = double(EARTH_RADIUS_M)
        return {
            f"{prefix}px": f"{radius} * cos({lat}) * cos({lon})",
            f"{prefix}py": f"{radius} * cos({lat}) * sin({lon})",
            f"{prefix}pz": f"{radius} * sin({lat})",
        }

    def straight(self, distance: str) -> str:
        diameter = double(2 * EARTH_RADIUS_M)
        return f"({diameter} * sin(least({distance} / {diameter}, pi() / 2)))"

    def _grid_column(self, row: str, cell_size: str, offset: str) -> str:
        max_latitude = f"least((abs({row} + 0.5D) + 1) * {cell_size}, 90D)"
        num_columns = (
            f"greatest(floor(360 * cos(radians({max_latitude})) / {cell_size}), 1)"
        )
        return f"pmod(floor((longitude / 360 + 0.5D) * {num_columns} + {offset}), {num_columns})"

    def snapped(self, tolerance: float) -> dict[str, str]:
        step = double(90 / math.ceil(90 * self.units_per_degree / (tolerance * 1.41)))
        row = f"rint(latitude / {step})"
        min_latitude = f"greatest(abs({row}) - 0.5D, 0D) * {step}"
        width = f"({step} / cos(radians({min_latitude})))"
        return {
            "longitude": f"rint(longitude / {width}) * {width}",
            "latitude": f"{row} * {step}",
        }


PLANE = _PlanarSpace()
SPHERE = _SphericalSpace()


@dataclass(frozen=True)
class Neighbourhood:
    """The criteria that define a query point's neighbours. All limits are inclusive.

    Attributes:
        space: the distance metric.
        distance: the maximum search radius across all query points.
        own_distance: an expression for the search radius, if it varies by query point.
        band: an additional limit, in degrees, on the difference in longitude and in latitude.
        rings: ascending inner radii that divide the search area into rings indexed from 0.
    """

    space: MetricSpace
    distance: float
    own_distance: str | None = None
    band: float | None = None
    rings: tuple[float, ...] = ()

    def __post_init__(self):
        if self.distance < 0:
            raise ValueError(f"a distance cannot be negative: {self.distance}")

    def cell_side(self) -> float:
        """Return the grid cell size, in degrees, for joining query points to their neighbours."""
        distance = self.distance
        if self.band is not None:
            distance = min(
                distance, math.sqrt(2) * self.band * self.space.units_per_degree
            )
        return self.space.cell_side(distance)

    def straight(self) -> str:
        """Return the query point's search radius as a Euclidean distance."""
        return self.space.straight(self.own_distance or double(self.distance))

    def locality(self) -> str:
        """Build a sort key that usually places neighbours in the same range of rows."""
        return f"floor(latitude / {double(128 * self.cell_side())}) * 360 + longitude"

    def around(self, xmin: str, xmax: str, ymin: str, ymax: str) -> str:
        """Check whether a point may be a neighbour of any point in a bounding box.

        For a constant box this folds to simple range predicates, which are pushed down to the scan.
        """
        if self.band is not None:
            lat_margin = lon_margin = double(self.band + _MIN_CELL_DEGREES)
            crosses_antimeridian = "false"
        else:
            lat_margin = double(
                self.distance / self.space.units_per_degree + _MIN_CELL_DEGREES
            )
            max_latitude = (
                f"least(greatest(abs({ymin}), abs({ymax})) + {lat_margin}, 90D)"
            )
            lon_margin = f"{lat_margin} / cos(radians({max_latitude}))"
            crosses_antimeridian = (
                f"{xmin} - {lon_margin} < -180 OR {xmax} + {lon_margin} > 180"
            )
        return (
            f"latitude >= {ymin} - {lat_margin} AND latitude <= {ymax} + {lat_margin}"
            f" AND ({crosses_antimeridian} OR longitude >= {xmin} - {lon_margin} AND longitude <= {xmax} + {lon_margin})"
        )

    def holds(self) -> str:
        """Check whether the ``other_`` point is a neighbour."""
        return self._test(_PAIR_AXIS_DELTA, "other_", "other_")

    def ring(self) -> str:
        """Return the ring index of the ``other_`` point."""
        return self._ring(_PAIR_AXIS_DELTA)

    def covers_box(self) -> str:
        """Check whether the whole box from ``low_`` to ``high_`` is in range and in one ring."""
        in_range = self._test(_MAX_BOX_AXIS_DELTA, "low_", "high_")
        return (
            f"({in_range} AND {self._ring(_MIN_BOX_AXIS_DELTA)} = {self.ring_of_box()})"
        )

    def ring_of_box(self) -> str:
        """Return the ring index of a box that satisfies ``covers_box``."""
        return self._ring(_MAX_BOX_AXIS_DELTA)

    def touches_box(self) -> str:
        """Check whether the box from ``low_`` to ``high_`` may contain a neighbour."""
        return self._test(_MIN_BOX_AXIS_DELTA, "high_", "low_")

    def _ring(self, delta_template: str) -> str:
        distance_sq = self.space.length_squared(delta_template)
        limits = (squared(self.space.straight(double(radius))) for radius in self.rings)
        return f"({' + '.join(['0', *(f'int({distance_sq} > {limit})' for limit in limits)])})"

    def _test(self, delta_template: str, ge_prefix: str, le_prefix: str) -> str:
        predicates = [
            f"{self.space.length_squared(delta_template)} <= {squared(self.straight())}"
        ]
        if self.band is not None:
            band = double(self.band)
            predicates += [
                f"{ge_prefix}{name} >= {name} - {band}" for name in COORDINATE_COLUMNS
            ]
            predicates += [
                f"{le_prefix}{name} <= {name} + {band}" for name in COORDINATE_COLUMNS
            ]
        return "(" + " AND ".join(predicates) + ")"
