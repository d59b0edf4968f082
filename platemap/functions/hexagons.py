"""Grids of pointy-top hexagons in Web Mercator.

The centres form two interleaved rectangular lattices, the even and the odd rows. A point is
assigned to the nearer of its two lattice centres (Carr et al., 1987), so binning needs no join.
"""

import math
from dataclasses import dataclass

from platemap.functions.geodesy import (
    mercator_y_to_latitude,
    mercator_x_to_longitude,
    mercator_x,
    mercator_y,
)
from platemap.functions.shapes import regular_ring
from platemap.functions.sql import double, squared

CELL_COLUMNS = ("cell_row", "cell_col")

_SQRT3 = double(math.sqrt(3))


def nominal_area_km2(radius_m: str) -> str:
    """Compute the area of a regular hexagon with a circumradius of ``radius_m`` metres."""
    return f"(3 * {_SQRT3} / 2 * {squared(f'{radius_m} / 1000D')})"


def cells_along(length_m: str, radius_m: str) -> str:
    """Count the whole cell diameters that fit in a length, with a minimum of one."""
    return f"greatest(floor({length_m} / (2D * {radius_m})), 1)"


@dataclass(frozen=True)
class HexGrid:
    """A hexagonal grid with a given cell width and a cell centred at ``(x0, y0)``.

    The fields are SQL expressions, so each row of a table can define its own grid.
    """

    x0: str
    y0: str
    width: str

    @staticmethod
    def true_to_ground(xmin: str, ymin: str, ymax: str, radius_m: str) -> "HexGrid":
        """Build a grid from a box's lower left corner, with true cell radius at mid-latitude."""
        width = f"({_SQRT3} * {radius_m} / cos(radians(({ymin} + {ymax}) / 2)))"
        return HexGrid(mercator_x(xmin), mercator_y(ymin), width)

    def reaching(self, xmax: str) -> "NumberedGrid":
        """Return this grid with enough columns to extend to the longitude ``xmax``."""
        width_in_cells = f"ceil(({mercator_x(xmax)} - {self.x0}) / {self.width})"
        return NumberedGrid(self.x0, self.y0, self.width, width_in_cells)

    def widths_east(self) -> str:
        """Compute a point's offset east of the origin, in cell widths."""
        return f"({mercator_x()} - {self.x0}) / {self.width}"

    def cell_columns(self) -> dict[str, str]:
        """Return the columns that derive ``cell_row`` and ``cell_col``, in dependency order."""

        def squared_distance(centre_u: str, centre_v: str) -> str:
            return f"{squared(f'hex_u - {centre_u}')} + 3 * {squared(f'hex_v - {centre_v}')}"

        even_u = "floor(hex_u + 0.5D)"
        even_v = "floor(hex_v + 0.5D)"
        odd_u = "(floor(hex_u) + 0.5D)"
        odd_v = "(floor(hex_v) + 0.5D)"
        return {
            "hex_u": self.widths_east(),
            "hex_v": f"({mercator_y()} - {self.y0}) / ({self.width} * {_SQRT3})",
            "even_row": f"{squared_distance(even_u, even_v)} <= {squared_distance(odd_u, odd_v)}",
            "cell_row": f"IF(even_row, 2 * {even_v}, 2 * floor(hex_v) + 1)",
            "cell_col": f"IF(even_row, {even_u}, floor(hex_u))",
        }

    def centre(self) -> dict[str, str]:
        """Return ``centre_lon`` and ``centre_lat`` of the cell at ``cell_row`` and ``cell_col``."""
        x, y = self._centre_metres()
        return {
            "centre_lon": mercator_x_to_longitude(x),
            "centre_lat": mercator_y_to_latitude(y),
        }

    def ring(self) -> str:
        """Return the boundary, in degrees, of the cell at ``cell_row`` and ``cell_col``."""
        return regular_ring(*self._centre_metres(), f"{self.width} / {_SQRT3}", 6, 30)

    def _centre_metres(self) -> tuple[str, str]:
        return (
            f"({self.x0} + (cell_col + pmod(cell_row, 2) / 2D) * {self.width})",
            f"({self.y0} + cell_row / 2D * {self.width} * {_SQRT3})",
        )


@dataclass(frozen=True)
class NumberedGrid(HexGrid):
    """A grid that is ``across`` cell widths wide, so that its cells can be numbered."""

    across: str

    def cell_id(self) -> str:
        """Return the 1-based cell id in row-major order."""
        return f"cell_row * ({self.across} + 1) + cell_col + 1"


@dataclass(frozen=True)
class FittedGrid(NumberedGrid):
    """A grid scaled so that ``across`` cell widths span exactly from ``x0`` to ``x1``."""

    x1: str

    @staticmethod
    def spanning(x0: str, x1: str, y0: str, width_in_cells: str) -> "FittedGrid":
        """Fit a grid to an extent, using one-metre cells if the extent has zero width."""
        return FittedGrid(
            x0,
            y0,
            f"IF({x1} > {x0}, ({x1} - {x0}) / {width_in_cells}, 1D)",
            width_in_cells,
            x1,
        )

    def widths_east(self) -> str:
        """Compute the offset, keeping it exact at ``x1``, which lies on a cell boundary."""
        at_east_edge = f"{mercator_x()} = {self.x1} AND {self.x1} > {self.x0}"
        return f"IF({at_east_edge}, double({self.across}), {super().widths_east()})"
