"""Synthetic edge-case rows to add to the input tables in tests."""

import math

import pyarrow as pa
import pyarrow.parquet as pq

from platemap.functions.features import BAR, RESTAURANT, SANDWICH_SHOP
from platemap.schemas import INPUT_TABLES
from tests.building import make_business, day

NAMES = [
    None,
    "",
    "  ",
    "TAVO  x",
    "tavo",
    " tavo a",
    "100% a_b\\c",
    "a\nb c",
    "éCLAIR o'hara-ŁÓD",
]
PREFIXES = [
    "%",
    "_",
    "%_%_",
    "1__% a",
    "%\\c",
    "a_b",
    "%a%a%a%a%a%a%a%z",
    "É",
    "(",
    "$",
    "%%ta%",
]
EXTENTS = [
    "POLYGON((-180 -90, 180 -90, 180 90, -180 90, -180 -90))",
    "POLYGON((5 45, 5.02 45.02, 5.02 45, 5 45.02, 5 45))",
    "POLYGON((5 45, 5.004 45, 5.004 45.004, 5 45.004, 5 45))",
    "multipolygon(((4 44,6 44,6 46,4 46,4 44)),((5.003 44.5,7 44.5,7 47,5.003 44.5)))",
    "POLYGON((6 46, 6 46, 6 46, 6 46))",
    "POLYGON((4 44, 7 44, 7 47, 7 44, 4 44))",
    "POLYGON((+.5E1 44., 9 44, 9 49, 5e0 44))",
    "POLYGON Z((0 0 0, 1 0 0, 1 1 0, 0 0 0))",
    "POLYGON((0 0, 1 1, 0 0))",
    "POLYGON((0 0, 181 0, 1 1, 0 0))",
    "POLYGON((0 0, 1 0, 1 1, 0 0)) and more",
]


def _make_businesses() -> list[dict]:
    boundary_points = [
        (180, 10),
        (-180, 10.0004),
        (179.9993, 10),
        (-179.9991, 10.001),
        (0, 90),
    ]
    boundary_points += [
        (120, 89.9991),
        (-61, 89.9996),
        (10, -90),
        (0.0, 0.0),
        (0.001, 0.0),
    ]
    duplicate_points = [(6, 46)] * 25
    collinear_points = [(7 + n * 1e-4, 47) for n in range(40)]
    grid_indices = [
        (i, j)
        for i in range(24)
        for j in range(24)
        if max(abs(i - 11), abs(j - 11)) > 5
    ]
    grid_with_hole = [
        (round(5 + i * 5e-4, 4), round(45 + j * 5e-4, 4)) for i, j in grid_indices
    ]
    specs = [
        (*point, "Tavo Edge", RESTAURANT, 5)
        for point in boundary_points[::2] + duplicate_points[:3]
    ]
    specs += [
        (*point, None, SANDWICH_SHOP, None)
        for point in boundary_points + duplicate_points[:7]
    ]
    hotspot_points = duplicate_points + collinear_points + grid_with_hole
    specs += [(*point, "Inn", BAR, n % 4) for n, point in enumerate(hotspot_points)]
    specs += [(*point, "Inn", BAR, 1) for point in 6 * boundary_points[:4]]
    specs += [(5.002, 45.002, name, BAR, -1) for name in NAMES]
    specs += [
        (x, y, "tavo lost", BAR, 0) for x, y in [(math.nan, 1), (1, math.nan), (200, 1)]
    ]
    rows = [make_business(2**40 + n, *spec, url="") for n, spec in enumerate(specs)]
    mismatched_point = {"x": 1e-7, "y": 2.5, "srid": 0}
    return [
        *rows,
        make_business(-1, 5, 45, pt=None),
        make_business(0, 5, 45, pt=mismatched_point),
        make_business(-2),
    ]
