"""Tests for site scoring and site selection."""

import numpy as np
import pytest

from platemap.functions import scorecard
from platemap.functions.features import FEATURES, RESTAURANT
from platemap.functions.scorecard import Scorecard, Segment
from platemap.plans import site_choice, sites
from platemap.schemas import ESTABLISHMENTS
from tests import brute_force
from tests.building import make_business, make_df
from tests.comparing import assert_same_rows

SEGMENT_SPECS = [
    ("nb_retail_big", "lt", 10.0, 0.0, 0.0),
    ("nb_retail_big", "le", 10.0, 0.0, 0.0625),
    ("nb_retail_big", "else", None, 0.0, -0.03125),
    ("nb_restaurant", "le", 128.0, 0.0078125, -0.25),
    ("nb_restaurant", "else", None, 0.0, 0.75),
    ("avg_bar", "null", None, 9.0, -0.015625),
    ("avg_bar", "le", 4.0, 0.0, 0.0),
    ("avg_bar", "else", None, 0.0, 0.03125),
]
MODEL = Scorecard(
    Segment(n, name, 0, *spec) for n, (name, *spec) in enumerate(SEGMENT_SPECS)
)


@pytest.mark.parametrize("inlined", [len(SEGMENT_SPECS), 0])
def test_scoring_uses_first_matching_segment_and_grades_by_raw_score(
    spark, monkeypatch, inlined
):
    monkeypatch.setattr(scorecard, "INLINE_SEGMENTS", inlined)
    cases = [
        (0, 0, None, -0.265625, None),
        (9, 44, 4.0, 0.09375, None),
        (9, 45, 4.0, 0.1015625, 3.0),
        (10, 64, 4.5, 0.34375, 5.0),
        (11, 500, 3.0, 0.71875, 9.0),
        (10, 500, 5.0, 0.84375, 9.0),
    ]
    rows = [
        dict(zip(("nb_retail_big", "nb_restaurant", "avg_bar"), case)) for case in cases
    ]
    model = Scorecard.from_table(MODEL.to_table(spark))
    scored_df = sites.with_scores(
        make_df(spark, dict.fromkeys(FEATURES, "double"), rows), model
    )
    assert scored_df.select("raw_score", "site_score").collect() == [
        case[3:] for case in cases
    ]


def test_scoring_supports_model_with_6000_segments(spark, as_if_huge):
    segments = [
        Segment(n, "nb_bar", n, "lt", n + 1.0, 0.0, n / 8192) for n in range(6000)
    ]
    model = Scorecard.from_table(Scorecard(segments).to_table(spark))
    rows = [{"nb_bar": n} for n in (0, 4096, 6000)]
    cells_df = make_df(spark, dict.fromkeys(FEATURES, "double"), rows)
    scored_df = sites.with_scores(cells_df, model).select("nb_bar", "raw_score")
    assert dict(scored_df.collect()) == {0: 0, 4096: 0.5, 6000: 0}


@pytest.mark.parametrize("true_to_ground", [False, True])
def test_each_business_is_within_its_assigned_hex_cell(spark, true_to_ground):
    points = np.random.default_rng(6).uniform((0, 52), (0.03, 52.02), (300, 2))
    rows = [make_business(n, *coords) for n, coords in enumerate(points.tolist())]
    viewport_wkt = "POLYGON((0 52, 0.03 52, 0.03 52.02, 0 52.02, 0 52))"
    grid = sites.SiteGrid(
        make_df(spark, ESTABLISHMENTS, rows), viewport_wkt, 200, true_to_ground
    )
    assigned_rows = (
        grid.assigned().join(sites.hex_cell_shapes(grid), "cell_id").collect()
    )
    assert len(assigned_rows) == len(points)
    for row in assigned_rows:
        (ring,) = brute_force.parse_rings(row.shape)
        assert len(ring) == 7 and brute_force.signed_area_km2(ring) == pytest.approx(
            row.area_km2
        )
        assert brute_force.distance_to_region([ring], points[[row.id]]) < 1e-12
        assert (row.area_km2 == pytest.approx(0.1039, rel=0.01)) == true_to_ground


def test_spaced_selection_matches_sequential_greedy_algorithm(spark):
    rng = np.random.default_rng(9)
    centres = rng.uniform(50, 50.04, (200, 2))
    scores = rng.integers(2, 6, 200) / 10
    conflicts = brute_force.ground_distances(centres, centres) <= 500
    selected, expected = [], []
    for cell in sorted(range(200), key=lambda cell: (-scores[cell], cell)):
        blocker = next((other for other in selected if conflicts[cell, other]), None)
        selected += [cell] if blocker is None else []
        expected.append((cell, blocker is None, blocker))
    double_cols = dict.fromkeys(["raw_score", "centre_lon", "centre_lat"], "double")
    noisy_scores = scores + rng.normal(0, 1e-13, 200)
    rows = zip(range(200), noisy_scores, *centres.T)
    cells_df = make_df(spark, {"cell_id": "bigint", **double_cols}, rows)
    assert_same_rows(site_choice.spaced_site_selection(cells_df).collect(), expected)


def test_zones_merge_only_adjacent_hex_cells(spark):
    bigint_cols = dict.fromkeys(
        ["cell_id", "cell_row", "cell_col", "n_businesses"], "bigint"
    )
    cells = [
        (1, 0, 0, 6, 3.0),
        (2, 0, 1, 7, 5.0),
        (12, 1, 1, 8, 5.0),
        (23, 2, 2, 9, 4.0),
    ]
    cells += [(21, 2, 0, 6, 9.0), (4, 0, 3, 6, 3.0)]
    zones_df = site_choice.site_zones(
        make_df(spark, {**bigint_cols, "site_score": "double"}, cells)
    )
    assert_same_rows(
        zones_df.collect(), [(1, 4, 30, 5.0, 2), (21, 1, 6, 9.0, 21), (4, 1, 6, 3.0, 4)]
    )


def test_scorecard_lift_matches_hand_computed_values(spark):
    """Of four hex cells, both restaurant cells and one of the other two contain a chain store."""
    cell_specs = [
        (RESTAURANT, "Tavo A"),
        (RESTAURANT, "Tavo B"),
        (None, "Tavo C"),
        (None, "Shop"),
    ]
    rows = [
        make_business(100 * n + k, n / 10, 0.5, name, business_type)
        for n, (business_type, name) in enumerate(cell_specs)
        for k in range(20)
    ]
    grid = sites.SiteGrid(
        make_df(spark, ESTABLISHMENTS, rows), "POLYGON((0 0, 1 0, 1 1, 0 0))"
    )
    expected = [(9, 2, 2, 1.0, 4 / 3, 2 / 3), (0, 2, 1, 0.5, 2 / 3, 1.0)]
    assert_same_rows(sites.scorecard_lift(grid, MODEL).collect(), expected)
