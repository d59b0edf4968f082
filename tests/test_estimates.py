"""Test that estimates and samples stay within their stated error bounds."""

import numpy as np
import pytest

from platemap.functions.businesses import HAS_VALID_POINT
from platemap.plans import points
from platemap.queries import sites
from platemap.queries.common import read_establishments


def test_density_breaks_have_at_most_one_percent_rank_error(spark, medium_dir):
    cells = sites.hex_cell_features(spark, medium_dir).toPandas()
    breaks = sites.approx_density_breaks(spark, medium_dir).collect()
    assert len(breaks) == 7 * 4
    for feature, pct, n_cells, value in breaks:
        assert n_cells == len(cells) and (cells[feature] == value).any()
        assert (cells[feature] < value).mean() <= pct / 100 + 0.01
        assert (cells[feature] <= value).mean() >= pct / 100 - 0.01


def test_map_sample_is_deterministic_and_representative(spark, medium_dir):
    valid_df = read_establishments(spark, medium_dir).where(HAS_VALID_POINT)
    sample = points.map_point_sample(valid_df).toPandas()
    repartitioned_sample = points.map_point_sample(
        valid_df.repartition(5, "businessname")
    ).toPandas()
    assert set(sample["id"]) == set(repartitioned_sample["id"])

    population = valid_df.toPandas()
    tile_keys = [np.floor(population[axis] * 100) for axis in ("longitude", "latitude")]
    tile_counts = population.groupby(tile_keys).size()
    weights_by_tile = sample.groupby(["tile_x", "tile_y"])["weight"]
    assert weights_by_tile.size().tolist() == tile_counts.clip(upper=10).tolist()
    assert weights_by_tile.sum().tolist() == pytest.approx(tile_counts.tolist())
    sampled_businesses = sample.merge(population, on="id")
    low_rating_share = np.average(
        sampled_businesses["ratingvalue"] <= 3, weights=sampled_businesses["weight"]
    )
    assert low_rating_share == pytest.approx(
        (population["ratingvalue"] <= 3).mean(), abs=0.05
    )
