"""Tests for loading and refreshing the stored table."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from platemap import schemas
from platemap.plans import quality
from platemap.plans import viewports as viewport_plans
from platemap.queries import serving, viewports
from tests.building import make_business, make_df
from tests.comparing import assert_same_rows


def test_misplaced_geocode_must_exceed_absolute_and_feed_relative_thresholds(spark):
    feeds = {"town": [0, 0.001, 0.002, 0.003, 1], "county": [0, 0.1, 0.2, 0.3, 1]}
    feeds["mall"] = [0, 0, 0.01]
    locations = [
        (url, float(lon)) for url, longitudes in feeds.items() for lon in longitudes
    ]
    rows = [
        make_business(n, lon, 0.0, url=url) for n, (url, lon) in enumerate(locations)
    ]
    (outlier,) = quality.misplaced_geocodes(
        make_df(spark, schemas.ESTABLISHMENTS, rows)
    ).collect()
    assert outlier == pytest.approx((4, "town", 1, 0, 0.998 * 111_195.08, 111.19508))


def test_table_adoption_parses_viewports_once_for_both_stages(
    spark, tmp_path, monkeypatch
):
    parse_calls = []
    original_parse_areas = viewport_plans.parse_areas

    def spy_parse_areas(df, *args, **kwargs):
        parse_calls.append(df)
        return original_parse_areas(df, *args, **kwargs)

    monkeypatch.setattr(viewport_plans, "parse_areas", spy_parse_areas)
    matched_wkt = "POLYGON((0 0, 3 0, 3 3, 0 0))"
    unmatched_wkt = "POLYGON((8 8, 9 8, 9 9, 8 8))"
    extents = [
        (1, matched_wkt),
        (1, matched_wkt),
        (2, matched_wkt),
        (3, unmatched_wkt),
        (4, None),
        (5, ""),
    ]
    tables = {
        "establishments": [
            *[make_business(1, 1.0, 2.0, rating=4, pt=None)] * 2,
            make_business(2),
        ],
        "viewports": [
            {"viewport_id": id, "view_extent": extent} for id, extent in extents
        ],
        "index_pages": [],
        "feed_documents": [],
    }
    for name, rows in tables.items():
        make_df(spark, schemas.INPUT_TABLES[name], rows).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    expected = [("before", id, 2, 0, 8) for id in (1, 1, 2)] + [("before", 3, 0, 0, 0)]
    expected += [("after", id, 2, 2, 8) for id in (1, 1, 2)] + [("after", 3, 0, 0, 0)]
    assert_same_rows(
        serving.adopt_and_serve_table(spark, str(tmp_path)).collect(), expected
    )
    assert len(parse_calls) == 1
