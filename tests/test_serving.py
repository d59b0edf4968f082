"""Tests for serving analyses through SQL functions, published layers and the CLI."""

import pytest

from platemap import schemas
from platemap.functions import scorecard
from platemap.plans import catchments, hotspots, search, sites, sql_functions
from platemap.queries import serving as jobs
from platemap.queries.common import (
    COUNTRY,
    QUADRANTS,
    read_establishments,
    load_site_model,
)
from tests import brute_force
from tests.building import make_business, make_df
from tests.comparing import assert_same_rows

TRIANGLE_WKT = "POLYGON((-19 38, 40.5 38, -19 80, -19 38))"
WEST_WKT = "multipolygon(((-1.9e1 38,.5e1 38 , 5. +65,-19 65,-19 38)))"


def compute_map_layers(df, model):
    """Return (DataFrame, overview metric column) pairs for the three country-wide map layers."""
    return [
        (hotspots.hygiene_hotspots(df, COUNTRY), "cnt"),
        (sites.hex_site_scores(df, COUNTRY, 200, model), "site_score"),
        (catchments.catchment_profile(df, COUNTRY, 200), "total_cnt"),
    ]


def collect_overview_rows(names, results):
    return [
        (name, *row)
        for name, (df, metric_col) in zip(names, results, strict=True)
        for row in df.selectExpr("id", f"double({metric_col})").collect()
    ]


def test_sql_catchment_profile_handles_duplicates_and_nulls(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(sql_functions, "ROWS_PER_SALT", 2)
    businesses = [
        *[make_business(1, 0.0, 50.0, "Tavo A")] * 2,
        make_business(None, -0.0, 50.0, "Tavo B"),
        make_business(2, 0.0005, 50.0, name=None),
        make_business(3, 0.0, 50.0, "Tavo without a point", pt=None),
        make_business(4, name="Tavo without a position"),
        make_business(1, 0.4999, 50.4999, "Tavo just inside"),
        make_business(5, 0.5001, 50.5001, "Tavo just outside"),
        make_business(6, -0.5, 49.5, "Tavo on its own"),
    ]
    businesses = make_df(spark, schemas.ESTABLISHMENTS, businesses)
    warehouse.publish({"shops": businesses})
    sql_functions.register_sql_functions(warehouse, "shops", scorecard.Scorecard([]))

    def collect_totals(radius):
        function_call = (
            f"catchment_profile('POLYGON((-1 49, 2 49, -1 52, -1 49))', {radius})"
        )
        return warehouse.sql(f"SELECT id, total_cnt FROM {function_call}").collect()

    assert_same_rows(collect_totals(100), [(1, 3), (1, 3), (None, 3), (1, 1)])
    assert_same_rows(collect_totals(0), [(1, 2), (1, 2), (None, 2)])
    assert collect_totals(-1) == collect_totals("NULL") == []
    warehouse.publish({"shops": businesses.limit(0)})
    assert collect_totals(100) == []


def test_sql_overview_matches_dataframe_api(spark, small_dir):
    df = read_establishments(spark, small_dir)
    searches = [
        (search.find_businesses(df, prefix), "ratingvalue") for prefix in ("tavo", "")
    ]
    names = "find_businesses find_all hygiene_hotspots hex_site_scores catchment_profile".split()
    expected = collect_overview_rows(
        names, searches + compute_map_layers(df, load_site_model(spark, small_dir))
    )
    assert_same_rows(jobs.sql_table_functions(spark, small_dir).collect(), expected)


def test_shared_sql_functions_match_dataframe_api_for_each_quadrant(spark, small_dir):
    df = read_establishments(spark, small_dir)
    model = load_site_model(spark, small_dir)
    results = {
        ("find_businesses", "all"): (search.find_businesses(df, "tavo"), "ratingvalue")
    }
    for quadrant, wkt in QUADRANTS.items():
        results["hex_site_scores", quadrant] = (
            sites.hex_site_scores(df, wkt, 150, model),
            "site_score",
        )
        results["catchment_profile", quadrant] = (
            catchments.catchment_profile(df, wkt, 150),
            "total_cnt",
        )
    expected = [
        (*key, *row) for key, *row in collect_overview_rows(results, results.values())
    ]
    assert_same_rows(jobs.shared_sql_functions(spark, small_dir).collect(), expected)


def test_shared_sql_functions_limit_concurrent_queries(spark, small_dir, monkeypatch):
    in_flight = []
    in_flight_counts = []
    original_materialize = jobs.materialize

    def spy_materialize(df):
        in_flight.append(df)
        in_flight_counts.append(len(in_flight))
        materialized_df = original_materialize(df)
        in_flight.pop()
        return materialized_df

    monkeypatch.setattr(jobs, "materialize", spy_materialize)
    jobs.shared_sql_functions(spark, small_dir)
    assert len(in_flight_counts) == 9 and max(in_flight_counts) <= 3


def test_publish_is_atomic_across_tables(spark, warehouse):
    warehouse.publish({"a": spark.range(1), "b": spark.range(1)})
    warehouse.publish({"a": spark.range(2), "b": spark.range(2)})
    failing_df = spark.range(3).selectExpr("id DIV (id - 1) AS id")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.publish({"a": spark.range(3), "b": failing_df})
    assert [warehouse.read(name).count() for name in "ab"] == [2, 2]


@pytest.mark.parametrize(
    "prefix, found",
    [
        ("", [5, 4, 3, 2, 1]),
        (None, []),
        ("É_L", [1]),
        ("a\\", [2]),
        ("%'${x}", [3]),
        ("_\n_b", [4]),
    ],
)
def test_prefix_search_treats_only_percent_and_underscore_as_wildcards(
    spark, prefix, found
):
    names = [None, "éclair", "a\\b", "it's '${x}", "🍜\n\nb", ""]
    rows = [make_business(n, -float(n), 0.0, name) for n, name in enumerate(names)]
    matches_df = search.find_businesses(
        make_df(spark, schemas.ESTABLISHMENTS, rows), prefix
    )
    assert [row.id for row in matches_df.collect()] == found


def test_large_catchment_is_clipped_unless_using_ground_distance(spark):
    businesses = [
        make_business(1, 0.0, 51.5, "Tavo A"),
        make_business(2, 0.0065, 51.5),
        make_business(3, 0.0, 51.504),
    ]
    businesses = make_df(spark, schemas.ESTABLISHMENTS, businesses)
    clipped = catchments.catchment_profile(businesses, COUNTRY, 500).first()
    unclipped = catchments.catchment_profile(
        businesses, COUNTRY, 500, true_to_ground=True
    ).first()
    assert (clipped.total_cnt, unclipped.total_cnt) == (1, 2)
    for wkt, radius in ((clipped.shape, 311), (unclipped.shape, 500)):
        (ring,) = brute_force.parse_rings(wkt)
        assert (
            len(ring) == 33
            and (ring[0] == ring[-1]).all()
            and brute_force.signed_area_km2(ring) > 0
        )
        assert brute_force.ground_distances(ring, [(0, 51.5)]) == pytest.approx(
            radius, rel=0.005
        )


@pytest.mark.parametrize("true_to_ground, neighbours", [(False, 2), (True, 3)])
def test_catchment_includes_neighbours_just_outside_viewport(
    spark, true_to_ground, neighbours
):
    neighbour_coords = [
        (179.997, 60.0),
        (179.9995, 60.0015),
        (-179.999, 60.0),
        (179.9995, 60.002),
    ]
    businesses = [make_business(9, 179.9995, 60.0, "Tavo A")]
    businesses += [
        make_business(n, *coords) for n, coords in enumerate(neighbour_coords)
    ]
    viewport_wkt = "POLYGON((179.9994 59.9999, 179.9996 59.9999, 179.9995 60.0001, 179.9994 59.9999))"
    businesses = make_df(spark, schemas.ESTABLISHMENTS, businesses)
    profile_df = catchments.catchment_profile(
        businesses, viewport_wkt, true_to_ground=true_to_ground
    )
    assert profile_df.first().total_cnt == neighbours
