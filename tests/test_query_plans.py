"""Physical plan checks for scalability: join strategies, shuffles and predicate pushdown."""

import re

import pytest
from platemap.plans.catchments import catchment_profile
from platemap.plans.publish import publish_layers
from platemap.plans.sql_functions import register_sql_functions
from platemap.queries import catchments, search, sites, viewports
from platemap.queries.common import (
    COUNTRY,
    read_establishments,
    load_site_model,
    create_working_copy,
)

STREET_WKT = "POLYGON((0.25 52.5, 0.26 52.5, 0.26 52.51, 0.25 52.51, 0.25 52.5))"


@pytest.fixture
def plan_of(spark, small_dir, capsys, monkeypatch):
    """Return a function that captures a job's checkpoint plans followed by its result plan."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    def explain(job):
        capsys.readouterr()
        job(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    return explain


def assert_scans_filter_to_street_bounds(plan):
    scans = re.findall(r"(?:PushedFilters: .*\n)?ReadSchema: .*latitude", plan)
    assert scans
    for scan in scans:
        assert re.search(r"LessThan\w*\(latitude,52\.51", scan), scan
        assert re.search(r"GreaterThan\w*\(latitude,52\.", scan), scan
        assert re.search(r"LessThan\w*\(longitude,0\.26", scan), scan


@pytest.mark.parametrize(
    "job",
    [
        catchments.catchment_profile,
        catchments.catchment_overlap,
        catchments.catchment_rings,
        catchments.radius_pairs,
        catchments.nearest_chain_store,
        viewports.businesses_in_viewports,
        search.batch_name_search,
    ],
)
def test_jobs_use_equi_joins_without_python_udfs(plan_of, job):
    plan = plan_of(job)
    assert "Join" in plan
    for bottleneck in ("Cartesian", "NestedLoop", "Python", "SinglePartition"):
        assert bottleneck not in plan


def test_site_scoring_shuffles_once_and_pushes_down_bounding_box_filter(plan_of):
    plan = plan_of(sites.hex_site_scores)
    assert plan.count("hashpartitioning") == 1 and "Join" not in plan
    assert "GreaterThanOrEqual(longitude,-20.0)" in plan
    assert "LessThanOrEqual(latitude,65.5)" in plan
    assert "businessname" not in plan


@pytest.mark.parametrize("true_to_ground", [False, True])
def test_catchment_pushes_down_viewport_filter_to_every_scan(plan_of, true_to_ground):
    def job(*args):
        return catchment_profile(
            read_establishments(*args), STREET_WKT, true_to_ground=true_to_ground
        )

    assert_scans_filter_to_street_bounds(plan_of(job))


def test_layers_and_sql_functions_push_down_viewport_filter_to_sorted_table(
    spark, small_dir, plan_of
):
    table = create_working_copy(spark, small_dir)
    model = load_site_model(spark, small_dir)
    plan = plan_of(
        lambda *_: publish_layers(table, model, STREET_WKT, 200) or spark.range(0)
    )
    assert_scans_filter_to_street_bounds(plan)
    assert "establishments_by_latitude" in plan and "establishments_parts" not in plan

    register_sql_functions(table.warehouse, "establishments_by_latitude", model, [])
    for function in ("catchment_profile", "hex_site_scores"):
        result_df = table.warehouse.sql(
            f"SELECT * FROM {function}('{STREET_WKT}', 200)"
        )
        assert_scans_filter_to_street_bounds(
            plan_of(lambda *_, result_df=result_df: result_df)
        )


def test_sql_catchment_profile_scans_table_three_times(spark, small_dir, plan_of):
    table = create_working_copy(spark, small_dir)
    register_sql_functions(
        table.warehouse, table.name, load_site_model(spark, small_dir)
    )
    result_df = table.warehouse.sql(
        f"SELECT * FROM catchment_profile('{COUNTRY}', 200)"
    )
    assert result_df.collect()
    final_plan = plan_of(lambda *_: result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 3
