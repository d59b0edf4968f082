"""Constants and helpers shared by the built-in queries."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from platemap.functions.scorecard import Scorecard
from platemap.functions.sql import string
from platemap.plans.catchments import chain_stores
from platemap.plans.upkeep import ensure_table
from platemap.schemas import BUSINESS
from platemap.sources.inputs import read_input
from platemap.sources.warehouse import BucketedTable, Warehouse, estimate_bucket_count

COUNTRY = "POLYGON((-19.5 37.5, 20.5 37.5, 20.5 65.5, -19.5 65.5, -19.5 37.5))"
QUADRANTS = {
    row + column: f"POLYGON(({x0} {y0}, {x1} {y0}, {x1} {y1}, {x0} {y1}, {x0} {y0}))"
    for row, y0, y1 in (("s", 37.5, 52), ("n", 52, 65.5))
    for column, x0, x1 in (("w", -19.5, 0), ("e", 0, 20.5))
}


def read_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the establishments table from ``data_dir``."""
    return read_input(spark, data_dir, "establishments")


def stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chain's stores from ``data_dir``."""
    return chain_stores(read_establishments(spark, data_dir))


def load_site_model(spark: SparkSession, data_dir: str) -> Scorecard:
    """Load the site scorecard model from ``data_dir``."""
    return Scorecard.from_table(read_input(spark, data_dir, "model_segments"))


def create_working_copy(spark: SparkSession, data_dir: str) -> BucketedTable:
    """Copy the establishments into a bucketed table in a new scratch schema."""
    establishments_df = read_establishments(spark, data_dir)
    table = ensure_table(
        Warehouse.scratch(spark), buckets=estimate_bucket_count(establishments_df)
    )
    table.append(establishments_df)
    return table


def flatten_point(df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the business columns, ``pt`` as ``pt_x`` and ``pt_y``, and any ``extra_exprs``."""
    return df.selectExpr(*BUSINESS, "pt.x AS pt_x", "pt.y AS pt_y", *extra_exprs)


def union_results(
    label_col: str, results: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Union the results, selecting each one's name as ``label_col``, ``id`` and ``measure``."""
    labelled_dfs = (
        df.selectExpr(
            f"{string(name)} AS {label_col}", "id", f"double({measure}) AS measure"
        )
        for name, (df, measure) in results.items()
    )
    return reduce(DataFrame.union, labelled_dfs)
