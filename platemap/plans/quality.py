"""Data quality reports for the stored table and its loads."""

from pyspark.sql import DataFrame

from platemap.checkpoints import materialize, materialize_with_count
from platemap.functions.businesses import (
    NEEDS_POINT,
    HAS_VALID_POINT,
    LOW_RATED,
    COORDINATE_COLUMNS,
)
from platemap.functions.geodesy import ground_distance, coordinates_in_range
from platemap.functions.sql import array, double, exprs, string
from platemap.operators.ranking import exact_medians
from platemap.operators.skew import lookup_join


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, name, data type, row count and non-null count."""
    profile_expr = array(
        f"struct({ordinal} AS ordinal, {string(name)} AS column_name, {string(data_type)} AS data_type,"
        f" count(*) AS n_rows, count({name}) AS n_filled)"
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr(f"{profile_expr} AS profile").selectExpr("inline(profile)")


def feed_quality_profile(establishments: DataFrame) -> DataFrame:
    """Count each feed's businesses missing the location, rating, scores or name needed for analysis."""
    return establishments.groupBy("url").agg(
        *exprs(
            "count(*) AS n_rows",
            f"count_if({HAS_VALID_POINT}) AS n_located",
            f"count_if({NEEDS_POINT}) AS n_awaiting_point",
            f"count_if({coordinates_in_range()} IS NOT TRUE) AS n_no_position",
            "count_if(ratingvalue IS NULL) AS n_unrated",
            "count(*) - count(scoreh, scores, scorem) AS n_incomplete_scores",
            "count_if(coalesce(trim(businessname), '') = '') AS n_blank_names",
            f"count_if({HAS_VALID_POINT}) / count(*) AS located_share",
        )
    )


def misplaced_geocodes(
    establishments: DataFrame,
    min_distance_m: float = 5000,
    median_multiplier: float = 20,
) -> DataFrame:
    """Find outliers by distance from the feed's median position, using absolute and relative limits."""
    points = establishments.filter(f"{HAS_VALID_POINT} AND url IS NOT NULL").select(
        "id", "url", *COORDINATE_COLUMNS
    )
    centres = exact_medians(points, COORDINATE_COLUMNS, "url", "id").toDF(
        "url", "centre_lon", "centre_lat"
    )
    distances = lookup_join(points, centres, ["url"]).selectExpr(
        *points.columns,
        f"{ground_distance('centre_lon', 'centre_lat', *COORDINATE_COLUMNS)} AS distance_m",
    )
    median_distances = exact_medians(distances, ["distance_m"], "url", "id").toDF(
        "url", "median_m"
    )
    outlier_candidates = distances.filter(f"distance_m > {double(min_distance_m)}")
    return (
        lookup_join(outlier_candidates, median_distances, ["url"])
        .filter(f"distance_m > {double(median_multiplier)} * median_m")
        .select(*distances.columns, "median_m")
    )


def shared_positions(establishments: DataFrame, min_businesses: int = 5) -> DataFrame:
    """Find positions shared by many businesses, such as markets, which can cause false hotspots."""
    geocoded = establishments.filter(HAS_VALID_POINT)
    counts_by_type = geocoded.groupBy(*COORDINATE_COLUMNS, "businesstype").agg(
        *exprs(
            "count(*) AS n", "min(id) AS first_id", f"count_if({LOW_RATED}) AS n_low"
        )
    )
    top_type_expr = (
        "min(struct(-n, businesstype)) FILTER (WHERE businesstype IS NOT NULL)"
    )
    position_stats = (
        counts_by_type.groupBy(*COORDINATE_COLUMNS)
        .agg(
            *exprs(
                "min(first_id) AS first_id",
                "sum(n) AS n_businesses",
                "sum(n_low) AS n_low",
                f"({top_type_expr}).businesstype AS top_type",
            )
        )
        .filter(f"n_businesses >= {min_businesses}")
    )
    feed_counts = geocoded.groupBy(*COORDINATE_COLUMNS).agg(
        *exprs("count(DISTINCT url) AS n_feeds")
    )
    return position_stats.join(feed_counts, list(COORDINATE_COLUMNS)).select(
        "first_id", *COORDINATE_COLUMNS, "n_businesses", "n_low", "n_feeds", "top_type"
    )


def load_audit(establishments: DataFrame, timings: DataFrame) -> DataFrame:
    """Report each feed's stored row count and the duration and throughput of its latest load."""
    row_counts = (
        establishments.filter("url IS NOT NULL")
        .groupBy("url")
        .agg(*exprs("count(*) AS stored"))
    )
    duration_micros_expr = "unix_micros(finished_at) - unix_micros(started_at)"
    load_stats = timings.groupBy("url").agg(
        *exprs(
            "count(DISTINCT load_id) AS loads",
            f"max_by({duration_micros_expr}, struct(started_at, load_id)) AS micros",
        )
    )
    feeds, n_feeds = materialize_with_count(row_counts.join(load_stats, "url", "full"))
    return feeds.selectExpr(
        "url",
        "coalesce(stored, 0) AS n_rows",
        "coalesce(loads, 0) AS n_loads",
        "micros / 1e6 AS seconds",
        "CASE WHEN micros > 0 THEN bigint(rint(n_rows * 1e6 / micros)) END AS rows_per_s",
        f"{n_feeds}L AS n_feeds",
    )


def inspection_strictness(establishments: DataFrame) -> DataFrame:
    """Compare each feed's mean rating and penalties with those expected for its business type mix.

    A type's baseline (``norm``) is its mean across all feeds. Null types form a single group.
    """
    totals_by_type = materialize(
        establishments.filter("url IS NOT NULL")
        .withColumn("kind", *exprs("struct(businesstype)"))
        .unpivot(
            ["url", "kind"],
            ["ratingvalue", "scoreh", "scores", "scorem"],
            "measure",
            "value",
        )
        .filter("value IS NOT NULL")
        .groupBy("url", "kind", "measure")
        .agg(*exprs("count(*) AS n", "sum(value) AS total"))
    )
    baselines = totals_by_type.groupBy("kind", "measure").agg(
        *exprs("sum(total) / sum(n) AS norm")
    )
    mean_exprs = exprs(
        "sum(total) / sum(n) AS observed", "sum(n * norm) / sum(n) AS expected"
    )
    return (
        lookup_join(totals_by_type, baselines, ["kind", "measure"])
        .groupBy("url", "measure")
        .agg(*exprs("sum(n) AS n_rows"), *mean_exprs)
        .selectExpr("*", "IF(expected > 0, observed / expected, NULL) AS ratio")
    )
