"""Search businesses by name and find frequent names."""

from pyspark.sql import DataFrame

from platemap.checkpoints import materialize
from platemap.functions.businesses import HAS_VALID_POINT
from platemap.functions.shapes import point_wkt
from platemap.functions.sql import double, exprs, string, sum_columns
from platemap.functions.text import normalize_name, matches_prefix, title_case
from platemap.operators.name_search import match_names, normalize_search_pattern
from platemap.operators.skew import lookup_join
from platemap.sources.exports import write_layer

SEARCH_RESULT_COLUMNS = (
    "id",
    f"{title_case('businessname')} AS businessname",
    "businesstype",
    "longitude",
    "latitude",
    "pt.x AS pt_x",
    "pt.y AS pt_y",
    "ratingvalue",
)


def find_businesses(establishments: DataFrame, prefix: str | None = "") -> DataFrame:
    """Return geocoded businesses whose name starts with ``prefix``, ordered west to east.

    Names are title-cased. Matching ignores case and supports the LIKE wildcards ``%`` and ``_``.
    """
    return (
        establishments.filter(
            f"{HAS_VALID_POINT} AND {matches_prefix('businessname', string(prefix))}"
        )
        .orderBy("longitude", "id")
        .selectExpr(*SEARCH_RESULT_COLUMNS)
    )


def export_business_layer(establishments: DataFrame, output_dir: str) -> DataFrame:
    """Write all named, geocoded businesses as a point layer, west to east, and read it back."""
    layer = find_businesses(establishments).selectExpr(
        "id",
        "businessname",
        "businesstype",
        "longitude",
        "latitude",
        f"{point_wkt('pt_x', 'pt_y')} AS pt_wkt",
        "ratingvalue",
    )
    return write_layer(layer, output_dir)


def batch_name_search(establishments: DataFrame, searches: DataFrame) -> DataFrame:
    """Return each search's hit count, westernmost and easternmost hits, and mean rating.

    Names are pre-aggregated and prefixes deduplicated before matching.
    """
    name_stats = materialize(
        establishments.filter(f"{HAS_VALID_POINT} AND businessname IS NOT NULL")
        .groupBy(*exprs("lower(businessname) AS name"))
        .agg(
            *exprs(
                "count(*) AS hits",
                "sum(ratingvalue) AS ratings",
                "count(ratingvalue) AS rated",
                "min(struct(longitude, id)) AS west",
                "min(struct(-longitude AS westing, id)) AS east",
            )
        )
    )
    normalized_searches = searches.selectExpr(
        "search_id", f"{normalize_search_pattern('prefix')} AS pattern"
    )
    patterns = (
        normalized_searches.select("pattern").filter("pattern IS NOT NULL").distinct()
    )
    pattern_stats = (
        match_names(patterns, name_stats)
        .groupBy("pattern")
        .agg(
            *sum_columns(["hits", "ratings", "rated"]),
            *exprs("min(west) AS west", "min(east) AS east"),
        )
    )
    return lookup_join(
        normalized_searches, pattern_stats, ["pattern"], "left"
    ).selectExpr(
        "search_id",
        "coalesce(hits, 0) AS n_hits",
        "west.id AS west_id",
        "east.id AS east_id",
        "try_divide(ratings, rated) AS avg_rating",
    )


def frequent_names(establishments: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Identify chains: names used by at least ``min_share`` of the named businesses.

    A fixed-size sketch yields at most ``2 / min_share`` candidates. Only those are counted, so
    the long tail of unique names is never shuffled.
    """
    names = establishments.selectExpr(
        f"{normalize_name('businessname')} AS name_key", "url"
    )
    names = names.filter("name_key != ''")
    candidates = names.freqItems(["name_key"], min_share / 2).first()[0]
    is_candidate = f"name_key IN ({', '.join(map(string, candidates or [None]))})"
    name_counts = materialize(
        names.selectExpr(f"IF({is_candidate}, name_key, NULL) AS name_key", "url")
        .groupBy("name_key")
        .agg(*exprs("count(*) AS n_outlets", "count(DISTINCT url) AS n_feeds"))
    )
    total_count = name_counts.selectExpr("sum(n_outlets)").first()[0] or 1
    is_frequent = f"n_outlets / {total_count} >= {double(min_share)}"
    return name_counts.filter(f"name_key IS NOT NULL AND {is_frequent}")
