"""The eight features that describe a set of businesses.

Features are derived from additive per-business *measures*, so jobs can pre-aggregate them by
point or by cell before any join.
"""

from collections.abc import Mapping

from pyspark.sql import Column

from platemap.functions.businesses import LOW_RATED
from platemap.functions.sql import exprs, string

# Business type values as they appear in the source feeds.
SUPERMARKET = "Retailers - supermarkets/hypermarkets"
OTHER_RETAILER = "Retailers - other"
BAR = "Pub/bar/nightclub"
SANDWICH_SHOP = "Takeaway/sandwich shop"
RESTAURANT = "Restaurant/Cafe/Canteen"


def of_type(business_type: str) -> str:
    """Check whether the business has exactly this type."""
    return f"businesstype = {string(business_type)}"


def indicator(condition: str) -> str:
    """Build a 0/1 measure for counting the businesses that satisfy ``condition``."""
    return f"IF({condition}, 1, 0)"


TYPE_COUNTS = {
    "nb_retail_big": indicator(of_type(SUPERMARKET)),
    "nb_retail_small": indicator(of_type(OTHER_RETAILER)),
    "nb_bar": indicator(of_type(BAR)),
    "nb_sandwich": indicator(of_type(SANDWICH_SHOP)),
    "nb_restaurant": indicator(of_type(RESTAURANT)),
}
COUNTS = {
    **TYPE_COUNTS,
    "nb_lt_3": indicator(LOW_RATED),
    "nb_restaurant_5": indicator(f"{of_type(RESTAURANT)} AND ratingvalue = 5"),
}
FEATURE_MEASURES = {
    **COUNTS,
    "rated_bars": indicator(f"{of_type(BAR)} AND ratingvalue IS NOT NULL"),
    "bar_ratings": f"IF({of_type(BAR)}, coalesce(ratingvalue, 0), 0)",
    "total_cnt": "1",
}
FEATURES = (*COUNTS, "avg_bar")

MEAN_BAR_RATING = "floor(try_divide(10 * bar_ratings, rated_bars)) / 10D"


def sum_measures(measures: Mapping[str, str] = FEATURE_MEASURES) -> list[Column]:
    """Build aggregates that sum each measure over business rows."""
    return exprs(*(f"sum({measure}) AS {name}" for name, measure in measures.items()))


def count_features() -> dict[str, str]:
    """Derive the raw count features from aggregated measures, treating null counts as 0."""
    return {
        **{name: f"int(coalesce({name}, 0))" for name in COUNTS},
        "avg_rating_bar": MEAN_BAR_RATING,
        "total_cnt": "int(coalesce(total_cnt, 0))",
    }


def density_features(area_km2: str) -> dict[str, str]:
    """Convert the seven counts to site model inputs: floored densities per square kilometre."""
    return {name: f"floor({name} / {area_km2})" for name in COUNTS}
