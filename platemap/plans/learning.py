"""Spark ML models for site scoring, low-rating risk and store segmentation."""

import itertools
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platemap.checkpoints import materialize, materialize_with_count
from platemap.functions.businesses import HAS_VALID_POINT, LOW_RATED, COORDINATE_COLUMNS
from platemap.functions.features import FEATURES, TYPE_COUNTS, indicator
from platemap.functions.scorecard import Scorecard, Segment
from platemap.functions.spaces import SPHERE, Neighbourhood
from platemap.functions.sql import array, double, exprs, aliased, squared
from platemap.operators.skew import lookup_join
from platemap.plans.catchments import aggregate_neighbours
from platemap.plans.sites import catchment_input_exprs, with_scores
from platemap.tasks import run_concurrently

# Every fifth id is held out from training for evaluation. All rows are scored.
HOLDOUT_CONDITION = "id % 5 = 0"

_KNOT_QUANTILES = (0.0, 0.25, 0.5, 0.75, 0.9, 0.99)
_RIDGE_PENALTY = 0.1

# Smoothing pseudo-count: the prior has the same weight as this many observed ratings.
_PRIOR_RATINGS = 10

_TYPE_SHARE_EXPRS = {
    name.replace("nb_", "share_"): f"{name} / total_cnt" for name in TYPE_COUNTS
}
_KMEANS_ATTEMPTS = 20


class TrainingResult(NamedTuple):
    """Model predictions for all ``rows``, plus a small summary ``report``."""

    rows: DataFrame
    report: DataFrame


def fit_site_scorecard(
    neighbourhoods: DataFrame, radius: float
) -> tuple[Scorecard, TrainingResult]:
    """Fit a site scorecard on the chain's existing store locations and score every location.

    Each term is piecewise linear, with knots at its feature's quantiles. Coefficients are fitted
    in one pass by ridge regression on ``is_chain``. Class weights are balanced, so scores range
    from about 0 to 1. The report contains the holdout ROC AUC.
    """
    examples = materialize(
        neighbourhoods.selectExpr(
            "id",
            f"{HOLDOUT_CONDITION} AS held_out",
            "is_chain",
            *aliased(catchment_input_exprs(radius)),
        )
    )
    model = _fit_scorecard(examples.filter("NOT held_out"))
    scored = with_scores(examples, model).drop("site_score")
    return model, TrainingResult(
        scored.drop(*FEATURES), _evaluate_auc(scored.filter("held_out"))
    )


def low_rating_risk(establishments: DataFrame, radius: float = 250) -> TrainingResult:
    """Predict the probability of a low rating for every geocoded business, rated or not.

    The logistic regression uses two features derived from the training set: the share of low
    ratings for the business type, and the smoothed mean residual of neighbours against their own
    types' shares. The report contains test Brier scores for the model and a type-only baseline.
    """
    businesses = establishments.filter(HAS_VALID_POINT).selectExpr(
        "id",
        *COORDINATE_COLUMNS,
        "businesstype",
        f"IF(ratingvalue IS NULL, 'unrated', IF({HOLDOUT_CONDITION}, 'test', 'train')) AS subset",
        f"{LOW_RATED} AS is_low",
    )
    encoded, has_both_labels = _with_type_share(businesses)
    measures = {
        "witnesses": indicator("subset = 'train'"),
        "excess": "IF(subset = 'train', int(is_low) - type_share, 0D)",
    }
    feature_exprs = [
        "ln(type_share / (1 - type_share))",
        f"excess / (witnesses + {_PRIOR_RATINGS})",
    ]
    passthrough_cols = ["id", "subset", "is_low", "type_share"]
    examples = materialize(
        aggregate_neighbours(
            encoded, passthrough_cols, encoded, Neighbourhood(SPHERE, radius), measures
        )
    )

    risk_expr = "type_share"
    if has_both_labels:
        train_df = _to_training_data(
            examples.filter("subset = 'train'"), array(feature_exprs), "is_low"
        )
        model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(train_df)
        terms = (
            f"{double(coefficient)} * {x}"
            for coefficient, x in zip(model.coefficients, feature_exprs)
        )
        risk_expr = f"1 / (1 + exp(-({double(model.intercept)} + {' + '.join(terms)})))"
    scored = examples.selectExpr(*passthrough_cols, f"{risk_expr} AS risk")
    report = scored.filter("subset = 'test'").selectExpr(
        "count(*) AS n_test",
        f"avg({squared('risk - int(is_low)')}) AS brier",
        f"avg({squared('type_share - int(is_low)')}) AS type_only_brier",
    )
    return TrainingResult(scored.drop("type_share"), report)


def catchment_segments(profiles: DataFrame, n_segments: int = 4) -> TrainingResult:
    """Segment stores by running k-means on the business type shares in their catchments.

    The report contains each segment's size and mean shares.
    """
    stores = materialize(profiles.selectExpr("id", *aliased(_TYPE_SHARE_EXPRS)))
    distinct_profiles, n_distinct = materialize_with_count(
        stores.groupBy(*_TYPE_SHARE_EXPRS).agg(
            *exprs("count(*) AS weight", "min(id) AS first_id")
        )
    )
    if n_distinct <= n_segments:
        clustered = lookup_join(
            stores,
            distinct_profiles.selectExpr(*_TYPE_SHARE_EXPRS, "first_id AS kind"),
            list(_TYPE_SHARE_EXPRS),
        )
    else:
        clustered = _run_k_means(distinct_profiles, stores, n_segments)
    mean_exprs = (f"avg({share}) AS mean_{share}" for share in _TYPE_SHARE_EXPRS)
    # The aggregate has one row per segment, so the unpartitioned window and broadcast stay small.
    summary = materialize(
        clustered.groupBy("kind")
        .agg(*exprs("min(id) AS first_id", "count(*) AS n_stores", *mean_exprs))
        .selectExpr(
            "row_number() OVER (ORDER BY first_id) AS segment", "* EXCEPT (first_id)"
        )
    )
    squared_distance_expr = " + ".join(
        squared(f"{share} - mean_{share}") for share in _TYPE_SHARE_EXPRS
    )
    assignments = clustered.join(F.broadcast(summary), "kind").selectExpr(
        "id",
        *_TYPE_SHARE_EXPRS,
        "segment",
        f"sqrt({squared_distance_expr}) AS distance",
    )
    return TrainingResult(assignments, summary.drop("kind"))


def _with_type_share(businesses: DataFrame) -> tuple[DataFrame, bool]:
    """Target-encode each business type, including null, as its smoothed training low-rating share.

    Also return whether the training set contains both classes.
    """
    businesses = businesses.selectExpr(
        "* EXCEPT (businesstype)", "xxhash64(businesstype) AS kind"
    )
    counts_by_type = materialize(
        businesses.filter("subset = 'train'")
        .groupBy("kind")
        .agg(*exprs("count(*) AS rated", "count_if(is_low) AS low"))
    )
    n_rated, n_low = counts_by_type.selectExpr(
        "coalesce(sum(rated), 0)", "coalesce(sum(low), 0)"
    ).first()
    prior = (n_low + 1) / (n_rated + 2)
    smoothed_share_expr = (
        f"(low + {double(_PRIOR_RATINGS * prior)}) / (rated + {_PRIOR_RATINGS})"
    )
    shares = counts_by_type.selectExpr("kind", f"{smoothed_share_expr} AS type_share")
    encoded = lookup_join(businesses, shares, ["kind"], "left").fillna(
        {"type_share": prior}
    )
    return materialize(encoded.drop("kind")), 0 < n_low < n_rated


def _with_feature_vector(df: DataFrame, feature_array_expr: str) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.expr(feature_array_expr)))


def _to_training_data(
    df: DataFrame, feature_array_expr: str, label_col: str, weight_expr: str = "1D"
) -> DataFrame:
    vectors = _with_feature_vector(df, feature_array_expr)
    return vectors.selectExpr(
        "features", f"double({label_col}) AS label", f"{weight_expr} AS weight"
    )


def _fit_scorecard(train_df: DataFrame) -> Scorecard:
    quantiles = array(map(double, _KNOT_QUANTILES))
    quantile_exprs = {
        name: f"approx_percentile(double({name}), {quantiles}, 1000)"
        for name in FEATURES
    }
    class_count_exprs = (
        "count_if(is_chain) AS stores",
        "count_if(NOT is_chain) AS others",
    )
    summary = train_df.selectExpr(*class_count_exprs, *aliased(quantile_exprs)).first()
    if not (summary.stores and summary.others):
        return Scorecard([])
    knots = {name: sorted(set(summary[name] or [0.0])) for name in FEATURES}
    feature_array_expr = " || ".join(
        _basis_expr(name, knots[name]) for name in FEATURES
    )
    class_weight_expr = f"IF(is_chain, {double(summary.others / summary.stores)}, 1D)"
    regression = GeneralizedLinearRegression(
        regParam=_RIDGE_PENALTY, weightCol="weight"
    )
    model = regression.fit(
        _to_training_data(train_df, feature_array_expr, "is_chain", class_weight_expr)
    )

    coefficients = iter(model.coefficients.tolist())
    segment_ids = itertools.count(1)
    segments = []
    for name in FEATURES:
        segment_specs = _basis_to_segments(
            knots[name], coefficients, model.intercept / len(FEATURES)
        )
        segments += [
            Segment(next(segment_ids), name, seq, *spec)
            for seq, spec in enumerate(segment_specs)
        ]
    return Scorecard(segments)


def _evaluate_auc(holdout_df: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model and for a baseline that uses only restaurant density."""
    score_exprs = {"auc": "raw_score", "restaurants_only_auc": "double(nb_restaurant)"}
    holdout_df = materialize(
        holdout_df.selectExpr("double(is_chain) AS label", *aliased(score_exprs))
    )
    evaluators = (
        BinaryClassificationEvaluator(rawPredictionCol=name) for name in score_exprs
    )
    tasks = (partial(evaluator.evaluate, holdout_df) for evaluator in evaluators)
    auc_exprs = {
        name: f"IF(min(label) < max(label), {double(auc)}, NULL)"
        for name, auc in zip(
            score_exprs, run_concurrently(holdout_df.sparkSession, *tasks)
        )
    }
    count_exprs = ("count(*) AS n_held_out", "count_if(label = 1) AS n_stores")
    return holdout_df.selectExpr(*count_exprs, *aliased(auc_exprs))


def _basis_expr(feature: str, knots: Sequence[float]) -> str:
    """Build a SQL array of basis functions: a null indicator, then a 0-1 ramp per knot interval."""
    lower_bounds, upper_bounds = (
        array(map(double, bounds)) for bounds in (knots[:-1], knots[1:])
    )
    ramp_expr = (
        f"least(greatest(({feature} - double(low)) / (double(high) - low), 0D), 1D)"
    )
    return f"array(double({feature} IS NULL)) || zip_with({lower_bounds}, {upper_bounds}, (low, high) -> {ramp_expr})"


def _basis_to_segments(
    knots: Sequence[float], coefficients: Iterator[float], offset: float
) -> Iterator[tuple]:
    """Convert a feature's ``_basis_expr`` coefficients to (kind, bound, slope, intercept) tuples."""
    yield "null", None, 0.0, offset + next(coefficients)
    yield "le", knots[0], 0.0, offset
    for low, high in itertools.pairwise(knots):
        coefficient = next(coefficients)
        slope = coefficient / (high - low)
        yield "le", high, slope, offset - slope * low
        offset += coefficient
    yield "else", None, 0.0, offset


def _run_k_means(distinct_profiles: DataFrame, stores: DataFrame, k: int) -> DataFrame:
    """Add each store's k-means cluster as ``kind``, retrying with a new seed if a cluster is empty."""
    vectors = _with_feature_vector(distinct_profiles, array(_TYPE_SHARE_EXPRS))
    for seed in range(_KMEANS_ATTEMPTS):
        k_means = KMeans(k=k, seed=seed, tol=1e-3, maxIter=200, initSteps=2 + seed)
        model = k_means.setWeightCol("weight").setPredictionCol("kind").fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(
                _with_feature_vector(stores, array(_TYPE_SHARE_EXPRS))
            ).drop("features")
    raise RuntimeError(
        f"k-means found no {k} non-empty segments in {_KMEANS_ATTEMPTS} attempts"
    )
