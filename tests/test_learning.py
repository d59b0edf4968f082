"""Trained models perform well on held-out data without label leakage."""

import numpy as np
import pytest

from platemap.checkpoints import materialize
from platemap.functions.features import TYPE_COUNTS
from platemap.functions.scorecard import Scorecard
from platemap.plans import learning, sites
from platemap.queries import catchments
from platemap.queries import learning as jobs
from platemap.queries.common import read_establishments
from tests import brute_force
from tests.building import make_df


def compute_roc_auc(scores, labels):
    pairwise_signs = np.sign(
        scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    )
    return (pairwise_signs.mean() + 1) / 2


def test_fitted_scorecard_round_trips_and_generalizes_without_label_leakage(
    spark, medium_dir
):
    features_df = materialize(catchments.neighbourhood_features(spark, medium_dir))
    model, (scored_df, report_df) = learning.fit_site_scorecard(features_df, 200)
    stored_model = Scorecard.from_table(model.to_table(spark))
    rescored_df = sites.store_site_scores(features_df, 200, stored_model)
    rescored_df = rescored_df.selectExpr("id", "raw_score AS again")
    pdf = (
        scored_df.join(rescored_df, "id")
        .join(features_df.drop("is_chain"), "id")
        .toPandas()
    )
    assert (pdf["raw_score"] == pdf["again"]).all() and np.isfinite(
        pdf["raw_score"]
    ).all()

    held_out = pdf[pdf["held_out"]]
    auc = compute_roc_auc(held_out["raw_score"], held_out["is_chain"])
    assert auc > compute_roc_auc(held_out["nb_restaurant"], held_out["is_chain"]) - 0.05
    assert report_df.first().auc == pytest.approx(auc, abs=0.01)

    flipped_df = features_df.selectExpr(
        "* EXCEPT (is_chain)", "is_chain != (id % 5 = 0) AS is_chain"
    )
    refitted_model, _ = learning.fit_site_scorecard(flipped_df, 200)
    slopes = [
        [segment.slope for segment in m.segments] for m in (model, refitted_model)
    ]
    assert slopes[0] == pytest.approx(slopes[1])


def test_risk_model_beats_business_type_baseline_without_label_leakage(
    spark, medium_dir
):
    df = read_establishments(spark, medium_dir)
    risks = (
        jobs.low_rating_risk(spark, medium_dir).join(df, "id").orderBy("id").toPandas()
    )
    assert risks["risk"].between(0, 1).all()
    assert (risks["subset"] == "unrated").equals(risks["ratingvalue"].isna())
    risks["low"] = risks["ratingvalue"] <= 3
    train, test = (risks[risks["subset"] == subset] for subset in ("train", "test"))
    baseline_risk = test["businesstype"].map(
        train.groupby("businesstype")["low"].mean()
    )
    baseline_brier_score = (
        (baseline_risk.fillna(train["low"].mean()) - test["low"]) ** 2
    ).mean()
    assert ((test["risk"] - test["low"]) ** 2).mean() < 0.95 * baseline_brier_score

    mask_expr = "IF(id % 5 = 0, 0S, ratingvalue) AS ratingvalue"
    masked_risks_df, _ = learning.low_rating_risk(
        df.selectExpr("* EXCEPT (ratingvalue)", mask_expr)
    )
    assert np.allclose(masked_risks_df.orderBy("id").toPandas()["risk"], risks["risk"])


def test_segments_are_compact_and_assign_stores_to_nearest_centroid(spark, medium_dir):
    stores = jobs.catchment_segments(spark, medium_dir).orderBy("id").toPandas()
    assert stores["segment"].unique().tolist() == [1, 2, 3, 4]
    shares = stores.filter(like="share_")
    distances = brute_force.flat_distances(
        shares, shares.groupby(stores["segment"]).mean()
    )
    assert np.allclose(
        distances[stores.index, stores["segment"] - 1], stores["distance"]
    )
    assert (stores["distance"] <= distances.min(axis=1) + 0.02).all()
    assert (stores["distance"] ** 2).sum() <= 0.7 * (
        (shares - shares.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize("mixes", [2, 5])
def test_segments_are_populated_with_few_distinct_profiles(spark, mixes):
    schema = dict.fromkeys(["id", *TYPE_COUNTS, "total_cnt"], "int")
    profiles_df = make_df(
        spark, schema, [(n, min(n, mixes - 1), 0, 0, 0, 0, 10) for n in range(60)]
    )
    _, report_df = learning.catchment_segments(profiles_df)
    assert sorted(row.segment for row in report_df.collect()) == [1, 2, 3, 4][:mixes]
