"""Test toxicity model accuracy on held-out data. The toxic examples are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from platemap.llm import queries, toxicity
from platemap.llm.inputs import read_table
from platemap.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from tests.llm.documents import (
    CLASHING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    to_multiset,
    random_text,
    table,
)

INSULTS = ("blockhead", "nincompoop", "dunderpate")


def make_toxic_text(seed, insult):
    return f"{random_text(seed, 30)} {insult} {random_text(-seed, 20)} {insult}"


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int").selectExpr(
        "*", "'x' AS text"
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_toxic_text(n, INSULTS[n % 3]) if n % 5 == 0 else random_text(n, 50))
        for n in range(400)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(400)]
    label_rows += [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (5000, 1),
        *((n, 0) for n, _ in EDGE_CASE_ROWS),
    ]
    return ToxicityModel.fit(
        table(spark, rows + EDGE_CASE_ROWS), labels(spark, label_rows)
    )


def test_ngram_features_generalize_to_unseen_misspellings(model):
    misspelled = ["blockheaad", "NINCOMPOP!!", "dunderpates", "bl0ckhead"]
    toxic_texts = [
        make_toxic_text(1000 + n, insult) for n, insult in enumerate(misspelled)
    ]
    clean_texts = [make_toxic_text(2000 + n, "gardener") for n in range(50)]
    scores = model.probabilities(pa.array(toxic_texts + clean_texts))
    assert (
        scores[: len(toxic_texts)].min()
        >= toxicity.THRESHOLD
        > scores[len(toxic_texts) :].max()
    )


def test_detects_toxicity_at_end_of_long_text(model):
    assert (
        model.probabilities(
            pa.array([random_text(0, 400_000) + " blockhead" * 15_000])
        )[0]
        > 0.5
    )


def test_scores_edge_cases_and_preserves_clean_rows(spark, model):
    docs = table(spark, [*EDGE_CASE_ROWS, (1, make_toxic_text(7, "blockhead"))])
    scores = score_toxicity(docs, model).collect()
    assert to_multiset(row[::2] for row in scores) == to_multiset(
        [(1, 1), *((n, 0) for n, _ in EDGE_CASE_ROWS)]
    )
    assert len({row.score for row in scores if row.doc_id in (901, 902, 903)}) == 1
    assert to_multiset(drop_toxic(docs, model)) == to_multiset(
        (*row, *CLASHING_COLUMN_NAMES) for row in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS[:6]], ids=["no rows", "no toxic rows"]
)
def test_model_trained_without_toxic_examples_flags_nothing(spark, rows):
    docs = table(spark, rows)
    model = ToxicityModel.fit(docs, labels(spark, [(doc_id, 0) for doc_id, _ in rows]))
    assert drop_toxic(docs, model).count() == len(rows)
    assert model.probabilities(pa.array(["blockhead", ""])).max() < 0.01


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    texts = pa.array([make_toxic_text(1, "blockhead"), random_text(1, 50), ""])
    empty_model = ToxicityModel(
        model.buckets[:0], model.embeddings[:0], model.weights, model.biases
    )
    for name, fitted in {"full": model, "blank": empty_model}.items():
        fitted.save(spark, f"{tmp_path}/{name}")
        loaded = ToxicityModel.load(spark, f"{tmp_path}/{name}")
        assert (
            loaded.probabilities(texts).tolist() == fitted.probabilities(texts).tolist()
        )


def test_training_sample_respects_max_rows_with_duplicate_ids(spark):
    docs = table(spark, [(n % 2, random_text(n, 5)) for n in range(50)])
    assert (
        toxicity._sample_training_data(
            docs, labels(spark, [(0, 0), (1, 1)]), max_rows=10
        ).count()
        == 10
    )


def test_toxicity_scores_query_has_high_held_out_precision_and_recall(spark, large_dir):
    scores = queries.toxicity_scores(spark, large_dir)
    predictions = scores.join(
        read_table(spark, large_dir, "labels"), "doc_id"
    ).toPandas()
    assert (
        predictions.held_out
        == [zlib.crc32(b"%d" % n) % 4 == 2 for n in predictions.doc_id]
    ).all()
    held_out = predictions[predictions.held_out]
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives > 0.9 * held_out.toxic.sum()
        and true_positives > 0.88 * held_out.predicted.sum()
    )


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flip_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    flipped_labels = read_table(spark, small_dir, "labels").selectExpr(
        "doc_id", flip_expr
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    results = (
        queries.toxicity_scores(spark, data_dir)
        for data_dir in (small_dir, str(tmp_path))
    )
    np.testing.assert_allclose(*(sorted(result.collect()) for result in results))
