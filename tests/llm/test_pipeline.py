"""Tests for each corpus pipeline stage. The insult and email address are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from platemap.llm import bpe, pii
from platemap.llm.corpus import stored
from platemap.llm.inputs import KEY_SETTING, read_table, load_default_vocabulary
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    to_multiset,
    replace_random_words,
    random_text,
    table,
)

SECRET_KEY = "a key for the tests"
BENCHMARK_ITEM = random_text("item", 30)
TOXIC_ROWS = [(n, f"blockhead {random_text(n, 40)} blockhead") for n in range(20)]
CLEAN_ROWS = [(n, random_text(n, 40)) for n in range(20, 120)]
INJECTED_ROWS = [
    (201, random_text("original", 200)),
    (202, replace_random_words(random_text("original", 200), 0, 2)),
    (203, f"{random_text(203, 50)} {replace_random_words(BENCHMARK_ITEM, 0, 2)}"),
    (204, f"{random_text(204, 50)} ann.smith@example.com"),
    # Dropping a toxic document must not also drop its clean near-duplicate.
    (205, random_text("shared", 200) + " blockhead" * 12),
    (206, random_text("shared", 200)),
]


@pytest.fixture
def session(spark):
    spark.conf.set(KEY_SETTING, SECRET_KEY)
    yield spark
    spark.conf.unset(KEY_SETTING)


def write_data_dir(spark, data_dir, rows):
    label_rows = [(n, int(n < 20)) for n, _ in TOXIC_ROWS + CLEAN_ROWS]
    table(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(label_rows, ["doc_id", "toxic"]).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame([(1, BENCHMARK_ITEM)], ["item_id", "text"])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_changes_only_expected_documents(session, tmp_path):
    data_dir = write_data_dir(
        session, tmp_path, TOXIC_ROWS + CLEAN_ROWS + INJECTED_ROWS + EDGE_CASE_ROWS
    )
    docs = read_table(session, data_dir, "documents")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(session, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        dropped_ids[name], docs = (
            to_multiset(docs.select("doc_id"))
            - to_multiset(output_df.select("doc_id")),
            output_df,
        )
    assert dropped_ids == {
        "toxicity": to_multiset([(205,), *((n,) for n, _ in TOXIC_ROWS)]),
        "near_duplicates": to_multiset([(202,), (905,), (None,), (907,), (2**40,)]),
        "decontamination": to_multiset([(203,)]),
        "pii": to_multiset([]),
    }
    pii_row = (
        docs.filter("doc_id = 204")
        .select("text", pii.restore(F.col("text"), SECRET_KEY))
        .first()
    )
    assert "ann.smith" not in pii_row[0] and pii_row[1] == INJECTED_ROWS[3][1]

    tokens = corpus_pipeline.run(session, data_dir)
    decoded_text = bpe.decode(F.col("ids"), load_default_vocabulary()).cast("string")
    assert to_multiset(tokens.select("doc_id", decoded_text)) == to_multiset(
        docs.select("doc_id", "text").fillna("")
    )


def test_empty_input_returns_empty_result(session, tmp_path):
    tokens = corpus_pipeline.run(session, write_data_dir(session, tmp_path, []))
    assert (tokens.columns, tokens.count()) == (["doc_id", "ids", "n_tokens"], 0)
