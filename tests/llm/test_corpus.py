"""Test that stored corpora bound block sizes, count keys globally and never shuffle text."""

import math
import re
from collections import Counter

import numpy as np

from platemap.llm import corpus
from platemap.llm.corpus import Corpus
from platemap.llm.texts import Words
from tests.llm.documents import to_multiset, random_text, table


def get_word_frequency_buckets(stored_corpus):
    def summarize_block(block, get_log2_counts):
        words = Words.of(block["text"])
        unique_hashes, first_indices = np.unique(words.hashes, return_index=True)
        return [words.values().take(first_indices), get_log2_counts(unique_hashes)]

    return stored_corpus.visit_counted(
        lambda block: Words.of(block["text"]).hashes,
        summarize_block,
        "word string, octave int",
    )


def test_block_size_is_bounded_with_skewed_doc_ids(spark, small_blocks):
    rows = [(7, "x" * 1000)] * 50 + [(n, "y") for n in range(5000)]
    stored_rows = Corpus.of(table(spark, rows)).rows
    assert stored_rows.select("row").distinct().count() == len(rows)
    sizes = (
        stored_rows.selectExpr("block", "length(text) AS size")
        .groupBy("block")
        .sum("size")
    )
    assert max(size for _, size in sizes.collect()) < corpus.BLOCK_BYTES + 1000


def test_keys_are_counted_across_blocks(spark, small_blocks):
    rows = [(n, random_text(n, 60, vocabulary=900)) for n in range(40)]
    rows += [(50, "a " * 1024 + "b " * 1025 + "c " * 32_768), (51, "c"), (52, None)]
    counts = Counter(word for _, text in rows for word in (text or "").split())
    expected = [(word, math.ceil(math.log2(count))) for word, count in counts.items()]
    assert to_multiset(
        get_word_frequency_buckets(Corpus.of(table(spark, rows))).distinct()
    ) == to_multiset(expected)


def test_does_not_shuffle_text_or_leak_tables(spark, capsys):
    stored_corpus = Corpus.of(
        table(spark, [(n, random_text(n, 9)) for n in range(9)]), keep_columns=True
    )
    filtered_corpus = stored_corpus.without(stored_corpus.rows.filter("doc_id > 3"))
    get_word_frequency_buckets(filtered_corpus).explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchanges and not any(
        re.search("text|document", columns) for columns in exchanges
    )
    assert filtered_corpus.documents().count() == 4
    assert spark.sql("SHOW TABLES LIKE 'corpus*'").isEmpty()


def test_task_count_is_bounded_with_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BLOCK_BYTES", 200)
    rows = [(n, random_text(n, 40, vocabulary=300)) for n in range(60)]
    stored_corpus = Corpus.of(table(spark, rows))
    result = (
        get_word_frequency_buckets(stored_corpus)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert stored_corpus.buckets > 60 and len({row.task for row in result}) <= 16
    counts = Counter(word for _, text in rows for word in text.split())
    expected = {(word, math.ceil(math.log2(count))) for word, count in counts.items()}
    assert {(row.word, row.octave) for row in result} == expected
