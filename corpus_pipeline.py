"""Convert raw documents to training token ids: filter, deduplicate, decontaminate, mask, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory that also
contains ``labels`` and ``benchmark``. Every stage but the last preserves the columns of ``docs``,
including any extra ones. Null and empty texts pass every filter and produce no tokens, duplicate
rows count as near duplicates, null ids are passed through, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platemap.llm import bpe, decontamination, jaccard, pii, toxicity
from platemap.llm.corpus import stored
from platemap.llm.inputs import get_pseudonym_key, read_table, load_default_vocabulary


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop those it classifies as toxic."""
    model = toxicity.ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that overlap a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms of the same length, so ``n_chars`` stays valid."""
    return pii.with_pseudonyms(docs, get_pseudonym_key(spark))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its ``doc_id``, token ``ids`` and ``n_tokens``."""
    encoded_df = bpe.encode(docs, load_default_vocabulary())
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", pseudonymize),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
