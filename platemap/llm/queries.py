"""Built-in corpus jobs over a data directory, each a function of ``(spark, data_dir)``.

Each job applies one operator to the full ``documents`` table with standard parameters. Large
outputs, such as texts and token ids, are reported as SHA-256 hashes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platemap.llm import (
    bpe,
    decontamination,
    jaccard,
    licenses,
    pii,
    secret_scan,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from platemap.llm.inputs import get_pseudonym_key, read_table, load_default_vocabulary


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to BPE token ids and decode it back."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(docs, load_default_vocabulary(), round_trip=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents by removing 400-byte substrings that occur more than once."""
    return suffix_dedup.remove_repeated_bytes(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages in the corpus, keeping the first occurrence."""
    docs = read_table(spark, data_dir, "documents")
    return substring_dedup.remove_repeated_passages(docs, keep_layout=False).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by the Jaccard index of their 5-word shingles."""
    return jaccard.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with matched items and longest overlap in words."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, items).selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(array_distinct(overlaps.item_id))) AS n_items",
        "array_join(array_distinct(overlaps.item_id), ',') AS items",
        "coalesce(array_max(transform(overlaps, o -> o.end - o.start)), 0) AS longest_overlap",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license mentions and notices in each document."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "notices.label")).alias("labels"),
        "score",
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms."""
    pseudonymized = pii.pseudonymize(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("pseudonyms").cast("bigint").alias("n_replaced"),
        F.array_join("pseudonyms.kind", ",").alias("kinds"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate known credential patterns and random-looking strings in each document."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a quarter of the labels held out, then score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = toxicity.ToxicityModel.fit(docs, labels.filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
