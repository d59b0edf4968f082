"""Toxicity scoring with a bag-of-subwords classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Each text is represented as a bag of words and character n-grams. Their embeddings are averaged and
passed to a linear softmax classifier. The embeddings and classifier are trained jointly, so an
unseen misspelling is still scored by the n-grams it shares with known words.

Spark takes a bounded sample of the labelled rows, selects the subword vocabulary, and converts each
sampled text to a bag of subwords. NumPy fits the model on the driver. Scoring is a single pass
without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platemap.functions.sql import double, exprs
from platemap.llm.arrays import (
    to_list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    span_hashes,
)
from platemap.llm.corpus import stored
from platemap.llm.texts import (
    arrow_schema,
    byte_view,
    doc_id,
    normalized_words,
    slice_batch,
    sanitize_text,
)
from platemap.tasks import repartition_for_parallelism

THRESHOLD = 0.3

# Hash width in bits, and the character n-gram lengths used in addition to whole words.
_BUCKET_BITS = 21
_NGRAM_LENGTHS = range(3, 7)

_SLICE_BYTES = 2 << 20

# In a large sample even a tiny difference is statistically significant, so feature selection also
# requires this minimum ratio between a subword's frequencies in the two classes.
_MIN_RATIO = 1.5

# Embedding scale factor: an informative subword makes up about a thousandth of its bag.
_UNIT = 1000

_WARM_UP_STEPS = 20

_MATRIX_TYPE = "array<array<double>>"
_MODEL_SCHEMA = f"buckets array<int>, embeddings {_MATRIX_TYPE}, weights {_MATRIX_TYPE}, biases array<double>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    At most ``max_rows`` labelled rows are sampled by a hash of their id. ``subwords`` caps the
    vocabulary: the most discriminative subwords get an embedding and the rest map to the zero vector.
    """

    max_rows: int = 20_000
    subwords: int = 2048
    dimensions: int = 8
    steps: int = 400
    learning_rate: float = 0.04
    sparsity: float = 1.0
    dropout: float = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """A clean/toxic softmax classifier with ``embeddings`` for the hashed subwords in ``buckets``."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on the ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

        Null ids and labels are skipped. Texts are deduplicated, and a text is toxic if any of its
        labels is 1. If there are no toxic examples, the model predicts every text as clean.
        """
        sample = _sample_training_data(docs, labels, config.max_rows)
        buckets = _select_subword_features(sample, config.subwords)
        schema_ddl = "toxic int, draw bigint, subwords array<int>, shares array<float>"
        schema = arrow_schema(schema_ddl)

        def vectorize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                chunk for batch in batches for chunk in slice_batch(batch, _SLICE_BYTES)
            ):
                bags = _Bags.of(chunk["text"], buckets)
                list_arrays = (
                    to_list_array(bags.offsets, values)
                    for values in (bags.subwords, bags.shares)
                )
                yield pa.record_batch(
                    [chunk["toxic"], chunk["draw"], *list_arrays], schema
                )

        table = (
            sample.mapInArrow(vectorize_batches, schema_ddl).toArrow().sort_by("draw")
        )
        offsets = sizes_to_offsets(pc.list_value_length(table["subwords"]).to_numpy())
        flat_arrays = (
            pc.list_flatten(table[name]).to_numpy() for name in ("subwords", "shares")
        )
        bags = _Bags(offsets, *flat_arrays)
        return cls(
            buckets,
            *_fit_with_adam(bags, table["toxic"].to_numpy(), len(buckets), config),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single Parquet row for later scoring."""
        row = [values.tolist() for values in astuple(self)]
        spark.createDataFrame([row], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model that ``save`` wrote to ``path``."""
        buckets, embeddings, weights, biases = map(
            np.array, spark.read.parquet(path).first()
        )
        return cls(
            buckets.astype(np.int32),
            embeddings.reshape(-1, len(weights)),
            weights,
            biases,
        )

    def probabilities(self, texts: pa.StringArray) -> np.ndarray:
        """Return the probability that each text is toxic."""
        logits = _Bags.of(texts, self.buckets).mean_of(self.embeddings @ self.weights)
        return _softmax(logits + self.biases)[:, 1]

    def score(self, text: Column | str = "text") -> Column:
        """Return the toxicity probability as a column. Null or wordless texts use only the biases."""

        @F.arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            chunks = slice_batch(pa.record_batch([texts], ["text"]), _SLICE_BYTES)
            scores = [self.probabilities(chunk["text"]) for chunk in chunks]
            return pa.chunked_array(scores, pa.float64()).combine_chunks()

        return score_udf(sanitize_text(text))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) per row.

    The score depends only on the text, which is not truncated. Null and empty texts score the same
    as a text with no known subwords. Duplicate rows and null ids are scored normally, extra columns
    are ignored, and empty input produces empty output.
    """
    scores = repartition_for_parallelism(docs.select(doc_id(), "text")).select(
        "doc_id", model.score().alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would flag as toxic, keeping all columns."""
    return repartition_for_parallelism(docs).filter(model.score() < threshold)


@dataclass(frozen=True)
class _Subwords:
    """Each text's distinct words with their ``counts``, and the hashed subwords of those words."""

    texts: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    buckets: np.ndarray
    bucket_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "_Subwords":
        words = normalized_words(texts)
        encoded = words.values().cast(pa.string()).dictionary_encode()
        text_word_keys, counts = np.unique(
            words.owners() << 32 | encoded.indices, return_counts=True
        )

        padded_words = pc.binary_join_element_wise("<", encoded.dictionary, ">", "")
        data, offsets = byte_view(padded_words)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        word_ids = np.arange(len(padded_words), dtype=np.int32)
        char_word_ids = np.repeat(word_ids, pc.utf8_length(padded_words))
        buckets = [_hash_bucket(span_hashes(data, offsets[:-1], offsets[1:]))]
        bucket_words = [word_ids]
        ngram_hashes = mix64(code_points.astype(np.uint64))
        for length in range(2, _NGRAM_LENGTHS.stop):
            ngram_hashes = mix64(ngram_hashes[:-1] + code_points[length - 1 :])
            if length in _NGRAM_LENGTHS:
                within_word = (
                    char_word_ids[: len(ngram_hashes)] == char_word_ids[length - 1 :]
                )
                buckets.append(_hash_bucket(ngram_hashes[within_word]))
                bucket_words.append(char_word_ids[: len(ngram_hashes)][within_word])
        flat_arrays = np.concatenate(buckets), np.concatenate(bucket_words)
        return cls(
            text_word_keys >> 32, text_word_keys & 0xFFFFFFFF, counts, *flat_arrays
        )


@dataclass(frozen=True)
class _Bags:
    """Bag-of-subwords features in compressed sparse row (CSR) layout, with one row per text.

    ``subwords`` holds vocabulary indices and ``shares`` their frequencies relative to all of the
    text's subwords, including out-of-vocabulary ones.
    """

    offsets: np.ndarray
    subwords: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, buckets: np.ndarray) -> "_Bags":
        tokens = _Subwords.of(texts)
        subwords_per_word = np.bincount(tokens.bucket_words)
        subwords_per_text = np.bincount(
            tokens.texts, tokens.counts * subwords_per_word[tokens.words]
        )

        bucket_to_feature = np.full(1 << _BUCKET_BITS, -1, np.int32)
        bucket_to_feature[buckets] = np.arange(len(buckets))
        feature_ids = bucket_to_feature.take(tokens.buckets)
        word_ids = tokens.bucket_words[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        sizes = np.bincount(word_ids, minlength=len(subwords_per_word))
        starts = sizes_to_offsets(sizes)[tokens.words]
        sizes = sizes[tokens.words]
        feature_ids = feature_ids[np.argsort(word_ids, kind="stable")][
            concat_ranges(starts, sizes)
        ]

        keys, inverse = np.unique(
            np.repeat(tokens.texts, sizes) << 32 | feature_ids, return_inverse=True
        )
        frequencies = (
            np.bincount(inverse, np.repeat(tokens.counts, sizes))
            / subwords_per_text[keys >> 32]
        )
        offsets = np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
        return cls(offsets, keys & 0xFFFFFFFF, frequencies)

    def mean_of(self, vectors: np.ndarray) -> np.ndarray:
        """Mean-pool the subword ``vectors`` of each text."""
        means = np.zeros((len(self.offsets) - 1, vectors.shape[1]))
        non_empty_rows = np.flatnonzero(np.diff(self.offsets))
        for mean, column in zip(means.T, vectors.T):
            terms = column.take(self.subwords) * self.shares
            mean[non_empty_rows] = np.add.reduceat(terms, self.offsets[non_empty_rows])
        return means


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct texts with their ``toxic`` label and ``draw`` sort key."""
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
        .groupBy(doc_id())
        .agg(*exprs("max(int(toxic)) AS toxic"))
        .join(docs.select(doc_id()), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled_docs = docs.select(doc_id(), sanitize_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = stored(
        labelled_docs.groupBy("text").agg(
            *exprs("max(toxic) AS toxic", "xxhash64(text) AS draw")
        )
    )
    # One id can map to many texts, so the limit must also be applied to the texts.
    hash_cutoff = texts.orderBy("draw").limit(max_rows).agg(F.max("draw")).first()[0]
    return repartition_for_parallelism(
        texts.filter(F.col("draw") <= F.lit(hash_cutoff))
    )


def _select_subword_features(sample: DataFrame, vocab_size: int) -> np.ndarray:
    """Select up to ``vocab_size`` hash buckets that best separate the classes, by G-test statistic."""
    schema_ddl = "bucket int, clean double, toxic double"

    def count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << _BUCKET_BITS))
        for chunk in (
            chunk for batch in batches for chunk in slice_batch(batch, _SLICE_BYTES)
        ):
            tokens = _Subwords.of(chunk["text"])
            labels = chunk["toxic"].to_numpy()[tokens.texts]
            for label, class_counts in enumerate(counts):
                doc_frequencies = np.bincount(tokens.words, labels == label)
                np.add.at(
                    class_counts, tokens.buckets, doc_frequencies[tokens.bucket_words]
                )
        seen_buckets = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch([seen_buckets, *counts[:, seen_buckets]], schema)

    schema = arrow_schema(schema_ddl)
    sum_exprs = exprs("sum(clean) AS clean", "sum(toxic) AS toxic")
    bucket_counts = stored(
        sample.mapInArrow(count_subwords, schema_ddl).groupBy("bucket").agg(*sum_exprs)
    )
    class_totals = bucket_counts.agg(*sum_exprs).first().asDict()
    if not all(class_totals.values()):
        return np.zeros(0, np.int32)
    priors = {
        label: double(total / sum(class_totals.values()))
        for label, total in class_totals.items()
    }
    ratios = {
        label: f"{label} / (clean + toxic) / {prior}" for label, prior in priors.items()
    }
    g_statistic = " + ".join(
        f"coalesce({label} * ln({ratio}), 0)" for label, ratio in ratios.items()
    )
    ratio_args = ", ".join(ratios.values())
    candidates = bucket_counts.filter(
        f"greatest({ratio_args}) >= {_MIN_RATIO} * least({ratio_args})"
    )
    top_buckets = candidates.orderBy(F.expr(g_statistic).desc(), "bucket").limit(
        vocab_size
    )
    return np.sort(top_buckets.toArrow()["bucket"].to_numpy())


def _fit_with_adam(
    bags: _Bags, labels: np.ndarray, vocab_size: int, config: TrainingConfig
) -> list[np.ndarray]:
    """Fit the embeddings, weights and biases by minimising cross-entropy with full-batch Adam.

    Each step applies subword dropout to simulate misspellings. It also shrinks each embedding's
    norm (group lasso), which zeroes out subwords that only fit noise.
    """
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.01, (vocab_size, config.dimensions))
    weights = rng.normal(0, 1 / config.dimensions, (config.dimensions, 2))
    biases = np.log([np.sum(labels == 0) + 1, np.sum(labels == 1) + 1e-3])
    parameters = [embeddings, weights, biases]
    targets = np.eye(2)[labels]
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, config.steps + 1):
        learning_rate = config.learning_rate * min(
            step / _WARM_UP_STEPS, 1 - step / config.steps
        )
        scaled_mask = (
            _UNIT
            * (rng.random((vocab_size, 1)) >= config.dropout)
            / (1 - config.dropout)
        )
        # Mean pooling is linear, so the output layer can be applied to the embeddings first.
        errors = (
            _softmax(bags.mean_of(scaled_mask * embeddings @ weights) + biases)
            - targets
        )
        weighted_errors = np.repeat(errors[:, 1], np.diff(bags.offsets)) * bags.shares
        subword_grads = scaled_mask * np.outer(
            np.bincount(bags.subwords, weighted_errors, vocab_size), [-1, 1]
        )
        gradients = (
            subword_grads @ weights.T,
            embeddings.T @ subword_grads + weights,
            errors.sum(axis=0),
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (
                np.mean(gradient**2, axis=-1, keepdims=True) - second_moment
            )
            step_size = learning_rate / (
                np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            )
            parameter -= step_size * first_moment / (1 - 0.9**step)
            if parameter is embeddings:
                norms = np.linalg.norm(embeddings, axis=1, keepdims=True) + 1e-12
                embeddings *= np.maximum(1 - step_size * config.sparsity / norms, 0)
    return [_UNIT * embeddings, weights, biases]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _hash_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _BUCKET_BITS).astype(np.int32)
