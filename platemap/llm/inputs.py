"""Inputs for the built-in corpus jobs: tables, tokenizer vocabulary and pseudonymization key."""

import os
import warnings

from pyspark.sql import DataFrame, SparkSession

from platemap.llm.bpe import Vocabulary
from platemap.sources.inputs import input_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Spark redacts settings with "secret" in their name from its logs.
KEY_SETTING = "spark.platemap.pii.secret"
_DEMO_KEY = "a public key for trial runs"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` Parquet table from ``data_dir``."""
    return spark.read.parquet(input_path(data_dir, name))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual byte-level vocabulary from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    return Vocabulary.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, or warn and fall back to a public demo key."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{KEY_SETTING} is not set, so anyone can undo the pseudonyms", stacklevel=2
        )
    return key or _DEMO_KEY
