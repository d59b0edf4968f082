"""Detect credentials using known patterns and statistical randomness tests.

Every long run of key characters is a candidate. Its encoding is inferred as the smallest alphabet
that contains it, and it must pass the randomness tests for that alphabet. Short strings pass these
tests easily, so each candidate also gets a p-value: the probability that natural text would look as
random, which decreases with length. False discovery rate control, weighted by length, is then
applied to the p-values of each document. Documents are independent, so no shuffle is needed.
"""

import re
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from platemap.llm.randomness import (
    LAGS,
    combined_randomness_test,
    weighted_benjamini_hochberg,
    sum_lagged_pairs,
)
from platemap.llm.texts import byte_view, map_texts

# Known secret formats: kind -> (regex, minimum length of its last capture group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Alphabets used to encode keys, smallest first.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "hex_upper": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "base36_upper": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}

# Model of natural text (words, numbers and identifiers): character classes, the probability that
# the next character is in the same class, and English letter frequencies from a to z in percent.
_CHARACTER_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "+/_-",
)
_SAME_CLASS_PROBABILITY = 0.7
_LETTER_PERCENT = (
    "8.2 1.5 2.8 4.3 12.7 2.2 2.0 6.1 7.0 0.2 0.8 4.0 2.4 "
    "6.7 7.5 1.9 0.1 6.0 6.3 9.1 2.8 1.0 2.4 0.2 2.0 0.1"
)


def scan_secrets(
    docs: DataFrame,
    min_length: int = 20,
    false_negative_rate: float = 0.001,
    false_discovery_rate: float = 0.01,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets`` (``kind``, ``start``, ``end`` in code points).

    ``kind`` is either a key of ``SECRET_PATTERNS``, with a span covering the full match, or
    ``random_<encoding>`` for a random string of at least ``min_length`` characters not covered by
    pattern matches. The randomness tests reject about ``false_negative_rate`` of truly random
    strings. Secrets are sorted by start, then by kind in the order listed.

    Null or empty text has no secrets. Duplicate rows and null ids are scanned normally, extra
    columns are ignored, and empty input produces empty output.
    """
    if min_length <= max(LAGS):
        raise ValueError(f"the randomness tests need more than {max(LAGS)} characters")
    candidate_pattern = rf"[A-Za-z0-9+/_-]{{{min_length},}}"
    prefilter_pattern = "|".join(
        [candidate_pattern, *(pattern for pattern, _ in SECRET_PATTERNS.values())]
    )

    def scan_batch(texts: pa.StringArray) -> list[list]:
        findings = [[] for _ in range(len(texts))]
        locations = []
        candidates = []
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter_pattern)
        ).to_pylist():
            text = texts[row].as_py()
            findings[row], is_matched = list(_find_pattern_matches(text)), np.zeros(
                len(text), bool
            )
            for _, start, end in findings[row]:
                is_matched[start:end] = True
            for match in re.finditer(candidate_pattern, text):
                if not is_matched[match.start() : match.end()].all():
                    locations.append((row, *match.span()))
                    candidates.append(match[0])
        if candidates:
            encodings, p_values = _score_candidates(candidates, false_negative_rate)
            rows, starts, ends = np.array(locations).T
            is_significant = weighted_benjamini_hochberg(
                p_values, ends - starts, rows, false_discovery_rate
            )
            for index in np.flatnonzero(is_significant & (p_values < 1)):
                findings[rows[index]].append(
                    (f"random_{encodings[index]}", *locations[index][1:])
                )
        return [[sorted(secrets, key=lambda secret: secret[1]) for secrets in findings]]

    output_ddl = "secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return map_texts(docs, scan_batch, output_ddl)


def _find_pattern_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[match.lastindex]) >= min_length:
                yield kind, *match.span()


def _score_candidates(
    candidates: Sequence[str], false_negative_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's encoding and its p-value under the natural-text null hypothesis.

    The likelihood ratio of natural text to a random key is a valid p-value by Markov's inequality.
    It is set to 1 for candidates that fail the randomness tests or use only one character class.
    """
    data, offsets = byte_view(pa.array(candidates, pa.string()))
    starts, lengths = offsets[:-1], np.diff(offsets)
    text_log_likelihood, class_transitions = _score_as_natural_text(
        data, starts, lengths
    )
    encodings = np.full(len(lengths), None)
    p_values = np.ones(len(lengths))
    needs_encoding = class_transitions > 0
    for name, alphabet in ENCODINGS.items():
        values = np.array([alphabet.find(chr(byte)) for byte in range(128)])[data]
        in_alphabet = needs_encoding & (np.minimum.reduceat(values, starts) >= 0)
        if in_alphabet.any():
            randomness_p_values = combined_randomness_test(
                values[np.repeat(in_alphabet, lengths)],
                lengths[in_alphabet],
                len(alphabet),
            )
            log_ratio = text_log_likelihood[in_alphabet] + lengths[
                in_alphabet
            ] * np.log(len(alphabet))
            p_values[in_alphabet] = np.where(
                randomness_p_values >= false_negative_rate,
                np.exp(np.minimum(log_ratio, 0)),
                1,
            )
            encodings[in_alphabet], needs_encoding[in_alphabet] = name, False
    return encodings, p_values


def _score_as_natural_text(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's natural-text log-likelihood and character class transition count."""
    letter_freqs = np.array(_LETTER_PERCENT.split(), float)
    class_ids = np.zeros(128, int)
    char_probs = np.ones(128)
    for class_id, chars in enumerate(_CHARACTER_CLASSES):
        codes = list(chars.encode())
        class_ids[codes] = class_id
        char_probs[codes] = (
            letter_freqs / letter_freqs.sum() if chars.isalpha() else 1 / len(chars)
        )
    transitions = sum_lagged_pairs(np.diff(class_ids[data]) != 0, lengths)
    class_log_likelihood = (
        (lengths - 1 - transitions) * np.log(_SAME_CLASS_PROBABILITY)
        + transitions
        * np.log((1 - _SAME_CLASS_PROBABILITY) / (len(_CHARACTER_CLASSES) - 1))
        - np.log(len(_CHARACTER_CLASSES))
    )
    return (
        class_log_likelihood + np.add.reduceat(np.log(char_probs)[data], starts),
        transitions,
    )
