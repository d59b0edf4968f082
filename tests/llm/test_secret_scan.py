"""Test secret patterns against reference regexes and check randomness test error rates.

All keys and passwords in this file are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from platemap.llm import queries, randomness
from platemap.llm.inputs import read_table
from platemap.llm.secret_scan import ENCODINGS, scan_secrets
from tests.llm.documents import EDGE_CASE_ROWS, to_multiset, table

NON_SECRET_TEXT = """
    AbstractSingletonProxyFactoryBean getElementsByTagNameNS2024 internationalization_settings
    usr/local/lib/python3/site-packages MAX_CONNECTIONS_PER_HOST_2 1234567890123456789012x
    Donaudampfschifffahrtsgesellschaft ABCDEFGHIJKLMNOPQRSTUVWXYZ234567 A1A1A1A1A1A1A1A1A1A1A1A1
    release-candidate-2024-03-17 DEADBEEF00000000DEADBEEF00000000 Zz9Zz9Zz9Zz9Zz9Zz9Zz9Zz9
    0A1B2C3D4E5F6G7H8I9J0K1L2M3N4O5P6Q7R8S9T ------------------------------ x86_64-unknown-linux-gnu
"""


def find_pattern_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24),
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


@pytest.mark.parametrize(("radix", "length"), [(16, 40), (64, 20), (62, 300)])
def test_combined_randomness_test_rarely_rejects_random_strings(radix, length):
    values = np.random.default_rng(0).integers(0, radix, 20_000 * length)
    p_values = randomness.combined_randomness_test(
        values, np.full(20_000, length), radix
    )
    assert (p_values < 0.001).mean() < 0.003 and 0.02 < (p_values < 0.05).mean() < 0.07


@pytest.mark.parametrize(
    ("test", "values"),
    [
        (randomness.uniformity_test, [3, 3, 12, 12] * 16),
        (
            randomness.runs_test,
            [half * 8 + n % 8 for n in range(32) for half in (0, 1)],
        ),
        (randomness.serial_correlation_test, [*range(16), *range(15, -1, -1)] * 2),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(test, values):
    assert test(np.array(values), np.array([64]), 16)[0] < 1e-6


def test_benjamini_hochberg_applies_weighted_step_up_per_family():
    p_values = np.array([0.03, 0.035, 0.036, 0.9, 0.06, 0.04, 0.04])
    weights = np.array([1, 1, 1, 1, 1, 9, 1])
    families = np.array([0, 0, 0, 0, 3, 5, 5])
    rejected = randomness.weighted_benjamini_hochberg(p_values, weights, families, 0.05)
    assert rejected.tolist() == [True, True, True, False, False, True, False]


def test_detects_random_keys_without_flagging_long_words(spark):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in ENCODINGS.values()
        for _ in range(100)
    ]
    rows = [(n, f"é {key} {NON_SECRET_TEXT}") for n, key in enumerate(keys)]
    detections = [row.secrets for row in scan_secrets(table(spark, rows)).collect()]
    assert {secret[1:] for secrets in detections for secret in secrets} == {(2, 42)}
    assert sum(map(bool, detections)) > 0.98 * len(keys)
    kinds = {
        secret.kind.removeprefix("random_")
        for secrets in detections
        for secret in secrets
    }
    assert kinds == set(ENCODINGS)


def test_scan_matches_reference_regexes_on_edge_cases(spark):
    rows = [
        (
            1,
            f"🙂 API_KEY': \"hunter2\" apikey=short ſecret=abcdefgh token = {'0a' * 12}",
        ),
        (
            2,
            f"token=token=abcdef token=token: abcdefgh passwd\t=abcdefgh {'1' * 23} g{'1' * 24}g",
        ),
        (3, f"AKIA{'1' * 15} AKIA{'1' * 16} AKIA{'1' * 30}"),
        *EDGE_CASE_ROWS,
    ]
    expected = to_multiset(
        (doc_id, find_pattern_spans(text or "")) for doc_id, text in rows
    )
    assert to_multiset(scan_secrets(table(spark, rows))) == expected


def test_empty_input_returns_empty_result(spark):
    assert scan_secrets(table(spark, [])).collect() == []


def test_secret_spans_query_matches_reference_regexes(spark, medium_dir):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.secret_spans(spark, medium_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = [
            ":".join(map(str, span)) for span in find_pattern_spans(texts[row.doc_id])
        ]
        counts = [
            sum(kind in span for span in spans) for kind in ("assign", "access", "hex")
        ]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(row.spans.split(","))
