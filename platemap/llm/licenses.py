"""Detect license mentions and standard license notices in text.

Phrases and templates are compiled into a single token automaton. Vectorized operations map words
to token ids and filter out nearly all start positions, so the automaton only runs from the
remaining candidates. No shuffle is required.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platemap.llm.license_templates import PHRASES, TEMPLATES
from platemap.llm.texts import ALPHANUMERIC, Words, map_texts
from platemap.llm.token_automaton import TokenAutomaton

_MATCHES_TYPE = "array<struct<label: string, start: bigint, end: bigint>>"


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, license ``mentions``, ``notices`` and ``score`` per row.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. ``mentions``
    holds matches of ``phrases`` and ``notices`` holds matches of ``templates``. Each match has a
    ``label`` and ``start`` and ``end`` word offsets; matches are sorted by start, then by definition
    order. A notice must match every required word of its template. The score is 1 if there is a
    notice, 0.5 if there are only mentions, and 0 otherwise.

    A null or empty text has no words and scores 0. Duplicate rows and null ids are scanned
    normally, extra columns are ignored, and empty input produces empty output.
    """
    automaton = TokenAutomaton([*phrases, *templates.values()])
    labels = [*phrases.values(), *templates]
    n_phrases = len(phrases)
    vocabulary = pa.array(list(automaton.words), pa.binary())

    def scan_batch(texts: pa.StringArray) -> list:
        words = Words.of(pc.ascii_lower(texts), ALPHANUMERIC)
        token_ids = (
            pc.index_in(words.values(), vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        starts = automaton.possible_starts(token_ids)
        start_offsets = np.searchsorted(starts, words.offsets)
        mentions, notices = ([[] for _ in range(len(texts))] for _ in range(2))
        for row in np.flatnonzero(np.diff(start_offsets)):
            doc_start, doc_end = words.offsets[row : row + 2]
            local_starts = (
                starts[start_offsets[row] : start_offsets[row + 1]] - doc_start
            )
            for template_id, *span in automaton.matches(
                token_ids[doc_start:doc_end], local_starts.tolist()
            ):
                matches = mentions if template_id < n_phrases else notices
                matches[row].append((labels[template_id], *span))
        return [words.counts, mentions, notices]

    results = map_texts(
        docs,
        scan_batch,
        f"n_words bigint, mentions {_MATCHES_TYPE}, notices {_MATCHES_TYPE}",
    )
    score = (
        F.when(F.size("notices") > 0, 1.0)
        .when(F.size("mentions") > 0, 0.5)
        .otherwise(0.0)
    )
    return results.withColumn("score", score)
