"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections import Counter

# Extra columns whose names collide with the operators' internal or output columns.
CLASHING_COLUMN_NAMES = (
    "row",
    "block",
    "document",
    "score",
    "ids",
    "size",
    "start",
    "toxic",
    "a.b",
)


def random_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(n_words))


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` random words in ``text`` with unique tokens."""
    words = text.split()
    for pos in random.Random(seed).sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}at{pos}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c "),
    (904, "one"),
    (905, "One"),
    (906, "naïve 東京 🙂 é \x00 nul bound \x1c\x85 ΟΣ İ"),
    (None, random_text("nameless", 90)),
    (None, random_text("nameless", 90)),
    (None, None),
    (907, random_text("twice", 90)),
    (907, random_text("twice", 90)),
    (908, random_text("one text", 90)),
    (908, random_text("another text", 90)),
    (-(2**63), random_text("least", 90)),
    (2**40, random_text("least", 90)),
    (909, random_text("long", 160_000)),
    (910, "z" * 3000),
    (911, "la " * 700),
]


def table(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` pairs, adding ``CLASHING_COLUMN_NAMES``."""
    docs = spark.createDataFrame(list(rows), "doc_id bigint, text string")
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CLASHING_COLUMN_NAMES)
    )


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of nested tuples."""

    def to_hashable(value):
        if isinstance(value, (list, tuple)):
            return tuple(map(to_hashable, value))
        return bytes(value) if isinstance(value, bytearray) else value

    return Counter(
        map(to_hashable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def positions_to_spans(positions):
    """Merge consecutive positions into half-open ``(start, end)`` spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return list(zip(starts, ends))
