"""Parse numbers from feed text, and match and format business names."""

from platemap.functions.sql import string

INTEGER = r"[+-]?\d++"
DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def try_parse_integer(text: str, data_type: str) -> str:
    """Parse ``text`` as an integer, returning null for non-numeric text, fractions and overflow."""
    return _try_parse_number(text, INTEGER, data_type)


def try_parse_double(text: str) -> str:
    """Parse ``text`` as a double, returning null for invalid input such as ``NaN`` and ``1,5``."""
    return _try_parse_number(text, DECIMAL, "double")


def _try_parse_number(text: str, pattern: str, data_type: str) -> str:
    anchored_pattern = string(rf"\A\s*+({pattern})\s*+\z")
    return f"try_cast(CASE WHEN {text} RLIKE {anchored_pattern} THEN {text} END AS {data_type})"


def title_case(text: str) -> str:
    """Convert ``text`` to title case, treating only ASCII spaces as word separators.

    ``initcap`` does this for ASCII text, but has other rules for letters such as ``ß`` and ``ǆ``.
    """
    words = (
        f"transform(split(lower({text}), ' '), w -> upper(left(w, 1)) || substr(w, 2))"
    )
    return f"IF(octet_length({text}) = length({text}), initcap({text}), array_join({words}, ' '))"


def normalize_name(name: str) -> str:
    """Lowercase a name and remove extra spaces, so a chain's outlets share a grouping key."""
    return f"trim(regexp_replace(lower({name}), ' {{2,}}', ' '))"


def fold_case(text: str) -> str:
    """Case-fold ``text`` for searching: lowercase it and map final sigma to regular sigma."""
    return f"replace(lower({text}), 'ς', 'σ')"


def prefix_regex(prefix: str) -> str:
    """Convert a prefix to a regex, treating only ``%`` and ``_`` as wildcards.

    Each part between two ``%`` is an atomic group. Unlike ``LIKE``, this avoids catastrophic
    backtracking on a prefix with many wildcards.
    """
    punctuation = string(r"[\p{Punct}&&[^%_]]")
    replacement = string(r"\\$0")
    escaped = f"regexp_replace({prefix}, {punctuation}, {replacement})"
    return f"concat('(?s)^(?>', replace(replace({escaped}, '_', '.'), '%', ')(?>.*?'), ')')"


def has_wildcard(prefix: str) -> str:
    """Check whether ``prefix`` contains ``%`` (any characters) or ``_`` (any one character)."""
    return f"(contains({prefix}, '%') OR contains({prefix}, '_'))"


def matches_prefix(name: str, prefix: str) -> str:
    """Check whether ``name`` starts with ``prefix``, ignoring case and supporting wildcards."""
    name, prefix = fold_case(name), fold_case(prefix)
    return (
        f"IF({has_wildcard(prefix)}, {name} RLIKE {prefix_regex(prefix)},"
        f" startswith({name}, {prefix}))"
    )
