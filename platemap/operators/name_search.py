"""Match many name prefixes against many names with an equi-join.

Each pattern is reduced to a *blocking key* (the ``clue`` column) that every matching name must
contain: its literal prefix or, if it starts with a wildcard, a short n-gram from later in the
pattern. Names are indexed by their prefixes and n-grams of the required lengths, and the full
pattern is tested only on pairs that share a key.
"""

from pyspark.sql import DataFrame

from platemap.checkpoints import materialize
from platemap.functions.sql import array, string
from platemap.functions.text import has_wildcard, prefix_regex
from platemap.operators.skew import balanced_join
from platemap.tasks import repartition_for_parallelism

_MAX_PREFIX_LENGTH = 12
_MAX_NGRAM_LENGTH = 3


def normalize_search_pattern(prefix: str) -> str:
    """Lowercase a prefix and strip redundant wildcards, so that equivalent searches run only once."""
    redundant_wildcards = string(r"%++\z|(?<=%)%")
    return (
        f"IF(translate({prefix}, '%_', '') = '', replace({prefix}, '%', ''),"
        f" regexp_replace(lower({prefix}), {redundant_wildcards}, ''))"
    )


def match_names(patterns: DataFrame, names: DataFrame) -> DataFrame:
    """Join each distinct ``pattern`` to the rows of ``names`` whose lowercase ``name`` it matches."""
    blocking_keys, names = materialize(
        _extract_blocking_keys(patterns)
    ), repartition_for_parallelism(names)
    key_specs = blocking_keys.selectExpr(
        "collect_set(struct(at_start, length(clue)))"
    ).first()[0]
    prefix_exprs = [
        f"left(name, {length})" for is_prefix, length in key_specs if is_prefix
    ]
    ngram_exprs = [
        f"regexp_extract_all(name, '(?s)(?=(.{{{length}}}))')"
        for is_prefix, length in key_specs
        if not is_prefix
    ]

    def build_index(is_prefix: bool, keys_expr: str) -> DataFrame:
        distinct_keys = f"array_distinct(CAST({keys_expr} AS array<string>))"
        return names.selectExpr(
            "*", f"{is_prefix} AS at_start", f"explode({distinct_keys}) AS clue"
        )

    index = build_index(True, array(prefix_exprs))
    if ngram_exprs:
        index = index.union(build_index(False, f"concat({', '.join(ngram_exprs)})"))
    # Prefilter with two string checks, which are far cheaper than compiling a regex for each pair.
    prefilter = "startswith(name, beginning) AND contains(name, longest_run)"
    return (
        balanced_join(index, blocking_keys, ["clue", "at_start"])
        .filter(
            f"IF(regex IS NULL, startswith(name, pattern), {prefilter} AND name RLIKE regex)"
        )
        .select("pattern", *names.columns)
    )


def _extract_blocking_keys(patterns: DataFrame) -> DataFrame:
    literals = "split(pattern, '[%_]')"
    longest_literal = f"array_max(transform({literals}, run -> struct(length(run), run AS text))).text"
    return patterns.selectExpr(
        "pattern",
        f"CASE WHEN {has_wildcard('pattern')} THEN {prefix_regex('pattern')} END AS regex",
        f"left({literals}[0], {_MAX_PREFIX_LENGTH}) AS beginning",
        f"{longest_literal} AS longest_run",
        f"left(longest_run, {_MAX_NGRAM_LENGTH}) AS fragment",
        "length(beginning) >= length(fragment) AS at_start",
        "IF(at_start, beginning, fragment) AS clue",
    ).drop("fragment")
