"""Equi-joins that handle skewed join keys.

A side that is known to be small is broadcast. Otherwise row counts per key are estimated, and each
hot key is split over a small grid of salts, with each left row assigned to one grid row and each
right row to one grid column (Okcan and Riedewald, 2011). Every matching pair is still produced
exactly once. Without hot keys, a regular join is used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platemap.checkpoints import (
    materialize,
    materialize_for_join,
    materialize_with_size,
)
from platemap.functions.sql import sum_columns
from platemap.session import get_broadcast_threshold, estimate_size_bytes
from platemap.tasks import parallelism

# Row and pair thresholds above which a key is hot, and the salts per multiple of the threshold.
HOT_ROWS = 10_000
HOT_PAIRS = 2_000_000
_SALTS_PER_MULTIPLE = 3

# With at most this many rows on one side, a key's join cost is linear in the other side.
_SMALL_ROW_COUNT = 48

# Sample one in this many rows to estimate key counts. This affects the plan but not the result.
SIZING_STEP = 16


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    weights: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with few rows per key, using an inner or any left join.

    Pass precomputed row counts per key as ``weights`` (in a ``weight`` column) to avoid an extra
    scan of ``rows``.
    """
    if estimate_size_bytes(lookup) <= get_broadcast_threshold(lookup.sparkSession):
        return rows.join(lookup, list(keys), how)
    if weights is None:
        lookup, can_broadcast = materialize_for_join(lookup)
        if can_broadcast:
            return rows.join(lookup, list(keys), how)
        weights = (
            _sample_with_weight(rows, keys, "weight")
            .groupBy(*keys)
            .agg(*sum_columns(["weight"]))
        )
    hot_keys = _with_salt_counts(
        weights.selectExpr(*keys, "weight AS n_left", "1 AS n_right")
    )
    return salted_join(rows, lookup, keys, hot_keys, how)


def reusable_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Like ``lookup_join``, but shuffle ``rows`` at most once however often the result is read."""
    lookup, can_broadcast = materialize_for_join(lookup)
    if can_broadcast:
        return rows.join(lookup, list(keys), how)
    return materialize(lookup_join(rows, lookup, keys, how))


def balanced_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join with skew handling on both sides. ``right`` is materialized to measure its size."""
    right, can_broadcast = materialize_for_join(right)
    return salted_join(
        left, right, keys, None if can_broadcast else find_hot_keys(left, right, keys)
    )


def find_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return keys with too many rows or pairs for one task, with row and salt counts, or None."""
    samples = _sample_with_weight(left, [*keys, "0 AS n_right"], "n_left").unionByName(
        _sample_with_weight(right, [*keys, "0 AS n_left"], "n_right")
    )
    return _with_salt_counts(
        samples.groupBy(*keys).agg(*sum_columns(["n_left", "n_right"]))
    )


def find_quadratic_keys(
    hot_keys: DataFrame | None, num_tasks: int = 1
) -> DataFrame | None:
    """Return hot keys that are large on both sides with too many pairs for ``num_tasks``, or None.

    Salting only redistributes this work, so callers should avoid generating the pairs if they can.
    """
    if hot_keys is None:
        return None
    exceeds_pair_limit = f"double(n_left) * n_right > {num_tasks * HOT_PAIRS}"
    quadratic_keys = hot_keys.filter(
        f"{exceeds_pair_limit} AND least(n_left, n_right) > {_SMALL_ROW_COUNT}"
    )
    return None if quadratic_keys.isEmpty() else quadratic_keys


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Join on ``keys``, salting the key values in ``hot_keys``.

    Salts are a hash of the row's content, so partitioning is deterministic across task retries.
    """
    if hot_keys is None:
        return left.join(right, list(keys), how)
    hot_keys = hot_keys.selectExpr(
        *(f"{key} AS hot_{key}" for key in keys), "left_salts", "right_salts"
    )
    is_hot = F.expr(" AND ".join(f"{key} <=> hot_{key}" for key in keys))
    salted_keys = [*keys, "left_salt", "right_salt"]

    def with_salts(df: DataFrame, side: str, other_side: str) -> DataFrame:
        row_hash = f"xxhash64({', '.join(df.columns)})"
        replicated = df.join(hot_keys, is_hot, "left").selectExpr(
            *df.columns,
            f"int(pmod({row_hash}, coalesce({side}_salts, 1))) AS {side}_salt",
            f"explode(sequence(0, coalesce({other_side}_salts, 1) - 1)) AS {other_side}_salt",
        )
        # Spark normalizes floating-point join keys, so repartitioning here would shuffle twice.
        if any(
            dtype in ("float", "double") for name, dtype in df.dtypes if name in keys
        ):
            return replicated
        # The join is CPU-heavy but small in bytes, so fix the partition count to prevent coalescing.
        return replicated.repartition(_task_count(df), *salted_keys)

    joined = with_salts(left, "left", "right").join(
        with_salts(right, "right", "left"), salted_keys, how
    )
    return joined.drop("left_salt", "right_salt")


def _sample_with_weight(
    rows: DataFrame, select_exprs: Sequence[str], weight: str
) -> DataFrame:
    return rows.selectExpr(*select_exprs, f"{SIZING_STEP} AS {weight}").sample(
        1 / SIZING_STEP, seed=0
    )


def _with_salt_counts(key_counts: DataFrame) -> DataFrame | None:
    """Return hot keys with the left and right salt counts that minimize replication, or None.

    A lookup table gets a single right salt so that left joins stay correct.
    """
    pair_load = f"double(n_left) * n_right / {HOT_PAIRS}"
    row_load = f"(n_left + n_right) / {HOT_ROWS}"
    optimal_left_salts = "IF(n_right > 1, sqrt(salts * (n_left + 1) / n_right), salts)"
    hot_keys, size = materialize_with_size(
        key_counts.selectExpr("*", f"greatest({pair_load}, {row_load}) AS work")
        .filter("work > 1")
        .selectExpr(
            "*",
            f"least(ceil({_SALTS_PER_MULTIPLE} * work), {_task_count(key_counts)}) salts",
        )
        .selectExpr("*", f"int(least(ceil({optimal_left_salts}), salts)) AS left_salts")
        .selectExpr(
            *key_counts.columns,
            "left_salts",
            "int(ceil(salts / left_salts)) AS right_salts",
        )
    )
    return hot_keys if size else None


def _task_count(rows: DataFrame) -> int:
    spark = rows.sparkSession
    return max(
        4 * parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
