"""Exact ranks, ntiles and medians without shuffling a large group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from platemap.checkpoints import materialize, materialize_with_count
from platemap.functions.sql import exprs
from platemap.operators.skew import lookup_join

# Up to this many rows, a single-task sort is cheaper than range-partitioned ranking.
ROWS_PER_SORT = 20_000


def with_rank(
    rows: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Add ``rank``, the 1-based row number ordered by ``order_cols``, and ``group_size``.

    Groups are defined by ``group_cols``, which must not be null. Large inputs are range-partitioned
    and numbered within each partition; only the partition counts go through a window, to compute
    the offsets. Pass ``row_count`` if ``rows`` is already materialized.
    """
    if row_count is None:
        rows, row_count = materialize_with_count(rows)
    partition_by = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    if row_count <= ROWS_PER_SORT:
        return rows.selectExpr(
            "*",
            f"bigint(row_number() OVER ({partition_by} ORDER BY {', '.join(order_cols)})) AS rank",
            f"count(*) OVER ({partition_by}) AS group_size",
        )
    numbered = materialize(
        rows.repartitionByRange(*group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS slice",
            "monotonically_increasing_id() AS line",
        )
    )
    offsets = (
        numbered.groupBy(*group_cols, "slice")
        .agg(*exprs("count(*) AS lines", "min(line) AS first_line"))
        .selectExpr(
            *group_cols,
            "slice",
            f"sum(lines) OVER ({partition_by} ORDER BY slice) - lines - first_line + 1 AS shift",
            f"sum(lines) OVER ({partition_by}) AS group_size",
        )
    )
    return numbered.join(offsets, [*group_cols, "slice"]).selectExpr(
        *rows.columns, "line + shift AS rank", "group_size"
    )


def ntile_from_rank(num_buckets: int) -> str:
    """Build SQL for ``ntile`` from ``rank`` and ``group_size``; earlier buckets get the extra rows."""
    size = f"(group_size DIV {num_buckets})"
    remainder = f"(group_size % {num_buckets})"
    return (
        f"int(1 + IF(rank <= {remainder} * ({size} + 1), (rank - 1) DIV ({size} + 1),"
        f" (rank - 1 - {remainder}) DIV {size}))"
    )


def exact_medians(
    rows: DataFrame, value_cols: Sequence[str], key: str, row_key: str
) -> DataFrame:
    """Compute the exact median of each of ``value_cols`` per ``key``.

    Spark's ``median`` holds a whole group in memory, so large groups are ranked instead. The
    unique ``row_key`` breaks ties, so that equal values can be split across partitions.
    """
    group_sizes = rows.groupBy(key).agg(*exprs("count(*) AS weight"))
    large_groups, num_large_groups = materialize_with_count(
        group_sizes.filter(f"weight > {ROWS_PER_SORT}")
    )
    median_exprs = exprs(*(f"median({name}) AS {name}" for name in value_cols))
    if not num_large_groups:
        return rows.groupBy(key).agg(*median_exprs)

    small_group_rows, large_group_rows = (
        lookup_join(rows, large_groups, [key], how, large_groups)
        for how in ("anti", "semi")
    )
    unpivoted = large_group_rows.unpivot(
        [key, row_key], list(value_cols), "name", "value"
    )
    large_group_medians = (
        with_rank(unpivoted, ["value", row_key], [key, "name"])
        .filter("rank IN ((group_size + 1) DIV 2, group_size DIV 2 + 1)")
        .groupBy(key)
        .agg(
            *exprs(
                *(
                    f"avg(value) FILTER (WHERE name = '{name}') AS {name}"
                    for name in value_cols
                )
            )
        )
    )
    return small_group_rows.groupBy(key).agg(*median_exprs).union(large_group_medians)
