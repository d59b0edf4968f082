"""Tests for table storage guarantees and exports."""

from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from platemap.plans import search, upkeep
from platemap.queries.common import read_establishments
from platemap.sources.warehouse import SchemaMismatchError


def read_column_per_file(directory, column_name):
    files = sorted(Path(directory).glob("*.parquet"))
    return [pq.read_table(file)[column_name].drop_null().to_pylist() for file in files]


def test_schema_mismatch_raises_and_leaves_table_unchanged(spark, warehouse):
    warehouse.publish({"establishments": spark.range(3)})
    with pytest.raises(SchemaMismatchError):
        upkeep.ensure_table(warehouse)
    assert warehouse.read("establishments").count() == 3
