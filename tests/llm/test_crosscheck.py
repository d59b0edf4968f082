"""Cross-check corpus jobs that have a plain SQL equivalent against DuckDB."""

import duckdb
import pytest

from platemap.llm import crosscheck, queries
from tests.llm.documents import to_multiset


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.passage_dedup, crosscheck.PASSAGE_DEDUP),
        (queries.jaccard_groups, crosscheck.JACCARD_GROUPS),
    ],
    ids=["passage_dedup", "jaccard_groups"],
)
def test_job_matches_reference_sql(spark, medium_dir, job, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement)
        result = job(spark, medium_dir)
        assert result.columns == expected.columns
        assert to_multiset(result) == to_multiset(expected.fetchall())
