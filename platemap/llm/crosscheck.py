"""Independent DuckDB SQL reference implementations of two built-in corpus jobs."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"

PASSAGE_DEDUP = (_SQL_DIR / "passage_dedup.sql").read_text("utf-8")
JACCARD_GROUPS = (_SQL_DIR / "jaccard_groups.sql").read_text("utf-8")
