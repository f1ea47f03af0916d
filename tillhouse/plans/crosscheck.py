"""Reference implementations of the queries in plain DuckDB SQL, used by tests to verify results.

Each ``sql/<query>.sql`` reads the raw tables by name, along with the common table expressions in
``sql/_models.sql``. The SQL follows the definitions literally and ignores performance, so that it
shares no optimizations with the Spark code.
"""

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load_statements(sql_dir: Path = SQL_FOLDER) -> dict[str, str]:
    """Return a complete SQL statement for each query file in ``sql_dir``, keyed by query name."""
    model_ctes = (SQL_FOLDER / "_models.sql").read_text(encoding="utf-8")
    return {
        path.stem: f"{model_ctes}\nSELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in sorted(sql_dir.glob("[a-z]*.sql"))
    }
