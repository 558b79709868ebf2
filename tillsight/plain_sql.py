"""Reference implementations of the jobs in DuckDB SQL, not optimized for scale.

Each job that can be expressed in SQL has a file of the same name in the ``sql`` folder next to its
code. The queries serve as readable specifications, and the tests compare each job with its query.
"""

from importlib.resources import files

_SQL_FOLDERS = (files("tillsight.plans") / "sql", files("tillsight.streaming") / "sql")
_DEFINITIONS_FILE = "shared_definitions.sql"


def load_sql_statements() -> dict[str, str]:
    """Return complete SQL statements by job name. They query views named after the input tables."""
    sql_by_filename = {
        file.name: file.read_text(encoding="utf-8")
        for folder in _SQL_FOLDERS
        for file in folder.iterdir()
    }
    definitions = sql_by_filename.pop(_DEFINITIONS_FILE)
    return {
        filename.removesuffix(".sql"): f"{definitions}\nSELECT * FROM (\n{query})"
        for filename, query in sorted(sql_by_filename.items())
    }
