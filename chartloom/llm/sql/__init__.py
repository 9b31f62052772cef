"""DuckDB SQL implementations of the queries that can be fully expressed in SQL."""

from importlib import resources


def get_sql_statements() -> dict[str, str]:
    """Return the SQL statements keyed by query name."""
    files = [
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    ]
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}
