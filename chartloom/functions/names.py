"""Quoting for column names derived from data."""


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"
