"""Reference SQL implementations of the queries, in the DuckDB dialect.

Each statement is in the `sql` folder next to its query. It expresses the same logic as simply as
possible, without regard to scale, and the tests compare the results of the two.
"""

from __future__ import annotations

import re
from importlib import resources

# Statements that others can reference as CTEs. Each depends only on those listed before it.
_REUSED = {
    "stage_patients": "chartloom.models",
    "stage_conditions": "chartloom.models",
    "build_person": "chartloom.models",
    "build_condition_occurrence": "chartloom.models",
    "build_concept": "chartloom.models",
    "build_measurement": "chartloom.models",
    "condition_summary": "chartloom.models",
    "condition_prevalence": "chartloom.models",
    "condition_by_gender": "chartloom.models",
    "patient_demographics": "chartloom.models",
    "patient_age_distribution": "chartloom.models",
    "map_condition_concepts": "chartloom.vocabulary",
    "patient_identity_groups": "chartloom.identity",
}


def load_statements(package: str) -> dict[str, str]:
    """Load a package's SQL statements with their shared CTEs, keyed by query name."""
    folder = resources.files(package).joinpath("sql")
    files = sorted(folder.iterdir(), key=str) if folder.is_dir() else []
    return {
        file.name.removesuffix(".sql"): with_shared_views(file.read_text("utf-8"))
        for file in files
        if file.name.endswith(".sql")
    }


def with_shared_views(statement: str) -> str:
    """Prepend the shared views and any referenced reusable statements as CTEs."""
    ctes = ""
    for name, package in reversed(_REUSED.items()):
        if re.search(rf"\b{name}\b", ctes + statement):
            cte_sql = (
                resources.files(package).joinpath(f"sql/{name}.sql").read_text("utf-8")
            )
            ctes = f", {name} AS (\n{cte_sql})\n{ctes}"
    views = resources.files(__name__).joinpath("shared_views.sql").read_text("utf-8")
    return f"{views}{ctes}SELECT * FROM (\n{statement}\n)"
