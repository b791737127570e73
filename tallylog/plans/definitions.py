"""Reference queries in DuckDB SQL, used to validate the results of the Spark plans.

Queries in ``sql/`` read the dataset's tables by name. They may also use the views in
``sql/views/``, which `sql_for` prepends as CTEs.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

# In dependency order: each view may reference earlier ones.
_VIEWS = ["logs", "payloads", "records", "parsed", "requests", "csv_fields", "imported"]


def defined_plans() -> list[str]:
    """Return the names of the plans that have a reference query."""
    filenames = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def sql_for(plan_name: str) -> str:
    """Return the plan's reference query with its required views inlined as CTEs."""
    query = (_SQL_DIR / f"{plan_name}.sql").read_text()
    ctes: list[str] = []
    for name in reversed(_VIEWS):
        if re.search(rf"\b(?:FROM|JOIN) {name}\b", "\n".join([query, *ctes])):
            view_sql = (_SQL_DIR / "views" / f"{name}.sql").read_text()
            ctes.insert(0, f"{name} AS (\n{view_sql})")
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})"
