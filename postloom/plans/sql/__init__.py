"""The reports stated in plain SQL (DuckDB's dialect), with no regard for scale.

They say exactly what a report returns, and the tests compare the two. ``<report>.sql`` runs over the
input tables and the shared views in ``views/``. Instants are UTC timestamps without a zone.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_reports() -> list[str]:
    """The names of the reports that have a statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_report_sql(report: str) -> str:
    """A report's statement, ready to run."""
    return prepend_views((_SQL_DIR / f"{report}.sql").read_text(encoding="utf-8"))


def prepend_views(query: str) -> str:
    """A query with the shared views that it needs in front."""
    views = ",\n".join(
        f"{name} AS (\n{sql})"
        for name, sql in _resolve_view_dependencies(query).items()
    )
    return f"WITH {views}\nSELECT * FROM (\n{query})" if views else query


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """The views that ``sql`` reads, directly or not, each after those that it reads itself."""
    used: dict[str, str] = {}
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
        path = _SQL_DIR / "views" / f"{name}.sql"
        if path.exists() and name not in used:
            view = path.read_text(encoding="utf-8")
            used |= _resolve_view_dependencies(view) | {name: view}
    return used
