"""DuckDB reference queries that the tests compare job results against.

Each job's query is stored next to its code as `<job>.sql` and is written for clarity rather than
scale. It may use the views in `netweir.sql.views` and the `$record` placeholder for the 17 flow fields.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from netweir.schema import FLOW_FIELDS
from netweir.sql.views import VIEWS


def with_views(query: str) -> str:
    """Return `query` as a single statement over the input tables, with the views it needs defined as CTEs."""
    ctes: list[str] = []
    for name, body in reversed(VIEWS.items()):
        if any(re.search(rf"\b{name}\b", sql) for sql in (query, *ctes)):
            ctes.insert(0, f"{name} AS ({body})")
    if ctes:
        query = f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query}\n)"
    return query.replace("$record", ", ".join(FLOW_FIELDS))


def get_job_sql(job: Callable) -> str | None:
    """Return a job's reference query, or None if its result is not determined by the input alone."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return with_views(path.read_text(encoding="utf-8")) if path.exists() else None
