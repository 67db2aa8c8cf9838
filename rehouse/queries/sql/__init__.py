"""Reference implementations of the built-in jobs in plain DuckDB SQL over the input tables.

These queries are not designed to scale. They document the jobs and validate their results on small datasets.
Surrogate ID columns are omitted where a job may assign arbitrary values.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib import resources


def names() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(_read_sql_files(""))


def statement(name: str) -> str:
    """Return a job's reference query, including the view definitions it needs to run."""
    return with_views(_read_sql_files("")[name])


def with_views(query: str) -> str:
    """Prepend the shared views that a query depends on as CTEs, in dependency order."""
    views = _read_sql_files("views")
    dependencies: dict[str, set[str]] = {}
    pending_views = _find_referenced_views(query, views)
    while pending_views:
        view = pending_views.pop()
        dependencies[view] = _find_referenced_views(views[view], views)
        pending_views |= dependencies[view] - dependencies.keys()
    if not dependencies:
        return query
    ctes = ",\n".join(
        f"{view} AS (\n{views[view]})"
        for view in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _read_sql_files(folder: str) -> dict[str, str]:
    files = (
        file
        for file in (resources.files(__name__) / folder).iterdir()
        if file.name.endswith(".sql")
    )
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}


def _find_referenced_views(query: str, views: dict[str, str]) -> set[str]:
    return set(re.findall(r"\b(?:FROM|JOIN) (\w+)", query)) & views.keys()
