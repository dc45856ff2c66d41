"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` reads the warehouse tables under their own names. A file
may embed another query as a subquery with ``{{name}}``. The tests compare the
Spark jobs with these statements on the sample warehouses.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def _raw() -> dict[str, str]:
    folder = resources.files(__package__)
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}


def expand(text: str, sources: dict[str, str]) -> str:
    """Replace ``{{name}}`` with the (expanded) statement of ``name``."""
    def sub(match):
        return "(" + expand(sources[match.group(1)].strip().rstrip(";"), sources) + ")"
    return _PLACEHOLDER.sub(sub, text)


def reference_sql() -> dict[str, str]:
    """Query name -> self-contained SQL text."""
    sources = _raw()
    return {name: expand(text, sources).strip().rstrip(";") for name, text in sources.items()}
