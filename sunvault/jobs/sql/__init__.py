"""DuckDB reference SQL for jobs whose result plain SQL can state.

Each ``NAME.sql`` file computes the same rows as job ``NAME`` over the raw
tables registered as views under their own names.  Tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map job name to its reference SQL text."""
    folder = resources.files(__name__)
    return {
        f.name[: -len(".sql")]: f.read_text()
        for f in folder.iterdir()
        if f.name.endswith(".sql")
    }
