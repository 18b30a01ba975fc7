"""Expected-result SQL (DuckDB dialect) for the queries whose result SQL can state.

Each ``<query>.sql`` file sits beside the module that implements the query
and reads the tables as views under their own names.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ("plans", "operators", "sources")


def oracle_queries() -> dict[str, str]:
    out = {}
    for folder in _FOLDERS:
        base = resources.files("editlake") / folder
        for item in sorted(base.iterdir(), key=lambda p: p.name):
            if item.name.endswith(".sql"):
                out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
