"""Reference SQL of some queries, for DuckDB over the landed tables as views.

Each ``<name>.sql`` file states what the query of that name returns, in plain
SQL over the landed tables (registered as views under their names). A file
whose first line is ``-- with: <fragment>`` is prefixed with the common table
expressions of ``<fragment>.sql``; ``_warehouse.sql`` holds the steps from the
landed tables to the warehouse a full load builds.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text(encoding="utf-8")


def expand(sql: str) -> str:
    first, _, rest = sql.partition("\n")
    if first.startswith("-- with:"):
        fragment = _text(first.split(":", 1)[1].strip() + ".sql")
        ctes = "\n".join(line for line in fragment.splitlines() if not line.startswith("--"))
        # A query may go on with expressions of its own.
        return f"WITH {ctes.rstrip()}{rest}" if rest.startswith(",") else f"WITH {ctes}\n{rest}"
    return sql


def reference_queries() -> dict[str, str]:
    folder = resources.files(__name__)
    return {p.name[:-4]: expand(p.read_text(encoding="utf-8"))
            for p in sorted(folder.iterdir(), key=lambda p: p.name)
            if p.name.endswith(".sql") and not p.name.startswith("_")}
