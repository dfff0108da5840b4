"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each `<name>.sql` file computes one job's result over the input tables,
registered as views under their own names; `prelude.sql` holds the shared
definitions of documents, observations and sightings.  The tests compare the
Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def reference_sql() -> dict[str, str]:
    """Every reference statement, with the shared prelude prepended."""
    prelude = _read("prelude.sql").strip()
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        name = entry.name
        if not name.endswith(".sql") or name == "prelude.sql":
            continue
        body = entry.read_text(encoding="utf-8").strip()
        uses_prelude = body.upper().startswith(("SELECT", ","))
        out[name[:-4]] = f"{prelude}\n{body}" if uses_prelude else body
    return out
