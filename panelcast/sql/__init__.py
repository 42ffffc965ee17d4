"""Reference SQL of the queries whose results plain SQL can state.

Each ``<name>.sql`` file computes the same rows as the job of that name, over
the landed tables registered as views under their table names. The files are
written for DuckDB and serve as independent cross-checks of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
