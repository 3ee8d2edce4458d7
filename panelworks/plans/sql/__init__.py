"""Reference SQL of the named queries, for checking them against an independent engine.

``panel_cells.sql`` defines the shared steps (raw feed to current values,
dense panel, filled panel, wide table, scaled variables and indices) as
common table expressions; each ``<query>.sql`` is the final ``SELECT`` of one
query over those steps.  The statements are written for DuckDB with the
input tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
SHARED = "panel_cells"


def shared_steps() -> str:
    """The shared common table expressions (a ``WITH`` list, without a final ``SELECT``)."""
    return (HERE / f"{SHARED}.sql").read_text().rstrip()


def reference_sql() -> dict[str, str]:
    """Query name -> complete SQL statement (shared steps followed by the query's own select)."""
    shared = shared_steps()
    return {
        path.stem: shared + "\n" + path.read_text()
        for path in sorted(HERE.glob("*.sql"))
        if path.stem != SHARED
    }
