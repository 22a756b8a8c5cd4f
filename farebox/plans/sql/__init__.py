"""Reference SQL for DuckDB over the site tables, used to test the Spark plans.

Each ``<name>.sql`` states what the query of that name returns.  ``{booking_keys}`` stands
for the quoted attribute names of a booking; literal braces are doubled.
"""

from __future__ import annotations

from pathlib import Path

from farebox.operators.eav import booking_keys

_HERE = Path(__file__).resolve().parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The DuckDB statement for ``name``."""
    keys = ", ".join(f"'{k}'" for k in booking_keys())
    return (_HERE / f"{name}.sql").read_text().format(booking_keys=keys)
