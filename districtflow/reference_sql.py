"""DuckDB statements that state what some queries return, used to test them.

Each ``.sql`` file beside the query modules is named after the query it states;
the raw tables are expected as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def all_reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for path in sorted(_ROOT.glob("plans/sql/*.sql")):
        out[path.stem] = path.read_text(encoding="utf-8")
    return out
