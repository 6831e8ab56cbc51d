"""DuckDB SQL stating what some jobs return, over the input tables as views.

Used by the tests to check the Spark jobs against an independent engine.
``load(name)`` returns the text of ``<name>.sql``; the statements share the
CTEs in ``_prelude_*.sql``.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def load(name: str) -> str:
    text = _read(name)
    for prelude in ("sites", "levels", "matrix", "levelfiles"):
        text = text.replace(f"-- @{prelude}\n", _read(f"_prelude_{prelude}"))
    return text


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))
