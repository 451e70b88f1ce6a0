"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<name>.sql`` file beside the operators is one SELECT over the raw
tables (``meter_reads``, ``meters``, ...) and over other reference results
it names on a first ``-- uses: a, b`` line. ``reference_sql(name)`` returns
a self-contained statement with those results inlined as CTEs, in
dependency order. The test suite runs it in DuckDB and compares it with the
Spark job row for row.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent.parent
# Folders holding reference statements, beside the code of their jobs.
SQL_DIRS = (PACKAGE_DIR / "operators", PACKAGE_DIR / "streaming")


def _path(name: str) -> Path:
    for folder in SQL_DIRS:
        candidate = folder / f"{name}.sql"
        if candidate.exists():
            return candidate
    raise FileNotFoundError(f"no reference SQL named {name}")


@lru_cache(maxsize=None)
def _read(name: str) -> tuple[tuple[str, ...], str]:
    text = _path(name).read_text()
    uses: tuple[str, ...] = ()
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        uses = tuple(u.strip() for u in first[len("-- uses:"):].split(",") if u.strip())
    return uses, text.strip().rstrip(";")


def available() -> list[str]:
    """Names of every reference statement."""
    return sorted(p.stem for folder in SQL_DIRS for p in folder.glob("*.sql"))


def _order(name: str, seen: list[str], stack: tuple[str, ...] = ()) -> None:
    if name in stack:
        raise ValueError(f"cyclic reference SQL: {' -> '.join(stack + (name,))}")
    for dep in _read(name)[0]:
        _order(dep, seen, stack + (name,))
    if name not in seen:
        seen.append(name)


def reference_sql(name: str) -> str:
    """Self-contained DuckDB statement for ``name``."""
    order: list[str] = []
    _order(name, order)
    ctes = [f"{dep} AS (\n{_read(dep)[1]}\n)" for dep in order[:-1]]
    body = _read(name)[1]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM (\n" + body + "\n)"
