"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<name>.sql`` file holds one SELECT that reads the raw tables or other
named results. Its first line may list those results as ``-- needs: a, b``.
:func:`reference_sql` inlines the needed results as common table expressions,
so the returned text runs over views named after the raw tables alone. The
tests compare every query with its reference SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _body(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    needs: list[str] = []
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- needs:"):
        needs = [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]
    return needs, text.strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The runnable SQL for ``name`` with every needed result inlined."""
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...] = ()) -> None:
        if n in order:
            return
        if n in stack:
            raise ValueError(f"cycle through {n}")
        for dep in _body(n)[0]:
            visit(dep, stack + (n,))
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_body(n)[1]}\n)" for n in order]
    return "WITH RECURSIVE " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
