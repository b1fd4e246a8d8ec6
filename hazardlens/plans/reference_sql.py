"""Reference SQL for jobs whose result SQL can state, as an independent check.

Each ``sql/<name>.sql`` file holds one SELECT over the raw tables (as views
named after them) and over other named blocks it lists in a leading
``-- needs: a, b`` line; ``reference_sql(name)`` assembles the WITH chain.
The statements are written for DuckDB and are used by the test suite to
check the Spark jobs on sample folders.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    needs: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            needs += [n.strip() for n in line[len("-- needs:"):].split(",") if n.strip()]
        else:
            body.append(line)
    return needs, "\n".join(body).strip()


def _order(name: str, seen: list[str]) -> None:
    needs, _ = _read(name)
    for dep in needs:
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def reference_sql(name: str) -> str:
    """The complete statement for ``name``, its building blocks inlined as CTEs."""
    chain: list[str] = []
    _order(name, chain)
    blocks = [f"{dep} AS (\n{_read(dep)[1]}\n)" for dep in chain[:-1]]
    body = _read(name)[1]
    return ("WITH " + ",\n".join(blocks) + "\n" + body) if blocks else body


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
