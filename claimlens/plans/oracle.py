"""Reference SQL (DuckDB dialect) for queries whose answer plain SQL can state.

Each ``sql/<query>.sql`` file computes one query over the input tables registered as views
under their names (``release_rows``, ``load_history``, ``query_history``, ...). Files may
start with ``-- uses: <fragment>``; the named fragments in ``sql/_<fragment>.sql`` are common
table expressions placed in front (the star schema, for instance). Tests compare the Spark
jobs with these queries.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
        return fh.read()


def compose(name: str) -> str:
    """The full SQL text of query ``name`` with its fragments expanded."""
    body = _read(f"{name}.sql")
    uses = []
    lines = body.splitlines()
    while lines and lines[0].startswith("-- uses:"):
        uses += [u.strip() for u in lines.pop(0)[len("-- uses:"):].split(",") if u.strip()]
    if not uses:
        return "\n".join(lines)
    ctes = ",\n".join(_read(f"_{u}.sql").strip().rstrip(",") for u in uses)
    rest = "\n".join(lines).strip()
    if rest.upper().startswith("WITH "):
        return f"WITH {ctes},\n{rest[5:]}"
    return f"WITH {ctes}\n{rest}"


def oracle_queries() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    names = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))
    return {n: compose(n) for n in names}
