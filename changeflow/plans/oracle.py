"""Reference SQL (DuckDB) for the jobs whose answer SQL can state.

Each ``sql/<job>.sql`` file holds the query-specific part; it is appended to a shared
prelude of common table expressions (``_topic.sql`` for the topic, or the file named
on a ``-- prelude:`` first line).  The SQL reads the landed tables registered as views
under their own names and is used to check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _compose(text: str) -> str:
    prelude = "_topic"
    first, _, rest = text.partition("\n")
    if first.startswith("-- prelude:"):
        prelude, text = first.split(":", 1)[1].strip(), rest
    head = (SQL_DIR / f"{prelude}.sql").read_text()
    body = text.strip()
    joiner = "\n" if body.startswith(",") else "\n"
    return head.rstrip() + joiner + body + "\n"


def reference_sql() -> dict[str, str]:
    """Job name -> complete DuckDB query."""
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        out[path.stem] = _compose(path.read_text())
    return out
