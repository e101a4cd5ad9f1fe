"""Operators: pure DataFrame functions grouped by subject.

``sql/`` holds reference SQL (DuckDB dialect) that states the result of many of
the operators over the raw tables; the tests compare each operator with it.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str, **params: str) -> str:
    """The reference SQL ``name`` with its ``$param`` placeholders filled.

    ``$dictionary`` (and ``$dictionary_before`` / ``$dictionary_after``) expand to
    the dictionary SQL of the given day parameters.
    """
    text = Template((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
    values = dict(params)
    if "$dictionary" in text.template and "day" in params:
        values.setdefault("dictionary", reference_sql("dictionary", day=params["day"]))
    if "$device_ids" in text.template:
        values.setdefault("device_ids", reference_sql("device_ids"))
    for side in ("before", "after"):
        if f"$dictionary_{side}" in text.template:
            values.setdefault(f"dictionary_{side}", reference_sql("dictionary", day=params[side]))
    return text.substitute(values)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
