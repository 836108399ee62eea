"""End-to-end billing jobs.

Each job function takes ``(spark, data_dir, ...)``: it reads the billing
tables stored as ``<data_dir>/<table>.parquet``, runs one billing task with the
given parameters and returns the result as a DataFrame.  Jobs that also store
outputs write them below the folder the cluster names in
``spark.checkpoint.dir`` unless an output root is passed.

Some jobs come with a DuckDB SQL text that states the same result over the
same tables; ``sql_text(name)`` returns it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def sql_text(name: str) -> str | None:
    """DuckDB SQL stating what job ``name`` returns, when one is written.

    A statement may use another job's result as ``{{other_name}}``; it is
    replaced by that job's SQL in parentheses.
    """
    p = _HERE / f"{name}.sql"
    if not p.exists():
        return None
    text = p.read_text()
    while "{{" in text:
        start = text.index("{{")
        end = text.index("}}", start)
        inner = sql_text(text[start + 2:end].strip())
        text = text[:start] + "(" + _strip_comments(inner) + ")" + text[end + 2:]
    return text


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def sql_names() -> list[str]:
    """Jobs with a SQL statement (files starting with ``_`` are shared parts)."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
