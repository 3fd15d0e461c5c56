"""Reference SQL for corpus job results, written as DuckDB queries over the input tables."""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


PAGE_RECORDS_SQL = _read("page_records")
QUALITY_VERDICTS_SQL = _read("quality_verdicts")
EXACT_DUPLICATES_SQL = _read("exact_duplicates")
