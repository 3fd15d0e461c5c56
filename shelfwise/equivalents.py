"""Reference SQL for job results, serving as documentation that tests can execute."""

from __future__ import annotations

from importlib import resources


def get_equivalent_queries() -> dict[str, str]:
    """Map job names to DuckDB queries that reproduce the job's result from the input tables."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("shelfwise.plans", "shelfwise.streaming")
        for file in sorted(
            (resources.files(package) / "sql").iterdir(), key=lambda file: file.name
        )
    }
