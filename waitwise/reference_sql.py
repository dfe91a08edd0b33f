"""Reference SQL (DuckDB dialect) stored beside the query code as ``<query>.sql``.

Each file states, over the raw tables registered as views under their own
names, what one query returns. The test suite runs it in DuckDB and compares
the result with the Spark job's output.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("waitwise.operators", "waitwise.sources", "waitwise.functions", "waitwise.plans")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text of every ``.sql`` file in the library."""
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
