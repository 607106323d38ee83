"""Reference SQL for queries whose result SQL can state, used to test the Spark plans.

Each ``<query>.sql`` file beside this module computes the same result as the job of
that name, in DuckDB SQL over the tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
