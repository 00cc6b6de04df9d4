"""Reference SQL for queries whose result plain SQL can state.

Each ``.sql`` file beside the operator that computes the same result is DuckDB
SQL over views named after the stored tables (``txn_raw``, ``fact_txn``, ...).
The tests compare each query with its SQL. Money is handled as integer cents so
that rounding is exact.
"""

from __future__ import annotations

from importlib import resources



def _scan() -> dict[str, str]:
    found = {}
    for package in ("ledgerflow", "ledgerflow.operators", "ledgerflow.sources", "ledgerflow.plans"):
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return found


def reference_queries() -> dict[str, str]:
    """All reference SQL by query name."""
    return _scan()


def reference_sql(name: str) -> str:
    return _scan()[name]
