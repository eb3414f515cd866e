"""Reference SQL of the queries whose result can be stated exactly.

Each ``sql/<query>.sql`` file states, in plain DuckDB SQL over the tables
registered as views under their own names, what the Spark job of the same
name returns. The tests run both and compare the rows.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql(name: str) -> str:
    """The reference SQL text of one query."""
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
