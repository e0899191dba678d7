"""Behavioural analyses and table operators, each a function over DataFrames.

Beside the modules, `<query>.sql` files hold an independent statement of what several queries return,
written in DuckDB SQL over the raw tables; the test suite compares the Spark results with them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL that states the expected result of query `name`."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
