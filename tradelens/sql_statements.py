"""SQL statements: what each query returns, stated in plain SQL for DuckDB.

Each ``<query>.sql`` file sits beside the Spark code of its query. It reads
the stored tables under their own names (``trade_flows``, ``daily_income``,
``countries``, ``sitc_products``, ``trade_revisions``) and writes parameters
as ``$name`` placeholders. The SQL is written independently of the Spark
plans (subqueries and joins where the Spark code uses conditional sums and
windows), so comparing the two checks one against the other.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from importlib import resources
from string import Template

_PACKAGES = ("tradelens.sources", "tradelens.operators", "tradelens.plans", "tradelens.streaming")


def _files():
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                yield entry.name[:-4], entry


def sql_names() -> list[str]:
    """Names of the queries that have an SQL statement."""
    return sorted(name for name, _ in _files())


def sql_literal(value) -> str:
    """A SQL literal for a parameter value; lists become comma-separated literals."""
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, Iterable):
        return ", ".join(sql_literal(v) for v in value)
    raise TypeError(f"no SQL literal for {value!r}")


def render(name: str, params: Mapping[str, object]) -> str:
    """The SQL statement of query ``name`` with ``params`` filled in."""
    for found, entry in _files():
        if found == name:
            text = entry.read_text(encoding="utf-8")
            return Template(text).substitute({k: sql_literal(v) for k, v in params.items()})
    raise KeyError(f"no SQL statement for {name}")
