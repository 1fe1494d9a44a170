"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results.

`sql/<name>.sql` defines the expected result of query `<name>`. It can reference the input tables
and the results of other SQL files by name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

# Jobs whose expected result is defined by a SQL file with a different name.
_QUERY_ALIASES = {
    "publish_sales_reports": "report_manifest",
    "write_report_csv": "daily_total_report",
    "stream_daily_sales": "daily_sales",
    "stream_ppc_totals": "ppc_totals",
    "stream_stockouts": "first_listing_stockouts",
    "stream_liquidation_alerts": "liquidation_alerts",
    "stream_orders_with_ppc": "orders_with_ppc",
    "stream_sales_summary": "sales_summary",
}


@cache
def _load_statements() -> dict[str, str]:
    files = resources.files(__package__).joinpath("sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def has_crosscheck(name: str) -> bool:
    """Return whether the query has a reference SQL implementation."""
    return _QUERY_ALIASES.get(name, name) in _load_statements()


def crosscheck_sql(name: str) -> str:
    """Build a single SQL statement for the query, with its dependencies inlined as CTEs."""
    name = _QUERY_ALIASES.get(name, name)
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_statements()[dep]})" for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_statements()[name])
    dependencies = [
        dep
        for source in sources
        if source in _load_statements()
        for dep in _resolve_dependencies(source)
    ]
    return list(dict.fromkeys([*dependencies, name]))
