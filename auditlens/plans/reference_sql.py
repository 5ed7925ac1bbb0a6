"""Helpers shared by the jobs' reference SQL (DuckDB dialect).

Stored request-parameter maps can hold a key more than once and the last entry
is the value; DuckDB's ``map['key']`` returns the first.  ``last_entry_lookups``
rewrites each ``request_params['key']`` of a statement into a lookup of the
last entry, so every statement states the same rule as the jobs.
"""

from __future__ import annotations

import re

_LOOKUP = re.compile(r"request_params\['([A-Za-z_]+)'\]")


def last_entry(key: str, column: str = "request_params") -> str:
    """DuckDB expression for the last value of ``key`` in a map column, NULL when absent."""
    position = f"list_position(list_reverse(map_keys({column})), '{key}')"
    return f"(CASE WHEN {position} IS NOT NULL THEN map_values({column})[len(map_keys({column})) - {position} + 1] END)"


def last_entry_lookups(sql: str) -> str:
    """``sql`` with every ``request_params['key']`` taking the key's last entry."""
    return _LOOKUP.sub(lambda m: last_entry(m.group(1)), sql)
