"""Helpers for building SQL expression strings.

Operators that apply one formula to dozens of columns write it as a SQL string: it reads like the
formula, and needs one JVM call per column instead of one per operand.
"""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Backtick-quote a column name so it can safely contain spaces, dots or unit symbols."""
    return "`" + name.replace("`", "``") + "`"


def column_list_sql(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(quoted(name) for name in names)


def number(value: float | None) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def number_at_sql(values: Iterable[float | None], index: str) -> str:
    """Build the SQL that looks up an element of a literal array by a zero-based index column."""
    return f"array({', '.join(map(number, values))})[{index}]"
