"""Order-preserving encoding of several columns as a single ASCII sort key, with nulls last.

Outside generated code, Spark compares strings many times faster than structs.
"""

from collections.abc import Iterable

from wellpanel.functions.sqltext import quoted

# Order-preserving conversion of each type to a long. timestamp_ntz values must avoid any time zone conversion.
_TO_LONG_SQL = {
    **dict.fromkeys(["boolean", "tinyint", "smallint", "int", "bigint"], "bigint({})"),
    "date": "bigint(unix_date({}))",
    "timestamp": "unix_micros({})",
    "timestamp_ntz": "bigint(CAST({} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(19, 6)) * 1000000)",
}


def sort_key(columns: Iterable[tuple[str, str]]) -> str:
    """Build the SQL sort key for ``(name, type)`` columns of boolean, integer, date, timestamp or string type."""
    return (
        f"concat({', '.join(_encode_key_part(name, dtype) for name, dtype in columns)})"
    )


def _encode_key_part(name: str, dtype: str) -> str:
    """Hex-encode a column. ``!`` terminates strings and sorts before any hex digit; ``~`` marks null and sorts last."""
    if dtype == "string":
        return f"coalesce(concat(hex({quoted(name)}), '!'), '~')"
    if dtype not in _TO_LONG_SQL:
        raise ValueError(
            f"Cannot order by {name}: it is {dtype}, not a whole number, date, time or text"
        )
    unsigned_sql = f"{_TO_LONG_SQL[dtype].format(quoted(name))} ^ shiftleft(1L, 63)"
    return f"coalesce(lpad(hex({unsigned_sql}), 16, '0'), '~')"
