"""Fill nulls from neighboring rows and audit what was filled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wellpanel.functions.sqltext import quoted
from wellpanel.operators.columns import SLOT, aggregate_sql, map_slots_to_names
from wellpanel.operators.ordered import OrderedGroups


def forward_backward_fill_expr(groups: OrderedGroups, column: str) -> str:
    """Return SQL that forward-fills a column, then backward-fills any leading nulls."""
    return f"coalesce({groups.last_known(column)}, {groups.first_known(column)})"


def interpolation_expr(groups: OrderedGroups, column: str) -> str:
    """Return SQL that linearly interpolates by row position. Leading and trailing nulls take the nearest value."""
    prev_value = groups.last_known(column)
    next_value = groups.next_known(column)
    prev_pos = groups.last_known_position(column)
    next_pos = groups.next_known_position(column)
    interpolated = f"{prev_value} + ({next_value} - {prev_value}) * ({groups.position()} - {prev_pos}) / ({next_pos} - {prev_pos})"
    return f"coalesce({quoted(column)}, {interpolated}, {prev_value}, {next_value})"


def skip_null_keys_expr(by: Sequence[str], column: str, fill_expr: str) -> str:
    """Wrap ``fill_expr`` so that rows with a null group key keep their value, since such rows are unrelated."""
    has_null_key = " OR ".join(f"{quoted(name)} IS NULL" for name in by)
    return f"if({has_null_key}, {quoted(column)}, {fill_expr})" if by else fill_expr


def fill_gaps(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str] = (),
    interpolate: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls within each group, or across the whole DataFrame if ``by`` is empty.

    Columns in ``carry`` may have any type and are forward-filled, then backward-filled. Columns in
    ``interpolate`` must be numeric and are linearly interpolated. Non-null values never change.
    """
    groups = OrderedGroups(df, by, order_by)
    fill_exprs = {name: forward_backward_fill_expr(groups, name) for name in carry}
    fill_exprs |= {name: interpolation_expr(groups, name) for name in interpolate}
    return groups.with_columns(
        {name: skip_null_keys_expr(by, name, expr) for name, expr in fill_exprs.items()}
    )


def audit_gaps(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the non-null count, null counts by applicable fill method, and longest gap per group and measure."""
    groups = OrderedGroups(df, by, order_by)
    position = groups.position()
    # Replace each column with the number of rows since its last non-null value, so 0 marks a non-null value.
    gap_length_exprs = {
        name: f"{position} - coalesce({groups.last_known_position(name)}, 0)"
        for name in columns
    }
    gap_lengths_df = groups.with_columns({"position": position, **gap_length_exprs})
    stat_structs = ", ".join(
        f"struct(count_if({gap_length} = 0) AS known, min(if({gap_length} = 0, position, NULL)) AS first_known,"
        f" max({gap_length}) AS longest)"
        for gap_length in map(quoted, columns)
    )
    stats_df = aggregate_sql(
        gap_lengths_df, by, {"n_rows": "count(*)", "tallies": f"array({stat_structs})"}
    )
    unpivoted_df = stats_df.selectExpr(
        *map(quoted, by), "n_rows", f"posexplode(tallies) AS ({SLOT}, tally)"
    )
    audit_df = unpivoted_df.selectExpr(
        *map(quoted, by),
        SLOT,
        "tally.known AS n_known",
        "coalesce(n_rows - tally.known - (tally.first_known - 1), 0) AS n_forward",
        "coalesce(tally.first_known - 1, 0) AS n_backward",
        "if(tally.known = 0, n_rows, 0) AS n_median",
        "tally.longest AS longest_gap",
    )
    return map_slots_to_names(audit_df, columns, "measure")
