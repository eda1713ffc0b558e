"""Skew-tolerant window functions over groups of any size.

A standard window sends each group to one task, which fails when one well holds a third of the table or
when the ordering is global. This module range-partitions large groups into segments by sort order.
Windows run within each segment, and a small carry table supplies the state needed from the other
segments: the preceding row count, running sum, last non-null value, and so on. The result is identical
to that of a standard window. Small groups are not split and need no carry table.

The helper columns are ``_segment`` (the row's segment), ``_place`` (its 1-based row number in that segment),
``_offset`` (the group's row count in preceding segments) and ``_carried`` (the segment's carry table row).
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wellpanel.functions.ordering import sort_key
from wellpanel.functions.sqltext import column_list_sql, quoted
from wellpanel.operators.columns import aggregate_sql, with_sql_columns
from wellpanel.operators.lookup import can_broadcast, measure_uncompressed_bytes
from wellpanel.operators.partitioning import sample_for_planning
from wellpanel.sources.workspace import materialize

# Boundaries are sort key prefixes, which bounds their total size. Rows with the same prefix share a segment.
_BOUNDARY_MAX_CHARS = 256
_SAMPLED_KEYS_PER_TASK = 50_000
# Upper bound on the size of a numeric value in a row.
_NUMBER_BYTES = 24

_SEGMENT_OFFSET_EXPR = "coalesce(_carried._offset, 0L)"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class OrderedGroups:
    """Window expression builder for a DataFrame grouped by ``by`` and sorted by ``order`` with nulls last.

    Sort columns must be integers, dates, timestamps or strings, with no ties within a group. Each method
    returns a SQL expression, and ``with_columns`` evaluates any expressions built from them in one pass::

        wells = OrderedGroups(readings, by=["well_id"], order=["ts", "row_id"])
        wells.with_columns({"rows_left": f"{wells.size()} - {wells.position()}"})
    """

    def __init__(self, df: DataFrame, by: Sequence[str], order: Sequence[str]):
        self._frame = df
        self._by = list(by)
        self._order = list(order)
        self._keys = [*by, "_segment"]

        # Windows over the rows of a segment. The key hash ``_piece`` comes first because Spark sorts by a prefix
        # of the first key, and well IDs share a prefix. ``_is_cut`` is included to allow predicate pushdown on it.
        order_by_sql = ", ".join(f"{quoted(name)} NULLS LAST" for name in order)
        self._rows = f"PARTITION BY _piece, _is_cut, {column_list_sql(self._keys)} ORDER BY {order_by_sql}"
        self._rows_so_far = f"{self._rows} ROWS UNBOUNDED PRECEDING"
        self._all_rows = f"{self._rows} {_UNBOUNDED_FRAME}"

        # Windows over the segments of a group.
        segment_window = (
            f"PARTITION BY {column_list_sql([*by, '_has_rows'])} ORDER BY _segment"
        )
        self._earlier_segments = f"{segment_window} {_PRECEDING_FRAME}"
        self._later_segments = f"{segment_window} DESC {_PRECEDING_FRAME}"
        self._all_segments = f"{segment_window} {_UNBOUNDED_FRAME}"

        self._markers: dict[str, str] = {}
        self._windows: dict[str, str] = {}
        self._summaries: dict[str, str] = {}
        self._carries: dict[str, str] = {}

    def position(self) -> str:
        """Return SQL for the 1-based row number within the group."""
        return f"({_SEGMENT_OFFSET_EXPR} + _place)"

    def size(self) -> str:
        """Return SQL for the group's row count."""
        local = self._window(f"count(*) OVER ({self._all_rows})")
        carried = self._carry(f"sum(_size) OVER ({self._all_segments})")
        return f"coalesce({carried}, {local})"

    def running_sum(self, column: str) -> str:
        """Return SQL for the cumulative sum through the current row, treating nulls as 0."""
        local = self._window(f"sum({quoted(column)}) OVER ({self._rows_so_far})")
        segment_sum = self._summary(f"sum({quoted(column)})")
        carried = self._carry(f"sum({segment_sum}) OVER ({self._earlier_segments})")
        return f"(coalesce({carried}, 0) + coalesce({local}, 0))"

    def first_known(self, column: str) -> str:
        """Return SQL for the first non-null value in the group."""
        local = self._window(f"first({quoted(column)}, true) OVER ({self._all_rows})")
        first = self._summary(f"min_by({quoted(column)}, {self._known_at(column)})")
        carried = self._carry(
            f"min_by({first}, nvl2({first}, _segment, NULL)) OVER ({self._all_segments})"
        )
        return f"coalesce({carried}, {local})"

    def last_known(self, column: str) -> str:
        """Return SQL for the last non-null value at or before the current row."""
        local = self._window(f"last({quoted(column)}, true) OVER ({self._rows_so_far})")
        last = self._summary(f"max_by({quoted(column)}, {self._known_at(column)})")
        carried = self._carry(f"last({last}, true) OVER ({self._earlier_segments})")
        return f"coalesce({local}, {carried})"

    def last_known_position(self, column: str) -> str:
        """Return SQL for the row number of the ``last_known`` value."""
        local = self._window(
            f"max({self._known_at(column)}) OVER ({self._rows_so_far})"
        )
        last = self._summary(f"max({self._known_at(column)})")
        carried = self._carry(f"max(_offset + {last}) OVER ({self._earlier_segments})")
        return f"coalesce({_SEGMENT_OFFSET_EXPR} + {local}, {carried})"

    def next_known(self, column: str) -> str:
        """Return SQL for the first non-null value after the current row."""
        # Spark re-evaluates a frame ending at UNBOUNDED FOLLOWING for every row; lead runs in linear time.
        local = self._window(f"lead({quoted(column)}) IGNORE NULLS OVER ({self._rows})")
        first = self._summary(f"min_by({quoted(column)}, {self._known_at(column)})")
        carried = self._carry(f"last({first}, true) OVER ({self._later_segments})")
        return f"coalesce({local}, {carried})"

    def next_known_position(self, column: str) -> str:
        """Return SQL for the row number of the ``next_known`` value."""
        local = self._window(
            f"lead({self._known_at(column)}) IGNORE NULLS OVER ({self._rows})"
        )
        first = self._summary(f"min({self._known_at(column)})")
        carried = self._carry(f"min(_offset + {first}) OVER ({self._later_segments})")
        return f"coalesce({_SEGMENT_OFFSET_EXPR} + {local}, {carried})"

    def with_columns(self, expressions: Mapping[str, str]) -> DataFrame:
        """Return the DataFrame with the given columns added or replaced."""
        rows, boundaries = _with_segments(self._frame, self._by, self._order)
        rows = rows.selectExpr(
            "*", f"xxhash64({column_list_sql(self._keys)}) AS _piece"
        )
        rows = rows.selectExpr("*", f"row_number() OVER ({self._rows}) AS _place")
        rows = with_sql_columns(
            with_sql_columns(rows, _exprs_by_alias(self._markers)),
            _exprs_by_alias(self._windows),
        )
        if not boundaries:
            joined_df = rows.withColumn(
                "_carried",
                F.lit(None).cast(self._carry_table(rows).schema["_carried"].dataType),
            )
        elif self._markers:
            # These aggregates depend on row order. Materialize the split groups so they are sorted only once.
            joined_df = self._with_carry(
                materialize(rows.filter("_is_cut")), boundaries
            )
            joined_df = joined_df.unionByName(
                rows.filter("NOT _is_cut"), allowMissingColumns=True
            )
        else:
            joined_df = self._with_carry(rows, boundaries)
        output_exprs = {name: quoted(name) for name in self._frame.columns} | dict(
            expressions
        )
        return joined_df.selectExpr(
            *[f"{expr} AS {quoted(name)}" for name, expr in output_exprs.items()]
        )

    def _with_carry(self, rows: DataFrame, boundaries: Sequence[Row]) -> DataFrame:
        """Left join the carry table, broadcasting it if it is small enough.

        The boundaries give an upper bound on the size of an all-numeric carry table; any other is measured.
        The join is per segment, so it needs no salting.
        """
        carry_df = self._carry_table(rows)
        carried_fields = carry_df.schema["_carried"].dataType.fields
        if all(isinstance(field.dataType, NumericType) for field in carried_fields):
            # A group with n boundaries has n + 1 segments, which is at most 2n.
            size_bytes = 2 * sum(
                boundary.group_bytes + _NUMBER_BYTES * (len(carried_fields) + 1)
                for boundary in boundaries
            )
        else:
            carry_df = materialize(carry_df)
            size_bytes = measure_uncompressed_bytes(carry_df)
        strategy = (
            "broadcast" if can_broadcast(carry_df.sparkSession, size_bytes) else "merge"
        )
        # Wrapping the join key in a struct makes the comparison null-safe.
        return rows.join(
            carry_df.hint(strategy),
            F.expr(f"struct({column_list_sql(self._keys)}) = _carried_key"),
            "left",
        )

    def _carry_table(self, rows: DataFrame) -> DataFrame:
        # ``_has_rows`` is always true. It avoids Spark's unpartitioned window warning when ``by`` is empty.
        agg_exprs = {
            "_size": "count(*)",
            "_has_rows": "count(*) > 0",
            **_exprs_by_alias(self._summaries),
        }
        segments_df = aggregate_sql(rows.filter("_is_cut"), self._keys, agg_exprs)
        offsets_df = segments_df.selectExpr(
            "*", f"coalesce(sum(_size) OVER ({self._earlier_segments}), 0L) AS _offset"
        )
        # Pack the carried values into a struct so each row needs one copy rather than one per column.
        carried_sql = ", ".join(
            ["_offset", *(f"{expr} AS {name}" for expr, name in self._carries.items())]
        )
        return offsets_df.selectExpr(
            f"struct({column_list_sql(self._keys)}) AS _carried_key",
            f"struct({carried_sql}) AS _carried",
        )

    def _known_at(self, column: str) -> str:
        """Register a column holding the segment row number where ``column`` is non-null, and return its alias."""
        return self._markers.setdefault(
            f"nvl2({quoted(column)}, _place, NULL)", f"_known_{len(self._markers)}"
        )

    def _window(self, text: str) -> str:
        """Register a window expression over a segment's rows and return its alias."""
        return self._windows.setdefault(text, f"_window_{len(self._windows)}")

    def _summary(self, text: str) -> str:
        """Register a per-segment aggregate and return its alias."""
        return self._summaries.setdefault(text, f"_summary_{len(self._summaries)}")

    def _carry(self, text: str) -> str:
        """Register a window expression over a group's segment aggregates and return its ``_carried`` field path."""
        return "_carried." + self._carries.setdefault(
            text, f"value_{len(self._carries)}"
        )


def with_position(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``."""
    groups = OrderedGroups(df, by, order)
    return groups.with_columns(
        {"position": groups.position(), "group_size": groups.size()}
    )


def with_running_sums(
    df: DataFrame, by: Sequence[str], order: Sequence[str], sums: Mapping[str, str]
) -> DataFrame:
    """Add running totals, treating nulls as 0. ``sums`` maps each output column to its source column."""
    groups = OrderedGroups(df, by, order)
    return groups.with_columns(
        {name: groups.running_sum(source) for name, source in sums.items()}
    )


def _exprs_by_alias(aliases_by_expr: Mapping[str, str]) -> dict[str, str]:
    return {alias: expr for expr, alias in aliases_by_expr.items()}


def _with_segments(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, list[Row]]:
    """Flag rows of large groups with ``_is_cut`` and add a ``_segment`` number that is non-decreasing in sort order.

    Also returns the segment boundaries. They are embedded in the plan as literals, so every scan and task
    retry uses the same ones.
    """
    dtypes = dict(df.dtypes)
    group_hash = f"xxhash64({column_list_sql(by)})" if by else "0L"
    key = f"concat(hex({group_hash}), '!', {sort_key((name, dtypes[name]) for name in order)})"
    boundaries = _choose_cuts(
        df.select(*map(quoted, dict.fromkeys([*by, *order]))), by, group_hash, key
    )
    if not boundaries:
        return df.selectExpr("*", "false AS _is_cut", "0 AS _segment"), boundaries

    large_group_hashes = ", ".join(
        f"{value}L"
        for value in sorted({boundary.group_hash for boundary in boundaries})
    )
    is_split = f"{group_hash} IN ({large_group_hashes})"
    keyed_df = df.selectExpr(
        "*", f"{is_split} AS _is_cut", f"if({is_split}, {key}, NULL) AS _key"
    )
    boundary_keys = F.split(
        F.lit(",".join(sorted(boundary.key for boundary in boundaries))), ","
    )
    segment = F.when(F.isnull("_key"), 0).otherwise(
        _bisect_right(F.col("_key"), boundary_keys, len(boundaries))
    )
    return keyed_df.withColumn("_segment", segment).drop("_key"), boundaries


def _bisect_right(key: Column, sorted_array: Column, length: int) -> Column:
    """Count the elements of a sorted array that are at most ``key``, using binary search."""

    def step(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + stride - 1) <= key, index + stride
        ).otherwise(index)

    return F.aggregate(
        F.lit([2**power for power in reversed(range(length.bit_length()))]),
        F.lit(0),
        step,
    )


def _choose_cuts(
    rows: DataFrame, by: Sequence[str], group_hash: str, key: str
) -> list[Row]:
    """Pick evenly spaced boundaries from a distributed sort of a sample, for groups spanning at least one chunk."""
    sample = sample_for_planning(rows)
    num_tasks = math.ceil(sample.size / _SAMPLED_KEYS_PER_TASK)
    if not num_tasks:
        return []
    group_bytes = f"octet_length(to_json(struct({column_list_sql(by)})))" if by else "0"
    keyed_df = sample.rows.selectExpr(
        f"{group_hash} AS group_hash",
        f"{group_bytes} AS group_bytes",
        f"left({key}, {_BOUNDARY_MAX_CHARS}) AS key",
    )
    # A multi-partition sort reads its input twice, so materialize the sample to avoid rescanning the table.
    sorted_df = (
        (materialize(keyed_df) if num_tasks > 1 else keyed_df)
        .repartitionByRange(num_tasks, "key")
        .sortWithinPartitions("key")
    )
    candidates = sorted_df.filter(
        F.monotonically_increasing_id() % sample.per_piece == 0
    ).collect()
    counts_by_group = Counter(boundary.group_hash for boundary in candidates)
    return [
        boundary for boundary in candidates if counts_by_group[boundary.group_hash] > 1
    ]
