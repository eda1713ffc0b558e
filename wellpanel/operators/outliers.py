"""Outlier detection and mean replacement using the three-sigma rule."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from wellpanel.functions.sqltext import number, number_at_sql, quoted
from wellpanel.operators.columns import (
    SLOT,
    aggregate_sql,
    with_sql_columns,
    map_slots_to_names,
    unpivot_values,
)
from wellpanel.operators.lookup import join_lookup
from wellpanel.operators.scaling import ColumnSummary, summarize_columns
from wellpanel.operators.statistics import MOMENT_EXPRS, compute_moments
from wellpanel.sources.tables import create_small_table
from wellpanel.sources.workspace import materialize

SIGMA_THRESHOLD = 3.0

_HISTORY_SCHEMA = (
    "measure string, n bigint, rounds int, n_replaced bigint, converged boolean,"
    " mean double, std double, min_value double, max_value double"
)


def replace_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace outliers with the column mean in one pass, and count each row's replacements in ``n_replaced``."""
    summaries = {
        name: s
        for name, s in summarize_columns(df, columns).items()
        if _has_outliers(s)
    }
    is_outlier = {
        name: _is_outlier_expr(quoted(name), summary)
        for name, summary in summaries.items()
    }
    replacements = {
        name: f"if({is_outlier[name]}, {number(summaries[name].mean)}, {quoted(name)})"
        for name in summaries
    }
    return with_sql_columns(
        df,
        replacements
        | {
            "n_replaced": " + ".join(
                f"if({expr}, 1, 0)" for expr in is_outlier.values()
            )
            or "0"
        },
    )


def find_outliers_by_group(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return one row per value that is an outlier within its group, with its replacement and z-score."""
    threshold = f"{SIGMA_THRESHOLD}D * std"
    # Keep the lookup small: a group and column can only have outliers if its min or max is one.
    moments_df = compute_moments(df.dropna(subset=list(by)), columns, by)
    affected_df = moments_df.filter(
        f"std > 0 AND greatest(max_value - mean, mean - min_value) > {threshold}"
    )
    rules_df = aggregate_sql(
        affected_df, by, {"rules": f"collect_list(struct({SLOT}, mean, std))"}
    )
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    values_df = df.selectExpr(
        *map(quoted, [*by, *keep]), f"array({values_sql}) AS values"
    )
    candidates_df = join_lookup(values_df, materialize(rules_df), by).selectExpr(
        "* EXCEPT (rules)", "inline(rules)"
    )
    outliers_df = candidates_df.filter(
        f"abs(values[{SLOT}] - mean) > {threshold}"
    ).selectExpr(
        *map(quoted, [*by, *keep]),
        SLOT,
        f"values[{SLOT}] AS original_value",
        "mean AS replacement",
        f"(values[{SLOT}] - mean) / std AS z_score",
    )
    return map_slots_to_names(outliers_df, columns, "measure")


@dataclass
class _PassReplacement:
    """The bounds of one pass, with the current value and count of the outliers first replaced in it."""

    low: float
    high: float
    value: float
    count: int = 0


@dataclass
class _ColumnHistory:
    """Per-column state for iterative outlier replacement."""

    summary: ColumnSummary
    passes: list[_PassReplacement] = field(default_factory=list)
    n_replaced: int = 0

    def begin_pass(self) -> tuple[float, float]:
        """Apply the new bounds to earlier replacements, and return the range of values never replaced."""
        low, high = _outlier_bounds(self.summary)
        for previous_pass in self.passes:
            if not low <= previous_pass.value <= high:
                previous_pass.value = self.summary.mean
                self.n_replaced += previous_pass.count
        self.passes.append(_PassReplacement(low, high, self.summary.mean))
        return self._untouched_range()

    def end_pass(self, inlier_summary: ColumnSummary | None) -> None:
        """Update the column summary by combining the inlier summary with the replacements so far."""
        summaries = [inlier_summary] if inlier_summary else []
        n_newly_replaced = (
            self.summary.n
            - sum(s.n for s in summaries)
            - sum(p.count for p in self.passes)
        )
        self.passes[-1].count = n_newly_replaced
        self.n_replaced += n_newly_replaced
        summaries += [
            ColumnSummary(p.count, p.value, 0.0, p.value, p.value)
            for p in self.passes
            if p.count
        ]
        self.summary = ColumnSummary.combined(summaries)

    def cleaned(self, column: str) -> str:
        """Return SQL for the column's value after all passes."""
        if not self.passes:
            return column
        low, high = self._untouched_range()
        rules_sql = ", ".join(
            f"array({number(p.low)}, {number(p.high)}, {number(p.value)})"
            for p in self.passes
        )
        first_violated_rule = f"filter(array({rules_sql}), rule -> {column} < rule[0] OR {column} > rule[1])[0]"
        return f"if({column} < {number(low)} OR {column} > {number(high)}, {first_violated_rule}[2], {column})"

    def _untouched_range(self) -> tuple[float, float]:
        return max(p.low for p in self.passes), min(p.high for p in self.passes)


def replace_outliers_iteratively(
    df: DataFrame, columns: Sequence[str], max_passes: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Replace outliers in each column until convergence or ``max_passes``. Return the cleaned data and a report.

    No data is rewritten between passes. All outliers in a pass get the same value, so a column is fully
    described by its remaining inliers plus a few counts. Each pass is one scan that aggregates the inliers.
    """
    histories = {
        name: _ColumnHistory(summary)
        for name, summary in summarize_columns(df, columns).items()
    }
    for _ in range(max_passes):
        active_columns = [
            name
            for name, history in histories.items()
            if _has_outliers(history.summary)
        ]
        if not active_columns:
            break
        inlier_ranges = [histories[name].begin_pass() for name in active_columns]
        low, high = (number_at_sql(bounds, SLOT) for bounds in zip(*inlier_ranges))
        inliers_df = unpivot_values(df, active_columns).filter(
            f"value >= {low} AND value <= {high}"
        )
        inlier_summaries = {
            slot: ColumnSummary(*moments)
            for slot, *moments in aggregate_sql(
                inliers_df, [SLOT], MOMENT_EXPRS
            ).collect()
        }
        for slot, name in enumerate(active_columns):
            histories[name].end_pass(inlier_summaries.get(slot))

    cleaned_df = with_sql_columns(
        df, {name: history.cleaned(quoted(name)) for name, history in histories.items()}
    )
    report_rows = [
        (
            name,
            h.summary.n,
            len(h.passes),
            h.n_replaced,
            len(h.passes) < max_passes,
            *h.summary[1:],
        )
        for name, h in histories.items()
    ]
    return cleaned_df, create_small_table(df.sparkSession, report_rows, _HISTORY_SCHEMA)


def _outlier_bounds(summary: ColumnSummary) -> tuple[float, float]:
    margin = SIGMA_THRESHOLD * (summary.std or 0.0)
    return summary.mean - margin, summary.mean + margin


def _has_outliers(summary: ColumnSummary) -> bool:
    low, high = _outlier_bounds(summary)
    return summary.min_value < low or summary.max_value > high


def _is_outlier_expr(value: str, summary: ColumnSummary) -> str:
    low, high = _outlier_bounds(summary)
    return f"({value} < {number(low)} OR {value} > {number(high)})"
