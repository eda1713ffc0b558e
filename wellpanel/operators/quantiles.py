"""Exact quantiles for groups of any size, linearly interpolated at rank ``p * (n - 1)``.

Spark's ``percentile`` collects all of a group's values in one task. This module does so only for small groups.
For large groups, a coarse histogram locates the bins containing the target ranks, and each subsequent scan
refines only those bins. At most four scans are needed to reach individual values, and only counts are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellpanel.functions.numeric import round_to_significant_bits
from wellpanel.functions.sqltext import number, quoted
from wellpanel.operators.columns import (
    SLOT,
    aggregate_sql,
    with_sql_columns,
    unpivot_values,
)
from wellpanel.operators.lookup import join_lookup, measure_uncompressed_bytes
from wellpanel.operators.partitioning import get_max_chunk_rows, choose_chunk_rows
from wellpanel.sources.workspace import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Maximum row count of a group whose values are collected in memory.
_MAX_SMALL_GROUP_ROWS = 100_000
# Significant bits for each successive histogram. A bin in the finest one holds at most 2**19 distinct values.
_HISTOGRAM_BITS = (10, 22, 34)
_BIN_BYTES = 100


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one ``(by..., slot, quantiles...)`` row per group and column with at least one non-null value.

    ``probabilities`` maps each output column to its probability. Rows with a null group key are excluded.
    """
    if not by:
        return _quantiles_by_histogram(unpivot_values(df, columns), probabilities)

    valid_df = df.select(*map(quoted, [*by, *columns])).dropna(subset=list(by))
    size_threshold = min(
        choose_chunk_rows(df.sparkSession, df.count()), _MAX_SMALL_GROUP_ROWS
    )
    group_sizes = aggregate_sql(valid_df, by, {"_rows": "count(*)"})
    large_groups = materialize(
        group_sizes.filter(f"_rows > {size_threshold}").select(
            *by, F.monotonically_increasing_id().alias("_large")
        )
    )
    large_groups_bytes = measure_uncompressed_bytes(large_groups)
    if not large_groups_bytes:
        return _quantiles_by_sorting(valid_df, columns, probabilities, by)

    tagged_df = join_lookup(valid_df, large_groups, by, "left", large_groups_bytes)
    small_group_quantiles = _quantiles_by_sorting(
        tagged_df.filter("_large IS NULL"), columns, probabilities, by
    )
    values_df = unpivot_values(
        tagged_df.filter("_large IS NOT NULL"), columns, ["_large"]
    )
    # Assign a unique slot to each (large group, column) pair.
    num_columns = len(columns)
    slot_quantiles = _quantiles_by_histogram(
        values_df.selectExpr(f"_large * {num_columns} + {SLOT} AS {SLOT}", "value"),
        probabilities,
    )
    large_group_quantiles = with_sql_columns(
        slot_quantiles,
        {"_large": f"{SLOT} DIV {num_columns}", SLOT: f"int({SLOT} % {num_columns})"},
    )
    return small_group_quantiles.unionByName(
        large_group_quantiles.join(large_groups, "_large").drop("_large")
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column over the whole table, or None for a column with no non-null values."""
    medians_by_slot = {
        row[SLOT]: row["median"]
        for row in exact_quantiles(df, columns, {"median": 0.5}).collect()
    }
    return {name: medians_by_slot.get(slot) for slot, name in enumerate(columns)}


def _rank(probability: float) -> str:
    return f"({number(probability)} * (n - 1))"


def _interpolate_quantile_expr(lower: str, upper: str, rank: str) -> str:
    return f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))"


def _quantiles_by_sorting(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str],
) -> DataFrame:
    arrays_sql = ", ".join(
        f"sort_array(collect_list(double({quoted(name)})))" for name in columns
    )
    collected_df = aggregate_sql(
        df.repartition(*by),
        by,
        {"lists": f"CAST(array({arrays_sql}) AS array<array<double>>)"},
    )
    exploded_df = collected_df.selectExpr(
        *map(quoted, by), f"posexplode(lists) AS ({SLOT}, sorted)"
    )
    non_empty_df = exploded_df.withColumn("n", F.size("sorted")).filter("n > 0")
    ranks = {name: _rank(probability) for name, probability in probabilities.items()}
    quantile_exprs = {
        name: _interpolate_quantile_expr(
            f"sorted[int(floor({rank}))]", f"sorted[int(ceil({rank}))]", rank
        )
        for name, rank in ranks.items()
    }
    return with_sql_columns(non_empty_df, quantile_exprs).drop("sorted", "n")


def _quantiles_by_histogram(
    values_df: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles per slot: refine the histogram until each target bin fits in one task, then sort those bins."""
    ranks = {name: _rank(probability) for name, probability in probabilities.items()}
    candidates_df = values_df.selectExpr("*", "0L AS below", "bigint(NULL) AS n")
    for bits in _HISTOGRAM_BITS:
        bins_df = materialize(
            _find_target_bins(
                candidates_df, round_to_significant_bits(F.col("value"), bits), ranks
            )
        )
        num_bins, max_bin_size = bins_df.selectExpr(
            "count(*)", "max(if(low < high, size, 0))"
        ).first()
        # Each slot has at most two target bins per probability.
        joined_df = join_lookup(
            values_df, bins_df, [SLOT], lookup_bytes=num_bins * _BIN_BYTES
        )
        candidates_df = joined_df.filter("value >= low AND value <= high").select(
            SLOT, "value", "below", "n"
        )
        if (max_bin_size or 0) <= get_max_chunk_rows(values_df.sparkSession):
            break

    quantile_exprs = {
        name: _interpolate_quantile_expr(
            f"max(if(below <= floor({rank}), low, NULL))",
            f"min(if(below + size > ceil({rank}), low, NULL))",
            rank,
        )
        for name, rank in ranks.items()
    }
    return aggregate_sql(
        _find_target_bins(candidates_df, F.col("value"), ranks),
        [SLOT, "n"],
        quantile_exprs,
    ).drop("n")


def _find_target_bins(
    candidates_df: DataFrame, bin_key: Column, ranks: Mapping[str, str]
) -> DataFrame:
    """Count candidates per bin, and keep the bins containing the floor or ceiling of a target rank.

    On input, ``below`` is the number of the slot's values below the candidate's parent bin; on output, it is
    the number below the refined bin. ``n`` is the slot's total value count, computed by the first histogram.
    """
    bins_df = aggregate_sql(
        candidates_df.withColumn("cell", bin_key),
        [SLOT, "below", "n", "cell"],
        {"size": "count(*)", "low": "min(value)", "high": "max(value)"},
    )
    parent_bin_window = f"PARTITION BY {SLOT}, below"
    cumulative_df = with_sql_columns(
        bins_df,
        {
            "below": f"below - size + sum(size) OVER ({parent_bin_window} ORDER BY cell ROWS UNBOUNDED PRECEDING)",
            "n": f"coalesce(n, sum(size) OVER ({parent_bin_window}))",
        },
    )
    return cumulative_df.filter(
        " OR ".join(
            f"(below - 1 < {rank} AND {rank} < below + size)" for rank in ranks.values()
        )
    )
