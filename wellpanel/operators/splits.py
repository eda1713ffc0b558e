"""Train, test and validation splits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellpanel.operators.ordered import OrderedGroups, with_running_sums

TRAIN = "train"
TEST = "test"
VALIDATION = "validation"


def holdout_subset_expr(position: str, group_size: str, test_percent: int = 20) -> str:
    """Return SQL that labels the last ``test_percent`` of each group (rounded up) as test and the rest as train."""
    return f"if({position} * 100 <= {group_size} * {100 - test_percent}, '{TRAIN}', '{TEST}')"


def hold_out_last(
    df: DataFrame, by: Sequence[str], order: Sequence[str], test_percent: int = 20
) -> DataFrame:
    """Hold out the last rows of each group for testing, adding ``position`` and ``subset`` columns."""
    groups = OrderedGroups(df, by, order)
    subset_expr = holdout_subset_expr(groups.position(), groups.size(), test_percent)
    return groups.with_columns({"position": groups.position(), "subset": subset_expr})


def hold_out_last_groups(
    df: DataFrame, group_column: str, test_percent: int = 20
) -> DataFrame:
    """Add a ``subset`` column that holds out the last rows of the whole table, ordered by group and then position.

    The input must already have ``position`` and ``group_size`` columns. Finding the first test row then only
    requires sorting the groups, which avoids another shuffle of the full table.
    """
    group_sizes = df.filter("position = 1").select(group_column, "group_size")
    num_train_rows = df.count() * (100 - test_percent) // 100
    cumulative_sizes = with_running_sums(
        group_sizes, [], [group_column], {"end": "group_size"}
    )
    group_train_rows = (num_train_rows - F.col("end") + F.col("group_size")).alias(
        "in_train"
    )
    boundary_groups = (
        cumulative_sizes.filter(
            (F.col("end") > num_train_rows) & (group_train_rows >= 0)
        )
        .select(group_column, group_train_rows)
        .collect()
    )
    if not boundary_groups:
        return df.withColumn("subset", F.lit(TRAIN))

    group_key, (boundary_key, last_train_position) = (
        F.col(group_column),
        boundary_groups[0],
    )
    is_before_boundary = (
        group_key.isNotNull() if boundary_key is None else group_key < boundary_key
    )
    is_train = is_before_boundary | (
        group_key.eqNullSafe(boundary_key) & (F.col("position") <= last_train_position)
    )
    return df.withColumn("subset", F.when(is_train, TRAIN).otherwise(TEST))


def in_hash_sample(key: str, fraction: float = 0.1, seed: int = 42) -> Column:
    """Return a predicate that samples ``fraction`` of rows by key hash, independent of row order and storage layout."""
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(2**53)
    return uniform < fraction
