"""Tests that skewed groups are split across partitions without changing results."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, get_physical_plan
from wellpanel.operators import ordered, partitioning
from wellpanel.operators.gaps import fill_gaps
from wellpanel.operators.lookup import BROADCAST_BYTES_SETTING, join_lookup
from wellpanel.operators.ordered import OrderedGroups, with_position
from wellpanel.operators.partitioning import CHUNK_ROWS_SETTING
from wellpanel.operators.splits import hold_out_last, hold_out_last_groups

ROW_COUNT = 12_000


@pytest.fixture
def many_tasks(configure):
    configure("spark.sql.shuffle.partitions", 48)
    configure("spark.sql.adaptive.enabled", False)
    configure(CHUNK_ROWS_SETTING, 200)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one ``key`` and ``moment``, and another third have both null."""
    return spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key",
        "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN hash(id) % 9 END AS moment",
        "if(hash(id) % 4 = 0 AND id NOT BETWEEN 3000 AND 7000, double(hash(id) % 100), NULL) AS value",
    )


def max_partition_rows(df) -> int:
    return (
        df.withColumn("task", F.spark_partition_id())
        .toPandas()["task"]
        .value_counts()
        .max()
    )


@pytest.mark.parametrize("by", [[], ["key"], ["key", "moment"]])
def test_ordered_groups_match_native_window_functions(skewed, configure, by):
    configure(CHUNK_ROWS_SETTING, 200)
    configure("spark.sql.windowExec.buffer.in.memory.threshold", 50)
    configure("spark.sql.windowExec.buffer.spill.threshold", 120)
    groups = OrderedGroups(skewed, by, ["moment", "id"])
    window = f"PARTITION BY {', '.join(by) or 'id >= 0'} ORDER BY moment NULLS LAST, id"
    unbounded_window = (
        f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    non_null_position = "nvl2(value, place, NULL)"
    cases = {
        "position": (groups.position(), "place"),
        "size": (groups.size(), f"count(*) OVER ({unbounded_window})"),
        "total": (
            groups.running_sum("value"),
            f"sum(coalesce(value, 0)) OVER ({window})",
        ),
        "first": (
            groups.first_known("value"),
            f"first(value, true) OVER ({unbounded_window})",
        ),
        "last": (groups.last_known("value"), f"last(value, true) OVER ({window})"),
        "last_at": (
            groups.last_known_position("value"),
            f"last({non_null_position}, true) OVER ({window})",
        ),
        "next": (
            groups.next_known("value"),
            f"lead(value) IGNORE NULLS OVER ({window})",
        ),
        "next_at": (
            groups.next_known_position("value"),
            f"lead({non_null_position}) IGNORE NULLS OVER ({window})",
        ),
    }
    numbered_df = skewed.selectExpr(
        "*", f"bigint(row_number() OVER ({window})) AS place"
    )
    expected_df = numbered_df.selectExpr(
        *skewed.columns, *[f"{sql} AS {name}" for name, (_, sql) in cases.items()]
    )
    assert_same_rows(
        groups.with_columns({name: expr for name, (expr, _) in cases.items()}),
        expected_df,
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_skewed_group_is_sorted_across_multiple_partitions(skewed, many_tasks, by):
    assert (
        max_partition_rows(with_position(skewed, by, ["moment", "id"])) < ROW_COUNT / 8
    )


@pytest.mark.parametrize(
    ("limit", "join"),
    [(0, "SortMerge"), (10**5, "SortMerge"), (10**8, "BroadcastHash")],
)
def test_long_string_carry_table_is_broadcast_only_below_size_threshold(
    skewed, many_tasks, configure, limit, join
):
    configure(BROADCAST_BYTES_SETTING, limit)
    notes_df = skewed.selectExpr(
        "id", "if(id % 1000 = 0, repeat(string(id), 5000), NULL) AS note"
    )
    filled_df = fill_gaps(notes_df, [], ["id"], carry=["note"])
    assert (
        join in get_physical_plan(filled_df)
        and get_physical_plan(filled_df).count("Join") == 1
    )
    assert (
        filled_df.where("note = repeat(string(id - id % 1000), 5000)").count()
        == ROW_COUNT
    )


@pytest.mark.parametrize(
    ("key_repeats", "join"), [(1, "BroadcastHash"), (2000, "SortMerge")]
)
def test_numeric_carry_table_size_is_estimated_from_keys_without_materializing(
    skewed, many_tasks, configure, monkeypatch, key_repeats, join
):
    configure(BROADCAST_BYTES_SETTING, 10**5)
    monkeypatch.setattr(
        ordered, "materialize", lambda _: pytest.fail("a table was stored")
    )
    numbered_df = with_position(
        skewed.withColumn("key", F.repeat("key", key_repeats)), ["key"], ["id"]
    )
    assert (
        join in get_physical_plan(numbered_df)
        and get_physical_plan(numbered_df).count("Join") == 1
    )
    assert (
        numbered_df.where("id % 3 = 0 AND position = id / 3 + 1").count()
        == ROW_COUNT / 3
    )


def test_large_boundary_sample_is_sorted_by_multiple_tasks(
    skewed, many_tasks, monkeypatch
):
    monkeypatch.setattr(ordered, "_SAMPLED_KEYS_PER_TASK", 100)
    numbered_df = with_position(skewed, [], ["id"])
    assert (
        numbered_df.where("position = id + 1").count() == ROW_COUNT
        and max_partition_rows(numbered_df) < ROW_COUNT / 8
    )


def test_boundary_keys_stay_short_when_ordering_by_long_strings(
    skewed, many_tasks, monkeypatch
):
    boundaries = []
    original_choose_cuts = ordered._choose_cuts
    monkeypatch.setattr(
        ordered,
        "_choose_cuts",
        lambda *args: boundaries.extend(original_choose_cuts(*args)) or boundaries,
    )
    numbered_df = with_position(
        skewed.selectExpr("id", "rpad(lpad(id, 5, '0'), 3000, 'x') AS note"),
        [],
        ["note"],
    )
    assert (
        numbered_df.where("position = id + 1").count() == ROW_COUNT
        and max_partition_rows(numbered_df.drop("note")) < ROW_COUNT / 8
    )
    assert 0 < max(len(boundary.key) for boundary in boundaries) <= 256


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_uses_shuffle_join_with_salted_hot_keys(
    spark, skewed, many_tasks, configure, how
):
    lookup_df = (
        skewed.select("key")
        .dropna()
        .distinct()
        .where("key != '4'")
        .withColumn("length", F.length("key"))
    )
    configure(BROADCAST_BYTES_SETTING, 1000)
    joined_df = join_lookup(skewed, lookup_df, ["key"], how)
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert max_partition_rows(joined_df) < ROW_COUNT / 8
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_small_lookup_is_broadcast(skewed):
    lookup_df = skewed.select("key").distinct().withColumn("length", F.length("key"))
    assert "SortMergeJoin" not in get_physical_plan(
        join_lookup(skewed, lookup_df, ["key"])
    )


@pytest.mark.parametrize("test_percent", [0, 20, 50, 90, 100])
def test_holdout_from_group_sizes_matches_sort_based_holdout(skewed, test_percent):
    numbered_df = with_position(skewed, ["key"], ["moment", "id"])
    expected_df = hold_out_last(skewed, [], ["key", "moment", "id"], test_percent)
    actual_df = hold_out_last_groups(numbered_df, "key", test_percent)
    assert_same_rows(
        actual_df.select("id", "subset"), expected_df.select("id", "subset")
    )


def test_chunk_count_is_bounded_for_any_row_count(spark):
    for total_rows in (10**3, 10**9, 10**13):
        assert (
            total_rows / partitioning.choose_chunk_rows(spark, total_rows)
            <= partitioning.MAX_CHUNKS
        )
