"""Skew-aware joins between a fact table and a lookup table that grows with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpanel.operators.columns import unique_column_name
from wellpanel.operators.partitioning import sample_for_planning
from wellpanel.sources.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.wellpanel.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20


def measure_uncompressed_bytes(df: DataFrame) -> int:
    """Measure a DataFrame's uncompressed size. Spark's estimate is based on file sizes, which can be far smaller."""
    return df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).collect()[0][0]


def can_broadcast(spark: SparkSession, table_bytes: int) -> bool:
    """Return whether a table of this uncompressed size is below the broadcast threshold."""
    return table_bytes < int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join with a lookup table that has few rows per key.

    The lookup is broadcast if its uncompressed size is below the threshold. The size is measured unless
    ``lookup_bytes`` gives an upper bound. Larger lookups use a shuffle join with hot keys salted.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup join is 'inner' or 'left', not {how!r}")
    if lookup_bytes is None:
        lookup_bytes = measure_uncompressed_bytes(lookup)
    if can_broadcast(facts.sparkSession, lookup_bytes):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return _salted_join(facts, lookup, keys, how)


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Salt hot keys to spread their fact rows across tasks, replicating their lookup rows for each salt value."""
    key_hash = F.xxhash64(*keys)
    hash_col, num_salts_col, salt_col = (
        unique_column_name(facts, base_name)
        for base_name in ("_key", "_pieces", "_salt")
    )
    sample, sample_rows_per_partition, _ = sample_for_planning(facts.select(*keys))
    # At most one row per planned partition of the facts. Materialize it so both join sides see the same sample.
    hot_keys = materialize(
        sample.groupBy(key_hash.alias(hash_col))
        .agg(
            F.ceil(F.count("*") / sample_rows_per_partition)
            .cast("int")
            .alias(num_salts_col)
        )
        .filter(F.col(num_salts_col) > 1)
    )
    num_salts = F.coalesce(num_salts_col, F.lit(1))

    def with_num_salts(df: DataFrame) -> DataFrame:
        return (
            df.withColumn(hash_col, key_hash)
            .join(F.broadcast(hot_keys), hash_col, "left")
            .drop(hash_col)
        )

    # Salting by input partition ID also spreads duplicate rows and is deterministic across task retries.
    salted_facts = with_num_salts(facts).withColumn(
        salt_col, F.spark_partition_id() % num_salts
    )
    replicated_lookup = with_num_salts(lookup).withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_facts.drop(num_salts_col)
        .join(
            replicated_lookup.drop(num_salts_col).hint("merge"), [*keys, salt_col], how
        )
        .drop(salt_col)
    )
