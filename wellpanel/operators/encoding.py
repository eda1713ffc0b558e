"""Label encoding and one-hot encoding for string columns.

The vocabularies stay in a Spark table from fitting through encoding. MLlib's ``StringIndexer`` would hold
them in a single process, which does not scale to high-cardinality columns such as ``well_id``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpanel.functions.sqltext import quoted
from wellpanel.operators.columns import (
    SLOT,
    aggregate_sql,
    with_sql_columns,
    existing_columns,
    map_slots_to_names,
)
from wellpanel.operators.lookup import join_lookup
from wellpanel.operators.ordered import with_position
from wellpanel.sources.tables import write_table
from wellpanel.sources.workspace import materialize

MISSING_LABEL = "nan"
NO_INDICATOR = -1

_CODES_SCHEMA = "column_name string, label string, code int"
_ENTRY_BYTES = 32


def code_column(column: str) -> str:
    """Return the name of the column that holds a string column's codes."""
    return f"{column}_code"


def _label_expr(column: str) -> str:
    return f"coalesce({quoted(column)}, '{MISSING_LABEL}')"


@dataclass(frozen=True)
class LabelCodes:
    """Saved vocabularies that index each column's labels from 0 in code point order. Nulls get the label ``nan``."""

    table: DataFrame
    sizes: Mapping[str, int]
    byte_sizes: Mapping[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], path: str) -> "LabelCodes":
        """Fit the vocabularies, save them to ``path`` and return the reloaded result."""
        labels_expr = (
            f"CAST(array({', '.join(map(_label_expr, columns))}) AS array<string>)"
        )
        labels = materialize(
            df.selectExpr(f"posexplode({labels_expr}) AS ({SLOT}, label)").distinct()
        )
        codes = with_position(labels, [SLOT], ["label"]).selectExpr(
            SLOT, "label", "int(position - 1) AS code"
        )
        write_table(map_slots_to_names(codes, columns, "column_name"), path)
        return cls.load(df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LabelCodes":
        """Load saved vocabularies and compute their label counts and byte sizes."""
        table = spark.read.schema(_CODES_SCHEMA).parquet(path)
        size_exprs = {
            "labels": "count(*)",
            "bytes": f"sum(octet_length(label) + {_ENTRY_BYTES})",
        }
        stats = aggregate_sql(table, ["column_name"], size_exprs).collect()
        return cls(
            table,
            {r.column_name: r.labels for r in stats},
            {r.column_name: r.bytes for r in stats},
        )

    def size(self, column: str) -> int:
        """Return a column's vocabulary size, which is also the code for unseen labels."""
        return self.sizes.get(column, 0)

    def encode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add a ``_code`` column for each string column."""
        encoded_df = with_sql_columns(
            df,
            {
                f"_label_{index}": _label_expr(name)
                for index, name in enumerate(columns)
            },
        )
        for index, name in enumerate(columns):
            join_key = f"_label_{index}"
            codes = self.table.filter(F.col("column_name") == name).select(
                "label", "code"
            )
            codes = codes.toDF(join_key, code_column(name))
            encoded_df = join_lookup(
                encoded_df,
                codes,
                [join_key],
                "left",
                lookup_bytes=self.byte_sizes.get(name, 0),
            )
        code_exprs = [
            f"coalesce({quoted(code_column(name))}, {self.size(name)}) AS {quoted(code_column(name))}"
            for name in columns
        ]
        return encoded_df.selectExpr(*map(quoted, df.columns), *code_exprs)

    def one_hot(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add a sparse one-hot encoding: its size in ``n_indicators`` and sorted nonzero indices in ``hot_positions``.

        An unseen label or a missing column leaves all of that column's indicators at 0.
        """
        sparse_exprs = {
            "n_indicators": f"int({sum(map(self.size, columns))})",
            "hot_positions": f"array_remove(hot_positions, {NO_INDICATOR})",
        }
        return with_sql_columns(self.with_positions(df, columns), sparse_exprs)

    def with_positions(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``hot_positions``, holding the one-hot index of each column's label or ``NO_INDICATOR``."""
        existing = existing_columns(df, columns)
        offsets = self._first_indicators(columns)
        code_exprs = {
            name: f"nullif({quoted(code_column(name))}, {self.size(name)})"
            for name in existing
        }
        position_exprs = [
            f"coalesce({offsets[name]} + {code_exprs.get(name, 'NULL')}, {NO_INDICATOR})"
            for name in columns
        ]
        encoded_df = with_sql_columns(
            self.encode(df, existing),
            {"hot_positions": f"array({', '.join(position_exprs)})"},
        )
        return encoded_df.drop(*map(code_column, existing))

    def indicator_names(self, columns: Sequence[str]) -> DataFrame:
        """Return the ``position`` and ``name`` of each indicator produced by ``one_hot``."""
        offsets = self._first_indicators(columns)
        offset = F.map_from_arrays(F.lit(list(offsets)), F.lit(list(offsets.values())))[
            F.col("column_name")
        ]
        return self.table.filter(F.col("column_name").isin(*columns)).select(
            (offset + F.col("code")).alias("position"),
            F.concat_ws("_", "column_name", "label").alias("name"),
        )

    def _first_indicators(self, columns: Sequence[str]) -> dict[str, int]:
        return dict(zip(columns, accumulate(map(self.size, columns), initial=0)))
