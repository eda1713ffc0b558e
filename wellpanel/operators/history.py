"""Build the rate history, with one row per well and timestamp, and upsert uploaded corrections into it.

Each rate has a ``_stamp`` version column identifying its source sheet row, or null if it came from a reading.
A value is only overwritten by one with a newer version, so upserts are idempotent and independent of the
order in which uploads are applied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellpanel.operators.columns import aggregate_sql, with_sql_columns
from wellpanel.schema import RATES

HISTORY_KEY = ("well_id", "ts")

_VERSION_EXPR = "struct(received_at, upload_id, row_no)"
_NULL_VERSION_EXPR = "CAST(NULL AS struct<received_at: timestamp_ntz, upload_id: bigint, row_no: bigint>)"


def has_history_key() -> Column:
    """Return a predicate for rows with a non-empty ``well_id`` and a non-null ``ts``."""
    return F.expr("coalesce(well_id != '', false) AND ts IS NOT NULL")


def build_initial_history(readings: DataFrame) -> DataFrame:
    """Build the history before any upload, deduplicating readings to each rate's last non-null value by arrival."""
    latest_exprs = {
        rate: f"max_by({rate}, nvl2({rate}, row_id, NULL))" for rate in RATES
    }
    history = aggregate_sql(
        readings.filter(has_history_key()), HISTORY_KEY, latest_exprs
    )
    return with_sql_columns(
        history,
        {"outcome": "'kept'"} | {f"{rate}_stamp": _NULL_VERSION_EXPR for rate in RATES},
    )


def upsert_uploads(history: DataFrame, uploaded_rows: DataFrame) -> DataFrame:
    """Upsert typed sheet rows, which must include their file's ``received_at``. Nulls never overwrite a value."""
    latest_exprs = {
        f"new_{rate}": f"max(nvl2({rate}, struct({_VERSION_EXPR} AS stamp, {rate} AS value), NULL))"
        for rate in RATES
    }
    corrections = aggregate_sql(
        uploaded_rows.filter(has_history_key()),
        HISTORY_KEY,
        latest_exprs | {"uploaded": "true"},
    )
    is_newer = {
        rate: f"coalesce(new_{rate}.stamp > {rate}_stamp, new_{rate} IS NOT NULL)"
        for rate in RATES
    }
    return history.join(corrections, list(HISTORY_KEY), "full").selectExpr(
        *HISTORY_KEY,
        *[
            f"if({is_newer[rate]}, new_{rate}.value, {rate}) AS {rate}"
            for rate in RATES
        ],
        """CASE WHEN outcome IS NULL THEN 'inserted'
                WHEN outcome = 'kept' AND uploaded THEN 'updated'
                ELSE outcome END AS outcome""",
        *[
            f"if({is_newer[rate]}, new_{rate}.stamp, {rate}_stamp) AS {rate}_stamp"
            for rate in RATES
        ],
    )
