"""Jobs that compute correlations between measures to identify production drivers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpanel.functions.units import RESERVOIR_SI
from wellpanel.operators import conversion, correlation
from wellpanel.operators.columns import (
    existing_columns,
    cast_flags_to_numbers,
    numeric_columns,
)
from wellpanel.operators.preparation import clean_for_exploration
from wellpanel.schema import (
    BOTTOMHOLE_PRESSURE,
    CHOKE,
    FLAG_COLUMNS,
    SENSOR_COLUMNS,
    KEY_COLUMNS,
    MEASURES,
    METADATA_COLUMNS,
    OIL,
    PRESSURE,
    RATES,
    RESERVOIR_FEATURES,
    RESERVOIR_MEASURES,
    ROCK_PROPERTIES,
)
from wellpanel.sources.tables import (
    read_columns,
    read_complete_rows,
    read_table,
    write_table,
)
from wellpanel.sources.workspace import resolve_output_folder

_log = logging.getLogger(__name__)


def reservoir_si_matrix(panel_df: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the eleven reservoir measures in SI units, using only complete rows."""
    complete_df = conversion.convert_values(
        panel_df.select(*RESERVOIR_MEASURES).dropna(), RESERVOIR_SI
    )
    corr_df = correlation.correlation_matrix(complete_df, RESERVOIR_MEASURES)
    if corr_df.first().n == 0:
        _log.warning(
            "Nothing to correlate: no reading has all of %s",
            ", ".join(RESERVOIR_MEASURES),
        )
    return corr_df


def rank_rate_correlations(corr_df: DataFrame) -> DataFrame:
    """Rank the other reservoir measures by absolute correlation with each rate; empty if the sample size is zero."""
    return correlation.rank_by_abs_correlation(
        corr_df.filter("n > 0"), RESERVOIR_MEASURES, RATES
    )


def reservoir_correlation_si_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the reservoir measures by their correlation with the oil, gas and water rates.

    Writes the full matrix to ``reservoir_si_correlation``, labelled with SI names.
    """
    corr_df = reservoir_si_matrix(
        read_complete_rows(spark, data_dir, "well_readings", RESERVOIR_MEASURES)
    )
    labels = conversion.converted_labels(RESERVOIR_MEASURES, RESERVOIR_SI)
    pivoted_df = correlation.pivot_correlation_matrix(
        corr_df.replace(labels), list(labels.values())
    )
    write_table(
        pivoted_df,
        f"{resolve_output_folder(spark, output_dir)}/reservoir_si_correlation",
    )
    return rank_rate_correlations(corr_df)


def full_correlation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correlate all measures and flags using pairwise-complete rows, and write ``full_correlation``."""
    numeric_df = _read_measures_and_flags(spark, data_dir)
    corr_df = correlation.correlation_matrix(numeric_df, numeric_df.columns)
    pivoted_df = correlation.pivot_correlation_matrix(corr_df, numeric_df.columns)
    write_table(
        pivoted_df, f"{resolve_output_folder(spark, output_dir)}/full_correlation"
    )
    return corr_df


def top_oil_correlations(
    spark: SparkSession, data_dir: str, top: int = 15
) -> DataFrame:
    """Find the measures and flags most strongly correlated with the oil rate."""
    numeric_df = _read_measures_and_flags(spark, data_dir)
    corr_df = correlation.correlation_matrix(numeric_df, numeric_df.columns)
    ranked_df = correlation.rank_by_abs_correlation(corr_df, numeric_df.columns, [OIL])
    return ranked_df.filter(F.col("strength_rank") <= top).select(
        "feature", "strength_rank", "n", "pearson_r"
    )


def reservoir_correlation_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``reservoir_correlation``, the square correlation matrix of reservoir features and rates.

    Only complete rows are used. Columns missing from the readings are skipped.
    """
    columns = existing_columns(
        read_table(spark, data_dir, "well_readings"), [*RESERVOIR_FEATURES, *RATES]
    )
    corr_df = correlation.correlation_matrix(
        read_complete_rows(spark, data_dir, "well_readings", columns), columns
    )
    pivoted_df = correlation.pivot_correlation_matrix(corr_df, columns, keep=["n"])
    return write_table(
        pivoted_df, f"{resolve_output_folder(spark, output_dir)}/reservoir_correlation"
    )


def oil_heatmap_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the lower-triangle heatmap cells for oil rate and reservoir features, and write ``oil_correlation``."""
    columns = [PRESSURE, BOTTOMHOLE_PRESSURE, *ROCK_PROPERTIES, OIL, CHOKE]
    complete_df = read_complete_rows(spark, data_dir, "well_readings", columns)
    corr_df = correlation.correlation_matrix(complete_df, columns)
    write_table(
        correlation.pivot_correlation_matrix(corr_df, columns),
        f"{resolve_output_folder(spark, output_dir)}/oil_correlation",
    )
    return correlation.lower_triangle(corr_df, columns)


def explore_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the non-metadata measures after interpolating nulls and replacing outliers."""
    columns = [name for name in MEASURES if name not in METADATA_COLUMNS]
    cleaned_df = clean_for_exploration(
        read_columns(spark, data_dir, "well_readings", ["row_id", *columns])
    )
    return correlation.correlation_matrix(cleaned_df, columns).drop("n")


def well_rate_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate rates with sensor readings within each well to identify per-well production drivers."""
    readings_df = read_columns(
        spark, data_dir, "well_readings", ["well_id", *SENSOR_COLUMNS, *RATES]
    )
    return correlation.correlate_with_targets(
        readings_df.filter("well_id IS NOT NULL"), RATES, SENSOR_COLUMNS, by=["well_id"]
    )


def _read_measures_and_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    readings_df = cast_flags_to_numbers(
        read_table(spark, data_dir, "well_readings"), FLAG_COLUMNS
    )
    return readings_df.select(*numeric_columns(readings_df, exclude=KEY_COLUMNS))
