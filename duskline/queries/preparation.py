"""Cleaning and feature engineering for the combined incident table, as end-to-end jobs and individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duskline.frames import create_local_df
from duskline.functions import sql
from duskline.operators import encoding, features, imputation, outliers, profile
from duskline.operators.cleaning import fit_cleaning
from duskline.operators.quantiles import approximate_quantiles
from duskline.plans.prepare import write_cleaned, write_feature_matrix
from duskline.session import run_concurrently, new_folder_path
from duskline.sources.sinks import write_parquet
from duskline.sources.tables import read_table

ENCODED_COLUMNS = (
    "subject_gender",
    "incident_reason",
    "camera_on",
    "shift_name",
    "disposition",
    "location_district",
    "location_beat",
)
LIMIT_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def clean_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned table and the cleaning decisions, and return the cleaned records with the original columns.

    Dropped columns are returned as nulls, and ``was_missing`` lists the flagged columns missing from each record.
    """
    incidents = _read_incidents(spark, data_dir)
    rules = fit_cleaning(incidents)
    cleaned = write_cleaned(
        incidents, rules, output_dir or new_folder_path(spark, "clean")
    )
    column_exprs = {
        name: (
            f"CAST(NULL AS {dtype})" if name in rules.gaps.dropped else sql.quoted(name)
        )
        for name, dtype in incidents.dtypes
    }
    was_missing = imputation.raised_flags(
        {column: column for column in rules.gaps.flagged}
    )
    return cleaned.select(
        *sql.to_named_columns(**column_exprs, was_missing=was_missing)
    )


def cleaning_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's missing-value action, outlier fences, clipping limits and fill value. Writes nothing."""
    return fit_cleaning(_read_incidents(spark, data_dir)).report(spark)


def build_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the scaled feature matrix for clustering and return each candidate feature's selection status."""
    incidents = _read_incidents(spark, data_dir)
    rules = fit_cleaning(incidents)
    return write_feature_matrix(
        rules.apply(incidents), rules, output_dir or new_folder_path(spark, "features")
    ).candidates


def missing_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether to drop, flag or impute each column, based on its missing rate."""
    missing_stats = profile.count_missing_values(_read_incidents(spark, data_dir))
    rows = [
        (column, missing_stats.share(column), missing_stats.action(column))
        for column in missing_stats.n_missing
    ]
    return create_local_df(
        spark, rows, "column_name string, missing_share double, action string"
    )


def missing_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the records with a 0/1 missing flag per moderately incomplete column, and return the flags that are set."""
    incidents = _read_incidents(spark, data_dir)
    flag_names = {
        column: imputation.flag_name(column)
        for column in profile.count_missing_values(incidents).flagged
    }
    flag_columns = [sql.quoted(flag) for flag in flag_names.values()]
    flagged = imputation.with_missing_flags(incidents, list(flag_names))
    summary_columns = sql.to_named_columns(
        flags=imputation.raised_flags(flag_names),
        n_flags=" + ".join(["0", *flag_columns]),
    )
    return _write_side_output(flagged, output_dir, "missing_flags").select(
        "record_id", *summary_columns
    )


def outlier_fence_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply IQR fences one measure at a time and report whether each record is kept or which measure removed it."""
    incidents = _read_incidents(spark, data_dir)
    fences = outliers.sequential_fences(incidents, profile.measure_columns(incidents))
    return outliers.mark_outliers(incidents, fences).select(
        "record_id", "kept", "removed_by"
    )


def outlier_fence_single_pass(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each measure's IQR fences and write the records that fall within all of them.

    The fences are computed on the full table, so they do not depend on column order.
    """
    incidents = _read_incidents(spark, data_dir)
    fences = outliers.independent_fences(incidents, profile.measure_columns(incidents))
    report, _ = run_concurrently(
        spark,
        lambda: outliers.fence_report(incidents, fences),
        lambda: _write_side_output(
            incidents.filter(outliers.is_inside(fences)), output_dir, "fenced_incidents"
        ),
    )
    return report


def winsorise_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each numeric column to its exact 1st and 99th percentiles."""
    numeric_df = _read_numeric_columns(spark, data_dir)
    return outliers.clip(
        numeric_df,
        outliers.clip_limits(numeric_df, profile.numeric_columns(numeric_df)),
    )


def impute_numeric_by_skew(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute each numeric column with its mean if symmetric or its median otherwise, and write the strategies used."""
    numeric_df = _read_numeric_columns(spark, data_dir)
    fills = imputation.fills_by_skew(numeric_df, profile.numeric_columns(numeric_df))
    _write_side_output(
        imputation.fill_report(spark, fills), output_dir, "fill_strategies"
    )
    return imputation.fill_numbers(
        numeric_df, {column: fill.value for column, fill in fills.items()}
    )


def impute_category_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all string columns, imputing nulls in the categorical ones with the mode."""
    incidents = _read_incidents(spark, data_dir)
    columns = profile.string_columns(incidents)
    string_df = incidents.select("record_id", *map(sql.quoted, columns))
    return imputation.fill_nulls(
        string_df, imputation.modes(profile.count_levels(string_df, columns))
    )


def fill_nonfinite_with_median(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the measures with nulls, NaN and infinities replaced by the median, and return one row per replacement."""
    incidents = _read_incidents(spark, data_dir)
    medians = imputation.medians(incidents, profile.measure_columns(incidents))
    measures = incidents.select("record_id", *map(sql.quoted, medians))
    _write_side_output(
        imputation.fill_numbers(measures, medians), output_dir, "filled_measures"
    )
    return imputation.list_repairs(measures, medians)


def approx_quantile_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric column's quantiles for IQR fences, clipping and median imputation in a single pass."""
    numeric_df = _read_numeric_columns(spark, data_dir)
    quantiles_df = approximate_quantiles(
        numeric_df, profile.numeric_columns(numeric_df), list(LIMIT_QUANTILES.values())
    )
    quantile_exprs = (
        f"quantiles[{i}] AS {name}" for i, name in enumerate(LIMIT_QUANTILES)
    )
    return quantiles_df.selectExpr("column_name", "n_values", *quantile_exprs)


def encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each record's non-zero label, one-hot and frequency encodings, and write each column's encoder."""
    incidents = _read_incidents(spark, data_dir)
    levels, n_rows = run_concurrently(
        spark, lambda: profile.count_levels(incidents, ENCODED_COLUMNS), incidents.count
    )
    encodings = encoding.choose_encodings(levels, n_rows)
    _write_side_output(
        encoding.encoding_report(spark, encodings), output_dir, "encoders"
    )
    return encoding.encode_sparse(incidents, encodings)


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four ratio features, such as uses of force per arrest, each capped at its 99th percentile."""
    incidents = _read_incidents(spark, data_dir)
    return incidents.select(
        "record_id", *sql.to_named_columns(**features.ratio_features(incidents))
    )


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform the heavily right-skewed measures."""
    incidents = _read_incidents(spark, data_dir)
    return features.as_rows(
        incidents,
        features.log_features(incidents, features.median_filled_measures(incidents)),
    )


def select_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which measures have low variance or are highly correlated with an earlier one, and write the rest."""
    incidents = _read_incidents(spark, data_dir)
    measure_exprs = features.median_filled_measures(incidents)
    results = features.judge_features(incidents, measure_exprs)
    selected_exprs = {
        result.feature: measure_exprs[result.feature]
        for result in results
        if result.status == "kept"
    }
    _write_side_output(
        incidents.select("record_id", *sql.to_named_columns(**selected_exprs)),
        output_dir,
        "selected_features",
    )
    rows = [
        (result.feature, result.variance, result.status, result.correlated_with)
        for result in results
    ]
    return create_local_df(
        spark,
        rows,
        "feature string, variance double, status string, correlated_with string",
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance and correlation of every pair of measures."""
    incidents = _read_incidents(spark, data_dir)
    return features.correlation_table(
        incidents, features.median_filled_measures(incidents)
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each measure to zero mean and unit variance."""
    incidents = _read_incidents(spark, data_dir)
    scaled_exprs = features.standardised(
        incidents, features.median_filled_measures(incidents)
    )
    return incidents.select("record_id", *sql.to_named_columns(**scaled_exprs))


def _read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incidents")


def _read_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``record_id`` and the numeric columns from the incident table."""
    incidents = _read_incidents(spark, data_dir)
    return incidents.select(
        "record_id", *map(sql.quoted, profile.numeric_columns(incidents))
    )


def _write_side_output(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write a step's side output as Parquet to the ``name`` subdirectory and read it back."""
    return write_parquet(
        df, f"{output_dir or new_folder_path(df.sparkSession, 'preparation')}/{name}"
    )
