"""Queries for the full disparity report and each of its individual tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duskline.operators import departments, disparity, geography, twilight
from duskline.plans.report import ReportInputs, write_report
from duskline.queries.inputs import read_events
from duskline.session import new_folder_path
from duskline.sources.tables import EVENT_TABLES, read_table, read_tables


def disparity_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all report tables and return each department's summary metrics."""
    return write_report(
        ReportInputs.read(spark, data_dir),
        output_dir or new_folder_path(spark, "report"),
    )


def department_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's location, record count, incident types and whether it records race."""
    sources = departments.source_summaries(read_table(spark, data_dir, "incidents"))
    return departments.department_overview(
        sources, read_table(spark, data_dir, "departments")
    )


def record_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report totals: record count, records with missing race and the largest department's share."""
    return departments.record_totals(
        departments.source_summaries(read_table(spark, data_dir, "incidents"))
    )


def city_context_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by poverty, income and unemployment, and include each city's highest disparity."""
    lookup_tables = read_tables(spark, data_dir, "departments", "population_shares")
    return departments.city_context(
        read_events(spark, data_dir, *EVENT_TABLES), *lookup_tables
    )


def population_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each race's share of a department's stops and uses of force with its population share."""
    events = read_events(spark, data_dir, "vehicle_stops", "force_reports")
    return disparity.population_gap(
        events, read_table(spark, data_dir, "population_shares")
    )


def severity_by_reason_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean force severity by race, stratified by the stated reason."""
    return disparity.severity_by_reason(read_table(spark, data_dir, "force_reports"))


def severity_by_race_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean force severity by race and gender with the department mean, suppressing small cells."""
    return disparity.severity_by_gender(read_table(spark, data_dir, "force_reports"))


def officer_subject_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate uses of force by officer race and subject race."""
    return disparity.officer_subject_matrix(
        *read_tables(spark, data_dir, "force_reports", "population_shares")
    )


def discretion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each race's arrest disparity for discretionary and non-discretionary charges."""
    return disparity.discretion_index(
        *read_tables(spark, data_dir, "arrests", "population_shares")
    )


def discretion_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress one arrest index on the other per department, to show whether discretion narrows or widens disparity."""
    return disparity.discretion_regression(discretion_index(spark, data_dir))


def yearly_disparity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly Black disparity index for uses of force and for stops."""
    return disparity.yearly_trend(
        _read_yearly_counts(spark, data_dir),
        read_table(spark, data_dir, "population_shares"),
    )


def term_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Black disparity index for each term of office."""
    lookup_tables = read_tables(spark, data_dir, "population_shares", "office_terms")
    return disparity.term_trend(_read_yearly_counts(spark, data_dir), *lookup_tables)


def map_race_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each city's map legend: the count, share and disparity of geolocated incidents by race."""
    return geography.map_legend(
        _read_mappable_events(spark, data_dir),
        read_table(spark, data_dir, "population_shares"),
    )


def dot_map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 8,000 geolocated incidents for each of a city's use-of-force and arrest dot maps."""
    return geography.map_dots(_read_mappable_events(spark, data_dir))


def dot_map_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare race shares in each map sample and in all geolocated incidents, to check for sampling bias."""
    events = _read_mappable_events(spark, data_dir)
    return geography.dot_shares(geography.map_dots(events), events)


def geo_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geolocated incidents by race on a 1/128-degree grid, to show where enforcement is concentrated."""
    return geography.density_grid(_read_mappable_events(spark, data_dir))


def sunset_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the local sunset time for each department and date with a vehicle stop."""
    return twilight.sunset_by_date(
        *read_tables(spark, data_dir, "vehicle_stops", "departments")
    )


def twilight_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stops of White and Black motorists within an hour of sunset, flagging those after it as ``is_dark``."""
    stops = twilight.twilight_stops(
        *read_tables(spark, data_dir, "vehicle_stops", "departments")
    )
    return stops.select(
        "stop_id", "dept_id", "stopped_at", "minutes_from_sunset", "is_dark", "is_black"
    )


def veil_of_darkness_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test, per department, whether the Black share of stops differs between just before and just after sunset."""
    return twilight.darkness_test(
        twilight.light_by_race(twilight_stops(spark, data_dir))
    )


def darkness_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a penalised logistic model per department of how darkness affects the odds a stopped motorist is Black."""
    return twilight.darkness_odds(
        twilight.light_by_race(twilight_stops(spark, data_dir))
    )


def twilight_minute_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Black share of stops in five-minute bins around sunset."""
    return twilight.minute_bins(twilight_stops(spark, data_dir))


def twilight_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly Black share of stops in daylight and in darkness."""
    return twilight.by_year(twilight_stops(spark, data_dir))


def _read_yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return disparity.yearly_counts(
        *read_tables(spark, data_dir, "force_reports", "vehicle_stops")
    )


def _read_mappable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.mappable_events(
        *read_tables(spark, data_dir, "force_reports", "arrests")
    )
