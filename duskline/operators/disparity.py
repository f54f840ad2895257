"""Racial disparities in stops, arrests and use of force, relative to the resident population.

A race's disparity index is its percentage of the incidents divided by its percentage of the residents. Every operator
first aggregates its events by department, with map-side partial aggregation, so joins and windows see only the counts
and even a department with half of all rows causes no skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    row_number,
    try_divide,
)

from duskline.frames import with_columns_evaluated_once
from duskline.functions import sql
from duskline.functions.statistics import round_half_even, student_t_p_value
from duskline.functions.text import to_local_time, to_number
from duskline.functions.vocabulary import (
    RACES,
    UNKNOWN_RACE,
    charge_class,
    coverage_bucket,
    disparity_race,
    force_severity,
)

GENDERS = ("Male", "Female")
OFFICER_RACES = ("White", "Black", "Hispanic")

# The years for which each record type is complete enough for a trend.
FIRST_FORCE_YEAR = 2008
FIRST_STOP_YEAR = 2001
LAST_YEAR = 2018


def stack_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables by column name, adding each table's name as ``source_table``."""
    labelled = (
        table.select(lit(name).alias("source_table"), "*")
        for name, table in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def filter_known_race(events: DataFrame) -> DataFrame:
    """Keep the events with a known subject race, adding its category as ``race``."""
    return with_columns_evaluated_once(
        events, race=disparity_race("subject_race")
    ).filter(col("race") != UNKNOWN_RACE)


def aggregate_by_race(
    known_race_events: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute aggregates per group for each of the five races, including absent ones, plus the group's ``n_known``.

    Uses a single aggregation with no join or window, so it also works on streaming DataFrames.
    """
    race_structs = (
        "named_struct('race', '{}', {})".format(
            race,
            ", ".join(
                f"'{name}', {agg_expr} FILTER (WHERE race = '{race}')"
                for name, agg_expr in aggregates.items()
            ),
        )
        for race in RACES
    )
    groups = known_race_events.groupBy(*keys).agg(
        *sql.to_named_columns(n_known="count(*)", races=sql.array(race_structs))
    )
    return groups.select(*keys, "n_known", inline("races"))


def race_shares(
    known_race_events: DataFrame, keys: Sequence[str], population: DataFrame
) -> DataFrame:
    """Compute ``n_incidents``, ``share_pct``, ``pop_pct`` and ``disparity_index`` per race and group in a department."""
    counts = aggregate_by_race(
        known_race_events, keys, n_incidents="count(*)"
    ).selectExpr("*", "100 * n_incidents / n_known AS share_pct")
    with_population = counts.join(population, ["dept_id", "race"], "left")
    return with_population.withColumn(
        "disparity_index", try_divide("share_pct", "pop_pct")
    )


def population_gap(events: DataFrame, population: DataFrame) -> DataFrame:
    """Compare each race's share of a department's events with its population share, as a gap and as an index."""
    shares = race_shares(filter_known_race(events), ["dept_id"], population).filter(
        "pop_pct IS NOT NULL"
    )
    return shares.selectExpr(
        "dept_id",
        "race",
        "n_incidents",
        "n_known",
        "share_pct AS incident_pct",
        "pop_pct",
        "share_pct - pop_pct AS gap_points",
        "disparity_index",
    )


def spelling_crosswalk(events: DataFrame) -> DataFrame:
    """List each recorded race spelling with its row count and category in the disparity and coverage vocabularies."""
    counts = events.groupBy(col("subject_race").alias("spelling")).agg(
        count("*").alias("n_rows")
    )
    return counts.dropna().select(
        "*",
        *sql.to_named_columns(
            race=disparity_race("spelling"), bucket=coverage_bucket("spelling")
        ),
    )


def severity_by_reason(force_reports: DataFrame, top_reasons: int = 6) -> DataFrame:
    """Compute mean force severity per race for each of a department's most frequent stated reasons."""
    with_reason = _with_severity(force_reports.filter("reason_for_force IS NOT NULL"))
    reason_stats = aggregate_by_race(
        with_reason,
        ["dept_id", "reason_for_force"],
        n_reports="count(*)",
        mean_severity="avg(severity)",
    )
    race_window = Window.partitionBy("dept_id", "race")
    return (
        reason_stats.withColumn(
            "reason_rank",
            row_number().over(race_window.orderBy(desc("n_known"), "reason_for_force")),
        )
        .filter(col("reason_rank") <= top_reasons)
        .withColumn("race_occurs", F.sum("n_reports").over(race_window) > 0)
        .filter("race_occurs")
        .select(
            "dept_id",
            "reason_for_force",
            "race",
            "reason_rank",
            "n_reports",
            "mean_severity",
        )
    )


def severity_by_gender(
    force_reports: DataFrame, suppression_threshold: int = 5
) -> DataFrame:
    """Compute mean force severity per race and gender, plus the department mean. Very small groups are suppressed."""
    gender_structs = (
        f"named_struct('gender', '{gender}', 'n', count_if(subject_gender = '{gender}'),"
        f" 'mean', avg(severity) FILTER (WHERE subject_gender = '{gender}'))"
        for gender in GENDERS
    )
    race_stats = (
        _with_severity(force_reports)
        .groupBy("dept_id", "race")
        .agg(
            *sql.to_named_columns(
                reports="count(*)",
                points="sum(severity)",
                genders=sql.array(gender_structs),
            )
        )
    )
    dept_window = Window.partitionBy("dept_id")
    with_overall_mean = race_stats.withColumn(
        "overall_mean",
        F.sum("points").over(dept_window) / F.sum("reports").over(dept_window),
    )
    return with_overall_mean.select("*", inline("genders")).selectExpr(
        "dept_id",
        "race",
        "gender",
        f"if(n > {suppression_threshold}, n, 0) AS n_reports",
        f"if(n > {suppression_threshold}, {round_half_even('mean', 3)}, NULL) AS mean_severity",
        "overall_mean",
    )


def officer_subject_matrix(
    force_reports: DataFrame, population: DataFrame
) -> DataFrame:
    """Cross-tabulate force reports by officer and subject race, for the departments that record officer race."""
    reports = with_columns_evaluated_once(
        force_reports,
        officer=disparity_race("officer_race"),
        subject=disparity_race("subject_race"),
    )
    pair_structs = (
        f"named_struct('race', '{officer}', 'subject_race', '{subject}',"
        f" 'n_reports', count_if(officer = '{officer}' AND subject = '{subject}'),"
        f" 'n_officer_reports', count_if(officer = '{officer}'))"
        for officer in OFFICER_RACES
        for subject in OFFICER_RACES
    )
    dept_counts = reports.groupBy("dept_id").agg(
        *sql.to_named_columns(
            n_all="count(*)",
            n_recorded="count(officer_race)",
            cells=sql.array(pair_structs),
        )
    )
    matrix = dept_counts.filter("n_recorded > 0").select(
        "dept_id", "n_all", inline("cells")
    )
    return matrix.join(population, ["dept_id", "race"], "left").selectExpr(
        "dept_id",
        "race AS officer_race",
        "subject_race",
        "n_reports",
        "n_officer_reports",
        f"{round_half_even('try_divide(100 * n_reports, n_officer_reports)', 1)} AS subject_pct",
        "100 * n_officer_reports / n_all AS officer_pct",
        "pop_pct",
    )


def discretion_index(
    arrests: DataFrame, population: DataFrame, min_pop_pct: float = 0.1
) -> DataFrame:
    """Compute each race's disparity index separately for nondiscretionary and discretionary arrests."""
    classified = with_columns_evaluated_once(
        filter_known_race(arrests), charge=charge_class("incident_reason")
    )
    counts = aggregate_by_race(
        classified,
        ["dept_id"],
        nondiscretionary="count_if(charge = 'nondiscretionary')",
        discretionary="count_if(charge = 'discretionary')",
        n_arrests="count(*)",
    )
    charge_classes = ("nondiscretionary", "discretionary")
    shares = counts.selectExpr(
        "*",
        *(
            f"try_divide(100 * {kind}, sum({kind}) OVER (PARTITION BY dept_id)) AS {kind}_pct"
            for kind in charge_classes
        ),
    )
    index_exprs = (
        f"{round_half_even(f'{kind}_pct / pop_pct', 3)} AS {kind}_index"
        for kind in charge_classes
    )
    with_population = shares.join(
        population.filter(col("pop_pct") >= min_pop_pct), ["dept_id", "race"]
    )
    return with_population.selectExpr("dept_id", "race", *index_exprs, "n_arrests")


def discretion_regression(indices: DataFrame) -> DataFrame:
    """Regress the discretionary on the nondiscretionary index per department, by least squares with one point per race.

    A slope below 1 means that discretion compresses disparity. The indices have three decimals, so they are summed
    as integer thousandths, which allows flat or perfect fits to be detected exactly.
    """
    points = indices.selectExpr(
        "dept_id",
        "bigint(round(1000 * nondiscretionary_index)) AS x",
        "bigint(round(1000 * discretionary_index)) AS y",
    ).dropna()
    scatter_exprs = {
        f"s{a}{b}": f"CAST(count(*) * sum({a} * {b}) - sum({a}) * sum({b}) AS decimal(18))"
        for a, b in ("xx", "xy", "yy")
    }
    sums = points.groupBy("dept_id").agg(
        *sql.to_named_columns(
            n_points="int(count(*))", x="avg(x)", y="avg(y)", **scatter_exprs
        )
    )
    fitted = sums.filter("n_points >= 3").selectExpr(
        "*",
        "try_divide(double(sxy), sxx) AS slope",
        "try_divide(sqrt(double(sxx * syy - sxy * sxy) / (n_points - 2)), sxx) AS std_error",
    )
    p_value = student_t_p_value("slope / std_error", "n_points - 2")
    return fitted.selectExpr(
        "dept_id",
        "n_points",
        "slope",
        "(y - slope * x) / 1000 AS intercept",
        "try_divide(double(sxy * sxy), sxx * syy) AS r_squared",
        "std_error",
        f"CASE WHEN syy = 0 THEN NULL WHEN std_error = 0 THEN 0D WHEN std_error > 0 THEN {p_value} END AS p_value",
    )


def yearly_counts(
    force_reports: DataFrame, stops: DataFrame, min_rows: int = 100
) -> DataFrame:
    """Count ``n_known`` and ``n_black`` per source table, department and year, for years with enough records."""
    tables_with_year = {
        "force_reports": with_columns_evaluated_once(
            force_reports, year=f"year({to_local_time('incident_date')})"
        ).filter(f"year BETWEEN {FIRST_FORCE_YEAR} AND {LAST_YEAR}"),
        "vehicle_stops": with_columns_evaluated_once(
            stops, year=to_number("incident_year")
        ).filter(
            f"year BETWEEN {FIRST_STOP_YEAR} AND {LAST_YEAR} AND year = rint(year)"
        ),
    }
    return (
        filter_known_race(stack_tables(tables_with_year))
        .groupBy("source_table", "dept_id", col("year").cast("int").alias("year"))
        .agg(
            *sql.to_named_columns(
                n_known="count(*)", n_black="count_if(race = 'Black')"
            )
        )
        .filter(col("n_known") >= min_rows)
    )


def yearly_trend(counts_by_year: DataFrame, population: DataFrame) -> DataFrame:
    """Compute the Black disparity index for each row of ``yearly_counts``, rounded to two decimals."""
    return _with_black_index(counts_by_year, population).selectExpr(
        "source_table",
        "dept_id",
        "year",
        "n_known",
        "n_black",
        f"{round_half_even('black_index', 2)} AS black_index",
    )


def term_trend(
    counts_by_year: DataFrame, population: DataFrame, terms: DataFrame
) -> DataFrame:
    """Compute the Black disparity index from ``yearly_counts`` pooled by term of office.

    A transition year counts towards both terms.
    """
    term_years = f"filter(sequence({FIRST_STOP_YEAR}, {LAST_YEAR}), year -> year BETWEEN start_year AND end_year)"
    pooled = (
        counts_by_year.join(
            terms.selectExpr("term_name", f"explode({term_years}) AS year"), "year"
        )
        .groupBy("source_table", "dept_id", "term_name")
        .agg(
            *sql.to_named_columns(
                first_year="min(year)", last_year="max(year)", n_years="int(count(*))"
            ),
            *sql.to_named_columns(n_known="sum(n_known)", n_black="sum(n_black)"),
        )
    )
    return _with_black_index(pooled, population).select(
        "source_table",
        "dept_id",
        "term_name",
        "first_year",
        "last_year",
        "n_years",
        "n_known",
        "black_index",
    )


def _with_severity(force_reports: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        filter_known_race(force_reports), severity=force_severity("type_of_force_used")
    )


def _with_black_index(counts: DataFrame, population: DataFrame) -> DataFrame:
    with_population = counts.join(
        population.filter("race = 'Black'"), "dept_id", "left"
    )
    return with_population.withColumn(
        "black_index", expr("try_divide(100 * n_black / n_known, pop_pct)")
    )
