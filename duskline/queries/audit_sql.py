"""DuckDB reference SQL for the audit queries."""

from duskline.queries.common_sql import (
    ALL_FIELDS,
    INCIDENT_TYPE,
    NUMERIC_FIELDS,
    render_per_column,
    parse_local_time_sql,
    normalise_race_sql,
    strip_whitespace_sql,
)

MISSING_VALUE_CELLS = " UNION ALL ".join(
    f"SELECT record_id, source_file, {i} AS position, '{column}' AS column_name,"
    f" {column in NUMERIC_FIELDS} AS is_numeric,"
    f" {column} IS NULL{f' OR isnan({column})' if column in NUMERIC_FIELDS else ''} AS is_missing FROM incidents"
    for i, column in enumerate(ALL_FIELDS)
)

COLUMN_PROFILE = f"""
SELECT column_name, if(is_numeric, 'numeric', 'categorical') AS kind, count(*) FILTER (is_missing) AS n_missing,
       100 * n_missing / count(*) AS missing_pct, rank() OVER (ORDER BY n_missing DESC)::INT AS missing_rank,
       count(*) AS n_rows, (count(*) FILTER (is_numeric) OVER ())::INT AS n_numeric,
       (count(*) FILTER (NOT is_numeric) OVER ())::INT AS n_categorical, count(DISTINCT source_file) AS n_sources
FROM ({MISSING_VALUE_CELLS}) GROUP BY column_name, is_numeric"""

MISSING_PATTERNS = f"""
WITH records AS (
    SELECT source_file, coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (is_missing), '') AS pattern,
           count(*) FILTER (is_missing)::INT AS n_columns
    FROM ({MISSING_VALUE_CELLS}) GROUP BY record_id, source_file),
sources AS (SELECT *, count(*) AS n FROM records GROUP BY ALL)
SELECT pattern, n_columns, sum(n)::BIGINT AS n_records, 100 * sum(n) / (SELECT count(*) FROM incidents) AS share_pct,
       count(*) AS n_sources, first(source_file ORDER BY n DESC, source_file) AS top_source
FROM sources GROUP BY pattern, n_columns"""

_DISTINCT_COUNT = "SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n FROM incidents"

COLUMN_ROLES = f"""
WITH counts AS ({render_per_column(_DISTINCT_COUNT, ALL_FIELDS, " UNION ALL ")})
SELECT column_name,
       CASE WHEN column_name = 'source_file' THEN 'source'
            WHEN column_name NOT IN {NUMERIC_FIELDS} THEN if(n < 500, 'categorical', 'text')
            WHEN regexp_matches(column_name, 'lat|lon|lng') THEN 'geo' ELSE 'numeric' END AS role,
       if(column_name IN {NUMERIC_FIELDS}, NULL, n) AS n_distinct,
       regexp_matches(column_name, 'race|gender|age|ethnicity') AS is_protected
FROM counts"""

SOURCE_CLASSES = f"""
SELECT source_file, {INCIDENT_TYPE} AS incident_type, dept_id, city, n_records,
       100 * n_records / sum(n_records) OVER () AS share_pct, rank() OVER (ORDER BY n_records DESC)::INT AS size_rank
FROM (SELECT source_file, count(*) AS n_records FROM incidents GROUP BY ALL)
LEFT JOIN departments ON starts_with(source_file, dept_id || '_')"""

DISTINCT_RECORDS = f"""
SELECT min(record_id) AS record_id, source_file, count(*) AS n_copies FROM incidents GROUP BY {", ".join(ALL_FIELDS)}"""

NORMALISED_RACE = f"""
SELECT record_id,
       CASE WHEN spelling IN ('W', 'CAUCASIAN', 'ANGLO', 'NON-HISPANIC') THEN 'WHITE'
            WHEN spelling IN ('B', 'AFRICAN AMERICAN', 'BLACK OR AFRICAN AMERICAN') THEN 'BLACK'
            WHEN spelling IN ('H', 'L', 'LATINO', 'HISPANIC OR LATINO') THEN 'HISPANIC'
            WHEN spelling IN ('A', 'K', 'C', 'F', 'P', 'POLYNESIAN', 'ASIAN/PACIFIC ISLANDER',
                              'ASIAN OR PACIFIC ISLANDER') THEN 'ASIAN'
            WHEN spelling IN ('BI-RACIAL', 'NATIVE AMER') THEN 'OTHER'
            WHEN spelling IN ('NO DATA', 'NOT SPECIFIED') THEN 'UNKNOWN'
            ELSE nullif(spelling, 'NAN') END AS race,
       subject_race IS NULL AND subject_ract IS NOT NULL AS repaired
FROM (SELECT *, upper({strip_whitespace_sql("coalesce(subject_race, subject_ract)")}) AS spelling FROM incidents)"""

PARSED_DATES = f"""
SELECT record_id, {parse_local_time_sql("incident_date")} AS incident_at, year(incident_at)::INT AS incident_year,
       CASE WHEN incident_date IS NULL THEN 'missing' WHEN incident_at IS NULL THEN 'unreadable' ELSE 'parsed'
       END AS status
FROM incidents"""

ALL_EVENTS = """
SELECT source_table, stop_id, case_id, arrest_id, dept_id, incident_date, incident_year, subject_race, subject_gender,
       subject_age, incident_reason, location_latitude, location_longitude, officer_id, officer_race, reason_for_force,
       type_of_force_used, narrative, received_at
FROM (SELECT 'vehicle_stops' AS source_table, * FROM vehicle_stops
      UNION ALL BY NAME SELECT 'force_reports' AS source_table, * FROM force_reports
      UNION ALL BY NAME SELECT 'arrests' AS source_table, * FROM arrests)"""

RACE_SPELLINGS = f"""
SELECT spelling, n_rows, {normalise_race_sql("spelling")} AS race,
       CASE WHEN plain IN ('W', 'WHITE', 'CAUCASIAN', 'ANGLO', 'NON-HISPANIC') THEN 'White'
            WHEN plain IN ('B', 'BLACK', 'AFRICAN AMERICAN', 'BLACK OR AFRICAN AMERICAN') THEN 'Black'
            WHEN plain IN ('H', 'L', 'HISPANIC', 'LATINO', 'HISPANIC OR LATINO') THEN 'Hispanic'
            WHEN plain IN ('A', 'K', 'C', 'F', 'P', 'ASIAN', 'ASIAN/PACIFIC ISLANDER', 'ASIAN OR PACIFIC ISLANDER',
                           'PACIFIC ISLANDER', 'NAT HAWAIIAN/OTH PAC ISLANDER') THEN 'Asian'
            ELSE 'Other/Unknown' END AS bucket
FROM (SELECT subject_race AS spelling, upper({strip_whitespace_sql("subject_race")}) AS plain, count(*) AS n_rows
      FROM ({ALL_EVENTS}) WHERE subject_race IS NOT NULL GROUP BY ALL)"""
