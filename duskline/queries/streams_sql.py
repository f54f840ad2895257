"""DuckDB reference queries for the streaming output tables after all input has been processed."""

from duskline.queries.common_sql import (
    LABELLED_POINTS,
    known_race_rows_sql,
    parse_local_time_sql,
)

MONTHLY_DISPARITY = f"""
WITH months AS (
    SELECT dept_id, date_trunc('month', {parse_local_time_sql("incident_date")})::DATE AS month_start, race, count(*) AS n_stops
    FROM ({known_race_rows_sql("vehicle_stops")}) WHERE month_start IS NOT NULL GROUP BY ALL)
SELECT months.*, 100 * n_stops / sum(n_stops) OVER (PARTITION BY dept_id, month_start) AS share_pct,
       share_pct / nullif(pop_pct, 0) AS disparity_index
FROM months LEFT JOIN population_shares USING (dept_id, race)"""

MONTHLY_MISSING_RATES = """
SELECT *, CASE WHEN missing_pct > 80 THEN 'empty' WHEN missing_pct > 25 THEN 'high' WHEN missing_pct > 5 THEN 'flag'
               WHEN missing_pct > 0 THEN 'low' ELSE 'complete' END AS band
FROM (
    SELECT dept_id, date_trunc('month', received_at)::DATE AS month_start, field, count(*) AS n_reports,
           count(*) - count(value) AS n_missing, 100 * n_missing / n_reports AS missing_pct
    FROM force_reports UNPIVOT INCLUDE NULLS (value FOR field IN (
        subject_race, subject_gender, incident_reason, type_of_force_used, subject_age, location_latitude))
    GROUP BY 1, 2, 3)"""

NEAREST_CENTRES = f"""
SELECT record_id, cluster, distance FROM incident_vectors LEFT JOIN ({LABELLED_POINTS}) USING (record_id)"""
