"""DuckDB reference SQL for the queries that evaluate and profile the stored-centre clustering."""

from duskline.queries.common_sql import (
    INCIDENT_TYPE,
    LABELLED_POINTS,
    round_half_even_sql,
    normalise_race_sql,
)

_CENTROID = "[" + ", ".join(f"avg(features[{i}])" for i in range(1, 12)) + "]"

VALIDITY_INDICES = f"""
WITH points AS MATERIALIZED ({LABELLED_POINTS}),
clusters AS (
    SELECT cluster, mean, count(*) AS n_points, sum(list_distance(features, mean) ** 2) AS inertia,
           avg(list_distance(features, mean)) AS scatter
    FROM points JOIN (SELECT cluster, {_CENTROID} AS mean FROM points GROUP BY cluster) USING (cluster) GROUP BY ALL),
totals AS (
    SELECT sum(inertia) AS total_inertia,
           sum(n_points * list_distance(mean, middle) ** 2) / nullif(count(*) - 1, 0)
               / (nullif(sum(inertia), 0) / (sum(n_points) - count(*))) AS calinski_harabasz
    FROM clusters, (SELECT {_CENTROID} AS middle FROM points)),
worst AS (
    SELECT max((a.scatter + b.scatter) / list_distance(a.mean, b.mean)) AS ratio
    FROM clusters a JOIN clusters b ON a.cluster <> b.cluster GROUP BY a.cluster)
SELECT cluster, n_points, inertia, scatter, totals.*, (SELECT avg(ratio) FROM worst) AS davies_bouldin
FROM clusters, totals"""

CLUSTER_PROFILES = f"""
SELECT cluster, count(*) AS n_points,
       {", ".join(f"{round_half_even_sql(f'avg(features[{i}])', 3)} AS mean_{i}" for i in range(1, 12))}
FROM ({LABELLED_POINTS}) GROUP BY cluster"""

CLUSTER_COMPOSITION = f"""
WITH records AS (
    SELECT cluster, source_file, {INCIDENT_TYPE} AS kind, {normalise_race_sql()} AS race,
           count(*) OVER (PARTITION BY cluster, source_file) AS from_source
    FROM ({LABELLED_POINTS}) JOIN incidents USING (record_id)),
mixes AS (
    SELECT cluster, count(*) AS n_records, first(source_file ORDER BY from_source DESC, source_file) AS top_source,
           100 * avg((kind = 'Vehicle Stops')::INT) AS vehicle_stops_pct,
           100 * avg((kind = 'Use of Force')::INT) AS use_of_force_pct,
           100 * avg((kind = 'Arrests')::INT) AS arrests_pct,
           100 * avg((kind = 'Officer-Involved')::INT) AS officer_involved_pct,
           100 * avg((kind = 'Incident Reports')::INT) AS incident_reports_pct,
           100 * avg((race = 'White')::INT) AS white_pct, 100 * avg((race = 'Black')::INT) AS black_pct,
           100 * avg((race = 'Hispanic')::INT) AS hispanic_pct, 100 * avg((race = 'Asian')::INT) AS asian_pct,
           100 * avg((race = 'Other')::INT) AS other_race_pct
    FROM records GROUP BY cluster)
SELECT cluster, n_records, top_source, city, mixes.* EXCLUDE (cluster, n_records, top_source)
FROM mixes LEFT JOIN departments ON starts_with(top_source, dept_id || '_')"""

AGREEMENT_WITH_CATEGORIES = f"""
WITH cells AS (
    SELECT cluster, compared_with, value FROM (FROM ({LABELLED_POINTS}) JOIN incidents USING (record_id))
    UNPIVOT INCLUDE NULLS (value FOR compared_with IN (source_file, incident_reason, subject_race))),
partners AS (
    SELECT compared_with, value, count(value) OVER (PARTITION BY compared_with, cluster) - 1 AS in_cluster,
           count(value) OVER (PARTITION BY compared_with, value) - 1 AS in_value,
           count(value) OVER (PARTITION BY compared_with, cluster, value) - 1 AS in_both
    FROM cells),
pairs AS (
    SELECT compared_with, count(value) AS n_points, nullif(n_points * (n_points - 1) / 2, 0) AS p,
           sum(in_cluster) FILTER (value IS NOT NULL) / 2 AS a, sum(in_value) FILTER (value IS NOT NULL) / 2 AS b,
           sum(in_both) FILTER (value IS NOT NULL) / 2 AS s
    FROM partners GROUP BY compared_with)
SELECT compared_with, n_points, coalesce((s - a * b / p) / nullif((a + b) / 2 - a * b / p, 0), 1) AS ari FROM pairs"""
