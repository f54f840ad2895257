"""DuckDB SQL for the nearest-neighbour queries. These cross join all points, so they only suit small tables."""

from duskline.queries.common_sql import VALID_POINTS

ALL_PAIRS = f"""
    WITH points AS MATERIALIZED ({VALID_POINTS})
    SELECT a.record_id, b.record_id AS neighbour_id, list_distance(a.features, b.features) AS distance
    FROM points a, points b"""

NEAREST_NEIGHBOURS = f"""
SELECT record_id, row_number() OVER (PARTITION BY record_id ORDER BY distance, neighbour_id)::INT AS neighbour_rank,
       neighbour_id, distance
FROM ({ALL_PAIRS}) WHERE record_id <> neighbour_id QUALIFY neighbour_rank <= 15"""

_GRADIENT = "coalesce((lead({0}) OVER w - lag({0}) OVER w) / 2, lead({0}) OVER w - {0}, {0} - lag({0}) OVER w)"

NEIGHBOUR_DISTANCE_CURVE = f"""
WITH curve AS (
    SELECT record_id, list_max(min(distance, 20)) AS k_distance,
           row_number() OVER (ORDER BY k_distance DESC, record_id) AS position
    FROM ({ALL_PAIRS}) GROUP BY record_id),
slopes AS (SELECT *, {_GRADIENT.format("k_distance")} AS slope FROM curve WINDOW w AS (ORDER BY position)),
bends AS (SELECT *, {_GRADIENT.format("slope")} AS bend FROM slopes WINDOW w AS (ORDER BY position))
SELECT record_id, k_distance, position, row_number() OVER (ORDER BY abs(bend) DESC, position) = 1 AS is_knee
FROM bends"""
