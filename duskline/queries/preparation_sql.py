"""DuckDB SQL for the individual cleaning and feature engineering steps."""

from duskline.queries.audit_sql import MISSING_VALUE_CELLS
from duskline.queries.common_sql import (
    MEASURES,
    NUMERIC_FIELDS,
    STRING_FIELDS,
    render_per_column,
)

_UNION_ALL = " UNION ALL "
_MEASURE_CELLS = render_per_column(
    "SELECT record_id, {i} AS position, '{c}' AS name, {c} AS x FROM incidents",
    MEASURES,
    _UNION_ALL,
)

_IMPUTED_CELLS = f"""
    SELECT record_id, position, name, if(isfinite(x), x, coalesce(middle, 0)) AS x
    FROM ({_MEASURE_CELLS})
    JOIN (SELECT name, median(x) FILTER (isfinite(x)) AS middle FROM ({_MEASURE_CELLS}) GROUP BY name) USING (name)"""

MISSING_TRIAGE = f"""
SELECT column_name, missing_share,
       CASE WHEN missing_share > 0.25 AND column_name IN ('location_latitude', 'location_longitude') THEN 'exempt'
            WHEN missing_share > 0.80 THEN 'drop_empty'
            WHEN missing_share > 0.25 AND regexp_matches(column_name, 'race|gender|age|ethnicity') THEN 'protected'
            WHEN missing_share > 0.25 THEN 'drop' WHEN missing_share > 0.05 THEN 'flag'
            WHEN missing_share > 0 THEN 'impute' ELSE 'complete' END AS action
FROM (SELECT column_name, count(*) FILTER (is_missing) / count(*) AS missing_share FROM ({MISSING_VALUE_CELLS}) GROUP BY ALL)"""

MISSING_FLAGS = f"""
SELECT record_id, coalesce(string_agg(column_name || '_was_missing', ',' ORDER BY position) FILTER (raised),
       '') AS flags,
       count(*) FILTER (raised)::INT AS n_flags
FROM (SELECT *, is_missing AND action = 'flag' AS raised FROM ({MISSING_VALUE_CELLS}) JOIN ({MISSING_TRIAGE}) USING (column_name))
GROUP BY record_id"""

_FENCE_STEP = """
step_{i} AS MATERIALIZED (
    SELECT earlier.* REPLACE (
        coalesce(removed_by, CASE WHEN n > 100 AND q[1] < q[2] AND NOT isnan({c})
            AND {c} NOT BETWEEN q[1] - 3 * (q[2] - q[1]) AND q[2] + 3 * (q[2] - q[1]) THEN '{c}' END) AS removed_by)
    FROM {earlier} earlier,
         (SELECT count(*) AS n, quantile_cont({c}, [0.25, 0.75]) AS q FROM {earlier}
          WHERE removed_by IS NULL AND isfinite({c})))"""

SEQUENTIAL_FENCES = f"""
WITH unfenced AS (SELECT record_id, {", ".join(MEASURES)}, NULL::VARCHAR AS removed_by FROM incidents),
{",".join(_FENCE_STEP.format(i=i, c=c, earlier=f"step_{i - 1}" if i else "unfenced") for i, c in enumerate(MEASURES))}
SELECT record_id, removed_by IS NULL AS kept, removed_by FROM step_{len(MEASURES) - 1}"""

INDEPENDENT_FENCES = f"""
WITH cells AS ({_MEASURE_CELLS}),
fences AS (
    SELECT name, count(*) FILTER (isfinite(x)) AS n_values,
           quantile_cont(x, 0.25) FILTER (isfinite(x)) AS q1, quantile_cont(x, 0.75) FILTER (isfinite(x)) AS q3,
           if(n_values > 100 AND q3 > q1, q1 - 3 * (q3 - q1), NULL) AS lower_fence,
           if(n_values > 100 AND q3 > q1, q3 + 3 * (q3 - q1), NULL) AS upper_fence
    FROM cells GROUP BY name),
outside AS (
    SELECT record_id, name FROM cells JOIN fences USING (name)
    WHERE NOT isnan(x) AND (x < lower_fence OR x > upper_fence))
SELECT name AS column_name, n_values, q1, q3, lower_fence, upper_fence,
       (SELECT count(*) FROM outside WHERE outside.name = fences.name) AS n_outside,
       (SELECT count(*) FROM incidents ANTI JOIN outside USING (record_id)) AS n_rows_kept
FROM fences"""

_CLIPPED = (
    "CASE WHEN NOT isnan(i.{c}) AND limits.{c} IS NOT NULL"
    " THEN least(greatest(i.{c}, limits.{c}[1]), limits.{c}[2]) END AS {c}"
)

WINSORISED = f"""
SELECT record_id, {render_per_column(_CLIPPED, NUMERIC_FIELDS)}
FROM incidents i, (
    SELECT {render_per_column("quantile_cont({c}, [0.01, 0.99]) FILTER (isfinite({c})) AS {c}", NUMERIC_FIELDS)}
    FROM incidents) limits"""

_IMPUTE_BY_SKEW_TEMPLATE = """
    if(isfinite({c}), {c}, (
        SELECT if(count(*) >= 5 AND min({c}) < max({c}) AND abs(skewness({c})) < 0.5, avg({c}), median({c}))
        FROM incidents WHERE isfinite({c}))) AS {c}"""

IMPUTED_BY_SKEW = f"SELECT record_id, {render_per_column(_IMPUTE_BY_SKEW_TEMPLATE, NUMERIC_FIELDS)} FROM incidents"

_IMPUTE_BY_MODE_TEMPLATE = """
    coalesce({c}, (
        SELECT if(count(*) < 500, coalesce(first(level ORDER BY n DESC, level), 'UNKNOWN'), NULL)
        FROM (SELECT {c} AS level, count(*) AS n FROM incidents WHERE {c} IS NOT NULL GROUP BY ALL))) AS {c}"""

IMPUTED_BY_MODE = f"SELECT record_id, {render_per_column(_IMPUTE_BY_MODE_TEMPLATE, STRING_FIELDS)} FROM incidents"

MEDIAN_IMPUTATIONS = f"""
WITH cells AS ({_MEASURE_CELLS})
SELECT record_id, name AS column_name,
       CASE WHEN x IS NULL THEN 'null' WHEN isnan(x) THEN 'nan' WHEN x > 0 THEN 'inf' ELSE '-inf' END AS was, value
FROM cells JOIN (SELECT name, median(x) FILTER (isfinite(x)) AS value FROM cells GROUP BY name) USING (name)
WHERE x IS NULL OR NOT isfinite(x)"""

ENCODED_CATEGORIES = f"""
WITH cells AS (
    SELECT record_id, name, level FROM ({IMPUTED_BY_MODE})
    UNPIVOT (level FOR name IN (
        subject_gender, incident_reason, camera_on, shift_name, disposition, location_district, location_beat))),
levels AS (
    SELECT name, level, count(*) / (SELECT count(*) FROM incidents) AS share, count(*) OVER (PARTITION BY name) AS n,
           row_number() OVER (PARTITION BY name ORDER BY level) AS place
    FROM cells GROUP BY name, level)
SELECT record_id, name || '_' || CASE WHEN n <= 2 THEN 'enc' WHEN n <= 15 THEN level ELSE 'freq' END AS feature,
       if(n <= 15, 1, share) AS value
FROM cells JOIN levels USING (name, level) WHERE n < 500 AND (n > 15 OR place > 1)"""

_RATIO = "if(isfinite({0}) AND isfinite({1}) AND {1} <> 0, {0} / {1}, 0)"
_RATIO_NAMES = [
    "force_per_arrest",
    "racial_arrest_ratio",
    "force_rate_per_pop",
    "subj_to_off_ratio",
]

CAPPED_RATIOS = f"""
WITH ratios AS (
    SELECT record_id, {_RATIO.format("uof_count", "arrest_count")} AS force_per_arrest,
           {_RATIO.format("black_arrests", "white_arrests")} AS racial_arrest_ratio,
           {_RATIO.format("total_force", "total_pop")} AS force_rate_per_pop,
           {_RATIO.format("subject_count", "officer_count")} AS subj_to_off_ratio
    FROM incidents)
SELECT record_id, {render_per_column("least({c}, (SELECT quantile_cont({c}, 0.99) FROM ratios)) AS {c}", _RATIO_NAMES)}
FROM ratios"""

LOG_TRANSFORMED_FEATURES = f"""
WITH filled AS ({_IMPUTED_CELLS})
SELECT record_id, name || '_log' AS feature, ln(1 + greatest(x, 0)) AS value FROM filled
WHERE name IN (SELECT name FROM filled GROUP BY name HAVING min(x) < max(x) AND skewness(x) > 2)"""

_FEATURE_PAIRS = """
    SELECT a.name AS feature_a, b.name AS feature_b, a.position AS position_a, b.position AS position_b,
           var_pop(a.x) AS variance_a, var_pop(b.x) AS variance_b, covar_samp(a.x, b.x) AS covariance,
           if(variance_a > 0 AND variance_b > 0, corr(a.x, b.x), NULL) AS r
    FROM filled a JOIN filled b USING (record_id) GROUP BY 1, 2, 3, 4"""

FEATURE_SELECTION_STATUS = f"""
WITH filled AS ({_IMPUTED_CELLS}),
twins AS (
    SELECT feature_a AS feature, any_value(variance_a) AS variance,
           first(feature_b ORDER BY position_b)
               FILTER (position_b < position_a AND least(variance_a, variance_b) > 0.01 AND abs(r) > 0.95) AS twin
    FROM ({_FEATURE_PAIRS}) GROUP BY feature_a)
SELECT feature, variance,
       CASE WHEN variance <= 0.01 THEN 'low_variance' WHEN twin IS NULL THEN 'kept' ELSE 'correlated' END AS status,
       twin AS correlated_with
FROM twins"""

CORRELATIONS = f"""
WITH filled AS ({_IMPUTED_CELLS}) SELECT feature_a, feature_b, covariance, round(r, 2) AS correlation FROM ({_FEATURE_PAIRS})"""

STANDARD_SCORES = f"""
WITH filled AS ({_IMPUTED_CELLS}),
scores AS (
    SELECT record_id, name, if(sd > 0, (x - mean) / sd, 0) AS z
    FROM filled JOIN (SELECT name, avg(x) AS mean, stddev_pop(x) AS sd FROM filled GROUP BY name) USING (name))
SELECT record_id, {render_per_column("any_value(z) FILTER (name = '{c}') AS {c}", MEASURES)} FROM scores GROUP BY record_id"""
