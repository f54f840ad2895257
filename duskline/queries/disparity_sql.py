"""DuckDB SQL for the disparity queries."""

from duskline.queries.common_sql import (
    FIVE_RACES,
    INCIDENT_TYPE,
    round_half_even_sql,
    known_race_rows_sql,
    parse_local_time_sql,
    parse_number_sql,
    normalise_race_sql,
)

DEPARTMENT_OVERVIEW = f"""
SELECT dept_id, city, latitude, longitude, count(record_id) AS n_records, count(DISTINCT source_file) AS n_files,
       coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS incident_types,
       CASE WHEN count(record_id) = 0 THEN 'no_records' WHEN count(subject_ract) > 0 THEN 'repaired'
            WHEN count(subject_race) > 0 THEN 'recorded' ELSE 'absent' END AS race_status,
       count(officer_race) > 0 AS has_officer_race
FROM departments LEFT JOIN (SELECT *, {INCIDENT_TYPE} AS kind FROM incidents)
    ON starts_with(source_file, dept_id || '_')
GROUP BY dept_id, city, latitude, longitude"""

RECORD_TOTALS = """
WITH records AS (
    SELECT source_file, if(contains(source_file, '_'), split_part(source_file, '_', 1), NULL) AS dept_id,
           count(coalesce(subject_race, subject_ract)) OVER (PARTITION BY source_file) = 0 AS no_race
    FROM incidents),
largest AS (SELECT dept_id FROM records WHERE dept_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, dept_id LIMIT 1)
SELECT count(*) AS n_records, count(DISTINCT source_file) AS n_files, count(DISTINCT dept_id) AS n_departments,
       count(*) FILTER (no_race) AS n_no_race, 100 * n_no_race / n_records AS no_race_pct,
       (FROM largest) AS largest_dept_id,
       100 * count(*) FILTER (dept_id = (FROM largest)) / n_records AS largest_dept_pct
FROM records"""

CITY_CONTEXT = f"""
WITH shares AS (
    SELECT dept_id, race, 100 * count(*) / sum(count(*)) OVER (PARTITION BY source_table, dept_id) AS pct
    FROM ({known_race_rows_sql("vehicle_stops", "force_reports", "arrests")}) GROUP BY source_table, dept_id, race),
peaks AS (
    SELECT dept_id, max(if(s.race = p.race, pct / pop_pct, 0)) AS peak_disparity
    FROM shares s JOIN population_shares p USING (dept_id) WHERE pop_pct > 0 GROUP BY dept_id)
SELECT dept_id, indicator, city, value, rank() OVER (PARTITION BY indicator ORDER BY value)::INT AS value_rank,
       peak_disparity
FROM (FROM departments UNPIVOT (value FOR indicator IN (poverty_pct, median_income, unemployment_pct)))
LEFT JOIN peaks USING (dept_id) WHERE NOT isnan(value)"""

POPULATION_GAP = f"""
SELECT dept_id, p.race, count(*) FILTER (k.race = p.race) AS n_incidents, count(*) AS n_known,
       100 * n_incidents / n_known AS incident_pct, pop_pct, incident_pct - pop_pct AS gap_points,
       incident_pct / nullif(pop_pct, 0) AS disparity_index
FROM population_shares p JOIN ({known_race_rows_sql("vehicle_stops", "force_reports")}) k USING (dept_id)
GROUP BY dept_id, p.race, pop_pct"""

_SEVERITY_SCORES = f"""
    SELECT *, CASE WHEN type_of_force_used = 'ChemIrritant' THEN 2
                   WHEN type_of_force_used IN ('TaserDeployed', 'K9Lead', 'BatonForce') THEN 3
                   WHEN type_of_force_used = 'ImprovisedWeaponType' THEN 4
                   WHEN type_of_force_used IN ('ProjectileType', 'FirearmType') THEN 5 ELSE 1 END AS severity
    FROM ({known_race_rows_sql("force_reports")})"""

SEVERITY_BY_REASON = f"""
WITH scored AS ({_SEVERITY_SCORES}),
reasons AS (
    SELECT dept_id, reason_for_force,
           row_number() OVER (PARTITION BY dept_id ORDER BY count(*) DESC, reason_for_force)::INT AS reason_rank
    FROM scored WHERE reason_for_force IS NOT NULL GROUP BY dept_id, reason_for_force QUALIFY reason_rank <= 6),
races AS (SELECT DISTINCT dept_id, race FROM scored JOIN reasons USING (dept_id, reason_for_force))
SELECT dept_id, reason_for_force, race, reason_rank, count(severity) AS n_reports, avg(severity) AS mean_severity
FROM reasons JOIN races USING (dept_id) LEFT JOIN scored USING (dept_id, reason_for_force, race) GROUP BY ALL"""

SEVERITY_BY_GENDER = f"""
WITH scored AS ({_SEVERITY_SCORES}),
cells AS (
    SELECT dept_id, race, gender, count(*) FILTER (subject_gender = gender) AS n,
           avg(severity) FILTER (subject_gender = gender) AS mean
    FROM scored, (VALUES ('Male'), ('Female')) AS genders(gender) GROUP BY ALL)
SELECT dept_id, race, gender, if(n > 5, n, 0) AS n_reports, if(n > 5, {round_half_even_sql("mean", 3)}, NULL) AS mean_severity,
       overall_mean
FROM cells JOIN (SELECT dept_id, avg(severity) AS overall_mean FROM scored GROUP BY ALL) USING (dept_id)"""

OFFICER_SUBJECT_MATRIX = f"""
WITH reports AS (
    SELECT dept_id, officer_race AS recorded, {normalise_race_sql("officer_race")} AS officer, {normalise_race_sql()} AS subject
    FROM force_reports),
three(race) AS (VALUES ('White'), ('Black'), ('Hispanic')),
cells AS (
    SELECT dept_id, o.race, s.race AS subject_race,
           count(*) FILTER (officer = o.race AND subject = s.race) AS n_reports,
           count(*) FILTER (officer = o.race) AS n_officer_reports, count(*) AS n_all
    FROM reports, three o, three s GROUP BY ALL HAVING count(recorded) > 0)
SELECT dept_id, race AS officer_race, subject_race, n_reports, n_officer_reports,
       {round_half_even_sql("100 * n_reports / nullif(n_officer_reports, 0)", 1)} AS subject_pct,
       100 * n_officer_reports / n_all AS officer_pct, pop_pct
FROM cells LEFT JOIN population_shares USING (dept_id, race)"""

_CHARGE_CLASS_DISPARITY_INDEX = round_half_even_sql(
    "100 * count(*) FILTER ({0} AND a.race = p.race) / nullif(count(*) FILTER ({0}), 0) / pop_pct",
    3,
)

DISCRETION_INDICES = f"""
WITH classed AS (
    SELECT dept_id, race,
           incident_reason IN ('Narcotic Drug Laws', 'Miscellaneous Other Violations', 'Drunkeness', 'Liquor Laws',
                               'Driving Under Influence', 'Gambling', 'Vagrancy') AS by_choice,
           incident_reason IN ('Aggravated Assault', 'Robbery', 'Burglary', 'Vehicle Theft', 'Larceny', 'Homicide',
                               'Rape', 'Other Assaults') AS no_choice
    FROM ({known_race_rows_sql("arrests")}))
SELECT dept_id, p.race, {_CHARGE_CLASS_DISPARITY_INDEX.format("no_choice")} AS nondiscretionary_index,
       {_CHARGE_CLASS_DISPARITY_INDEX.format("by_choice")} AS discretionary_index, count(*) FILTER (a.race = p.race) AS n_arrests
FROM population_shares p JOIN classed a USING (dept_id) WHERE pop_pct >= 0.1 GROUP BY dept_id, p.race, pop_pct"""

DISCRETION_REGRESSION = f"""
WITH fits AS (
    SELECT dept_id, count(*)::INT AS n_points, min(x) < max(x) AS x_varies, min(y) < max(y) AS y_varies,
           regr_slope(y, x) AS b, regr_intercept(y, x) AS a, corr(y, x) ** 2 AS r2,
           if(y_varies AND r2 < 1 - 1e-14, sqrt((1 - r2) * var_pop(y) / var_pop(x) / (count(*) - 2)), 0) AS error
    FROM (SELECT dept_id, nondiscretionary_index AS x, discretionary_index AS y FROM ({DISCRETION_INDICES}))
    WHERE x + y IS NOT NULL GROUP BY dept_id HAVING count(*) >= 3)
SELECT dept_id, n_points, if(x_varies, b, NULL) AS slope, if(x_varies, a, NULL) AS intercept,
       if(x_varies AND y_varies, r2, NULL) AS r_squared, if(x_varies, error, NULL) AS std_error,
       CASE WHEN NOT (x_varies AND y_varies) THEN NULL WHEN error = 0 THEN 0
            WHEN n_points = 3 THEN 1 - 2 * atan(t) / pi()
            WHEN n_points = 4 THEN 1 - t / sqrt(2 + t * t)
            ELSE 1 - 2 * (atan(t / sqrt(3)) + sqrt(3) * t / (3 + t * t)) / pi() END AS p_value
FROM (SELECT *, abs(b) / nullif(error, 0) AS t FROM fits)"""

_YEARLY_COUNTS = f"""
    SELECT source_table, dept_id, year::INT AS year, count(*) AS n_known, count(*) FILTER (race = 'Black') AS n_black
    FROM (SELECT *, if(source_table = 'force_reports', year({parse_local_time_sql("incident_date")}),
           {parse_number_sql("incident_year")}) AS year
          FROM ({known_race_rows_sql("force_reports", "vehicle_stops")}))
    WHERE year BETWEEN if(source_table = 'force_reports', 2008, 2001) AND 2018 AND year = floor(year)
    GROUP BY ALL HAVING count(*) >= 100"""
_BLACK_POPULATION_SHARE = "SELECT dept_id, pop_pct FROM population_shares WHERE race = 'Black' AND pop_pct > 0"

YEARLY_TREND = f"""
SELECT source_table, dept_id, year, n_known, n_black, {round_half_even_sql("100 * n_black / n_known / pop_pct", 2)} AS black_index
FROM ({_YEARLY_COUNTS}) LEFT JOIN ({_BLACK_POPULATION_SHARE}) USING (dept_id)"""

TERM_TREND = f"""
SELECT source_table, dept_id, term_name, min(year) AS first_year, max(year) AS last_year, count(*)::INT AS n_years,
       sum(y.n_known)::BIGINT AS n_known, 100 * sum(n_black) / sum(y.n_known) / any_value(pop_pct) AS black_index
FROM ({_YEARLY_COUNTS}) y JOIN office_terms ON year BETWEEN start_year AND end_year
LEFT JOIN ({_BLACK_POPULATION_SHARE}) USING (dept_id) GROUP BY ALL"""

MAPPABLE_EVENTS = f"""
    SELECT source_table, dept_id, coalesce(case_id, arrest_id) AS event_id, race,
           {parse_number_sql("location_latitude")} AS latitude, {parse_number_sql("location_longitude")} AS longitude
    FROM ({known_race_rows_sql("force_reports", "arrests")}) WHERE latitude <> 0 AND longitude <> 0"""

MAP_LEGENDS = f"""
WITH counts AS (
    SELECT source_table, dept_id, races.race, count(*) FILTER (m.race = races.race) AS n_incidents,
           count(*) AS n_mappable
    FROM ({MAPPABLE_EVENTS}) m, {FIVE_RACES} GROUP BY ALL)
SELECT counts.*, 100 * n_incidents / n_mappable AS share_pct, share_pct / nullif(pop_pct, 0) AS disparity_index
FROM counts LEFT JOIN population_shares USING (dept_id, race)"""

DENSITY_GRID = f"""
SELECT source_table, dept_id, cell_y, cell_x, race, count(*) AS n_incidents,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY source_table, dept_id, cell_y, cell_x) AS cell_pct
FROM (SELECT *, try_cast(floor(128 * latitude) AS BIGINT) AS cell_y,
       try_cast(floor(128 * longitude) AS BIGINT) AS cell_x
      FROM ({MAPPABLE_EVENTS}))
WHERE cell_y IS NOT NULL AND cell_x IS NOT NULL GROUP BY source_table, dept_id, cell_y, cell_x, race"""

SUNSETS = f"""
WITH days AS (SELECT DISTINCT dept_id, ({parse_local_time_sql("incident_date")})::DATE AS stop_date FROM vehicle_stops),
sun AS (
    SELECT *, 2 * pi() * (dayofyear(stop_date) - 1) / 365 AS g,
           229.18 * (0.000075 + 0.001868 * cos(g) - 0.032077 * sin(g)
               - 0.014615 * cos(2 * g) - 0.040849 * sin(2 * g)) AS e,
           0.006918 - 0.399912 * cos(g) + 0.070257 * sin(g) - 0.006758 * cos(2 * g) + 0.000907 * sin(2 * g)
               - 0.002697 * cos(3 * g) + 0.00148 * sin(3 * g) AS d,
           cos(radians(90.833)) / (cos(radians(latitude)) * cos(d)) - tan(radians(latitude)) * tan(d) AS cos_h
    FROM days JOIN departments USING (dept_id))
SELECT dept_id, stop_date,
       timezone(time_zone, timezone('UTC', stop_date::TIMESTAMP
           + to_seconds(floor(60 * (720 - 4 * longitude + 4 * degrees(acos(cos_h)) - e))))) AS sunset_local
FROM sun WHERE abs(cos_h) <= 1"""

STOPS_NEAR_SUNSET = f"""
    SELECT s.*, date_diff('second', sunset_local, stopped_at) / 60 AS minutes_from_sunset,
           minutes_from_sunset > 0 AS is_dark, subject_race = 'Black' AS is_black
    FROM (SELECT *, {parse_local_time_sql("incident_date")} AS stopped_at FROM vehicle_stops) s
    JOIN ({SUNSETS}) d ON s.dept_id = d.dept_id AND stopped_at::DATE = stop_date
    WHERE subject_race IN ('White', 'Black') AND abs(minutes_from_sunset) <= 60"""

TWILIGHT_STOPS = f"""
SELECT stop_id, dept_id, stopped_at, minutes_from_sunset, is_dark, is_black FROM ({STOPS_NEAR_SUNSET})"""

TWILIGHT_COUNTS = f"""
SELECT dept_id, count(*) FILTER (NOT is_dark AND NOT is_black) AS day_white,
       count(*) FILTER (NOT is_dark AND is_black) AS day_black,
       count(*) FILTER (is_dark AND NOT is_black) AS dark_white,
       count(*) FILTER (is_dark AND is_black) AS dark_black, max(received_at) AS last_received_at
FROM ({STOPS_NEAR_SUNSET}) GROUP BY dept_id"""

# Compute the p-value by integrating the normal density above sqrt(chi_squared) with Simpson's rule.
DARKNESS_TESTS = f"""
WITH margins AS (
    SELECT *, day_white + day_black AS n_day, dark_white + dark_black AS n_dark, day_white + dark_white AS n_white,
           day_black + dark_black AS n_black, n_day + n_dark AS n
    FROM ({TWILIGHT_COUNTS})),
tested AS (
    SELECT *, CASE WHEN least(n_day, n_dark, n_white, n_black) > 0 THEN
        greatest(abs(day_white - n_day * n_white / n) - 0.5, 0) ** 2
        * (n / n_day / n_white + n / n_day / n_black + n / n_dark / n_white + n / n_dark / n_black) END AS chi_squared
    FROM margins)
SELECT dept_id, n_day, n_dark, 100 * day_black / nullif(n_day, 0) AS black_pct_day,
       100 * dark_black / nullif(n_dark, 0) AS black_pct_dark, black_pct_day - black_pct_dark AS diff_points,
       chi_squared,
       sqrt(2 / pi()) / 3000 * list_sum(list_transform(range(10001), lambda i:
           if(i = 0, 1, 2 + 2 * (i % 2)) * exp(-((sqrt(chi_squared) + i / 1000) ** 2) / 2))) AS p_value,
       dark_black * day_white / nullif(dark_white * day_black, 0) AS odds_ratio
FROM tested"""

TWILIGHT_MINUTE_BINS = f"""
SELECT dept_id, bin_no::INT AS bin_no, 5 * bin_no - 57.5::DOUBLE AS bin_mid, count(*) AS n_stops,
       100 * avg(is_black::INT) AS black_pct
FROM ({STOPS_NEAR_SUNSET})
JOIN range(24) AS bins(bin_no) ON minutes_from_sunset > 5 * bin_no - 60 AND minutes_from_sunset <= 5 * bin_no - 55
GROUP BY dept_id, bin_no"""

TWILIGHT_BY_YEAR = f"""
SELECT dept_id, year(stopped_at)::INT AS year, is_dark, count(*) AS n_stops, 100 * avg(is_black::INT) AS black_pct
FROM ({STOPS_NEAR_SUNSET}) GROUP BY ALL"""

HEADLINE_FIGURES = f"""
WITH files AS (
    SELECT source_file, count(*) AS n, count(subject_race) + count(subject_ract) = 0 AS no_race
    FROM incidents GROUP BY 1),
volumes AS (
    SELECT dept_id, city, coalesce(sum(n), 0)::BIGINT AS n_records,
           100 * n_records / (SELECT greatest(count(*), 1) FROM incidents) AS records_pct,
           coalesce(sum(n) FILTER (no_race), 0)::BIGINT AS n_no_race
    FROM departments LEFT JOIN files ON starts_with(source_file, dept_id || '_') GROUP BY dept_id, city),
peaks AS (
    SELECT dept_id, first(race ORDER BY disparity_index DESC, race) AS peak_race, max(disparity_index) AS peak_index
    FROM ({POPULATION_GAP}) WHERE disparity_index IS NOT NULL GROUP BY dept_id)
SELECT volumes.*, peak_race, peak_index, overall_mean AS mean_severity, slope AS discretion_slope,
       coalesce(n_day + n_dark, 0) AS n_twilight, darkness.p_value AS darkness_p
FROM volumes LEFT JOIN peaks USING (dept_id)
LEFT JOIN (SELECT dept_id, avg(severity) AS overall_mean FROM ({_SEVERITY_SCORES}) GROUP BY ALL) USING (dept_id)
LEFT JOIN ({DISCRETION_REGRESSION}) USING (dept_id) LEFT JOIN ({DARKNESS_TESTS}) darkness USING (dept_id)"""
