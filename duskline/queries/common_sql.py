"""DuckDB SQL fragments shared by the reference queries. They are independent of the Spark implementation."""

STRING_FIELDS = (
    "incident_number incident_date subject_race subject_ract subject_gender subject_ethnicity officer_race"
    " incident_reason reason_for_force type_of_force_used camera_on shift_name disposition location_district"
    " location_beat narrative"
).split()
MEASURES = (
    "subject_age officer_age officer_years_on_force officer_pay_step subject_count officer_count uof_count arrest_count"
    " black_arrests white_arrests total_force total_pop response_seconds shots_fired"
).split()
NUMERIC_FIELDS = [*MEASURES, "location_latitude", "location_longitude"]
ALL_FIELDS = ["source_file", *STRING_FIELDS, *NUMERIC_FIELDS]

FIVE_RACES = (
    "(VALUES ('White'), ('Black'), ('Hispanic'), ('Asian'), ('Other')) AS races(race)"
)

INCIDENT_TYPE = """
    CASE WHEN regexp_matches(upper(source_file), 'VEHICLE-STOP|STOPS') THEN 'Vehicle Stops'
         WHEN regexp_matches(upper(source_file), 'UOF|FORCE') THEN 'Use of Force'
         WHEN contains(upper(source_file), 'ARREST') THEN 'Arrests'
         WHEN contains(upper(source_file), 'OIS') THEN 'Officer-Involved'
         WHEN contains(upper(source_file), 'INCIDENT') THEN 'Incident Reports'
         ELSE 'Other' END"""

VALID_POINTS = """
    SELECT * FROM incident_vectors WHERE len(features) = 11 AND len(list_filter(features,
           lambda x: isfinite(x))) = 11"""

LABELLED_POINTS = f"""
    WITH valid AS MATERIALIZED ({VALID_POINTS})
    SELECT p.record_id, p.features, c.centre_id AS cluster, list_distance(p.features, c.features) AS distance
    FROM valid p, start_centres c
    QUALIFY row_number() OVER (PARTITION BY p.record_id ORDER BY distance, c.centre_id) = 1"""


def strip_whitespace_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def normalise_race_sql(expr: str = "subject_race") -> str:
    return f"""
    CASE WHEN {expr} IS NULL OR {strip_whitespace_sql(expr)} IN ('No Data', 'Unknown', 'Not Specified') THEN 'Unknown'
         WHEN upper({strip_whitespace_sql(expr)}) IN ('W', 'WHITE') THEN 'White'
         WHEN upper({strip_whitespace_sql(expr)}) IN ('B', 'BLACK') THEN 'Black'
         WHEN upper({strip_whitespace_sql(expr)}) IN ('H', 'HISPANIC') THEN 'Hispanic'
         WHEN upper({strip_whitespace_sql(expr)}) = 'A' THEN 'Asian'
         ELSE 'Other' END"""


def known_race_rows_sql(*tables: str) -> str:
    """Build SQL that unions the given event tables, adds ``source_table`` and keeps rows with a known ``race``."""
    union_sql = " UNION ALL BY NAME ".join(
        f"SELECT '{table}' AS source_table, * FROM {table}" for table in tables
    )
    return f"SELECT * FROM (SELECT *, {normalise_race_sql()} AS race FROM ({union_sql})) WHERE race <> 'Unknown'"


def parse_number_sql(expr: str) -> str:
    parsed = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({parsed}) THEN {parsed} END"


def parse_local_time_sql(expr: str) -> str:
    pattern = r" *(\d{4}-\d\d-\d\d|\d\d?/\d\d?/(\d\d|\d{4}))( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)? *"
    with_full_year = (
        rf"regexp_replace(trim({expr}, ' '), '^(\d+/\d+/)(\d\d)( |$)', '\120\2\3')"
    )
    formats = [
        date_fmt + time_fmt
        for date_fmt in ("%Y-%m-%d", "%m/%d/%Y")
        for time_fmt in ("", " %H:%M", " %H:%M:%S")
    ]
    parsed = f"try_strptime({with_full_year}, {formats})"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND year({parsed}) > 0 THEN {parsed} END"


def round_half_even_sql(expr: str, decimals: int) -> str:
    return f"round_even(round(({expr}) * 1e{decimals}, 8), 0) / 1e{decimals}"


def render_per_column(template: str, columns: list[str], separator: str = ", ") -> str:
    """Render the template for each column and join the results. ``{c}`` is the column name and ``{i}`` its index."""
    return separator.join(
        template.format(c=column, i=i) for i, column in enumerate(columns)
    )
