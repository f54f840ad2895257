"""DuckDB SQL for the ingestion queries that do not require CSV parsing."""

EVENT_FILES = """
WITH named AS (
    SELECT file_path, string_split(file_path, '/')[-1] AS source_file, octet_length(content) AS n_bytes,
           regexp_matches(upper(source_file), 'UOF|FORCE|OIS|STOPS|ARRESTS|INCIDENT|VEHICLE[-_]STOP|FIELD[-_]INTERVIEW')
               AND NOT regexp_matches(upper(source_file), 'METADATA|ACS_') AS is_event
    FROM csv_files WHERE ends_with(file_path, '.csv'))
SELECT file_path, source_file, is_event,
       CASE WHEN bool_or(is_event) OVER () THEN is_event
            ELSE NOT contains(lower(file_path), 'metadata') AND NOT contains(file_path, 'ACS_15_5YR')
            END AS is_selected,
       n_bytes
FROM named"""

FILE_DUPLICATES = """
SELECT file_path, md5(content) AS content_md5, count(*) OVER copies AS n_copies,
       min(file_path) OVER copies AS kept_path,
       file_path <> min(file_path) OVER copies AS is_duplicate
FROM csv_files WHERE ends_with(file_path, '.csv')
WINDOW copies AS (PARTITION BY md5(content))"""
