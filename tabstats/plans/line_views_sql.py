"""DuckDB SQL stating what the line views and line profiles return, over ``film_lines``."""

from tabstats.plans.film_jobs import HEADER_TEXT
from tabstats.plans.film_jobs_sql import LINES_CTE, number_sql

SPLIT_LINE_FIELDS_SQL = f"""WITH {LINES_CTE}
SELECT file_name, line_offset, f AS fields, CAST(n AS INTEGER) AS n_fields FROM cols"""

DROP_HEADER_LINES_SQL = """SELECT file_name, line_offset FROM film_lines
WHERE NOT (line_offset = 0 AND contains(line, 'star'))"""

EXACT_WIDTH_LINES_SQL = f"""WITH {LINES_CTE}
SELECT file_name, line_offset FROM cols WHERE n = 15"""

MIN_WIDTH_LINES_SQL = f"""WITH {LINES_CTE}
SELECT file_name, line_offset FROM cols WHERE n >= 10"""

PROJECT_FILM_FIELDS_SQL = f"""WITH {LINES_CTE}
SELECT file_name, line_offset, CAST(n AS INTEGER) AS n_fields,
       f[2] AS rating, f[3] AS genre, f[6] AS score, f[7] AS votes, f[10] AS star, f[15] AS runtime
FROM cols"""

PARSE_FILM_NUMBERS_SQL = f"""WITH {LINES_CTE}
SELECT file_name, line_offset, score, votes, runtime FROM cols"""

FILMS_FROM_LINES_SQL = f"""WITH {LINES_CTE}
SELECT file_name, line_offset, CAST(n AS INTEGER) AS n_fields,
       f[1] AS title, f[2] AS rating, f[3] AS genre,
       TRY_CAST(regexp_extract(f[4], '^[\\x00-\\x20]*([0-9]+)[\\x00-\\x20]*$', 1) AS INTEGER) AS year,
       f[5] AS released, score, votes, f[8] AS director, f[9] AS writer, f[10] AS star,
       f[11] AS country, {number_sql('f[12]')} AS budget, {number_sql('f[13]')} AS gross,
       f[14] AS company, runtime
FROM cols WHERE NOT (line_offset = 0 AND contains(line, 'runtime'))"""

NON_EMPTY_STAR_LINES_SQL = f"""WITH {LINES_CTE}
SELECT file_name, line_offset, star FROM cols WHERE n >= 10 AND star <> ''"""

LISTED_RATING_LINES_SQL = f"""WITH {LINES_CTE}
SELECT file_name, line_offset, rating FROM cols
WHERE n >= 2 AND rating IN ('G', 'PG', 'PG-13', 'R')"""

NUMERIC_RUNTIME_LINES_SQL = f"""WITH {LINES_CTE}
SELECT file_name, line_offset, runtime FROM cols WHERE n >= 15 AND runtime IS NOT NULL"""

LABELLED_RUNTIMES_SQL = f"""WITH {LINES_CTE}
SELECT 'total_runtime' AS metric, runtime FROM reasons WHERE r_runtime = 'ok'"""

ACTOR_EMPLOYMENT_REPORT_LINES_SQL = f"""WITH {LINES_CTE},
counts AS (SELECT star, COUNT(*) AS n FROM reasons WHERE r_actor = 'ok' GROUP BY star)
SELECT row_number() OVER (ORDER BY encode(star)) AS line_no, star || chr(9) || CAST(n AS VARCHAR) AS line
FROM counts"""

TOP_ACTORS_SQL = f"""WITH {LINES_CTE},
counts AS (SELECT star, COUNT(*) AS n_movies FROM reasons WHERE r_actor = 'ok' GROUP BY star)
SELECT CAST(row_number() OVER (ORDER BY n_movies DESC, encode(star)) AS INTEGER) AS rank, star, n_movies
FROM counts ORDER BY n_movies DESC, encode(star) LIMIT 10"""

ACTOR_DISTINCT_TITLES_SQL = f"""WITH {LINES_CTE}
SELECT star, COUNT(*) AS n_lines, COUNT(DISTINCT title) AS n_titles
FROM reasons WHERE r_actor = 'ok' GROUP BY star"""

RUNTIME_HISTOGRAM_SQL = f"""WITH {LINES_CTE}
SELECT CAST(floor(runtime / 10.0) * 10.0 AS DOUBLE) AS bucket_start, COUNT(*) AS n_lines
FROM reasons WHERE r_runtime = 'ok' GROUP BY 1"""

FILE_QUALITY_REPORT_SQL = f"""WITH {LINES_CTE}
SELECT file_name, max(loaded_at) AS loaded_at, COUNT(*) AS n_lines,
       bool_or(r_runtime = 'header') AS has_header,
       COUNT(*) FILTER (WHERE r_runtime = 'ok') AS n_valid,
       COUNT(*) FILTER (WHERE r_runtime = 'wrong_width') AS n_wrong_width,
       COUNT(*) FILTER (WHERE r_runtime = 'bad_number') AS n_bad_number
FROM reasons GROUP BY file_name"""

REPEATED_FILM_LINES_SQL = f"""SELECT line, COUNT(*) AS n_copies, COUNT(DISTINCT file_name) AS n_files
FROM film_lines WHERE line <> '' AND line <> '{HEADER_TEXT}'
GROUP BY line HAVING COUNT(*) > 1"""

UNLISTED_RATING_COUNTS_SQL = f"""WITH {LINES_CTE}
SELECT rating, COUNT(*) AS n_lines FROM cols
WHERE NOT (line_offset = 0 AND contains(line, 'rating')) AND n >= 7
  AND rating NOT IN ('G', 'PG', 'PG-13', 'R')
GROUP BY rating"""

FIELD_FILL_PROFILE_SQL = f"""WITH {LINES_CTE},
cells AS (SELECT CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS position, unnest(f) AS value FROM cols)
SELECT position, COUNT(*) AS n_present, COUNT(*) FILTER (WHERE value = '') AS n_empty,
       COUNT({number_sql('value')}) AS n_numbers
FROM cells GROUP BY position"""

EXPORT_DAY_RUNTIME_TOTALS_SQL = f"""WITH {LINES_CTE}
SELECT TRY_CAST(regexp_extract(file_name, '(?:^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) AS export_day,
       COUNT(*) AS n_valid, SUM(runtime) AS total_runtime
FROM reasons WHERE r_runtime = 'ok' GROUP BY 1"""

LATE_EXPORT_FILES_SQL = """SELECT file_name, export_day, loaded_at,
       CAST(date_diff('day', export_day, CAST(loaded_at AS DATE)) AS INTEGER) AS days_late, n_lines
FROM (
  SELECT file_name,
         TRY_CAST(regexp_extract(file_name, '(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS export_day,
         MAX(loaded_at) AS loaded_at, COUNT(*) AS n_lines
  FROM film_lines GROUP BY file_name
) WHERE date_diff('day', export_day, CAST(loaded_at AS DATE)) > 0"""

STAR_NAME_VARIANTS_SQL = f"""WITH {LINES_CTE}
SELECT nfc_normalize(lower(trim(star, ' '))) AS name_key, COUNT(DISTINCT star) AS n_variants, COUNT(*) AS n_lines
FROM reasons WHERE r_actor = 'ok'
GROUP BY 1 HAVING COUNT(DISTINCT star) > 1"""

CANONICAL_ACTOR_EMPLOYMENT_SQL = f"""WITH {LINES_CTE}
SELECT nfc_normalize(lower(trim(star, ' '))) AS name_key, COUNT(*) AS n_movies, COUNT(DISTINCT star) AS n_spellings
FROM reasons WHERE r_actor = 'ok'
GROUP BY 1 HAVING nfc_normalize(lower(trim(star, ' '))) <> ''"""
