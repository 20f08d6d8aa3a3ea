"""What the analyses of deliveries return, as DuckDB SQL."""

from tabstats.plans.film_jobs_sql import FILM_REPORTS_SQL
from tabstats.plans.line_views_sql import FILMS_FROM_LINES_SQL

REDELIVERED_FILES_SQL = """
WITH f AS (SELECT file_name, min(loaded_at) AS loaded_at, COUNT(*) AS n_lines,
  list((line_offset, line) ORDER BY line_offset, line) AS content FROM film_exports GROUP BY 1),
r AS (SELECT *, first_value(file_name) OVER (PARTITION BY content ORDER BY loaded_at, file_name) AS first_file_name FROM f)
SELECT file_name, first_file_name, loaded_at, n_lines FROM r WHERE file_name <> first_file_name"""


DELIVERED_FILMS_SQL = FILMS_FROM_LINES_SQL.replace(
    "FROM film_lines", f"FROM (SELECT * FROM film_exports WHERE file_name NOT IN (SELECT file_name FROM ({REDELIVERED_FILES_SQL})))"
)

# A file is the list of its places and lines; deliveries are numbered as they landed.
CORRECTED_EXPORT_REPORTS_SQL = FILM_REPORTS_SQL.replace("FROM film_lines", """FROM (
  WITH f AS (SELECT file_name, regexp_replace(file_name, '_r[0-9]+\\.tsv$', '.tsv') AS export, min(loaded_at) AS loaded_at,
    list((line_offset, line) ORDER BY line_offset) AS content FROM film_exports GROUP BY 1),
  d AS (SELECT *, row_number() OVER (PARTITION BY export ORDER BY loaded_at, encode(file_name)) AS no FROM f),
  whole AS (SELECT * FROM d WHERE NOT EXISTS (SELECT 1 FROM d AS e WHERE e.export = d.export AND e.no < d.no
    AND len(e.content) > len(d.content) AND e.content[1:len(d.content)] = d.content))
  SELECT * FROM film_exports WHERE file_name IN (SELECT arg_max(file_name, no) FROM whole GROUP BY export))""")
