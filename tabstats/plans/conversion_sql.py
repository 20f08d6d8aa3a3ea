"""DuckDB SQL stating what the CSV conversion queries return, over a ``film_csv`` view.

The cell pattern is the same grammar as ``tabstats.functions.csv_text``,
written for an engine without anchored matching: a record parses only when
its matched cells, concatenated, give back the whole record.
"""

from tabstats.plans.film_jobs_sql import LINES_CTE

_CELLS_CTE = """
csv_matched AS (
  SELECT file_name, record_no, record,
         regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 0) AS pieces
  FROM film_csv
),
csv_parsed AS (
  SELECT file_name, record_no, record,
         CASE WHEN record = '' THEN CAST([] AS VARCHAR[])
              WHEN array_to_string(pieces, '') = record || ',' THEN
                list_transform(pieces, lambda p: CASE WHEN starts_with(p, '"')
                                                 THEN replace(p[2:length(p) - 2], '""', '"')
                                                 ELSE p[1:length(p) - 1] END)
              ELSE NULL END AS cells
  FROM csv_matched
)"""

_TSV_CTE = f"""{_CELLS_CTE},
converted AS (
  SELECT file_name, record_no,
         array_to_string(list_transform(cells, lambda c: CASE WHEN regexp_matches(c, '[\\t"\\r\\n]')
                                                         THEN '"' || replace(c, '"', '""') || '"'
                                                         ELSE c END), chr(9)) AS tsv
  FROM csv_parsed
)"""

PARSE_CSV_RECORDS_SQL = f"""WITH {_CELLS_CTE}
SELECT file_name, record_no, CAST(len(cells) AS INTEGER) AS n_cells, cells FROM csv_parsed"""

CSV_TO_TSV_SQL = f"""WITH {_TSV_CTE}
SELECT file_name, record_no, tsv FROM converted"""

CSV_QUARANTINE_SQL = f"""WITH {_CELLS_CTE}
SELECT file_name, record_no,
       CASE WHEN record = '' THEN 'empty' WHEN cells IS NULL THEN 'open_quote' ELSE 'wrong_width' END AS reason
FROM csv_parsed
WHERE record_no <> 0 AND (record = '' OR cells IS NULL OR len(cells) <> 15)"""

_FILM_LINES_FROM_CSV = f"""WITH {_TSV_CTE},
film_lines AS (
  SELECT file_name,
         CASE WHEN record_no = 0 AND pos = 1 THEN 0 ELSE 1 END AS line_offset,
         line, NULL AS loaded_at
  FROM (SELECT file_name, record_no,
               unnest(regexp_split_to_array(tsv, '\\r\\n|\\n|\\r')) AS line,
               generate_subscripts(regexp_split_to_array(tsv, '\\r\\n|\\n|\\r'), 1) AS pos
        FROM converted WHERE tsv IS NOT NULL)
),"""

CSV_FILM_REPORTS_SQL = _FILM_LINES_FROM_CSV + LINES_CTE + """
SELECT 'total_runtime' AS report, 'total_runtime' AS key, SUM(runtime) AS value
  FROM reasons WHERE r_runtime = 'ok' GROUP BY 1, 2
UNION ALL
SELECT 'average_runtime', 'average_runtime', SUM(runtime) / COUNT(runtime)
  FROM reasons WHERE r_runtime = 'ok' GROUP BY 1, 2
UNION ALL
SELECT 'actor_employment', star, CAST(COUNT(*) AS DOUBLE)
  FROM reasons WHERE r_actor = 'ok' GROUP BY star
UNION ALL
SELECT 'rating_average_votes', rating, SUM(votes) / COUNT(votes)
  FROM reasons WHERE r_rating = 'ok' GROUP BY rating
UNION ALL
SELECT 'genre_average_score', genre, SUM(score) / COUNT(score)
  FROM reasons WHERE r_genre = 'ok' GROUP BY genre HAVING COUNT(score) >= 10"""
