"""DuckDB SQL stating what the film reports return, over a ``film_lines`` view.

These are independent statements of the row rules, used by the tests to
check the Spark plans. ``LINES_CTE`` parses each line the way the reports
do: fields split at TAB with trailing empty fields dropped, and numbers read
with the same pattern as ``tabstats.functions.numbers``.
"""

NUMBER_REGEX = r"^[\x00-\x20]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$"


def number_sql(expr: str) -> str:
    """SQL that reads ``expr`` as a number, null when it is not one."""
    return f"TRY_CAST(regexp_extract({expr}, '{NUMBER_REGEX}', 1) AS DOUBLE)"


LINES_CTE = f"""
parsed AS (
  SELECT file_name, line_offset, line, loaded_at,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, chr(9)) = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM film_lines
),
cols AS (
  SELECT file_name, line_offset, line, loaded_at, f, len(f) AS n,
         f[1] AS title, f[2] AS rating, f[3] AS genre, f[10] AS star,
         {number_sql('f[6]')} AS score,
         {number_sql('f[7]')} AS votes,
         {number_sql('f[15]')} AS runtime
  FROM parsed
),
reasons AS (
  SELECT *,
    CASE WHEN line_offset = 0 AND contains(line, 'runtime') THEN 'header'
         WHEN n <> 15 THEN 'wrong_width'
         WHEN runtime IS NULL THEN 'bad_number' ELSE 'ok' END AS r_runtime,
    CASE WHEN line_offset = 0 AND contains(line, 'star') THEN 'header'
         WHEN n < 10 THEN 'wrong_width'
         WHEN star = '' THEN 'bad_key' ELSE 'ok' END AS r_actor,
    CASE WHEN line_offset = 0 AND contains(line, 'rating') THEN 'header'
         WHEN n < 7 THEN 'wrong_width'
         WHEN rating NOT IN ('G', 'PG', 'PG-13', 'R') THEN 'bad_key'
         WHEN votes IS NULL THEN 'bad_number' ELSE 'ok' END AS r_rating,
    CASE WHEN line_offset = 0 AND contains(line, 'genre') THEN 'header'
         WHEN n < 6 THEN 'wrong_width'
         WHEN genre = '' THEN 'bad_key'
         WHEN score IS NULL THEN 'bad_number' ELSE 'ok' END AS r_genre
  FROM cols
)"""

TOTAL_RUNTIME_SQL = f"""WITH {LINES_CTE}
SELECT 'total_runtime' AS metric, SUM(runtime) AS value
FROM reasons WHERE r_runtime = 'ok' GROUP BY 1"""

AVERAGE_RUNTIME_SQL = f"""WITH {LINES_CTE}
SELECT 'average_runtime' AS metric, SUM(runtime) / COUNT(runtime) AS value
FROM reasons WHERE r_runtime = 'ok' GROUP BY 1"""

ACTOR_EMPLOYMENT_SQL = f"""WITH {LINES_CTE}
SELECT star, COUNT(*) AS n_movies FROM reasons WHERE r_actor = 'ok' GROUP BY star"""

RATING_AVERAGE_VOTES_SQL = f"""WITH {LINES_CTE}
SELECT rating, SUM(votes) / COUNT(votes) AS avg_votes
FROM reasons WHERE r_rating = 'ok' GROUP BY rating"""

GENRE_AVERAGE_SCORE_SQL = f"""WITH {LINES_CTE}
SELECT genre, SUM(score) / COUNT(score) AS avg_score
FROM reasons WHERE r_genre = 'ok' GROUP BY genre HAVING COUNT(score) >= 10"""

FILM_REPORTS_SQL = f"""WITH {LINES_CTE}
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

_JOB_REASONS = f"""WITH {LINES_CTE},
per_job AS (
  SELECT file_name, line_offset, line, 'total_runtime' AS job, r_runtime AS reason FROM reasons
  UNION ALL SELECT file_name, line_offset, line, 'average_runtime', r_runtime FROM reasons
  UNION ALL SELECT file_name, line_offset, line, 'actor_employment', r_actor FROM reasons
  UNION ALL SELECT file_name, line_offset, line, 'rating_average_votes', r_rating FROM reasons
  UNION ALL SELECT file_name, line_offset, line, 'genre_average_score', r_genre FROM reasons
)"""

FILM_SKIP_REPORT_SQL = f"""{_JOB_REASONS}
SELECT job, reason, COUNT(*) AS n_lines FROM per_job GROUP BY job, reason"""

QUARANTINE_REJECTED_LINES_SQL = f"""{_JOB_REASONS}
SELECT file_name, line_offset, job, reason, line FROM per_job
WHERE reason IN ('wrong_width', 'bad_key', 'bad_number')"""
